"""The stages run in order on small documents, and each takes effect."""

import random

import corpus_pipeline
from tests.llm.rows import documents


def test_stages_keep_columns_and_take_effect(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choice("lorem ipsum dolor sit amet magna".split()) + str(draw.randrange(999)) for _ in range(60)) for _ in range(30)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + [(40, texts[3]), (41, None), (42, "1234 !"), (43, texts[5] + " and its own end"), (43, None)]
    docs = documents(spark, rows).drop("size", "label")
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, ""), "stage")
        assert docs.columns == before.columns
    assert sorted(r.doc_id for r in docs.collect()) == list(range(30))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 30
    assert corpus_pipeline.tokenise(spark, mixed, "").count() == 2 * mixed.count()


def test_language_stage_keeps_columns_whose_names_it_uses_itself(spark):
    rows = [(i, "the cat and the dog " * 5, "en", 1.5, "x") for i in range(8)] + [(9, "...", "en", 1.5, "x"), (10, None, "en", 1.5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, _text string")
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows[:8])


def test_empty_table_passes_every_stage(spark):
    docs = documents(spark, []).drop("size", "label")
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, "")
        assert rows.count() == 0
