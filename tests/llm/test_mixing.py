"""Targets follow the weights up to each source's limit; documents are repeated near their rate."""

from collections import Counter

import pytest

from saaspulse.llm.mixing import WEIGHTS, mix_sources, source_targets, words_taken
from tests.llm.rows import ODD_TEXTS, documents


def reshared(sizes: dict, weights=WEIGHTS, share=1.5, most=2.0) -> dict:
    """Targets by repeated sharing, written step by step."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
            left -= target[s] if full else 0
        open_ -= full or open_
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 50, None: 300}, {"a": 5}, {"b": 0, "a": 7, "ü": 90, "Z": 9000}])
def test_targets_equal_repeated_sharing(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(reshared(sizes))


def test_taken_words_come_near_the_target(spark):
    rows = [(i, "w " * (1 + i % 9), "abc"[min(2, i % 5)]) for i in range(6000)]
    got = words_taken(documents(spark, rows)).collect()
    taken, target = Counter(), {}
    for r in got:
        assert r.taken in (r.size * int(r.target // r.source_size), r.size * (int(r.target // r.source_size) + 1))
        assert r.taken <= 2 * r.size
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in target)


def test_long_documents_do_not_push_a_source_off_its_target(spark):
    """Each source has one document with a tenth of its words; single draws would miss by up to that much."""
    rows = [(i, "w " * (400 if i < 9 else 1 + i % 40), f"s{i % 9}") for i in range(1800)]
    for seed in (1, 2, 3):
        got = words_taken(documents(spark, rows), seed=seed).groupBy("source_size", "target").sum("taken").collect()
        assert all(abs(r["sum(taken)"] - r.target) < 0.01 * r.source_size for r in got)


def test_long_and_short_documents_have_the_same_chance(spark):
    """Over many sources of the same make, each kind of document is taken as often as the rate says."""
    sizes = (50, 30, 20, 10, 5, 1)
    rows = [(10 * s + i, "w " * n, f"s{s}") for s in range(500) for i, n in enumerate(sizes)]
    copies = Counter()
    for r in words_taken(documents(spark, rows), weights=(1.0,)).collect():
        copies[r["size"]] += r.copies
    assert all(abs(copies[n] / 500 - 1.5) < 0.1 for n in sizes)


def test_mix_repeats_whole_documents_and_reruns_agree(spark):
    docs = documents(spark, [(i, f"a b {i}", "ab"[i % 2]) for i in range(50)])
    copies = {r.doc_id: r.copies for r in words_taken(docs).collect()}
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter(copies)


def test_odd_rows(spark):
    docs = documents(spark, [(i, t, None if i == 4 else "s") for i, t in ODD_TEXTS])
    sizes = Counter((r.doc_id, r["size"]) for r in words_taken(docs).collect())
    assert sizes == Counter((i, len((t or "").split(" ")) - (t or " ").endswith(" ") if (t or "").strip() else 0) for i, t in ODD_TEXTS)
    assert mix_sources(documents(spark, [])).count() == 0
