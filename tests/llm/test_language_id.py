"""Languages are learned from labels, told apart on held-out texts, and found in mixtures."""

import random
import zlib

from saaspulse.llm.language_id import predict_languages
from tests.llm.rows import documents

SYLLABLES = {"aa": "ka ro mi tu sel".split(), "bb": "öx wyn gru fäh dlo".split(), "cc": "это нет где так вот".split()}


def text(draw, lang, words=40):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


def labelled(spark, rows):
    return documents(spark, [r[:2] for r in rows]).drop("lang").join(
        spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, lang string"), "doc_id"
    )


def test_held_out_accuracy_and_mixtures(spark):
    draw = random.Random(5)
    langs = [draw.choice(list(SYLLABLES)) for _ in range(300)]
    rows = [(i, text(draw, lang), lang) for i, lang in enumerate(langs)]
    odd = [(1000, None, None), (1001, "", None), (1002, "12 34 !", None), (1003, text(draw, "aa", 30) + " " + text(draw, "bb", 70), None), (1004, "a", None)]
    got = {r.doc_id: r for r in predict_languages(labelled(spark, rows + odd)).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in got)
    assert all(got[i].lang_pred == lang for i, lang in enumerate(langs))
    assert [got[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003].lang_pred == "bb" and 0.6 < got[1003].score < 0.8
    assert got[1004].lang_pred in SYLLABLES and all(0 <= r.score <= 1 for r in got.values())


def test_a_text_in_many_languages_has_them_all(spark):
    draw = random.Random(6)
    # Languages made up for the test, each with its own letters.
    made = {a + b: [a + b + c for c in "xyz"] for a, b in ("ab", "cd", "ef", "gh", "ij")}

    def words(lang, n=40):
        return " ".join("".join(draw.choice(made[lang]) for _ in range(3)) for _ in range(n))

    rows = [(i, words(lang), lang) for i, lang in enumerate(list(made) * 20)]
    rows += [(1000, " ".join(words(lang, 50) for lang in list(made)[:4]), None), (1001, " ".join(map(words, made)), None), (1002, "1 2", None)]
    got = {r.doc_id: r for r in predict_languages(labelled(spark, rows)).collect()}
    assert {s.lang for s in got[1000].lang_shares} == set(list(made)[:4]) and {s.lang for s in got[1001].lang_shares} == set(made)
    assert all(abs(s.share - 0.25) < 0.03 for s in got[1000].lang_shares) and abs(got[1000].score - 0.25) < 0.03
    assert [(s.lang, s.share) for s in got[0].lang_shares] == [("ab", 1.0)] and got[1002].lang_shares == []


def test_without_labels_nothing_is_known(spark):
    assert {r.lang_pred for r in predict_languages(labelled(spark, [(1, "some text", None), (2, None, None)])).collect()} == {"und"}
    assert predict_languages(documents(spark, [])).count() == 0
