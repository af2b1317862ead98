"""Measures equal a plain count over each whole text; hosts are judged by shrunk rates."""

import random
import re
from collections import Counter

from saaspulse.llm.quality_rules import MEASURES, judge_documents
from tests.llm.rows import ODD_TEXTS, documents


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), len(lines)


def test_measures_equal_plain_counts(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a ", "b ", "é", "漢", "\n", "#", " \t", "c d\n", "|"]) for _ in range(draw.randrange(400))) for _ in range(300)]
    rows = list(enumerate(texts)) + ODD_TEXTS + [(900, "a b c " * 200_000)]
    got = judge_documents(documents(spark, rows)).collect()
    assert Counter((r.doc_id, *[r[m] for m in MEASURES]) for r in got) == Counter((i, *counted(t)) for i, t in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)


def test_hosts_where_most_documents_fail_are_dropped(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, good if i % 10 == 0 else "short", "bad") for i in range(40)] + [(200, good, None), (201, "x", None)]
    kept = {r.doc_id: r.kept for r in judge_documents(documents(spark, rows)).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[100 + i] for i in range(40)) and kept[200] and not kept[201]
    assert judge_documents(documents(spark, [])).count() == 0


def test_junk_is_dropped_and_prose_kept(spark):
    prose = " ".join(f"word{i}" for i in range(80))
    texts = {
        0: prose,
        1: prose + " price: 5$ & up #1",
        2: " ".join(f"word{i} ###" for i in range(80)),  # symbols
        3: "\n".join(f"line {i // 2} of some text that goes on" for i in range(40)),  # every line twice
        4: "\n".join(f"line {i} of text {i * i} {i + 7} {i * 31}" for i in range(40)),
        5: " ".join(f"{i:x}" * 20 for i in range(60)),  # no words of a language
    }
    got = {r.doc_id: r for r in judge_documents(documents(spark, [(i, t, f"host{i % 2}") for i, t in texts.items()] + [(i, prose, f"host{i % 2}") for i in range(10, 40)])).collect()}
    assert [i for i in texts if got[i].kept] == [0, 1, 4]
    assert not got[2].base_failed and not got[5].base_failed and got[5].failed
