"""Distances and outstanding terms of sources equal a plain computation over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from saaspulse.llm import source_divergence
from saaspulse.llm.source_divergence import audit_sources, filled_by_either, quadrants

SCHEMA = "doc_id long, text string, lang string, source string, term int, value string, band int"


def table(spark, rows):
    """Rows of (text, lang, source), with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, *r, 1, "x", 2) for i, r in enumerate(rows)], SCHEMA).repartition(3)


def plain(rows, least, top=10):
    counts, held, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [(apart(p[t], whole[t]), t) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found, limit in (("pair", pairs, len(pairs)), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda r: (-r[0], r[1]))[:limit], 1):
                    out.append((lang, s, part, item, value, rank))
    return sorted(out)


def made_up_rows(sources, words, n=400):
    rng = random.Random(5)
    vocabulary = [f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'Aé漢xyz'[i % 6]}" for i in range(words)]
    rows = [(None, "en", "none"), ("", None, None), ("1 2 !", "xx", "a"), ("1", "xx", "b"), ("Alone", "yy", "a")]
    for i in range(n):
        source = "hot" if i % 3 == 0 else f"s{rng.randrange(sources)}"
        text = " ".join(rng.choice(vocabulary[: rng.choice([5, 20, words])]) for _ in range(rng.randrange(30)))
        rows.append((text, rng.choice(["en", "de"]), source))
    return rows


def test_results_equal_a_plain_computation(spark):
    rows = made_up_rows(6, 80)
    assert sorted(map(tuple, audit_sources(table(spark, rows), 3).collect())) == plain(rows, 3)


def test_results_do_not_depend_on_tiles(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 4)
    monkeypatch.setattr(source_divergence, "TILE_TERMS", 8)
    rows = made_up_rows(15, 60)
    assert sorted(map(tuple, audit_sources(table(spark, rows), 2).collect())) == plain(rows, 2)


def test_empty_table(spark):
    assert audit_sources(table(spark, [])).count() == 0


def test_tree_visits_exactly_the_cells_that_either_row_fills():
    filled = np.random.default_rng(1).random((7, 19)) < 0.1
    expected = {(a, b, c) for a in range(7) for b in range(a + 1, 7) for c in range(19) if filled[a, c] or filled[b, c]}
    got = list(zip(*filled_by_either(quadrants(filled))))
    assert len(got) == len(expected) and set(got) == expected
