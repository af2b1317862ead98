"""Links equal those found by comparing all pairs of full sets."""

import random
import re
from collections import Counter

import pytest

from saaspulse.llm import near_duplicates
from saaspulse.llm.components import connected_components
from saaspulse.llm.near_duplicates import drop_near_duplicates, link_documents
from tests.llm.rows import ODD_TEXTS, documents


def sets(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def by_all_pairs(rows, size, percent):
    shingled = [sets(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(shingled):
        for j in range(i):
            both = len(a & shingled[j])
            if a and shingled[j] and 100 * both >= percent * (len(a) + len(shingled[j]) - both):
                root[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        smallest[find(i)] = min([x for x in (smallest.get(find(i)), doc_id) if x is not None], default=None)
    return Counter((doc_id, len(shingled[i]), smallest[find(i)]) for i, (doc_id, _) in enumerate(rows))


def varied(draw, n):
    """Made-up texts in families of near copies with more and fewer changes."""
    rows = []
    for doc_id in range(n):
        if not rows or draw.random() < 0.3:
            words = [draw.choice("abcdefghijklmnop") + str(draw.randrange(50)) for _ in range(draw.choice([1, 2, 3, 5, 40, 120]))]
        else:
            words = list(draw.choice(rows[-12:])[1].split())
            for _ in range(draw.choice([0, 0, 1, 2, 3, 5])):
                words[draw.randrange(len(words))] = draw.choice(["New", "new", "other", str(draw.random())])
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_equals_comparing_all_pairs(spark, size, percent):
    rows = varied(random.Random(size), 400) + ODD_TEXTS
    got = link_documents(documents(spark, rows), size, percent / 100).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == by_all_pairs(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.component_id is not None)
    assert link_documents(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays_without_or_with_repeated_keys(spark):
    def copies(name):
        return [" ".join(f"{name}{i}" for i in range(60)) + end for end in ("", " one", " other", " third", "")]

    rows = [(None, t) for t in copies("a")] + [(7, t) for t in copies("b")] + [(None, copies("c")[0]), (9, copies("c")[1]), (8, copies("c")[2])]
    got = [(r.doc_id, r.text[0]) for r in drop_near_duplicates(documents(spark, rows)).collect()]
    assert Counter(got) == Counter([(None, "a"), (7, "b"), (8, "c")])


def test_components_of_long_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 30)} | {(201, 200), (202, 200)}
    assert {tuple(r) for r in got} == expected


def test_a_group_larger_than_a_task_equals_comparing_all_pairs(spark, monkeypatch):
    """Copies of one text with more and fewer changes, some of them too far from all others."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    draw, base = random.Random(4), [f"w{i}" for i in range(120)]
    rows = []
    for doc_id in range(400):
        words = list(base)
        for _ in range(draw.choice([1, 2, 3, 4, 8])):
            words[draw.randrange(120)] = str(draw.random())
        rows.append((doc_id, " ".join(words)))
    got = link_documents(documents(spark, rows), 3, 0.85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == by_all_pairs(rows, 3, 85)
    assert len({r.component_id for r in got}) > 20
