"""Removed bytes equal those that a search for every 100-byte string finds."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from saaspulse.llm import repeated_passages
from saaspulse.llm.repeated_passages import measure_repeats, remove_repeats
from tests.llm.rows import documents


def searched(rows):
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        covered = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        result[doc_id, len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest()] += 1
    return result


def texts(draw, n):
    """Made-up texts that share copies, passages, edited copies and runs of one character."""
    rows = []
    for doc_id in range(n):
        text = " ".join(draw.choice(["the", "of", "é", "漢字", str(draw.randrange(10**6))]) for _ in range(draw.choice([0, 5, 40, 200])))
        for _ in range(draw.randrange(4)):
            other = draw.choice(rows)[1] if rows else "x" * 300
            at = draw.randrange(len(other) + 1)
            text += draw.choice([other, other[at : at + draw.randrange(80, 260)], "ab" * draw.randrange(120), "\n"])
        rows.append((doc_id, text))
    return draw.sample(rows, n) + [(None, rows[5][1] + "end"), (n, None), (n + 1, "")]


def test_equals_searching_every_passage(spark):
    rows = texts(random.Random(2), 150)
    got = measure_repeats(documents(spark, rows)).collect()
    assert Counter(tuple(r) for r in got) == searched(rows)
    assert measure_repeats(documents(spark, [])).count() == 0


def test_long_texts_are_parsed_in_pieces(spark):
    draw = random.Random(4)
    part = "".join(chr(draw.randrange(97, 123)) for _ in range(3000))
    small = repeated_passages.Block(0, repeated_passages.np.frombuffer((part * 3).encode(), "uint8"), repeated_passages.np.array([0, 9000]))
    size, repeated_passages.PIECE = repeated_passages.PIECE, 1000
    try:
        pieces = list(repeated_passages._pieces(small))
    finally:
        repeated_passages.PIECE = size
    starts = [i + at for block, at in pieces for i in range(len(block.data) - 99)]
    assert starts == list(range(9000 - 99))


def test_texts_keep_whole_characters_and_other_columns(spark):
    shared = "".join(chr(0x4E00 + 37 * i) for i in range(60))
    docs = documents(spark, [(1, "a" + shared), (2, "字" + shared + "漢"), (3, "字" + shared + "漢"), (3, "字" + shared + "漢")])
    got = remove_repeats(docs)
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter({(1, "a" + shared): 1, (2, "字漢"): 1, (3, ""): 2})


def test_keys_may_be_texts(spark):
    rows = [(f"k{i}", "some words " * 12 + str(i)) for i in range(4)]
    got = {r.doc_id: r.n_removed for r in measure_repeats(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert set(got) == {"k0", "k1", "k2", "k3"} and got["k1"] == len("some words " * 12)


def one_group(draw, n):
    """Made-up phrases of one group: the same middle between different ends, some of which come again."""
    middle = draw.randbytes(58)
    ends = [draw.randbytes(42) for _ in range(n // 2)]
    content = [draw.choice(ends) + middle + draw.choice(ends) for _ in range(n)]
    columns = [pa.array([7] * n), pa.array(range(n)), pa.array([0] * n), pa.array(content, pa.binary())]
    return content, pa.RecordBatch.from_arrays(columns, ["group", "row", "start", "content"])


def test_suffixes_are_ordered_by_one_passage():
    draw = random.Random(6)
    text = b"".join(draw.choice([b"ab" * 70, b"\xff" * 130, b"\0" * 20, draw.randbytes(9)]) for _ in range(40))
    starts = draw.sample(range(len(text) - 99), 1500)
    ranks = repeated_passages.suffix_ranks(np.frombuffer(text, np.uint8), np.array(starts))
    passages = [text[i : i + 100] for i in starts]
    place = {passage: i for i, passage in enumerate(sorted(set(passages)))}
    distinct = {rank: i for i, rank in enumerate(sorted(set(ranks.tolist())))}
    assert [distinct[r] for r in ranks.tolist()] == [place[p] for p in passages]


def test_suffixes_of_one_group_are_ordered_in_little_memory():
    content, batch = one_group(random.Random(7), 16000)
    tracemalloc.start()
    try:
        found = list(repeated_passages._repeated_starts(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    seen, expected = set(), set()
    for row, phrase in enumerate(content):
        for i in range(len(phrase) - 99):
            if phrase[i : i + 100] in seen:
                expected.add((row, i))
            seen.add(phrase[i : i + 100])
    got = [(row, i) for part in found for row, start, n in zip(*(c.to_pylist() for c in part.columns), strict=True) for i in range(start, start + n)]
    assert set(got) == expected and len(got) == len(expected) > 0
    assert peak < 40 * sum(map(len, content))
