"""Texts are cut into parts, and tokenizers see each distinct part once, many at a time."""

import numpy as np
import pyarrow as pa

from saaspulse.llm.part_codes import PartCodes, cut, portions

TEXTS = ["the cat, the dog", "", "the\n\ncat ", "é.é  漢字 x　 y <end>z", "the cat"]


def test_parts_make_up_the_texts():
    parts = cut(pa.array(TEXTS, pa.large_string()), special=["<end>"])
    names = parts.distinct.take(pa.array(parts.number)).to_pylist()
    texts = [names[i:j] for i, j in zip(parts.starts[:-1], parts.starts[1:])]
    assert ["".join(t) for t in texts] == TEXTS
    assert texts[0] == ["the", " cat", ",", " the", " dog"] and texts[2] == ["the", "\n\ncat", " "] and texts[3][-2:] == ["<end>", "z"]


def test_distinct_parts_are_encoded_once_and_together():
    calls = []

    def encode(parts):
        calls.append(parts)
        return [len(p) for p in parts], [1] * len(parts)

    codes, texts = PartCodes(encode), pa.array([f"some text {i % 50}" for i in range(1000)], pa.large_string())
    for _ in range(2):
        ids, sizes = codes.ids(texts)
        assert ids[:6].tolist() == [4, 5, 2] * 2 and np.all(sizes == 3)
    assert len(calls) == 1 and len(calls[0]) == 52


def test_portions_keep_every_row():
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i, i + 1], "text": ["x" * i, ""]}) for i in range(0, 60, 2)]
    tables = list(portions(iter(batches), 100))
    assert [k for t in tables for k in t["doc_id"].to_pylist()] == list(range(60))
    assert all(sum(map(len, t["text"].to_pylist())) < 100 + 60 for t in tables) and len(tables) > 5
