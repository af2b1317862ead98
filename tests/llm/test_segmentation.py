"""Every sample spells its text; samples differ and come as often as their probability says."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from saaspulse.llm.segmentation import Vocabulary, decode_pieces, sample_segmentations, segment_block
from saaspulse.llm.text_blocks import Block
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def test_round_trip_of_whole_texts(spark, vocabulary):
    texts = ["Hello  world\n\n new line ", " lead", "漢字 \U0001f600 é\x00\x7f", "x" * 500, "word " * 30_000, "a", "\n"]
    rows = [(10 + i, t) for i, t in enumerate(texts)] + ODD_TEXTS
    docs = documents(spark, rows)
    encoded = sample_segmentations(docs, vocabulary, samples=3)
    spelled = defaultdict(set)
    for r in decode_pieces(encoded, vocabulary).collect():
        spelled[r.doc_id].add(r.text)
    expected = defaultdict(set)
    for i, t in rows:
        expected[i].add(t or "")
    assert spelled == expected
    got = encoded.collect()
    assert all(r.text == vocabulary.decode(r.pieces) for r in got) and {(r.doc_id, r.text) for r in got} == {(i, t or "") for i, t in rows}
    assert Counter(map(str, got)) == Counter(map(str, encoded.collect()))
    pieces = [tuple(r.pieces) for r in got if r.doc_id == 10]
    assert len(set(pieces)) == 3 and all(r.log_prob <= 0 and r.log_inclusion <= 0 for r in got)
    assert sample_segmentations(documents(spark, []), vocabulary).count() == 0


def test_decoding_lists_with_many_empty_ones(vocabulary):
    path = [vocabulary.pieces.index(b" the"), vocabulary.pieces.index(b" in")]
    for lists in ([[]] * 50 + [path] + [[]] * 50, [[]] * 3, [], [path, path[:1]]):
        expected = [vocabulary.decode(ids) for ids in lists]
        assert vocabulary.decode_lists(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == expected


def test_samples_follow_the_lattice_without_replacement(vocabulary):
    """First samples have the paths' probabilities; second ones those of the remaining paths; inclusion is unbiased."""
    n, text = 20_000, b"the in"
    block = Block(0, np.frombuffer(text * n, np.uint8), np.arange(n + 1) * len(text))
    keys = np.random.default_rng(1).integers(0, 1 << 63, n, dtype=np.uint64)
    probability, first, second, weight = {}, Counter(), Counter(), 0.0
    last = None
    for _, k, path, log_p, inclusion in segment_block(block, keys, vocabulary, 2):
        pieces = tuple(path.pieces)
        probability[pieces] = np.exp(log_p)
        weight += np.exp(log_p - inclusion) / n
        (second if k else first)[pieces] += 1
        assert not k or pieces != last
        last = pieces
    assert weight == pytest.approx(1, abs=0.03)
    for pieces, p in probability.items():
        assert first[pieces] / n == pytest.approx(p, abs=0.015)
        expected = sum(q * p / (1 - q) for other, q in probability.items() if other != pieces)
        assert second[pieces] / n == pytest.approx(expected, abs=0.02)


@pytest.mark.parametrize(("text", "ways"), [(b"a", 2), (b"I", 2), (b"x", 2), (b"a a", 4), (b"a I x", 8)])
def test_every_path_is_found_however_unlikely(vocabulary, text, ways):
    block = Block(0, np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    got = list(segment_block(block, np.array([5], np.uint64), vocabulary, ways + 2))
    assert len({tuple(path.pieces) for _, _, path, _, _ in got}) == len(got) == ways
    assert all(vocabulary.decode(path.pieces) == text.decode() for _, _, path, _, _ in got)
    assert sum(np.exp(log_p) for _, _, _, log_p, _ in got) == pytest.approx(1) and min(log_p for _, _, _, log_p, _ in got) < -15
