"""Sample distinct tokenisations of whole texts, and decode them.

A SentencePiece vocabulary gives each text a lattice: every path through it is a way to
write the text in pieces. The paths are sampled without replacement by Gumbel top-k. A
best-first search holds sets of paths, each with the highest perturbed log-probability
in it. The best set gives up its best path, and the rest of it is split by the first
word where another path departs. No vocabulary piece crosses the start of a word, so
words are independent, and equal words share one lattice.

All random numbers are hashes of the row's key, so a row is sampled alike in every run.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.text_blocks import Block, SpanHash, mix, text_blocks

SAMPLES = 2
#: Log-probability of a single byte, for characters without a piece.
BYTE_SCORE = -25.0
#: What several taken ways leave of a word's probability is summed anew below this, as a difference is too coarse there.
COARSE = 1e-6
_MARK_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by their bytes: for each length, sorted hashes with ids and log-probabilities."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file; by default the one in the folder that ``TOKENIZER_DIR`` names.

        The file has merge ranks, not probabilities, so a piece's probability falls with its
        rank, as that of words does.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        pieces, byte_ids, groups, rank = [], np.zeros(256, np.int32), {}, 0
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                pieces.append(bytes([int(piece[3:5], 16)]))
                byte_ids[pieces[-1][0]] = i
                continue
            special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            pieces.append(b"" if special else piece.replace("▁", " ").encode())
            if pieces[-1]:
                if b" " in pieces[-1].lstrip(b" ") or b"\n" in pieces[-1]:
                    raise ValueError("the vocabulary has pieces that cross words")
                rank += 1
                groups.setdefault(len(pieces[-1]), []).append((i, -np.log(rank + 10.0) - np.log(np.log(model.vocab_size()))))
        by_length = {}
        # Long pieces first: they are the likeliest, so sampling mostly stops at the first one.
        for length, found in sorted(groups.items(), reverse=True):
            keys = SpanHash(np.frombuffer(b"".join(pieces[i] for i, _ in found), np.uint8)).raw_windows(length)[::length]
            order = np.argsort(keys)
            marks = np.zeros(1 << _MARK_BITS, bool)
            marks[(keys >> np.uint64(64 - _MARK_BITS)).view(np.int64)] = True
            by_length[length] = (keys[order], np.array([i for i, _ in found], np.int32)[order], np.array([s for _, s in found])[order], marks)
        return cls(pieces, byte_ids, by_length)

    def decode(self, ids: list[int]) -> str:
        """The text that pieces spell."""
        return b"".join([self.pieces[i] for i in ids])[1:].decode()

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of pieces spell."""
        spelled = pa.array(self.pieces, pa.large_binary()).take(ids.flatten())
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(spelled).to_numpy(zero_copy_only=False)))).astype(np.int64)
        sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
        bounds = ends[np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)]
        filled = np.diff(bounds) > 0
        joined = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)[: ends[-1]]
        # Without the space that stands before every text.
        joined = np.delete(joined, bounds[:-1][filled])
        bounds -= np.concatenate(([0], np.cumsum(filled)))
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
        return texts.cast(pa.large_string()).cast(pa.string())


class Lattice:
    """The pieces that fit each place of some words, with the chance to go on with each."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary):
        n = len(data)
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(n)
        spans = SpanHash(data)
        places, ids, scores, sizes = [], [], [], []
        for length, (keys, piece, score, marks) in vocabulary.by_length.items():
            room = np.flatnonzero(left >= length)
            hashes = spans.raw_at(room, length)
            maybe = np.flatnonzero(marks[(hashes >> np.uint64(64 - _MARK_BITS)).view(np.int64)])
            room, hashes = room[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            places.append(room[hit])
            ids.append(piece[at[hit]])
            scores.append(score[at[hit]])
            sizes.append(np.full(int(hit.sum()), length))
        # Characters that are no piece themselves are written byte by byte.
        character = np.flatnonzero((data & 0xC0) != 0x80)
        length = np.diff(np.append(character, n))
        width = np.zeros(n, np.int64)
        width[character] = length
        known = np.zeros(n, bool)
        for at, size in zip(places, sizes, strict=True):
            if len(size) and size[0] <= 4:
                known[at] |= width[at] == size[0]
        spelled = np.flatnonzero(~np.repeat(known[character], length))
        places, ids = [*places, spelled], [*ids, vocabulary.byte_ids[data[spelled]]]
        scores, sizes = [*scores, np.full(len(spelled), BYTE_SCORE)], [*sizes, np.ones(len(spelled), np.int64)]
        # Put the pieces in order of their distance to the word's end, then of place; each list has a place once at most.
        count = np.zeros(n, np.int64)
        for at in places:
            count[at] += 1
        by_left = np.argsort(left.astype(np.min_scalar_type(int(left.max(initial=0)))), kind="stable")
        self.first = np.zeros(n, np.int64)
        self.first[by_left] = np.cumsum(count[by_left]) - count[by_left]
        self.last = self.first + count - 1
        free, total = self.first.copy(), int(count.sum())
        place, piece, score, size = np.empty(total, np.int64), np.empty(total, np.int32), np.empty(total), np.empty(total, np.int64)
        for at, *values in zip(places, ids, scores, sizes, strict=True):
            to = free[at]
            free[at] += 1
            place[to], piece[to], score[to], size[to] = at, *values
        left = left[place]
        # From the ends of the words backward: the log-probability of all ways to finish.
        to_end = np.zeros(n + 1)
        ends = np.zeros(n + 1, bool)
        ends[starts] = True
        steps = np.flatnonzero(np.concatenate(([True], left[1:] != left[:-1], [True])))
        new = np.concatenate(([True], place[1:] != place[:-1]))
        ways = np.zeros(len(place))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            onward = place[a:b] + size[a:b]
            ways[a:b] = score[a:b] + np.where(ends[onward], 0.0, to_end[onward])
            first = np.flatnonzero(new[a:b])
            to_end[place[a:b][first]] = np.logaddexp.reduceat(ways[a:b], first)
        self.log_chance = ways - to_end[place]
        self.piece, self.size = piece, size
        first = np.flatnonzero(new)
        running = np.cumsum(np.exp(self.log_chance))
        # The chance of all other pieces at the same place, as a sum, so that small ones are not rounded away.
        chance = np.exp(self.log_chance)
        self.other = np.zeros(len(place))
        for k in range(1, int(count.max(initial=0))):
            same = place[k:] == place[:-k]
            self.other[k:] += chance[:-k] * same
            self.other[:-k] += chance[k:] * same
        self.reached = running - np.repeat(np.concatenate(([0.0], running))[first], np.diff(np.append(first, len(place))))

    def draw(self, start: np.ndarray, end: np.ndarray, key: np.ndarray) -> Draw:
        """Sample one path for each word from ``start`` to ``end``; ``key`` decides each."""
        n = len(start)
        at, open_, log_p, code, steps = start.copy(), np.arange(n), np.zeros(n), np.zeros(n, np.uint64), []
        rest = np.zeros(n)
        while len(open_):
            key = mix(key + np.uint64(0x9E3779B97F4A7C15))
            chance = (key >> np.uint64(11)).astype(float) / (1 << 53)
            edge, last = self.first[at], self.last[at]
            while len(go := np.flatnonzero((self.reached[edge] <= chance) & (edge < last))):
                edge[go] += 1
            steps.append((open_, self.piece[edge]))
            rest[open_] += np.exp(log_p[open_]) * self.other[edge]
            log_p[open_] += self.log_chance[edge]
            code[open_] = mix(code[open_] + self.size[edge].astype(np.uint64))
            at = at + self.size[edge]
            more = at < end[open_]
            at, open_, key = at[more], open_[more], key[more]
        bounds = np.zeros(n + 1, np.int64)
        for word, _ in steps:
            bounds[word + 1] += 1
        bounds = np.cumsum(bounds)
        pieces = np.empty(bounds[-1], np.int32)
        for i, (word, piece) in enumerate(steps):
            pieces[bounds[word] + i] = piece
        return Draw(np.minimum(log_p, 0.0), rest, code, pieces, bounds)

    def departures(self, start: int, taken: Sequence[Draw]) -> list[tuple[float, list[int]]]:
        """The ways to leave all taken paths of a word: log-probability, and the places in the lattice up to there."""
        found, open_ = [], [(start, 0.0, [], [w.pieces.tolist() for w in taken])]
        while open_:
            at, log_p, before, paths = open_.pop()
            for edge in range(self.first[at], self.last[at] + 1):
                onward = [p for p in paths if p[len(before)] == self.piece[edge]]
                step = (log_p + self.log_chance[edge], [*before, edge])
                if not onward:
                    found.append(step)
                elif len(onward[0]) > len(step[1]):
                    open_.append((at + self.size[edge], *step, onward))
        return found

    def draw_other(self, start: int, end: int, key: int, taken: Sequence[Draw]) -> Draw:
        """Sample one path of a word among those not taken."""
        ways = self.departures(start, taken)
        log_p = np.array([p for p, _ in ways])
        edges = ways[int(np.argmax(log_p - np.log(-np.log(_uniform(key, len(ways))))))][1]
        at = start + int(self.size[edges].sum())
        pieces = self.piece[edges]
        if at < end:
            pieces = np.concatenate((pieces, self.draw(np.array([at]), np.array([end]), mix(np.array([key], np.uint64))).pieces))
        return self.follow(start, pieces)

    def follow(self, start: int, pieces: np.ndarray) -> Draw:
        """The path of a word with these pieces."""
        at, log_p, rest, code = start, 0.0, 0.0, np.zeros(1, np.uint64)
        for piece in pieces:
            edge = self.first[at] + int(np.flatnonzero(self.piece[self.first[at] : self.last[at] + 1] == piece)[0])
            rest += np.exp(log_p) * self.other[edge]
            log_p += self.log_chance[edge]
            code = mix(code + self.size[edge].astype(np.uint64))
            at += int(self.size[edge])
        return Draw(np.array([min(log_p, 0.0)]), np.array([rest]), code, pieces, np.array([0, len(pieces)]))


@dataclass
class Draw:
    """One path for each word: log-probability, the probability of all other paths, what tells it from them, and its pieces."""

    log_p: np.ndarray
    rest: np.ndarray
    code: np.ndarray
    pieces: np.ndarray
    bounds: np.ndarray

    def words(self, a: int, b: int) -> Draw:
        return Draw(self.log_p[a:b], self.rest[a:b], self.code[a:b], self.pieces[self.bounds[a] : self.bounds[b]], self.bounds[a : b + 1] - self.bounds[a])

    def replaced(self, at: int, word: Draw, start: Draw) -> Draw:
        """This path with another way to write one word, after the start of another path."""
        a, b = start.bounds[at], self.bounds[at + 1]
        pieces = np.concatenate((start.pieces[:a], word.pieces, self.pieces[b:]))
        log_p = np.concatenate((start.log_p[:at], word.log_p, self.log_p[at + 1 :]))
        rest = np.concatenate((start.rest[:at], word.rest, self.rest[at + 1 :]))
        code = np.concatenate((start.code[:at], word.code, self.code[at + 1 :]))
        return Draw(log_p, rest, code, pieces, np.concatenate((start.bounds[: at + 1], self.bounds[at + 1 :] + (a + len(word.pieces) - b))))


def _uniform(key: int, n: int) -> np.ndarray:
    return ((mix(np.uint64(key) + np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def distinct_paths(fresh: list[Draw], redraw, left, key: int) -> list[tuple[Draw, float, float]]:
    """Up to ``len(fresh)`` different paths of one text, sampled without replacement.

    ``fresh`` has independent paths; ``redraw(word, key, without)`` samples one word again, other than in the given ways, and
    ``left(word, without)`` is the probability that these ways leave. Returns each path
    with its log-probability and the logarithm of its chance to be among the samples.
    """
    root = -np.log(-np.log(_uniform(key, 1)[0]))
    heap: list[tuple] = [(-root, 0, None, 0, (), 0.0)]
    found, count, bound = [], 0, -np.inf
    while heap:
        value, _, parent, at, without, gone = heapq.heappop(heap)
        if len(found) == len(fresh):
            bound = -value
            break
        path, salt = fresh[len(found)], key + 1000 * (len(found) + 1)
        n = len(path.log_p)
        if parent is not None:
            word = path.words(at, at + 1)
            if any(word.code[0] == w.code[0] for w in without):
                word = redraw(at, salt, without)
            path = path.replaced(at, word, parent)
        before = np.concatenate(([0.0], np.cumsum(path.log_p)))
        found.append((path, float(before[-1])))
        if not n:
            continue
        # The rest of this set, by the first word that differs from the path just taken.
        rest = path.rest[at:].copy()
        if without:
            rest[0] -= gone
            if rest[0] < COARSE:
                rest[0] = left(at, (*without, path.words(at, at + 1)))
        with np.errstate(divide="ignore"):
            mass = before[at:-1] + np.log(rest)
        highest = -np.logaddexp(value, np.log(-np.log(_uniform(salt + 7, n - at))) - mass)
        for i in np.argsort(-highest, kind="stable")[: len(fresh) + 1 - len(found)]:
            if mass[i] > -np.inf:
                count += 1
                way = path.words(at + i, at + i + 1)
                kept = (*without, way) if i == 0 else (way,)
                heapq.heappush(heap, (-highest[i], count, path, int(at + i), kept, (gone if i == 0 else 0.0) + np.exp(path.log_p[at + i])))
    scores = []
    for path, log_p in found:
        x = log_p - bound
        scores.append((path, log_p, float(x if x < -30 else np.log(-np.expm1(-np.exp(min(x, 700.0)))))))
    return scores


def segment_block(block: Block, keys: np.ndarray, vocabulary: Vocabulary, samples: int) -> Iterator[tuple[int, int, Draw, float, float]]:
    """Text number, sample number, path, log-probability and log-inclusion for the texts of a block."""
    # SentencePiece writes a space before every text.
    starts = block.starts + np.arange(block.rows + 1)
    data = np.full(starts[-1], 32, np.uint8)
    inside = np.ones(len(data), bool)
    inside[starts[:-1]] = False
    data[inside] = block.data
    filled = np.diff(block.starts) > 0
    space, line = data == 32, data == 10
    begins = (space & ~np.concatenate(([False], space[:-1]))) | line | np.concatenate(([False], line[:-1]))
    begins[starts[:-1]] = True
    word = np.flatnonzero(begins)
    ends = np.append(word[1:], len(data))
    _, one, kind = np.unique(SpanHash(data).of(word, ends), return_index=True, return_inverse=True)
    size = (ends - word)[one]
    type_starts = np.concatenate(([0], np.cumsum(size)))
    lattice = Lattice(data[np.repeat(word[one] - type_starts[:-1], size) + np.arange(type_starts[-1])], type_starts, vocabulary)
    start, end = type_starts[kind], type_starts[kind + 1]
    first = np.searchsorted(word, starts)
    row = np.repeat(np.arange(block.rows), np.diff(first))
    seeds = mix(keys[row] + (np.arange(len(word)) - first[row]).astype(np.uint64))
    draws = [lattice.draw(start, end, mix(seeds + np.uint64(k))) for k in range(samples)]
    for i in range(block.rows):
        a, b = first[i], first[i + 1]
        if not filled[i]:
            b = a

        def redraw(at: int, salt: int, without: tuple, a: int = a) -> Draw:
            tries = 64
            keys = mix(np.uint64(salt % (1 << 63)) + np.arange(tries, dtype=np.uint64))
            many = lattice.draw(np.full(tries, start[a + at]), np.full(tries, end[a + at]), keys)
            other = np.flatnonzero(~np.isin(many.code, np.array([w.code[0] for w in without])))
            if len(other):
                return many.words(other[0], other[0] + 1)
            return lattice.draw_other(int(start[a + at]), int(end[a + at]), (salt + tries) % (1 << 63), without)

        def left(at: int, without: tuple, a: int = a) -> float:
            return float(sum(np.exp(p) for p, _ in lattice.departures(int(start[a + at]), without)))

        for k, (path, log_p, inclusion) in enumerate(distinct_paths([d.words(a, b) for d in draws], redraw, left, int(keys[i] >> np.uint64(1)))):
            yield i, k, path, log_p, inclusion


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES, seed: int = 11) -> DataFrame:
    """Distinct sampled tokenisations of every whole text.

    Returns ``doc_id``, ``sample`` from 0, ``pieces`` (vocabulary ids), ``log_prob`` (of the path among
    all paths of the text) and ``log_inclusion`` (logarithm of its chance to be among the
    samples, for weighting) and ``text``, decoded from the pieces. A text with fewer paths gets as many rows as it has; missing and
    empty texts have one path without pieces. Rows are seeded by ``doc_id``, by their text
    if it is missing; repeated rows are sampled alike and other columns ignored.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    texts = docs.select("doc_id", key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            for block in text_blocks(batch["text"]):
                rows = list(segment_block(block, keys[block.first : block.first + block.rows], vocabulary, samples))
                sizes = np.cumsum([0, *[len(r[2].pieces) for r in rows]]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate([r[2].pieces for r in rows])))
                where = pa.array([r[0] + block.first for r in rows], pa.int64())
                columns = [batch["doc_id"].take(where), pa.array([r[1] for r in rows], pa.int32()), pieces]
                columns += [pa.array([r[i] for r in rows], pa.float64()) for i in (3, 4)]
                columns.append(vocabulary.decode_lists(pieces))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "pieces", "log_prob", "log_inclusion", "text"])

    fields = [docs.schema["doc_id"], T.StructField("sample", T.IntegerType()), T.StructField("pieces", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(c, T.DoubleType()) for c in ("log_prob", "log_inclusion")]
    fields.append(T.StructField("text", T.StringType()))
    return texts.mapInArrow(run, T.StructType(fields))


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``sample`` and the ``text`` that the ``pieces`` of each row spell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["sample"], vocabulary.decode_lists(batch["pieces"])], ["doc_id", "sample", "text"])

    rows = df.select("doc_id", "sample", "pieces")
    return rows.mapInArrow(run, T.StructType([df.schema["doc_id"], df.schema["sample"], T.StructField("text", T.StringType())]))
