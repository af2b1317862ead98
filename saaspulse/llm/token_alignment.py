"""Which tokens of one tokenizer stand for which tokens of another.

Every whole text is cut into parts that both tokenizers treat apart, which are mostly single
words. Parts repeat, so each distinct one is encoded and aligned once: the bytes where tokens of
both end cut it into groups, and within a group every token of one side is linked to every one
of the other.

How many documents hold a link is counted for the whole corpus. A run of documents keeps one
list of the links it met, numbered in order, and its documents refer to these numbers. So
links are counted and their counts are brought back once for each run, not for each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.part_codes import AT_ONCE, BREAKS, LATIN, SIGNS, TOGETHER, cut, large_texts, portions, spans, sums
from saaspulse.llm.storage import stored

#: Bytes of text and distinct parts after which a run of documents ends.
RUN_BYTES, RUN_PARTS = 32 << 20, 1 << 19
#: A word that any part may follow, because texts are cut after it.
_WORD = " x"
_NONE = np.zeros(0, np.int64)
#: The lower half of a number that holds two.
_LOW = (1 << 32) - 1


@dataclass(frozen=True)
class Tokens:
    """One tokenizer: how it encodes a text that starts with a space, the bytes of each id, and signs and white space that begin new parts."""

    encode: Callable[[str], list[int]]
    content: list[bytes]
    sizes: np.ndarray
    breaks: bytes = BREAKS
    signs: bytes = SIGNS

    def ids(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts, one after the other, and how many each has: none if their bytes are not the part's."""
        text = _WORD + _WORD.join(parts)
        ids = self.encode(text)
        if b"".join(map(self.content.__getitem__, ids)) != text.encode():
            if len(parts) == 1:
                return _NONE, np.zeros(1, np.int64)
            ids, sizes = zip(*[self.ids([part]) for part in parts])
            return np.concatenate(ids), np.concatenate(sizes)
        ids, lengths = np.array(ids), np.array([len(part.encode()) for part in parts])
        ends, part_ends = np.cumsum(self.sizes[ids]), np.cumsum(lengths + len(_WORD))
        first, last = (np.searchsorted(ends, at, "right") for at in (part_ends - lengths, part_ends))
        return ids[spans(first, last - first)], last - first


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be printed, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@lru_cache(1)
def _byte_level(definition: str) -> Tokens:
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_str(definition), _byte_letters()
    tokenizer.encode_special_tokens = True
    special = tokenizer.get_added_tokens_decoder()
    names = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    content = [n.encode() if i in special else bytes(letters[c] for c in n) for i, n in enumerate(names)]
    return Tokens(lambda text: tokenizer.encode(text, add_special_tokens=False).ids, content, np.array([len(c) for c in content]))


@lru_cache(1)
def _pieces(model: bytes) -> Tokens:
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    names = [tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())]
    content = [bytes([int(n[3:5], 16)]) if tokenizer.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    plain = [n.replace("▁", " ") for i, n in enumerate(names) if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i))]
    pairs = {pair for n in plain for pair in zip(n, n[1:])}
    joined = {y.encode() for x, y in pairs if re.match(f"[{LATIN}]", x) or (y.isspace() and not x.isspace())}
    breaks, signs = (bytes(b for b in some if bytes([b]) not in joined) for some in (BREAKS, SIGNS))
    # The tokenizer puts the first space before the text itself.
    return Tokens(lambda text: tokenizer.encode(text[1:]), content, np.array([len(c) for c in content]), breaks, signs)


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else _NONE


def _joined(values: pa.Array, sizes: np.ndarray, sign: str) -> pa.Array:
    """Join each run of strings into one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values), sign)


class _Run:
    """The distinct parts and links of a run of documents."""

    def __init__(self, first: Tokens, second: Tokens):
        self.first, self.second = first, second
        self.known: dict[str, int] = {}
        self.links: dict[int, int] = {}
        self.texts: list[str] = []
        #: Tokens of both sides and groups of each part, its number of links, and these with how often each occurs.
        self.measures, self.sizes, self.link, self.times = np.zeros((3, 0), np.int64), _NONE, _NONE, _NONE
        self.documents = _NONE
        self.bytes = 0

    def _encoded(self, tokens: Tokens, parts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = zip(*map(tokens.ids, parts))
        return np.concatenate(ids), np.concatenate(sizes)

    def _align(self, parts: list[str]) -> None:
        """Encode new parts, cut them into groups and note their links, with how often each occurs."""
        # White space at the end of a text would join the next part.
        inner, last = [p for p in parts if not p[-1].isspace()], [p for p in parts if p[-1].isspace()]
        together = [inner[i : i + TOGETHER] for i in range(0, len(inner), TOGETHER)] + [[p] for p in last]
        self.known.update(zip(inner + last, range(len(self.known), len(self.known) + len(parts))))
        (a, n_a), (b, n_b) = self._encoded(self.first, together), self._encoded(self.second, together)
        whole = (n_a > 0) & (n_b > 0)
        a, b, n_a, n_b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)], n_a * whole, n_b * whole

        _, at_a, at_b = np.intersect1d(np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b]), assume_unique=True, return_indices=True)
        size_a, size_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        n_groups = np.diff(np.searchsorted(at_a, np.cumsum(n_a)), prepend=0)
        sides = [_joined(pa.array(ids).cast(pa.string()), sizes, ",") for ids, sizes in ((a, size_a), (b, size_b))]
        self.texts.extend(_joined(pc.binary_join_element_wise(*sides, "|"), n_groups, ";").to_pylist())

        group = np.arange(len(at_a))
        (of_a, often_a), (of_b, often_b) = (_totals((np.repeat(group, n) << 32) + ids, np.ones(len(ids), np.int64)) for ids, n in ((a, size_a), (b, size_b)))
        partners = np.bincount(of_b >> 32, minlength=len(group))
        partners, starts = partners[of_a >> 32], (np.cumsum(partners) - partners)[of_a >> 32]
        left, right = np.repeat(np.arange(len(of_a)), partners), spans(starts, partners)
        pairs, place = np.unique(((of_a[left] & _LOW) << 32) + (of_b[right] & _LOW), return_inverse=True)
        number = np.array([self.links.setdefault(pair, len(self.links)) for pair in pairs.tolist()], np.int64)
        part = np.repeat(np.arange(len(parts)), n_groups)[of_a[left] >> 32]
        held, times = _totals((part << 32) + number[place], often_a[left] * often_b[right])

        self.measures = np.concatenate((self.measures, [n_a, n_b, n_groups]), axis=1)
        self.sizes = np.concatenate((self.sizes, np.bincount(held >> 32, minlength=len(parts))))
        self.link, self.times = np.concatenate((self.link, held & _LOW)), np.concatenate((self.times, times))
        self.documents = np.concatenate((self.documents, np.zeros(len(self.links) - len(self.documents), np.int64)))

    def add(self, texts: pa.LargeStringArray, digest: bool) -> list[pa.Array]:
        """Numbers of tokens, groups and links of documents, their groups, their links and how often they hold each."""
        spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        breaks, signs = (bytes(set(x) & set(y)) for x, y in ((self.first.breaks, self.second.breaks), (self.first.signs, self.second.signs)))
        parts = cut(pc.if_else(pc.equal(texts, ""), texts, spaced), breaks, signs)
        self.bytes += pc.sum(pc.binary_length(texts)).as_py() or 0
        names = parts.distinct.to_pylist()
        if new := [name for name in names if name not in self.known]:
            self._align(new)
        number = np.array([self.known[name] for name in names], np.int64)[parts.number]
        n_parts = np.diff(parts.starts)
        whole = sums(self.measures[0][number] == 0, parts.starts) == 0
        number, n_parts = number[np.repeat(whole, n_parts)], n_parts * whole
        ends = np.concatenate(([0], np.cumsum(n_parts)))

        rows = np.arange(len(texts))
        held, often = _totals((np.repeat(rows, n_parts) << 32) + number, np.ones(len(number), np.int64))
        part, row = held & _LOW, held >> 32
        sizes = self.sizes[part]
        at = spans((np.cumsum(self.sizes) - self.sizes)[part], sizes)
        held, times = _totals((np.repeat(row, sizes) << 32) + self.link[at], self.times[at] * np.repeat(often, sizes))
        link = held & _LOW
        self.documents += np.bincount(link, minlength=len(self.documents))
        starts = np.searchsorted(held, np.arange(len(texts) + 1) << 32)

        groups = [";".join(map(self.texts.__getitem__, number[i:j].tolist())) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]
        if digest:
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        measures = [*[sums(m[number], ends) for m in self.measures], sums(times, starts)]
        lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values, of)) for values, of in ((link, pa.int32()), (times, pa.int64()))]
        return [*map(pa.array, measures), pa.array(groups, pa.string()), *lists]


_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def align_documents(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, digest: bool = False) -> DataFrame:
    """Align the tokens of every whole text under a byte-level tokenizer (A) and a piece tokenizer (B).

    A encodes a space and the text, B the text, to which it adds the space itself. Special
    tokens named in a text are plain text. Without files, those of the folder ``TOKENIZER_DIR``
    are taken. Each document has a row with ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, its ``groups`` as ``a1,a2|b1;a3|b2,b3`` (or their SHA-256 with ``digest``), its ``run``,
    ``links`` (numbers within the run) and ``times`` (how often it holds each). Each run has one
    more row without document, with its ``pairs`` (id of A times 2**32, plus id of B) in order of
    their numbers, and the ``documents`` that hold each. Texts that are null or empty, or that a
    tokenizer cannot give back byte by byte, have no tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(definition), _pieces(model)
        now, number = _Run(first, second), TaskContext.get().partitionId() << 32

        def links_of_run() -> Iterator[pa.RecordBatch]:
            if now.links:
                values = [number, None, 0, 0, 0, 0, "", [], [], np.array(list(now.links)), now.documents, False]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], schema.names)

        for rows in portions(batches, AT_ONCE):
            kind, n = rows.schema.field("doc_id").type, len(rows)
            types = [pa.int64(), kind, *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3, pa.bool_()]
            no_links = [pa.array([[]] * n, pa.list_(pa.int64()))] * 2
            columns = [pa.array([number] * n), rows["doc_id"].combine_chunks(), *now.add(large_texts(rows["text"]), digest), *no_links, pa.array([True] * n)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)
            if now.bytes > RUN_BYTES or len(now.known) > RUN_PARTS:
                yield from links_of_run()
                now, number = _Run(first, second), number + 1
        yield from links_of_run()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measures = [T.StructField(m, T.LongType()) for m in _MEASURES]
    lists = [T.StructField(n, T.ArrayType(t)) for n, t in (("links", T.IntegerType()), *[(n, T.LongType()) for n in ("times", "pairs", "documents")])]
    fields = [T.StructField("run", T.LongType()), texts.schema["doc_id"], *measures, T.StructField("groups", T.StringType()), *lists]
    schema = T.StructType([*fields, T.StructField("is_document", T.BooleanType())])
    return texts.mapInArrow(run, schema)


def _run_links(aligned: DataFrame) -> DataFrame:
    """``run``, ``link`` (its number), ``pair`` and ``documents`` of every link that a run met."""
    runs = aligned.where("not is_document").select("run", F.posexplode(F.arrays_zip("pairs", "documents")).alias("link", "_of"))
    return runs.select("run", "link", F.col("_of.pairs").alias("pair"), F.col("_of.documents").alias("documents"))


def count_links(aligned: DataFrame) -> DataFrame:
    """How many documents hold each ``pair`` of ids, and whether no other partner of its first id is in more (``best``)."""
    counts = _run_links(aligned).where("documents > 0").groupBy("pair").agg(F.sum("documents").alias("count"))
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    return counts.select("pair", "count", (F.col("count") == F.max("count").over(of_first)).alias("best"))


def _scored(documents: pa.Table, links: pa.Table) -> pa.Table:
    """Sum the counts of a run's links over each of its documents."""
    link = links["link"].to_numpy()
    count, best = np.zeros((2, link.max(initial=-1) + 1), np.int64)
    count[link], best[link] = links["count"].to_numpy(), links["best"].to_numpy()
    held, times = documents["links"].combine_chunks(), documents["times"].combine_chunks()
    ends, number, often = held.offsets.to_numpy(), held.values.to_numpy(), times.values.to_numpy()
    sums = [np.concatenate(([0], np.cumsum(v[number] * often)))[ends] for v in (best, count)]
    kept = documents.select(["doc_id", *_MEASURES, "groups"])
    for name, total in zip(("n_best", "count_sum"), sums):
        kept = kept.append_column(name, pa.array(np.diff(total), pa.int64()))
    return kept


def score_alignments(aligned: DataFrame) -> DataFrame:
    """Add to every document how usual its links are in the corpus.

    ``n_best`` counts the links whose pair is in as many documents as any pair with the same
    first id, ``count_sum`` adds up the documents of all its links' pairs. ``aligned`` is read
    several times and should be stored.
    """
    links = _run_links(aligned).join(count_links(aligned), "pair").select(F.col("run").alias("of_run"), "link", "count", "best")
    documents = aligned.where("is_document").select("run", "doc_id", *_MEASURES, "groups", "links", "times")
    kept = [documents.schema[c] for c in ("doc_id", *_MEASURES, "groups")]
    schema = T.StructType([*kept, *[T.StructField(c, T.LongType()) for c in ("n_best", "count_sum")]])
    return documents.groupBy("run").cogroup(links.groupBy("of_run")).applyInArrow(_scored, schema)


def align_and_score(docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, digest: bool = False) -> DataFrame:
    """Align every document and score its links; see :func:`align_documents` and :func:`score_alignments`."""
    return score_alignments(stored(align_documents(docs, byte_level_file, piece_file, digest), "token_alignments"))
