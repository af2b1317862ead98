"""Remove passages that stand earlier in the corpus, by prefix-free parsing.

A rolling hash marks trigger strings in the texts, and the triggers cut every text into
phrases. A phrase runs on for one passage length past its last start, so every
passage lies whole in the phrase where it starts, and equal passages always start in
phrases of the same trigger, equally far from it. The corpus thus becomes a parse, the
phrases in order, and a dictionary of distinct phrases, which is far smaller when texts
repeat. A trigger that occurs once ends the search for all passages of its phrase.

A phrase that occurred before repeats all its passages. What is left to find are
passages shared by different phrases of one trigger. For that the dictionary's phrases are
dealt out by the trigger and the bytes beside it, which equal passages share, in the order
of the corpus. Each task builds the suffix array of its phrases, in order of their first
``PASSAGE`` bytes, and of equal suffixes the one that comes first in the corpus stays. Only
phrases and ranges of starts travel between tasks, never single passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.bloom import likely_in
from saaspulse.llm.part_codes import spans as places
from saaspulse.llm.storage import stored
from saaspulse.llm.text_blocks import Block, SpanHash, mix, repeated, text_blocks

#: Bytes that two passages must share.
PASSAGE = 100
#: Bytes of a trigger string.
TRIGGER = 16
SIDE = (PASSAGE - TRIGGER) // 2
#: Longer texts are parsed in pieces of so many bytes, to bound memory.
PIECE = 1 << 22
#: Bytes of phrases whose suffixes a task orders together, unless one group has more.
ORDERED = 1 << 22
#: Suffixes that are ordered at a time, to bound memory.
RANKED = 1 << 17
_PLACE_BITS = 23
_RUN_BITS = 7  # a phrase has fewer than 128 starts, and its trigger stands fewer than 128 bytes behind the first
_RUN_MASK = (1 << _RUN_BITS) - 1
_SIDE_BITS = np.uint64(0xFFFF)


def _pieces(block: Block) -> Iterator[tuple[Block, int]]:
    """A long text in overlapping pieces, so that every passage lies in one; other blocks as they are."""
    if block.rows > 1 or len(block.data) <= PIECE:
        yield block, 0
        return
    for at in range(0, len(block.data), PIECE - PASSAGE + 1):
        if at == 0 or len(block.data) - at >= PASSAGE:
            data = block.data[at : at + PIECE]
            yield Block(block.first, data, np.array([0, len(data)])), at


def parse(block: Block) -> tuple[np.ndarray, ...]:
    """Phrases of a block: trigger hash, content hash, sides, text, first start, number of starts, and how far behind the first start the trigger stands.

    The trigger of a passage is its substring of ``TRIGGER`` bytes with the smallest hash,
    the first of equal ones. Neighbouring starts with the same trigger form a phrase.

    The rest of a passage lies left and right of the trigger, at least ``SIDE`` bytes of it on
    one side. ``sides`` has 16 bits of the hash of the trigger with as much on the left, and
    16 with as much on the right, so phrases that agree in neither share no passage. A side
    that no passage of the phrase covers so far gets bits that stand for the phrase alone.
    """
    none = np.zeros(0, np.int64)
    n = len(block.data) - PASSAGE + 1
    if n <= 0:
        return none.view(np.uint64), none.view(np.uint64), none, none, none, none, none
    spans = SpanHash(block.data)
    trigger = spans.windows(TRIGGER)
    # The smallest of all substrings of a passage, with its place in the low bits.
    low = np.uint64((1 << _PLACE_BITS) - 1)
    best = (trigger & ~low) | np.arange(len(trigger), dtype=np.uint64)
    width, span = PASSAGE - TRIGGER + 1, 1
    while span * 2 <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[: len(best) - (width - span)], best[width - span :])
    place = (best & low).astype(np.int64)
    row = np.repeat(np.arange(block.rows), np.diff(block.starts))[:n]
    valid = np.arange(n) + PASSAGE <= block.starts[row + 1]
    change = np.ones(n + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1]) | (row[1:] != row[:-1])
    bounds = np.flatnonzero(change)
    start, end = bounds[:-1], bounds[1:]
    keep = valid[start]
    start, end = start[keep], end[keep]
    at, phrase = place[start], spans.of(start, end + PASSAGE - 1)
    left, right = phrase & _SIDE_BITS, (phrase >> np.uint64(16)) & _SIDE_BITS
    wide = np.flatnonzero(at - start >= SIDE)
    left[wide] = spans.of(at[wide] - SIDE, at[wide] + TRIGGER) & _SIDE_BITS
    wide = np.flatnonzero(end - 1 + PASSAGE >= at + TRIGGER + SIDE)
    right[wide] = spans.of(at[wide], at[wide] + TRIGGER + SIDE) & _SIDE_BITS
    sides = (left | right << np.uint64(16)).astype(np.uint32).view(np.int32)
    return trigger[at], phrase, sides, row[start], start - block.starts[row[start]], end - start, at - start


def _parsed(texts: DataFrame) -> DataFrame:
    """The parse: one row for each phrase, with its document; ``run`` is its first start, the trigger's distance from it and the number of starts in one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in text_blocks(batch["text"]):
                for block, offset in _pieces(whole):
                    trigger, phrase, sides, row, start, n, lead = parse(block)
                    at = pa.array(row + block.first)
                    numbers = [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), pa.array(sides), pa.array(((start + offset) << _RUN_BITS | lead) << _RUN_BITS | n)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(at), batch["row"].take(at), *numbers], ["doc_id", "row", "trigger", "phrase", "sides", "run"])

    kinds = {"row": T.LongType(), "trigger": T.LongType(), "phrase": T.LongType(), "sides": T.IntegerType(), "run": T.LongType()}
    fields = [texts.schema["doc_id"], *[T.StructField(c, kind) for c, kind in kinds.items()]]
    return texts.mapInArrow(run, T.StructType(fields))


def _open_phrases(touched: DataFrame) -> DataFrame:
    """The phrases that are to be compared, each cut in two where its passages change from one side of the trigger to the other.

    ``group`` is a hash of the trigger with the bytes on that side, which equal passages share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["phrases"]
            ends = np.concatenate(([0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))))
            start, n, lead, left, right = (found.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "lead", "left", "right"))
            for block in text_blocks(batch["text"]):
                part = slice(ends[block.first], ends[block.first + block.rows])
                row = np.repeat(np.arange(block.rows), np.diff(ends[block.first : block.first + block.rows + 1]))
                begin = block.starts[row] + start[part]
                end, trigger = begin + n[part], begin + lead[part]
                change = np.clip(trigger - SIDE + 1, begin, end)  # from here on the passages hold more on the right
                spans = SpanHash(block.data)
                for low, high, use, before, behind in ((begin, change, left[part], SIDE, 0), (change, end, right[part], 0, SIDE)):
                    use = use & (low < high)
                    low, high, at, of = low[use], high[use], trigger[use], row[use]
                    where = pa.array(of + block.first)
                    group = spans.of(at - before, at + TRIGGER + behind).view(np.int64)
                    size = high - low + PASSAGE - 1
                    content = block.data[places(low, size)].tobytes()
                    offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
                    texts = pa.Array.from_buffers(pa.binary(), len(low), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
                    columns = [batch["doc_id"].take(where), batch["row"].take(where), pa.array(group), pa.array(low - block.starts[of]), texts]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "group", "start", "content"])

    fields = [touched.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("row", "group", "start")]]
    return touched.mapInArrow(run, T.StructType([*fields, T.StructField("content", T.BinaryType())]))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte on as a number that sorts like them, without a copy."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,))


def suffix_ranks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order of the suffixes from these starts by their first ``PASSAGE`` bytes; equal ones have the same number.

    The suffix array is refined by eight bytes at a time. Only suffixes that still equal
    another one are read on, and bytes where no suffix starts take no room.
    """
    words, rank, tied = _words(data), np.zeros(len(starts), np.int64), np.arange(len(starts))
    for ahead in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
        if not len(tied):
            break
        word, before = words[starts[tied] + ahead].astype(np.uint64), rank[tied]
        order = np.lexsort((word, before))
        tied, word, before = tied[order], word[order], before[order]
        old, new = np.ones(len(tied), bool), np.ones(len(tied) + 1, bool)
        old[1:] = before[1:] != before[:-1]
        new[1:-1] = old[1:] | (word[1:] != word[:-1])
        place = np.arange(len(tied))
        rank[tied] = before + np.maximum.accumulate(place * new[:-1]) - np.maximum.accumulate(place * old)
        tied = tied[~(new[:-1] & new[1:])]
    return rank


def _stand_earlier(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the passage from each start equals one from a start before it.

    Suffixes are ordered in parts of about ``RANKED``; equal ones are in the same part.
    """
    parts = len(starts) // RANKED + 1
    part = mix(_words(data)[starts].astype(np.uint64)) % np.uint64(parts)
    earlier = np.zeros(len(starts), bool)
    for i in range(parts):
        chosen = np.flatnonzero(part == i)
        earlier[chosen] = repeated(suffix_ranks(data, starts[chosen]))[1]
    return earlier


def _repeated_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of starts whose passages stand in an earlier row; rows of one group come together, in order of the corpus."""

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        content = rows["content"].combine_chunks()
        sizes = pc.binary_length(content).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer(b"".join(content.to_pylist()), np.uint8)
        n = sizes - PASSAGE + 1
        row = np.repeat(np.arange(len(n)), n)
        at = places(np.cumsum(sizes) - sizes, n)
        again = np.concatenate(([False], _stand_earlier(data, at), [False]))
        joined = again[1:-1] & again[:-2]
        joined[1:] &= row[1:] == row[:-1]
        first = np.flatnonzero(again[1:-1] & ~joined)
        ends = np.flatnonzero(again[1:-1] & ~np.concatenate((joined[1:], [False]))) + 1
        start = rows["start"].to_numpy()[row[first]] + first - (np.cumsum(n) - n)[row[first]]
        return pa.RecordBatch.from_arrays([rows["row"].combine_chunks().take(pa.array(row[first])), pa.array(start), pa.array(ends - first)], ["row", "start", "n"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch["content"].nbytes
        if size > ORDERED:
            rows = pa.Table.from_batches(waiting)
            group = rows["group"].to_numpy()
            whole = int(np.flatnonzero(group != group[-1])[-1]) + 1 if (group != group[-1]).any() else 0
            if whole:
                yield ranges(rows.slice(0, whole))
                waiting, size = rows.slice(whole).to_batches(), rows.slice(whole)["content"].nbytes
    if waiting and size:
        yield ranges(pa.Table.from_batches(waiting))


def _gaps(starts: list[dict]) -> list[tuple[int, int]]:
    """Byte ranges that the passages from these starts cover, joined where they touch."""
    gaps: list[tuple[int, int]] = []
    for begin, end in sorted((s["start"], s["start"] + s["n"] + PASSAGE - 1) for s in starts):
        if gaps and begin <= gaps[-1][1]:
            gaps[-1] = (gaps[-1][0], max(end, gaps[-1][1]))
        else:
            gaps.append((begin, end))
    return gaps


def _cut(text: bytes, gaps: list[tuple[int, int]]) -> bytes:
    """What is left of a text without the given ranges."""
    bounds = [0, *[b for gap in gaps for b in gap], len(text)]
    return b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))


def _whole_characters(text: bytes, gaps: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges without characters that they cover in part."""
    inner = []
    for begin, end in gaps:
        while begin < end and text[begin] & 0xC0 == 0x80:
            begin += 1
        while end > begin and end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        inner.append((begin, end))
    return inner


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts in zip(batch["text"].cast(pa.binary()), batch["starts"], strict=True):
            data, gaps = text.as_py(), _gaps(starts.as_py())
            digest = hashlib.sha256(_cut(data, gaps)).hexdigest()
            rows.append((sum(b - a for a, b in gaps), len(gaps), digest, _cut(data, _whole_characters(data, gaps)).decode()))
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _with_row(docs: DataFrame) -> DataFrame:
    """Add ``row``, which tells documents apart: the key if it is a number, or a hash with the text where it is not, is missing or is repeated."""
    again = docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count(F.lit(1)).alias("_times")).where("_times > 1 OR _id IS NULL")
    joined = docs.join(stored(again, "repeated_keys"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    if isinstance(docs.schema["doc_id"].dataType, T.IntegralType):
        row = F.when(F.col("_times").isNull(), F.col("doc_id").cast("long")).otherwise(row)
    return joined.withColumn("row", row).drop("_id", "_times")


def repeats_removed(keyed: DataFrame) -> DataFrame:
    """The documents that lose text: ``row``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept_text``.

    Takes ``doc_id``, ``text`` and ``row``. The counts and the hash are exact to the byte;
    ``kept_text`` keeps characters whole.
    """
    texts = keyed.select("doc_id", "row", F.coalesce("text", F.lit("")).alias("text"))
    by_phrase = Window.partitionBy("trigger", "phrase")
    by_left = Window.partitionBy("trigger", F.col("sides").bitwiseAND(F.lit(0xFFFF)))
    by_right = Window.partitionBy("trigger", F.shiftrightunsigned("sides", 16))

    def several(window) -> Column:
        return F.min("phrase").over(window) != F.max("phrase").over(window)

    # One shuffle by trigger serves all of this. A document spreads over its many triggers, so groups
    # of copies do too.
    at = F.struct(F.col("doc_id").isNull().alias("keyless"), "doc_id", "row", "run")
    compared = _parsed(texts).repartition("trigger").select(
        "row",
        F.shiftright("run", 2 * _RUN_BITS).alias("start"),
        F.col("run").bitwiseAND(F.lit(_RUN_MASK)).cast("int").alias("n"),
        F.shiftright("run", _RUN_BITS).bitwiseAND(F.lit(_RUN_MASK)).cast("int").alias("lead"),
        (F.min(at).over(by_phrase) == at).alias("first"),
        several(by_left).alias("left"),
        several(by_right).alias("right"),
    )
    found = stored(compared.where("NOT first OR left OR right"), "repeated_phrases")
    is_open = [(F.col("first") & F.col(side)).alias(side) for side in ("left", "right")]
    phrases = F.collect_list(F.struct("start", "n", "lead", *is_open)).alias("phrases")
    by_text = stored(found.groupBy("row").agg(phrases), "phrases_by_text")
    touched = stored(texts.where(likely_in(by_text.select("row"), F.col("row"))).join(by_text, "row"), "touched_texts")
    dealt = _open_phrases(touched).repartition("group")
    ordered = dealt.sortWithinPartitions("group", F.col("doc_id").isNull(), "doc_id", "row", "start")
    again = ordered.mapInArrow(_repeated_starts, "row long, start long, n long")
    starts = found.where("NOT first").select("row", "start", "n").union(again)
    by_row = starts.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("starts"))
    return touched.select("row", "text").join(by_row, "row").mapInArrow(
        _without_repeats, "row long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )


def measure_repeats(docs: DataFrame) -> DataFrame:
    """What every document loses when passages that stand earlier in the corpus are removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken ranges removed) and
    ``kept_sha256`` of the bytes that stay. Earlier means in a smaller ``doc_id`` or further
    ahead in the same text; documents without a key come last. Different texts under one
    key count as documents of their own, identical rows as one. Missing and short texts lose
    nothing.
    """
    text, docs = F.coalesce("text", F.lit("")), _with_row(docs.select("doc_id", "text"))
    sizes = docs.select("doc_id", "row", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("sha256"))
    removed = stored(repeats_removed(docs).drop("kept_text").dropDuplicates(["row"]), "removed")
    none = F.lit(0).cast("long")
    return sizes.join(removed, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; other columns stay as they are."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = _with_row(docs.select("doc_id", "text", whole))
    removed = stored(repeats_removed(keyed).select("row", "kept_text").dropDuplicates(["row"]), "removed")
    cut = F.when(F.col("kept_text").isNotNull(), F.col("kept_text")).otherwise(F.col("doc.text"))
    changed = likely_in(removed.select("row"), F.col("row"))
    joined = keyed.where(changed).select("row", "doc").join(removed, "row", "left").select("doc", cut.alias("cut"))
    every = joined.union(keyed.where(~changed).select("doc", "doc.text"))
    return every.select(*[F.col("cut").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
