"""Find near-duplicate documents: sketches propose pairs, full sets confirm them.

A document is the set of its runs of a few words. Its sketch has ``BINS`` places, filled by
fast similarity sketching: in each round every element is hashed to one place with a
value that grows with the round, and each place keeps its smallest value. Large sets fill
all places in a round or two; from round ``BINS`` on, each round fills one given place, so
no place stays empty. Two sketches agree at a place as often as the sets are alike.

Places are joined into bands. Documents that share a band are candidates, and become
linked only if their full sets are similar enough. A task compares all documents of a band's
group at once: it multiplies the matrix of documents by elements with itself, which gives
every intersection, and hands on one link for each document that it ties to others.

Groups are taken in turns, and components merged in between. First each document meets only
the largest of its groups, which ties most copies together. Then only groups that still hold
several components are compared. A group too large for one task is cut into blocks: each
block is compared within itself, and afterwards the documents outside the group's largest
component meet all blocks. So no pair that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.bloom import likely_in
from saaspulse.llm.components import connected_components
from saaspulse.llm.storage import stored
from saaspulse.llm.text_blocks import LOWER, SPACE, Block, SpanHash, mix, repeated, text_blocks

BINS = 128
#: Chance that two documents just similar enough share no band.
MISSED = 1e-6
#: Documents that a task compares with each other, on average, and elements it looks at together.
BLOCK, _COLUMNS = 1024, 4096
_EMPTY = np.uint64((1 << 64) - 1)
_STEP = 0xD6E8FEB86659FD93


def band_rows(similarity: float) -> int:
    """The most places for each band that keep the chance of a missed pair below ``MISSED``."""
    fits = [r for r in range(1, BINS + 1) if (1 - similarity**r) ** (BINS // r) <= MISSED]
    if not fits:
        raise ValueError("the similarity is too low for sketches of this size")
    return max(fits)


def shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word runs, and the text each belongs to, in order of texts.

    A text with fewer words has one run, its whole sequence.
    """
    data = LOWER[block.data]
    begin, end, row = block.runs(~SPACE[data])
    word = SpanHash(data).of(begin, end)
    length = np.minimum(np.bincount(row, minlength=block.rows), words)
    first_of_row = np.searchsorted(row, np.arange(block.rows))
    whole = np.flatnonzero(np.concatenate((row[words - 1 :], np.full(min(words - 1, len(row)), -1))) == row)
    short = first_of_row[(length > 0) & (length < words)]
    start = np.sort(np.concatenate((whole, short)))
    run = np.zeros(len(start), np.uint64)
    for k in range(words):
        inside = length[row[start]] > k
        run[inside] = mix(run[inside] + word[start[inside] + k] + np.uint64(k))
    of = row[start]
    new = ~repeated(run ^ mix(of.astype(np.uint64) + np.uint64(1)))[1]
    return run[new], of[new]


def sketch(elements: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Similarity sketches of the sets of elements with the same row number."""
    places = np.full(rows * BINS, _EMPTY)
    for i in range(2 * BINS):
        if not len(elements):
            break
        x = mix(elements + np.uint64(i * _STEP % (1 << 64)))
        at = (x & np.uint64(BINS - 1)).astype(np.int64) if i < BINS else i - BINS
        np.minimum.at(places, row * BINS + at, np.uint64(i << 56) | (x >> np.uint64(8)))
        missing = (places.reshape(rows, BINS) == _EMPTY).any(1)[row]
        elements, row = elements[missing], row[missing]
    return places.reshape(rows, BINS)


def _bands(sketches: np.ndarray, size: int) -> np.ndarray:
    count = BINS // size
    parts = sketches[:, : count * size].reshape(len(sketches), count, size)
    band = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(size):
        band = mix(band + parts[:, :, k])
    return band


def _set_hash(elements: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each whole set, whatever the order of its elements."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements + np.uint64(_STEP)), dtype=np.uint64)))
    bounds = np.searchsorted(row, np.arange(rows + 1))
    return mix(total[bounds[1:]] - total[bounds[:-1]])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Numbers cut into one list for each row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(values.view(np.int64)))


def sketch_documents(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """``doc_id``, the text's hash as ``text_key``, ``n_shingles``, the hash of the whole set as ``node``, and its ``bands`` (none for an empty set)."""
    size = band_rows(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                elements, row = shingles(block, words)
                n = np.bincount(row, minlength=block.rows)
                bands = _bands(sketch(elements, row, block.rows)[n > 0], size)
                node = _set_hash(elements, row, block.rows).view(np.int64)
                columns = [batch["text_key"].slice(block.first, block.rows), pa.array(n.astype(np.int64)), pa.array(node), _lists(bands.ravel(), (n > 0) * (BINS // size))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, block.rows), *columns], ["doc_id", "text_key", "n_shingles", "node", "bands"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    fields = [texts.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in ("text_key", "n_shingles", "node")]]
    return texts.mapInArrow(run, T.StructType([*fields, T.StructField("bands", T.ArrayType(T.LongType()))]))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``node`` and the full set of every document, as ``elements``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                elements, row = shingles(block, words)
                node = _set_hash(elements, row, block.rows).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(node), _lists(elements, np.bincount(row, minlength=block.rows))], ["node", "elements"])

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "node long, elements array<long>")


def _ties(elements: pa.ListArray, similarity: float) -> np.ndarray:
    """For each set, the first one that similar sets tie it to."""
    ends, n = elements.offsets.to_numpy(), len(elements)
    row, sizes = np.repeat(np.arange(n), np.diff(ends)), np.diff(ends)
    _, column, holders = np.unique(elements.values.to_numpy()[ends[0] : ends[-1]], return_inverse=True, return_counts=True)
    common = np.cumsum(holders > 1) - 1
    held = holders[column] > 1
    row, column = row[held], common[column[held]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)  # whole numbers, exact up to 2**24
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        low, high = np.searchsorted(column, (start, start + _COLUMNS))
        part = np.zeros((n, _COLUMNS), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        shared += part @ part.T
    shared = shared.astype(np.int64)
    alike = 1000 * shared >= round(1000 * similarity) * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(alike, True)
    first, now = None, np.arange(n)
    while first is None or (first != now).any():
        first = now
        now = np.where(alike, first, n).min(1)
        now = np.minimum(now, now[now])
    return first


def _links(tasks: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare the sets of the nodes in each ``task``; each node is tied to one other of its component."""

    def run(rows: pa.Table) -> pa.Table:
        node = rows["node"].to_numpy()
        first = _ties(rows["elements"].combine_chunks(), similarity)
        tied = node[first] != node
        return pa.Table.from_arrays([pa.array(node[tied]), pa.array(node[first][tied])], ["a", "b"])

    return tasks.join(sets, "node").groupBy("task").applyInArrow(run, "a long, b long")


def _blocks(node: Column, size: Column) -> tuple[Column, Column]:
    """How many blocks documents are cut into, and the block of each."""
    count = F.ceil(size / BLOCK)
    return count, F.pmod(F.xxhash64(node), count)


def _with_components(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the groups that hold several components, with theirs; of groups with the same members, one."""
    known = groups.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    held = [F.count(F.lit(1)).alias("held"), *[F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"members_{seed}") for seed in (1, 2)]]
    of_band = known.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), *held)
    mixed = of_band.where("low < high").groupBy("low", "high", "held", "members_1", "members_2").agg(F.min("band").alias("band"))
    return stored(known.join(mixed.select("band"), "band", "left_semi"), "mixed_groups")


def _across_blocks(groups: DataFrame) -> DataFrame:
    """Tasks in which the documents outside a large group's main component meet all blocks of the group."""
    counts = groups.groupBy("band", "component").agg(F.count(F.lit(1)).alias("held"))
    main = counts.groupBy("band").agg(F.max(F.struct("held", "component")).alias("main"), F.sum("held").alias("all"))
    rows = groups.join(main.select("band", "main.component", (F.col("all") - F.col("main.held")).alias("outside")).withColumnRenamed("component", "main"), "band")
    blocks, block = _blocks(F.col("node"), F.col("size"))
    parts, part = _blocks(F.col("node"), F.col("outside"))
    zero = F.lit(0).cast("long")
    inside = rows.select("node", "band", block.alias("block"), F.explode(F.sequence(zero, parts - 1)).alias("part"))
    outside = rows.where("component != main").select("node", "band", F.explode(F.sequence(zero, blocks - 1)).alias("block"), part.alias("part"))
    return inside.union(outside).distinct().select("node", F.xxhash64("band", "block", "part").alias("task"))


def _components(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of every document that links tie to a smaller one."""
    largest = groups.groupBy("node").agg(F.max(F.struct("size", "band")).alias("of")).select("node", "of.size", "of.band")

    def within(members: DataFrame) -> DataFrame:
        return members.select("node", F.xxhash64("band", _blocks(F.col("node"), F.col("size"))[1]).alias("task"))

    labels = connected_components(_links(within(largest), sets, similarity))
    mixed = _with_components(groups, labels)
    labels = connected_components(labels.toDF("a", "b").union(_links(within(mixed), sets, similarity)))
    large = mixed.where(F.col("size") > BLOCK).select("band", "node", "size")
    if large.isEmpty():
        return labels
    tasks = _across_blocks(_with_components(large, labels))
    return connected_components(labels.toDF("a", "b").union(_links(tasks, sets, similarity)))


def link_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Near-duplicate component of every document.

    Returns ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest
    ``doc_id`` that links reach, its own included), ``kept`` and the text's hash as ``text_key``.
    Each component keeps one document: the one with the smallest ``doc_id``, of several under
    that key, or if none has a key, the one with the smallest ``text_key``.
    Words are runs without white space, in lower case (A-Z only). Documents without words
    are linked with nothing and kept. Rows that repeat a key are compared by their texts;
    identical rows are kept or dropped alike.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(sketch_documents(docs, words, similarity), "sketches")
    order = F.struct(F.col("doc_id").isNull().alias("no_key"), "doc_id", "text_key")
    nodes = stored(
        sketches.where("n_shingles > 0").groupBy("node").agg(F.min(order).alias("best"), F.first("bands").alias("bands")),
        "distinct_sets",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = stored(members.join(sizes, "band"), "band_groups")
    asked = groups.select("node").distinct().join(nodes.select("node", F.col("best.doc_id").alias("asked_id")), "node")
    asked = stored(asked.select("asked_id"), "compared_ids")
    likely = docs.where(F.col("doc_id").isNull() | likely_in(asked, F.col("doc_id")))
    texts = likely.join(asked, F.col("doc_id").eqNullSafe(F.col("asked_id")), "left_semi")
    sets = stored(shingle_sets(texts, words).dropDuplicates(["node"]), "full_sets")

    labels = _components(groups, sets, similarity)
    components = stored(nodes.join(labels, "node", "left").select("node", "best", F.coalesce("component", "node").alias("component")), "components")
    best = components.groupBy("component").agg(F.min("best").alias("best"))
    reached = components.select("component", "node").join(best, "component").select("node", "best")
    joined = sketches.select("doc_id", "text_key", "n_shingles", "node").join(reached, "node", "left")
    linked = F.col("n_shingles") > 0
    component_id = F.when(linked, F.col("best.doc_id")).otherwise(F.col("doc_id"))
    kept = ~linked | (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_key") == F.col("best.text_key")))
    return joined.select("doc_id", "n_shingles", component_id.alias("component_id"), kept.alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The document that each component keeps, with its own columns.

    Of identical rows under one key one stays.
    """
    kept = link_documents(docs, words, similarity).where("kept").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    kept = stored(kept.agg(F.count(F.lit(1)).alias("_times")), "kept_documents")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    joined = docs.join(kept, same)
    repeated = joined.where("_times > 1").dropDuplicates(["_id", "_text"])
    return joined.where("_times = 1").union(repeated).select(*[f"`{c}`" for c in docs.columns])
