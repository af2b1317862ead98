"""Exact nearest vectors by inner product, on a bit-sliced index.

Components are quantised to whole numbers and stored by bit: for a block of vectors,
one bitmap holds one bit of one component of all of them. A query's scores are then sums
of bitmaps, added with carries for all vectors of the block at once. The best rows are
found from the highest bit of the sums downward, and rows that tie at the boundary are
settled by their ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored

LEVELS = 256
BLOCK_ROWS = 16384
BLOCK_QUERIES = 256
LONGEST = (1 << 63) - 1


def quantised(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null for a vector that is null or holds null or a non-finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * LEVELS)))


def _bitmap(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _rows_of(bitmap: int, rows: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap.to_bytes(-(-rows // 8), "little"), np.uint8), bitorder="little"))


@dataclass
class BitSlices:
    """A block of vectors by bit: for each component its smallest value and the bitmaps of what exceeds it."""

    rows: int
    lowest: list[int]
    slices: list[list[int]]

    @classmethod
    def of(cls, vectors: Sequence[np.ndarray]) -> BitSlices:
        """Shorter vectors count as filled up with zeros."""
        width = max(map(len, vectors), default=0)
        table = np.zeros((len(vectors), width), np.int64)
        for row, vector in zip(table, vectors, strict=True):
            row[: len(vector)] = vector
        lowest = [int(v) for v in table.min(0)] if width else []
        slices = []
        for low, column in zip(lowest, table.T, strict=True):
            above = column.astype(np.uint64) - np.uint64(low % (1 << 64))
            slices.append([_bitmap((above >> np.uint64(bit)) & np.uint64(1)) for bit in range(int(above.max()).bit_length())])
        return cls(len(vectors), lowest, slices)

    def scores(self, query: Sequence[int]) -> tuple[int, list[int]]:
        """Inner product of a query with every row: a common number, and the bitmaps of what is added to it."""
        every, common = (1 << self.rows) - 1, 0
        columns: list[list[int]] = []
        for weight, low, slices in zip(map(int, query), self.lowest, self.slices, strict=False):
            common += weight * low
            if weight < 0:  # take the largest value's product, and give back what each row falls short of it
                common += weight * ((1 << len(slices)) - 1)
                slices = [every ^ s for s in slices]
            for bit in range(abs(weight).bit_length()):
                if abs(weight) >> bit & 1:
                    while len(columns) < bit + len(slices) + 1:
                        columns.append([])
                    for i, s in enumerate(slices):
                        columns[bit + i].append(s)
        sums, at = [], 0
        while at < len(columns):
            column = columns[at]
            if len(column) > 1 and at + 1 == len(columns):
                columns.append([])
            while len(column) > 1:
                a, b, c = column.pop(), column.pop(), column.pop() if column else 0
                half = a ^ b
                column.append(half ^ c)
                columns[at + 1].append(a & b | half & c)
            sums.append(column[0] if column else 0)
            at += 1
        return common, sums

    def best(self, query: Sequence[int], k: int, ids: np.ndarray, without: int | None = None) -> list[tuple[int, int]]:
        """Row and score of the ``k`` best rows; equal scores go to smaller ids."""
        common, sums = self.scores(query)
        sure, tied = 0, (1 << self.rows) - 1
        if without is not None:
            tied ^= 1 << without
        for bits in reversed(sums):
            ahead = sure | tied & bits
            if (n := ahead.bit_count()) > k:
                tied &= bits
            else:
                sure, tied = ahead, tied & ~bits
                if n == k:
                    tied = 0
                    break
        chosen, last = _rows_of(sure, self.rows), _rows_of(tied, self.rows)
        left = k - len(chosen)
        last = last[np.argsort(ids[last], kind="stable")[:left]] if left > 0 else last[:0]
        return [(int(r), common + sum((bits >> int(r) & 1) << i for i, bits in enumerate(sums))) for r in (*chosen, *last)]


INDEX = "block long, rows array<long>, ids array<long>, lowest array<long>, slices array<array<binary>>"
QUERIES = "query_block long, query_rows array<long>, query_ids array<long>, queries array<array<long>>"


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of the index for every block of vectors."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            index = BitSlices.of([np.array(v, np.int64) for v in part["vector"].to_pylist()])
            size = -(-index.rows // 8)
            slices = [[bits.to_bytes(size, "little") for bits in column] for column in index.slices]
            lists = [pa.array([part[c].to_pylist()], pa.list_(pa.int64())) for c in ("row", "vec_id")]
            lists += [pa.array([index.lowest], pa.list_(pa.int64())), pa.array([slices], pa.list_(pa.list_(pa.binary())))]
            yield pa.RecordBatch.from_arrays([part["row"][:1], *lists], ["block", "rows", "ids", "lowest", "slices"])


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every so many queries."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_QUERIES):
            part = batch.slice(start, BLOCK_QUERIES)
            lists = [pa.array([part[c].to_pylist()], pa.list_(part.schema.field(c).type)) for c in ("row", "vec_id", "vector")]
            yield pa.RecordBatch.from_arrays([part["row"][:1], *lists], ["query_block", "query_rows", "query_ids", "queries"])


def _search(k: int):
    def search(pair: pa.Table) -> pa.Table:
        found = []
        for one in pair.to_pylist():
            ids, rows = np.array(one["ids"], np.int64), one["rows"]
            index = BitSlices(len(rows), one["lowest"], [[int.from_bytes(b, "little") for b in column] for column in one["slices"]])
            place = {r: i for i, r in enumerate(rows)}
            for row, query_id, query in zip(one["query_rows"], one["query_ids"], one["queries"], strict=True):
                for at, score in index.best(query, k, ids, place.get(row)):
                    found.append((row, query_id, int(ids[at]), rows[at], max(-LONGEST - 1, min(LONGEST, score))))
        names = ["query_row", "query_id", "vec_id", "row", "score"]
        return pa.Table.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(5)], names)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query row, out of all other rows.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` from 1, ``vec_id`` and the
    whole-number ``score``. Rows without an id, and vectors that are null or hold null or
    non-finite numbers, take no part. Only the query's own row is left out, so rows that
    repeat its id can be found; a repeated query is answered each time. Vectors of
    different lengths are compared over their common components.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding")).alias("vector"), is_query.alias("asked"))
    whole = stored(rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "vectors")
    part = whole.select("row", F.col("vec_id").cast("long").alias("vec_id"), "vector", "asked")
    blocks = max(1, -(-part.count() // BLOCK_ROWS))
    index = stored(part.drop("asked").repartition(blocks).mapInArrow(_index_blocks, INDEX), "index_blocks")
    queries = stored(part.where("asked").drop("asked").mapInArrow(_query_blocks, QUERIES), "query_blocks")
    # A stated set of queries meets every block of the index; both sides are whole blocks.
    pairs = index.crossJoin(queries).groupBy("block", "query_block")
    found = pairs.applyInArrow(_search(k), "query_row long, query_id long, vec_id long, row long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
