"""Weighted rendezvous hashing: stable shards for records, and gapless places in them.

Every record draws one number for each shard from its key alone and goes to the
shard with the best draw. Adding a shard adds one draw, so records either stay or
move to the new shard; no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored


def _draw(key_hash: Column, shard: Column, weight: Column) -> Column:
    """Exponential waiting time of a key at a shard; heavier shards wait less."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key_hash, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def rendezvous_shard(key_hash: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that a hashed key belongs to.

    ``weights`` holds one positive weight for each shard; a shard receives records in
    proportion to its weight.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    draws = F.transform(shards, lambda s: F.struct(_draw(key_hash, s["shard"], s["weight"]).alias("wait"), s["shard"].alias("shard")))
    return F.array_min(draws)["shard"]


def key_hash(key: Column, content: Column) -> Column:
    """Hash of a record's key; a record without a key is placed by its content."""
    return F.xxhash64(key, F.when(key.isNull(), content))


def number_in_shard(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's place in its shard, from 0 without gaps.

    Rows are counted for each shard and input partition, and numbered from that
    partition's start. A task therefore numbers no more rows than one partition
    held, however large a shard or a repeated key is. The partitions are written
    down first, so a repeated task cannot number rows differently.
    """
    placed = stored(df.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()), "shards")
    counts = placed.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_part").orderBy("_row")
    numbered = placed.withColumn("_place", F.row_number().over(within) - 1).join(starts, [shard, "_part"])
    return numbered.select(*[c for c in df.columns if c != slot], (F.col("_start") + F.col("_place")).alias(slot))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place documents in equally heavy shards by ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the key),
    ``text_crc32`` (0 for a missing text), ``law`` (``key``: the key and the number of
    shards decide), ``shard``, ``slot`` (place in the shard) and ``grown_shard``, the
    shard if there were one more. Rows with a repeated key share a shard and keep
    places of their own; an empty table gives no rows; other columns are ignored.
    """
    hashed = key_hash(F.col("doc_id"), F.col("text"))
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(hashed, [1.0] * shards).cast("int").alias("shard"),
        rendezvous_shard(hashed, [1.0] * (shards + 1)).cast("int").alias("grown_shard"),
    )
    return number_in_shard(placed).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )
