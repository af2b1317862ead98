"""Shards are stable, near equal, and numbered without gaps."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from saaspulse.llm.sharding import rendezvous_shard, shard_documents
from tests.llm.rows import ODD_TEXTS, documents


def test_slots_have_no_gaps_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = [(i, f"text {i % 7}") for i in range(2000)] + [(9, "hot")] * 500
    got = shard_documents(documents(spark, rows), shards=6).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 6)
    assert set(slots) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.doc_id == 9}) == 1


def test_odd_rows(spark):
    got = shard_documents(documents(spark, ODD_TEXTS), shards=3)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got.collect()) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in ODD_TEXTS
    )
    assert shard_documents(documents(spark, [])).count() == 0


def test_heavier_shards_take_more(spark):
    keys = spark.range(6000).select(rendezvous_shard(F.xxhash64("id"), [1.0, 2.0, 3.0]).alias("shard"))
    counts = {r["shard"]: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert all(abs(counts[i] - 1000 * (i + 1)) < 150 for i in range(3))
