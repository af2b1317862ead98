"""Token ids of a corpus as ORC files, in order of document keys.

ORC writes integers in runs and keeps, for every stripe and every few thousand rows, the
range of each column and a Bloom filter on the document keys. Large files are read by
stripes in parallel, and a search for some documents reads only the rows that may hold them.

Every row has ``doc_id``, its ``ids``, how many there are (``n_tokens``), the number of its
range of keys (``part``) and how many ids of that range stand before it (``place``). Places in
the whole corpus follow from one total for each range, without reading any ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.part_codes import AT_ONCE, PartCodes, large_texts, portions

STRIPE_BYTES = 16 << 20
ROWS_INDEXED = 2000
FALSE_POSITIVES = 0.01


def default_tokenizer() -> str:
    """The file ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(1)
def _codes(definition: str) -> PartCodes:
    """The parts that this Python process has met, kept from one task to the next."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    def encode(parts: list[str]) -> tuple[list[int], np.ndarray]:
        # The tokenizer drops white space, so parts set apart by it are encoded together.
        found = tokenizer.encode(" ".join(parts), add_special_tokens=False)
        ends = np.cumsum([len(part) + 1 for part in parts])
        part = np.searchsorted(ends, [start for start, _ in found.offsets], "right")
        return found.ids, np.bincount(part, minlength=len(parts))

    return PartCodes(encode, [token.content for token in tokenizer.get_added_tokens_decoder().values()])


def _encoded(definition: str, end_id: int):
    """Turns batches of ``doc_id`` and ``text`` into rows of ids with their places within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, place = _codes(definition), TaskContext.get().partitionId(), 0
        for rows in portions(batches, AT_ONCE):
            ids, sizes = codes.ids(large_texts(rows["text"]))
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            ends = np.concatenate(([0], np.cumsum(sizes)))
            columns = [
                rows["doc_id"].combine_chunks(),
                pa.array(np.full(len(sizes), part, np.int32)),
                pa.array(place + ends[:-1]),
                pa.array(sizes),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "place", "n_tokens", "ids"])
            place += int(ends[-1])

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 1) -> None:
    """Encode every whole text and write the ids, each document's followed by ``end_id``, to a new folder.

    Documents stand in ascending order of ``doc_id``, those without one first; several under
    one key are ordered by their texts. A null or empty text has only the end id. Special
    tokens named in a text are recognised, as the tokenizer does by itself. Other columns of
    the documents are not written. An empty table gives a folder without rows.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    fields = [T.StructField("part", T.IntegerType()), *[T.StructField(c, T.LongType()) for c in ("place", "n_tokens")]]
    schema = T.StructType([texts.schema["doc_id"], *fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    options = {
        "compression": "zstd",
        "orc.stripe.size": STRIPE_BYTES,
        "orc.row.index.stride": ROWS_INDEXED,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": FALSE_POSITIVES,
    }
    ordered.mapInArrow(_encoded(definition, end_id), schema).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document written.

    A filter on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    # One small row for each task that wrote, whatever the number of documents, so it can be sent to all readers.
    starts = F.broadcast(totals.select("part", before.alias("before")))
    return rows.join(starts, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        kept = [batch[c] for c in ("doc_id", "start", "n_tokens")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    kept = [tokens.schema[c] for c in ("doc_id", "start", "n_tokens")]
    return tokens.mapInArrow(_checksums, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))
