"""Drop documents that fail quality rules, and those of hosts where most documents fail.

A document fails if it is too short or too repetitive, made of symbols, repeats its lines,
or has words of a length that no prose has.

A host with few documents says little by itself, so its failure rate is drawn towards
that of all hosts: a beta distribution fitted to the hosts' rates is the prior, and a
host is judged by the mean of its posterior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.storage import stored
from saaspulse.llm.text_blocks import SPACE, Block, SpanHash, mix, repeated, text_blocks

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
#: Most symbols for each character in words.
MOST_SYMBOLS = 0.1
#: A document fails if this part of its lines repeats earlier ones.
SAME_LINES = 0.5
#: Characters of a word, on average.
SHORTEST, LONGEST = 2, 20
#: A host is dropped if more than this part of its documents is expected to fail.
HOST_LIMIT = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def measure(block: Block) -> dict[str, np.ndarray]:
    """The measures of every text of a block."""
    data, rows = block.data, block.rows
    inside = ~SPACE[data]
    begin, end, row = block.runs(inside)
    hashes = SpanHash(data)

    def count(rows_of: np.ndarray) -> np.ndarray:
        return np.bincount(rows_of, minlength=rows)

    # Windows of three words: the three hashes and the text they stand in.
    word = hashes.of(begin, end)
    window = mix(mix(mix(word[:-2]) + word[1:-1]) + word[2:]) ^ mix(row[2:].astype(np.uint64) + np.uint64(1))
    whole = np.flatnonzero(row[:-2] == row[2:])
    twice = whole[repeated(window[whole])[0]]
    in_repeat = np.zeros(len(word), bool)
    for k in range(3):
        in_repeat[twice + k] = True
    # Lines that hold a word, by content and text.
    line_begin, line_end, line_row = block.runs(data != 10)
    words_before = np.concatenate(([0], np.cumsum(inside)))
    full = words_before[line_end] > words_before[line_begin]
    line = hashes.of(line_begin[full], line_end[full]) ^ mix(line_row[full].astype(np.uint64) + np.uint64(1))
    return {
        "n_words": count(row),
        "word_chars": block.sums(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": block.sums(SYMBOLS[data]),
        "n_dup_lines": count(line_row[full][repeated(line)[1]]),
        "n_repeat_words": count(row[in_repeat]),
        "n_lines": count(line_row[full]),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch["text"]):
            found = measure(block)
            kept = [batch[c].slice(block.first, block.rows) for c in ("doc_id", "source")]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(found[m].astype(np.int64)) for m in MEASURES], ["doc_id", "source", *MEASURES])


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the measures of every whole text."""
    texts = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    fields = [texts.schema["doc_id"], texts.schema["source"], *[T.StructField(m, T.LongType()) for m in MEASURES]]
    return texts.mapInArrow(_measure_batches, T.StructType(fields))


def host_rates(measured: DataFrame) -> DataFrame:
    """Each host's expected failure rate: its failures shrunk towards the prior over all hosts.

    The prior's mean and strength follow from the mean and variance of the hosts' rates;
    hosts that differ no more than chance allows get one common rate.
    """
    hosts = stored(
        measured.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failures")), "hosts"
    )
    rate = F.col("failures") / F.col("documents")
    m, v, chance = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(F.lit(1) / F.col("documents"))).first()
    if m is None or m in (0.0, 1.0):
        return hosts.select("source", rate.alias("host_rate"))
    between = max(v - m * (1 - m) * chance, 1e-6 * m * (1 - m))
    strength = max(m * (1 - m) / between - 1, 1e-6)
    return hosts.select("source", ((F.col("failures") + m * strength) / (F.col("documents") + strength)).alias("host_rate"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Quality measures and verdict of every document; its ``source`` is the host.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows found twice or more), ``n_lines`` (lines with a word), ``base_failed`` (too
    short or too repetitive), ``failed`` (by any rule), ``host_rate`` and ``kept``. Missing and empty
    texts have no words and fail; documents without a source form one host. Repeated rows
    are judged alike, other columns ignored.
    """
    words, chars = F.col("n_words"), F.col("word_chars")
    base = (words < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * words)
    junk = (F.col("n_symbols") > MOST_SYMBOLS * chars) | ((words > 0) & (F.col("n_dup_lines") >= SAME_LINES * F.col("n_lines")))
    failed = base | junk | ~chars.between(SHORTEST * words, LONGEST * words)
    measured = measure_documents(docs).withColumn("base_failed", base).withColumn("failed", failed)
    measured = stored(measured, "document_measures")
    hosts = stored(host_rates(measured), "host_rates").withColumnRenamed("source", "host")
    joined = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    kept = ~F.col("failed") & (F.col("host_rate") <= HOST_LIMIT)
    return joined.select("doc_id", *MEASURES, "base_failed", "failed", "host_rate", kept.alias("kept"))
