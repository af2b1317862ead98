"""Bloom filters as tables of 64-bit words, built and tested with column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored

KEYS_PER_WORD = 4
BITS_PER_KEY = 5
#: A filter of at most so many words (8 MB) is sent to every task.
WORDS_SENT = 1 << 20


def word_of(key: Column, level: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(2 * level)), F.lit(words))


def mask_of(key: Column, level: int) -> Column:
    """The bits of a key in its word."""
    h = F.xxhash64(key, F.lit(2 * level + 1))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        bit = F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


def filter_words(keys: DataFrame, count: int, level: int = 0) -> tuple[DataFrame, int]:
    """The filter's filled words, and how many it has, for so many rows of ``key``."""
    words = max(1, -(-count // KEYS_PER_WORD))
    bits = keys.groupBy(word_of(F.col("key"), level, words).alias("word")).agg(F.bit_or(mask_of(F.col("key"), level)).alias("bits"))
    return stored(bits, "filter_words"), words


def passes(bits: DataFrame, words: int, key: Column, level: int = 0) -> Column:
    """Whether a key passes a filter that is small enough to send."""
    every = bits.sparkSession.range(words).withColumnRenamed("id", "word").join(bits, "word", "left")
    ordered = F.sort_array(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    held = F.get(every.agg(F.transform(ordered, lambda w: w["bits"])).scalar(), word_of(key, level, words).cast("int"))
    mask = mask_of(key, level)
    return held.bitwiseAND(mask) == mask


def likely_in(keys: DataFrame, key: Column) -> Column:
    """True for every listed key and few others, to spare rows a shuffle before a join.

    The join still decides. A list too long for a small filter lets all rows through.
    """
    count = keys.count()
    if count > WORDS_SENT * KEYS_PER_WORD:
        return F.lit(True)
    return F.coalesce(passes(*filter_words(keys.toDF("key"), count), key), F.lit(False))
