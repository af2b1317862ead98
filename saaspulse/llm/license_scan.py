"""Find license notices: exact phrases, and blocks of text close to known notices.

A document matches a notice if some window of its words, ``ROOM`` times as long as the
notice, holds at least ``CONTAINED`` of the notice's distinct words. Line breaks do not
matter, so wrapped notices are found, and words merely scattered in a text are not.

The search is an exact set-similarity join. Texts are cut into overlapping blocks, so that
every window lies in one of them. Words are ordered from rare to frequent over all
documents, and a block that holds enough of a notice must share one of the notice's rarest
words with it, at places that leave room for the rest. Only such pairs are compared in
full, window by window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored

#: Phrases that name a license by themselves.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Notices as they stand in documents, in lower case, with the label each stands for.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version 3", "gpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nd 4 0", "cc-by-nd"),
    ("licensed under a creative commons attribution noncommercial 4 0 international license", "cc-by-nc"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl"),
)
CONTAINED = 0.9
ROOM = 1.25
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def window_of(notice: str) -> int:
    """Words in the windows that are compared with a notice."""
    return math.ceil(ROOM * len(notice.split()))


#: Blocks start so many words apart and are twice as long, so they hold every window whole.
STRIDE = max(window_of(text) for text, _ in NOTICES)


def words_of(text: Column) -> Column:
    """Words of a text in lower case (A-Z only): runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATOR), "")


def _phrase_places(words: Column) -> Column:
    """Start and label of every place where a phrase's words stand in a row."""

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def here(i: Column) -> Column:
            same = F.get(words, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & F.coalesce(F.get(words, i + k) == part, F.lit(False))
            return same

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    none = F.array().cast("array<struct<start:int,label:string>>")
    return F.when(F.array_contains(words, "license"), F.concat(*[places(*p) for p in PHRASES])).otherwise(none)


def _rare_first(docs: DataFrame) -> list[str]:
    """The notices' words, ordered by the number of documents that hold them."""
    known = sorted({w for text, _ in NOTICES for w in text.split()})
    held = F.filter(F.array_distinct(words_of(F.col("text"))), lambda w: w.isin(known))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    found = {r["word"]: r["documents"] for r in counts.collect()}  # a row for each word of the notices at most
    return sorted(known, key=lambda w: (found.get(w, 0), w))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _notice_prefixes(df: DataFrame, order: list[str]) -> DataFrame:
    """Each notice's rarest words: a block that matches shares at least one of them."""
    rows = []
    for i, (text, label) in enumerate(NOTICES):
        words = sorted(set(text.split()), key=order.index)
        needed = math.ceil(CONTAINED * len(words))
        for place, word in enumerate(words[: len(words) - needed + 1]):
            rows.append((i, label, word, place, needed, window_of(text), words))
    schema = "notice int, label string, word string, place int, needed int, window int, notice_words array<string>"
    return df.sparkSession.createDataFrame(rows, schema)


def _blocks(words: Column, rare: list[str]) -> Column:
    """Overlapping blocks of a text's words, without those that lack all the rare words."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - STRIDE - 1, F.lit(0)), F.lit(STRIDE))
    return F.filter(F.transform(starts, lambda i: F.slice(words, i + 1, 2 * STRIDE)), lambda b: F.arrays_overlap(b, _strings(rare)))


def _most_shared() -> Column:
    """The most distinct words of the notice that one window of the block holds."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("block") - F.col("window") + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect("notice_words", F.slice("block", i, F.col("window"))))))


def matching_blocks(blocks: DataFrame, order: list[str]) -> DataFrame:
    """Notices that the blocks (words) of ``row_key`` and ``block`` hold, with the share of the notice's words."""
    sets = blocks.select("row_key", "block", F.filter(_strings(order), lambda w: F.array_contains("block", w)).alias("block_words"))
    placed = sets.select("row_key", "block", "block_words", F.posexplode("block_words").alias("at", "word"))
    n_block, n_notice = F.size("block_words"), F.size("notice_words")
    room = F.least(n_notice - F.col("place"), n_block - F.col("at"))
    pairs = placed.join(_notice_prefixes(blocks, order), "word").where(
        (n_block >= F.col("needed")) & (F.col("at") <= n_block - F.col("needed")) & (room >= F.col("needed"))
    )
    close = pairs.where(F.size(F.array_intersect("notice_words", "block_words")) >= F.col("needed"))
    found = close.withColumn("shared", _most_shared()).where(F.col("shared") >= F.col("needed"))
    return found.select("row_key", "label", (F.col("shared") / n_notice).alias("contained"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the exact phrases), ``first_word``
    and ``last_word`` (their smallest and largest start, else null), ``base_labels`` and
    ``labels`` (with those of similar notices; both sorted and joined by commas, empty if
    none) and ``score``: 1 for an exact phrase, else the largest share of a notice found, else
    0. Missing and empty texts have no words. Repeated rows are labelled alike, other
    columns ignored.
    """
    docs = docs.select("doc_id", "text")
    order = _rare_first(docs)
    rare = sorted({r["word"] for r in _notice_prefixes(docs, order).select("word").distinct().collect()})
    split = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    scanned = stored(
        split.select(
            "doc_id",
            F.xxhash64("doc_id", "text").alias("row_key"),
            F.size("words").cast("long").alias("n_words"),
            _phrase_places(F.col("words")).alias("places"),
            F.when(F.arrays_overlap("words", _strings(rare)), _blocks(F.col("words"), rare)).alias("blocks"),
        ),
        "license_blocks",
    )
    blocks = scanned.select("row_key", F.explode("blocks").alias("block")).distinct()
    similar = matching_blocks(blocks, order).groupBy("row_key").agg(F.collect_set("label").alias("similar"), F.max("contained").alias("contained"))
    starts, base = F.transform("places", lambda p: p["start"]), F.array_distinct(F.transform("places", lambda p: p["label"]))
    every = F.array_union(base, F.coalesce("similar", F.array().cast("array<string>")))
    return scanned.join(similar, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
