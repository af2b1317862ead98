"""Mix sources to target weights by repeating or thinning their documents.

Sizes are words. Each source gets a share of the mix by weight, but never more than
``most`` times its own size; what it cannot take is shared among the others. A
source's target over its size is its repetition rate. A document is taken as often as
the whole part of the rate, and once more with the remaining fraction as its chance.

A few long documents can hold much of a source, so drawing them on their own would leave
its words far from the target. They are drawn one after the other, longest first, each
with the words still missing over the words still left as its chance. That keeps every
document's chance at the fraction on average, and what the long ones took too much or too
little moves the chance of all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: A document with more than this part of its source's words is long, so a source has fewer than 4,096 of them.
LONG = 1 / 4096


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for a missing text."""
    words = F.size(F.array_remove(F.split(text, WHITE_SPACE), ""))
    return F.when(text.isNull(), F.lit(0)).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target of each source, from rows of ``source`` and ``size``.

    Sources in code point order, a missing source last, take the weights in turn. The
    mix holds ``share`` times all words. All sources below their limit stand at one
    level of words for each unit of weight; ordered by limit over weight, the level
    follows from running sums, so no repeated sharing is needed. The windows run over
    one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    limits = totals.withColumn("weight", turn).withColumn("limit", most * F.col("source_size"))
    limits = limits.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    taken = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", (share * F.sum("source_size").over(everything) - taken) / open_weight)
    reached = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(reached * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _sized(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Source, size and draw key of every document; without ``doc_id``, the text is the key."""
    key = F.xxhash64(F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key"), *columns)


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that follows from a document's key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("key")), 11) / F.lit(float(1 << 53))


def _of_source(table: DataFrame) -> tuple[DataFrame, Column]:
    """A table with one row for each source, and how rows of documents are joined to it."""
    return table.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))


def source_draws(sizes: DataFrame, seed: int, **shares) -> DataFrame:
    """How each source is thinned or repeated: ``source_size``, ``target``, ``times`` that every document is
    taken, keys of the long documents taken ``once_more``, and the ``chance`` of all others to be.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = source_targets(sizes.select("source", "size"), **shares).withColumn("times", F.floor(rate))
    rates = stored(rates.withColumn("fraction", rate - F.col("times")), "source_rates")
    by_source, same = _of_source(rates)
    long = sizes.join(by_source, same).where(F.col("size") > LONG * F.col("source_size"))
    units = long.groupBy("source", "key").agg(F.sum("size").cast("double").alias("size"), F.first("source_size").alias("all"), F.first("fraction").alias("fraction"))
    in_turn = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "key", "size", _draw(seed).alias("draw"))))
    lists = units.groupBy("source").agg(in_turn.alias("long"), F.first("all").cast("double").alias("all"), F.first("fraction").alias("fraction"))
    start = F.struct((F.col("fraction") * F.col("all")).alias("missing"), F.col("all").alias("left"), F.array().cast("array<long>").alias("taken"))

    def step(state: Column, doc: Column) -> Column:
        hit = doc["draw"] < state["missing"] / state["left"]
        return F.struct(
            (state["missing"] - F.when(hit, doc["size"]).otherwise(0.0)).alias("missing"),
            (state["left"] - doc["size"]).alias("left"),
            F.when(hit, F.concat(state["taken"], F.array(doc["key"]))).otherwise(state["taken"]).alias("taken"),
        )

    ends, same = _of_source(lists.select("source", F.aggregate("long", start, step).alias("end")))
    rest = F.when(F.col("end.left") > 0, F.col("end.missing") / F.col("end.left"))
    drawn = rates.join(ends, same, "left").select(
        "source", "source_size", "target", "times",
        F.coalesce("end.taken", F.array().cast("array<long>")).alias("once_more"),
        F.coalesce(rest, "fraction").alias("chance"),
    )
    return stored(drawn, "source_draws")


def _with_copies(sized: DataFrame, draws: DataFrame, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``source``, ``size`` and ``key``.

    Draws follow from the key and the seed, so reruns agree, and no document passes the
    whole part of its source's rate by more than one copy.
    """
    by_source, same = _of_source(draws)
    is_long = F.col("size") > LONG * F.col("source_size")
    again = F.when(is_long, F.array_contains("once_more", F.col("key"))).otherwise(_draw(seed) < F.col("chance"))
    joined = sized.join(by_source, same, "left").withColumn("copies", (F.col("times") + again.cast("long")).cast("int"))
    return joined.drop("_source", "times", "once_more", "chance")


def mix_sources(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its own columns unchanged.

    Documents without words weigh nothing and follow their source's rate. A source
    without any words is left out; an empty table stays empty.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    draws = source_draws(stored(_sized(docs), "document_sizes"), seed, **shares)
    drawn = _with_copies(_sized(docs, whole), draws, seed).where("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def words_taken(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """How many words the mix takes of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (its source's), ``taken`` (its
    size times its copies) and ``copies``. The texts are read once.
    """
    sizes = stored(_sized(docs, "doc_id"), "document_sizes")
    drawn = _with_copies(sizes, source_draws(sizes, seed, **shares), seed)
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
