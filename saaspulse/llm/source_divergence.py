"""How far the sources of a language differ in their words, and which words set each apart.

The counts of a language form a matrix of sources by terms that is mostly empty. It is cut
into tiles, and each tile becomes a quadtree (a k2-tree with k = 2): on every level it tells
which quadrants hold any count. Two sources are compared by going down both their parts of
the tree at once. Where both are empty the branch ends: such cells all have the same price,
known from the totals alone, so one multiplication settles them. Only cells that at least
one of the two fills are visited.

All shares are whole numbers of billionths and all sums are exact, so results do not depend
on the order of rows or on how the data is partitioned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saaspulse.llm.storage import stored

#: Sources and terms of a tile, on average.
TILE_SOURCES, TILE_TERMS = 32, 1024
#: Runs of letters in UTF-8: A-Z (lower-cased before) and everything outside ASCII.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Terms counted in a task before the counts are handed on, and terms read at a time.
_COUNTED, _AT_ONCE = 1 << 20, 1 << 17

_COUNTS = "lang string, source string, term string, count long, documents long"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and document counts by language, source and term; an empty term marks each group."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> pa.RecordBatch:
        lang, source, term, n, held = [], [], [], [], []
        for group, terms in counts.items():
            lang += [group[0]] * len(terms)
            source += [group[1]] * len(terms)
            term += terms.keys()
            n += terms.values()
            held += map(documents[group].__getitem__, terms)
        columns = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(held, pa.int64())], ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"].cast(pa.binary())):
            total, terms = counts[lang, source], map(itemgetter(0), _TERM.finditer(text.as_py().lower()))
            total[b""] += 0
            held = set()
            while some := list(islice(terms, _AT_ONCE)):
                total.update(some)
                held.update(some)
            documents[lang, source].update(held)
        if sum(map(len, counts.values())) > _COUNTED:
            yield rows()
            counts.clear()
            documents.clear()
    yield rows()


def term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count``, and the term's count in the whole language as ``lang_count``.

    Terms in fewer documents of a language are left out. Each group also has a row with an
    empty term. ``first`` marks one row of each kept term, to count the terms by.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks hand on one row for each term they met, so a frequent term is no hot key here.
    parts = texts.mapInArrow(_counted, _COUNTS).repartition("lang", "term")
    cells = parts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    # The term first: rows are told apart by the first bytes of the first key when they are sorted.
    of_term = Window.partitionBy("term", "lang")
    marked = cells.select(
        *("lang", "source", "term", "count"),
        F.sum("count").over(of_term).alias("lang_count"),
        F.sum("documents").over(of_term).alias("lang_documents"),
        ((F.min("source").over(of_term) == F.col("source")) & (F.col("term") != "")).alias("first"),
    )
    return marked.where((F.col("term") == "") | (F.col("lang_documents") >= least_documents)).drop("lang_documents")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths, in decimals wide enough for any count."""
    billion = F.lit(1_000_000_000).cast("decimal(10,0)")
    return 1 + F.call_function("div", billion * (count + 2), F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))


def _tiles(cells: DataFrame) -> DataFrame:
    """Rows of every tile: filled cells, and for each of its sources a row without term that has the share of an empty cell."""
    new_terms = F.sum(F.col("first").cast("long"))
    new_counts = F.sum(F.when(F.col("first"), F.col("lang_count")).otherwise(0))
    groups = stored(cells.groupBy("lang", "source").agg(F.sum("count").alias("total"), new_terms.alias("terms"), new_counts.alias("lang_total")), "source_totals")
    languages = groups.groupBy("lang").agg(*[F.sum(c).alias(c) for c in ("terms", "lang_total")], F.count(F.lit(1)).alias("sources"))
    groups = groups.select("lang", "source", "total").join(languages, "lang")

    bands = F.greatest(F.ceil(F.col("terms") / TILE_TERMS), F.lit(1))
    rows = F.greatest(F.ceil(F.col("sources") / TILE_SOURCES), F.lit(1))
    row = F.pmod(F.xxhash64("source"), rows)
    filled = cells.where("term != ''").join(groups, ["lang", "source"]).select(
        *("lang", "source", "terms", "term"),
        _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        F.pmod(F.xxhash64("term"), bands).alias("band"),
        *(row.alias("row"), rows.alias("rows")),
    )
    empty = groups.select(
        *("lang", "source", "terms", F.lit(None).cast("string").alias("term")),
        _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"),
        F.lit(None).cast("long").alias("lang_share"),
        F.explode(F.sequence(F.lit(0).cast("long"), bands - 1)).alias("band"),
        *(row.alias("row"), rows.alias("rows")),
    )
    # Each row of tiles meets every other one once.
    both = filled.union(empty).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
    return both.select("*", F.least("row", "other").alias("low"), F.greatest("row", "other").alias("high")).drop("other", "rows")


def quadrants(filled: np.ndarray) -> list[np.ndarray]:
    """The levels of a quadtree, from single cells up to one quadrant: whether each holds anything."""
    levels = [filled]
    while max(levels[-1].shape) > 1:
        low = levels[-1]
        low = np.pad(low, [(0, n % 2) for n in low.shape])
        levels.append(low.reshape(low.shape[0] // 2, 2, low.shape[1] // 2, 2).any((1, 3)))
    return levels


def filled_by_either(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every two rows (the first above the second) and each column that at least one of them fills."""
    a = b = column = np.zeros(1, np.int64)
    for level in reversed(levels):
        if level is not levels[-1]:
            halves = np.arange(8)
            a, b, column = (np.add.outer(2 * x, halves >> k & 1).ravel() for k, x in enumerate((a, b, column)))
        inside = (a <= b) & (b < level.shape[0]) & (column < level.shape[1])
        a, b, column = a[inside], b[inside], column[inside]
        any_filled = level[a, column] | level[b, column]
        a, b, column = a[any_filled], b[any_filled], column[any_filled]
    return a[a < b], b[a < b], column[a < b]


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What two shares of a term add to the distance of their groups."""
    return (p - q) ** 2 // (p + q)


def _codes(values: pa.ChunkedArray) -> tuple[list[str], np.ndarray]:
    """Distinct strings in order, and the number of each value; missing ones have -1."""
    encoded = values.combine_chunks().dictionary_encode()
    names = encoded.dictionary.to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    place = np.empty(len(names) + 1, np.int64)
    place[order], place[-1] = np.arange(len(names)), -1
    return [names[i] for i in order], place[encoded.indices.fill_null(-1).to_numpy()]


def _compared(top_terms: int):
    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lang, _, low, high = (k.as_py() for k in key)
        sources, source = _codes(rows["source"])
        terms, term = _codes(rows["term"])
        share, cell = rows["share"].to_numpy(), term >= 0
        empty, side = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
        empty[source[~cell]], side[source[~cell]] = share[~cell], rows["row"].to_numpy()[~cell]
        shares = np.repeat(empty[:, None], len(terms), 1)
        shares[source[cell], term[cell]] = share[cell]
        filled = np.zeros(shares.shape, bool)
        filled[source[cell], term[cell]] = True

        # Terms held by the same number of sources side by side leave larger quadrants empty.
        order = np.argsort(-filled.sum(0), kind="stable")
        a, b, column = filled_by_either(quadrants(filled[:, order])) if len(terms) else [np.zeros(0, np.int64)] * 3
        pair, column = a * len(sources) + b, order[column]
        value = np.zeros(len(sources) ** 2, np.int64)
        np.add.at(value, pair, distance(shares[a, column], shares[b, column]))
        visited = np.bincount(pair, minlength=len(value))
        first, second = np.triu_indices(len(sources), 1)
        if low < high:
            apart = side[first] != side[second]
            first, second = first[apart], second[apart]
        at = first * len(sources) + second
        of_empty = distance(empty[first], empty[second])
        out = [(sources[i], "pair", sources[j]) for i, j in zip(first, second)]
        numbers = [value[at], visited[at], of_empty]

        if low == high and cell.any():
            lang_share = np.zeros(len(terms), np.int64)
            lang_share[term[cell]] = rows["lang_share"].to_numpy()[cell].astype(np.int64)
            above = filled & (shares > lang_share)
            for i in range(len(sources)):
                own = np.flatnonzero(above[i])
                own_value = distance(shares[i, own], lang_share[own])
                best = np.lexsort((own, -own_value))[:top_terms]
                out += [(sources[i], "term", terms[t]) for t in own[best]]
                numbers = [np.concatenate(n) for n in zip(numbers, (own_value[best], *np.zeros((2, len(best)), np.int64)))]
        names = zip(*out) if out else [()] * 3
        columns = [pa.array([lang] * len(out), pa.string()), *[pa.array(n, pa.string()) for n in names], *map(pa.array, numbers)]
        all_terms = pa.array(np.full(len(out), rows["terms"][0].as_py()))
        return pa.Table.from_arrays([*columns, all_terms], ["lang", "source", "part", "item", "value", "visited", "of_empty", "terms"])

    return run


def audit_sources(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Distance of every two sources of a language, and the terms that stand out in each source.

    Reads ``text``, ``lang`` and ``source``; null counts as an empty string, and other columns
    are not read. Terms are runs of letters in lower case (A-Z only), in at least
    ``least_documents`` documents of the language. A group's share of a term is smoothed by two
    occurrences. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - ``pair``: ``item`` is every other source of the language, ``value`` their distance over all
      terms, zero if there are none;
    - ``term``: ``item`` is a term more frequent here than in the language, ``value`` how far it
      stands out; only the first ``top_terms``.

    Ranks go by falling value, then by item. An empty table has no rows.
    """
    cells = stored(term_counts(docs, least_documents), "term_counts")
    schema = "lang string, source string, part string, item string, value long, visited long, of_empty long, terms long"
    found = _tiles(cells).groupBy("lang", "band", "low", "high").applyInArrow(_compared(top_terms), schema)
    unvisited = F.max("terms") - F.sum("visited")
    total = F.sum("value") + F.when(F.col("part") == "pair", unvisited * F.max("of_empty")).otherwise(0)
    summed = stored(found.groupBy("lang", "source", "part", "item").agg(total.alias("value")), "source_distances")
    mirrored = summed.where("part = 'pair'").select("lang", F.col("item").alias("source"), "part", F.col("source").alias("item"), "value")
    ranks = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.union(mirrored).withColumn("rank", ranks).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
