"""Identify the languages of a document as a mixture.

Each language is a table of frequencies of three-byte sequences, learned from labelled
documents. Every word of a document has a likelihood under each language, and
expectation-maximisation finds the proportions in which the languages make up the text.
A set of languages is then chosen by likelihood less a penalty for its size, so that a
few odd words do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saaspulse.llm.text_blocks import LOWER, SPACE, Block, text_blocks

UNKNOWN = "und"
GRAM_BITS = 15
#: Bytes of a text whose sequences are looked up at a time.
PART_BYTES = 1 << 20
#: About so many labelled documents of each language are learned from.
SAMPLE_DOCUMENTS = 3000
ROUNDS = 8
#: No word counts for more than these odds against a language.
LEAST_LIKELIHOOD = 1e-3


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by key, that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _grams(block: Block) -> np.ndarray:
    """Number of the sequence that ends at each byte; -1 for a text's first two bytes."""
    x = LOWER[block.data].astype(np.uint32)
    gram = np.full(len(x), -1, np.int64)
    if len(x) > 2:
        joined = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
        gram[2:] = (joined * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    for k in (0, 1):
        at = block.starts[:-1] + k
        gram[at[at < block.starts[1:]]] = -1
    return gram


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, of_row = np.unique(np.array(batch["lang"].to_pylist(), object).astype(str), return_inverse=True)
        counts = np.zeros((len(names), 1 << GRAM_BITS), np.int64)
        for block in text_blocks(batch["text"]):
            gram = _grams(block)
            lang = np.repeat(of_row[block.first : block.first + block.rows], np.diff(block.starts))
            counts += np.bincount((lang * (1 << GRAM_BITS) + gram)[gram >= 0], minlength=counts.size).reshape(counts.shape)
        lang, gram = np.nonzero(counts)
        columns = [pa.array(names[lang].tolist(), pa.string()), pa.array(gram.astype(np.int32)), pa.array(counts[lang, gram])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the log-frequency of every sequence in each."""

    languages: tuple[str, ...]
    log_frequency: np.ndarray

    def proportions(self, block: Block) -> np.ndarray:
        """Proportion of each language in each text; zero for those not chosen, and for texts without words."""
        shares = np.zeros((block.rows, len(self.languages)))
        if not len(block.data) or not self.languages:
            return shares
        word, _, _ = block.runs(~SPACE[block.data])
        mark = np.zeros(len(block.data) + 1, bool)
        mark[word] = mark[block.starts] = True
        word = np.flatnonzero(mark[:-1])
        row = block.row_of(word)
        # A last line of zeros stands for the bytes without a sequence.
        grams, cuts = _grams(block), np.unique(np.searchsorted(word, np.arange(0, len(block.data), PART_BYTES)))
        parts = [word[i:j] for i, j in zip(cuts, [*cuts[1:], len(word)]) if i < j]
        ends = [*[p[0] for p in parts[1:]], len(block.data)]
        likelihood = np.concatenate([np.add.reduceat(self.log_frequency[grams[p[0] : end]], p - p[0], axis=0) for p, end in zip(parts, ends)])
        likelihood = np.maximum(np.exp(likelihood - likelihood.max(1, keepdims=True)), LEAST_LIKELIHOOD)
        rows, first, n = np.unique(row, return_index=True, return_counts=True)
        dense = np.repeat(np.arange(len(rows)), n)

        def refined(mixture: np.ndarray, rounds: int) -> np.ndarray:
            for _ in range(rounds):
                part = likelihood * mixture[dense]
                part /= part.sum(1, keepdims=True)
                mixture = np.add.reduceat(part, first, axis=0) / n[:, None]
            return mixture

        mixture = refined(np.full((len(rows), len(self.languages)), 1 / len(self.languages)), ROUNDS)
        rank = np.argsort(np.argsort(-mixture, axis=1, kind="stable"), axis=1)
        value, chosen = np.full(len(rows), -np.inf), mixture
        for size in range(1, len(self.languages) + 1):
            # No likelihood is above 1, so from here on the penalty alone outweighs what is gained.
            if (value >= -size * np.log(n + 1.0)).all():
                break
            some = np.where(rank < size, np.maximum(mixture, 1e-12), 0.0)
            some = refined(some / some.sum(1, keepdims=True), 2 * (size > 1))
            fit = np.add.reduceat(np.log((likelihood * some[dense]).sum(1)), first) - size * np.log(n + 1.0)
            chosen = np.where((fit > value)[:, None], some, chosen)
            value = np.maximum(fit, value)
        shares[rows] = chosen
        return shares


def learn(docs: DataFrame) -> LanguageModel:
    """Learn every ``lang`` from a bounded sample of the labelled documents that are not held out."""
    labelled = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1, 0)))
    rate = F.lit(0.0)
    for lang, n in sizes.items():
        rate = F.when(F.col("lang") == lang, F.lit(SAMPLE_DOCUMENTS / n)).otherwise(rate)
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53)) < rate
    sample = labelled.where(drawn & F.col("text").isNotNull()).select("lang", "text")
    # At most one row for each language and sequence reaches the driver.
    found = sample.mapInArrow(_count_grams, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(sizes))
    counts = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    np.add.at(counts, (found["gram"].to_numpy(int), found["lang"].map(languages.index).to_numpy(int)), found["n"].to_numpy(float))
    return LanguageModel(languages, np.vstack([np.log(counts / counts.sum(0)), np.zeros(len(languages))]).astype(np.float32))


def _mixtures(shares: np.ndarray, names: np.ndarray) -> pa.Array:
    """The languages of each text with their proportions, largest first."""
    order = np.argsort(-shares, axis=1, kind="stable")
    ordered = np.take_along_axis(shares, order, 1)
    chosen = ordered > 0
    bounds = np.concatenate(([0], np.cumsum(chosen.sum(1)))).astype(np.int32)
    values = [pa.array(names[order[chosen]].tolist(), pa.string()), pa.array(ordered[chosen])]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(values, ["lang", "share"]))


def identify(docs: DataFrame, model: LanguageModel, *columns: str) -> DataFrame:
    """The given columns with ``lang_pred`` and ``score``, the main language and its proportion, and ``lang_shares``.

    ``lang_shares`` has every language of the text (``lang``) with its proportion (``share``),
    largest first. Texts that are missing or have no letter are ``und`` with score 0 and no shares. Only the text counts.
    """
    texts = docs.select(
        *columns, F.coalesce("text", F.lit("")).alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            letters = batch["_letters"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["_text"]):
                shares = model.proportions(block) * letters[block.first : block.first + block.rows, None]
                score = shares.max(1, initial=0.0)
                kept = [batch[c].slice(block.first, block.rows) for c in columns]
                best = np.where(score > 0, shares.argmax(1) if len(names) > 1 else -1, -1)
                found = [pa.array(names[best].tolist(), pa.string()), pa.array(score), _mixtures(shares, names)]
                yield pa.RecordBatch.from_arrays([*kept, *found], [*columns, "lang_pred", "score", "lang_shares"])

    fields = [*[docs.schema[c] for c in columns], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    share = T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])
    fields.append(T.StructField("lang_shares", T.ArrayType(share)))
    return texts.mapInArrow(predict, T.StructType(fields))


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``lang_shares`` of every document, learned from the same table's labels."""
    return identify(docs, learn(docs), "doc_id").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "lang_shares")
