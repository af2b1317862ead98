"""Prepare a corpus of documents for training, from raw texts to sampled tokens.

Each stage takes the documents that the one before kept, and decides over all of them.
An empty table passes through every stage and gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaspulse.llm.language_id import UNKNOWN, identify, learn
from saaspulse.llm.mixing import mix_sources
from saaspulse.llm.near_duplicates import drop_near_duplicates
from saaspulse.llm.repeated_passages import remove_repeats
from saaspulse.llm.segmentation import Vocabulary, sample_segmentations
from saaspulse.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a known language; ``lang`` becomes the language found.

    Texts that are null, empty or without a letter have none.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    found = identify(whole, learn(docs), "doc").where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group that shares at least 80% of its five-word runs; documents without words all stay."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus out of the texts; null texts stay null."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents until the sources stand at their target weights."""
    return mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled tokenisations of every document of the mix."""
    return sample_segmentations(docs, Vocabulary.load())


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing each stage's result before the next reads it."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), f"corpus_stage_{number}")
    return docs
