"""The corpus operations applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaspulse.llm.language_id import predict_languages
from saaspulse.llm.license_scan import scan_licenses
from saaspulse.llm.mixing import words_taken
from saaspulse.llm.near_duplicates import link_documents
from saaspulse.llm.quality_rules import judge_documents
from saaspulse.llm.repeated_passages import measure_repeats
from saaspulse.llm.segmentation import Vocabulary, sample_segmentations
from saaspulse.llm.sharding import shard_documents
from saaspulse.llm.source_divergence import audit_sources
from saaspulse.llm.token_alignment import align_and_score
from saaspulse.llm.token_files import read_tokens, token_checksums, write_tokens
from saaspulse.llm.topk_search import nearest
from saaspulse.llm.url_filter import judge_pages
from saaspulse.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixed corpus takes of each document, with sources at their target weights."""
    return words_taken(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return judge_pages(_table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document."""
    return shard_documents(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document."""
    return predict_languages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass."""
    return judge_documents(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least 85% of their three-word runs."""
    return link_documents(_table(spark, data_dir, "documents"), words=3, similarity=0.85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses if passages of 100 bytes are kept only where they stand first."""
    return measure_repeats(_table(spark, data_dir, "documents"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two different sampled tokenisations of every document, and the text decoded from each."""
    return sample_segmentations(_table(spark, data_dir, "documents"), Vocabulary.load())


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files written."""
    path = f"{run_folder(spark, 'token_files')}/tokens"
    write_tokens(_table(spark, data_dir, "documents"), path)
    return token_checksums(read_tokens(spark, path))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return audit_sources(_table(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    return align_and_score(_table(spark, data_dir, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
