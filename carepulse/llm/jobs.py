"""Jobs over the text tables of a data folder: each reads its tables and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm import (
    decontamination,
    importance,
    language,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    passage_dedup,
    url_filter,
    vector_search,
    warc,
)
from carepulse.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and whether that is too much."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines that repeat across documents are dropped."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to target source weights takes."""
    return mixing.mixture_report(_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by exact inner product, of every hundredth embedding."""
    return vector_search.nearest_vectors(_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to allow or block by their URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document and the share of its words in it."""
    return language.language_report(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list the records as read back."""
    return warc.archive_report(_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages that occur twice in the corpus are removed."""
    return passage_dedup.passage_report(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and how much they restrict its reuse."""
    return licenses.license_report(_table(spark, data_dir, "documents"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a draw by likeness to the benchmark's texts takes, and in what order."""
    return importance.importance_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
