"""Turn raw documents into a training corpus, in stages that are each written and read again.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps. To run it:

    from corpus_pipeline import run
    corpus = run(spark, "/path/to/tables")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import decontamination, language, line_dedup, mixing, near_duplicates
from carepulse.sources.storage import warehouse
from carepulse.sources.tables import table_path


def _recounted(docs: DataFrame) -> DataFrame:
    """Documents whose text was cut, with n_chars brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which at least half is in one known language, and fill in a missing lang."""
    return language.keep_languages(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand in three documents or more, but for one copy."""
    return _recounted(line_dedup.drop_repeated_lines(docs).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source as many words as its weight in the mix asks for."""
    return _recounted(mixing.mixed_documents(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the corpus."""
    folder = f"{warehouse(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
