"""Readers of the raw exports: one Parquet table per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Nullability in the declared schema documents the export's promises; Spark reads
    every file column as nullable, which is what the jobs assume.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known tables: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a raw table as a stream of files with its declared schema.

    The stream watches ``<data_dir>/<name>*.parquet``: a table stored as a single
    file, new exports dropped next to it (``<name>-0002.parquet``), or a table stored
    as a folder of files, whose new files arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
