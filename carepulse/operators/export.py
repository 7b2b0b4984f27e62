"""CSV export with minimal quoting, for spreadsheet users.

A field is quoted only when it holds a quote, comma or line break; inner quotes
are doubled; null becomes an empty field; text keeps its spaces and Unicode. Each
partition writes its own file with its own header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write a DataFrame as CSV files into `path` (replacing it); returns the path."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`export_csv` back with a declared schema.

    An empty field reads back as null.
    """
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
