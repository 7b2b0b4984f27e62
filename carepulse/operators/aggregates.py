"""Aggregations with the portfolio's missing-value rules.

Each returns a small DataFrame. Grouped forms shuffle only partial aggregates:
Spark combines map-side, so a key holding a third of all rows still sends one
partial row per map task across the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

from carepulse.functions.numeric import ColumnOrName, col, num, ratio
from carepulse.functions.text import group_key


def typed_group_key(df: DataFrame, key: ColumnOrName) -> Column:
    """Group key with the 'Unknown' rule chosen by the key's type: a missing or empty
    text, a number that is 0 or NaN, or a false flag all become 'Unknown' (the text
    "0" is kept). Keys come out as text."""
    if isinstance(key, str):
        dtype = df.schema[key].dataType
        if isinstance(dtype, NumericType):
            v = col(key)
            falsy = v.isNull() | (v == 0)
            if isinstance(dtype, (DoubleType, FloatType)):
                falsy = falsy | F.isnan(v)
            return F.when(falsy, F.lit("Unknown")).otherwise(v.cast("string"))
        if isinstance(dtype, BooleanType):
            return F.when(F.coalesce(col(key), F.lit(False)), F.lit("true")).otherwise(F.lit("Unknown"))
    return group_key(key)


def total(df: DataFrame, value: ColumnOrName, name: str = "total") -> DataFrame:
    """One row: the sum of a field or expression, missing counted as 0; 0 when empty."""
    return df.agg(F.coalesce(F.sum(num(value)), F.lit(0.0)).alias(name))


def average(df: DataFrame, value: ColumnOrName, name: str = "average") -> DataFrame:
    """One row: the sum divided by the count of ALL rows (missing counts as 0);
    0 for an empty table."""
    return df.agg(F.coalesce(F.avg(num(value)), F.lit(0.0)).alias(name))


def count_by(df: DataFrame, key: ColumnOrName, name: str | None = None, count_name: str = "n") -> DataFrame:
    """Rows per key, where a null or empty key is 'Unknown'."""
    name = name or (key if isinstance(key, str) else "key")
    return df.groupBy(typed_group_key(df, key).alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def group_sum(
    df: DataFrame,
    key: ColumnOrName,
    value: ColumnOrName,
    name: str | None = None,
    value_name: str = "total",
) -> DataFrame:
    """Sum of a value per key, missing counted as 0, with the 'Unknown' key rule."""
    name = name or (key if isinstance(key, str) else "key")
    return df.groupBy(typed_group_key(df, key).alias(name)).agg(F.sum(num(value)).alias(value_name))


def ratio_by(
    df: DataFrame,
    key: Column | str,
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    name: str | None = None,
) -> DataFrame:
    """Zero-safe ratio of sums per group: key, numerator, denominator, ratio.

    A ratio of sums, never an average of per-row ratios.
    """
    name = name or (key if isinstance(key, str) else "key")
    sums = df.groupBy(typed_group_key(df, key).alias(name)).agg(
        F.sum(num(numerator)).alias("numerator"), F.sum(num(denominator)).alias("denominator")
    )
    return sums.withColumn("ratio", ratio(col("numerator"), col("denominator")))
