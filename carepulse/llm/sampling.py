"""A bounded sample of each group, for training a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, group: str, key: str, limit: int) -> DataFrame:
    """Up to `limit` rows of each group, those with the lowest hashes of `key`, and `n`, their number
    in that order. There are few groups: their sizes are collected.

    Only rows with low hashes, about twice as many as are wanted, are sorted and sent to other tasks.
    """
    sizes = rows.groupBy(group).agg(F.approx_count_distinct(key).alias("size")).collect()
    if not sizes:
        return rows.withColumn("n", F.lit(0))
    low = F.create_map(*[F.lit(x) for row in sizes for x in (row[group], min(1.0, 2 * limit / max(row["size"], 1)))])
    place = F.xxhash64(key) / 2.0**64 + 0.5
    order = Window.partitionBy(group).orderBy(F.xxhash64(key), key)
    return rows.where(place <= low[F.col(group)]).withColumn("n", F.row_number().over(order)).where(F.col("n") <= limit)
