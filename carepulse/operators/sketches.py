"""Approximate summaries that stay small however large or skewed the data grows.

Frequent items use a mergeable summary: every partition keeps its k largest
exact counts plus the (k+1)-th count as an error bound; partitions are merged by a
shuffle of at most k rows each. The merged estimate never falls below the true
count and exceeds it by at most n / (k + 1) over n rows, so with k = 2000 the
error is under 0.05% of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.sources.storage import cut_lineage

SUMMARY_SCHEMA = "item long, count long, bound long, is_bound boolean"


def _partition_summary(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[key].value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.astype("int64").sort_values(ascending=False, kind="stable")
        kept = counts.iloc[:k]
        bound = int(counts.iloc[k]) if len(counts) > k else 0
        yield pd.DataFrame(
            {
                "item": kept.index.astype("int64"),
                "count": kept.values.astype("int64"),
                "bound": bound,
                "is_bound": False,
            }
        )
        # One row carrying this partition's row count and bound, so partitions where an
        # item is absent still add their bound to its estimate.
        yield pd.DataFrame({"item": [None], "count": [rows], "bound": [bound], "is_bound": [True]}).astype(
            {"item": "Int64", "count": "int64", "bound": "int64"}
        )

    return summarize


def frequent_items(df: DataFrame, key: str, min_share: float, k: int = 2000) -> DataFrame:
    """Items of `key` (a 64-bit integer column) with an estimated share of rows of at
    least `min_share`, with their estimated counts (item, est_count).

    Guarantees, over n rows: every item with a true count of at least min_share * n is
    returned; the estimate is never below the true count and at most n / (k + 1) above
    it, so no item with a true share below min_share - 1/(k+1) is returned.
    """
    # The single pass over the data: at most k + 1 rows per partition come out, and
    # they are checkpointed so the two reductions below never rescan the input.
    summaries = cut_lineage(df.select(key).mapInPandas(_partition_summary(key, k), SUMMARY_SCHEMA))
    scalars = summaries.where(col("is_bound")).agg(
        F.sum("bound").alias("_bound_total"), F.sum("count").alias("_n"), F.lit(1).alias("_one")
    )
    # est(x) = sum over partitions holding x of count, plus the bound of every other
    # partition = sum_{holding}(count - bound) + total bound.
    merged = (
        summaries.where(~col("is_bound"))
        .groupBy("item")
        .agg(F.sum(col("count") - col("bound")).alias("_partial"))
    )
    # The totals are a one-row aggregate: broadcasting it is a fixed-size cost.
    est = merged.withColumn("_one", F.lit(1)).join(F.broadcast(scalars), "_one").select(
        col("item"), (col("_partial") + F.coalesce(col("_bound_total"), F.lit(0))).alias("est_count"), col("_n")
    )
    return est.where(col("est_count") >= F.lit(min_share) * col("_n")).select("item", "est_count")


def distinct_count(c: Column | str, lg_k: int = 14) -> Column:
    """Approximate distinct count of non-null values from a mergeable HLL sketch.

    With lg_k = 14 the relative standard error is about 0.8%, and small counts are
    exact because the sketch keeps exact coupons until it holds several thousand.
    """
    # The sketch skips empty strings, so every value gets a leading character.
    value = F.concat(F.lit("="), (col(c) if isinstance(c, str) else c).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k))
