"""Running totals and ranks over ordered rows, without one task for a whole key or table.

A window without a partition, or partitioned by a key that holds a third of all rows, puts all
those rows in one task. Here rows are sorted into ranges first. Each range is totalled on its
own, and a small window over the ranges (one row each) gives what came before each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.storage import cut_lineage

_TOTAL = {"sum": F.sum, "max": F.max, "min": F.min}
_JOINED = {
    "sum": lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b),
    "max": F.greatest,
    "min": F.least,
}


Totals = dict[str, tuple[str, Column]]


def with_running(
    df: DataFrame, order: list[str | Column], totals: Totals, keys: list[str] | None = None, earlier: Totals | None = None
) -> DataFrame:
    """Append running aggregates of the rows up to and including each row.

    `order` sorts the rows (of each key, if `keys` are given; null is a key like any other) and
    should tell rows apart: rows equal in it are added one after another, in any order.
    `totals` gives each new column as ("sum", "max" or "min", value); null values are passed
    over. Those in `earlier` leave out the row itself. An empty table stays empty.
    """
    keys, earlier = keys or [], earlier or {}
    both = totals | earlier
    values = {f"_value_{name}": value for name, (_, value) in both.items()}
    ranged = df.withColumns(values).repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    ranged = cut_lineage(ranged)

    per_range = ranged.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_range").alias("_at")).agg(
        *[_TOTAL[kind](f"_value_{name}").alias(f"_all_{name}") for name, (kind, _) in both.items()]
    )
    ranges = Window.partitionBy(*[f"_key_{k}" for k in keys]).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select(
        *[f"_key_{k}" for k in keys],
        "_at",
        *[_TOTAL[kind](f"_all_{name}").over(ranges).alias(f"_before_{name}") for name, (kind, _) in both.items()],
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], F.col("_range") == F.col("_at"))
    rows = Window.partitionBy(*keys, "_range").orderBy(*order)
    within = {
        f"_value_{name}": _TOTAL[kind](f"_value_{name}").over(rows.rowsBetween(Window.unboundedPreceding, -1 if name in earlier else 0))
        for name, (kind, _) in both.items()
    }
    joined = ranged.withColumns(within).join(before, same)
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[_JOINED[kind](F.col(f"_before_{name}"), F.col(f"_value_{name}")).alias(name) for name, (kind, _) in both.items()],
    )


def with_rank(df: DataFrame, order: list[str | Column], keys: list[str] | None = None, name: str = "rank") -> DataFrame:
    """Append each row's number in order, from 1, within its key if any are given."""
    return with_running(df, order, {name: ("sum", F.lit(1).cast("long"))}, keys)
