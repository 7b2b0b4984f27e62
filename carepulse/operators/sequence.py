"""Neighbouring events of the same key, without putting a key's history in one task.

A window partitioned by task alone would send every change of the busiest task (a
tenth of the log) to one task. Instead events are ordered within (key, time
bucket) windows, and the first and last event of every bucket are found with a
partial aggregate; a second, tiny window over bucket summaries (one row per key
and active bucket) links each bucket to the buckets before and after it. Only the
first and last event of each bucket need that link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col

HOUR_MICROS = 3_600_000_000


def with_neighbors(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    payload: list[str],
    bucket_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Append ``prev`` and ``next``: structs (t, id, <payload>) of the previous and
    next row of the same key in (time, tie) order, null at either end."""
    item = F.struct(
        col(time_col).alias("t"), col(tie_col).alias("id"), *[col(c).alias(c) for c in payload]
    )
    bucketed = df.withColumns(
        {"_bucket": F.floor(F.unix_micros(time_col) / F.lit(bucket_micros)), "_item": item}
    )
    inner = Window.partitionBy(key, "_bucket").orderBy(col(time_col), col(tie_col))
    local = bucketed.withColumns(
        {"_lprev": F.lag("_item").over(inner), "_lnext": F.lead("_item").over(inner)}
    )
    ends = bucketed.groupBy(key, "_bucket").agg(F.min("_item").alias("_first"), F.max("_item").alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    links = ends.select(
        key,
        "_bucket",
        F.lag("_last").over(across).alias("_bprev"),
        F.lead("_first").over(across).alias("_bnext"),
    )
    joined = local.join(links, [key, "_bucket"])
    return joined.withColumns(
        {"prev": F.coalesce("_lprev", "_bprev"), "next": F.coalesce("_lnext", "_bnext")}
    ).drop("_bucket", "_item", "_lprev", "_lnext", "_bprev", "_bnext")
