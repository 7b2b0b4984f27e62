"""Change-log jobs over task_events: daily volume, distinct actors, busiest tasks.

The change log is the largest table and is skewed (one task holds about a tenth of
all events), so every job here reduces it with partial aggregation or a bounded
per-partition summary before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.dates import utc_day
from carepulse.functions.numeric import col
from carepulse.operators.sketches import distinct_count, frequent_items
from carepulse.sources import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_events")


def event_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task changes per UTC day and event type (copies of an event once), with the
    tasks touched and the changes that arrived more than a day late.

    One scan: copies are identical rows, so a hash distinct over the few projected
    columns removes them (partially on every map task); counts per (day, type, task)
    are then rolled up to (day, type), so distinct tasks never need a per-group set.
    """
    events = _events(spark, data_dir)
    late = F.unix_micros("ingested_at") - F.unix_micros("event_time") > F.lit(24 * 3600 * 1_000_000)
    once = events.select(
        "event_id", utc_day("event_time").alias("day"), "event_type", "task_id", late.alias("_late")
    ).distinct()
    per_task = once.groupBy("day", "event_type", "task_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(col("_late")).alias("_n_late")
    )
    return per_task.groupBy("day", "event_type").agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_tasks"), F.sum("_n_late").alias("n_late")
    )


EVENT_VOLUME_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, event_type, count(*) AS n, count(DISTINCT task_id) AS n_tasks,
       count(*) FILTER (WHERE ingested_at - event_time > INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT ON (event_id) * FROM task_events) GROUP BY 1, 2
"""


def approx_distinct_actors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct non-null actors (exact text) per UTC day of change.

    One HLL sketch per day, built partially on every map task and merged after the
    shuffle: the state per day is a few kilobytes whatever the number of actors.
    Counts below a few thousand are exact.
    """
    events = _events(spark, data_dir)
    return events.groupBy(utc_day("event_time").alias("day")).agg(distinct_count("actor").alias("actors"))


def approx_busiest_tasks(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tasks drawing at least `min_share` of all delivered changes (copies counted),
    found in one pass with a mergeable frequent-items summary; est_events is never
    below the true count and at most 0.05% of all rows above it."""
    hot = frequent_items(_events(spark, data_dir), "task_id", min_share)
    return hot.select(col("item").alias("task_id"), col("est_count").alias("est_events"))
