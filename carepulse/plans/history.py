"""The history of every task's state, to look up any past board and to see how long tasks take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.dates import CLOSED_WORDS, instant_lit, resolve_cutoff
from carepulse.functions.numeric import col
from carepulse.functions.text import group_key, has_any
from carepulse.operators.running import with_running
from carepulse.operators.sequence import with_neighbors
from carepulse.operators.tasks import FIELD_EVENTS
from carepulse.plans import _sql as q
from carepulse.sources import read_table, write_table


def state_periods(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """One row per task and period in which its status, priority, due date and impact stay the
    same; valid_to is null for the period that lasts.

    An event sets one of the four fields, which are all null at first; the task's row sets all
    of them at its updated_at and overrules events of that instant. Among events of one task,
    type and time the largest event_id counts. Events of unknown tasks are left out.

    Changes are reduced to one row per task and instant, and each field's latest value is
    carried forward across sorted ranges, so a task with a tenth of all events is spread over many tasks of Spark.
    """
    fields = list(FIELD_EVENTS)

    def setting(from_row: int, event_id: F.Column, value: str) -> F.Column:
        return F.struct(F.lit(from_row).alias("from_row"), event_id.alias("id"), col(value).alias("value"))

    set_by_event = [
        F.when(col("event_type") == kind, setting(0, col("event_id"), value)).alias(field)
        for field, (kind, value) in FIELD_EVENTS.items()
    ]
    changes = events.where(col("event_type").isin([kind for kind, _ in FIELD_EVENTS.values()]))
    changes = changes.select("task_id", col("event_time").alias("valid_from"), *set_by_event)
    set_by_row = [setting(1, F.lit(0).cast("long"), field).alias(field) for field in fields]
    rows = tasks.select("task_id", col("updated_at").alias("valid_from"), *set_by_row)
    instants = (
        changes.join(tasks.select("task_id"), "task_id", "left_semi")
        .unionByName(rows)
        .groupBy("task_id", "valid_from")
        .agg(*[F.max(field).alias(f"_{field}") for field in fields])
    )

    def latest(name: str) -> dict:
        value = {f: F.when(col(f"_{f}").isNotNull(), F.struct("valid_from", col(f"_{f}.value").alias("value"))) for f in fields}
        return {f"{name}{f}": ("max", value[f]) for f in fields}

    states = with_running(instants, ["valid_from"], latest(""), ["task_id"], earlier=latest("old_"))
    is_first = F.coalesce(*[F.when(col(f"old_{f}").isNotNull(), F.lit(False)) for f in fields], F.lit(True))
    changed = is_first
    for f in fields:
        changed = changed | ~col(f"{f}.value").eqNullSafe(col(f"old_{f}.value"))
    periods = states.where(changed).select("task_id", "valid_from", *[col(f"{f}.value").alias(f) for f in fields])
    linked = with_neighbors(periods, "task_id", "valid_from", "valid_from", [])
    return linked.select("task_id", "valid_from", col("next.t").alias("valid_to"), *fields)


def task_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every task's state over time from the change log and write it as the history table."""
    tasks, events = read_table(spark, data_dir, "tasks"), read_table(spark, data_dir, "task_events")
    return write_table(state_periods(tasks, events), "task_history", source=data_dir)


def _latest_sql(field: str) -> str:
    kind, value = FIELD_EVENTS[field]
    return f"""{field}_set AS (SELECT DISTINCT ON (task_id, t) task_id, t, v FROM (
  SELECT task_id, event_time AS t, 0 AS from_row, event_id AS id, {value} AS v FROM task_events WHERE event_type = '{kind}'
  UNION ALL SELECT task_id, updated_at, 1, 0, {field} FROM tasks) ORDER BY task_id, t, from_row DESC, id DESC, v DESC NULLS LAST)"""


TASK_HISTORY_SQL = f"""
WITH {", ".join(_latest_sql(f) for f in FIELD_EVENTS)},
instants AS (SELECT DISTINCT task_id, t FROM ({" UNION ALL ".join(f"SELECT task_id, t FROM {f}_set" for f in FIELD_EVENTS)})
             WHERE task_id IN (SELECT task_id FROM tasks)),
states AS (SELECT i.task_id, i.t, {", ".join(f"{f}_set.v AS {f}" for f in FIELD_EVENTS)} FROM instants i
           {" ".join(f"ASOF LEFT JOIN {f}_set ON {f}_set.task_id = i.task_id AND {f}_set.t <= i.t" for f in FIELD_EVENTS)}),
starts AS (SELECT * FROM states WINDOW w AS (PARTITION BY task_id ORDER BY t)
           QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{f} IS DISTINCT FROM lag({f}) OVER w" for f in FIELD_EVENTS)})
SELECT task_id, t AS valid_from, lead(t) OVER (PARTITION BY task_id ORDER BY t) AS valid_to, {", ".join(FIELD_EVENTS)} FROM starts
"""


DAY_MICROS = 86_400_000_000


def task_completion_curve(spark: SparkSession, data_dir: str, as_of: dt.datetime | str = "2026-12-31") -> DataFrame:
    """How long tasks really take per workstream: the share still open after so many days.

    An average over finished tasks leaves out those that drag on. Here an open task counts as
    at risk up to its present age (the Kaplan-Meier estimate). A task ends when it is first
    completed, closed or cancelled, even if reopened later. Tasks are counted per workstream and
    age before they are ordered, so a window holds a row per day of age.
    """
    tasks, events = read_table(spark, data_dir, "tasks"), read_table(spark, data_dir, "task_events")
    now = instant_lit(resolve_cutoff(spark, as_of))
    closed_at = F.when(has_any("status", *CLOSED_WORDS), col("valid_from"))
    spans = state_periods(tasks, events).groupBy("task_id").agg(F.min("valid_from").alias("first"), F.min(closed_at).alias("closed"))
    known = tasks.select("task_id", "workstream", "created_at").join(spans, "task_id")
    begun = known.withColumn("start", F.least("created_at", "first")).where(col("start") < now)
    ended = F.coalesce(col("closed") < now, F.lit(False))
    micros = F.unix_micros(F.when(ended, col("closed")).otherwise(now)) - F.unix_micros("start")
    ages = begun.groupBy(group_key("workstream").alias("workstream"), F.floor(micros / DAY_MICROS).cast("int").alias("days"))
    counts = ages.agg(F.count(F.lit(1)).alias("n"), F.count_if(ended).alias("n_ended"))
    by_age = Window.partitionBy("workstream").orderBy("days")
    at_risk = F.sum("n").over(by_age.rowsBetween(0, Window.unboundedFollowing))
    kept = F.product(1 - col("n_ended") / col("n_at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0))
    curve = counts.withColumn("n_at_risk", at_risk).withColumn("share_open", kept)
    return curve.where(col("n_ended") > 0).select("workstream", "days", "n_at_risk", "n_ended", "share_open")


TASK_COMPLETION_CURVE_SQL = f"""
WITH p AS (SELECT task_id, min(valid_from) AS first, min(valid_from) FILTER (NOT {q.open_status("status")}) AS closed
           FROM ({TASK_HISTORY_SQL}) GROUP BY 1),
s AS (SELECT {q.unknown("workstream")} AS workstream, least(created_at, first) AS a, closed, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS z
      FROM tasks JOIN p USING (task_id)),
t AS (SELECT workstream, coalesce(closed < z, false) AS ended,
             CAST((epoch_us(CASE WHEN closed < z THEN closed ELSE z END) - epoch_us(a)) // {DAY_MICROS} AS INTEGER) AS days
      FROM s WHERE a < z),
r AS (SELECT workstream, days, count(*) AS n_ended,
             (SELECT count(*) FROM t o WHERE o.workstream = t.workstream AND o.days >= t.days) AS n_at_risk
      FROM t WHERE ended GROUP BY workstream, days)
SELECT *, product(1 - n_ended / n_at_risk) OVER (PARTITION BY workstream ORDER BY days) AS share_open FROM r
"""
