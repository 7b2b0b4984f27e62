"""Task jobs: status counts, workload, overdue reports, the task board and merges.

Every job takes the Spark session and the folder holding the raw tables. Jobs with
a report date read it once on the driver (see :func:`resolve_as_of`), so every
partition and retry sees the same day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.dates import date_lit, days_overdue, is_open, resolve_as_of, utc_day
from carepulse.functions.numeric import col, num
from carepulse.functions.text import group_key, has_any, tone, trim_text
from carepulse.operators import aggregates, reports
from carepulse.operators.graph import latest_blockers
from carepulse.operators.scoring import task_priority_score
from carepulse.operators.tasks import STATE_COLUMNS, apply_changes, good_events, latest_changes, quarantine_events
from carepulse.plans import _sql as q
from carepulse.sources import read_table, write_table


def _tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tasks")


def task_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks per raw status text ('Blocked' and 'BLOCKED' stay apart)."""
    return aggregates.count_by(_tasks(spark, data_dir), "status")


TASK_STATUS_COUNTS_SQL = f"""
SELECT {q.unknown('status')} AS status, count(*) AS n FROM tasks GROUP BY 1
"""


def impact_by_workstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial impact per workstream as typed; negative impact subtracts."""
    return aggregates.group_sum(_tasks(spark, data_dir), "workstream", "financial_impact", value_name="total_impact")


IMPACT_BY_WORKSTREAM_SQL = f"""
SELECT {q.unknown('workstream')} AS workstream, sum({q.n('financial_impact')}) AS total_impact
FROM tasks GROUP BY 1
"""


def overdue_aging_by_owner(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Items, overdue items and days late per owner on the report date."""
    day = resolve_as_of(spark, as_of)
    return reports.overdue_aging(_tasks(spark, data_dir), "owner", day)


OVERDUE_AGING_BY_OWNER_SQL = f"""
SELECT {q.unknown('owner')} AS owner, count(*) AS n_items,
       count(*) FILTER (WHERE d > 0) AS n_overdue,
       CAST(sum(d) AS BIGINT) AS total_days_overdue, CAST(max(d) AS INTEGER) AS max_days_overdue
FROM (SELECT *, {q.days_overdue('due_date', 'status', 'current_date')} AS d FROM tasks) GROUP BY 1
"""


def task_status_tones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks per display tone and raw status text."""
    return reports.status_breakdown(_tasks(spark, data_dir), "status")


TASK_STATUS_TONES_SQL = f"""
SELECT {q.tone('status')} AS tone, {q.unknown('status')} AS status, count(*) AS n FROM tasks GROUP BY 1, 2
"""


def priority_board(tasks: DataFrame, as_of: dt.date) -> DataFrame:
    """The task board: every task with days overdue, urgency score and status tone."""
    day = date_lit(as_of)
    return tasks.withColumns(
        {
            "days_overdue": days_overdue("due_date", "status", day),
            "priority_score": task_priority_score(day),
            "tone": tone("status"),
        }
    )


def task_priority_board(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Score every task's urgency on the report date and write the task board
    (input columns kept); returns the board's key and scores."""
    board = priority_board(_tasks(spark, data_dir), resolve_as_of(spark, as_of))
    written = write_table(board, "task_priority_board", source=data_dir)
    return written.select("task_id", "days_overdue", "priority_score", "tone")


TASK_PRIORITY_BOARD_SQL = f"""
SELECT task_id, {q.days_overdue('due_date', 'status', 'current_date')} AS days_overdue,
  {q.score(
    "(CASE priority WHEN 'Critical' THEN 38e0 WHEN 'High' THEN 28e0 WHEN 'Medium' THEN 18e0 "
    "WHEN 'Low' THEN 8e0 ELSE 10e0 END) + "
    + q.days_overdue('due_date', 'status', 'current_date') + " * 3e0 + "
    "least(28e0, " + q.n('financial_impact') + " / 35000e0) + " + q.n('dependency_importance') + " + "
    "(CASE WHEN " + q.has('status', 'blocked') + " THEN 12e0 WHEN " + q.has('status', 'waiting')
    + " THEN 6e0 ELSE 0e0 END)"
  )} AS priority_score,
  {q.tone('status')} AS tone
FROM tasks
"""


def task_workload_by_owner(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Open tasks, overdue ones and summed urgency per owner with open work."""
    day = date_lit(resolve_as_of(spark, as_of))
    tasks = _tasks(spark, data_dir).where(is_open("status"))
    return (
        tasks.select(
            group_key("owner").alias("owner"),
            days_overdue("due_date", "status", day).alias("_late"),
            task_priority_score(day).alias("_score"),
        )
        .groupBy("owner")
        .agg(
            F.count(F.lit(1)).alias("n_open"),
            F.count_if(col("_late") > 0).alias("n_overdue"),
            F.sum(col("_score").cast("long")).alias("score_sum"),
        )
    )


TASK_WORKLOAD_BY_OWNER_SQL = f"""
SELECT {q.unknown('t.owner')} AS owner, count(*) AS n_open,
       count(*) FILTER (WHERE b.days_overdue > 0) AS n_overdue,
       CAST(sum(b.priority_score) AS BIGINT) AS score_sum
FROM tasks t JOIN ({TASK_PRIORITY_BOARD_SQL}) b USING (task_id)
WHERE {q.open_status('t.status')} GROUP BY 1
"""


def task_due_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks due per ISO week (Monday start), with critical ones and impact."""
    tasks = _tasks(spark, data_dir).where(is_open("status") & col("due_date").isNotNull())
    return (
        tasks.select(
            F.next_day(F.date_sub(col("due_date"), 7), "Mon").alias("week_start"),
            (col("priority") == "Critical").alias("_critical"),
            num("financial_impact").alias("_impact"),
        )
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("n_due"),
            F.count_if(F.coalesce(col("_critical"), F.lit(False))).alias("n_critical"),
            F.sum("_impact").alias("impact"),
        )
    )


TASK_DUE_CALENDAR_SQL = f"""
SELECT CAST(date_trunc('week', due_date) AS DATE) AS week_start, count(*) AS n_due,
       count(*) FILTER (WHERE priority = 'Critical') AS n_critical, sum({q.n('financial_impact')}) AS impact
FROM tasks WHERE due_date IS NOT NULL AND {q.open_status('status')} GROUP BY 1
"""

# Lateness buckets in days, as (label, first day, last day); the last is open-ended.
AGE_BUCKETS = (("1-30", 1, 30), ("31-90", 31, 90), ("91-180", 91, 180), (">180", 181, None))


def age_bucket(days: str) -> F.Column:
    expr = None
    for label, lo, hi in AGE_BUCKETS:
        cond = (col(days) >= lo) if hi is None else col(days).between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def overdue_age_buckets(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Overdue tasks per priority and lateness bucket, with their impact."""
    day = date_lit(resolve_as_of(spark, as_of))
    late = (
        _tasks(spark, data_dir)
        .select(
            group_key("priority").alias("priority"),
            days_overdue("due_date", "status", day).alias("_late"),
            num("financial_impact").alias("_impact"),
        )
        .where(col("_late") > 0)
    )
    return (
        late.withColumn("bucket", age_bucket("_late"))
        .groupBy("priority", "bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_impact").alias("financial_impact"))
    )


OVERDUE_AGE_BUCKETS_SQL = f"""
SELECT priority, CASE WHEN d <= 30 THEN '1-30' WHEN d <= 90 THEN '31-90' WHEN d <= 180 THEN '91-180' ELSE '>180' END
       AS bucket, count(*) AS n, sum(i) AS financial_impact
FROM (SELECT {q.unknown('priority')} AS priority, {q.days_overdue('due_date', 'status', 'current_date')} AS d,
             {q.n('financial_impact')} AS i FROM tasks) WHERE d > 0 GROUP BY 1, 2
"""


def approx_impact_quantiles_by_priority(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of financial impact per priority.

    A mergeable quantile summary per group: rank error at most 1/accuracy of the
    group size, and each map task ships one bounded summary per group, however
    large a group grows.
    """
    tasks = _tasks(spark, data_dir).where(col("financial_impact").isNotNull())
    qs = F.percentile_approx("financial_impact", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = tasks.groupBy(group_key("priority").alias("priority")).agg(qs.alias("_q"))
    return out.select("priority", *[col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def task_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the task snapshot and write the current task table;
    events of unknown tasks are set aside in their own table with their ids."""
    from carepulse.sources.storage import cut_lineage

    tasks = _tasks(spark, data_dir)
    events = read_table(spark, data_dir, "task_events")
    # One pass over the log: the latest change per task and field (a task-sized
    # table) serves both the merge and the search for unknown tasks.
    latest = cut_lineage(latest_changes(events))
    current = write_table(apply_changes(tasks, latest), "tasks_current", source=data_dir)
    unknown_ids = latest.select("task_id").join(tasks.select("task_id"), "task_id", "left_anti")
    unknown = events.join(unknown_ids, "task_id", "left_semi").select("event_id", "task_id").distinct()
    write_table(unknown, "task_events_unknown_task", source=data_dir)
    return current.select(*STATE_COLUMNS)


TASK_SNAPSHOT_MERGE_SQL = """
WITH pick AS (
  SELECT task_id, event_type, event_time AS t, new_status, new_priority, new_due_date, new_financial_impact
  FROM (SELECT *, row_number() OVER (PARTITION BY task_id, event_type ORDER BY event_time DESC, event_id DESC) AS rn
        FROM task_events) WHERE rn = 1)
SELECT k.task_id,
  CASE WHEN s.t > k.updated_at THEN s.new_status ELSE k.status END AS status,
  CASE WHEN p.t > k.updated_at THEN p.new_priority ELSE k.priority END AS priority,
  CASE WHEN d.t > k.updated_at THEN d.new_due_date ELSE k.due_date END AS due_date,
  CASE WHEN i.t > k.updated_at THEN i.new_financial_impact ELSE k.financial_impact END AS financial_impact,
  greatest(k.updated_at,
    CASE WHEN s.t > k.updated_at THEN s.t END, CASE WHEN p.t > k.updated_at THEN p.t END,
    CASE WHEN d.t > k.updated_at THEN d.t END, CASE WHEN i.t > k.updated_at THEN i.t END) AS updated_at
FROM tasks k
LEFT JOIN pick s ON s.task_id = k.task_id AND s.event_type = 'status_change'
LEFT JOIN pick p ON p.task_id = k.task_id AND p.event_type = 'priority_change'
LEFT JOIN pick d ON d.task_id = k.task_id AND d.event_type = 'due_change'
LEFT JOIN pick i ON i.task_id = k.task_id AND i.event_type = 'impact_change'
"""


def task_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the change log. Good events are written unchanged to the table
    ``task_events_good``; bad ones, once each, with the first rule they break, to the
    quarantine table, which is returned."""
    tasks, events = _tasks(spark, data_dir), read_table(spark, data_dir, "task_events")
    write_table(good_events(tasks, events), "task_events_good", source=data_dir)
    bad = quarantine_events(tasks, events)
    return write_table(bad, "task_events_quarantine", source=data_dir)


TASK_EVENT_QUARANTINE_SQL = f"""
SELECT DISTINCT event_id, task_id, reason FROM (
  SELECT e.event_id, e.task_id, CASE
    WHEN k.task_id IS NULL THEN 'unknown_task'
    WHEN e.event_type = 'status_change' AND (e.new_status IS NULL OR {q.trim('e.new_status')} = '') THEN 'empty_status'
    WHEN e.event_type = 'due_change' AND e.new_due_date IS NULL THEN 'missing_due_date'
    WHEN e.event_type = 'impact_change' AND (e.new_financial_impact IS NULL OR e.new_financial_impact < 0)
      THEN 'bad_impact'
    WHEN e.event_type = 'comment' AND (e.comment IS NULL OR {q.trim('e.comment')} = '') THEN 'empty_comment'
  END AS reason
  FROM task_events e LEFT JOIN tasks k USING (task_id)) WHERE reason IS NOT NULL
"""


def task_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to the first status change saying 'complete' (substring, so
    'Incomplete' counts too), for every known task that has one."""
    events = read_table(spark, data_dir, "task_events")
    done = (
        events.where((col("event_type") == "status_change") & has_any("new_status", "complete"))
        .groupBy("task_id")
        .agg(F.min("event_time").alias("completed_at"))
    )
    tasks = _tasks(spark, data_dir).select("task_id", "created_at")
    seconds = F.unix_micros("completed_at") - F.unix_micros("created_at")
    return done.join(tasks, "task_id").select(
        "task_id", "completed_at", (seconds / F.lit(86_400_000_000.0)).alias("cycle_days")
    )


TASK_CYCLE_TIME_SQL = f"""
SELECT d.task_id, d.completed_at,
       (epoch_us(d.completed_at) - epoch_us(k.created_at)) / 86400000000e0 AS cycle_days
FROM (SELECT task_id, min(event_time) AS completed_at FROM task_events
      WHERE event_type = 'status_change' AND {q.has('new_status', 'complete')} GROUP BY 1) d
JOIN tasks k USING (task_id)
"""


def blocker_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every task waiting on another, the task blocking it at the root of its
    dependency chain and the chain's length; null for chains that enter a cycle."""
    from carepulse.operators.graph import chain_roots

    return chain_roots(_tasks(spark, data_dir))


BLOCKER_CHAIN_ROOTS_SQL = """
WITH RECURSIVE walk(task_id, cur, depth, seen) AS (
  SELECT task_id, depends_on, 1, [task_id] FROM tasks WHERE depends_on IS NOT NULL
  UNION ALL
  SELECT w.task_id, t.depends_on, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN tasks t ON t.task_id = w.cur
  WHERE t.depends_on IS NOT NULL AND NOT list_contains(w.seen, w.cur)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY depth DESC) AS rn FROM walk)
         WHERE rn = 1)
SELECT l.task_id,
  CASE WHEN t.task_id IS NULL OR t.depends_on IS NULL THEN l.cur END AS root_id,
  CAST(CASE WHEN t.task_id IS NULL OR t.depends_on IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last l LEFT JOIN tasks t ON t.task_id = l.cur
"""


def blocked_impact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task that others wait on (directly or through others): how many distinct
    tasks wait on it and their total financial impact. Referenced but unknown task
    ids are included, since tasks wait on them too."""
    from carepulse.operators.graph import waiting_rollup

    return waiting_rollup(_tasks(spark, data_dir))


BLOCKED_IMPACT_ROLLUP_SQL = f"""
WITH RECURSIVE reach(src, cur, seen) AS (
  SELECT task_id, depends_on, [task_id] FROM tasks WHERE depends_on IS NOT NULL
  UNION ALL
  SELECT r.src, t.depends_on, list_append(r.seen, r.cur)
  FROM reach r JOIN tasks t ON t.task_id = r.cur
  WHERE t.depends_on IS NOT NULL AND NOT list_contains(r.seen, r.cur)),
pairs AS (SELECT DISTINCT src, cur FROM reach WHERE src <> cur)
SELECT p.cur AS task_id, count(*) AS n_waiting, sum({q.n('t.financial_impact')}) AS impact_waiting
FROM pairs p JOIN tasks t ON t.task_id = p.src GROUP BY 1
"""


def task_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks that cannot be done on time, because an open task that they wait on (directly
    or through others) is due later: which one, when, and how many days too late."""
    tasks = _tasks(spark, data_dir).select("task_id", "depends_on", "due_date", is_open("status").alias("open"))
    waiting = latest_blockers(tasks.where(col("open")))
    return waiting.where(col("latest_due") > col("due_date")).select(
        "task_id", "blocking_task_id", "latest_due", F.datediff("latest_due", "due_date").alias("days_short")
    )


TASK_SCHEDULE_CONFLICTS_SQL = f"""
WITH RECURSIVE t AS (SELECT task_id, depends_on, due_date FROM tasks WHERE {q.open_status('status')}),
w AS (SELECT t.task_id, b.task_id AS other FROM t JOIN t b ON b.task_id = t.depends_on
      UNION SELECT w.task_id, b.task_id FROM w JOIN t ON t.task_id = w.other JOIN t b ON b.task_id = t.depends_on),
l AS (SELECT DISTINCT ON (w.task_id) w.task_id, b.task_id AS blocking_task_id, b.due_date AS latest_due
      FROM w JOIN t b ON b.task_id = w.other WHERE b.due_date IS NOT NULL AND w.other <> w.task_id
      ORDER BY w.task_id, b.due_date DESC, b.task_id)
SELECT l.*, CAST(date_diff('day', t.due_date, latest_due) AS INTEGER) AS days_short
FROM l JOIN t ON t.task_id = l.task_id WHERE latest_due > t.due_date
"""


def status_events(events: DataFrame, with_null_status: bool = True) -> DataFrame:
    """Status changes of the log, each event once (copies removed by a shuffle on
    the event's columns, which spreads evenly whatever the task skew)."""
    s = events.where(col("event_type") == "status_change").select(
        "event_id", "task_id", "event_time", "event_type", "new_status"
    )
    if not with_null_status:
        s = s.where(col("new_status").isNotNull())
    # Copies are identical rows: a hash distinct over these columns removes them.
    return s.distinct()


def task_status_durations(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Hours each task spent in each status (trimmed, lower-cased; empty reads as
    'unknown') up to a cut-off instant, from its status-change history: each change
    opens an interval ending at the task's next change or at the cut-off."""
    from carepulse.functions.dates import instant_lit, resolve_cutoff
    from carepulse.operators.sequence import with_neighbors

    cutoff = instant_lit(resolve_cutoff(spark, as_of))
    events = status_events(read_table(spark, data_dir, "task_events"), with_null_status=False)
    events = events.where(col("event_time") < cutoff).select("event_id", "task_id", "event_time", "new_status")
    linked = with_neighbors(events, "task_id", "event_time", "event_id", [])
    ends = F.coalesce(col("next.t"), cutoff)
    label = F.lower(trim_text("new_status"))
    return (
        linked.select(
            "task_id",
            F.when(label == "", F.lit("unknown")).otherwise(label).alias("status"),
            ((F.unix_micros(ends) - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)).alias("_hours"),
        )
        .groupBy("task_id", "status")
        .agg(F.sum("_hours").alias("hours"), F.count(F.lit(1)).alias("n_entries"))
    )


TASK_STATUS_DURATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (event_id) * FROM task_events
           WHERE event_type = 'status_change' AND new_status IS NOT NULL
             AND event_time < CAST(current_date AS TIMESTAMPTZ)),
o AS (SELECT task_id, CASE WHEN {q.trim('new_status')} = '' THEN 'unknown' ELSE lower({q.trim('new_status')}) END AS status,
        event_time, coalesce(lead(event_time) OVER (PARTITION BY task_id ORDER BY event_time, event_id),
                             CAST(current_date AS TIMESTAMPTZ)) AS ends FROM s)
SELECT task_id, status, sum(epoch_us(ends) - epoch_us(event_time)) / 3600000000e0 AS hours, count(*) AS n_entries
FROM o GROUP BY 1, 2
"""


def blocked_alerts(events: DataFrame) -> DataFrame:
    """Status changes into a blocked status: new_status contains 'blocked' (case
    ignored) and the task's previous status change did not, or there was none."""
    from carepulse.operators.sequence import with_neighbors

    changes = status_events(events).select("event_id", "task_id", "event_time", "new_status")
    linked = with_neighbors(changes, "task_id", "event_time", "event_id", ["new_status"])
    return linked.where(has_any("new_status", "blocked") & ~has_any(col("prev.new_status"), "blocked")).select(
        "event_id", "task_id", "event_time", "new_status"
    )


BLOCKED_ALERTS_SQL = f"""
SELECT event_id, task_id, event_time, new_status FROM (
  SELECT *, lag(new_status) OVER (PARTITION BY task_id ORDER BY event_time, event_id) AS prev_status
  FROM (SELECT DISTINCT ON (event_id) * FROM task_events WHERE event_type = 'status_change'))
WHERE {q.has('new_status', 'blocked')} AND NOT {q.has('prev_status', 'blocked')}
"""

# Month ends of the overdue trend: the last day of each month from January 2024 to
# December 2026.
TREND_FIRST_MONTH, TREND_MONTHS = dt.date(2024, 1, 1), 36


def task_overdue_trend(
    spark: SparkSession, data_dir: str, first_month: dt.date = TREND_FIRST_MONTH, months: int = TREND_MONTHS
) -> DataFrame:
    """Open and overdue tasks at each month end, replaying the change log.

    The state of a task at month end M applies every change made until that day ends
    (in UTC) to its snapshot row. A task is overdue if it is open and due before M. Nothing is expanded per task and
    month: changes are reduced to the latest status and due-date change per (task,
    month), a partial aggregate; a running max over a task's change months (at most
    `months` rows) gives the state in force from each change on. Between changes a
    task's open flag is constant and its overdue flag switches on at most once (when
    a month end passes the due date), so each such segment contributes +1/-1 at its
    bounds. Summing those deltas per month and running them over the months gives
    the counts; the shuffle carries deltas, not tasks times months.
    """
    tasks = _tasks(spark, data_dir).select("task_id", "status", "due_date")
    events = read_table(spark, data_dir, "task_events").where(
        col("event_type").isin("status_change", "due_change")
    )
    first = F.lit(first_month)

    def month_index(day: F.Column) -> F.Column:
        return (F.year(day) - F.year(first)) * 12 + (F.month(day) - F.month(first))

    staged = events.withColumn("m", F.greatest(month_index(utc_day("event_time")), F.lit(0)))
    per_month = latest_changes(staged.where(col("m") < months), ["task_id", "m"]).select(
        "task_id", "m", "_status", "_due_date"
    )
    by_task = Window.partitionBy("task_id").orderBy("m")
    running = by_task.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = per_month.select(
        "task_id",
        col("m").alias("a"),
        (F.coalesce(F.lead("m").over(by_task), F.lit(months)) - 1).alias("b"),
        F.max("_status").over(running).alias("_status"),
        F.max("_due_date").over(running).alias("_due_date"),
    ).join(tasks, "task_id")
    first_change = per_month.groupBy("task_id").agg(F.min("m").alias("_first"))
    before = tasks.join(first_change, "task_id", "left").select(
        "task_id",
        F.lit(0).alias("a"),
        (F.coalesce(col("_first"), F.lit(months)) - 1).alias("b"),
        F.lit(None).alias("_status"),
        F.lit(None).alias("_due_date"),
        "status",
        "due_date",
    )
    segments = changed.unionByName(before, allowMissingColumns=True).where(col("b") >= col("a"))
    status = F.when(col("_status").isNotNull(), col("_status.v")).otherwise(col("status"))
    due = F.when(col("_due_date").isNotNull(), col("_due_date.v")).otherwise(col("due_date"))
    flagged = segments.select("a", "b", is_open(status).alias("_open"), due.alias("_due"))
    # Overdue from the first month end after the due date (a task due on a month end
    # is not late on it).
    due_month = month_index(col("_due")) + F.when(col("_due") == F.last_day(col("_due")), 1).otherwise(0)
    late_from = F.greatest(col("a"), due_month)
    can_be_late = col("_due").isNotNull() & col("_open") & (late_from <= col("b"))
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    deltas = flagged.select(
        F.explode(
            F.array(
                F.struct(col("a").alias("m"), F.when(col("_open"), one).otherwise(zero).alias("d_open"), zero.alias("d_late")),
                F.struct((col("b") + 1).alias("m"), F.when(col("_open"), -one).otherwise(zero).alias("d_open"), zero.alias("d_late")),
                F.struct(late_from.alias("m"), zero.alias("d_open"), F.when(can_be_late, one).otherwise(zero).alias("d_late")),
                F.struct((col("b") + 1).alias("m"), zero.alias("d_open"), F.when(can_be_late, -one).otherwise(zero).alias("d_late")),
            )
        ).alias("d")
    ).select("d.*")
    per_m = deltas.where(col("m") < months).groupBy("m").agg(F.sum("d_open").alias("_do"), F.sum("d_late").alias("_dl"))
    grid = spark.range(months).select(col("id").cast("int").alias("m"))
    # A table of `months` rows: the running sum over it is a fixed-size window.
    over_months = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = grid.join(F.broadcast(per_m), "m", "left").select(
        "m",
        F.sum(F.coalesce(col("_do"), zero)).over(over_months).alias("n_open"),
        F.sum(F.coalesce(col("_dl"), zero)).over(over_months).alias("n_overdue"),
    )
    return counts.select(
        F.last_day(F.add_months(first, col("m"))).alias("month_end"),
        col("n_open").cast("long"),
        col("n_overdue").cast("long"),
    )


TASK_OVERDUE_TREND_SQL = f"""
WITH m AS (SELECT CAST(last_day(d) AS DATE) AS month_end
           FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) g(d)),
e AS (SELECT DISTINCT ON (event_id) * FROM task_events),
l AS (SELECT * FROM (
        SELECT m.month_end, e.task_id, e.event_type, e.new_status, e.new_due_date,
          row_number() OVER (PARTITION BY m.month_end, e.task_id, e.event_type
                             ORDER BY e.event_time DESC, e.event_id DESC) AS rn
        FROM e JOIN m ON e.event_time < CAST(m.month_end + 1 AS TIMESTAMPTZ)
        WHERE e.event_type IN ('status_change', 'due_change')) WHERE rn = 1),
st AS (SELECT m.month_end, t.task_id,
         CASE WHEN s.task_id IS NOT NULL THEN s.new_status ELSE t.status END AS status,
         CASE WHEN d.task_id IS NOT NULL THEN d.new_due_date ELSE t.due_date END AS due_date
       FROM tasks t CROSS JOIN m
       LEFT JOIN l s ON s.task_id = t.task_id AND s.month_end = m.month_end AND s.event_type = 'status_change'
       LEFT JOIN l d ON d.task_id = t.task_id AND d.month_end = m.month_end AND d.event_type = 'due_change')
SELECT month_end, count(*) FILTER (WHERE {q.open_status('status')}) AS n_open,
       count(*) FILTER (WHERE {q.open_status('status')} AND due_date < month_end) AS n_overdue
FROM st GROUP BY 1
"""
