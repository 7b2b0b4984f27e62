"""Change-log and campaign-delivery jobs run as Structured Streaming queries.

Every job reads its raw table folder as a file stream, keeps its state in Spark's
checkpointed state store, and writes each micro-batch idempotently (a file sink or
a keyed log, see :mod:`carepulse.streaming.keyed_log`). A stopped job restarts from
its checkpoint: batches already committed are not replayed, and a batch that was
interrupted is rewritten as a whole, so nothing is lost or counted twice.

Each ``*_stream`` function processes everything available (trigger availableNow)
and returns the job's final table; without a root it runs in a fresh folder, so its
result is the complete answer over the source. ``start_*`` functions return the
running query on a long-lived root (resumed on every start) for callers that keep a
job running with their own trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carepulse.functions.numeric import col, num
from carepulse.functions.text import has_any
from carepulse.operators.sequence import HOUR_MICROS
from carepulse.operators.tasks import FIELD_EVENTS, STATE_COLUMNS, apply_changes, change_struct
from carepulse.sources import read_table, source_tag, stream_table, warehouse, write_table
from carepulse.sources.schemas import TASK_EVENTS
from carepulse.streaming import keyed_log

# Changes arriving more than this long after they were made are too late to count.
LATENESS_BOUND = "7 days"
# Files overlap in arrival time: an event may be read after others that arrived up to a day
# later. State is kept that much longer, so no event within the bound is lost.
WATERMARK_DELAY = "8 days"


def stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The long-lived checkpoint and sink folder of a job for one source folder: a job
    started again with it resumes where it stopped."""
    return f"{warehouse(spark)}/streams/{job}/{source_tag(data_dir)}/live"


def run_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """A fresh checkpoint and sink folder for one complete run of a job, so its result
    never depends on what an earlier run (or an earlier version of the job) left."""
    return f"{warehouse(spark)}/streams/{job}/{source_tag(data_dir)}/run-{uuid.uuid4().hex[:12]}"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on executor disks, not in memory: for state that
    grows with the source. A query that resumes keeps the store it was first started with."""
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job {query.name} failed: {query.exception()}")


def _start(df: DataFrame, name: str, root: str, output_mode: str, batch: Callable | None, once: bool,
           sink: str | None = None) -> StreamingQuery:
    writer = df.writeStream.queryName(f"{name}_{root.rsplit('/', 1)[-1]}").outputMode(output_mode)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    if once:
        writer = writer.trigger(availableNow=True)
    if batch is not None:
        return writer.foreachBatch(batch).start()
    return writer.format("parquet").start(sink)


# --- event_dedup_stream -------------------------------------------------------------


def start_event_dedup(
    spark: SparkSession, data_dir: str, root: str | None = None, once: bool = True
) -> StreamingQuery:
    """Forward the change log without redelivered copies into a deduplicated table.

    Deduplication keys on event_id in the state store with no time bound, because
    genuine changes may arrive months late and must still pass exactly once. The file
    sink commits each batch atomically through its own log, so a restart never emits
    an event twice.
    """
    root = root or stream_root(spark, "event_dedup_stream", data_dir)
    once_each = stream_table(spark, data_dir, "task_events").dropDuplicates(["event_id"])
    with _rocksdb_state(spark):
        return _start(once_each, "event_dedup", root, "append", None, once, sink=f"{root}/events")


def event_dedup_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The deduplicated change log: one row per distinct event_id, all columns."""
    root = root or run_root(spark, "event_dedup_stream", data_dir)
    _run(start_event_dedup(spark, data_dir, root))
    return spark.read.schema(TASK_EVENTS).parquet(f"{root}/events")


# --- event_counts_stream ------------------------------------------------------------


def start_event_counts(
    spark: SparkSession, data_dir: str, root: str | None = None, once: bool = True
) -> StreamingQuery:
    """Hourly counts per event type with a seven-day bound on lateness.

    A change counts only if it arrived within the bound after it was made. Copies
    are dropped within the watermark; windows are final once the watermark passes
    them and their state is dropped. Updated counts are upserted into the count
    table every micro-batch.
    """
    root = root or stream_root(spark, "event_counts_stream", data_dir)
    events = stream_table(spark, data_dir, "task_events")
    on_time = events.where(col("ingested_at") <= col("event_time") + F.expr(f"INTERVAL {LATENESS_BOUND}"))
    counts = (
        on_time.withWatermark("event_time", WATERMARK_DELAY)
        .dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(col("window.start").alias("window_start"), "event_type", "n")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_log.append_batch(batch, f"{root}/counts", batch_id)

    return _start(counts, "event_counts", root, "update", upsert, once)


def event_counts_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Final hourly counts (window_start, event_type, n)."""
    root = root or run_root(spark, "event_counts_stream", data_dir)
    _run(start_event_counts(spark, data_dir, root))
    schema = "window_start timestamp, event_type string, n long"
    log = keyed_log.read_log(spark, f"{root}/counts", spark.createDataFrame([], schema).schema)
    return keyed_log.latest_row(log, ["window_start", "event_type"])


# --- task_state_stream --------------------------------------------------------------


def start_task_state(
    spark: SparkSession, data_dir: str, root: str | None = None, once: bool = True
) -> StreamingQuery:
    """Keep the latest change of every task field from the change log.

    The state store holds, per task, the latest change of each field as a max over
    (event_time, event_id): late changes of any delay still apply, an older late
    change changes nothing, and redelivered copies cannot change a max. Every
    micro-batch applies the touched tasks' latest changes to their snapshot rows and
    upserts those rows into the task table; events of unknown tasks touch nothing.
    """
    root = root or stream_root(spark, "task_state_stream", data_dir)
    events = stream_table(spark, data_dir, "task_events")
    latest = events.groupBy("task_id").agg(*[F.max(change_struct(f)).alias(f"_{f}") for f in FIELD_EVENTS])
    snapshot = read_table(spark, data_dir, "tasks")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_log.append_batch(apply_changes(snapshot, batch, only_changed=True), f"{root}/task_table", batch_id)

    return _start(latest, "task_state", root, "update", upsert, once)


def task_state_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The task table: every snapshot row, with the rows of tasks that changed replaced
    by their upserted current state."""
    root = root or run_root(spark, "task_state_stream", data_dir)
    _run(start_task_state(spark, data_dir, root))
    tasks = read_table(spark, data_dir, "tasks")
    upserted = keyed_log.latest_row(keyed_log.read_log(spark, f"{root}/task_table", tasks.schema), ["task_id"])
    untouched = tasks.join(upserted.select("task_id"), "task_id", "left_anti")
    return untouched.unionByName(upserted).select(*STATE_COLUMNS)


# --- campaign_spend_stream ----------------------------------------------------------

CAMPAIGN_DAY_SCHEMA = "campaign_id long, report_date date, spend double, leads long, patients_acquired long"


def start_campaign_spend(
    spark: SparkSession, data_dir: str, root: str | None = None, once: bool = True
) -> StreamingQuery:
    """Keep the latest figures of every campaign day, a restatement replacing its day's earlier ones.

    The state store holds one load per campaign and day, the one with the greatest loaded_at.
    Loads combine before the shuffle, so a campaign with a third of all loads is spread over its
    days. Touched days are upserted; :func:`campaign_totals` adds them up.
    """
    root = root or stream_root(spark, "campaign_spend_stream", data_dir)
    figures = F.struct(
        num("spend").alias("spend"),
        num("leads").cast("long").alias("leads"),
        num("patients_acquired").cast("long").alias("patients_acquired"),
    )
    days = (
        stream_table(spark, data_dir, "campaign_results")
        .groupBy("campaign_id", "report_date")
        .agg(F.max_by(figures, "loaded_at").alias("figures"))
        .select("campaign_id", "report_date", "figures.*")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_log.append_batch(batch, f"{root}/days", batch_id)

    with _rocksdb_state(spark):
        return _start(days, "campaign_spend", root, "update", upsert, once)


def campaign_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per campaign over the days that the stream of a root folder has upserted so far."""
    log = keyed_log.read_log(spark, f"{root}/days", StructType.fromDDL(CAMPAIGN_DAY_SCHEMA))
    days = keyed_log.latest_row(log, ["campaign_id", "report_date"])
    sums = [F.sum(c).alias(c) for c in ("spend", "leads", "patients_acquired")]
    return days.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_days"), *sums)


def campaign_spend_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The table of totals per campaign (campaign_id, n_days, spend, leads, patients_acquired)."""
    root = root or run_root(spark, "campaign_spend_stream", data_dir)
    _run(start_campaign_spend(spark, data_dir, root))
    return write_table(campaign_totals(spark, root), "campaign_spend_totals", source=data_dir)


# --- blocked_alert_stream -----------------------------------------------------------

TASK_HOUR_SCHEMA = (
    "task_id long, hour long, starts_blocked boolean, ends_blocked boolean, "
    "alerts array<struct<event_time: timestamp, event_id: long, new_status: string>>"
)


def start_blocked_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None, once: bool = True
) -> StreamingQuery:
    """Find where tasks move into a blocked status.

    The state store holds the status changes of every task and hour. A late change puts only its
    own hour in order anew: no batch reads earlier changes from files, and a task with a third of
    all changes is spread over its hours. An hour's first change may follow a blocked one of an
    earlier hour; :func:`current_alerts` settles that from one small row per hour.
    """
    root = root or stream_root(spark, "blocked_alert_stream", data_dir)
    changes = F.array_sort(F.collect_set(F.struct("event_time", "event_id", "new_status")))

    def blocked(change: Column) -> Column:
        return has_any(change["new_status"], "blocked")

    ordered = col("changes")
    hours = (
        stream_table(spark, data_dir, "task_events")
        .where(col("event_type") == "status_change")
        .groupBy("task_id", F.floor(F.unix_micros("event_time") / HOUR_MICROS).alias("hour"))
        .agg(changes.alias("changes"))
        .select(
            "task_id",
            "hour",
            blocked(F.get(ordered, F.lit(0))).alias("starts_blocked"),
            blocked(F.element_at(ordered, -1)).alias("ends_blocked"),
            F.filter(ordered, lambda change, i: blocked(change) & ~blocked(F.get(ordered, i - 1))).alias("alerts"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keyed_log.append_batch(batch, f"{root}/hours", batch_id)

    with _rocksdb_state(spark):
        return _start(hours, "blocked_alerts", root, "update", upsert, once)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of all changes that the stream of a root folder has read so far."""
    log = keyed_log.read_log(spark, f"{root}/hours", StructType.fromDDL(TASK_HOUR_SCHEMA))
    before = F.lag("ends_blocked", 1, False).over(Window.partitionBy("task_id").orderBy("hour"))
    hours = keyed_log.latest_row(log, ["task_id", "hour"]).withColumn("was_blocked", before)
    # Only an hour that starts blocked can have a first alert that is none.
    alerts = F.when(col("starts_blocked") & col("was_blocked"), F.slice("alerts", 2, F.size("alerts"))).otherwise(col("alerts"))
    return hours.select("task_id", F.explode(alerts).alias("alert")).select(
        "alert.event_id", "task_id", "alert.event_time", "alert.new_status"
    )


def blocked_alert_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The table of alerts (event_id, task_id, event_time, new_status)."""
    root = root or run_root(spark, "blocked_alert_stream", data_dir)
    _run(start_blocked_alerts(spark, data_dir, root))
    return write_table(current_alerts(spark, root), "blocked_alerts", source=data_dir)


EVENT_DEDUP_STREAM_SQL = "SELECT DISTINCT ON (event_id) * FROM task_events"

EVENT_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, event_type, count(*) AS n
FROM (SELECT DISTINCT ON (event_id) * FROM task_events WHERE ingested_at <= event_time + INTERVAL 7 DAYS)
GROUP BY 1, 2
"""

CAMPAIGN_SPEND_STREAM_SQL = """
SELECT campaign_id, count(*) AS n_days, sum(coalesce(spend, 0e0)) AS spend,
       CAST(sum(coalesce(leads, 0)) AS BIGINT) AS leads,
       CAST(sum(coalesce(patients_acquired, 0)) AS BIGINT) AS patients_acquired
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY loaded_at DESC) AS rn
                     FROM campaign_results) WHERE rn = 1)
GROUP BY 1
"""
