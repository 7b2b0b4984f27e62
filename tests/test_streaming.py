"""Streaming jobs over several micro-batches and a restart equal their batch answers."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carepulse.plans import tasks as task_jobs
from carepulse.sources import read_table
from carepulse.sources.schemas import TASK_EVENTS
from carepulse.streaming import jobs
from sqlcheck import compare

PARTS = 3


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_source(spark, data_root):
    """A data folder whose change log and campaign loads are folders of files in
    arrival order, the last file held back to arrive after a restart."""
    origin = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="carepulse-stream-src-")
    held = tempfile.mkdtemp(prefix="carepulse-stream-held-")
    for name in ("tasks", "state_ratings"):
        shutil.copy(os.path.join(origin, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    for name, order in (("task_events", "ingested_at"), ("campaign_results", "loaded_at")):
        df = read_table(spark, origin, name)
        ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order)))
        for part in range(1, PARTS + 1):
            target = folder if part < PARTS else held
            out = os.path.join(target, f"{name}_part{part}")
            ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(out)
            table_dir = os.path.join(folder, f"{name}.parquet")
            os.makedirs(table_dir, exist_ok=True)
            if part < PARTS:
                for f in os.listdir(out):
                    if f.endswith(".parquet"):
                        shutil.move(os.path.join(out, f), os.path.join(table_dir, f"p{part}-{f}"))
    return folder, held, origin


def _release(folder, held):
    for name in ("task_events", "campaign_results"):
        out = os.path.join(held, f"{name}_part{PARTS}")
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(out, f), os.path.join(folder, f"{name}.parquet", f"p{PARTS}-{f}"))


def test_streams_survive_restart_and_match_batch(spark, split_source):
    folder, held, origin = split_source
    # Long-lived roots: the second run of each job resumes from its checkpoint.
    roots = {name: jobs.stream_root(spark, name, folder) for name in ("state", "alerts", "counts", "dedup", "spend")}
    first = {
        "state": jobs.task_state_stream(spark, folder, roots["state"]).count(),
        "alerts": jobs.blocked_alert_stream(spark, folder, roots["alerts"]).count(),
        "counts": jobs.event_counts_stream(spark, folder, roots["counts"]).count(),
        "dedup": jobs.event_dedup_stream(spark, folder, roots["dedup"]).count(),
        "spend": jobs.campaign_spend_stream(spark, folder, roots["spend"]).count(),
    }
    assert all(v > 0 for v in first.values())
    _release(folder, held)
    checks = {
        "task_state": (jobs.task_state_stream(spark, folder, roots["state"]), task_jobs.TASK_SNAPSHOT_MERGE_SQL),
        "alerts": (jobs.blocked_alert_stream(spark, folder, roots["alerts"]), task_jobs.BLOCKED_ALERTS_SQL),
        "counts": (jobs.event_counts_stream(spark, folder, roots["counts"]), jobs.EVENT_COUNTS_STREAM_SQL),
        "dedup": (jobs.event_dedup_stream(spark, folder, roots["dedup"]), jobs.EVENT_DEDUP_STREAM_SQL),
        "spend": (jobs.campaign_spend_stream(spark, folder, roots["spend"]), jobs.CAMPAIGN_SPEND_STREAM_SQL),
    }
    for name, (df, sql) in checks.items():
        ok, message = compare(df, sql, origin)
        assert ok, f"{name}: {message}"
    # A rerun with no new files changes nothing.
    again = jobs.event_dedup_stream(spark, folder, roots["dedup"])
    assert again.count() == again.select("event_id").distinct().count()


def test_late_events_count_when_files_overlap_in_arrival_time(spark, tmp_path):
    """An event 6 days 23.5 hours late is read after one that arrived two hours later."""
    made = dt.datetime(2025, 3, 1, 10, 15)

    def write(name, rows):
        events = spark.createDataFrame(rows, "event_id long, task_id long, event_type string, event_time timestamp, ingested_at timestamp")
        for field in TASK_EVENTS:
            if field.name not in events.columns:
                events = events.withColumn(field.name, F.lit(None).cast(field.dataType))
        events.select(TASK_EVENTS.names).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    late = made + dt.timedelta(days=6, hours=23, minutes=30)
    after = late + dt.timedelta(hours=2)
    root = jobs.stream_root(spark, "counts", str(tmp_path))
    write("task_events-1", [(1, 1, "comment", after, after)])
    assert jobs.event_counts_stream(spark, str(tmp_path), root).count() == 1
    write("task_events-2", [(2, 1, "comment", made, late), (3, 1, "comment", made, made + dt.timedelta(days=7, seconds=1))])
    counts = jobs.event_counts_stream(spark, str(tmp_path), root)
    assert sorted(r.n for r in counts.collect()) == [1, 1]


def test_a_late_change_moves_an_alert(spark, tmp_path):
    """Changes of one task over two hours and two batches."""
    hour = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)

    def write(name, *rows):
        changes = [(i, 1, "status_change", hour + dt.timedelta(minutes=m), status) for i, m, status in rows]
        events = spark.createDataFrame(changes, "event_id long, task_id long, event_type string, event_time timestamp, new_status string")
        for field in TASK_EVENTS:
            if field.name not in events.columns:
                events = events.withColumn(field.name, F.lit(None).cast(field.dataType))
        events.select(TASK_EVENTS.names).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")

    def alerts():
        return sorted(r.event_id for r in jobs.blocked_alert_stream(spark, str(tmp_path), root).collect())

    root = jobs.stream_root(spark, "late-alerts", str(tmp_path))
    write("task_events-1", (1, 5, "Open"), (2, 70, "Blocked: legal"), (3, 80, "blocked"), (3, 80, "blocked"), (4, 90, None), (5, 95, "BLOCKED"))
    assert alerts() == [2, 5]
    # Blocked before the second hour began, and open again between 2 and 3.
    write("task_events-2", (6, 50, "blocked"), (7, 75, "Open"))
    assert alerts() == [3, 5, 6]


def test_latest_row_keeps_the_newest_batch_per_key(spark):
    from carepulse.streaming import keyed_log

    log = spark.createDataFrame(
        [
            ("a", 1.0, "x", 0),
            ("a", 2.0, None, 3),
            ("a", 5.0, "y", 1),
            ("b", None, "z", 2),
            (None, 7.0, "n", 4),
        ],
        "k string, v double, s string, batch_id long",
    )
    rows = sorted(keyed_log.latest_row(log, ["k"]).collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [tuple(r) for r in rows] == [("a", 2.0, None), ("b", None, "z"), (None, 7.0, "n")]
    assert keyed_log.latest_row(log, ["k"]).columns == ["k", "v", "s"]
