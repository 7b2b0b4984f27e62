"""Task change log: latest change per field, snapshot merge and validation.

The merge is written so that it never needs the change log grouped by task in
one place: the latest change of each field is a max over (event_time, event_id),
which Spark aggregates partially on every map task. A task holding a tenth of all
events therefore sends a handful of partial rows through the shuffle, and copies of
an event (which are identical) cannot change a max.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.functions.text import trim_text

# Which event type changes which task field, and the event column holding the new value.
FIELD_EVENTS: dict[str, tuple[str, str]] = {
    "status": ("status_change", "new_status"),
    "priority": ("priority_change", "new_priority"),
    "due_date": ("due_change", "new_due_date"),
    "financial_impact": ("impact_change", "new_financial_impact"),
}

STATE_COLUMNS = ["task_id", "status", "priority", "due_date", "financial_impact", "updated_at"]


def change_struct(field: str) -> Column:
    """(event_time, event_id, value) of an event changing `field`, else null."""
    etype, vcol = FIELD_EVENTS[field]
    return F.when(
        col("event_type") == etype,
        F.struct(col("event_time").alias("t"), col("event_id").alias("id"), col(vcol).alias("v")),
    )


def latest_changes(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per task (and optional extra keys): the latest change of each field as a struct
    column ``_<field>`` ordered by event_time, ties by the larger event_id."""
    keys = keys or ["task_id"]
    return events.groupBy(*keys).agg(*[F.max(change_struct(f)).alias(f"_{f}") for f in FIELD_EVENTS])


def apply_changes(tasks: DataFrame, latest: DataFrame, only_changed: bool = False) -> DataFrame:
    """Current state of every task, or only of those in `latest`: each field takes the value of its latest change if
    that change happened after the task row's updated_at; updated_at becomes the
    latest change applied. Changes of unknown tasks are ignored; other columns pass
    through. Applying the same changes twice gives the same result."""
    joined = tasks.join(latest, "task_id", "inner" if only_changed else "left")
    applied = {f: col(f"_{f}").isNotNull() & (col(f"_{f}.t") > col("updated_at")) for f in FIELD_EVENTS}
    new_values = {f: F.when(applied[f], col(f"_{f}.v")).otherwise(col(f)) for f in FIELD_EVENTS}
    new_values["updated_at"] = F.greatest(
        col("updated_at"), *[F.when(applied[f], col(f"_{f}.t")) for f in FIELD_EVENTS]
    )
    return joined.withColumns(new_values).drop(*[f"_{f}" for f in FIELD_EVENTS])


def snapshot_merge(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert the change log into the task snapshot (all task columns kept)."""
    return apply_changes(tasks, latest_changes(events))


def unknown_task_events(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct events whose task is not in the snapshot (event_id, task_id)."""
    missing = events.select("task_id").distinct().join(tasks.select("task_id"), "task_id", "left_anti")
    return events.join(missing, "task_id", "left_semi").select("event_id", "task_id").distinct()


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_text(c) == "")


def quarantine_reason(known_task: Column) -> Column:
    """First rule an event breaks, or null for a good event."""
    etype = col("event_type")
    return (
        F.when(~known_task, F.lit("unknown_task"))
        .when((etype == "status_change") & _blank(col("new_status")), F.lit("empty_status"))
        .when((etype == "due_change") & col("new_due_date").isNull(), F.lit("missing_due_date"))
        .when(
            (etype == "impact_change")
            & (col("new_financial_impact").isNull() | (col("new_financial_impact") < 0)),
            F.lit("bad_impact"),
        )
        .when((etype == "comment") & _blank(col("comment")), F.lit("empty_comment"))
    )


def classify_events(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Every event with a ``reason`` column: null when it passes every rule."""
    known = tasks.select("task_id", F.lit(True).alias("_known"))
    joined = events.join(known, "task_id", "left")
    return joined.withColumn("reason", quarantine_reason(F.coalesce(col("_known"), F.lit(False)))).drop("_known")


def quarantine_events(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct bad events with the first rule they break (event_id, task_id, reason)."""
    return (
        classify_events(tasks, events)
        .where(col("reason").isNotNull())
        .select("event_id", "task_id", "reason")
        .dropDuplicates(["event_id"])
    )


def good_events(tasks: DataFrame, events: DataFrame) -> DataFrame:
    """The events that pass every rule, unchanged (copies still present)."""
    return classify_events(tasks, events).where(col("reason").isNull()).drop("reason")
