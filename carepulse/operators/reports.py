"""Grouped reports: overdue aging, debt service, status tones and long KPI tables.

Every report is one hash aggregation: partial aggregates are combined map-side,
so only one row per group and map task crosses the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.dates import date_lit, days_overdue
from carepulse.functions.numeric import ColumnOrName, col, num, pmt
from carepulse.functions.text import group_key, kpi_display, status_label, tone


def overdue_aging(
    df: DataFrame,
    key: ColumnOrName,
    as_of: dt.date,
    due: str = "due_date",
    status: str = "status",
    name: str | None = None,
) -> DataFrame:
    """Per group: items, overdue items, total and maximum days late on a date."""
    name = name or (key if isinstance(key, str) else "key")
    late = days_overdue(due, status, date_lit(as_of))
    return (
        df.select(group_key(key).alias(name), late.alias("_late"))
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(col("_late") > 0).alias("n_overdue"),
            F.sum(col("_late").cast("long")).alias("total_days_overdue"),
            F.max(col("_late")).cast("int").alias("max_days_overdue"),
        )
    )


def loan_payment(principal: str = "principal", monthly_rate: str = "monthly_rate", months: str = "months") -> Column:
    """Level monthly payment of each loan row, missing numbers read as 0."""
    return pmt(num(principal), num(monthly_rate), num(months))


def debt_service(
    df: DataFrame,
    key: ColumnOrName,
    principal: str = "principal",
    monthly_rate: str = "monthly_rate",
    months: str = "months",
    name: str | None = None,
) -> DataFrame:
    """Per group of loans: count, principal, monthly payment and annual debt service.

    Rates are monthly fractions used as given.
    """
    name = name or (key if isinstance(key, str) else "key")
    return (
        df.select(
            group_key(key).alias(name),
            num(principal).alias("_p"),
            loan_payment(principal, monthly_rate, months).alias("_pmt"),
        )
        .groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.sum("_p").alias("principal"),
            F.sum("_pmt").alias("monthly_payment"),
        )
        .withColumn("annual_debt_service", col("monthly_payment") * F.lit(12.0))
    )


def with_tone(df: DataFrame, status: ColumnOrName, name: str = "tone") -> DataFrame:
    """Append the display tone of a free-text status column."""
    return df.withColumn(name, tone(status))


def status_breakdown(df: DataFrame, status: ColumnOrName, name: str = "status") -> DataFrame:
    """Count rows per (tone, status text); a missing status reads as 'Unknown'."""
    return df.groupBy(tone(status).alias("tone"), status_label(status).alias(name)).agg(
        F.count(F.lit(1)).alias("n")
    )


@dataclass(frozen=True)
class Measure:
    """One KPI: a label, an aggregate Column, and how to display it
    ('money', 'pct', 'num', or 'auto' to choose from the label)."""

    label: str
    aggregate: Column
    kind: str


def kpi_report(df: DataFrame, key: ColumnOrName, measures: list[Measure], name: str | None = None) -> DataFrame:
    """Aggregate many measures per group in one pass, then unpivot into a long table
    of (key, metric, value, display)."""
    if not measures:
        raise ValueError("a KPI report needs at least one measure")
    for m in measures:
        kpi_display(F.lit(0.0), m.kind)
    name = name or (key if isinstance(key, str) else "key")
    wide = df.groupBy(group_key(key).alias(name) if isinstance(key, str) else key.alias(name)).agg(
        *[m.aggregate.cast("double").alias(m.label) for m in measures]
    )
    long = wide.unpivot([name], [m.label for m in measures], "metric", "value")
    display = None
    for m in measures:
        branch = kpi_display(col("value"), m.kind, m.label)
        display = (
            F.when(col("metric") == m.label, branch)
            if display is None
            else display.when(col("metric") == m.label, branch)
        )
    return long.withColumn("display", display)
