"""Campaign deliveries: from raw loads to one clean row per campaign day.

A campaign day may be delivered several times: exact reloads, and restatements
loaded later with revised numbers. The clean day is the load with the greatest
``loaded_at``; rows equal in (campaign_id, report_date, loaded_at) are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import num
from carepulse.functions.text import channel_name

DAY_KEY = ["campaign_id", "report_date"]
COUNT_COLUMNS = ["leads", "qualified_leads", "patients_acquired", "trial_patients_enrolled"]
MONEY_COLUMNS = ["spend", "revenue_generated"]


def clean_campaign_days(raw: DataFrame) -> DataFrame:
    """One row per (campaign_id, report_date): the latest load, all columns unchanged.

    Written as a top-1 per key, which Spark plans as a partial group limit before
    the shuffle, so reloads are dropped map-side and a day never grows past a few rows.
    """
    w = Window.partitionBy(*DAY_KEY).orderBy(F.col("loaded_at").desc())
    return raw.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def campaign_totals(days: DataFrame, keys: list, extra_aggs: list | None = None) -> DataFrame:
    """Sums of money and counts over clean days per key, nulls read as 0."""
    aggs = [F.sum(num(c)).alias(c) for c in MONEY_COLUMNS]
    aggs += [F.sum(num(c)).cast("long").alias(c) for c in COUNT_COLUMNS]
    return days.groupBy(*keys).agg(*aggs, *(extra_aggs or []))


def with_clean_channel(days: DataFrame, name: str = "channel") -> DataFrame:
    """Replace the channel with its trimmed, lower-cased spelling."""
    return days.withColumn(name, channel_name("channel"))
