"""Marketing-campaign jobs over clean campaign days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num, ratio
from carepulse.functions.text import group_key
from carepulse.operators.campaigns import (
    COUNT_COLUMNS,
    MONEY_COLUMNS,
    campaign_totals,
    clean_campaign_days,
    with_clean_channel,
)
from carepulse.operators.enrichment import CAMPAIGN_COLUMNS, enrich_campaigns
from carepulse.plans import _sql as q
from carepulse.sources import read_table, table_location, write_table

CLEAN = q.CLEAN_CAMPAIGN_DAYS


def clean_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_campaign_days(read_table(spark, data_dir, "campaign_results"))


def campaign_daily_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw deliveries into one clean row per campaign day and write the clean
    table partitioned by report_date (a later load of a day replaces it)."""
    days = clean_days(spark, data_dir)
    # One clean table per source folder; reloading a source replaces only its days.
    location = table_location(spark, "campaign_days_clean", data_dir)
    # Rebalance by day rather than repartition: each task writes few days, and
    # adaptive execution splits a day holding a large share of the rows over several
    # tasks instead of writing it from one.
    written = write_table(
        days.hint("rebalance", "report_date"),
        "campaign_days_clean",
        partition_by=["report_date"],
        location=location,
        replace_partitions=True,
    )
    return written.select(*days.columns)


CAMPAIGN_DAILY_CLEAN_SQL = CLEAN


def campaign_day_anomalies(spark: SparkSession, data_dir: str, limit: float = 3.5) -> DataFrame:
    """Campaign days whose spend or leads break with the campaign's usual level: outages, runaway
    ads and typing errors, to be looked at before they enter budgets.

    A day's deviation is its distance from the campaign's median on a log scale, in units of the
    median distance (times 0.6745, which makes it comparable to a standard deviation). Neither
    median moves with the outliers. A clean campaign has one row per day, so its window is
    bounded by the calendar, however many loads it had.
    """
    metrics = [F.struct(F.lit(m).alias("metric"), F.nanvl(col(m).cast("double"), F.lit(None)).alias("value")) for m in ("spend", "leads")]
    days = clean_days(spark, data_dir).select("campaign_id", "report_date", F.explode(F.array(*metrics)).alias("m"))
    level = F.log(1 + F.greatest(col("value"), F.lit(0.0)))
    of_campaign = Window.partitionBy("campaign_id", "metric")
    levels = days.select("campaign_id", "report_date", "m.*").where(col("value").isNotNull()).withColumn("_x", level)
    usual = levels.withColumn("_m", F.median("_x").over(of_campaign))
    spread = usual.withColumn("_d", F.median(F.abs(col("_x") - col("_m"))).over(of_campaign)).where(col("_d") > 0)
    deviation = (0.6745 * (col("_x") - col("_m")) / col("_d")).alias("deviation")
    found = spread.select("campaign_id", "report_date", "metric", "value", (F.exp("_m") - 1).alias("usual"), deviation)
    return found.where(F.abs("deviation") > limit)


CAMPAIGN_DAY_ANOMALIES_SQL = f"""
WITH x AS (SELECT campaign_id, report_date, metric, value, ln(1 + greatest(value, 0)) AS x
           FROM (SELECT campaign_id, report_date, 'spend' AS metric, spend AS value FROM ({CLEAN})
                 UNION ALL SELECT campaign_id, report_date, 'leads', leads::DOUBLE FROM ({CLEAN})) WHERE value IS NOT NULL),
m AS (SELECT campaign_id, metric, median(x) AS m FROM x GROUP BY ALL),
d AS (SELECT campaign_id, metric, m, median(abs(x - m)) AS d FROM x JOIN m USING (campaign_id, metric) GROUP BY ALL)
SELECT campaign_id, report_date, metric, value, exp(m) - 1 AS usual, 0.6745e0 * (x - m) / d AS deviation
FROM x JOIN d USING (campaign_id, metric) WHERE d > 0 AND abs(0.6745e0 * (x - m) / d) > 3.5e0
"""


def campaign_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each campaign's clean days, derive unit costs, ROAS and ROI on the totals,
    and write the campaign book keyed by campaign_id."""
    days = clean_days(spark, data_dir)
    totals = campaign_totals(
        days,
        ["campaign_id"],
        [
            F.first("campaign_name").alias("campaign_name"),
            F.first("channel").alias("channel"),
            F.count(F.lit(1)).alias("n_days"),
        ],
    )
    book = enrich_campaigns(totals).select(
        "campaign_id",
        "campaign_name",
        "channel",
        "n_days",
        "spend",
        *COUNT_COLUMNS,
        "revenue_generated",
        *CAMPAIGN_COLUMNS,
    )
    return write_table(book, "campaign_book", source=data_dir)


_SUMS = ", ".join(
    [f"sum({q.n(c)}) AS {c}" for c in MONEY_COLUMNS] + [f"CAST(sum({q.n(c)}) AS BIGINT) AS {c}" for c in COUNT_COLUMNS]
)

CAMPAIGN_BOOK_SQL = f"""
SELECT campaign_id, campaign_name, channel, n_days, spend, leads, qualified_leads, patients_acquired,
  trial_patients_enrolled, revenue_generated,
  {q.r('spend', 'leads')} AS cost_per_lead, {q.r('spend', 'qualified_leads')} AS cost_per_qualified_lead,
  {q.r('spend', 'patients_acquired')} AS cost_per_patient,
  {q.r('spend', 'trial_patients_enrolled')} AS cost_per_trial_patient,
  CAST({q.fixed(q.r('revenue_generated', 'spend'), 2)} AS DOUBLE) AS roas,
  {q.r('revenue_generated - spend', 'spend')} AS roi
FROM (SELECT campaign_id, any_value(campaign_name) AS campaign_name, any_value(channel) AS channel,
             count(*) AS n_days, {_SUMS} FROM ({CLEAN}) GROUP BY 1)
"""


def campaign_unit_costs_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per lead, qualified lead, patient and trial patient per cleaned channel,
    as ratios of sums over clean days."""
    days = with_clean_channel(clean_days(spark, data_dir)).withColumn("channel", group_key("channel"))
    t = campaign_totals(days, ["channel"])
    spend = col("spend")
    return t.select(
        "channel",
        "spend",
        "leads",
        ratio(spend, col("leads").cast("double")).alias("cost_per_lead"),
        ratio(spend, col("qualified_leads").cast("double")).alias("cost_per_qualified_lead"),
        ratio(spend, col("patients_acquired").cast("double")).alias("cost_per_patient"),
        ratio(spend, col("trial_patients_enrolled").cast("double")).alias("cost_per_trial_patient"),
    )


CAMPAIGN_UNIT_COSTS_BY_CHANNEL_SQL = f"""
SELECT channel, spend, leads, {q.r('spend', 'leads')} AS cost_per_lead,
  {q.r('spend', 'qualified_leads')} AS cost_per_qualified_lead,
  {q.r('spend', 'patients_acquired')} AS cost_per_patient,
  {q.r('spend', 'trial_patients_enrolled')} AS cost_per_trial_patient
FROM (SELECT {q.unknown('lower(' + q.trim('channel') + ')')} AS channel, {_SUMS} FROM ({CLEAN}) GROUP BY 1)
"""


def _month(c: str) -> F.Column:
    return F.trunc(col(c), "month")


def campaign_monthly_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on ad spend and ROI per cleaned channel and calendar month."""
    days = with_clean_channel(clean_days(spark, data_dir))
    t = days.groupBy("channel", _month("report_date").alias("month")).agg(
        F.sum(num("spend")).alias("spend"), F.sum(num("revenue_generated")).alias("revenue_generated")
    )
    return t.withColumns(
        {
            "roas": ratio(col("revenue_generated"), col("spend")),
            "roi": ratio(col("revenue_generated") - col("spend"), col("spend")),
        }
    )


CAMPAIGN_MONTHLY_ROAS_SQL = f"""
SELECT channel, month, spend, revenue_generated, {q.r('revenue_generated', 'spend')} AS roas,
       {q.r('revenue_generated - spend', 'spend')} AS roi
FROM (SELECT lower({q.trim('channel')}) AS channel, CAST(date_trunc('month', report_date) AS DATE) AS month,
             sum({q.n('spend')}) AS spend, sum({q.n('revenue_generated')}) AS revenue_generated
      FROM ({CLEAN}) GROUP BY 1, 2)
"""


def campaign_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend and patients per campaign over its clean days.

    The window is per campaign and ordered by day; a campaign has at most one row per
    calendar day, so even the largest campaign is a bounded, date-sized partition.
    """
    days = clean_days(spark, data_dir)
    w = Window.partitionBy("campaign_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "campaign_id",
        "report_date",
        F.sum(num("spend")).over(w).alias("cumulative_spend"),
        F.sum(num("patients_acquired")).over(w).cast("long").alias("cumulative_patients"),
    )


CAMPAIGN_CUMULATIVE_SPEND_SQL = f"""
SELECT campaign_id, report_date,
  sum({q.n('spend')}) OVER (PARTITION BY campaign_id ORDER BY report_date ROWS UNBOUNDED PRECEDING) AS cumulative_spend,
  CAST(sum({q.n('patients_acquired')}) OVER (PARTITION BY campaign_id ORDER BY report_date ROWS UNBOUNDED PRECEDING)
       AS BIGINT) AS cumulative_patients
FROM ({CLEAN})
"""


def channel_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend and leads per cleaned channel next to the previous calendar
    month's figures (null when that month had no clean days).

    The previous month is found by an equi-join on (channel, month - 1), not by a
    window, so gaps in the months are handled exactly.
    """
    days = with_clean_channel(clean_days(spark, data_dir))
    monthly = days.groupBy("channel", _month("report_date").alias("month")).agg(
        F.sum(num("spend")).alias("spend"), F.sum(num("leads")).cast("long").alias("leads")
    )
    prev = monthly.select(
        "channel",
        F.add_months(col("month"), 1).alias("month"),
        col("spend").alias("prev_spend"),
        col("leads").alias("prev_leads"),
    )
    return (
        monthly.join(prev, ["channel", "month"], "left")
        .withColumn("spend_change", col("spend") - col("prev_spend"))
        .select("channel", "month", "spend", "leads", "prev_spend", "prev_leads", "spend_change")
    )


CHANNEL_MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT lower({q.trim('channel')}) AS channel, CAST(date_trunc('month', report_date) AS DATE) AS month,
                  sum({q.n('spend')}) AS spend, CAST(sum({q.n('leads')}) AS BIGINT) AS leads
           FROM ({CLEAN}) GROUP BY 1, 2)
SELECT a.channel, a.month, a.spend, a.leads, b.spend AS prev_spend, b.leads AS prev_leads,
       a.spend - b.spend AS spend_change
FROM m a LEFT JOIN m b ON a.channel IS NOT DISTINCT FROM b.channel
  AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""
