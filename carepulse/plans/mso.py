"""MSO contract jobs: the contract book, segment revenue and churn exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import clamp, col, num, ratio
from carepulse.functions.text import group_key
from carepulse.operators.enrichment import CLIENT_COLUMNS, enrich_clients
from carepulse.operators.risk import quantiles_with_losses
from carepulse.plans import _sql as q
from carepulse.sources import read_table, write_table


def contract_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_clients(read_table(spark, data_dir, "mso_contracts"))


def mso_contract_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive revenue, margin, lifetime value, acquisition cost, payback and enterprise
    value for every contract and write the contract book, input columns kept."""
    written = write_table(contract_book(spark, data_dir), "mso_contract_book", source=data_dir)
    return written.select("contract_id", *CLIENT_COLUMNS)


CONTRACT_BOOK_SQL = f"""
SELECT *, {q.r('ebitda_contribution', 'annual_revenue')} AS gross_margin,
  CASE WHEN {q.n('churn_probability')} = 0 THEN ebitda_contribution * 5e0
       ELSE ebitda_contribution / {q.n('churn_probability')} END AS client_ltv,
  CASE WHEN ebitda_contribution > 0 THEN CAST({q.fixed('client_cac / (ebitda_contribution / 12e0)', 1)} AS DOUBLE)
       ELSE 999e0 END AS payback_months,
  greatest(annual_revenue * 2.5e0, ebitda_contribution * 8e0) AS enterprise_value
FROM (SELECT *, annual_revenue - {q.n('cost_to_serve')} * 12e0 AS ebitda_contribution FROM (
  SELECT *, monthly_revenue * 12e0 AS annual_revenue, {q.n('setup_fee')} + 15000e0 AS client_cac FROM (
    SELECT *, {q.n('gross_collections')} * {q.n('mso_fee_pct')} / 12e0 + {q.n('fixed_monthly_fee')}
              + {q.n('setup_fee')} / greatest(1e0, {q.n('contract_term')}) AS monthly_revenue
    FROM mso_contracts)))
"""

MSO_CONTRACT_BOOK_SQL = f"SELECT contract_id, {', '.join(CLIENT_COLUMNS)} FROM ({CONTRACT_BOOK_SQL})"


def mso_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts, revenue, contribution, enterprise value and margin (a ratio of sums)
    per client segment as typed."""
    sums = (
        contract_book(spark, data_dir)
        .groupBy(group_key("segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.sum("annual_revenue").alias("annual_revenue"),
            F.sum("ebitda_contribution").alias("ebitda_contribution"),
            F.sum("enterprise_value").alias("enterprise_value"),
        )
    )
    return sums.withColumn("gross_margin", ratio(col("ebitda_contribution"), col("annual_revenue")))


MSO_REVENUE_BY_SEGMENT_SQL = f"""
SELECT *, {q.r('ebitda_contribution', 'annual_revenue')} AS gross_margin
FROM (SELECT {q.unknown('segment')} AS segment, count(*) AS n_contracts, sum(annual_revenue) AS annual_revenue,
             sum(ebitda_contribution) AS ebitda_contribution, sum(enterprise_value) AS enterprise_value
      FROM ({CONTRACT_BOOK_SQL}) GROUP BY 1)
"""


def mso_churn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contribution and the share of it at risk from churn, per state as given."""
    book = contract_book(spark, data_dir)
    sums = book.groupBy("state").agg(
        F.sum("ebitda_contribution").alias("contribution"),
        F.sum(num("churn_probability") * col("ebitda_contribution")).alias("at_risk"),
    )
    return sums.withColumn("at_risk_share", ratio(col("at_risk"), col("contribution"))).select(
        "state", "contribution", "at_risk", "at_risk_share"
    )


MSO_CHURN_EXPOSURE_SQL = f"""
SELECT state, contribution, at_risk, {q.r('at_risk', 'contribution')} AS at_risk_share
FROM (SELECT state, sum(ebitda_contribution) AS contribution,
             sum({q.n('churn_probability')} * ebitda_contribution) AS at_risk
      FROM ({CONTRACT_BOOK_SQL}) GROUP BY 1)
"""


# KPIs of the contract book per segment, displayed by label: (metric, aggregate).
MSO_KPIS = (
    ("annual_revenue", "sum"),
    ("cost_to_serve", "sum"),
    ("gross_margin_pct", "margin"),
    ("contracts", "count"),
)


def mso_kpis_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI report of the contract book per segment with displays chosen from each
    metric's label: money-like labels show as short money, rate-like labels as a
    percent, others as plain numbers."""
    from carepulse.operators.reports import Measure, kpi_report

    book = contract_book(spark, data_dir)
    margin_pct = ratio(F.sum("ebitda_contribution"), F.sum("annual_revenue")) * F.lit(100.0)
    aggregates = {
        "annual_revenue": F.sum("annual_revenue"),
        "cost_to_serve": F.sum(num("cost_to_serve") * F.lit(12.0)),
        "gross_margin_pct": F.round(margin_pct, 1),
        "contracts": F.count(F.lit(1)),
    }
    measures = [Measure(name, aggregates[name], "auto") for name, _ in MSO_KPIS]
    return kpi_report(book, "segment", measures)


def mso_recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recurring revenue of the contracts, past and contracted, with what starts and what
    runs out: one row per month from the first to the last in which a contract runs.

    A contract runs for its term (a month at least) from the month it was signed in. It adds its
    revenue in its first month and takes it away after its last, so contracts are summed per
    month, not spread over their months. Sums are decimal: a month without contracts is exactly 0.
    """
    exact = "decimal(28,10)"
    start = F.trunc("signed_on", "month")
    term = F.greatest(F.coalesce(col("contract_term"), F.lit(0)), F.lit(1))
    revenue = col("monthly_revenue").cast(exact)
    none = F.lit(0).cast(exact)
    turns = contract_book(spark, data_dir).select(
        F.explode(
            F.array(
                F.struct(start.alias("month"), F.lit(1).alias("n"), revenue.alias("started"), none.alias("ended")),
                F.struct(F.add_months(start, term).alias("month"), F.lit(-1).alias("n"), none.alias("started"), revenue.alias("ended")),
            )
        ).alias("turn")
    )
    per_month = turns.groupBy("turn.month").agg(*[F.sum(f"turn.{c}").alias(c) for c in ("n", "started", "ended")])
    months = per_month.agg(F.min("month").alias("first"), F.add_months(F.max("month"), -1).alias("last")).where(col("first").isNotNull())
    months = months.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per calendar month
    filled = months.join(per_month, "month", "left").fillna(0)
    return filled.select(
        "month",
        F.sum("n").over(so_far).alias("n_contracts"),
        F.sum(col("started") - col("ended")).over(so_far).cast("double").alias("revenue"),
        col("started").cast("double").alias("started"),
        col("ended").cast("double").alias("ended"),
    )


MSO_RECURRING_REVENUE_SQL = f"""
WITH c AS (SELECT date_trunc('month', signed_on) AS a, monthly_revenue AS r,
                  date_trunc('month', signed_on) + to_months(greatest(1, coalesce(contract_term, 0))) AS b
           FROM ({CONTRACT_BOOK_SQL})),
m AS (SELECT unnest(generate_series(min(a), max(b) - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month FROM c)
SELECT CAST(month AS DATE) AS month, count(a) AS n_contracts, coalesce(sum(r), 0) AS revenue,
       coalesce(sum(r) FILTER (WHERE a = month), 0) AS started,
       coalesce((SELECT sum(r) FROM c e WHERE e.b = m.month), 0) AS ended
FROM m LEFT JOIN c ON a <= month AND month < b GROUP BY m.month
"""


def mso_contribution_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far next year's contribution could fall if contracts churn as foretold, per segment and
    for all contracts (null segment), to size reserves: p05 is a bad year, one in twenty.

    A churn probability above 1 is a percent. Contracts already lost are left out.
    """
    stated = num("churn_probability")
    chance = clamp(F.when(stated > 1, stated / 100).otherwise(stated), 0.0, 1.0)
    contracts = contract_book(spark, data_dir).where(~F.coalesce(col("churned"), F.lit(False)))
    parts = contracts.select(
        F.explode(F.array(group_key("segment"), F.lit(None).cast("string"))).alias("segment"),
        "contract_id",
        "ebitda_contribution",
        chance.alias("chance"),
    )
    risk = quantiles_with_losses(parts, "segment", "contract_id", "ebitda_contribution", "chance")
    return risk.withColumnRenamed("n", "n_contracts")


MSO_EXPECTED_CONTRIBUTION_SQL = f"""
WITH c AS (SELECT {q.unknown('segment')} AS segment, ebitda_contribution AS x,
                  least(1, greatest(0, CASE WHEN p > 1 THEN p / 100 ELSE p END)) AS p
           FROM (SELECT *, {q.n('churn_probability')} AS p FROM ({CONTRACT_BOOK_SQL})) WHERE churned IS NOT true)
SELECT segment, count(*) AS n_contracts, sum(x) AS full, sum(x * (1 - p)) AS expected FROM c GROUP BY GROUPING SETS ((segment), ())
"""
