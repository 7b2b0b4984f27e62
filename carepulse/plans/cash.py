"""What the business lines earn and the loans take, month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num
from carepulse.plans import _sql as q
from carepulse.plans.campaigns import clean_days
from carepulse.plans.loans import ACTUAL_PAYMENT_SQL, actual_payment
from carepulse.plans.mso import CONTRACT_BOOK_SQL, contract_book
from carepulse.sources import read_table

LINES = ["mso", "trials", "campaigns", "loans", "practices"]
_EXACT = "decimal(28,10)"


def _flow(rows: DataFrame, line: str, first: Column, months: Column | None, amount: Column) -> DataFrame:
    """A monthly amount per row, from the month of `first` for so many months (None: for good)."""
    start = F.trunc(first, "month")
    end = F.lit(None).cast("date") if months is None else F.add_months(start, months)
    return rows.select(F.lit(line).alias("line"), start.alias("start"), end.alias("end"), amount.cast(_EXACT).alias("amount"))


def cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every contract, trial, campaign day, loan and financed practice as a monthly amount
    (line, start, end, amount), end being the first month without it."""
    contracts = contract_book(spark, data_dir)
    term = F.greatest(F.coalesce(col("contract_term"), F.lit(0)), F.lit(1))
    mso = _flow(contracts, "mso", col("signed_on"), term, col("ebitda_contribution") / 12)

    trials = read_table(spark, data_dir, "trials").join(read_table(spark, data_dir, "trial_plans"), "trial_id")
    length = (F.months_between(F.trunc("planned_end", "month"), F.trunc("start_date", "month")) + 1).cast("int")
    margin = F.when(num("projected_margin") > 1, num("projected_margin") / 100).otherwise(num("projected_margin"))
    planned = trials.withColumn("_n", length).where(col("_n") > 0)
    research = _flow(planned, "trials", col("start_date"), col("_n"), num("net_projected_revenue") * margin / col("_n"))

    days = clean_days(spark, data_dir)
    campaigns = _flow(days, "campaigns", col("report_date"), F.lit(1), num("revenue_generated") - num("spend"))

    loans = read_table(spark, data_dir, "practice_loans")
    paid = _flow(loans.where(col("months") > 0), "loans", F.add_months(F.trunc("originated_on", "month"), 1), col("months"), -actual_payment())

    financed = loans.groupBy("lead_id").agg(F.min("originated_on").alias("_bought"))
    owned = read_table(spark, data_dir, "practice_leads").join(financed, "lead_id")
    practices = _flow(owned, "practices", F.add_months(F.trunc("_bought", "month"), 1), None, num("estimated_ebitda") / 12)
    return reduce(DataFrame.unionByName, [mso, research, campaigns, paid, practices])


def portfolio_cash_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each business line earns and the acquisition loans take per month, to see when cash
    runs short: one row per month from the first to the last with a contract, trial, campaign day
    or loan payment.

    A flow adds its amount in its first month and takes it away after its last, so flows are summed
    per month and never spread over their months. Sums are decimal: what has ended leaves exactly 0.
    """
    flows = cash_flows(spark, data_dir)
    turns = F.array(
        F.struct(col("start").alias("month"), col("amount").alias("amount")),
        F.struct(col("end").alias("month"), (-col("amount")).alias("amount")),
    )
    changes = (
        flows.select("line", F.col("end").isNotNull().alias("ends"), F.explode(turns).alias("turn"))
        .where(col("turn.month").isNotNull())
        .groupBy("turn.month", "ends")
        .agg(*[F.sum(F.when(col("line") == line, col("turn.amount"))).alias(line) for line in LINES])
    )
    span = changes.where("ends").agg(F.min("month").alias("first"), F.add_months(F.max("month"), -1).alias("last"))
    months = span.where(col("first").isNotNull()).select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    per_month = changes.groupBy("month").agg(*[F.sum(line).alias(line) for line in LINES])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per calendar month
    filled = months.withColumn("listed", F.lit(True)).join(per_month, "month", "full")
    levels = filled.select("month", "listed", *[F.coalesce(F.sum(line).over(so_far), F.lit(0)).alias(line) for line in LINES])
    plan = levels.where("listed").withColumn("net", reduce(Column.__add__, [col(line) for line in LINES]))
    total = plan.withColumn("cumulative", F.sum("net").over(so_far))
    return total.select("month", *[col(c).cast("double").alias(c) for c in [*LINES, "net", "cumulative"]])


_MARGIN = f"(CASE WHEN {q.n('projected_margin')} > 1 THEN {q.n('projected_margin')} / 100e0 ELSE {q.n('projected_margin')} END)"

PORTFOLIO_CASH_PLAN_SQL = f"""
WITH f AS (
  SELECT 'mso' AS line, date_trunc('month', signed_on) AS a, greatest(1, coalesce(contract_term, 0)) AS n, ebitda_contribution / 12 AS x
  FROM ({CONTRACT_BOOK_SQL})
  UNION ALL SELECT 'trials', date_trunc('month', start_date), k, {q.n('net_projected_revenue')} * {_MARGIN} / k
  FROM (SELECT *, date_diff('month', start_date, planned_end) + 1 AS k FROM trials JOIN trial_plans USING (trial_id)) WHERE k > 0
  UNION ALL SELECT 'campaigns', date_trunc('month', report_date), 1, {q.n('revenue_generated')} - {q.n('spend')} FROM ({q.CLEAN_CAMPAIGN_DAYS})
  UNION ALL SELECT 'loans', date_trunc('month', originated_on) + INTERVAL 1 MONTH, months, -{ACTUAL_PAYMENT_SQL} FROM practice_loans WHERE months > 0),
m AS (SELECT unnest(generate_series(min(a), max(a + to_months(CAST(n - 1 AS INTEGER))), INTERVAL 1 MONTH)) AS month FROM f),
e AS (SELECT date_trunc('month', min(originated_on)) AS a, {q.n('any_value(estimated_ebitda)')} / 12 AS x
      FROM practice_loans JOIN practice_leads USING (lead_id) GROUP BY lead_id),
s AS (SELECT CAST(month AS DATE) AS month,
        {", ".join(f"coalesce(sum(x) FILTER (line = '{line}'), 0) AS {line}" for line in ("mso", "trials", "campaigns", "loans"))},
        coalesce((SELECT sum(x) FROM e WHERE e.a < m.month), 0) AS practices
      FROM m LEFT JOIN f ON a <= month AND month < a + to_months(CAST(n AS INTEGER)) GROUP BY m.month)
SELECT *, mso + trials + campaigns + loans + practices AS net,
       sum(mso + trials + campaigns + loans + practices) OVER (ORDER BY month) AS cumulative FROM s
"""
