"""Acquisition-loan jobs: debt service per lender and amortization schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num, pmt, ratio
from carepulse.functions.text import group_key
from carepulse.operators.reports import debt_service
from carepulse.plans import _sql as q
from carepulse.plans.leads import LEAD_BOOK_SQL, lead_book
from carepulse.sources import read_table


def debt_service_by_lender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, principal and level monthly and annual payments per lender."""
    return debt_service(read_table(spark, data_dir, "practice_loans"), "lender")


DEBT_SERVICE_BY_LENDER_SQL = f"""
SELECT *, monthly_payment * 12e0 AS annual_debt_service FROM (
  SELECT {q.unknown('lender')} AS lender, count(*) AS n_loans, sum({q.n('principal')}) AS principal,
         sum({q.pmt(q.n('principal'), q.n('monthly_rate'), q.n('months'))}) AS monthly_payment
  FROM practice_loans GROUP BY 1)
"""


def loan_amortization_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly schedule of every loan: payment, interest, principal repaid and balance.

    Each loan fans out to one row per month of its term (a per-row sequence, no join
    and no window). The balance after month k has a closed form,
    B_k = P (1 - (1+r)^(k-n)) / (1 - (1+r)^-n), or P (1 - k/n) at a zero rate, which is
    numerically stable even for rates keyed in as annual percents; interest is the
    previous balance times r and the principal repaid is the payment less interest.
    Loans without a positive term or principal give no rows.
    """
    return amortization(repaid_loans(spark, data_dir))


def repaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with a positive term and principal."""
    return read_table(spark, data_dir, "practice_loans").where((col("months") > 0) & (col("principal") > 0))


def amortization(loans: DataFrame, *kept: str) -> DataFrame:
    """The monthly schedule of `loans`, each row with the loan's `kept` columns."""
    r = num("monthly_rate")
    p = col("principal")
    n = col("months").cast("double")
    # A rate too small to change 1 + r repays in equal parts, like a zero rate.
    flat = (r == 0) | (F.lit(1.0) + r == F.lit(1.0))
    payment = F.when(flat, p / n).otherwise(p * r / (F.lit(1.0) - F.pow(F.lit(1.0) + r, -n)))
    base = loans.select(
        "loan_id", p.alias("_p"), r.alias("_r"), n.alias("_n"), payment.alias("payment"), col("months"),
        flat.alias("_flat"), *kept,
    )
    rows = base.select("*", F.explode(F.sequence(F.lit(1), col("months"))).alias("month"))

    def balance(k: Column) -> Column:
        k = k.cast("double")
        growth = F.pow(F.lit(1.0) + col("_r"), k - col("_n"))
        annuity = (F.lit(1.0) - growth) / (F.lit(1.0) - F.pow(F.lit(1.0) + col("_r"), -col("_n")))
        return col("_p") * F.when(col("_flat"), F.lit(1.0) - k / col("_n")).otherwise(annuity)

    prev = balance(col("month") - 1)
    interest = prev * col("_r")
    principal_paid = col("payment") - interest
    return rows.select(
        "loan_id",
        col("month").cast("int").alias("month"),
        "payment",
        interest.alias("interest"),
        principal_paid.alias("principal_paid"),
        (prev - principal_paid).alias("balance"),
        *kept,
    )


def loan_book_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal outstanding per lender at each quarter end, to plan refinancing.

    A loan is outstanding from its origination: at a quarter end its balance is the
    balance after the last payment made by then (payment k falls k months after
    origination), or the full principal before the first payment. Built from the
    amortization schedule: one row per loan and month, reduced to the last payment
    per (loan, quarter) by a partial aggregate, then summed per lender and quarter.
    The schedule carries lender and origination along, so it is never joined, and loans
    are dealt out before they fan out to months, so their schedules stay where they are.
    """
    loans = repaid_loans(spark, data_dir).withColumn("lender", group_key("lender")).repartition("loan_id")
    schedule = amortization(loans, "lender", "originated_on", "principal")
    paid = F.struct("month", "balance")
    opened = F.struct(F.lit(0).alias("month"), col("principal").alias("balance"))
    rows = schedule.select(
        "loan_id", "lender", "originated_on", F.inline(F.when(col("month") == 1, F.array(opened, paid)).otherwise(F.array(paid)))
    )
    quarter_end = F.last_day(F.add_months(F.trunc(F.add_months("originated_on", col("month")), "quarter"), 2))
    rows = rows.withColumn("quarter_end", quarter_end)
    per_loan = rows.groupBy("lender", "loan_id", "quarter_end").agg(
        F.max_by("balance", "month").alias("_balance")
    )
    return per_loan.groupBy("lender", "quarter_end").agg(
        F.count_if(col("_balance") > 0.005).alias("n_loans"),
        F.sum(F.greatest(col("_balance"), F.lit(0.0))).alias("outstanding"),
    )


LOAN_BOOK_MATURITY_SQL = f"""
WITH l AS (SELECT loan_id, {q.unknown('lender')} AS lender, originated_on, principal AS p,
                  coalesce(monthly_rate, 0e0) AS r, months::DOUBLE AS n
           FROM practice_loans WHERE months > 0 AND principal > 0),
s AS (SELECT l.*, k.k FROM l, LATERAL (SELECT range AS k FROM range(0, CAST(l.n AS BIGINT) + 1)) k),
b AS (SELECT lender, loan_id, CAST(originated_on + to_months(CAST(k AS INTEGER)) AS DATE) AS on_day, k,
        CASE WHEN k = 0 THEN p
             WHEN r = 0 OR 1e0 + r = 1e0 THEN p * (1e0 - k / n)
             ELSE p * (1e0 - pow(1e0 + r, k - n)) / (1e0 - pow(1e0 + r, -n)) END AS balance
      FROM s),
q AS (SELECT lender, loan_id, CAST(last_day(date_trunc('quarter', on_day) + INTERVAL 2 MONTH) AS DATE) AS quarter_end,
        arg_max(balance, k) AS bal FROM b GROUP BY 1, 2, 3)
SELECT lender, quarter_end, count(*) FILTER (WHERE bal > 0.005) AS n_loans, sum(greatest(bal, 0e0)) AS outstanding
FROM q GROUP BY 1, 2
"""


def actual_payment() -> Column:
    """A loan's level monthly payment. A monthly rate above 1 is an annual percent keyed in by mistake."""
    rate = num("monthly_rate")
    return pmt(num("principal"), F.when(rate > 1, rate / 1200).otherwise(rate), num("months"))


def lead_loan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each financed practice earns enough to carry its actual acquisition loans (today and
    after optimisation), and by how much these exceed the debt planned in the lead book.

    Loans are summed per lead before they meet the book.
    """
    per_lead = (
        read_table(spark, data_dir, "practice_loans")
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.sum(num("principal")).alias("principal"),
            (F.sum(actual_payment()) * 12).alias("annual_debt_service"),
        )
    )
    service = col("annual_debt_service")
    return lead_book(spark, data_dir).join(per_lead, "lead_id").select(
        "lead_id",
        "n_loans",
        "principal",
        "annual_debt_service",
        ratio(num("estimated_ebitda"), service).alias("current_dscr"),
        ratio(col("optimized_ebitda"), service).alias("optimized_dscr"),
        (col("principal") - col("debt_required")).alias("excess_debt"),
    )


_RATE = f"(CASE WHEN {q.n('monthly_rate')} > 1 THEN {q.n('monthly_rate')} / 1200e0 ELSE {q.n('monthly_rate')} END)"

ACTUAL_PAYMENT_SQL = q.pmt(q.n("principal"), _RATE, q.n("months"))

LEAD_LOAN_COVERAGE_SQL = f"""
SELECT lead_id, n_loans, principal, s AS annual_debt_service, {q.r(q.n('estimated_ebitda'), 's')} AS current_dscr,
       {q.r('optimized_ebitda', 's')} AS optimized_dscr, principal - debt_required AS excess_debt
FROM ({LEAD_BOOK_SQL})
JOIN (SELECT lead_id, count(*) AS n_loans, sum({q.n('principal')}) AS principal,
             12e0 * sum({ACTUAL_PAYMENT_SQL}) AS s
      FROM practice_loans GROUP BY 1) USING (lead_id)
"""
