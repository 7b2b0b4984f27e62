"""From leads to purchases: one record per practice, fair prices, and what to buy with a budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carepulse.functions.numeric import col, norm, num, orelse, ratio
from carepulse.functions.text import trim_text
from carepulse.operators.budget import within_budget
from carepulse.operators.dedupe import survivor_map
from carepulse.operators.nearest import nearest_peers
from carepulse.plans import _sql as q
from carepulse.plans.leads import LEAD_BOOK_SQL, LEAD_DEDUPE_SQL, lead_book
from carepulse.sources import SCHEMAS, read_table, write_table


def with_practice(leads: DataFrame) -> DataFrame:
    """Append practice_id: the surviving lead of a practice entered more than once, else the lead itself."""
    mapped = leads.join(survivor_map(leads), "lead_id", "left")
    return mapped.withColumn("practice_id", F.coalesce("survivor_id", "lead_id")).drop("survivor_id")


def merged_leads(leads: DataFrame) -> DataFrame:
    """One lead per practice, with n_entries, the leads it was merged from.

    Every column takes the value of the latest lead that has one (ties: larger lead_id), so a
    newer entry that leaves a field blank does not lose what an older one knew. Blank text is no value.
    """
    fields = [f for f in SCHEMAS["practice_leads"] if f.name != "lead_id"]

    def latest(name: str, is_text: bool) -> Column:
        has_value = trim_text(name) != "" if is_text else col(name).isNotNull()
        return F.max_by(name, F.when(has_value, F.struct("sourced_at", "lead_id"))).alias(name)

    values = [latest(f.name, isinstance(f.dataType, StringType)) for f in fields]
    merged = with_practice(leads).groupBy("practice_id").agg(F.count(F.lit(1)).alias("n_entries"), *values)
    return merged.withColumnRenamed("practice_id", "lead_id")


def lead_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge leads entered more than once into one complete lead per practice, and point loans at
    it, so that totals count each practice once. Both tables are written; a rerun replaces them."""
    leads = read_table(spark, data_dir, "practice_leads")
    loans = read_table(spark, data_dir, "practice_loans")
    practices = with_practice(leads).select("lead_id", "practice_id")
    pointed = loans.join(practices, "lead_id", "left").withColumn("lead_id", F.coalesce("practice_id", "lead_id"))
    write_table(pointed.select(*loans.columns), "practice_loans_merged", source=data_dir)
    return write_table(merged_leads(leads), "lead_master", source=data_dir)


_PRACTICES = f"(SELECT l.*, coalesce(survivor_id, lead_id) AS practice_id FROM practice_leads l LEFT JOIN ({LEAD_DEDUPE_SQL}) USING (lead_id))"


def _latest_sql(name: str, is_text: bool) -> str:
    has_value = f"{q.trim(name)} <> ''" if is_text else f"{name} IS NOT NULL"
    return f"first({name} ORDER BY sourced_at DESC, lead_id DESC) FILTER ({has_value}) AS {name}"


LEAD_MASTER_SQL = f"""
SELECT practice_id AS lead_id, count(*) AS n_entries,
  {", ".join(_latest_sql(f.name, isinstance(f.dataType, StringType)) for f in SCHEMAS["practice_leads"] if f.name != "lead_id")}
FROM {_PRACTICES} GROUP BY practice_id
"""

MERGED_LOANS_SQL = f"""
SELECT l.* REPLACE (coalesce(practice_id, l.lead_id) AS lead_id)
FROM practice_loans l LEFT JOIN {_PRACTICES} p ON p.lead_id = l.lead_id
"""


def purchase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practices still open that are worth more after optimisation than they cost: lead_id,
    cash_required and gain. A practice entered more than once is open if none of its leads is decided."""
    leads = with_practice(lead_book(spark, data_dir))
    decided = leads.where(col("acquired").isNotNull()).select("practice_id")
    price = orelse(num("asking_price"), col("estimated_purchase_price"))
    practices = leads.where(col("lead_id") == col("practice_id")).join(decided, "practice_id", "left_anti")
    offers = practices.select("lead_id", "cash_required", (col("value_after_optimization") - price).alias("gain"))
    return offers.where((col("gain") > 0) & (col("cash_required") > 0))


def acquisition_plan(spark: SparkSession, data_dir: str, budget: float = 10_000_000.0) -> DataFrame:
    """Which open practices to buy with a cash budget so that the value gained is greatest."""
    return within_budget(purchase_candidates(spark, data_dir), "lead_id", "cash_required", "gain", budget)


def lead_market_value(spark: SparkSession, data_dir: str, peers: int = 10) -> DataFrame:
    """What each open practice is worth by the multiples paid for the most similar practices already
    acquired, to tell fair asking prices from inflated ones.

    Practices are similar in margin, revenue and share of Medicare patients, each on the scale that
    the acquisition score uses. The price is the peers' median multiple times EBITDA.
    """
    asking, ebitda = num("asking_price"), num("estimated_ebitda")
    leads = lead_book(spark, data_dir).select(
        "lead_id",
        "acquired",
        asking.alias("asking"),
        ebitda.alias("ebitda"),
        orelse(num("valuation_multiple"), ratio(asking, ebitda)).alias("multiple"),
        norm(col("ebitda_margin"), 0.05, 0.25).alias("margin"),
        norm(num("estimated_revenue"), 1e6, 7e6).alias("revenue"),
        norm(num("medicare_pct"), 0.25, 0.65).alias("medicare"),
    )
    place = ["margin", "revenue", "medicare"]
    sold = leads.where(col("acquired") & (col("multiple") > 0)).select(*place, "lead_id", "multiple")
    offered = leads.where(col("acquired").isNull())
    found = nearest_peers(offered, sold, place, "lead_id", peers)
    prices = found.groupBy(*place).agg(F.count(F.lit(1)).cast("int").alias("n_peers"), F.median("multiple").alias("peer_multiple"))
    price = col("peer_multiple") * col("ebitda")
    return offered.join(prices, place, "left").select(
        "lead_id",
        F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
        "peer_multiple",
        price.alias("market_price"),
        F.when(col("asking") != 0, col("asking") - price).alias("asking_gap"),
    )


LEAD_MARKET_VALUE_SQL = f"""
WITH l AS (SELECT lead_id, acquired, {q.n("asking_price")} AS asking, {q.n("estimated_ebitda")} AS ebitda,
    CASE WHEN {q.n("valuation_multiple")} <> 0 THEN {q.n("valuation_multiple")}
         ELSE {q.r(q.n("asking_price"), q.n("estimated_ebitda"))} END AS v,
    {q.norm("ebitda_margin", 0.05, 0.25)} AS a, {q.norm(q.n("estimated_revenue"), 1e6, 7e6)} AS b, {q.norm(q.n("medicare_pct"), 0.25, 0.65)} AS c
  FROM ({LEAD_BOOK_SQL}) JOIN (SELECT lead_id, medicare_pct FROM practice_leads) USING (lead_id)),
p AS (SELECT o.lead_id, s.v FROM l o JOIN l s ON o.acquired IS NULL AND s.acquired AND s.v > 0
      QUALIFY row_number() OVER (PARTITION BY o.lead_id ORDER BY round(abs(o.a - s.a) + abs(o.b - s.b) + abs(o.c - s.c), 6), s.lead_id) <= 10),
m AS (SELECT lead_id, count(*) AS n, median(v) AS m FROM p GROUP BY 1)
SELECT lead_id, CAST(coalesce(n, 0) AS INTEGER) AS n_peers, m AS peer_multiple, m * ebitda AS market_price,
       CASE WHEN asking <> 0 THEN asking - m * ebitda END AS asking_gap
FROM l LEFT JOIN m USING (lead_id) WHERE acquired IS NULL
"""
