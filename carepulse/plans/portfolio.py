"""Cross-portfolio jobs: the one-row summary and the refresh of every book."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num
from carepulse.functions.text import has_any
from carepulse.plans import _sql as q
from carepulse.plans import campaigns, leads, mso, places, tasks, trials
from carepulse.sources import read_table


SUMMARY_COLUMNS = [
    "n_leads",
    "pipeline_cash",
    "n_markets_60",
    "trial_revenue",
    "mso_annual_revenue",
    "campaign_spend",
    "n_blocked_tasks",
]


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row across acquisitions, markets, research, MSO and marketing.

    Six independent global aggregates, each reduced to one row before they are put
    side by side, so no shuffle carries more than one partial row per map task.
    """
    parts = [
        leads.lead_book(spark, data_dir).agg(
            F.count(F.lit(1)).alias("n_leads"), F.coalesce(F.sum("cash_required"), F.lit(0.0)).alias("pipeline_cash")
        ),
        places.market_board(spark, data_dir).agg(F.count_if(col("startup_score") >= 60).alias("n_markets_60")),
        read_table(spark, data_dir, "trials").agg(
            F.coalesce(F.sum(num("net_projected_revenue")), F.lit(0.0)).alias("trial_revenue")
        ),
        mso.contract_book(spark, data_dir).agg(
            F.coalesce(F.sum("annual_revenue"), F.lit(0.0)).alias("mso_annual_revenue")
        ),
        campaigns.clean_days(spark, data_dir).agg(F.coalesce(F.sum(num("spend")), F.lit(0.0)).alias("campaign_spend")),
        read_table(spark, data_dir, "tasks").agg(F.count_if(has_any("status", "blocked")).alias("n_blocked_tasks")),
    ]
    # Each part is one row with one filled column: stack them and take each column's
    # only value, a global aggregate over six rows.
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    out = stacked.agg(*[F.max(c).alias(c) for c in SUMMARY_COLUMNS])
    return out.select(
        col("n_leads").cast("long"),
        "pipeline_cash",
        col("n_markets_60").cast("long"),
        "trial_revenue",
        "mso_annual_revenue",
        "campaign_spend",
        col("n_blocked_tasks").cast("long"),
    )


PORTFOLIO_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM practice_leads) AS n_leads,
  (SELECT coalesce(sum(cash_required), 0e0) FROM ({leads.LEAD_BOOK_SQL})) AS pipeline_cash,
  (SELECT count(*) FILTER (WHERE startup_score >= 60) FROM ({places.MARKET_BOARD_SQL})) AS n_markets_60,
  (SELECT coalesce(sum({q.n('net_projected_revenue')}), 0e0) FROM trials) AS trial_revenue,
  (SELECT coalesce(sum(annual_revenue), 0e0) FROM ({mso.CONTRACT_BOOK_SQL})) AS mso_annual_revenue,
  (SELECT coalesce(sum({q.n('spend')}), 0e0) FROM ({q.CLEAN_CAMPAIGN_DAYS})) AS campaign_spend,
  (SELECT count(*) FILTER (WHERE {q.has('status', 'blocked')}) FROM tasks) AS n_blocked_tasks
"""

# The books refreshed by the entry job, in run order: the task snapshot merge first,
# then each board and book. Each writes its own table.
BOOK_JOBS: tuple[tuple[str, Callable[[SparkSession, str], DataFrame]], ...] = (
    ("task_snapshot_merge", tasks.task_snapshot_merge),
    ("task_priority_board", tasks.task_priority_board),
    ("lead_deal_book", leads.lead_deal_book),
    ("market_startup_board", places.market_startup_board),
    ("trial_portfolio_book", trials.trial_portfolio_book),
    ("site_selection_board", places.site_selection_board),
    ("state_expansion_board", places.state_expansion_board),
    ("campaign_book", campaigns.campaign_book),
    ("mso_contract_book", mso.mso_contract_book),
)


def score_all_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every board and book in one run and report the rows written per output.

    Jobs run one after another, each replacing only its own table, so a failed step
    leaves the tables written before it intact and a rerun gives the same tables.
    Row counts are read back from the written tables.
    """
    counts = []
    for name, job in BOOK_JOBS:
        written = job(spark, data_dir)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "output string, n_rows bigint")
