"""Market, research-site and state jobs: boards, rankings and shortlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col
from carepulse.functions.text import state_code
from carepulse.operators.scoring import Factor, scorecard, score_markets, score_sites, score_states
from carepulse.plans import _sql as q
from carepulse.sources import read_table, write_table


def market_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_markets(read_table(spark, data_dir, "markets"))


def market_startup_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate market for a new primary-care practice and write the
    market board keyed by market_id, input columns kept."""
    written = write_table(market_board(spark, data_dir), "market_startup_board", source=data_dir)
    return written.select("market_id", "startup_score")


MARKET_BOARD_SQL = f"""
SELECT *, {q.score(
    q.norm(q.r(q.n('medicare_lives'), q.n('population')), 0.12, 0.28) + ' * 20e0 + '
    + q.norm(q.n('population') + ' / greatest(1e0, ' + q.n('competing_pcps') + ')', 2200, 6500) + ' * 18e0 + '
    + '(1e0 - ' + q.norm(q.n('rent'), 7000, 22000) + ') * 14e0 + '
    + '(1e0 - ' + q.norm(q.n('competing_pcps') + ' + ' + q.n('urgent_cares') + ' * 2e0', 20, 160) + ') * 14e0 + '
    + q.norm(q.n('ancillary_adoption'), 0.12, 0.45) + ' * 12e0 + '
    + '(1e0 - ' + q.norm(q.n('credentialing_months'), 4, 8) + ') * 8e0 + '
    + q.norm(q.n('hospitals'), 1, 6) + ' * 6e0 + '
    + q.norm(q.n('new_patients_per_month'), 50, 150) + ' * 8e0')} AS startup_score
FROM markets
"""

MARKET_STARTUP_BOARD_SQL = f"SELECT market_id, startup_score FROM ({MARKET_BOARD_SQL})"

# Default terms of the generic scorecard on markets: low rent and high patient
# demand, half the points each.
DEFAULT_MARKET_TERMS = (
    ("rent", 7000, 22000, 50, True),
    ("new_patients_per_month", 50, 150, 50, False),
)


def custom_scorecard(
    spark: SparkSession,
    data_dir: str,
    terms: list[tuple[str, float, float, float, bool]] | None = None,
    table: str = "markets",
    key: str = "market_id",
) -> DataFrame:
    """Score any table on user-given weighted factors (column, lo, hi, weight,
    inverted) with fixed bounds; equal bounds are rejected before anything runs."""
    factors = [Factor(c, lo, hi, w, inv) for c, lo, hi, w, inv in (terms or DEFAULT_MARKET_TERMS)]
    scored = scorecard(read_table(spark, data_dir, table), factors, name="score")
    return scored.select(key, "score")


CUSTOM_SCORECARD_SQL = f"""
SELECT market_id, {q.score('(1e0 - ' + q.norm(q.n('rent'), 7000, 22000) + ') * 50e0 + '
                           + q.norm(q.n('new_patients_per_month'), 50, 150) + ' * 50e0')} AS score
FROM markets
"""


def top_markets_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best markets per cleaned state by startup score, ties by market_id."""
    board = market_board(spark, data_dir).select(
        state_code("state").alias("state"), "market_id", "startup_score"
    )
    w = Window.partitionBy("state").orderBy(col("startup_score").desc(), col("market_id").asc())
    ranked = board.withColumn("rank", F.row_number().over(w))
    return ranked.where(col("rank") <= k).select("state", "rank", "market_id", "startup_score")


TOP_MARKETS_BY_STATE_SQL = f"""
SELECT state, rank, market_id, startup_score FROM (
  SELECT {q.state('state')} AS state, market_id, startup_score,
    CAST(row_number() OVER (PARTITION BY {q.state('state')} ORDER BY startup_score DESC, market_id) AS INTEGER) AS rank
  FROM ({MARKET_BOARD_SQL})) WHERE rank <= 10
"""


def state_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_states(read_table(spark, data_dir, "state_ratings"))


def state_expansion_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each state's combined opportunity less regulatory penalties and write the
    state board keyed by state."""
    written = write_table(state_board(spark, data_dir), "state_expansion_board", source=data_dir)
    return written.select("state", "state_score")


STATE_BOARD_SQL = f"""
SELECT *, {q.score(
    "(" + " + ".join(q.n(c) for c in ['pcp_opportunity_score', 'trials_opportunity_score', 'medicare_opportunity',
                                      'rural_opportunity', 'trial_recruitment_potential'])
    + ") / 5e0 - ((CASE WHEN cpom_risk = 'High' THEN 12e0 WHEN cpom_risk = 'Medium' THEN 5e0 ELSE 0e0 END)"
    + " + (CASE WHEN licensing_complexity = 'High' THEN 8e0 ELSE 3e0 END))")} AS state_score
FROM state_ratings
"""

STATE_EXPANSION_BOARD_SQL = f"SELECT state, state_score FROM ({STATE_BOARD_SQL})"


def market_state_shortlist(
    spark: SparkSession, data_dir: str, min_score: int = 60, min_state_score: int = 50
) -> DataFrame:
    """Strong markets located in states with a good combined state score."""
    markets = market_board(spark, data_dir).select(
        "market_id", state_code("state").alias("state"), "startup_score"
    )
    states = state_board(spark, data_dir).where(col("state_score") >= min_state_score)
    # One row per state: Spark broadcasts it while it is small.
    return markets.where(col("startup_score") >= min_score).join(
        states.select("state", "state_score"), "state"
    ).select("market_id", "state", "startup_score", "state_score")


MARKET_STATE_SHORTLIST_SQL = f"""
SELECT m.market_id, s.state, m.startup_score, s.state_score
FROM ({MARKET_BOARD_SQL}) m JOIN ({STATE_BOARD_SQL}) s ON {q.state('m.state')} = s.state
WHERE m.startup_score >= 60 AND s.state_score >= 50
"""


def site_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_sites(read_table(spark, data_dir, "research_sites"))


def site_selection_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every research site for placing trials and write the site board keyed by
    site_id, input columns kept."""
    written = write_table(site_board(spark, data_dir), "site_selection_board", source=data_dir)
    return written.select("site_id", "site_score")


SITE_BOARD_SQL = f"""
SELECT *, {q.score(
    q.norm(q.n('patient_database'), 7000, 60000) + ' * 20e0 + '
    + q.norm(q.n('pi_count'), 1, 8) + ' * 15e0 + '
    + q.norm(q.n('coordinator_count'), 1, 12) + ' * 12e0 + '
    + q.norm(q.n('active_studies'), 1, 14) + ' * 16e0 + '
    + q.norm(q.n('ebitda') + ' / greatest(1e0, ' + q.n('annual_revenue') + ')', 0.05, 0.35) + ' * 17e0 + '
    + q.norm(q.n('quality_score'), 50, 95) + ' * 10e0 + '
    + q.norm(q.n('cro_relationships'), 40, 95) + ' * 10e0')} AS site_score
FROM research_sites
"""

SITE_SELECTION_BOARD_SQL = f"SELECT site_id, site_score FROM ({SITE_BOARD_SQL})"


def site_rank_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every site within its state by site score (equal scores share a
    rank), with the number of sites in the state.

    Scores are integers from 0 to 100, so a state's ranking only needs its distinct
    scores: sites are first reduced to (state, score, count) by a partial aggregate,
    ranked in a window of at most 101 rows per state, and joined back. A state holding
    most of the sites never sends them all to one task.
    """
    board = site_board(spark, data_dir).select("site_id", "state", "site_score")
    per_score = board.groupBy("state", "site_score").agg(F.count(F.lit(1)).alias("_n"))
    by_state = Window.partitionBy("state")
    ranks = per_score.select(
        "state",
        "site_score",
        F.dense_rank().over(by_state.orderBy(col("site_score").desc())).alias("site_rank"),
        F.sum("_n").over(by_state).alias("state_sites"),
    )
    return board.join(ranks, ["state", "site_score"]).select(
        "site_id", "state", "site_score", "site_rank", "state_sites"
    )


SITE_RANK_BY_STATE_SQL = f"""
SELECT site_id, state, site_score,
  CAST(dense_rank() OVER (PARTITION BY state ORDER BY site_score DESC) AS INTEGER) AS site_rank,
  count(*) OVER (PARTITION BY state) AS state_sites
FROM ({SITE_BOARD_SQL})
"""


def state_portfolio_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated state: leads, markets, research sites and MSO contracts located there
    (cleaned state codes), next to the state's combined score."""
    counts = None
    for table, name in (
        ("practice_leads", "n_leads"),
        ("markets", "n_markets"),
        ("research_sites", "n_sites"),
        ("mso_contracts", "n_contracts"),
    ):
        c = (
            read_table(spark, data_dir, table)
            .groupBy(state_code("state").alias("state"))
            .agg(F.count(F.lit(1)).alias(name))
        )
        counts = c if counts is None else counts.join(c, "state", "full")
    states = state_board(spark, data_dir).select("state", "state_score")
    out = states.join(counts, "state", "left")
    return out.select(
        "state",
        "state_score",
        *[F.coalesce(col(c), F.lit(0)).cast("long").alias(c) for c in ("n_leads", "n_markets", "n_sites", "n_contracts")],
    )


STATE_PORTFOLIO_VIEW_SQL = f"""
SELECT s.state, s.state_score,
  (SELECT count(*) FROM practice_leads x WHERE {q.state('x.state')} = s.state) AS n_leads,
  (SELECT count(*) FROM markets x WHERE {q.state('x.state')} = s.state) AS n_markets,
  (SELECT count(*) FROM research_sites x WHERE {q.state('x.state')} = s.state) AS n_sites,
  (SELECT count(*) FROM mso_contracts x WHERE {q.state('x.state')} = s.state) AS n_contracts
FROM ({STATE_BOARD_SQL}) s
"""
