"""Clinical-trial jobs: the trial book, sponsor funnels and site load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, num, ratio
from carepulse.functions.text import group_key, tone
from carepulse.operators.enrichment import TRIAL_COLUMNS, enrich_trials
from carepulse.operators.scoring import site_score
from carepulse.operators.running import with_running
from carepulse.plans import _sql as q
from carepulse.plans.places import SITE_BOARD_SQL
from carepulse.sources import read_table, write_table


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trials")


def trial_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_trials(_trials(spark, data_dir))


def trial_portfolio_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trial with funnel rates, per-subject economics and its trial score,
    and write the trial book keyed by trial_id, input columns kept."""
    written = write_table(trial_book(spark, data_dir), "trial_portfolio_book", source=data_dir)
    return written.select("trial_id", *TRIAL_COLUMNS)


_E, _T, _F, _D = q.n("enrolled"), q.n("enrollment_target"), q.n("screen_failures"), q.n("dropouts")

TRIAL_BOOK_SQL = f"""
SELECT *, rev_per * {q.n('projected_margin')} AS margin_per_enrolled,
  {q.score(
      q.norm(q.n('net_projected_revenue'), 150000, 550000) + ' * 24e0 + '
      + q.norm(q.n('projected_margin'), 0.15, 0.4) + ' * 26e0 + '
      + q.r(_E, _T) + ' * 22e0 + '
      + "(CASE WHEN " + q.has('stage', 'active', 'enrolling', 'recruiting', 'selected') + " THEN 15e0 WHEN "
      + q.has('stage', 'lead', 'sent') + " THEN 5e0 ELSE 10e0 END) - "
      + f"{_F} / greatest(1e0, {_F} + {_E}) * 12e0 + "
      + q.norm(_T, 20, 120) + ' * 13e0')} AS trial_score
FROM (
  SELECT *, {q.r(_E, _T)} * 100e0 AS enrollment_progress, greatest(0e0, {_T} - {_E}) AS recruitment_gap,
    {q.r(_F, f'{_F} + {_E}')} AS screen_failure_rate, {q.r(_D, _E)} AS dropout_rate,
    {q.n('net_projected_revenue')} / greatest(1e0, {_T}) AS revenue_per_enrolled,
    {q.n('net_projected_revenue')} / greatest(1e0, {_T}) AS rev_per
  FROM trials)
"""

TRIAL_PORTFOLIO_BOOK_SQL = f"SELECT trial_id, {', '.join(TRIAL_COLUMNS)} FROM ({TRIAL_BOOK_SQL})"


def trial_funnel_by_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment funnel and projected revenue per sponsor; rates are ratios of sums."""
    counts = ["enrolled", "enrollment_target", "screen_failures", "dropouts"]
    sums = (
        _trials(spark, data_dir)
        .groupBy(group_key("sponsor").alias("sponsor"))
        .agg(
            F.count(F.lit(1)).alias("n_trials"),
            *[F.sum(num(c)).cast("long").alias(c) for c in counts],
            F.sum(num("net_projected_revenue")).alias("net_projected_revenue"),
        )
    )
    e, t, f, d = (col(c).cast("double") for c in counts)
    return sums.withColumns(
        {
            "enrollment_progress": ratio(e, t) * F.lit(100.0),
            "screen_failure_rate": ratio(f, f + e),
            "dropout_rate": ratio(d, e),
        }
    )


TRIAL_FUNNEL_BY_SPONSOR_SQL = f"""
SELECT *, {q.r('enrolled', 'enrollment_target')} * 100e0 AS enrollment_progress,
  {q.r('screen_failures', 'screen_failures + enrolled')} AS screen_failure_rate,
  {q.r('dropouts', 'enrolled')} AS dropout_rate
FROM (SELECT {q.unknown('sponsor')} AS sponsor, count(*) AS n_trials,
  CAST(sum({_E}) AS BIGINT) AS enrolled, CAST(sum({_T}) AS BIGINT) AS enrollment_target,
  CAST(sum({_F}) AS BIGINT) AS screen_failures, CAST(sum({_D}) AS BIGINT) AS dropouts,
  sum({q.n('net_projected_revenue')}) AS net_projected_revenue FROM trials GROUP BY 1)
"""


def trial_load_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per research site (sites without trials included): trials placed there, their
    projected revenue and mean trial score, next to the site's own score.

    Trials are aggregated per site before the join, so a site holding many trials
    still contributes one row to the join.
    """
    per_site = (
        trial_book(spark, data_dir)
        .where(col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("n_trials"),
            F.sum(num("net_projected_revenue")).alias("net_projected_revenue"),
            F.avg(col("trial_score").cast("double")).alias("mean_trial_score"),
        )
    )
    sites = read_table(spark, data_dir, "research_sites").select("site_id", site_score().alias("site_score"))
    out = sites.join(per_site, "site_id", "left")
    return out.select(
        "site_id",
        "site_score",
        F.coalesce(col("n_trials"), F.lit(0)).cast("long").alias("n_trials"),
        F.coalesce(col("net_projected_revenue"), F.lit(0.0)).alias("net_projected_revenue"),
        "mean_trial_score",
    )


TRIAL_LOAD_BY_SITE_SQL = f"""
SELECT s.site_id, s.site_score, coalesce(t.n_trials, 0) AS n_trials,
  coalesce(t.net_projected_revenue, 0e0) AS net_projected_revenue, t.mean_trial_score
FROM ({SITE_BOARD_SQL}) s LEFT JOIN (
  SELECT site_id, count(*) AS n_trials, sum({q.n('net_projected_revenue')}) AS net_projected_revenue,
         avg(trial_score::DOUBLE) AS mean_trial_score
  FROM ({TRIAL_BOOK_SQL}) WHERE site_id IS NOT NULL GROUP BY 1) t USING (site_id)
"""


def sponsor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sponsor's share of projected revenue and the running cumulative share,
    largest sponsor first (ties by sponsor name in byte order).

    Sponsors are ranked across sorted ranges, so any number of them can be.
    """
    per_sponsor = (
        _trials(spark, data_dir)
        .where(col("sponsor").isNotNull())
        .groupBy("sponsor")
        .agg(F.sum(num("net_projected_revenue")).alias("revenue"))
    )
    total = per_sponsor.agg(F.sum("revenue")).first()[0] or 0.0
    shares = per_sponsor.withColumn("share", ratio(col("revenue"), F.lit(total)))
    totals = {"rank": ("sum", F.lit(1).cast("long")), "cumulative_share": ("sum", col("share"))}
    ranked = with_running(shares, [col("revenue").desc(), "sponsor"], totals)
    return ranked.withColumn("rank", col("rank").cast("int"))


SPONSOR_CONCENTRATION_SQL = f"""
SELECT sponsor, revenue, share, rank, sum(share) OVER (ORDER BY rank ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM (SELECT sponsor, revenue, {q.r('revenue', 'sum(revenue) OVER ()')} AS share,
        CAST(row_number() OVER (ORDER BY revenue DESC, sponsor) AS INTEGER) AS rank
      FROM (SELECT sponsor, sum({q.n('net_projected_revenue')}) AS revenue FROM trials
            WHERE sponsor IS NOT NULL GROUP BY 1))
"""


def trial_stage_tones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials and enrolment per display tone of the trial stage."""
    return (
        _trials(spark, data_dir)
        .select(tone("stage").alias("tone"), num("enrolled").alias("_e"), num("enrollment_target").alias("_t"))
        .groupBy("tone")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("_e").cast("long").alias("enrolled"),
            F.sum("_t").cast("long").alias("enrollment_target"),
        )
    )


TRIAL_STAGE_TONES_SQL = f"""
SELECT {q.tone('stage')} AS tone, count(*) AS n, CAST(sum({_E}) AS BIGINT) AS enrolled,
       CAST(sum({_T}) AS BIGINT) AS enrollment_target FROM trials GROUP BY 1
"""


def approx_median_revenue_by_sponsor(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median projected revenue per sponsor (rank error at most
    1/accuracy of the group), with the exact number of trials."""
    trials = _trials(spark, data_dir).where(col("sponsor").isNotNull() & col("net_projected_revenue").isNotNull())
    return trials.groupBy("sponsor").agg(
        F.percentile_approx("net_projected_revenue", 0.5, accuracy).alias("median_revenue"),
        F.count(F.lit(1)).alias("n_trials"),
    )


def screen_failure_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen-failure rate per therapeutic area as a ratio of sums (failures over
    failures plus enrolled subjects), so large trials weigh in proportion."""
    from carepulse.operators.aggregates import ratio_by

    trials = _trials(spark, data_dir).withColumn("_screened", num("screen_failures") + num("enrolled"))
    out = ratio_by(trials, "therapeutic_area", "screen_failures", "_screened")
    return out.select(
        "therapeutic_area",
        col("numerator").cast("long").alias("screen_failures"),
        col("denominator").cast("long").alias("screened"),
        col("ratio").alias("screen_failure_rate"),
    )


SCREEN_FAILURE_BY_AREA_SQL = f"""
SELECT therapeutic_area, CAST(f AS BIGINT) AS screen_failures, CAST(s AS BIGINT) AS screened,
       {q.r('f', 's')} AS screen_failure_rate
FROM (SELECT {q.unknown('therapeutic_area')} AS therapeutic_area, sum({_F}) AS f, sum({_F} + {_E}) AS s
      FROM trials GROUP BY 1)
"""


def site_capacity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research capacity per state (as given): sites, coordinators and active studies,
    next to the trials placed at those sites, their enrolment and trials per
    coordinator (a ratio of sums), to find over-loaded states.

    Trials are reduced to one row per site before the join, and sites to one row per
    state after it.
    """
    per_site = (
        _trials(spark, data_dir)
        .where(col("site_id").isNotNull())
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("_trials"), F.sum(num("enrolled")).alias("_enrolled"))
    )
    sites = read_table(spark, data_dir, "research_sites").select(
        "site_id", "state", num("coordinator_count").alias("_coord"), num("active_studies").alias("_studies")
    )
    per_state = (
        sites.join(per_site, "site_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("n_sites"),
            F.sum("_coord").cast("long").alias("coordinators"),
            F.sum("_studies").cast("long").alias("active_studies"),
            F.coalesce(F.sum("_trials"), F.lit(0)).cast("long").alias("n_trials"),
            F.coalesce(F.sum("_enrolled"), F.lit(0.0)).cast("long").alias("enrolled"),
        )
    )
    return per_state.withColumn(
        "trials_per_coordinator", ratio(col("n_trials").cast("double"), col("coordinators").cast("double"))
    )


SITE_CAPACITY_BY_STATE_SQL = f"""
SELECT *, {q.r('n_trials::DOUBLE', 'coordinators::DOUBLE')} AS trials_per_coordinator FROM (
  SELECT s.state, count(*) AS n_sites, CAST(sum({q.n('s.coordinator_count')}) AS BIGINT) AS coordinators,
         CAST(sum({q.n('s.active_studies')}) AS BIGINT) AS active_studies,
         CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_trials, CAST(coalesce(sum(t.e), 0) AS BIGINT) AS enrolled
  FROM research_sites s LEFT JOIN (
    SELECT site_id, count(*) AS n, sum({_E}) AS e FROM trials WHERE site_id IS NOT NULL GROUP BY 1) t USING (site_id)
  GROUP BY 1)
"""


def trial_enrollment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected enrolment of every trial at its planned end, to flag trials that will miss their target.

    Enrolment is taken to go on at its mean pace since the start. A trial counted on or after
    its planned end has what it has. Without a plan, or counted before it
    started, a trial has no forecast.
    """
    plans = read_table(spark, data_dir, "trial_plans")
    enrolled, target = num("enrolled"), num("enrollment_target")
    grown = enrolled * F.datediff("planned_end", "start_date") / F.datediff("counted_on", "start_date")
    expected = F.when(col("counted_on") >= col("planned_end"), enrolled).when(col("start_date") < col("counted_on"), grown)
    forecast = _trials(spark, data_dir).join(plans, "trial_id", "left")
    return forecast.select("trial_id", expected.alias("expected_enrolled"), target.alias("_target")).select(
        "trial_id",
        "expected_enrolled",
        F.when(col("expected_enrolled").isNotNull(), F.greatest(col("_target") - col("expected_enrolled"), F.lit(0.0))).alias("shortfall"),
        (col("expected_enrolled") < col("_target")).alias("will_miss"),
    )


TRIAL_ENROLLMENT_FORECAST_SQL = f"""
SELECT trial_id, e AS expected_enrolled, CASE WHEN e IS NOT NULL THEN greatest(0e0, target - e) END AS shortfall,
       e < target AS will_miss
FROM (SELECT trial_id, {q.n('enrollment_target')} AS target,
        CASE WHEN counted_on >= planned_end THEN {q.n('enrolled')}
             WHEN start_date < counted_on
             THEN {q.n('enrolled')} * date_diff('day', start_date, planned_end) / date_diff('day', start_date, counted_on) END AS e
      FROM trials LEFT JOIN trial_plans USING (trial_id))
"""
