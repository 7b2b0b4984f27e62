"""Learned jobs: outcome models, score-weight calibration and spend forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, norm, num, orelse, ratio
from carepulse.functions.text import channel_name
from carepulse.operators.campaigns import clean_campaign_days
from carepulse.operators.models import fit_logistic, predicted
from carepulse.plans import mso
from carepulse.sources import read_table, written_step

LEAD_FEATURES = [
    "ebitda_margin",
    "owner_motivation",
    "succession_issue",
    "strategic_fit",
    "financial_fit",
    "clinical_fit",
    "data_quality",
    "valuation_multiple",
]


def lead_features(leads: DataFrame) -> DataFrame:
    """Lead fundamentals as model features, missing numbers read as 0; the margin is
    the lead book's (EBITDA over revenue)."""
    values = {c: num(c) for c in LEAD_FEATURES if c != "ebitda_margin"}
    values["ebitda_margin"] = ratio(num("estimated_ebitda"), num("estimated_revenue"))
    return leads.select("lead_id", "acquired", *[v.alias(k) for k, v in values.items()])


def lead_acquisition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from decided deals how fundamentals predict a completed acquisition, and
    score every open lead with that probability (lead_id, p_acquire)."""
    rows = lead_features(read_table(spark, data_dir, "practice_leads"))
    fit = fit_logistic(rows.where(col("acquired").isNotNull()), LEAD_FEATURES, "acquired")
    return predicted(rows.where(col("acquired").isNull()), fit, "p_acquire").select("lead_id", "p_acquire")


CHURN_FEATURES = ["gross_margin", "annual_revenue", "payback_months", "contract_term", "churn_probability"]


def mso_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which contracts churn from their economics (contract book values) and
    score contracts whose outcome is still open (contract_id, p_churn)."""
    book = mso.contract_book(spark, data_dir)
    rows = book.select("contract_id", "churned", *[num(c).alias(c) for c in CHURN_FEATURES])
    fit = fit_logistic(rows.where(col("churned").isNotNull()), CHURN_FEATURES, "churned")
    return predicted(rows.where(col("churned").isNull()), fit, "p_churn").select("contract_id", "p_churn")


# The acquisition score's factors: (name, value, lo, hi, inverted, current weight).
def acquisition_factors():
    multiple = orelse(num("valuation_multiple"), ratio(num("asking_price"), num("estimated_ebitda")))
    margin = ratio(num("estimated_ebitda"), num("estimated_revenue"))
    return [
        ("ebitda_margin", margin, 0.05, 0.25, False, 18),
        ("estimated_revenue", num("estimated_revenue"), 1_000_000, 7_000_000, False, 10),
        ("medicare_pct", num("medicare_pct"), 0.25, 0.65, False, 12),
        ("owner_motivation", num("owner_motivation"), 1, 10, False, 9),
        ("succession_issue", num("succession_issue"), 1, 10, False, 9),
        ("valuation_multiple", multiple, 3, 7, True, 10),
        ("strategic_fit", num("strategic_fit"), 40, 100, False, 12),
        ("financial_fit", num("financial_fit"), 30, 100, False, 10),
        ("clinical_fit", num("clinical_fit"), 40, 100, False, 6),
        ("data_quality", num("data_quality"), 20, 100, False, 4),
    ]


def _auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Area under the ROC curve as a one-row aggregate: the share of (positive,
    negative) pairs ranked correctly, ties counting half, computed from rank sums
    (Mann-Whitney) without forming any pairs."""
    from pyspark.sql import Window

    by_score = scored.groupBy(score).agg(
        F.count_if(col(label)).alias("_pos"), F.count_if(~col(label)).alias("_neg")
    )
    w = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    return ranked.agg(
        (
            F.sum(col("_pos") * (col("_neg_below") + col("_neg") / F.lit(2.0)))
            / (F.sum("_pos") * F.sum("_neg"))
        ).alias("auc")
    )


def score_weight_calibration(spark: SparkSession, data_dir: str, holdout_share: float = 0.3) -> DataFrame:
    """Refit the acquisition score's weights on decided leads so it ranks them by
    outcome better, keeping its 0-100 form.

    Each factor keeps its fixed bounds and direction; a logistic regression on the
    factor points (0-1 each), with weights constrained to be non-negative, learns how
    much each factor separates acquired from lost deals. The weights are rescaled to
    sum to 100, so the calibrated score still runs from 0 to 100. Leads are split
    by a hash of lead_id; the ranking quality (AUC) of the current and calibrated
    weights is reported on the held-out share, with scores in whole points.
    """
    factors = acquisition_factors()
    leads = read_table(spark, data_dir, "practice_leads").where(col("acquired").isNotNull())
    points = []
    for name, value, lo, hi, inverted, _ in factors:
        n = norm(value, lo, hi)
        points.append((F.lit(1.0) - n if inverted else n).alias(name))
    rows = leads.select("lead_id", "acquired", *points).withColumn(
        "_holdout", (F.pmod(F.xxhash64("lead_id"), F.lit(1000)) < F.lit(int(holdout_share * 1000)))
    )
    names = [f[0] for f in factors]
    fit = fit_logistic(rows.where(~col("_holdout")), names, "acquired", lower_bounds=[0.0] * len(names))
    raw = [max(w, 0.0) / (s if s > 0 else 1.0) for w, s in zip(fit.coefficients, fit.standardiser.stds)]
    total = sum(raw)
    calibrated = [100.0 * w / total if total > 0 else float(f[5]) for w, f in zip(raw, factors)]
    held = rows.where(col("_holdout"))
    current_score = sum((col(f[0]) * F.lit(float(f[5])) for f in factors), F.lit(0.0))
    new_score = sum((col(f[0]) * F.lit(w) for f, w in zip(factors, calibrated)), F.lit(0.0))
    auc_now = _auc(held.select("acquired", F.round(current_score).alias("s")), "s", "acquired")
    auc_new = _auc(held.select("acquired", F.round(new_score).alias("s")), "s", "acquired")
    table = spark.createDataFrame(
        [(f[0], float(f[2]), float(f[3]), f[4], float(f[5]), w) for f, w in zip(factors, calibrated)],
        "factor string, lo double, hi double, inverted boolean, current_weight double, calibrated_weight double",
    )
    aucs = auc_now.select(col("auc").alias("holdout_auc_current"), F.lit(1).alias("_one")).join(
        auc_new.select(col("auc").alias("holdout_auc_calibrated"), F.lit(1).alias("_one")), "_one"
    )
    return table.withColumn("_one", F.lit(1)).join(F.broadcast(aucs), "_one").drop("_one")


def campaign_spend_forecast(spark: SparkSession, data_dir: str, decay: float = 0.95) -> DataFrame:
    """Forecast next month's spend and patients per cleaned channel.

    Monthly totals over clean campaign days; per channel the mean of all its months, each
    month counting `decay` times as much as the one after it. In a backtest over 24
    months of eight channels this missed by less than the plain mean of the last
    twelve months, and by much less than a linear trend.
    """
    days = clean_campaign_days(read_table(spark, data_dir, "campaign_results")).withColumn(
        "channel", channel_name("channel")
    )
    month_index = F.year("report_date") * 12 + F.month("report_date") - 1
    monthly = days.groupBy("channel", month_index.alias("m")).agg(
        F.sum(num("spend")).alias("spend"), F.sum(num("patients_acquired")).alias("patients")
    )
    latest = monthly.agg(F.max("m").alias("_last"), F.lit(1).alias("_one"))
    weighted = monthly.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one")
    weighted = weighted.withColumn("_w", F.pow(F.lit(decay), col("_last") - col("m")))

    def mean(name: str):
        return (F.sum(col(name) * col("_w")) / F.sum("_w")).alias(f"_{name}")

    fits = weighted.groupBy("channel", "_last").agg(mean("spend"), mean("patients"), F.count(F.lit(1)).alias("months_used"))
    month = F.make_date(F.floor((col("_last") + 1) / 12).cast("int"), (F.pmod(col("_last") + 1, F.lit(12)) + 1).cast("int"), F.lit(1))
    return fits.select(
        "channel",
        month.alias("month"),
        F.greatest(F.lit(0.0), col("_spend")).alias("forecast_spend"),
        F.greatest(F.lit(0.0), col("_patients")).alias("forecast_patients"),
        "months_used",
    )


DELAY_FEATURES = [
    "priority_points",
    "log_impact",
    "dependency_importance",
    "waits_on_task",
    "planned_days",
    "n_status_changes",
    "n_blocked",
    "n_waiting",
    "n_due_changes",
]


def task_delay_features(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per task: outcome so far and features from its snapshot and change history.

    A task is done at its first status change to a completed status (not
    'incomplete'); late means done after its due date, or still open when that has passed. For done tasks only changes
    before completion count, so the features are those known while the task was open.
    All history features are partial aggregates per task. `today` is the report date, or
    the day of the last change if that is earlier, since nothing is known of later days.
    """
    from carepulse.functions.dates import date_lit, is_open, resolve_as_of, utc_day
    from carepulse.functions.text import has_any
    from carepulse.operators.scoring import priority_points
    from carepulse.operators.tasks import snapshot_merge

    events = read_table(spark, data_dir, "task_events").dropDuplicates(["event_id"])
    tasks = snapshot_merge(read_table(spark, data_dir, "tasks"), events)
    done_word = has_any("new_status", "complete") & ~has_any("new_status", "incomplete")
    done = (
        events.where((col("event_type") == "status_change") & done_word)
        .groupBy("task_id")
        .agg(F.min("event_time").alias("done_at"))
    )
    history = events.join(done, "task_id", "left").where(col("done_at").isNull() | (col("event_time") < col("done_at")))
    is_status = col("event_type") == "status_change"
    counts = history.groupBy("task_id").agg(
        F.count_if(is_status).alias("n_status_changes"),
        F.count_if(is_status & has_any("new_status", "blocked")).alias("n_blocked"),
        F.count_if(is_status & has_any("new_status", "waiting")).alias("n_waiting"),
        F.count_if(col("event_type") == "due_change").alias("n_due_changes"),
    )
    base = tasks.join(done, "task_id", "left").join(counts, "task_id", "left")
    last_change = events.agg(utc_day(F.max("event_time"))).first()[0]
    today = date_lit(min(filter(None, (resolve_as_of(spark, as_of), last_change))))
    passed = is_open("status") & (col("due_date") < today)
    created = utc_day("created_at")
    return base.select(
        "task_id",
        "status",
        "due_date",
        "done_at",
        F.when(col("done_at").isNotNull(), utc_day("done_at") > col("due_date")).when(passed, True).alias("late"),
        priority_points("priority").alias("priority_points"),
        F.log1p(F.greatest(num("financial_impact"), F.lit(0.0))).alias("log_impact"),
        num("dependency_importance").alias("dependency_importance"),
        col("depends_on").isNotNull().cast("double").alias("waits_on_task"),
        F.coalesce(F.datediff("due_date", created), F.lit(0)).cast("double").alias("planned_days"),
        *[F.coalesce(col(c), F.lit(0)).cast("double").alias(c) for c in DELAY_FEATURES[5:]],
    )


def task_delay_model(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Predict which open tasks will run late: a logistic model learned from tasks whose outcome is
    known (done, or past their due date), applied to open tasks that are not late yet
    (task_id, due_date, p_late)."""
    from carepulse.functions.dates import is_open

    rows = written_step(task_delay_features(spark, data_dir, as_of).where(col("due_date").isNotNull()))
    fit = fit_logistic(rows.where(col("late").isNotNull()), DELAY_FEATURES, "late")
    undecided = rows.where(col("done_at").isNull() & col("late").isNull() & is_open("status"))
    return predicted(undecided, fit, "p_late").select("task_id", "due_date", "p_late")
