"""Model jobs against exact solutions: a Newton solve of the same objective, a
forecast worked out by hand, and AUC by brute force."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from carepulse.plans import models
from carepulse.sources import SCHEMAS, read_table


def newton_logistic(x, y, l2=0.01, iters=50):
    """Minimise mean log loss + l2 * |w|^2 (intercept free) by Newton's method."""
    n, k = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(k + 1)
    pen = np.diag([0.0] + [2 * l2] * k)
    for _ in range(iters):
        p = 1 / (1 + np.exp(-a @ theta))
        grad = a.T @ (p - y) / n + pen @ theta
        hess = (a.T * (p * (1 - p))) @ a / n + pen
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_lead_model_is_the_unique_minimiser(spark, small_dir):
    rows = models.lead_features(read_table(spark, small_dir, "practice_leads")).toPandas()
    train = rows[rows.acquired.notna()]
    x = train[models.LEAD_FEATURES].to_numpy(float)
    mean, std = x.mean(axis=0), x.std(axis=0)
    std[std == 0] = 1.0
    theta = newton_logistic((x - mean) / std, train.acquired.astype(float).to_numpy())
    open_ = rows[rows.acquired.isna()].set_index("lead_id")
    z = theta[0] + ((open_[models.LEAD_FEATURES].to_numpy(float) - mean) / std) @ theta[1:]
    expected = dict(zip(open_.index, 1 / (1 + np.exp(-z))))
    got = {r.lead_id: r.p_acquire for r in models.lead_acquisition_model(spark, small_dir).collect()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-6


def test_forecast_weighs_recent_months_more(spark, tmp_path):
    rows = []
    for m in range(1, 13):
        day = dt.date(2025, m, 10)
        rows.append((1, "C", " Radio ", day, 100.0 * m, 1, 1, 2 * m, 0, 0.0, dt.datetime(2025, 12, 31)))
    schema = SCHEMAS["campaign_results"]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "campaign_results.parquet"))
    out = models.campaign_spend_forecast(spark, str(tmp_path)).collect()
    assert len(out) == 1 and out[0].channel == "radio" and out[0].month == dt.date(2026, 1, 1)
    weights = [0.95 ** (12 - m) for m in range(1, 13)]
    mean = sum(w * m for w, m in zip(weights, range(1, 13), strict=True)) / sum(weights)
    assert out[0].forecast_spend == pytest.approx(100 * mean) and out[0].forecast_patients == pytest.approx(2 * mean)
    assert out[0].months_used == 12


def test_auc_matches_pair_count(spark):
    data = [(0.1, False), (0.4, True), (0.35, False), (0.8, True), (0.4, False), (0.9, True), (0.2, True)]
    df = spark.createDataFrame(data, "s double, y boolean")
    pos = [s for s, y in data if y]
    neg = [s for s, y in data if not y]
    pairs = [(1.0 if p > q else 0.5 if p == q else 0.0) for p, q in itertools.product(pos, neg)]
    assert models._auc(df, "s", "y").first().auc == pytest.approx(sum(pairs) / len(pairs))


def test_calibrated_weights_keep_the_score_range(spark, small_dir):
    out = models.score_weight_calibration(spark, small_dir).collect()
    assert len(out) == 10
    assert sum(r.calibrated_weight for r in out) == pytest.approx(100.0)
    assert all(r.calibrated_weight >= 0 for r in out)
    assert 0.0 <= out[0].holdout_auc_calibrated <= 1.0


def test_delay_model_scores_open_tasks(spark, small_dir):
    from carepulse.plans.models import task_delay_features, task_delay_model

    out = task_delay_model(spark, small_dir)
    rows = out.collect()
    assert rows and all(0.0 <= r.p_late <= 1.0 for r in rows)
    last_day = spark.read.parquet(f"{small_dir}/task_events.parquet").agg({"event_time": "max"}).first()[0].date()
    assert min(r.due_date for r in rows) >= last_day - dt.timedelta(days=1)  # none is late already
    feats = task_delay_features(spark, small_dir)
    assert feats.where("late and done_at is null").count() > 0
    assert feats.where("late is not null").count() > 0
    assert len({r.task_id for r in rows}) == len(rows)


def test_delay_model_ranks_held_out_tasks(spark, data_root):
    from pyspark.sql import functions as F

    from carepulse.operators.models import fit_logistic, predicted
    from carepulse.plans.models import DELAY_FEATURES, _auc, task_delay_features

    rows = task_delay_features(spark, f"{data_root}/sf0.1").where("due_date is not null and late is not null")
    rows = rows.withColumn("_held", F.pmod(F.xxhash64("task_id"), F.lit(10)) < 3)
    fit = fit_logistic(rows.where(~F.col("_held")), DELAY_FEATURES, "late")
    held = predicted(rows.where(F.col("_held")), fit, "p").select("late", "p")
    assert _auc(held, "p", "late").first().auc > 0.55
