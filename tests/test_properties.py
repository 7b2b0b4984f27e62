"""Invariants on generated rows: exact fixed-point text, score ranges, row counts and
group totals that add up."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepulse.functions.numeric import fixed_text
from carepulse.operators import aggregates
from carepulse.operators.enrichment import enrich_leads
from carepulse.operators.scoring import score_leads, score_markets, score_trials

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def test_fixed_text_equals_exact_decimal_rounding(spark):
    rng = random.Random(3)
    values = [rng.uniform(-1e5, 1e5) for _ in range(3000)] + [k / 16 for k in range(-800, 800)]
    values += [round(rng.uniform(-50, 50), 3) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for digits in (0, 1, 2):
        got = [r[0] for r in df.select(fixed_text(F.col("v"), digits)).collect()]
        for v, g in zip(values, got):
            want = f"{Decimal(v).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP):.{digits}f}"
            assert g == want, (v, digits)


numbers = st.one_of(st.none(), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False))
small_ints = st.one_of(st.none(), st.integers(min_value=-50, max_value=200))


@SETTINGS
@given(st.lists(st.tuples(numbers, numbers, numbers, numbers, small_ints, small_ints, small_ints), max_size=12))
def test_scores_stay_in_range_and_rows_are_kept(spark, rows):
    given_rows = spark.createDataFrame(
        rows,
        "estimated_revenue double, estimated_ebitda double, asking_price double, valuation_multiple double, "
        "owner_motivation int, strategic_fit int, data_quality int",
    )
    others = {
        c: F.lit(None).cast(t)
        for c, t in (("active_patients", "int"), ("providers", "int"), ("medicare_pct", "double"),
                     ("succession_issue", "int"), ("financial_fit", "int"), ("clinical_fit", "int"))
    }
    leads = given_rows.withColumns(others).withColumn("ebitda_margin", F.lit(0.1))
    book = enrich_leads(leads)
    assert book.count() == len(rows)
    scores = [r[0] for r in score_leads(leads).select("acquisition_score").collect()]
    assert all(0 <= s <= 100 for s in scores)
    assert all(0 <= r[0] <= 100 for r in book.select("acquisition_score").collect())


@SETTINGS
@given(st.lists(st.tuples(small_ints, small_ints, numbers, st.sampled_from([None, "", "Active", "lead", "x"])),
                max_size=12))
def test_trial_and_market_scores_in_range(spark, rows):
    trials = spark.createDataFrame(
        [r + (None, None) for r in rows],
        "enrolled int, enrollment_target int, net_projected_revenue double, stage string, "
        "screen_failures int, projected_margin double",
    )
    assert all(0 <= r[0] <= 100 for r in score_trials(trials).select("trial_score").collect())
    markets = spark.createDataFrame(
        [(a, b, c, None, None, None, None, None, None) for a, b, c, _ in rows],
        "competing_pcps int, hospitals int, rent double, medicare_lives long, population long, urgent_cares int, "
        "ancillary_adoption double, credentialing_months double, new_patients_per_month int",
    )
    assert all(0 <= r[0] <= 100 for r in score_markets(markets).select("startup_score").collect())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "", "A", "B", "Unknown", " a"]), numbers), max_size=20))
def test_group_counts_and_sums_add_up(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    counts = aggregates.count_by(df, "k").collect()
    assert sum(r.n for r in counts) == len(rows)
    total = aggregates.total(df, "v").first().total
    sums = aggregates.group_sum(df, "k", "v").collect()
    assert sum(r.total for r in sums) == pytest.approx(total, rel=1e-9, abs=1e-3)
    assert aggregates.average(df, "v").first().average == pytest.approx(total / len(rows) if rows else 0.0)
