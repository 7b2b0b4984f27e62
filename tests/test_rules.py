"""Column rules, scores and enrichments on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepulse.functions.dates import days_overdue
from carepulse.functions.numeric import fixed_text, norm, pmt, score
from carepulse.functions.text import group_key, kpi_display, tone
from carepulse.operators.enrichment import enrich_campaigns, enrich_clients, enrich_leads, enrich_trials
from carepulse.operators.scoring import (
    Factor,
    score_leads,
    score_markets,
    score_sites,
    score_states,
    score_tasks,
    score_trials,
    scorecard,
)


def one_col(spark, values, type_="double"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_fixed_text_rounds_exact_binary_value_ties_away(spark):
    df = one_col(spark, [1.005, 0.125, 2.5, -1.5, 1.25, 0.05, -0.04, 1234567.891])
    got = column(df, fixed_text(F.col("v"), 2))
    assert got == ["1.00", "0.13", "2.50", "-1.50", "1.25", "0.05", "-0.04", "1234567.89"]
    got0 = column(df, fixed_text(F.col("v"), 0))
    assert got0 == ["1", "0", "3", "-2", "1", "0", "-0", "1234568"]
    got1 = column(df, fixed_text(F.col("v"), 1))
    assert got1[:5] == ["1.0", "0.1", "2.5", "-1.5", "1.3"]


def test_norm_and_score(spark):
    df = one_col(spark, [0.0, 10.0, 55.0, 100.0, 200.0])
    assert column(df, norm(F.col("v"), 10, 100)) == [0.0, 0.0, 0.5, 1.0, 1.0]
    df = one_col(spark, [-5.0, 49.5, 50.49, 100.2, 0.5])
    assert column(df, score(F.col("v"))) == [0, 50, 50, 100, 1]
    with pytest.raises(ValueError):
        norm(F.col("v"), 5, 5)


def test_loan_payment(spark):
    rows = [(0.0, 0.01, 60.0), (100000.0, 0.01, 0.0), (12000.0, 0.0, 12.0), (100000.0, 0.005, 360.0), (1200.0, 1e-18, 12.0)]
    df = spark.createDataFrame(rows, "p double, r double, n double")
    got = column(df, pmt(F.col("p"), F.col("r"), F.col("n")))
    assert got[:3] == [0.0, 0.0, 1000.0]
    assert got[3] == pytest.approx(599.55, abs=0.01)
    assert got[4] == 100.0


def test_group_key_merges_missing_into_unknown(spark):
    df = one_col(spark, ["A", None, "", "Unknown", " a"], "string")
    assert column(df, group_key("v")) == ["A", "Unknown", "Unknown", "Unknown", " a"]


@pytest.mark.parametrize(
    "status, expected",
    [
        ("Complete", "green"),
        ("Approved", "green"),
        ("In Progress", "blue"),
        ("Active", "blue"),
        ("Waiting", "amber"),
        ("Draft", "amber"),
        ("Blocked", "red"),
        ("Critical", "red"),
        ("Clinical", "purple"),
        ("Enrolling", "purple"),
        ("Paused", "gray"),
        ("Not Started", "gray"),
        ("MSO", "cyan"),
        ("Finance", "cyan"),
        ("Trial Failed", "purple"),
        ("Inactive", "blue"),
        ("Urgent follow-up", "gray"),
        ("Finance Blocked", "cyan"),
        ("something else", "gray"),
        (None, "gray"),
        ("", "gray"),
    ],
)
def test_tone_last_matching_rule_wins(spark, status, expected):
    df = one_col(spark, [status], "string")
    assert column(df, tone("v")) == [expected]


def test_kpi_displays(spark):
    df = one_col(spark, [2.5e9, 5.4e6, 1500.0, 500.0, -50000.0, 999999.0, 0.0])
    assert column(df, kpi_display(F.col("v"), "money")) == ["$2.5B", "$5.4M", "$2K", "$500", "-$50K", "$1000K", "$0"]
    df = one_col(spark, [0.123, 50.0, 0.0, 1.0, 2.0, 1234.5])
    assert column(df, kpi_display(F.col("v"), "pct")) == ["12.3%", "50.0%", "0.0%", "100.0%", "2.0%", "1,234.5%"]
    df = one_col(spark, [12345.0, 1.23456, 0.0, -2.5])
    assert column(df, kpi_display(F.col("v"), "num")) == ["12,345", "1.235", "0", "-2.5"]
    with pytest.raises(ValueError):
        kpi_display(F.col("v"), "html")


def test_days_overdue_rules(spark):
    rows = [
        (None, "In Progress"),
        (dt.date(2020, 1, 1), "Complete"),
        (dt.date(2020, 1, 1), "Cancelled"),
        (dt.date(2099, 1, 1), "In Progress"),
        (dt.date(2024, 6, 10), "In Progress"),
        (dt.date(2024, 6, 15), "In Progress"),
        (dt.date(2024, 6, 10), "Incomplete"),
        (dt.date(2024, 6, 10), "Canceled"),
        (dt.date(2024, 6, 10), None),
    ]
    df = spark.createDataFrame(rows, "due date, status string")
    got = column(df, days_overdue("due", "status", F.lit(dt.date(2024, 6, 15))))
    assert got == [0, 0, 0, 0, 5, 0, 0, 5, 5]


TASK_SCHEMA = "priority string, status string, due_date date, financial_impact double, dependency_importance int"


def test_task_scores_match_known_rows(spark):
    rows = [
        ("Critical", "Blocked", None, 0.0, 0),
        ("Low", "In Progress", None, 0.0, 0),
        ("Medium", "In Progress", None, 700000.0, 0),
        ("Medium", "Waiting", None, 0.0, 0),
        ("Critical", "Blocked", dt.date(2020, 1, 1), 5000000.0, 20),
        ("P1", None, None, None, None),
        ("high", "", None, -700000.0, None),
    ]
    df = score_tasks(spark.createDataFrame(rows, TASK_SCHEMA), dt.date(2024, 6, 15))
    assert column(df, "priority_score") == [50, 8, 38, 24, 100, 10, 0]


LEAD_SCHEMA = (
    "practice_name string, ebitda_margin double, estimated_revenue double, estimated_ebitda double, "
    "active_patients int, providers int, asking_price double, valuation_multiple double, medicare_pct double, "
    "owner_motivation int, succession_issue int, strategic_fit int, financial_fit int, clinical_fit int, "
    "data_quality int"
)


def test_acquisition_scores(spark):
    rows = [
        (None, 0.22, 5e6, None, None, None, None, 3.5, 0.55, 8, 9, 85, 80, 75, 90),
        (None, 0.06, 1.2e6, None, None, None, None, 6.5, 0.28, 2, 2, 45, 35, 42, 25),
        (None, 0.15, 3e6, None, None, None, None, 5.0, 0.40, 5, 5, 70, 60, 60, 50),
    ]
    df = score_leads(spark.createDataFrame(rows, LEAD_SCHEMA))
    assert column(df, "acquisition_score") == [78, 8, 44]


def test_lead_enrichment_base_row(spark):
    rows = [("Test Practice", None, 3e6, 450000.0, 2000, 3, 1.5e6, 3.5, 0.45, 7, 6, 75, 70, 65, 80)]
    r = enrich_leads(spark.createDataFrame(rows, LEAD_SCHEMA)).collect()[0]
    assert r.ebitda_margin == pytest.approx(0.15)
    assert r.optimized_ebitda == pytest.approx(600000)
    assert r.optimized_revenue == pytest.approx(3450000)
    assert r.cash_required == pytest.approx(330000)
    assert r.debt_required == pytest.approx(1170000)
    assert r.revenue_per_patient == 1500 and r.revenue_per_provider == 1000000
    assert r.estimated_purchase_price == pytest.approx(1575000)
    assert r.seller_note == pytest.approx(150000)
    assert r.payback_years == "2.5"
    assert r.value_after_optimization == pytest.approx(3600000)
    assert r.value_creation_multiple == pytest.approx(2.4)
    assert r.partner_a_value == r.partner_b_value == pytest.approx(1800000)
    assert r.acquisition_score == 56
    assert r.dscr == pytest.approx(2.656152, abs=1e-6)


def test_lead_enrichment_fallbacks(spark):
    rows = [
        ("no revenue", None, 0.0, 100000.0, None, None, None, None, None, None, None, None, None, None, None),
        ("negative", None, 1e6, -50000.0, 0, 0, None, 4.0, None, None, None, None, None, None, None),
    ]
    out = enrich_leads(spark.createDataFrame(rows, LEAD_SCHEMA)).collect()
    assert out[0].payback_years == "NA" and out[0].estimated_purchase_price == 350000
    assert out[0].cash_required == pytest.approx(77000) and out[0].dscr == 0.0
    assert out[1].estimated_purchase_price == -200000 and out[1].payback_years == "-1.0"
    assert out[1].revenue_per_patient == 0.0


MARKET_SCHEMA = (
    "medicare_lives long, population long, competing_pcps int, urgent_cares int, rent double, "
    "ancillary_adoption double, credentialing_months double, hospitals int, new_patients_per_month int"
)


def test_market_scores(spark):
    rows = [(18000, 75000, 25, 3, 9000.0, 0.35, 4.5, 4, 120), (5000, 50000, 100, 20, 20000.0, 0.15, 7.0, 1, 55)]
    assert column(score_markets(spark.createDataFrame(rows, MARKET_SCHEMA)), "startup_score") == [68, 7]


TRIAL_SCHEMA = (
    "enrolled int, enrollment_target int, screen_failures int, dropouts int, net_projected_revenue double, "
    "projected_margin double, stage string"
)


def test_trial_scores_and_enrichment(spark):
    rows = [
        (80, 100, 5, None, 450000.0, 0.35, "Active"),
        (10, 80, 3, None, 180000.0, 0.18, "Lead"),
        (40, 80, 10, 2, 400000.0, 0.3, "Active"),
    ]
    df = spark.createDataFrame(rows, TRIAL_SCHEMA)
    assert column(score_trials(df), "trial_score") == [81, 18, 62]
    r = enrich_trials(df).collect()[2]
    assert (r.enrollment_progress, r.recruitment_gap) == (50.0, 40.0)
    assert r.screen_failure_rate == pytest.approx(0.2) and r.dropout_rate == pytest.approx(0.05)
    assert (r.revenue_per_enrolled, r.margin_per_enrolled) == (5000.0, 1500.0)


def test_site_and_state_scores(spark):
    sites = spark.createDataFrame(
        [(45000, 6, 8, 10, 350000.0, 1200000.0, 88, 80), (8000, 1, 2, 2, 50000.0, 500000.0, 55, 45)],
        "patient_database int, pi_count int, coordinator_count int, active_studies int, ebitda double, "
        "annual_revenue double, quality_score int, cro_relationships int",
    )
    assert column(score_sites(sites), "site_score") == [73, 8]
    states = spark.createDataFrame(
        [(None,) * 7, (80, 70, 75, 60, 65, "Low", "Low"), (80, 70, 75, 60, 65, "High", "High")],
        "pcp_opportunity_score int, trials_opportunity_score int, medicare_opportunity int, "
        "rural_opportunity int, trial_recruitment_potential int, cpom_risk string, licensing_complexity string",
    )
    assert column(score_states(states), "state_score") == [0, 67, 50]


def test_campaign_and_client_enrichment(spark):
    c = spark.createDataFrame(
        [(10000.0, 200, 50, 10, 5, 30000.0), (0.0, 0, 0, 0, 0, 100.0)],
        "spend double, leads int, qualified_leads int, patients_acquired int, trial_patients_enrolled int, "
        "revenue_generated double",
    )
    r = enrich_campaigns(c).collect()
    assert (r[0].cost_per_lead, r[0].cost_per_qualified_lead, r[0].cost_per_patient) == (50.0, 200.0, 1000.0)
    assert (r[0].cost_per_trial_patient, r[0].roas, r[0].roi) == (2000.0, 3.0, 2.0)
    assert (r[1].cost_per_lead, r[1].roas, r[1].roi) == (0.0, 0.0, 0.0)
    m = spark.createDataFrame(
        [(2400000.0, 0.06, 3000.0, 25000.0, 36, 5000.0, 0.1), (1000000.0, 0.05, 2000.0, 15000.0, 24, 3000.0, 0.0)],
        "gross_collections double, mso_fee_pct double, fixed_monthly_fee double, setup_fee double, "
        "contract_term int, cost_to_serve double, churn_probability double",
    )
    a, b = enrich_clients(m).collect()
    assert a.client_cac == 40000 and a.annual_revenue == pytest.approx(12 * a.monthly_revenue)
    assert a.monthly_revenue == pytest.approx(15694.44, abs=0.01)
    assert a.gross_margin == pytest.approx(0.681416, abs=1e-6) and a.payback_months == 3.7
    assert a.client_ltv == pytest.approx(1283333.33, abs=0.01)
    assert a.enterprise_value == pytest.approx(1026666.67, abs=0.01)
    assert (b.annual_revenue, b.ebitda_contribution, b.client_ltv) == (81500.0, 45500.0, 227500.0)
    assert (b.client_cac, b.payback_months, b.enterprise_value) == (30000.0, 7.9, 364000.0)


def test_scorecard_terms_and_rejection(spark):
    df = spark.createDataFrame([(10.0, 100.0), (55.0, 10.0), (None, 55.0)], "a double, b double")
    terms = [Factor("a", 10, 100, 60), Factor("b", 10, 100, 40, inverted=True)]
    assert column(scorecard(df, terms), "score") == [0, 70, 20]
    with pytest.raises(ValueError):
        scorecard(df, [Factor("a", 3, 3, 10)])


def test_auto_display_follows_the_label(spark):
    df = one_col(spark, [5000.0, 500.0, 75.0, 12345.0, 0.5])
    assert column(df, kpi_display(F.col("v"), "auto", "Monthly revenue")) == ["$5K", "500", "75", "$12K", "0.5"]
    assert column(df, kpi_display(F.col("v"), "auto", "Gross margin")) == ["5000%", "500%", "75%", "12345%", "0.5%"]
    assert column(df, kpi_display(F.col("v"), "auto", "count")) == ["5,000", "500", "75", "12,345", "0.5"]


def test_falsy_keys_follow_the_key_type(spark):
    from carepulse.operators.aggregates import count_by, group_sum

    nums = spark.createDataFrame([(0, 1.0), (None, 2.0), (3, 4.0), (3, None)], "k long, v double")
    assert {r.k: r.total for r in group_sum(nums, "k", "v").collect()} == {"Unknown": 3.0, "3": 4.0}
    flags = spark.createDataFrame([(True,), (False,), (None,)], "k boolean")
    assert {r.k: r.n for r in count_by(flags, "k").collect()} == {"true": 1, "Unknown": 2}
    text = spark.createDataFrame([("0",), ("",), (None,)], "k string")
    assert {r.k: r.n for r in count_by(text, "k").collect()} == {"0": 1, "Unknown": 2}


def test_dirty_numbers_read_as_zero(spark):
    from carepulse.functions.numeric import num, ratio

    df = spark.createDataFrame([("12.5",), ("abc",), (None,), ("NaN",), ("0",), ("  7 ",)], "v string")
    assert column(df, num("v")) == [12.5, 0.0, 0.0, 0.0, 0.0, 7.0]
    assert column(df, ratio(F.lit(10.0), num("v"))) == [0.8, 0.0, 0.0, 0.0, 0.0, 10.0 / 7.0]
