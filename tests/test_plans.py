"""Plan shape: scores and enrichments never shuffle, no job runs a Python UDF, and
group top-k is limited before its shuffle."""

from __future__ import annotations

import pytest

from carepulse.operators.enrichment import enrich_campaigns, enrich_clients, enrich_leads, enrich_trials
from carepulse.operators.scoring import score_markets, score_sites, score_states, score_trials
from carepulse.plans import campaigns, events, leads, loans, mso, places, tasks, trials
from carepulse.sources import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "table, op",
    [
        ("practice_leads", enrich_leads),
        ("trials", enrich_trials),
        ("mso_contracts", enrich_clients),
        ("campaign_results", enrich_campaigns),
        ("markets", score_markets),
        ("research_sites", score_sites),
        ("state_ratings", score_states),
        ("trials", score_trials),
    ],
)
def test_row_operators_do_not_shuffle(spark, small_dir, table, op):
    plan = plan_text(op(read_table(spark, small_dir, table)))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job",
    [
        tasks.task_workload_by_owner,
        tasks.overdue_age_buckets,
        tasks.task_due_calendar,
        leads.lead_kpis_by_state,
        leads.lead_financing_by_state,
        places.state_portfolio_view,
        trials.trial_load_by_site,
        campaigns.campaign_book,
        events.event_volume_by_day,
        events.approx_distinct_actors_by_day,
    ],
)
def test_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    df = leads.top_leads_by_state(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(tasks.task_cycle_time(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and not any("comment" in line or "notes" in line or "actor" in line for line in scans)
    assert any("PushedFilters: [IsNotNull(event_type), EqualTo(event_type,status_change)" in line for line in scans)


@pytest.mark.parametrize(
    "job",
    [
        tasks.task_status_counts,
        tasks.impact_by_workstream,
        loans.debt_service_by_lender,
        mso.mso_revenue_by_segment,
    ],
)
def test_grouped_reports_combine_before_the_shuffle(spark, small_dir, job):
    # A partial aggregate on every map task means a key holding a large share of the
    # rows ships one row per task, not its rows.
    plan = plan_text(job(spark, small_dir))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("HashAggregate" in line and "partial_" in line for line in lines[exchange + 1 :])


@pytest.mark.parametrize("job", [leads.lead_state_shortlist, places.market_state_shortlist])
def test_state_lookups_are_broadcast_when_small(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
