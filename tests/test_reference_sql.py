"""Every job with reference SQL returns what the SQL states, on the regular tables and
on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from carepulse.plans import acquisition, audit, backtest, campaigns, cash, events, history, leads, loans, mso, places, portfolio, tasks, trials
from sqlcheck import compare

JOBS = [
    (tasks.task_status_counts, tasks.TASK_STATUS_COUNTS_SQL),
    (tasks.impact_by_workstream, tasks.IMPACT_BY_WORKSTREAM_SQL),
    (tasks.overdue_aging_by_owner, tasks.OVERDUE_AGING_BY_OWNER_SQL),
    (tasks.task_status_tones, tasks.TASK_STATUS_TONES_SQL),
    (tasks.task_priority_board, tasks.TASK_PRIORITY_BOARD_SQL),
    (tasks.task_workload_by_owner, tasks.TASK_WORKLOAD_BY_OWNER_SQL),
    (tasks.task_due_calendar, tasks.TASK_DUE_CALENDAR_SQL),
    (tasks.overdue_age_buckets, tasks.OVERDUE_AGE_BUCKETS_SQL),
    (tasks.task_snapshot_merge, tasks.TASK_SNAPSHOT_MERGE_SQL),
    (tasks.task_event_quarantine, tasks.TASK_EVENT_QUARANTINE_SQL),
    (tasks.task_cycle_time, tasks.TASK_CYCLE_TIME_SQL),
    (leads.lead_deal_book, leads.LEAD_DEAL_BOOK_SQL),
    (leads.total_asking_price, leads.TOTAL_ASKING_PRICE_SQL),
    (leads.average_asking_price, leads.AVERAGE_ASKING_PRICE_SQL),
    (leads.deal_status_tones, leads.DEAL_STATUS_TONES_SQL),
    (leads.lead_financing_by_state, leads.LEAD_FINANCING_BY_STATE_SQL),
    (leads.top_leads_by_state, leads.TOP_LEADS_BY_STATE_SQL),
    (leads.lead_score_histogram, leads.LEAD_SCORE_HISTOGRAM_SQL),
    (leads.lead_price_scenarios, leads.LEAD_PRICE_SCENARIOS_SQL),
    (leads.lead_state_shortlist, leads.LEAD_STATE_SHORTLIST_SQL),
    (leads.lead_dedupe, leads.LEAD_DEDUPE_SQL),
    (places.market_startup_board, places.MARKET_STARTUP_BOARD_SQL),
    (places.custom_scorecard, places.CUSTOM_SCORECARD_SQL),
    (places.top_markets_by_state, places.TOP_MARKETS_BY_STATE_SQL),
    (places.state_expansion_board, places.STATE_EXPANSION_BOARD_SQL),
    (places.market_state_shortlist, places.MARKET_STATE_SHORTLIST_SQL),
    (places.site_selection_board, places.SITE_SELECTION_BOARD_SQL),
    (places.site_rank_by_state, places.SITE_RANK_BY_STATE_SQL),
    (places.state_portfolio_view, places.STATE_PORTFOLIO_VIEW_SQL),
    (trials.trial_portfolio_book, trials.TRIAL_PORTFOLIO_BOOK_SQL),
    (trials.trial_funnel_by_sponsor, trials.TRIAL_FUNNEL_BY_SPONSOR_SQL),
    (trials.trial_load_by_site, trials.TRIAL_LOAD_BY_SITE_SQL),
    (trials.sponsor_concentration, trials.SPONSOR_CONCENTRATION_SQL),
    (trials.trial_stage_tones, trials.TRIAL_STAGE_TONES_SQL),
    (campaigns.campaign_daily_clean, campaigns.CAMPAIGN_DAILY_CLEAN_SQL),
    (campaigns.campaign_book, campaigns.CAMPAIGN_BOOK_SQL),
    (campaigns.campaign_unit_costs_by_channel, campaigns.CAMPAIGN_UNIT_COSTS_BY_CHANNEL_SQL),
    (campaigns.campaign_monthly_roas, campaigns.CAMPAIGN_MONTHLY_ROAS_SQL),
    (campaigns.campaign_cumulative_spend, campaigns.CAMPAIGN_CUMULATIVE_SPEND_SQL),
    (campaigns.channel_month_over_month, campaigns.CHANNEL_MONTH_OVER_MONTH_SQL),
    (mso.mso_contract_book, mso.MSO_CONTRACT_BOOK_SQL),
    (mso.mso_revenue_by_segment, mso.MSO_REVENUE_BY_SEGMENT_SQL),
    (mso.mso_churn_exposure, mso.MSO_CHURN_EXPOSURE_SQL),
    (loans.debt_service_by_lender, loans.DEBT_SERVICE_BY_LENDER_SQL),
    (portfolio.portfolio_summary, portfolio.PORTFOLIO_SUMMARY_SQL),
    (events.event_volume_by_day, events.EVENT_VOLUME_BY_DAY_SQL),
    (tasks.blocker_chain_roots, tasks.BLOCKER_CHAIN_ROOTS_SQL),
    (tasks.blocked_impact_rollup, tasks.BLOCKED_IMPACT_ROLLUP_SQL),
    (tasks.task_status_durations, tasks.TASK_STATUS_DURATIONS_SQL),
    (tasks.task_overdue_trend, tasks.TASK_OVERDUE_TREND_SQL),
    (trials.screen_failure_by_area, trials.SCREEN_FAILURE_BY_AREA_SQL),
    (leads.lead_pipeline_by_deal_status, leads.LEAD_PIPELINE_BY_DEAL_STATUS_SQL),
    (loans.loan_book_maturity, loans.LOAN_BOOK_MATURITY_SQL),
    (trials.site_capacity_by_state, trials.SITE_CAPACITY_BY_STATE_SQL),
    (tasks.task_schedule_conflicts, tasks.TASK_SCHEDULE_CONFLICTS_SQL),
    (history.task_history, history.TASK_HISTORY_SQL),
    (backtest.outcome_backtest, backtest.OUTCOME_BACKTEST_SQL),
    (trials.trial_enrollment_forecast, trials.TRIAL_ENROLLMENT_FORECAST_SQL),
    (loans.lead_loan_coverage, loans.LEAD_LOAN_COVERAGE_SQL),
    (mso.mso_recurring_revenue, mso.MSO_RECURRING_REVENUE_SQL),
    (audit.raw_data_audit, audit.RAW_DATA_AUDIT_SQL),
    (acquisition.lead_master, acquisition.LEAD_MASTER_SQL),
    (acquisition.lead_market_value, acquisition.LEAD_MARKET_VALUE_SQL),
    (campaigns.campaign_day_anomalies, campaigns.CAMPAIGN_DAY_ANOMALIES_SQL),
    (history.task_completion_curve, history.TASK_COMPLETION_CURVE_SQL),
    (cash.portfolio_cash_plan, cash.PORTFOLIO_CASH_PLAN_SQL),
]


def blocked_alerts_job(spark, data_dir):
    from carepulse.sources import read_table

    return tasks.blocked_alerts(read_table(spark, data_dir, "task_events"))


def merged_loans_job(spark, data_dir):
    from carepulse.sources import stored_table, table_location

    acquisition.lead_master(spark, data_dir)
    return stored_table(spark, table_location(spark, "practice_loans_merged", data_dir))


def expected_contribution_job(spark, data_dir):
    return mso.mso_contribution_risk(spark, data_dir).drop("p05", "p50", "p95")


JOBS += [(expected_contribution_job, mso.MSO_EXPECTED_CONTRIBUTION_SQL)]
JOBS += [(blocked_alerts_job, tasks.BLOCKED_ALERTS_SQL), (merged_loans_job, acquisition.MERGED_LOANS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    ok, message = compare(job(spark, data_dir), sql, data_dir)
    assert ok, message
