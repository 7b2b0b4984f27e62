"""Declared schemas of the raw exports.

Jobs read with these schemas instead of inferring them, so a changed export fails
at read time instead of producing silently different columns, and the Parquet
reader can prune columns and push filters from the first plan on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, D, I, L, B = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()
DATE, TS = DateType(), TimestampType()

TASK_EVENTS = _schema(
    ("event_id", L, False),
    ("task_id", L, False),
    ("event_time", TS, False),
    ("ingested_at", TS, False),
    ("event_type", S, False),
    ("new_status", S, True),
    ("new_priority", S, True),
    ("new_due_date", DATE, True),
    ("new_financial_impact", D, True),
    ("actor", S, True),
    ("comment", S, True),
)

TASKS = _schema(
    ("task_id", L, False),
    ("title", S, False),
    ("workstream", S, True),
    ("owner", S, True),
    ("priority", S, True),
    ("status", S, True),
    ("due_date", DATE, True),
    ("financial_impact", D, True),
    ("dependency_importance", I, True),
    ("depends_on", L, True),
    ("created_at", TS, False),
    ("updated_at", TS, False),
    ("notes", S, True),
)

PRACTICE_LEADS = _schema(
    ("lead_id", L, False),
    ("practice_name", S, False),
    ("state", S, True),
    ("city", S, False),
    ("deal_status", S, True),
    ("estimated_revenue", D, True),
    ("estimated_ebitda", D, True),
    ("active_patients", I, True),
    ("providers", I, True),
    ("asking_price", D, True),
    ("valuation_multiple", D, True),
    ("medicare_pct", D, True),
    ("owner_motivation", I, True),
    ("succession_issue", I, True),
    ("strategic_fit", I, True),
    ("financial_fit", I, True),
    ("clinical_fit", I, True),
    ("data_quality", I, True),
    ("sourced_at", TS, False),
    ("acquired", B, True),
)

MARKETS = _schema(
    ("market_id", L, False),
    ("state", S, False),
    ("area_name", S, False),
    ("population", L, True),
    ("medicare_lives", L, True),
    ("competing_pcps", I, True),
    ("urgent_cares", I, True),
    ("rent", D, True),
    ("ancillary_adoption", D, True),
    ("credentialing_months", D, True),
    ("hospitals", I, True),
    ("new_patients_per_month", I, True),
    ("surveyed_on", DATE, False),
)

RESEARCH_SITES = _schema(
    ("site_id", L, False),
    ("site_name", S, False),
    ("state", S, False),
    ("patient_database", I, True),
    ("pi_count", I, True),
    ("coordinator_count", I, True),
    ("active_studies", I, True),
    ("ebitda", D, True),
    ("annual_revenue", D, True),
    ("quality_score", I, True),
    ("cro_relationships", I, True),
)

TRIALS = _schema(
    ("trial_id", L, False),
    ("protocol", S, False),
    ("sponsor", S, True),
    ("site_id", L, True),
    ("therapeutic_area", S, False),
    ("phase", S, True),
    ("stage", S, True),
    ("enrolled", I, True),
    ("enrollment_target", I, True),
    ("screen_failures", I, True),
    ("dropouts", I, True),
    ("net_projected_revenue", D, True),
    ("projected_margin", D, True),
    ("start_date", DATE, True),
)

TRIAL_PLANS = _schema(
    ("trial_id", L, False),
    ("planned_end", DATE, True),
    ("counted_on", DATE, False),
)

STATE_RATINGS = _schema(
    ("state", S, False),
    ("state_name", S, False),
    ("pcp_opportunity_score", I, True),
    ("trials_opportunity_score", I, True),
    ("medicare_opportunity", I, True),
    ("rural_opportunity", I, True),
    ("trial_recruitment_potential", I, True),
    ("cpom_risk", S, True),
    ("licensing_complexity", S, True),
    ("rated_on", DATE, False),
)

CAMPAIGN_RESULTS = _schema(
    ("campaign_id", L, False),
    ("campaign_name", S, False),
    ("channel", S, False),
    ("report_date", DATE, False),
    ("spend", D, True),
    ("leads", I, True),
    ("qualified_leads", I, True),
    ("patients_acquired", I, True),
    ("trial_patients_enrolled", I, True),
    ("revenue_generated", D, True),
    ("loaded_at", TS, False),
)

MSO_CONTRACTS = _schema(
    ("contract_id", L, False),
    ("client_name", S, False),
    ("segment", S, True),
    ("state", S, False),
    ("signed_on", DATE, False),
    ("gross_collections", D, True),
    ("mso_fee_pct", D, True),
    ("fixed_monthly_fee", D, True),
    ("setup_fee", D, True),
    ("contract_term", I, True),
    ("cost_to_serve", D, True),
    ("churn_probability", D, True),
    ("churned", B, True),
)

PRACTICE_LOANS = _schema(
    ("loan_id", L, False),
    ("lead_id", L, True),
    ("lender", S, True),
    ("principal", D, True),
    ("monthly_rate", D, True),
    ("months", I, True),
    ("originated_on", DATE, False),
)

SCHEMAS: dict[str, StructType] = {
    "task_events": TASK_EVENTS,
    "tasks": TASKS,
    "practice_leads": PRACTICE_LEADS,
    "markets": MARKETS,
    "research_sites": RESEARCH_SITES,
    "trials": TRIALS,
    "trial_plans": TRIAL_PLANS,
    "state_ratings": STATE_RATINGS,
    "campaign_results": CAMPAIGN_RESULTS,
    "mso_contracts": MSO_CONTRACTS,
    "practice_loans": PRACTICE_LOANS,
}
