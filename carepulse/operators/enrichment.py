"""Enrichments: derived deal, trial, campaign and contract economics.

Each keeps every input row and column and appends derived columns in staged
projections (shared intermediates are computed once, then dropped). No shuffle.
The financial assumptions are keyword arguments with the portfolio's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col, fixed_number, fixed_text, num, orelse, pmt, ratio
from carepulse.operators.scoring import acquisition_score, trial_score

LEAD_COLUMNS = [
    "ebitda_margin",
    "revenue_per_patient",
    "revenue_per_provider",
    "estimated_purchase_price",
    "debt_required",
    "seller_note",
    "cash_required",
    "optimized_revenue",
    "optimized_ebitda",
    "payback_years",
    "value_after_optimization",
    "value_creation_multiple",
    "partner_a_value",
    "partner_b_value",
    "acquisition_score",
    "dscr",
]


def enrich_leads(
    df: DataFrame,
    default_multiple: float = 3.5,
    debt_share: float = 0.78,
    cash_share: float = 0.22,
    seller_note_share: float = 0.1,
    revenue_uplift: float = 1.15,
    optimized_margin: float = 0.20,
    exit_multiple: float = 6.0,
    annual_rate: float = 0.09,
    loan_months: int = 84,
) -> DataFrame:
    """Deal economics of every acquisition lead, plus its acquisition score.

    The purchase price is the asking price, or EBITDA times the stated multiple
    (default 3.5) when there is none. Debt and cash split that price; the seller note
    is a share of the asking price only and stays out of debt service. Optimised EBITDA
    is a margin on current revenue. Payback is text with one decimal, or 'NA' when
    optimised EBITDA is not positive.
    """
    revenue, ebitda, asking = num("estimated_revenue"), num("estimated_ebitda"), num("asking_price")
    staged = df.withColumns(
        {
            "_margin": ratio(ebitda, revenue),
            "_est_price": ebitda * orelse(num("valuation_multiple"), default_multiple),
            "_opt_ebitda": revenue * F.lit(optimized_margin),
        }
    )
    staged = staged.withColumns(
        {
            "_price": orelse(asking, col("_est_price")),
            "_value_after": col("_opt_ebitda") * F.lit(exit_multiple),
        }
    )
    staged = staged.withColumn("_debt", col("_price") * F.lit(debt_share))
    annual_service = pmt(col("_debt"), F.lit(annual_rate) / F.lit(12.0), F.lit(float(loan_months))) * F.lit(12.0)
    out = staged.withColumns(
        {
            "ebitda_margin": col("_margin"),
            "revenue_per_patient": ratio(revenue, num("active_patients")),
            "revenue_per_provider": ratio(revenue, num("providers")),
            "estimated_purchase_price": col("_est_price"),
            "debt_required": col("_debt"),
            "seller_note": asking * F.lit(seller_note_share),
            "cash_required": col("_price") * F.lit(cash_share),
            "optimized_revenue": revenue * F.lit(revenue_uplift),
            "optimized_ebitda": col("_opt_ebitda"),
            "payback_years": F.when(
                col("_opt_ebitda") > 0, fixed_text(col("_price") / col("_opt_ebitda"), 1)
            ).otherwise(F.lit("NA")),
            "value_after_optimization": col("_value_after"),
            "value_creation_multiple": ratio(col("_value_after"), col("_price")),
            "partner_a_value": col("_value_after") * F.lit(0.5),
            "partner_b_value": col("_value_after") * F.lit(0.5),
            "acquisition_score": acquisition_score(col("_margin")),
            "dscr": ratio(col("_opt_ebitda"), annual_service),
        }
    )
    return out.drop("_margin", "_est_price", "_opt_ebitda", "_price", "_value_after", "_debt")


TRIAL_COLUMNS = [
    "enrollment_progress",
    "recruitment_gap",
    "screen_failure_rate",
    "dropout_rate",
    "revenue_per_enrolled",
    "margin_per_enrolled",
    "trial_score",
]


def enrich_trials(df: DataFrame) -> DataFrame:
    """Enrolment funnel, per-subject economics and the trial score of every trial.

    Progress is a percent that may pass 100; the two rates are fractions. Revenue per
    enrolled subject divides by the enrolment target (floored at 1).
    """
    enrolled, target = num("enrolled"), num("enrollment_target")
    failures, dropouts = num("screen_failures"), num("dropouts")
    staged = df.withColumn("_rev_per", num("net_projected_revenue") / F.greatest(F.lit(1.0), target))
    out = staged.withColumns(
        {
            "enrollment_progress": ratio(enrolled, target) * F.lit(100.0),
            "recruitment_gap": F.greatest(F.lit(0.0), target - enrolled),
            "screen_failure_rate": ratio(failures, failures + enrolled),
            "dropout_rate": ratio(dropouts, enrolled),
            "revenue_per_enrolled": col("_rev_per"),
            "margin_per_enrolled": col("_rev_per") * num("projected_margin"),
            "trial_score": trial_score(),
        }
    )
    return out.drop("_rev_per")


CAMPAIGN_COLUMNS = [
    "cost_per_lead",
    "cost_per_qualified_lead",
    "cost_per_patient",
    "cost_per_trial_patient",
    "roas",
    "roi",
]


def enrich_campaigns(df: DataFrame) -> DataFrame:
    """Unit costs, return on ad spend (two decimals) and ROI of campaign rows.

    A campaign with no conversions has a unit cost of 0, so sort unit costs with care.
    """
    spend, revenue = num("spend"), num("revenue_generated")
    return df.withColumns(
        {
            "cost_per_lead": ratio(spend, num("leads")),
            "cost_per_qualified_lead": ratio(spend, num("qualified_leads")),
            "cost_per_patient": ratio(spend, num("patients_acquired")),
            "cost_per_trial_patient": ratio(spend, num("trial_patients_enrolled")),
            "roas": fixed_number(ratio(revenue, spend), 2),
            "roi": ratio(revenue - spend, spend),
        }
    )


CLIENT_COLUMNS = [
    "monthly_revenue",
    "annual_revenue",
    "ebitda_contribution",
    "gross_margin",
    "client_ltv",
    "client_cac",
    "payback_months",
    "enterprise_value",
]


def enrich_clients(
    df: DataFrame,
    acquisition_cost: float = 15000.0,
    no_churn_life_years: float = 5.0,
    revenue_multiple: float = 2.5,
    ebitda_multiple: float = 8.0,
    never_pays_back: float = 999.0,
) -> DataFrame:
    """Revenue, contribution, lifetime value, acquisition cost, payback and enterprise
    value of every MSO contract.

    Collections are annual, cost to serve is monthly and the term is in months. The
    setup fee counts both as revenue (spread over the term) and as acquisition cost.
    Payback of 999 months means the contract never pays back.
    """
    monthly = (
        num("gross_collections") * num("mso_fee_pct") / F.lit(12.0)
        + num("fixed_monthly_fee")
        + num("setup_fee") / F.greatest(F.lit(1.0), num("contract_term"))
    )
    staged = df.withColumn("_monthly", monthly)
    staged = staged.withColumn("_annual", col("_monthly") * F.lit(12.0))
    staged = staged.withColumn("_contrib", col("_annual") - num("cost_to_serve") * F.lit(12.0))
    staged = staged.withColumn("_cac", num("setup_fee") + F.lit(acquisition_cost))
    churn = num("churn_probability")
    payback = F.when(
        col("_contrib") > 0, fixed_number(col("_cac") / (col("_contrib") / F.lit(12.0)), 1)
    ).otherwise(F.lit(never_pays_back))
    out = staged.withColumns(
        {
            "monthly_revenue": col("_monthly"),
            "annual_revenue": col("_annual"),
            "ebitda_contribution": col("_contrib"),
            "gross_margin": ratio(col("_contrib"), col("_annual")),
            "client_ltv": F.when(churn == 0, col("_contrib") * F.lit(no_churn_life_years)).otherwise(
                col("_contrib") / churn
            ),
            "client_cac": col("_cac"),
            "payback_months": payback,
            "enterprise_value": F.greatest(
                col("_annual") * F.lit(revenue_multiple), col("_contrib") * F.lit(ebitda_multiple)
            ),
        }
    )
    return out.drop("_monthly", "_annual", "_contrib", "_cac")
