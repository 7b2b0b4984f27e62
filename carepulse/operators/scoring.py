"""Scoring models: each appends one 0-100 integer column in a single projection.

No operator here shuffles; a score is a pure function of its row. Terms are added
left to right exactly as listed, because reordering floating-point sums can move
a score across a .5 boundary.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.dates import date_lit, days_overdue
from carepulse.functions.numeric import ColumnOrName, col, norm, num, orelse, ratio, score
from carepulse.functions.text import has_any


@dataclass(frozen=True)
class Factor:
    """One weighted factor: a value scaled between fixed bounds, optionally inverted
    (so a low value earns the points)."""

    value: ColumnOrName
    lo: float
    hi: float
    weight: float
    inverted: bool = False

    def points(self) -> Column:
        v = num(self.value) if isinstance(self.value, str) else self.value
        n = norm(v, self.lo, self.hi)
        if self.inverted:
            n = F.lit(1.0) - n
        return n * F.lit(float(self.weight))


Term = Factor | Column


def validate_terms(terms: list[Term]) -> None:
    """Reject degenerate bounds before any job runs."""
    if not terms:
        raise ValueError("a scorecard needs at least one term")
    for t in terms:
        if isinstance(t, Factor) and t.lo == t.hi:
            raise ValueError(f"factor {t.value!r} has equal bounds lo = hi = {t.lo}")


def points_sum(terms: list[Term]) -> Column:
    """Sum of term points, added from left to right."""
    validate_terms(terms)
    total = None
    for t in terms:
        p = t.points() if isinstance(t, Factor) else t
        total = p if total is None else total + p
    return total


def scorecard(df: DataFrame, terms: list[Term], name: str = "score") -> DataFrame:
    """Append SCORE(sum of terms): each term is a Factor or a Column of raw points.

    Bounds are constants, not fitted to the data, so the same row always earns the
    same score whatever else is in the table.
    """
    return df.withColumn(name, score(points_sum(terms)))


# Base urgency points by exact priority label; any other label earns 10.
PRIORITY_POINTS = {"Critical": 38, "High": 28, "Medium": 18, "Low": 8}
OTHER_PRIORITY_POINTS = 10


def priority_points(priority: ColumnOrName) -> Column:
    p = col(priority)
    expr = None
    for label, pts in PRIORITY_POINTS.items():
        expr = F.when(p == label, F.lit(float(pts))) if expr is None else expr.when(p == label, F.lit(float(pts)))
    return expr.otherwise(F.lit(float(OTHER_PRIORITY_POINTS)))


def task_priority_score(as_of: dt.date | Column) -> Column:
    """Urgency of a task on the report date, from priority, lateness, money at stake,
    dependency importance and blockage."""
    day = as_of if isinstance(as_of, Column) else date_lit(as_of)
    late = days_overdue("due_date", "status", day).cast("double")
    risk = (
        F.when(has_any("status", "blocked"), F.lit(12.0))
        .when(has_any("status", "waiting"), F.lit(6.0))
        .otherwise(F.lit(0.0))
    )
    raw = (
        priority_points("priority")
        + late * F.lit(3.0)
        + F.least(F.lit(28.0), num("financial_impact") / F.lit(35000.0))
        + num("dependency_importance")
        + risk
    )
    return score(raw)


def score_tasks(df: DataFrame, as_of: dt.date | Column, name: str = "priority_score") -> DataFrame:
    """Append the task urgency score as of a date."""
    return df.withColumn(name, task_priority_score(as_of))


def acquisition_score(margin: Column | None = None) -> Column:
    """Ten-factor score of a practice as an acquisition target.

    `margin` defaults to the row's ebitda_margin; the lead book passes the margin it
    derives from EBITDA and revenue. With no stated multiple the valuation factor uses
    asking price over EBITDA, so a lead without price or positive EBITDA earns all ten
    valuation points.
    """
    m = num("ebitda_margin") if margin is None else margin
    multiple = orelse(num("valuation_multiple"), ratio(num("asking_price"), num("estimated_ebitda")))
    return score(
        points_sum(
            [
                Factor(m, 0.05, 0.25, 18),
                Factor("estimated_revenue", 1_000_000, 7_000_000, 10),
                Factor("medicare_pct", 0.25, 0.65, 12),
                Factor("owner_motivation", 1, 10, 9),
                Factor("succession_issue", 1, 10, 9),
                Factor(multiple, 3, 7, 10, inverted=True),
                Factor("strategic_fit", 40, 100, 12),
                Factor("financial_fit", 30, 100, 10),
                Factor("clinical_fit", 40, 100, 6),
                Factor("data_quality", 20, 100, 4),
            ]
        )
    )


def score_leads(df: DataFrame, name: str = "acquisition_score") -> DataFrame:
    """Append the acquisition score from the row's own ebitda_margin."""
    return df.withColumn(name, acquisition_score())


def startup_score() -> Column:
    """Eight-factor score of a market for opening a new primary-care practice.

    Rent, competition and credentialing time are inverted: a low value earns the
    points, so a missing one earns the full weight.
    """
    pcps = num("competing_pcps")
    return score(
        points_sum(
            [
                Factor(ratio(num("medicare_lives"), num("population")), 0.12, 0.28, 20),
                Factor(num("population") / F.greatest(F.lit(1.0), pcps), 2200, 6500, 18),
                Factor("rent", 7000, 22000, 14, inverted=True),
                Factor(pcps + num("urgent_cares") * F.lit(2.0), 20, 160, 14, inverted=True),
                Factor("ancillary_adoption", 0.12, 0.45, 12),
                Factor("credentialing_months", 4, 8, 8, inverted=True),
                Factor("hospitals", 1, 6, 6),
                Factor("new_patients_per_month", 50, 150, 8),
            ]
        )
    )


def score_markets(df: DataFrame, name: str = "startup_score") -> DataFrame:
    return df.withColumn(name, startup_score())


def stage_points(stage: ColumnOrName) -> Column:
    """15 for a running study, 5 for an early lead, 10 otherwise (substring, case ignored)."""
    return (
        F.when(has_any(stage, "active", "enrolling", "recruiting", "selected"), F.lit(15.0))
        .when(has_any(stage, "lead", "sent"), F.lit(5.0))
        .otherwise(F.lit(10.0))
    )


def trial_score() -> Column:
    """Score of a clinical trial: revenue, margin, progress, stage and size, less a
    screen-failure penalty. Progress is not capped, so over-enrolment earns more."""
    enrolled, target, failures = num("enrolled"), num("enrollment_target"), num("screen_failures")
    return score(
        points_sum(
            [
                Factor("net_projected_revenue", 150000, 550000, 24),
                Factor("projected_margin", 0.15, 0.4, 26),
                ratio(enrolled, target) * F.lit(22.0),
                stage_points("stage"),
                -(failures / F.greatest(F.lit(1.0), failures + enrolled) * F.lit(12.0)),
                Factor(target, 20, 120, 13),
            ]
        )
    )


def score_trials(df: DataFrame, name: str = "trial_score") -> DataFrame:
    return df.withColumn(name, trial_score())


def site_score() -> Column:
    """Seven-factor score of a research site. The margin divides by revenue floored at
    1, so with zero revenue EBITDA itself is the margin."""
    return score(
        points_sum(
            [
                Factor("patient_database", 7000, 60000, 20),
                Factor("pi_count", 1, 8, 15),
                Factor("coordinator_count", 1, 12, 12),
                Factor("active_studies", 1, 14, 16),
                Factor(num("ebitda") / F.greatest(F.lit(1.0), num("annual_revenue")), 0.05, 0.35, 17),
                Factor("quality_score", 50, 95, 10),
                Factor("cro_relationships", 40, 95, 10),
            ]
        )
    )


def score_sites(df: DataFrame, name: str = "site_score") -> DataFrame:
    return df.withColumn(name, site_score())


# Regulatory penalty points by exact risk label.
CPOM_PENALTY = {"High": 12, "Medium": 5}
LICENSING_PENALTY_HIGH, LICENSING_PENALTY_OTHER = 8, 3


def state_score() -> Column:
    """Mean of five opportunity ratings less regulatory penalties (at least 3)."""
    ratings = (
        num("pcp_opportunity_score")
        + num("trials_opportunity_score")
        + num("medicare_opportunity")
        + num("rural_opportunity")
        + num("trial_recruitment_potential")
    ) / F.lit(5.0)
    cpom = (
        F.when(col("cpom_risk") == "High", F.lit(float(CPOM_PENALTY["High"])))
        .when(col("cpom_risk") == "Medium", F.lit(float(CPOM_PENALTY["Medium"])))
        .otherwise(F.lit(0.0))
    )
    licensing = F.when(col("licensing_complexity") == "High", F.lit(float(LICENSING_PENALTY_HIGH))).otherwise(
        F.lit(float(LICENSING_PENALTY_OTHER))
    )
    return score(ratings - (cpom + licensing))


def score_states(df: DataFrame, name: str = "state_score") -> DataFrame:
    return df.withColumn(name, state_score())
