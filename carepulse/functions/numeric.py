"""Numeric column rules shared by every score, enrichment and report.

All helpers take and return ``Column`` objects, so they stay inside whole-stage
codegen. Inputs pass through :func:`num` first: a missing, unparsable or NaN
number reads as 0, which is the policy of the business rules (a blank field is
worth nothing, not "unknown").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """A column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def lit(x) -> Column:
    """A literal, leaving Columns untouched; floats become double literals."""
    if isinstance(x, Column):
        return x
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return F.lit(float(x))
    return F.lit(x)


def num(c: ColumnOrName) -> Column:
    """The value as a double, with null, unparsable text and NaN read as 0."""
    d = col(c).try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Zero-safe division: a / b, or 0 when b is 0 (a and b already numeric)."""
    a, b = lit(a) if not isinstance(a, str) else col(a), lit(b) if not isinstance(b, str) else col(b)
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def orelse(a: Column, b: ColumnOrName) -> Column:
    """a unless it is 0, then b (a numeric value used as a fallback test)."""
    return F.when(a == 0, lit(b)).otherwise(a)


def clamp(x: Column, lo: float, hi: float) -> Column:
    """x limited to [lo, hi]."""
    return F.least(F.lit(float(hi)), F.greatest(F.lit(float(lo)), x))


def norm(x: Column, lo: float, hi: float) -> Column:
    """Position of x between fixed bounds, clamped to [0, 1]."""
    if hi == lo:
        raise ValueError(f"normalisation bounds must differ, got lo = hi = {lo}")
    return clamp((x - F.lit(float(lo))) / F.lit(float(hi) - float(lo)), 0.0, 1.0)


def score(x: Column) -> Column:
    """A 0-100 integer score: clamp, then round halves up."""
    return F.round(clamp(x, 0.0, 100.0), 0).cast("int")


def pmt(principal: Column, monthly_rate: Column, months: Column) -> Column:
    """Level monthly payment of a loan.

    0 for no principal or no term; principal / months at a zero rate, where a rate
    too small to change 1 + r also counts as zero; else the annuity formula.
    """
    one_plus = F.lit(1.0) + monthly_rate
    return (
        F.when((principal == 0) | (months == 0), F.lit(0.0))
        .when((monthly_rate == 0) | (one_plus == F.lit(1.0)), principal / months)
        .otherwise(principal * monthly_rate / (F.lit(1.0) - F.pow(one_plus, -months)))
    )


def is_exact_tie(x: Column, digits: int) -> Column:
    """True when x lies exactly halfway between two numbers of `digits` decimals.

    Such an x is a dyadic rational m / 2^(digits+1) with m odd, which can be tested
    exactly because scaling by a power of two is exact in binary floating point.
    """
    return F.pmod(F.abs(x) * F.lit(float(2 ** (digits + 1))), F.lit(2.0)) == F.lit(1.0)


def fixed_text(x: Column, digits: int, grouping: bool = False) -> Column:
    """Decimal text of x at `digits` places, rounding its exact binary value with
    ties away from zero (the behaviour of a spreadsheet's fixed-point format).

    ``format_number`` already rounds the exact binary value but sends exact ties to
    even; exact ties are therefore rounded away from zero first.
    """
    adjusted = F.when(is_exact_tie(x, digits), F.round(x, digits)).otherwise(x)
    text = F.format_number(adjusted, digits)
    return text if grouping else F.regexp_replace(text, ",", "")


def fixed_number(x: Column, digits: int) -> Column:
    """:func:`fixed_text` read back as a double."""
    return fixed_text(x, digits).cast("double")
