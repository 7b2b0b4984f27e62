"""SQL fragments used to write the reference SQL of the jobs (DuckDB dialect).

The reference SQL restates what each job returns, straight from the business
rules, so tests can compare the Spark plan with an independent engine. Float
literals are written as doubles (``0.22e0``) because plain decimals are DECIMAL
in SQL.
"""

from __future__ import annotations


def unknown(x: str) -> str:
    """Group key: null or empty text becomes 'Unknown'."""
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN 'Unknown' ELSE {x} END)"


def n(x: str) -> str:
    """A number with null (and NaN) read as 0."""
    return f"coalesce(CASE WHEN isnan({x}::DOUBLE) THEN 0e0 ELSE {x}::DOUBLE END, 0e0)"


def r(a: str, b: str) -> str:
    """Zero-safe ratio."""
    return f"(CASE WHEN ({b}) = 0 THEN 0e0 ELSE ({a}) / ({b}) END)"


def norm(x: str, lo: float, hi: float) -> str:
    lo, span = float(lo), float(hi) - float(lo)
    return f"least(1e0, greatest(0e0, (({x}) - CAST({lo!r} AS DOUBLE)) / CAST({span!r} AS DOUBLE)))"


def score(x: str) -> str:
    return f"CAST(round(least(100e0, greatest(0e0, {x}))) AS INTEGER)"


def has(x: str, *words: str) -> str:
    return f"coalesce(regexp_matches({x}, '{'|'.join(words)}', 'i'), false)"


TONES = (
    ("green", ("complete", "closed", "approved", "scale", "strong buy", "buy", "operating", "hot")),
    ("blue", ("progress", "active", "selected", "recruiting", "screening", "warm", "watch", "planning")),
    ("amber", ("waiting", "medium", "draft", "research", "planned", "loi", "budget", "negotiation")),
    ("red", ("blocked", "critical", "overdue", "high", "urgent", "kill", "pass", "dead", "stop", "failed")),
    ("purple", ("trial", "clinical", "cda", "irb", "enrolling", "startup")),
    ("gray", ("low", "not started", "cold", "paused")),
    ("cyan", ("mso", "rcm", "finance")),
)


def tone(x: str) -> str:
    label = unknown(x)
    whens = " ".join(
        f"WHEN regexp_matches({label}, '{'|'.join(words)}', 'i') THEN '{name}'" for name, words in reversed(TONES)
    )
    return f"(CASE {whens} ELSE 'gray' END)"


def pmt(p: str, rate: str, months: str) -> str:
    return (
        f"(CASE WHEN ({p}) = 0 OR ({months}) = 0 THEN 0e0 "
        f"WHEN ({rate}) = 0 OR 1e0 + ({rate}) = 1e0 THEN ({p}) / ({months}) "
        f"ELSE ({p}) * ({rate}) / (1e0 - pow(1e0 + ({rate}), -({months}))) END)"
    )


def fixed(x: str, d: int) -> str:
    """Text of x at d decimals, exact binary value, ties away from zero."""
    tie = f"(abs({x}) * {float(2 ** (d + 1))!r}) % 2e0 = 1e0"
    return f"(CASE WHEN {tie} THEN printf('%.{d}f', round({x}, {d})) ELSE printf('%.{d}f', {x}) END)"


def days_overdue(due: str, status: str, as_of: str) -> str:
    return (
        f"(CASE WHEN {due} IS NULL OR {has(status, 'complete', 'cancelled')} THEN 0 "
        f"ELSE greatest(0, date_diff('day', {due}, {as_of})) END)"
    )


def open_status(status: str) -> str:
    return f"(NOT {has(status, 'complete', 'closed', 'cancelled')})"


def trim(x: str) -> str:
    """Text without leading and trailing Unicode whitespace."""
    return f"regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def state(x: str) -> str:
    return f"upper({trim(x)})"


def state_unknown(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR {trim(x)} = '' THEN 'Unknown' ELSE upper({trim(x)}) END)"


CLEAN_CAMPAIGN_DAYS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY loaded_at DESC) AS rn
  FROM campaign_results) WHERE rn = 1
"""
