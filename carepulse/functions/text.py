"""Text rules: group keys, keyword tests, display tones and KPI display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.functions.numeric import ColumnOrName, col, fixed_text

UNKNOWN = "Unknown"


def group_key(c: ColumnOrName) -> Column:
    """Grouping key of free text: null or empty becomes 'Unknown', merging with a
    real 'Unknown'; any other text is kept exactly (case and spaces matter)."""
    v = col(c).cast("string")
    return F.when(v.isNull() | (v == ""), F.lit(UNKNOWN)).otherwise(v)


def trim_text(c: ColumnOrName) -> Column:
    """Text without leading and trailing whitespace, Unicode spaces included (a
    no-break space typed after a word is trimmed like an ordinary space)."""
    return F.regexp_replace(col(c), "(?U)^\\s+|\\s+$", "")


def state_code(c: ColumnOrName) -> Column:
    """A postal state code as typed, trimmed and upper-cased (null stays null)."""
    return F.upper(trim_text(c))


def state_group(c: ColumnOrName) -> Column:
    """A cleaned state code for grouping: null or empty becomes 'Unknown'."""
    s = state_code(c)
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN)).otherwise(s)


def channel_name(c: ColumnOrName) -> Column:
    """A marketing channel trimmed and lower-cased, so spellings merge."""
    return F.lower(trim_text(c))


def _pattern(words: tuple[str, ...]) -> str:
    return "(?i)(" + "|".join(words) + ")"


def has_any(c: ColumnOrName, *words: str) -> Column:
    """True when the text contains any of the words, ignoring case; false for null."""
    return F.coalesce(col(c).rlike(_pattern(words)), F.lit(False))


# Display tones of free-text statuses. Each rule lists the words that put a status in
# that tone; rules are applied in this order and the LAST matching rule wins, so a
# status matching nothing is gray.
TONE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("green", ("complete", "closed", "approved", "scale", "strong buy", "buy", "operating", "hot")),
    ("blue", ("progress", "active", "selected", "recruiting", "screening", "warm", "watch", "planning")),
    ("amber", ("waiting", "medium", "draft", "research", "planned", "loi", "budget", "negotiation")),
    ("red", ("blocked", "critical", "overdue", "high", "urgent", "kill", "pass", "dead", "stop", "failed")),
    ("purple", ("trial", "clinical", "cda", "irb", "enrolling", "startup")),
    ("gray", ("low", "not started", "cold", "paused")),
    ("cyan", ("mso", "rcm", "finance")),
)


def status_label(c: ColumnOrName) -> Column:
    """A status as displayed: the raw text, or 'Unknown' when null or empty."""
    return group_key(c)


def tone(c: ColumnOrName) -> Column:
    """Display tone of a free-text status (the last matching rule wins)."""
    label = status_label(c)
    expr = None
    for name, words in reversed(TONE_RULES):
        cond = label.rlike(_pattern(words))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("gray"))


def money_display(v: Column) -> Column:
    """Short money text: $2.5B, $5.4M, $2K or whole dollars with commas.

    The unit is chosen on the unrounded value, so 999,999 shows as $1000K.
    """
    a = F.abs(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1e9, F.concat(fixed_text(a / F.lit(1e9), 1), F.lit("B")))
        .when(a >= 1e6, F.concat(fixed_text(a / F.lit(1e6), 1), F.lit("M")))
        .when(a >= 1e3, F.concat(fixed_text(a / F.lit(1e3), 0), F.lit("K")))
        .otherwise(fixed_text(a, 0, grouping=True))
    )
    return F.concat(sign, F.lit("$"), body)


def _unsigned_zero(text: Column) -> Column:
    return F.when(text.rlike("^-0(\\.0+)?$"), F.regexp_replace(text, "^-", "")).otherwise(text)


def pct_display(v: Column) -> Column:
    """Percent text: a value above 1 in magnitude is already a percent, anything else
    is a fraction; one decimal with commas and a % sign."""
    # Halves are rounded away from zero in decimal, before scaling can blur them.
    p = F.when(F.abs(v) > 1, F.round(v, 1)).otherwise(F.round(v, 3) * F.lit(100.0))
    return F.concat(_unsigned_zero(fixed_text(p, 1, grouping=True)), F.lit("%"))


def num_display(v: Column) -> Column:
    """Plain number text with commas and up to three decimals, halves away from zero."""
    rounded = F.round(v, 3)
    return _unsigned_zero(F.call_function("format_number", rounded, F.lit("#,##0.###")))


# Label words that make an 'auto' KPI money (when at least 1000) or a percent.
MONEY_LABEL_WORDS = ("revenue", "spend", "staffing", "rent", "cost", "collection", "marketing", "fee", "patient")
PERCENT_LABEL_WORDS = ("%", "margin", "rate", "adoption", "close")


def plain_number_text(v: Column) -> Column:
    """A number as plain text: whole numbers without a decimal point."""
    whole = (v == F.floor(v)) & (F.abs(v) < F.lit(1e15))
    return F.when(whole, v.cast("long").cast("string")).otherwise(v.cast("string"))


def auto_display(v: Column, label: str) -> Column:
    """Display chosen from the metric's label: money for money-like labels at 1000 or
    more, the raw value with a % sign for rate-like labels, else a plain number."""
    low = label.lower()
    money_label = any(w in low for w in MONEY_LABEL_WORDS)
    pct_label = any(w in low for w in PERCENT_LABEL_WORDS)
    plain = F.concat(plain_number_text(v), F.lit("%")) if pct_label else num_display(v)
    if money_label:
        return F.when(v >= 1000, money_display(v)).otherwise(plain)
    return plain


def kpi_display(v: Column, kind: str, label: str = "") -> Column:
    """Display text of a KPI value of kind 'money', 'pct', 'num' or 'auto' (chosen
    from the label)."""
    if kind == "money":
        return money_display(v)
    if kind == "pct":
        return pct_display(v)
    if kind == "num":
        return num_display(v)
    if kind == "auto":
        return auto_display(v, label)
    raise ValueError(f"unknown KPI kind {kind!r}; expected money, pct, num or auto")
