"""Column-expression rules shared by every job."""

from carepulse.functions.dates import (
    days_overdue,
    is_open,
    resolve_as_of,
    resolve_cutoff,
    utc_day,
)
from carepulse.functions.numeric import (
    clamp,
    fixed_number,
    fixed_text,
    norm,
    num,
    orelse,
    pmt,
    ratio,
    score,
)
from carepulse.functions.text import (
    TONE_RULES,
    UNKNOWN,
    channel_name,
    group_key,
    has_any,
    kpi_display,
    state_code,
    state_group,
    tone,
)

__all__ = [
    "TONE_RULES",
    "UNKNOWN",
    "channel_name",
    "clamp",
    "days_overdue",
    "fixed_number",
    "fixed_text",
    "group_key",
    "has_any",
    "is_open",
    "kpi_display",
    "norm",
    "num",
    "orelse",
    "pmt",
    "ratio",
    "resolve_as_of",
    "resolve_cutoff",
    "score",
    "state_code",
    "state_group",
    "tone",
    "utc_day",
]
