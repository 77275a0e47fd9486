"""Column expressions used across operators."""

from claimlens.functions.dates import (
    calendar_date,
    month_text,
    utc_date,
    wall_clock_as_utc_instant,
    wall_clock_utc_micros,
)
from claimlens.functions.measures import (
    MONEY,
    approval_rate,
    claim_totals,
    count_equal,
    count_of,
    count_where,
    money_mean,
    money_sum,
    percent,
    premium_and_commission,
    rate,
)
from claimlens.functions.names import canonical_name, is_canonical_name

__all__ = [
    "MONEY",
    "approval_rate",
    "calendar_date",
    "canonical_name",
    "claim_totals",
    "count_equal",
    "count_of",
    "count_where",
    "is_canonical_name",
    "money_mean",
    "money_sum",
    "month_text",
    "percent",
    "premium_and_commission",
    "rate",
    "utc_date",
    "wall_clock_as_utc_instant",
    "wall_clock_utc_micros",
]
