"""Column expressions shared by the operators."""

from tillroll.functions.lineage import (
    LINEAGE,
    dedup_by_key,
    first_per_key,
    latest_per_key,
    require_not_null,
)
from tillroll.functions.money import MONEY, is_money, is_valid_money, parse_money
from tillroll.functions.numbers import (
    cents,
    money_over_count,
    percent_of_counts,
    percent_of_money,
    round_ratio,
)
from tillroll.functions.times import (
    ISO_DATETIME,
    is_iso_datetime,
    parse_iso_datetime,
    utc_date,
    utc_month,
    utc_month_index,
)

__all__ = [
    "LINEAGE", "MONEY", "ISO_DATETIME",
    "cents", "dedup_by_key", "first_per_key", "is_iso_datetime", "is_money",
    "is_valid_money", "latest_per_key", "money_over_count", "parse_iso_datetime",
    "parse_money", "percent_of_counts", "percent_of_money", "require_not_null",
    "round_ratio", "utc_date", "utc_month", "utc_month_index",
]
