"""Column-level functions: text normalisation, date parsing, feature formulas and keyed draws."""

from propensity.functions.columns import (
    age_bucket,
    channel_code,
    decision_flag,
    floored_ratio,
    high_value,
    is_missing,
    nan_to_null,
    normalize_text,
    parse_iso_date,
    strip_text,
    years_since,
)

__all__ = [
    "age_bucket",
    "channel_code",
    "decision_flag",
    "floored_ratio",
    "high_value",
    "is_missing",
    "nan_to_null",
    "normalize_text",
    "parse_iso_date",
    "strip_text",
    "years_since",
]
