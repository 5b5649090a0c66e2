"""Column expressions used by every job. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from triageflow.functions.text import (
    blank_to_null,
    fill_default,
    normalize_code,
    pad_zip,
    trim_spaces,
)
from triageflow.functions.values import (
    MINUTE_MEASURES,
    MISSING_SCORE_TOKENS,
    is_available,
    is_plain_decimal,
    minutes_parse_error,
    parse_iso_date,
    parse_mdy_date,
    plain_decimal,
    score_minutes,
)

__all__ = [
    "blank_to_null",
    "fill_default",
    "normalize_code",
    "pad_zip",
    "trim_spaces",
    "MINUTE_MEASURES",
    "MISSING_SCORE_TOKENS",
    "is_available",
    "is_plain_decimal",
    "minutes_parse_error",
    "parse_iso_date",
    "parse_mdy_date",
    "plain_decimal",
    "score_minutes",
]
