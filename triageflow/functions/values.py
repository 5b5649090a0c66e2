"""Score and date expressions.

Strict-format checks are regular expressions on the text followed by
``try_to_date`` / ``try_cast``, so a bad value yields NULL plus a flag instead
of failing the whole job; a strict job then quarantines or rejects the flagged
rows itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measure ids whose score is a median time in minutes.
MINUTE_MEASURES = ("OP_18a", "OP_18b", "OP_18c", "OP_18d")

# Score texts that mean "not reported" (compared exactly, case-sensitive).
MISSING_SCORE_TOKENS = ("", "Not Available", "N/A")

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Period bounds as delivered: two-digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# Dates in the curated CSV layout.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_available(score: Column | str) -> Column:
    """False for NULL, empty, 'Not Available' and 'N/A'; true otherwise. Never NULL."""
    s = _col(score)
    return s.isNotNull() & ~s.isin(*MISSING_SCORE_TOKENS)


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number; NULL text gives false."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_decimal(c: Column | str) -> Column:
    """The text read as a double when it is a plain decimal number, else NULL."""
    x = _col(c)
    return F.when(is_plain_decimal(x), x.cast("double"))


def _is_minutes(measure_id: Column | str, score: Column | str) -> Column:
    return _col(measure_id).isin(*MINUTE_MEASURES) & is_available(score)


def score_minutes(measure_id: Column | str, score: Column | str) -> Column:
    """Minutes for the four ED time measures when the score is available and numeric."""
    return F.when(_is_minutes(measure_id, score), plain_decimal(score)).cast("double")


def minutes_parse_error(measure_id: Column | str, score: Column | str) -> Column:
    """True when a minutes score was required but is not a plain decimal number."""
    required = F.coalesce(_is_minutes(measure_id, score), F.lit(False))
    return required & ~is_plain_decimal(score)


def parse_mdy_date(c: Column | str) -> Column:
    """Parse exactly ``MM/dd/yyyy`` into a real calendar date, else NULL.

    The parts are put into ISO order and cast, which takes a fraction of the time of a
    formatted parse.
    """
    x = _col(c)
    iso = F.concat_ws("-", F.substring(x, 7, 4), F.substring(x, 1, 2), F.substring(x, 4, 2))
    return F.when(x.rlike(MDY_PATTERN), iso.try_cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd`` into a real calendar date, else NULL."""
    x = _col(c)
    return F.when(x.rlike(ISO_DATE_PATTERN), F.try_to_date(x, "yyyy-MM-dd"))
