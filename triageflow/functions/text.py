"""Text cleaning expressions.

Spark's ``trim`` removes only the ASCII space (U+0020) from both ends; tabs,
newlines and no-break spaces stay. That is exactly the cleaning the jobs
need, so every function here builds on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim ASCII spaces and turn the empty result into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def normalize_code(c: Column | str) -> Column:
    """Trim and upper-case a code such as a state abbreviation."""
    return F.upper(F.trim(_col(c)))


def pad_zip(c: Column | str, width: int = 5) -> Column:
    """Trim, then left-pad with zeros to ``width``; longer values are cut."""
    return F.lpad(F.trim(_col(c)), width, "0")


def fill_default(c: Column | str, default: str = "UNKNOWN") -> Column:
    """Replace NULL with ``default``; empty strings are kept."""
    return F.coalesce(_col(c), F.lit(default))
