"""Data-quality checks.

Every check returns a small report DataFrame (one row per extract, key column
or constraint) computed with one aggregation pass, and a separate gate raises
on it. Reports are bounded by the number of checks, never by the data, so the
gates may collect them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Raised by a gate; the message names the extract and the problem."""


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``duplicate_keys`` (key values seen more than once) and
    ``surplus_rows`` (rows beyond the first per key). NULLs compare equal."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def gate_report(df: DataFrame, name: str, keys: Sequence[str], check_unique: bool) -> DataFrame:
    """``extract_name, row_count, failure`` with the first failing check.

    Checks in order: empty; NULL in each key column in the given order; and,
    when ``check_unique``, a key combination occurring more than once.
    """
    counts = df.agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        *[F.count_if(F.col(k).isNull()).alias(f"_null{i}") for i, k in enumerate(keys)],
    )
    if check_unique:
        dup = duplicate_key_stats(df, keys).select("duplicate_keys")
        counts = counts.crossJoin(dup)
    else:
        counts = counts.withColumn("duplicate_keys", F.lit(0).cast("long"))
    failure = F.when(F.col("row_count") == 0, F.lit("empty"))
    for i, k in enumerate(keys):
        failure = failure.when(F.col(f"_null{i}") > 0, F.lit(f"null_key:{k}"))
    failure = failure.when(F.col("duplicate_keys") > 0, F.lit("duplicate_keys"))
    return counts.select(F.lit(name).alias("extract_name"), "row_count", failure.alias("failure"))


def enforce(report: DataFrame, name_col: str = "extract_name", failure_col: str = "failure") -> None:
    """Raise :class:`ValidationError` on the first report row with a failure.

    The report has one row per checked extract, so collecting it is bounded.
    """
    for row in report.collect():
        failure = row[failure_col]
        if failure is not None and failure is not False:
            raise ValidationError(f"validation failed for {row[name_col]!r}: {failure}")


@dataclass(frozen=True)
class ColumnRule:
    """A typed-load column constraint: maximum characters and NOT NULL."""

    column: str
    max_chars: int | None
    not_null: bool = False


def constraint_report(df: DataFrame, table_name: str, rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per rule: NULL and width violations, counted in one pass.

    Widths count characters, not bytes.
    """
    aggs = []
    for i, r in enumerate(rules):
        c = F.col(r.column)
        nulls = F.count_if(c.isNull()) if r.not_null else F.lit(0)
        width = F.count_if(F.char_length(c) > r.max_chars) if r.max_chars is not None else F.lit(0)
        aggs += [nulls.cast("long").alias(f"_n{i}"), width.cast("long").alias(f"_w{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            F.lit(r.max_chars).cast("long").alias("max_chars"),
            F.col(f"_n{i}").alias("null_violations"),
            F.col(f"_w{i}").alias("width_violations"),
        )
        for i, r in enumerate(rules)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
