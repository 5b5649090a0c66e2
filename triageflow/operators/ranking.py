"""Competition ranking ("1 + number of strictly larger values") without a
global sort.

``F.rank().over(Window.orderBy(...))`` with no partition runs in a single
task. Here the rank is computed from a histogram of distinct values instead:

1. ``groupBy(partition, value).count()`` - partial aggregation, so a value
   shared by a third of all rows costs one row per map task.
2. Each distinct value gets an order-preserving bucket (exponent and the top
   mantissa bits of the double). The bucket count is bounded by a constant
   whatever the data size, so the per-bucket totals are small.
3. The rank of a value is 1 + the total count of all higher buckets (a window
   over the small bucket-total table) + the count of larger values inside its
   own bucket (a window partitioned by bucket, spread over many tasks).
4. The rank table (one row per distinct value) joins back on the value;
   adaptive execution broadcasts it when its measured size is small and
   splits skewed join partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TOP = 1_000_000_000
_EXP_OFFSET = 1100


def order_bucket(value: Column, sub_buckets: int = 64) -> Column:
    """A long that never decreases as ``value`` increases, over all doubles.

    Positive values map to ``exponent * sub_buckets + mantissa slice``; zero
    to 0; negatives mirror the positives below zero. The range is bounded by
    about ``2 * 2200 * sub_buckets`` buckets.
    """
    v = value.cast("double")
    a = F.abs(v)
    e0 = F.floor(F.log2(a))
    # Correct a possible off-by-one of the floating-point logarithm.
    e = F.when(F.pow(F.lit(2.0), e0) > a, e0 - 1).when(F.pow(F.lit(2.0), e0 + 1) <= a, e0 + 1).otherwise(e0)
    frac = a / F.pow(F.lit(2.0), e) - F.lit(1.0)
    slot = F.least(F.greatest(F.floor(frac * sub_buckets), F.lit(0)), F.lit(sub_buckets - 1))
    mag = (e + _EXP_OFFSET) * sub_buckets + slot + 1
    return (
        F.when(F.isnan(v), F.lit(_TOP))
        .when(v == float("inf"), F.lit(_TOP - 1))
        .when(v == float("-inf"), F.lit(-(_TOP - 1)))
        .when(v > 0, mag)
        .when(v < 0, -mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


def value_positions(
    df: DataFrame, value: str, partition: Sequence[str] = (), sub_buckets: int = 64, weight: str | None = None
) -> DataFrame:
    """One row per distinct (partition, value): ``n`` rows with it, ``above`` rows with a larger one, ``total`` rows.

    ``weight`` names a column of row counts when ``df`` is already a
    histogram; otherwise each row counts once.
    """
    keys = list(partition)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(n.alias("_n"))
        .withColumn("_b", order_bucket(F.col(value), sub_buckets))
    )
    above_all = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        hist.groupBy(*keys, "_b")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn("_above_b", F.coalesce(F.sum("_bn").over(above_all), F.lit(0)))
        .withColumn("_total", F.sum("_bn").over(Window.partitionBy(*keys)))
        .drop("_bn")
    )
    above_in = (
        Window.partitionBy(*keys, "_b").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    inner = hist.withColumn("_above_v", F.coalesce(F.sum("_n").over(above_in), F.lit(0)))
    cond = [inner[k].eqNullSafe(totals[k]) for k in keys] + [inner["_b"] == totals["_b"]]
    return inner.join(totals, cond, "inner").select(
        *[inner[k] for k in keys],
        inner[value],
        inner["_n"].alias("n"),
        (totals["_above_b"] + inner["_above_v"]).cast("long").alias("above"),
        totals["_total"].alias("total"),
    )


def value_ranks(
    df: DataFrame,
    value: str,
    partition: Sequence[str] = (),
    out: str = "rank",
    sub_buckets: int = 64,
    weight: str | None = None,
) -> DataFrame:
    """One row per distinct (partition, value) with its descending rank; see :func:`value_positions`."""
    found = value_positions(df, value, partition, sub_buckets, weight)
    return found.select(*partition, value, (F.col("above") + 1).alias(out))


def grouped_medians(
    df: DataFrame, value: str, partition: Sequence[str] = (), out: str = "median", sub_buckets: int = 64, weight: str | None = None
) -> DataFrame:
    """The exact median of each group: the middle value, or the mean of the two middle ones.

    The middle is found by its position in the histogram of distinct values, so no task
    ever holds a whole group, however large it is. NULL values don't count, and a
    group without any other has no row.
    """
    at = value_positions(df, value, partition, sub_buckets, weight)
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = at.where((F.col("above") < high) & (F.col("above") + F.col("n") >= low))
    return middle.groupBy(*partition).agg(((F.min(value) + F.max(value)) / 2).cast("double").alias(out))


def rank_desc(
    df: DataFrame,
    value: str,
    partition: Sequence[str] = (),
    out: str = "rank",
    sub_buckets: int = 64,
) -> DataFrame:
    """Add ``out``: 1 + rows of the same partition with a strictly larger value.

    Ties share a rank and leave gaps; NULL values get a NULL rank; NULL
    partition keys form one group.
    """
    keys = list(partition)
    ranks = value_ranks(df, value, keys, out, sub_buckets)
    r = ranks.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], F.col(value).alias("_rk_value"), F.col(out))
    cond = [df[k].eqNullSafe(r[f"_rk_{k}"]) for k in keys] + [df[value] == r["_rk_value"]]
    joined = df.join(r, cond, "left")
    return joined.select(*[df[c] for c in df.columns], r[out])


def value_counts(df: DataFrame, value: str, group: str) -> DataFrame:
    """The histogram that ranks come from: ``group, value, n`` for every value that is not NULL."""
    return df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))


def changed_counts(counts: DataFrame, gone: DataFrame, come: DataFrame, value: str, group: str) -> DataFrame:
    """The histogram after some rows have gone and others have come, without a look at the rest."""
    less = value_counts(gone, value, group).withColumn("n", -F.col("n"))
    every = counts.unionByName(less).unionByName(value_counts(come, value, group))
    return every.groupBy(group, value).agg(F.sum("n").alias("n")).where("n > 0")


def rank_overall_and_within(
    df: DataFrame,
    value: str,
    group: str,
    overall_out: str,
    within_out: str,
    sub_buckets: int = 64,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add an overall rank and a rank within ``group`` in one pass.

    Both come from one ``(group, value)`` histogram of ``df``, and a single
    join brings them back, instead of two histograms and two joins. ``counts``
    gives the histogram if it is known already.
    """
    hist = value_counts(df, value, group) if counts is None else counts
    within = value_ranks(hist, value, [group], within_out, sub_buckets, weight="n")
    overall = value_ranks(hist, value, [], overall_out, sub_buckets, weight="n")
    both = within.join(overall, value).select(
        F.col(group).alias("_rk_group"), F.col(value).alias("_rk_value"), overall_out, within_out
    )
    cond = [df[group].eqNullSafe(both["_rk_group"]), df[value] == both["_rk_value"]]
    joined = df.join(both, cond, "left")
    return joined.select(*[df[c] for c in df.columns], both[overall_out], both[within_out])
