"""Deterministic deduplication.

``dropDuplicates`` keeps an arbitrary row per key, so its output depends on
partitioning and task order. ``keep_smallest`` instead keeps, per key, the
row that is smallest by a fixed list of columns (code-point order, NULL after
any value), so every run and every partitioning yields the same row.

It is a grouped ``min`` over a struct, which Spark aggregates partially on the
map side: a key that holds a third of all rows is reduced to one row per map
task before the shuffle, so hot keys do not land whole on one reducer.

That partial step sorts all rows of an input task, and files of repetitive text unpack
to many times their size. For keys that no large share of the rows has in common,
``spread=True`` sends rows to the tasks of their keys first and sorts them only there,
in tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order values ascending with NULL after any value."""
    fields: list[Column] = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def keep_smallest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """One row per ``keys`` value: the row smallest by ``order``.

    NULL keys form one group each, as in ``GROUP BY``. ``carry`` lists further
    columns returned from the chosen row (ties on ``order`` are broken by
    them, in the order given). The result keeps the input's column order.
    """
    keys = list(keys)
    order = list(order)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys and c not in order]
    ranked = order + carry
    best = F.min(F.struct(*nulls_last_key(ranked))).alias("_best")
    picked = (df.repartition(*keys) if spread else df).groupBy(*keys).agg(best)
    out = {k: F.col(k) for k in keys}
    for i, c in enumerate(ranked):
        out[c] = F.col(f"_best._v{i}").alias(c)
    wanted = [c for c in df.columns if c in out]
    return picked.select(*[out[c].alias(c) for c in wanted])


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_desc: Sequence[str],
    carry: Sequence[str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """One row per ``keys`` value: the row greatest by ``order_desc``.

    Used for "latest period" and "latest release" picks. NULLs in the order
    columns sort before any value, so a dated row always beats an undated one.
    """
    keys = list(keys)
    order_desc = list(order_desc)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys and c not in order_desc]
    ranked = order_desc + carry
    best = F.max(F.struct(*[F.col(c).alias(f"_v{i}") for i, c in enumerate(ranked)])).alias("_best")
    picked = (df.repartition(*keys) if spread else df).groupBy(*keys).agg(best)
    out = {k: F.col(k) for k in keys}
    for i, c in enumerate(ranked):
        out[c] = F.col(f"_best._v{i}")
    wanted = [c for c in df.columns if c in out]
    return picked.select(*[out[c].alias(c) for c in wanted])
