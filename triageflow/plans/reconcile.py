"""What became of every input row of the measure loads.

Each row has one fate: ``filtered`` (its condition isn't kept), ``null_id``, ``duplicate``
(another row of its grain was chosen), ``unparseable`` or ``kept``. Rows are counted
where a load tells them apart, so the fates of a load add up to its input rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.functions import blank_to_null
from triageflow.operators.quality import union_all
from triageflow.plans.ingest import ED_CONDITION
from triageflow.plans.releases import type_releases
from triageflow.plans.standardize import dedup_grain, typed_measures
from triageflow.sources.tables import GRAIN, MEASURE_COLUMNS, RELEASE_FEED_COLUMNS, SOURCE_COLUMNS

FATES = ["filtered", "null_id", "duplicate", "unparseable", "kept"]


@dataclass(frozen=True)
class LoadFates:
    """``counts`` has one row with a column for each fate; ``quarantined`` the rows set aside, with their ``reason``."""

    counts: DataFrame
    quarantined: DataFrame


def _id_reason() -> Column:
    return F.when(F.col("facility_id").isNull(), F.lit("null_facility_id")).when(F.col("measure_id").isNull(), F.lit("null_measure_id"))


def _one_row(parts: list[DataFrame], **fates: Column) -> DataFrame:
    """Counts of several passes side by side (each has one row), arranged by fate."""
    both = reduce(lambda a, b: a.crossJoin(F.broadcast(b)), parts)
    return both.select(*[fates.get(f, F.lit(0)).cast("long").alias(f) for f in FATES])


def extract_fates(source: DataFrame, keep: Column, grain: list[str]) -> LoadFates:
    """A load of the extract: rows are filtered, deduplicated by text grain, then typed."""
    cleaned = source.select(keep.alias("_keep"), *[blank_to_null(c).alias(c) for c in SOURCE_COLUMNS])
    kept = F.coalesce(F.col("_keep"), F.lit(False))
    counts = cleaned.agg(
        F.count_if(~kept).alias("n_filtered"),
        F.count_if(kept & _id_reason().isNotNull()).alias("n_null"),
        F.count_if(kept & _id_reason().isNull()).alias("n_rows"),
    )
    rows = cleaned.where(kept).select(*MEASURE_COLUMNS)
    typed = typed_measures(dedup_grain(rows.where(_id_reason().isNull()), grain), extra_keys=["condition"])
    chosen = typed.agg(F.count_if(F.col("reason").isNull()).alias("n_kept"), F.count_if(F.col("reason").isNotNull()).alias("n_bad"))
    unkeyed = typed_measures(rows.where(_id_reason().isNotNull()), extra_keys=["condition"]).withColumn("reason", _id_reason())
    return LoadFates(
        _one_row(
            [counts, chosen], filtered=F.col("n_filtered"), null_id=F.col("n_null"), unparseable=F.col("n_bad"), kept=F.col("n_kept"),
            duplicate=F.col("n_rows") - F.col("n_kept") - F.col("n_bad"),
        ),
        typed.where(F.col("reason").isNotNull()).unionByName(unkeyed),
    )


def release_fates(releases: DataFrame) -> LoadFates:
    """The upsert of releases: rows sent again are duplicates, and typing comes before grains are compared."""
    sent = releases.agg(F.count(F.lit(1)).alias("n_sent"))
    once = releases.select(*RELEASE_FEED_COLUMNS, *SOURCE_COLUMNS).dropDuplicates(["change_seq"])
    ed = F.coalesce(F.col("condition") == F.lit(ED_CONDITION), F.lit(False))
    counts = once.agg(F.count(F.lit(1)).alias("n_once"), F.count_if(~ed).alias("n_filtered"))
    typed = type_releases(once)
    no_id = F.col("reason").isin("null_facility_id", "null_measure_id")
    bad = typed.quarantined.agg(F.count_if(no_id).alias("n_null"), F.count_if(~no_id).alias("n_bad"))
    kept = typed.valid.select(*GRAIN).distinct().agg(F.count(F.lit(1)).alias("n_kept"))
    others = F.col("n_filtered") + F.col("n_null") + F.col("n_bad") + F.col("n_kept")
    return LoadFates(
        _one_row(
            [sent, counts, bad, kept], filtered=F.col("n_filtered"), null_id=F.col("n_null"), unparseable=F.col("n_bad"),
            kept=F.col("n_kept"), duplicate=F.col("n_sent") - others,
        ),
        typed.quarantined,
    )


def file_fates(records: DataFrame) -> LoadFates:
    """The landing of source files: every record with both ids is kept as it is."""
    ed = F.coalesce(F.col("condition") == F.lit(ED_CONDITION), F.lit(False))
    cleaned = records.select("file_name", ed.alias("_keep"), *[blank_to_null(c).alias(c) for c in MEASURE_COLUMNS])
    counts = cleaned.agg(
        F.count_if(~F.col("_keep")).alias("n_filtered"),
        F.count_if(F.col("_keep") & _id_reason().isNotNull()).alias("n_null"),
        F.count_if(F.col("_keep") & _id_reason().isNull()).alias("n_kept"),
    )
    set_aside = cleaned.where(F.col("_keep")).drop("_keep").withColumn("reason", _id_reason()).where("reason is not null")
    return LoadFates(_one_row([counts], filtered=F.col("n_filtered"), null_id=F.col("n_null"), kept=F.col("n_kept")), set_aside)


def reconciliation(loads: dict[str, LoadFates]) -> DataFrame:
    """One row per load and fate, zeros included."""
    pairs = F.array(*[F.struct(F.lit(f).alias("fate"), F.col(f).alias("rows")) for f in FATES])
    return union_all([found.counts.select(F.lit(name).alias("load"), F.inline(pairs)) for name, found in loads.items()])
