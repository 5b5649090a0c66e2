"""Incremental loads of later extract releases into the curated measure table.

Release rows are cleaned and typed by the same rules as the base extract
(ED filter, space trim, NULL ids, unparseable dates or minutes set aside).
Within a grain, the row with the greatest ``(published_at, change_seq)``
wins, so the result never depends on arrival order (``received_at``), and a
resent row (same ``change_seq``) changes nothing.

Every "pick a winner per grain" step is a grouped ``max(struct(...))``:
partial aggregation on the map side, one shuffle, and a grain that repeats a
million times costs one row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions import blank_to_null, fill_default, normalize_code, pad_zip, trim_spaces
from triageflow.operators.dedup import keep_latest
from triageflow.operators.ranking import rank_desc
from triageflow.plans.ingest import ED_CONDITION
from triageflow.plans.standardize import QUARANTINE_REASONS, typed_measures
from triageflow.plans.star import date_key
from triageflow.sources.tables import CURATED_MEASURE_COLUMNS, GRAIN, RELEASE_FEED_COLUMNS, SOURCE_COLUMNS

# Columns whose difference makes a release row an update of the current row.
COMPARED = ["score_raw", "sample_size", "footnote", "measure_name"]

MERGED_COLUMNS = CURATED_MEASURE_COLUMNS + ["release_id", "published_at"]


@dataclass(frozen=True)
class TypedReleases:
    valid: DataFrame
    quarantined: DataFrame


def typed_release_rows(releases: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """Cleaned and typed release rows with their feed columns and, if they are to be set aside, the ``reason``."""
    ed = releases.where(F.col("condition") == F.lit(condition))
    cleaned = ed.select(*RELEASE_FEED_COLUMNS, *[blank_to_null(c).alias(c) for c in SOURCE_COLUMNS])
    null_id = (
        F.when(F.col("facility_id").isNull(), F.lit("null_facility_id"))
        .when(F.col("measure_id").isNull(), F.lit("null_measure_id"))
    )
    return _typed_with_ids(cleaned, null_id)


def split_releases(typed: DataFrame) -> TypedReleases:
    """Typed release rows to merge, and those set aside with their reason."""
    return TypedReleases(
        valid=typed.where(F.col("reason").isNull()).drop("reason"),
        quarantined=typed.where(F.col("reason").isNotNull()),
    )


def type_releases(releases: DataFrame, condition: str = ED_CONDITION) -> TypedReleases:
    """Clean and type release rows; ``valid`` keeps the feed columns."""
    return split_releases(typed_release_rows(releases, condition))


def _typed_with_ids(cleaned: DataFrame, null_id: Column) -> DataFrame:
    with_id_reason = cleaned.withColumn("_id_reason", null_id)
    typed = typed_measures(with_id_reason, extra_keys=[*RELEASE_FEED_COLUMNS, "_id_reason"])
    return typed.withColumn("reason", F.coalesce(F.col("_id_reason"), F.col("reason"))).drop("_id_reason")


def release_winners(valid: DataFrame, per_release: bool = False) -> DataFrame:
    """Per grain (and per release when asked), the row with the greatest
    ``published_at``, then ``change_seq``."""
    keys = (["release_id"] if per_release else []) + GRAIN
    return keep_latest(valid, keys, ["published_at", "change_seq"])


def _base_as_versions(base: DataFrame) -> DataFrame:
    return base.select(
        *CURATED_MEASURE_COLUMNS,
        F.lit(None).cast("string").alias("release_id"),
        F.lit(None).cast("timestamp").alias("published_at"),
        F.lit(None).cast("long").alias("change_seq"),
        F.lit(0).alias("_src"),
    )


def merge_releases(base: DataFrame, valid: DataFrame) -> DataFrame:
    """Upsert: per grain the latest release row replaces or adds to the base.

    Most grains have one base row, so rows are sorted only in the tasks of their grains.
    """
    rel = valid.select(*CURATED_MEASURE_COLUMNS, "release_id", "published_at", "change_seq", F.lit(1).alias("_src"))
    both = _base_as_versions(base).unionByName(rel)
    return keep_latest(both, GRAIN, ["_src", "published_at", "change_seq"], spread=True).select(*MERGED_COLUMNS)


def _differs(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def release_changes(base: DataFrame, valid: DataFrame) -> DataFrame:
    """Per release and status ('new', 'changed', 'same' against the base): grains."""
    winners = release_winners(valid, per_release=True)
    b = base.select(*GRAIN, *[F.col(c).alias(f"_b_{c}") for c in COMPARED], F.lit(True).alias("_in_base"))
    joined = winners.join(b, GRAIN, "left")
    changed = None
    for c in COMPARED:
        d = _differs(c, f"_b_{c}")
        changed = d if changed is None else changed | d
    status = F.when(F.col("_in_base").isNull(), F.lit("new")).when(changed, F.lit("changed")).otherwise(F.lit("same"))
    return joined.groupBy("release_id", status.alias("status")).agg(F.count(F.lit(1)).cast("long").alias("grains"))


def replay_releases(base: DataFrame, valid: DataFrame) -> DataFrame:
    """Apply releases in ascending ``release_id``; per release count grains
    inserted, updated and unchanged, and the table size afterwards.

    Each release row is compared with the grain's previous version (the last
    earlier release's row, else the base row) through a window partitioned
    by grain, which holds at most one row per release plus the base row.
    """
    winners = release_winners(valid, per_release=True)
    versions = base.select(*GRAIN, *COMPARED, F.lit(None).cast("string").alias("release_id")).unionByName(
        winners.select(*GRAIN, *COMPARED, "release_id")
    )
    w = Window.partitionBy(*GRAIN).orderBy(F.col("release_id").asc_nulls_first())
    prev = versions.select(
        "release_id",
        F.lag(F.lit(1)).over(w).alias("_had"),
        *[F.col(c) for c in COMPARED],
        *[F.lag(c).over(w).alias(f"_p_{c}") for c in COMPARED],
    ).where(F.col("release_id").isNotNull())
    changed = None
    for c in COMPARED:
        d = _differs(c, f"_p_{c}")
        changed = d if changed is None else changed | d
    status = F.when(F.col("_had").isNull(), F.lit("inserted")).when(changed, F.lit("updated")).otherwise(F.lit("unchanged"))
    per_release = prev.groupBy("release_id").agg(
        F.count_if(status == "inserted").cast("long").alias("inserted"),
        F.count_if(status == "updated").cast("long").alias("updated"),
        F.count_if(status == "unchanged").cast("long").alias("unchanged"),
    )
    base_rows = base.agg(F.count(F.lit(1)).cast("long").alias("_base"))
    # One row per release: a window over them is bounded by the release count.
    running = Window.orderBy("release_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_release.crossJoin(F.broadcast(base_rows)).select(
        "release_id",
        "inserted",
        "updated",
        "unchanged",
        (F.col("_base") + F.sum("inserted").over(running)).cast("long").alias("rows_after"),
    )


def replace_release_periods(base: DataFrame, valid: DataFrame) -> DataFrame:
    """Every period a release delivers is replaced wholesale by its kept
    release rows; other periods keep their base rows."""
    winners = release_winners(valid)
    touched = winners.select("start_date", "end_date").distinct()
    kept_base = base.join(touched, ["start_date", "end_date"], "left_anti")
    return kept_base.select(*CURATED_MEASURE_COLUMNS, F.lit(None).cast("string").alias("release_id")).unionByName(
        winners.select(*CURATED_MEASURE_COLUMNS, "release_id")
    )


def suspicious_scores(base: DataFrame, valid: DataFrame) -> DataFrame:
    """Each release's minutes beside the facility's usual ones, ranked by how far they stray.

    The usual time is the median over all periods of the base table, of which a facility
    and measure have few. Releases are ranked apart.
    """
    usual = base.groupBy("facility_id", "measure_id").agg(F.median("score_numeric").cast("double").alias("usual_minutes"))
    sent = release_winners(valid, per_release=True).where(F.col("score_numeric").isNotNull())
    compared = sent.join(usual, ["facility_id", "measure_id"], "left")
    deviation = F.when(F.col("usual_minutes") > 0, F.abs(F.col("score_numeric") - F.col("usual_minutes")) / F.col("usual_minutes"))
    rows = compared.select("release_id", *GRAIN, F.col("score_numeric").alias("minutes"), "usual_minutes", deviation.alias("deviation"))
    return rank_desc(rows, "deviation", ["release_id"], out="review_rank")


HISTORY_ATTRIBUTES = ["facility_name", "address", "city", "state", "zip_code", "county", "telephone_number"]


def _by_time(cols: list[str]) -> list[Column]:
    return [F.col(c) for c in cols]


def sent_attributes(releases: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """Feed columns and cleaned facility attributes of the condition's release rows, rows sent again included."""
    rows = releases.where(F.col("condition") == F.lit(condition)).select(
        "change_seq",
        "release_id",
        "published_at",
        blank_to_null("facility_id").alias("facility_id"),
        trim_spaces(blank_to_null("facility_name")).alias("facility_name"),
        blank_to_null("address").alias("address"),
        blank_to_null("city_town").alias("city"),
        normalize_code(blank_to_null("state")).alias("state"),
        pad_zip(blank_to_null("zip_code")).alias("zip_code"),
        fill_default(blank_to_null("county_parish")).alias("county"),
        fill_default(blank_to_null("telephone_number")).alias("telephone_number"),
    )
    return rows.where(F.col("facility_id").isNotNull())


def release_attributes(releases: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """The same with each sent row once."""
    return sent_attributes(releases, condition).dropDuplicates(["change_seq"])


def attribute_conflicts(releases: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per release and facility: attribute values that differ from the curated facility table.

    Equal rows are merged before the join, so a facility that fills a release
    costs its distinct attribute tuples. Facilities unknown to the table give no row.
    """
    keys = ["release_id", "facility_id"]
    variants = release_attributes(releases).groupBy(*keys, *HISTORY_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n"))
    curated = facilities.select("facility_id", *[F.col(c).alias(f"_c_{c}") for c in HISTORY_ATTRIBUTES])
    pairs = [
        F.struct(F.lit(c).alias("attribute"), F.col(c).alias("release_value"), F.col(f"_c_{c}").alias("curated_value"))
        for c in HISTORY_ATTRIBUTES
    ]
    compared = variants.join(curated, "facility_id").select(*keys, F.explode(F.array(*pairs)).alias("p"), "_n")
    differs = compared.where(~F.col("p.release_value").eqNullSafe(F.col("p.curated_value"))).select(*keys, "p.*", "_n")
    return differs.groupBy(*keys, "attribute", "release_value", "curated_value").agg(F.sum("_n").alias("rows"))


def quarantine_report(releases: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Rows of each release that were set aside, by first reason; every release has all reasons."""
    reasons = ["null_facility_id", "null_measure_id", *QUARANTINE_REASONS]
    none = releases.select("release_id").distinct().select(
        "release_id", F.explode(F.array(*map(F.lit, reasons))).alias("reason"), F.lit(0).cast("long").alias("n")
    )
    found = quarantined.dropDuplicates(["change_seq"]).select("release_id", "reason", F.lit(1).cast("long").alias("n"))
    return none.unionByName(found).groupBy("release_id", "reason").agg(F.sum("n").alias("rows"))


def facility_attribute_history(
    releases: DataFrame, condition: str = ED_CONDITION, chunk_seconds: int = 60
) -> DataFrame:
    """Dated versions of each facility's attributes as releases publish them.

    A version starts at a facility's first row and whenever the attribute
    tuple differs from the previous row's (NULL equals NULL), ordering by
    ``published_at`` then ``change_seq``; resent rows count once.

    One facility may publish a large share of all rows, so the ordered scan
    is split by time: windows run per (facility, ``chunk_seconds`` slice of
    ``published_at``), and each slice's first row is compared with the
    previous slice's last row through a small per-slice boundary table
    (one row per facility and non-empty slice). The same split finds each
    version's end. No window ever holds more than one slice of one facility.
    """
    slice_ = F.floor(F.unix_micros("published_at") / F.lit(chunk_seconds * 1_000_000)).cast("long")
    rows = release_attributes(releases, condition).withColumn("_slice", slice_).withColumn(
        "_t", F.struct(*[F.col(c) for c in HISTORY_ATTRIBUTES])
    )
    order = ["published_at", "change_seq"]
    in_slice = Window.partitionBy("facility_id", "_slice").orderBy(*order)

    # Last tuple of every slice, then the previous non-empty slice's last tuple.
    last = rows.groupBy("facility_id", "_slice").agg(
        F.max(F.struct(*_by_time(order), F.col("_t").alias("t"))).alias("_last")
    )
    per_facility = Window.partitionBy("facility_id").orderBy("_slice")
    bounds = last.select("facility_id", "_slice", F.lag("_last.t").over(per_facility).alias("_prev_slice_t"))

    flagged = rows.withColumn("_prev_t", F.lag("_t").over(in_slice)).join(bounds, ["facility_id", "_slice"], "left")
    prev = F.when(F.col("_prev_t").isNotNull(), F.col("_prev_t")).otherwise(F.col("_prev_slice_t"))
    versions = flagged.where(prev.isNull() | ~prev.eqNullSafe(F.col("_t"))).select(
        "facility_id", "_slice", *order, *HISTORY_ATTRIBUTES
    )

    # A version ends where the next one starts: in its slice, else in the
    # next slice that starts a version.
    firsts = versions.groupBy("facility_id", "_slice").agg(F.min("published_at").alias("_first_from"))
    next_first = firsts.select(
        "facility_id", "_slice", F.lead("_first_from").over(per_facility).alias("_next_slice_from")
    )
    ended = versions.withColumn("_next_in_slice", F.lead("published_at").over(in_slice)).join(
        next_first, ["facility_id", "_slice"], "left"
    )
    return ended.select(
        "facility_id",
        F.col("published_at").alias("valid_from"),
        F.coalesce(F.col("_next_in_slice"), F.col("_next_slice_from")).alias("valid_to"),
        *HISTORY_ATTRIBUTES,
    )


def referential_orphans(merged: DataFrame, dim_h: DataFrame, dim_m: DataFrame, dim_d: DataFrame) -> DataFrame:
    """Per relationship: fact rows and distinct key values with no dimension row."""
    fact = merged.select(*GRAIN, date_key(F.col("end_date")).alias("date_key"))

    def orphans(name: str, keys: list[str], dim: DataFrame) -> DataFrame:
        # Rows are counted per key first: the join then sees each key once, however common it is.
        per_key = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        return per_key.join(dim.select(*keys).distinct(), keys, "left_anti").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).cast("long").alias("orphan_keys"),
        ).select(F.lit(name).alias("relationship"), "orphan_rows", "orphan_keys")

    return (
        orphans("facility", ["facility_id"], dim_h)
        .unionByName(orphans("measure", ["measure_id"], dim_m))
        .unionByName(orphans("period", ["start_date", "end_date"], dim_d))
    )
