"""Standardization: landing extracts to the typed curated tables.

Facilities: trimmed names, normalized state and ZIP, ``UNKNOWN`` for missing
county and phone, curated column names.

Measures: one row per (facility, measure, period as text), the row smallest
by measure name, score, sample and footnote; then dates parse as
``MM/dd/yyyy``, availability is flagged and the four ED time measures get
minutes. Rows with an unparseable or missing date, or an available minutes
score that is not a plain decimal number, are quarantined by the strict job
and kept with NULLs by the lenient one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.functions import (
    blank_to_null,
    fill_default,
    is_available,
    minutes_parse_error,
    normalize_code,
    pad_zip,
    parse_mdy_date,
    score_minutes,
    trim_spaces,
)
from triageflow.operators.dedup import keep_smallest
from triageflow.operators.quality import enforce, gate_report, union_all
from triageflow.plans.ingest import ED_CONDITION, Landing, landing
from triageflow.sources.tables import CURATED_MEASURE_COLUMNS, GRAIN, MEASURE_COLUMNS, SOURCE_COLUMNS

# Per text grain, the surviving row is the smallest by these columns.
GRAIN_TIEBREAK = ["measure_name", "score", "sample", "footnote"]

QUARANTINE_REASONS = ["bad_start_date", "bad_end_date", "bad_minutes"]


def standardize_facilities(facilities: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Clean and rename the landing facility reference (one row per facility)."""
    return facilities.select(
        *extra_keys,
        F.col("facility_id"),
        trim_spaces("facility_name").alias("facility_name"),
        F.col("address"),
        F.col("city_town").alias("city"),
        normalize_code("state").alias("state"),
        pad_zip("zip_code").alias("zip_code"),
        fill_default("county_parish").alias("county"),
        fill_default("telephone_number").alias("telephone_number"),
    )


def dedup_grain(measures: DataFrame, grain: list[str] = GRAIN) -> DataFrame:
    """One row per text grain, smallest by measure name, score, sample, footnote."""
    return keep_smallest(measures, grain, GRAIN_TIEBREAK, spread=True)


def typed_measures(deduped: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Curated columns plus ``reason``: the first quarantine reason, or NULL."""
    # Dates are parsed in a step of their own, since the reason needs them again.
    deduped = deduped.withColumns({"_start": parse_mdy_date("start_date"), "_end": parse_mdy_date("end_date")})
    start, end = F.col("_start"), F.col("_end")
    reason = (
        F.when(start.isNull(), F.lit("bad_start_date"))
        .when(end.isNull(), F.lit("bad_end_date"))
        .when(minutes_parse_error("measure_id", "score"), F.lit("bad_minutes"))
    )
    return deduped.select(
        *[F.col(k) for k in (extra_keys or [])],
        "facility_id",
        "measure_id",
        "measure_name",
        start.alias("start_date"),
        end.alias("end_date"),
        score_minutes("measure_id", "score").alias("score_numeric"),
        F.col("score").alias("score_raw"),
        is_available("score").alias("score_available"),
        F.col("sample").alias("sample_size"),
        "footnote",
        reason.alias("reason"),
    )


def standardize_measures(measures: DataFrame) -> DataFrame:
    """Lenient typing: unparseable dates and minutes become NULL, nothing is
    quarantined, so two text grains may share a key once their dates are NULL."""
    return typed_measures(dedup_grain(measures)).select(*CURATED_MEASURE_COLUMNS)


@dataclass(frozen=True)
class Curated:
    """The curated tables of one standardization run (lazy DataFrames).

    ``typed`` has the rows of both measure tables, for jobs that write it once and split it then.
    """

    facilities: DataFrame
    measures: DataFrame
    quarantined: DataFrame
    typed: DataFrame | None = None


def split_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated measure rows, and those set aside with their reason."""
    return typed.where(F.col("reason").isNull()).select(*CURATED_MEASURE_COLUMNS), typed.where(F.col("reason").isNotNull())


def curate(landing_measures: DataFrame, landing_facilities: DataFrame) -> Curated:
    """Strict standardization of the landing extracts."""
    typed = typed_measures(dedup_grain(landing_measures))
    measures, quarantined = split_typed(typed)
    return Curated(standardize_facilities(landing_facilities), measures, quarantined, typed)


def curated_from_source(source: DataFrame, condition: str = ED_CONDITION) -> Curated:
    """Landing and standardization in one lazy plan, without writing layers."""
    land: Landing = landing(source, condition)
    return curate(land.measures, land.facilities)


def curated_gates(curated: Curated) -> DataFrame:
    """Gate report of both curated tables: not empty, no NULL keys, unique keys."""
    return union_all(
        [
            gate_report(curated.facilities, "hospital_standardized", ["facility_id"], True),
            gate_report(curated.measures, "ed_throughput_standardized", GRAIN, True),
        ]
    )


def run_standardize(landing_measures: DataFrame, landing_facilities: DataFrame, curated_root: str) -> Curated:
    """The standardization job: gate both tables, then write them.

    The curated frames are checkpointed before the gate so that the gate and
    the writes read one materialized copy instead of recomputing the dedup.
    """
    cur = curate(landing_measures, landing_facilities)
    facilities = cur.facilities.checkpoint()
    typed = typed_measures(dedup_grain(landing_measures)).checkpoint()
    measures = typed.where(F.col("reason").isNull()).select(*CURATED_MEASURE_COLUMNS)
    quarantined = typed.where(F.col("reason").isNotNull())
    cur = Curated(facilities=facilities, measures=measures, quarantined=quarantined)
    enforce(curated_gates(cur))
    facilities.write.mode("overwrite").parquet(f"{curated_root}/hospital_standardized")
    measures.write.mode("overwrite").parquet(f"{curated_root}/ed_throughput_standardized")
    quarantined.write.mode("overwrite").parquet(f"{curated_root}/quarantine")
    return cur


def curate_all_conditions(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Curated measure rows of every condition, keyed by condition, and the
    quarantined rows.

    Keeps rows whose condition, trimmed of spaces, is non-empty; the landing
    trim then makes the trimmed text the condition key.
    """
    cleaned = source.where(blank_to_null("condition").isNotNull()).select(
        *[blank_to_null(c).alias(c) for c in SOURCE_COLUMNS]
    )
    no_id = (
        F.when(F.col("facility_id").isNull(), F.lit("null_facility_id"))
        .when(F.col("measure_id").isNull(), F.lit("null_measure_id"))
    )
    kept = cleaned.where(no_id.isNull()).select(*MEASURE_COLUMNS)
    typed = typed_measures(dedup_grain(kept, ["condition", *GRAIN]), extra_keys=["condition"])
    measures = typed.where(F.col("reason").isNull()).select("condition", *CURATED_MEASURE_COLUMNS)
    unkeyed = typed_measures(cleaned.where(no_id.isNotNull()).select(*MEASURE_COLUMNS), extra_keys=["condition"])
    unkeyed = unkeyed.withColumn("reason", no_id)
    return measures, typed.where(F.col("reason").isNotNull()).unionByName(unkeyed)
