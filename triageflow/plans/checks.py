"""Validation, row-count and model-test queries over the jobs' outputs.

Each returns a small report (one row per stage, extract, constraint or
test). Counts are fused into as few aggregation passes as possible: one pass
over the source answers the source, ED, landing and facility counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.functions import blank_to_null
from triageflow.operators.quality import (
    ColumnRule,
    constraint_report,
    duplicate_key_stats,
    gate_report,
    union_all,
)
from triageflow.plans.ingest import ED_CONDITION, landing, unquarantined_facilities
from triageflow.plans.standardize import QUARANTINE_REASONS, curate, dedup_grain, typed_measures
from triageflow.plans.star import Star
from triageflow.sources.tables import GRAIN, SOURCE_COLUMNS

HOSPITAL_RULES = [
    ColumnRule("facility_id", 10, True),
    ColumnRule("facility_name", 200, True),
    ColumnRule("address", 200),
    ColumnRule("city", 100),
    ColumnRule("state", 2),
    ColumnRule("zip_code", 10),
    ColumnRule("county", 100),
    ColumnRule("telephone_number", 20),
]

MEASURE_RULES = [
    ColumnRule("facility_id", 10, True),
    ColumnRule("measure_id", 50, True),
    ColumnRule("measure_name", 500),
    ColumnRule("score_raw", 50),
    ColumnRule("sample_size", 50),
    ColumnRule("footnote", 10),
]


def _source_counts(source: DataFrame) -> DataFrame:
    """One pass: source rows, ED rows, landing measure rows, facilities."""
    ed = F.col("condition") == F.lit(ED_CONDITION)
    fid = blank_to_null("facility_id")
    kept = ed & fid.isNotNull() & blank_to_null("measure_id").isNotNull()
    return source.agg(
        F.count(F.lit(1)).cast("long").alias("source"),
        F.count_if(ed).cast("long").alias("ed_filtered"),
        F.count_if(kept).cast("long").alias("measure_extract"),
        F.count_distinct(F.when(kept, fid)).cast("long").alias("facility_reference"),
    )


def stage_row_counts(source: DataFrame) -> DataFrame:
    """Row and column counts after each ingestion and standardization step."""
    land = landing(source)
    cur = curate(land.measures, land.facilities)
    counts = _source_counts(source).crossJoin(
        cur.measures.agg(F.count(F.lit(1)).cast("long").alias("ed_throughput_standardized"))
    )
    stages = [
        ("source", "source", len(SOURCE_COLUMNS)),
        ("ed_filtered", "ed_filtered", len(SOURCE_COLUMNS)),
        ("facility_reference", "facility_reference", 8),
        ("measure_extract", "measure_extract", 9),
        ("hospital_standardized", "facility_reference", 8),
        ("ed_throughput_standardized", "ed_throughput_standardized", 10),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("stage"), F.col(c).alias("row_count"), F.lit(n).cast("long").alias("column_count"))
            for s, c, n in stages
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def check_not_empty(source: DataFrame) -> DataFrame:
    """Row count and pass flag of each landing and curated extract."""
    land = landing(source)
    cur = curate(land.measures, land.facilities)
    counts = _source_counts(source).crossJoin(
        cur.measures.agg(F.count(F.lit(1)).cast("long").alias("ed_throughput_standardized"))
    )
    extracts = [
        ("hospital_reference", "facility_reference"),
        ("ed_throughput_extract", "measure_extract"),
        ("hospital_standardized", "facility_reference"),
        ("ed_throughput_standardized", "ed_throughput_standardized"),
    ]
    rows = F.array(
        *[F.struct(F.lit(e).alias("extract_name"), F.col(c).alias("row_count")) for e, c in extracts]
    )
    return (
        counts.select(F.explode(rows).alias("r"))
        .select("r.*")
        .withColumn("passed", F.col("row_count") > 0)
    )


def check_null_keys(source: DataFrame) -> DataFrame:
    """NULL key counts of the landing extracts before quarantine."""
    ed = source.where(F.col("condition") == F.lit(ED_CONDITION))
    fid = blank_to_null("facility_id")
    mid = blank_to_null("measure_id")
    counts = ed.agg(
        F.count_if(fid.isNull()).cast("long").alias("fid"),
        F.count_if(mid.isNull()).cast("long").alias("mid"),
    )
    rows = F.array(
        F.struct(
            F.lit("hospital_reference").alias("extract_name"),
            F.lit("facility_id").alias("column_name"),
            F.least(F.col("fid"), F.lit(1)).cast("long").alias("null_count"),
        ),
        F.struct(
            F.lit("ed_throughput_extract").alias("extract_name"),
            F.lit("facility_id").alias("column_name"),
            F.col("fid").alias("null_count"),
        ),
        F.struct(
            F.lit("ed_throughput_extract").alias("extract_name"),
            F.lit("measure_id").alias("column_name"),
            F.col("mid").alias("null_count"),
        ),
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def check_duplicate_keys(source: DataFrame) -> DataFrame:
    """Duplicate grain keys before and after grain deduplication."""
    land = landing(source)
    cur = curate(land.measures, land.facilities)
    before = duplicate_key_stats(land.measures, GRAIN).select(F.lit("before_dedup").alias("checked"), "*")
    after = duplicate_key_stats(cur.measures, GRAIN).select(F.lit("ed_throughput_standardized").alias("checked"), "*")
    return before.unionByName(after)


def validate_extract(source: DataFrame) -> DataFrame:
    """First failing gate check of every landing and curated extract."""
    land = landing(source)
    cur = curate(land.measures, land.facilities)
    ed_clean = land.cleaned
    return union_all(
        [
            gate_report(unquarantined_facilities(source), "hospital_reference", ["facility_id"], False),
            gate_report(ed_clean, "ed_throughput_extract", ["facility_id", "measure_id"], False),
            gate_report(cur.facilities, "hospital_standardized", ["facility_id"], True),
            gate_report(cur.measures, "ed_throughput_standardized", GRAIN, True),
        ]
    )


def check_column_constraints(source: DataFrame) -> DataFrame:
    """NOT NULL and width violations of the typed load schema."""
    land = landing(source)
    cur = curate(land.measures, land.facilities)
    return constraint_report(cur.facilities, "hospital_standardized", HOSPITAL_RULES).unionByName(
        constraint_report(cur.measures, "ed_throughput_standardized", MEASURE_RULES)
    )


def quarantine_report(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Rows set aside by ingestion and standardization, by first reason."""
    land = landing(source)
    typed = typed_measures(dedup_grain(land.measures))
    reasons = land.quarantined.select("reason").unionByName(
        typed.where(F.col("reason").isNotNull()).select("reason")
    )
    counts = reasons.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    all_reasons = spark.createDataFrame(
        [(r,) for r in ["null_facility_id", "null_measure_id", *QUARANTINE_REASONS]], "reason string"
    )
    return all_reasons.join(F.broadcast(counts), "reason", "left").select(
        "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def _unique_failures(df: DataFrame, cols: list[str]) -> DataFrame:
    return duplicate_key_stats(df, cols).select(F.col("duplicate_keys").alias("failures"))


def _null_failures(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).cast("long").alias("failures"))


def _orphans(child: DataFrame, parent: DataFrame, child_cols: list[str], parent_cols: list[str]) -> DataFrame:
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols, strict=True)]).distinct()
    # Rows are counted per key first: the join then sees each key once, however common it is.
    missing = child.groupBy(*child_cols).agg(F.count(F.lit(1)).alias("_n")).join(keys, child_cols, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("failures"))


def test_star_schema(star: Star) -> DataFrame:
    """Uniqueness, not-null and relationship tests over the star schema."""
    tests = [
        ("unique", "dim_hospital", "facility_id", _unique_failures(star.dim_hospital, ["facility_id"])),
        ("not_null", "dim_hospital", "facility_id", _null_failures(star.dim_hospital, "facility_id")),
        ("unique", "dim_measure", "measure_id", _unique_failures(star.dim_measure, ["measure_id"])),
        ("not_null", "dim_measure", "measure_id", _null_failures(star.dim_measure, "measure_id")),
        ("unique", "dim_date", "date_key", _unique_failures(star.dim_date, ["date_key"])),
        ("not_null", "dim_date", "date_key", _null_failures(star.dim_date, "date_key")),
        ("unique", "fct_ed_throughput", ", ".join(GRAIN), _unique_failures(star.fact, GRAIN)),
        (
            "relationships",
            "fct_ed_throughput",
            "facility_id",
            _orphans(star.fact, star.dim_hospital, ["facility_id"], ["facility_id"]),
        ),
        (
            "relationships",
            "fct_ed_throughput",
            "measure_id",
            _orphans(star.fact, star.dim_measure, ["measure_id"], ["measure_id"]),
        ),
        ("relationships", "fct_ed_throughput", "date_key", _orphans(star.fact, star.dim_date, ["date_key"], ["date_key"])),
        (
            "relationships",
            "mart_ed_control_tower",
            "facility_id",
            _orphans(star.mart, star.dim_hospital, ["facility_id"], ["facility_id"]),
        ),
    ]
    return union_all(
        [
            df.select(F.lit(t).alias("test_name"), F.lit(tb).alias("table_name"), F.lit(c).alias("column_name"), "failures")
            for t, tb, c, df in tests
        ]
    )
