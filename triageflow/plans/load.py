"""Warehouse load: curated CSV deliveries into typed catalog tables.

Each delivered file maps its fields by position onto a typed target. A file
loads only if every record has exactly the target's field count and every
value fits its type, width and NOT NULL rule; one bad record rejects the
whole file, and a rejected file never touches its table. Validation is a
per-record flag folded per file with ``min`` (partial aggregation), then a
semi-join keeps the records of accepted files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.functions import is_plain_decimal, parse_iso_date
from triageflow.operators.quality import union_all
from triageflow.session import workspace
from triageflow.sources.catalog import ensure_namespace
from triageflow.sources.csv_text import null_token, parse_records


@dataclass(frozen=True)
class LoadColumn:
    name: str
    kind: str  # "string", "date", "double" or "boolean"
    max_chars: int | None = None
    not_null: bool = False


@dataclass(frozen=True)
class LoadTarget:
    table: str  # table name in the namespace
    kind: str  # the ``kind`` of delivered files that load into it
    columns: tuple[LoadColumn, ...]


HOSPITAL_TARGET = LoadTarget(
    "hospital_standardized",
    "hospital_standardized",
    (
        LoadColumn("facility_id", "string", 10, True),
        LoadColumn("facility_name", "string", 200, True),
        LoadColumn("address", "string", 200),
        LoadColumn("city", "string", 100),
        LoadColumn("state", "string", 2),
        LoadColumn("zip_code", "string", 10),
        LoadColumn("county", "string", 100),
        LoadColumn("telephone_number", "string", 20),
    ),
)

MEASURE_TARGET = LoadTarget(
    "ed_throughput_standardized",
    "ed_throughput_standardized",
    (
        LoadColumn("facility_id", "string", 10, True),
        LoadColumn("measure_id", "string", 50, True),
        LoadColumn("measure_name", "string", 500),
        LoadColumn("start_date", "date"),
        LoadColumn("end_date", "date"),
        LoadColumn("score_numeric", "double"),
        LoadColumn("score_raw", "string", 50),
        LoadColumn("score_available", "boolean"),
        LoadColumn("sample_size", "string", 50),
        LoadColumn("footnote", "string", 10),
    ),
)

TARGETS = (HOSPITAL_TARGET, MEASURE_TARGET)


def _typed(raw: Column, col: LoadColumn) -> tuple[Column, Column]:
    """(typed value, fits) for one field."""
    if col.kind == "string":
        value = raw
        fits = F.lit(True) if col.max_chars is None else F.coalesce(F.char_length(raw) <= col.max_chars, F.lit(True))
    elif col.kind == "date":
        value = parse_iso_date(raw)
        fits = raw.isNull() | value.isNotNull()
    elif col.kind == "double":
        value = F.when(is_plain_decimal(raw), raw.cast("double"))
        fits = raw.isNull() | is_plain_decimal(raw)
    elif col.kind == "boolean":
        value = F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))
        fits = raw.isNull() | raw.isin("true", "false")
    else:
        raise ValueError(f"unknown load type {col.kind!r}")
    if col.not_null:
        fits = fits & raw.isNotNull()
    return value, fits


def typed_records(records: DataFrame, target: LoadTarget) -> DataFrame:
    """Typed target columns of each record plus ``_ok`` (the record fits)."""
    n = len(target.columns)
    ok = F.size("fields") == n
    cols = []
    for i, c in enumerate(target.columns):
        raw = null_token(F.try_element_at(F.col("fields"), F.lit(i + 1)))
        value, fits = _typed(raw, c)
        ok = ok & fits
        cols.append(value.cast(c.kind).alias(c.name))
    return records.select("file_name", "record_no", *cols, ok.alias("_ok"))


def record_faults(records: DataFrame, target: LoadTarget) -> DataFrame:
    """Every fault that keeps a file out of ``target``: one row per faulty field.

    A record with the wrong number of fields has one fault, and its fields aren't
    checked. ``value`` is the field's text, NULL for a null token.
    """
    def fault(column: str | None, reason: Column, value: Column) -> Column:
        name = F.lit(column).cast("string")
        return F.struct(name.alias("column_name"), reason.alias("reason"), value.cast("string").alias("value"))

    found = []
    for i, c in enumerate(target.columns):
        raw = null_token(F.try_element_at(F.col("fields"), F.lit(i + 1)))
        _, fits = _typed(raw, replace(c, not_null=False))
        missing = F.when(raw.isNull() & F.lit(c.not_null), F.lit("null"))
        found.append(fault(c.name, F.coalesce(missing, F.when(~fits, F.lit("width" if c.kind == "string" else "type"))), raw))
    count = F.array(fault(None, F.lit("field_count"), F.lit(None)))
    faults = F.when(F.size("fields") != len(target.columns), count).otherwise(F.filter(F.array(*found), lambda f: f["reason"].isNotNull()))
    return records.select("file_name", "record_no", F.inline(faults))


def load_errors(files: DataFrame, targets: tuple[LoadTarget, ...] = TARGETS) -> DataFrame:
    """The faults of all delivered files. A file has some exactly if the load rejects it; no table is touched."""
    return union_all([record_faults(parse_records(files.where(F.col("kind") == t.kind)), t) for t in targets])


@dataclass(frozen=True)
class LoadResult:
    report: DataFrame  # file_name, target_table, loaded, records
    loaded: dict[str, DataFrame]  # table -> accepted typed rows (with file_name)


def plan_load(
    files: DataFrame, targets: tuple[LoadTarget, ...] = TARGETS, staging: str | None = None
) -> LoadResult:
    """Validate delivered files against their targets.

    With a ``staging`` folder each file body is parsed once and its typed
    records are read from there; without one the plan stays lazy.
    """
    reports = []
    loaded = {}
    for t in targets:
        delivered = files.where(F.col("kind") == t.kind).select("file_name", "body")
        typed = typed_records(parse_records(delivered), t)
        if staging:
            typed.write.parquet(f"{staging}/{t.table}")
            typed = files.sparkSession.read.schema(typed.schema).parquet(f"{staging}/{t.table}")
        decision = typed.groupBy("file_name").agg(
            F.min(F.col("_ok")).alias("_all_ok"), F.count(F.lit(1)).cast("long").alias("records")
        )
        per_file = delivered.select("file_name").join(decision, "file_name", "left").select(
            "file_name",
            F.lit(t.table).alias("target_table"),
            F.coalesce(F.col("_all_ok"), F.lit(True)).alias("loaded"),
            F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        )
        reports.append(per_file)
        accepted = per_file.where("loaded").select("file_name")
        loaded[t.table] = typed.join(accepted, "file_name", "left_semi").drop("_ok")
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return LoadResult(report=report, loaded=loaded)


def run_load(spark: SparkSession, files: DataFrame, namespace: str, location: str | None = None) -> LoadResult:
    """Full refresh: create the namespace if absent, validate every file, then
    replace each typed table with the records of its accepted files.

    Decisions are checkpointed first, so every file is checked before any
    table is touched and the tables are written from one evaluation.
    """
    ensure_namespace(spark, namespace, location)
    plan = plan_load(files, staging=workspace(spark, "load_staging"))
    report = plan.report.checkpoint()
    loaded = {}
    for t in TARGETS:
        rows = plan.loaded[t.table].join(report.where("loaded").select("file_name"), "file_name", "left_semi")
        rows.drop("record_no").write.mode("overwrite").saveAsTable(f"{namespace}.{t.table}")
        loaded[t.table] = spark.table(f"{namespace}.{t.table}")
    return LoadResult(report=report, loaded=loaded)


def load_audit(spark: SparkSession, namespace: str) -> DataFrame:
    """One row count per loaded typed table, table names upper-cased."""
    parts = [
        spark.table(f"{namespace}.{t.table}").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(t.table.upper()).alias("table_name"), "row_count"
        )
        for t in TARGETS
    ]
    return parts[0].unionByName(parts[1])
