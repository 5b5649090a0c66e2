"""Ingestion: the long-form source extract to the two landing extracts.

The landing hop keeps rows of one condition (Emergency Department by
default, compared exactly), trims ASCII spaces from every value and turns
blanks into NULL, and sets aside rows whose facility or measure id is then
missing. It produces:

- the measure extract: the nine measure columns of every kept row, repeats
  kept;
- the facility reference: one row per facility id, the facility columns of
  the row that is smallest by the attributes as delivered.

All transforms are lazy; only ``run_ingest`` runs actions (gate and writes).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.functions import blank_to_null
from triageflow.operators.dedup import keep_smallest
from triageflow.operators.quality import ValidationError
from triageflow.session import workspace
from triageflow.sources.tables import (
    FACILITY_ATTRIBUTES,
    FACILITY_COLUMNS,
    MEASURE_COLUMNS,
    SOURCE_COLUMNS,
)

ED_CONDITION = "Emergency Department"


def filter_condition(source: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """Rows whose condition equals ``condition`` exactly; NULL is dropped."""
    return source.where(F.col("condition") == F.lit(condition))


def extract_measures(source: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """The nine measure columns of the condition's rows, values as delivered."""
    return filter_condition(source, condition).select(*MEASURE_COLUMNS)


def extract_facilities(source: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """One row per facility id (NULL is one id) of the condition's rows: the
    facility columns of the row smallest by the attributes, as delivered."""
    rows = filter_condition(source, condition).select(*FACILITY_COLUMNS)
    return keep_smallest(rows.distinct(), ["facility_id"], FACILITY_ATTRIBUTES, spread=True)


# Landing column -> curated column for the measure extract.
MEASURE_RENAMES = [
    ("facility_id", "facility_id"),
    ("measure_id", "measure_id"),
    ("measure_name", "measure_name"),
    ("start_date", "start_date"),
    ("end_date", "end_date"),
    ("score", "score_raw"),
    ("sample", "sample_size"),
    ("footnote", "footnote"),
]

# Landing column -> curated column for the facility reference.
FACILITY_RENAMES = [
    ("facility_id", "facility_id"),
    ("facility_name", "facility_name"),
    ("address", "address"),
    ("city_town", "city"),
    ("state", "state"),
    ("zip_code", "zip_code"),
    ("county_parish", "county"),
    ("telephone_number", "telephone_number"),
]


def rename_columns(df: DataFrame, renames: list[tuple[str, str]] = MEASURE_RENAMES) -> DataFrame:
    """Select, order and rename through an explicit map; other columns drop."""
    return df.select(*[F.col(src).alias(dst) for src, dst in renames])


def normalize_blanks(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim ASCII spaces from the given text columns (default: all string
    columns) and turn empty values into NULL, in one projection."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = set(columns) if columns is not None else string_cols
    return df.select(*[blank_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


@dataclass(frozen=True)
class Landing:
    """The outputs of the landing hop (lazy DataFrames)."""

    measures: DataFrame
    facilities: DataFrame
    quarantined: DataFrame
    cleaned: DataFrame


def clean_rows(source: DataFrame, condition: str = ED_CONDITION, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The condition's rows with every value trimmed and blanks NULL, and the facility attributes as delivered."""
    return filter_condition(source, condition).select(
        *extra_keys,
        *[blank_to_null(c).alias(c) for c in SOURCE_COLUMNS],
        *[F.col(c).alias(f"_raw_{c}") for c in FACILITY_ATTRIBUTES],
    )


def _smallest_attributes(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the cleaned attributes of the row that is smallest by the attributes as delivered.

    Only the chosen row is cleaned, so the rows compared hold each attribute once. A facility
    repeats its attributes on every measure row: those are merged first, and few rows are sorted.
    """
    raw = [f"_raw_{c}" for c in FACILITY_ATTRIBUTES]
    smallest = keep_smallest(cleaned.select(*keys, *raw).distinct(), keys, raw, spread=True)
    return smallest.select(*keys, *[blank_to_null(f"_raw_{c}").alias(c) for c in FACILITY_ATTRIBUTES])


def split_landing(cleaned: DataFrame, extra_keys: Sequence[str] = ()) -> Landing:
    """The landing extracts of cleaned rows; with ``extra_keys``, those of each of their values apart."""
    ids_present = F.col("facility_id").isNotNull() & F.col("measure_id").isNotNull()
    kept = cleaned.where(ids_present)
    measures = kept.select(*extra_keys, *MEASURE_COLUMNS)
    facilities = _smallest_attributes(kept, [*extra_keys, "facility_id"])
    reason = F.when(F.col("facility_id").isNull(), F.lit("null_facility_id")).otherwise(F.lit("null_measure_id"))
    quarantined = cleaned.where(~ids_present).select(*extra_keys, *SOURCE_COLUMNS, reason.alias("reason"))
    return Landing(
        measures=measures,
        facilities=facilities,
        quarantined=quarantined,
        cleaned=cleaned.select(*extra_keys, *SOURCE_COLUMNS),
    )


def landing(source: DataFrame, condition: str = ED_CONDITION) -> Landing:
    """Build the landing extracts of one condition from the source extract."""
    return split_landing(clean_rows(source, condition))


def unquarantined_facilities(source: DataFrame, condition: str = ED_CONDITION) -> DataFrame:
    """One row per cleaned facility id (NULL included) of all condition rows,
    before quarantine: the input the landing gate checks."""
    return _smallest_attributes(clean_rows(source, condition), ["facility_id"])


def run_ingest(source: DataFrame, raw_root: str, condition: str = ED_CONDITION) -> Landing:
    """The ingestion job: gate, then write the landing layer under ``raw_root``.

    Writes ``measure_extract``, ``hospital_reference`` and the quarantined rows
    as Parquet, each replacing earlier output. Raises before writing any of them
    when the measure extract is empty. The source is read and cleaned once; all
    outputs come from the cleaned rows as written to the shared folder.
    """
    spark, staged = source.sparkSession, f"{workspace(source.sparkSession, 'ingest')}/cleaned"
    cleaned = clean_rows(source, condition)
    cleaned.write.parquet(staged)
    out = split_landing(spark.read.schema(cleaned.schema).parquet(staged))
    # Emptiness needs one row, not a count: the scan stops at the first match.
    if out.measures.isEmpty():
        raise ValidationError("validation failed for 'ed_throughput_extract': empty")
    out.measures.write.mode("overwrite").parquet(f"{raw_root}/measure_extract")
    out.facilities.write.mode("overwrite").parquet(f"{raw_root}/hospital_reference")
    out.quarantined.write.mode("overwrite").parquet(f"{raw_root}/quarantine")
    return out
