"""Column layouts of the delivered tables and loading them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The 16 columns of the long-form measure extract, in delivery order.
SOURCE_COLUMNS = [
    "facility_id",
    "facility_name",
    "address",
    "city_town",
    "state",
    "zip_code",
    "county_parish",
    "telephone_number",
    "condition",
    "measure_id",
    "measure_name",
    "score",
    "sample",
    "footnote",
    "start_date",
    "end_date",
]

# Header names of the same 16 columns in a source CSV file.
SOURCE_HEADER_NAMES = [
    "Facility ID",
    "Facility Name",
    "Address",
    "City/Town",
    "State",
    "ZIP Code",
    "County/Parish",
    "Telephone Number",
    "Condition",
    "Measure ID",
    "Measure Name",
    "Score",
    "Sample",
    "Footnote",
    "Start Date",
    "End Date",
]

FACILITY_COLUMNS = SOURCE_COLUMNS[:8]
FACILITY_ATTRIBUTES = SOURCE_COLUMNS[1:8]

# The landing measure extract.
MEASURE_COLUMNS = [
    "facility_id",
    "condition",
    "measure_id",
    "measure_name",
    "score",
    "sample",
    "footnote",
    "start_date",
    "end_date",
]

# Curated facility table and its renames from the landing facility reference.
CURATED_FACILITY_COLUMNS = [
    "facility_id",
    "facility_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    "telephone_number",
]

# Curated measure table.
CURATED_MEASURE_COLUMNS = [
    "facility_id",
    "measure_id",
    "measure_name",
    "start_date",
    "end_date",
    "score_numeric",
    "score_raw",
    "score_available",
    "sample_size",
    "footnote",
]

GRAIN = ["facility_id", "measure_id", "start_date", "end_date"]

RELEASE_FEED_COLUMNS = ["change_seq", "release_id", "published_at", "received_at"]


def text_schema(columns: list[str]) -> StructType:
    """An all-text schema: nothing is inferred, leading zeros survive."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def care_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The long-form measure extract, all conditions, as delivered."""
    return read_table(spark, folder, "care_measures").select(*SOURCE_COLUMNS)


def measure_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Later releases of the extract: feed columns plus the 16 text columns."""
    return read_table(spark, folder, "measure_releases").select(*RELEASE_FEED_COLUMNS, *SOURCE_COLUMNS)


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files, one row per file with its whole body as text."""
    return read_table(spark, folder, "extract_files")
