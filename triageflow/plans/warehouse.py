"""The warehouse half of the project: curated CSV files in a folder, loaded and modelled.

Deliveries overlap. Of the rows with one key, that of the newest loaded file counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.operators.dedup import keep_smallest
from triageflow.plans import load, star
from triageflow.plans.standardize import Curated
from triageflow.sources.tables import GRAIN

DELIVERY_SCHEMA = "body string, kind string, delivered_at timestamp, file_name string"


def delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Files laid out as ``kind=.../delivered_at=.../file_name=...`` under ``path``, each as one row.

    A file is loaded or rejected as a whole, so its text stays together.
    """
    return spark.read.schema(DELIVERY_SCHEMA).text(path, wholetext=True)


def newest_rows(rows: DataFrame, files: DataFrame, keys: list[str], target: load.LoadTarget) -> DataFrame:
    """Per key (NULL equals NULL) the row of the latest file, then the smallest by the other columns."""
    columns = [c.name for c in target.columns]
    aged = rows.join(files.select("file_name", (-F.unix_micros("delivered_at")).alias("_age")), "file_name")
    return keep_smallest(aged.select(*columns, "_age"), keys, ["_age", *[c for c in columns if c not in keys]]).select(*columns)


def load_and_model(spark: SparkSession, path: str, namespace: str, star_root: str, location: str | None = None) -> DataFrame:
    """Load both typed tables from the files under ``path``, then write the star schema; return the mart as written.

    Values stay as loaded. A NULL date is older than any other.
    """
    files = delivered_files(spark, path)
    loaded = load.run_load(spark, files, namespace, location).loaded
    curated = Curated(
        facilities=newest_rows(loaded[load.HOSPITAL_TARGET.table], files, ["facility_id"], load.HOSPITAL_TARGET),
        measures=newest_rows(loaded[load.MEASURE_TARGET.table], files, GRAIN, load.MEASURE_TARGET),
        quarantined=loaded[load.MEASURE_TARGET.table].limit(0),
    )
    star.write_star(star.build_star(spark, curated), star_root)
    return spark.read.parquet(f"{star_root}/mart_ed_control_tower")
