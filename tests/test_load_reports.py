"""Faults, fates and the newest rows of delivered files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from triageflow.functions import blank_to_null
from triageflow.plans import load, queries, reconcile
from triageflow.sources.tables import care_measures, extract_files

HEADER = ",".join(c.name for c in load.MEASURE_TARGET.columns)
GOOD = "1,OP_18b,Time,2024-01-01,2024-12-31,12.5,12.5,true,9,5"


def test_every_fault_is_listed(spark):
    """Made-up deliveries: one good file, one with a record for each kind of fault."""
    bad = [
        GOOD,
        "1,OP_18b",
        f"{GOOD},more",
        'NULL,"",' + "x" * 501 + ",2024-02-30,NULL,1e3,ok,TRUE,9,12345678901",
        "1,OP_18b,,,,,,,,",
    ]
    rows = [("good", "ed_throughput_standardized", f"{HEADER}\n{GOOD}\n"), ("bad", "ed_throughput_standardized", "\r\n".join([HEADER, *bad]))]
    rows.append(("empty", "hospital_standardized", ""))
    files = spark.createDataFrame(rows, "file_name string, kind string, body string")
    found = {(r["record_no"], r["column_name"], r["reason"], r["value"]) for r in load.load_errors(files).collect()}
    assert found == {
        (2, None, "field_count", None),
        (3, None, "field_count", None),
        (4, "facility_id", "null", None),
        (4, "measure_id", "null", None),
        (4, "measure_name", "width", "x" * 501),
        (4, "start_date", "type", "2024-02-30"),
        (4, "score_numeric", "type", "1e3"),
        (4, "score_available", "type", "TRUE"),
        (4, "footnote", "width", "12345678901"),
    }


def test_files_have_faults_exactly_if_the_load_rejects_them(spark, data_dir):
    files = extract_files(spark, os.path.join(data_dir, "sf0.1"))
    rejected = {r["file_name"] for r in load.plan_load(files).report.where(~F.col("loaded")).collect()}
    assert rejected == {r["file_name"] for r in load.load_errors(files).select("file_name").distinct().collect()} != set()


def test_set_aside_rows_are_as_many_as_counted(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "odd"))
    found = reconcile.extract_fates(source, blank_to_null("condition").isNotNull(), ["condition", "facility_id", "measure_id", "start_date", "end_date"])
    counts = found.counts.first()
    assert found.quarantined.count() == counts["null_id"] + counts["unparseable"] > 0
