"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from triageflow import functions as fx
from triageflow.plans import ingest


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_code_trims_and_upper_cases(spark):
    assert _one(spark, [" md ", "ca", None, " "], fx.normalize_code) == ["MD", "CA", None, ""]


def test_pad_zip_pads_and_cuts(spark):
    assert _one(spark, ["601", "12345-6789", None, "", " 2345 "], fx.pad_zip) == ["00601", "12345", None, "00000", "02345"]


def test_fill_default_keeps_empty(spark):
    assert _one(spark, [None, "", " "], fx.fill_default) == ["UNKNOWN", "", " "]


def test_blank_to_null_trims_only_ascii_spaces(spark):
    nbsp = " x "
    assert _one(spark, ["   ", " a b ", nbsp, "\tq", None], fx.blank_to_null) == [None, "a b", nbsp, "\tq", None]


def test_blank_then_default_gives_unknown_for_spaces(spark):
    assert _one(spark, ["   "], lambda c: fx.fill_default(fx.blank_to_null(c))) == ["UNKNOWN"]


def test_availability_is_exact_and_never_null(spark):
    got = _one(spark, [None, "", "Not Available", "N/A", "not available", " ", "163"], fx.is_available)
    assert got == [False, False, False, False, True, True, True]


def test_minutes_only_for_time_measures(spark):
    rows = [
        ("OP_18b", "163"),
        ("OP_18b", "Not Available"),
        ("OP_18b", "N/A"),
        ("OP_18b", ""),
        ("OP_18b", None),
        ("OP_22", "3"),
        ("EDV", "high"),
        ("OP_18b", "not available"),
        ("OP_18b", "1,234"),
        ("OP_18a", "-2.5"),
    ]
    df = spark.createDataFrame(rows, "m string, s string")
    got = df.select(fx.score_minutes("m", "s"), fx.minutes_parse_error("m", "s")).collect()
    assert [tuple(r) for r in got] == [
        (163.0, False),
        (None, False),
        (None, False),
        (None, False),
        (None, False),
        (None, False),
        (None, False),
        (None, True),
        (None, True),
        (-2.5, False),
    ]


def test_mdy_dates_are_strict(spark):
    got = _one(spark, ["01/05/2024", "1/5/2024", "02/30/2024", "2024-01-05", "12/31/2024", None], fx.parse_mdy_date)
    assert got == [dt.date(2024, 1, 5), None, None, None, dt.date(2024, 12, 31), None]


def test_iso_dates_are_strict(spark):
    got = _one(spark, ["2024-01-05", "2024-1-5", "2024-02-30", "01/05/2024"], fx.parse_iso_date)
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_condition_filter_is_exact(spark):
    df = spark.createDataFrame(
        [("Emergency Department",), ("emergency department",), ("Emergency Department ",), (None,)], "condition string"
    )
    assert ingest.filter_condition(df).count() == 1
