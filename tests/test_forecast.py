"""Forecasts against a plain computation, their backtest accuracy, and what the backtest may not see."""

from __future__ import annotations

import os
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from triageflow.plans import forecast, standardize
from triageflow.sources.tables import care_measures


def measures_of(spark, rows):
    """Rows of facility, measure, first year, last year and minutes."""
    dated = [(f, m, date(a, 1, 1), date(b, 12, 31), v) for f, m, a, b, v in rows]
    return spark.createDataFrame(dated, "facility_id string, measure_id string, start_date date, end_date date, score_numeric double")


def test_small_table_by_hand(spark):
    facilities = spark.createDataFrame([("a",), ("b",), ("new",)], "facility_id string")
    rows = [("a", "OP_18b", 2020, 2020, 100.0), ("a", "OP_18b", 2021, 2021, 140.0), ("a", "OP_18c", 2020, 2020, 240.0), ("b", "OP_18b", 2021, 2021, 60.0)]
    found = {r[0]: tuple(r)[1:] for r in forecast.forecast_ed_time(facilities, measures_of(spark, [*rows, ("b", "OP_18b", 2022, 2022, None)])).collect()}
    # National level 100; psychiatric times count 100 / 240. The backtest sees only a's rows of 2020.
    assert found["a"] == pytest.approx((140.0, (100 + 140 + 100 + 100) / 4, 100.0, 100.0))
    assert found["b"] == (60.0, 80.0, None, None) and found["new"] == (None, 100.0, None, None)
    none = forecast.forecast_ed_time(facilities, measures_of(spark, [("a", "OP_18c", 2020, 2020, 5.0)])).collect()
    assert len(none) == 3 and all(tuple(r)[1:] == (None,) * 4 for r in none)


def test_backtest_beats_the_last_value_and_never_sees_the_latest_row(spark, data_dir):
    cur = standardize.curated_from_source(care_measures(spark, os.path.join(data_dir, "sf0.01")))
    measures, facilities = cur.measures, cur.facilities
    rows = forecast.forecast_ed_time(facilities, measures).collect()
    tested = [r for r in rows if r["backtest_minutes"] is not None]
    assert len(rows) == facilities.count() and len(tested) >= 500 and all(r["forecast_minutes"] is not None for r in rows)

    def error(column):
        return statistics.median(abs(r[column] - r["latest_minutes"]) for r in tested)

    assert error("backtest_minutes") <= 0.85 * error("previous_minutes")
    target = measures.where("measure_id = 'OP_18b' AND score_numeric IS NOT NULL")
    last = target.groupBy("facility_id").agg(F.max(F.struct("end_date", "start_date")).alias("last"))
    is_last = (F.col("measure_id") == "OP_18b") & F.struct("end_date", "start_date").eqNullSafe(F.col("last"))
    other = measures.join(last, "facility_id", "left").withColumn(
        "score_numeric", F.when(is_last & F.col("score_numeric").isNotNull(), F.lit(9999.0)).otherwise(F.col("score_numeric"))
    )
    changed = {r["facility_id"]: r["backtest_minutes"] for r in forecast.forecast_ed_time(facilities, other).collect()}
    assert changed == pytest.approx({r["facility_id"]: r["backtest_minutes"] for r in rows})
