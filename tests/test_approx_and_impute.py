"""Sketch-based queries within their stated error, and imputation accuracy
on held-out facilities."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from triageflow.plans import queries, reports


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_national_median_approx_within_two_percent(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    exact = queries.national_median(spark, folder).collect()[0]
    approx = queries.national_median_approx(spark, folder).collect()[0]
    assert approx["facilities"] == exact["facilities"]
    assert abs(approx["median_minutes"] - exact["median_minutes"]) <= 0.02 * abs(exact["median_minutes"])


def test_median_approx_small_inputs(spark):
    mart = spark.createDataFrame([(100.0,), (200.0,), (None,)], "op_18b_minutes double")
    assert reports.national_median_approx(mart).collect()[0]["median_minutes"] == 150.0
    assert reports.national_median(mart).collect()[0]["median_minutes"] == 150.0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_state_quantiles_positions(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    mart = queries.control_tower_mart(spark, folder).where(F.col("op_18b_minutes").isNotNull())
    values = {}
    for r in mart.select("state", "op_18b_minutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in queries.state_quantiles_approx(spark, folder).collect():
        vals = sorted(values[r["state"]])
        n = len(vals)
        assert r["facilities"] == n
        for q, got in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            exact_pos = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= tol


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_facilities_approx(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    src = spark.read.parquet(os.path.join(folder, "care_measures.parquet"))
    ed = src.where((F.col("condition") == "Emergency Department") & F.col("facility_id").isNotNull())
    state = F.nullif(F.upper(F.trim("state")), F.lit(""))
    exact = {r[0]: r[1] for r in ed.groupBy(state).agg(F.count_distinct("facility_id")).collect()}
    got = {r[0]: r[1] for r in queries.distinct_facilities_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_imputation_beats_national_median_on_held_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    mart = queries.control_tower_mart(spark, folder).checkpoint()
    known = mart.where(F.col("op_18b_minutes").isNotNull())
    held = F.xxhash64("facility_id") % 5 == 0
    hidden = mart.withColumn("op_18b_minutes", F.when(held, F.lit(None)).otherwise(F.col("op_18b_minutes")))
    imputed = reports.impute_ed_time(hidden)
    truth = known.where(held).select("facility_id", F.col("op_18b_minutes").alias("truth"))
    scored = truth.join(imputed, "facility_id")
    baseline = known.where(~held).agg(F.median("op_18b_minutes")).collect()[0][0]
    r = scored.agg(
        F.avg(F.abs(F.col("imputed_minutes") - F.col("truth"))).alias("mae"),
        F.avg(F.abs(F.lit(baseline) - F.col("truth"))).alias("base"),
        F.count_if(F.col("imputed_minutes").isNull()).alias("missing"),
    ).collect()[0]
    assert r["missing"] == 0
    assert r["mae"] < r["base"]
    observed = imputed.where(~held & F.col("op_18b_minutes").isNotNull())
    assert observed.where(F.col("imputed_minutes") != F.col("op_18b_minutes")).count() == 0
