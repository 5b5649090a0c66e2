"""Forecasts of facilities' ED times from everything that they reported before.

One period's median time is noisy, so the last one is a poor guess for the next. All ED
times of a facility rise and fall together, though: each is put on the scale of the
forecast measure, and a facility's level is the mean over all its periods and measures,
drawn a little towards the national level where it has few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.operators.dedup import keep_latest
from triageflow.plans.star import DEFAULT_RANK_MEASURE, PIVOT_COLUMNS

TARGET = next(p.measure_id for p in PIVOT_COLUMNS if p.name == DEFAULT_RANK_MEASURE)
NATIONAL_WEIGHT = 1.0  # the national level counts as much as this many reported scores


def expected_minutes(facilities: DataFrame, scores: DataFrame) -> DataFrame:
    """facility_id and the minutes expected next, from the given scores alone.

    A facility without scores gets the national level; without any score of the forecast
    measure there is no scale, and all get NULL.
    """
    is_target = F.col("measure_id") == TARGET
    national = F.broadcast(scores.where(is_target).agg(F.avg("score_numeric").alias("national")))
    # One row for each measure that is reported in minutes.
    levels = scores.groupBy("measure_id").agg(F.avg("score_numeric").alias("level")).crossJoin(national)
    scale = F.when(is_target, F.lit(1.0)).when(F.col("level") > 0, F.col("national") / F.col("level"))
    factors = F.broadcast(levels.select("measure_id", scale.alias("scale")))
    scaled = F.col("score_numeric") * F.col("scale")
    own = scores.join(factors, "measure_id").groupBy("facility_id").agg(F.sum(scaled).alias("total"), F.count(scaled).alias("n"))
    total, n = F.coalesce("total", F.lit(0.0)), F.coalesce("n", F.lit(0))
    expected = (total + NATIONAL_WEIGHT * F.col("national")) / (n + NATIONAL_WEIGHT)
    return facilities.select("facility_id").join(own, "facility_id", "left").crossJoin(national).select("facility_id", expected.alias("minutes"))


def forecast_ed_time(facilities: DataFrame, measures: DataFrame) -> DataFrame:
    """Per facility: its latest minutes, those expected for the next period, and a backtest.

    The backtest forecasts the latest minutes from what facilities had reported for periods
    that ended before their latest one began. It stands beside ``previous_minutes``, the
    last time known then, and is NULL where there was none.
    """
    scores = measures.where(F.col("score_numeric").isNotNull()).select("facility_id", "measure_id", "start_date", "end_date", "score_numeric")

    def latest(rows: DataFrame) -> DataFrame:
        return keep_latest(rows.where(F.col("measure_id") == TARGET).drop("measure_id"), ["facility_id"], ["end_date", "start_date"])

    last = latest(scores)
    cut = last.select("facility_id", F.least("start_date", "end_date").alias("cut"))
    history = scores.join(cut, "facility_id").where(F.col("end_date") < F.col("cut")).drop("cut")
    parts = {
        "latest_minutes": last.select("facility_id", F.col("score_numeric").alias("latest_minutes")),
        "forecast_minutes": expected_minutes(facilities, scores).withColumnRenamed("minutes", "forecast_minutes"),
        "previous_minutes": latest(history).select("facility_id", F.col("score_numeric").alias("previous_minutes")),
        "backtest_minutes": expected_minutes(facilities, history).withColumnRenamed("minutes", "backtest"),
    }
    rows = facilities.select("facility_id")
    for part in parts.values():
        rows = rows.join(part, "facility_id", "left")
    backtest = F.when(F.col("previous_minutes").isNotNull(), F.col("backtest"))
    return rows.withColumn("backtest_minutes", backtest).select("facility_id", *parts)
