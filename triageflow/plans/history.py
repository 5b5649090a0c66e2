"""The dashboard's headline figures after every release, all computed in one pass.

A facility's latest value of a measure holds from one release until a later one replaces
it. These intervals, rather than a table for each release, are counted into a histogram of
values for each release, and all figures come from the histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions import plain_decimal
from triageflow.operators.ranking import grouped_medians

BASE = "BASE"
RANKED_MEASURE = "OP_18b"
AVERAGES = {"avg_transfer_minutes": "OP_18d", "avg_psychiatric_minutes": "OP_18c", "avg_left_pct": "OP_22"}


def value_intervals(base: DataFrame, valid: DataFrame, steps: DataFrame) -> DataFrame:
    """``measure_id, value, step, until``: one facility's latest value from a step until just before another.

    ``steps`` numbers the releases from 1 on; step 0 is the base extract. The latest row
    has the greatest period, and within a period the newest release row counts.
    """
    wanted = F.col("measure_id").isin(RANKED_MEASURE, *AVERAGES.values())
    value = F.when(F.col("measure_id") == "OP_22", plain_decimal("score_raw")).otherwise(F.col("score_numeric"))

    def best(published: Column, seq: Column) -> Column:
        order = {"e": F.col("end_date"), "s": F.col("start_date"), "p": published.cast("timestamp"), "q": seq.cast("long"), "v": value}
        return F.max(F.struct(*[c.alias(name) for name, c in order.items()])).alias("best")

    keys = ["facility_id", "measure_id", "step"]
    none = F.lit(None)
    found = base.where(wanted).withColumn("step", F.lit(0)).groupBy(*keys).agg(best(none, none))
    found = found.unionByName(valid.where(wanted).join(steps, "release_id").groupBy(*keys).agg(best(F.col("published_at"), F.col("change_seq"))))
    # One row for each release at most: the windows below stay small for any facility.
    by_step = Window.partitionBy("facility_id", "measure_id").orderBy("step")
    return found.select(
        "measure_id", F.max("best").over(by_step).alias("best"), "step", F.lead("step").over(by_step).alias("until")
    ).select("measure_id", F.col("best.v").alias("value"), "step", "until")


def kpi_history(base: DataFrame, valid: DataFrame, releases: DataFrame) -> DataFrame:
    """One row for the base extract and for every release: facilities, median and mean figures after it."""
    # One row per release: a window over them is small at any size.
    steps = releases.select("release_id").distinct().withColumn("step", F.row_number().over(Window.orderBy("release_id")))
    moments = steps.unionByName(releases.sparkSession.createDataFrame([(BASE, 0)], steps.schema))
    held = value_intervals(base, valid, steps).where(F.col("value").isNotNull())
    # Equal values that hold over the same releases are counted before they are spread over them.
    counted = held.groupBy("measure_id", "value", "step", "until").agg(F.count(F.lit(1)).alias("n"))
    last = moments.agg(F.max("step").alias("last"))
    spread = counted.crossJoin(F.broadcast(last)).select(
        "measure_id", "value", "n", F.explode(F.sequence("step", F.coalesce(F.col("until") - 1, F.col("last")))).alias("step")
    )
    per_step = spread.groupBy("step", "measure_id", "value").agg(F.sum("n").alias("n"))
    ranked = F.col("measure_id") == RANKED_MEASURE
    medians = grouped_medians(per_step.where(ranked), "value", ["step"], out="median_minutes", weight="n")

    def mean(measure: str) -> Column:
        mine = F.col("measure_id") == measure
        return F.sum(F.when(mine, F.col("value") * F.col("n"))) / F.sum(F.when(mine, F.col("n")))

    figures = per_step.groupBy("step").agg(
        F.sum(F.when(ranked, F.col("n"))).alias("facilities"), *[mean(m).alias(name) for name, m in AVERAGES.items()]
    )
    return moments.join(figures, "step", "left").join(medians, "step", "left").select(
        "release_id", F.coalesce("facilities", F.lit(0)).cast("long").alias("facilities"), "median_minutes", *AVERAGES
    )
