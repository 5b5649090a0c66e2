"""The model extended to sepsis care and electronic quality measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.functions import plain_decimal
from triageflow.operators.dedup import keep_latest
from triageflow.operators.ranking import grouped_medians, value_positions
from triageflow.plans import star
from triageflow.plans.ingest import ED_CONDITION
from triageflow.sources.versions import TableStore

CONDITIONS = (ED_CONDITION, "Sepsis Care", "Electronic Clinical Quality Measure")
MEASURE_KEY = ["condition", "measure_id"]


def write_quality_model(store: TableStore, measures: DataFrame, facilities: DataFrame) -> None:
    """Dimensions and one fact table for all three conditions; measures are keyed by condition and id."""
    rows = store.read_version(store.stage("quality_measures", measures.where(F.col("condition").isin(*CONDITIONS))))
    fact = store.stage("fct_quality_measures", rows.drop("measure_name").withColumn("date_key", star.date_key(F.col("end_date"))))
    names = rows.groupBy(*MEASURE_KEY).agg(F.min("measure_name").alias("measure_name"))
    store.commit(
        {
            "fct_quality_measures": fact,
            "dim_measure": store.stage("dim_measure", names),
            "dim_date": store.stage("dim_date", star.dim_date(store.read_version(fact))),
            "dim_hospital": store.stage("dim_hospital", star.dim_hospital(facilities)),
        }
    )


def latest_scores(fact: DataFrame, dim_hospital: DataFrame) -> DataFrame:
    """Each facility's latest value of every measure, with the facility's state.

    The latest row counts even if it has no score: an older period never fills in.
    """
    columns = ["facility_id", "end_date", "start_date", "score_available", "score_raw"]
    latest = keep_latest(fact.select(*MEASURE_KEY, *columns), [*MEASURE_KEY, "facility_id"], ["end_date", "start_date"])
    value = F.when(F.col("score_available"), plain_decimal("score_raw"))
    scored = latest.withColumn("value", value).where(F.col("value").isNotNull())
    return scored.join(dim_hospital.select("facility_id", "state"), "facility_id", "left")


def facility_scorecard(rows: DataFrame) -> DataFrame:
    """The latest scores beside the medians of their state and of all facilities."""
    national = grouped_medians(rows, "value", MEASURE_KEY, out="national_median")
    by_state = grouped_medians(rows, "value", [*MEASURE_KEY, "state"], out="state_median").withColumnRenamed("state", "_state")
    same = [rows[k] == by_state[k] for k in MEASURE_KEY] + [rows["state"].eqNullSafe(by_state["_state"])]
    return rows.join(by_state, same).select(rows["*"], "state_median").join(national, MEASURE_KEY).select(
        "condition", "facility_id", "measure_id", "state", "end_date", "value", "state_median", "national_median"
    )


def measure_correlations(scores: DataFrame) -> DataFrame:
    """Spearman rank correlation of every two measures over the facilities that have both.

    A facility has one value for each measure, so its pairs are few. Ranks are taken
    anew for every pair of measures, and equal values share the mean of their ranks.
    All of it works on counts of equal value pairs rather than on facilities.
    """
    sides = [scores.select("facility_id", *[F.col(c).alias(f"{c}_{x}") for c in (*MEASURE_KEY, "value")]) for x in "ab"]
    first, second = (F.struct(*[F.col(f"{c}_{x}").alias(c) for c in MEASURE_KEY]) for x in "ab")
    pair = ["condition_a", "measure_id_a", "condition_b", "measure_id_b"]
    both = sides[0].join(sides[1], "facility_id").where(first < second)
    counted = both.groupBy(*pair, "value_a", "value_b").agg(F.count(F.lit(1)).alias("both"))

    def centred(x: str) -> DataFrame:
        mean_rank = F.col("above") + (F.col("n") + 1) / 2
        at = value_positions(counted, f"value_{x}", pair, weight="both")
        return at.select(*pair, f"value_{x}", (mean_rank - (F.col("total") + 1) / 2).alias(f"rank_{x}"))

    ranked = counted.join(centred("a"), [*pair, "value_a"]).join(centred("b"), [*pair, "value_b"])

    def total(a: str, b: str) -> Column:
        return F.sum(F.col("both") * F.col(a) * F.col(b))

    spread = F.sqrt(total("rank_a", "rank_a")) * F.sqrt(total("rank_b", "rank_b"))
    found = ranked.groupBy(*pair).agg(
        F.sum("both").alias("facilities"), F.when(spread > 0, F.greatest(F.least(total("rank_a", "rank_b") / spread, F.lit(1.0)), F.lit(-1.0))).alias("correlation")
    )
    names = [F.col(c).alias(c.replace("measure_id", "measure")) for c in pair]
    return found.where("facilities >= 2").select(*names, "facilities", "correlation")
