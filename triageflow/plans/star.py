"""Star schema and the control-tower mart.

Dimensions (facility, measure, reporting period), the measure fact, the
facility-grain pivot of each key ED measure's latest period, and the mart
with national and in-state bottleneck ranks.

Scale notes:

- The fact's ``date_key`` is a pure function of ``end_date``, and every
  curated period is in ``dim_date`` by construction, so the fact computes the
  key inline instead of joining the period dimension: same rows, no join.
- The pivot is a single ``groupBy(facility_id)`` whose aggregates are
  ``max(struct(end_date, start_date, value))`` per measure: partial
  aggregation on the map side, one shuffle, no per-measure joins.
- Ranks come from :mod:`triageflow.operators.ranking`, never from a
  whole-table window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.functions import plain_decimal
from triageflow.operators.ranking import rank_desc, rank_overall_and_within
from triageflow.plans.standardize import Curated
from triageflow.sources.tables import CURATED_FACILITY_COLUMNS, CURATED_MEASURE_COLUMNS, GRAIN

# Category of each ED measure id (exact, case-sensitive); other ids get NULL.
MEASURE_CATEGORIES = {
    "EDV": "Volume",
    "OP_18a": "Time-Based (Minutes)",
    "OP_18b": "Time-Based (Minutes)",
    "OP_18c": "Time-Based (Minutes)",
    "OP_18d": "Time-Based (Minutes)",
    "OP_22": "Rate",
    "OP_23": "Process Compliance",
}

# The ED measures a facility is expected to report, ascending by code point.
ED_MEASURES = ["EDV", "OP_18a", "OP_18b", "OP_18c", "OP_18d", "OP_22", "OP_23"]

DEFAULT_RANK_MEASURE = "op_18b_minutes"


@dataclass(frozen=True)
class PivotColumn:
    """A mart column: the latest period's value of one measure."""

    name: str
    measure_id: str
    kind: str  # "raw" (score text), "minutes" (score_numeric), "number" (score text read as a decimal)


PIVOT_COLUMNS = [
    PivotColumn("ed_volume", "EDV", "raw"),
    PivotColumn("op_18a_minutes", "OP_18a", "minutes"),
    PivotColumn("op_18b_minutes", "OP_18b", "minutes"),
    PivotColumn("op_18c_minutes", "OP_18c", "minutes"),
    PivotColumn("op_18d_minutes", "OP_18d", "minutes"),
    PivotColumn("op_22_pct", "OP_22", "number"),
    PivotColumn("op_23_pct", "OP_23", "number"),
]

MART_COLUMNS = CURATED_FACILITY_COLUMNS + [p.name for p in PIVOT_COLUMNS] + ["national_rank", "state_rank"]


def staging_views(spark: SparkSession, curated: Curated) -> tuple[DataFrame, DataFrame]:
    """Register ``stg_hospital`` and ``stg_ed_throughput`` (identity renames)
    and return them as read through their names."""
    curated.facilities.select(*CURATED_FACILITY_COLUMNS).createOrReplaceTempView("stg_hospital")
    curated.measures.select(*CURATED_MEASURE_COLUMNS).createOrReplaceTempView("stg_ed_throughput")
    return spark.table("stg_hospital"), spark.table("stg_ed_throughput")


def dim_hospital(stg_hospital: DataFrame) -> DataFrame:
    """One row per facility with its cleaned attributes."""
    return stg_hospital.select(*CURATED_FACILITY_COLUMNS)


def measure_category(measure_id: Column) -> Column:
    expr = None
    for mid, cat in MEASURE_CATEGORIES.items():
        expr = (F.when if expr is None else expr.when)(measure_id == F.lit(mid), F.lit(cat))
    return expr


def dim_measure(measures: DataFrame) -> DataFrame:
    """One row per measure id: smallest non-NULL name and the category."""
    return (
        measures.groupBy("measure_id")
        .agg(F.min("measure_name").alias("measure_name"))
        .select("measure_id", "measure_name", measure_category(F.col("measure_id")).alias("measure_category"))
    )


def date_key(end_date: Column) -> Column:
    """``yyyymmdd`` of the period's end date as a bigint, e.g. 20241231."""
    return (F.year(end_date) * 10000 + F.month(end_date) * 100 + F.dayofmonth(end_date)).cast("long")


def dim_date(measures: DataFrame) -> DataFrame:
    """One row per distinct reporting period with its surrogate key."""
    periods = measures.select("start_date", "end_date").distinct()
    return periods.select("start_date", "end_date", date_key(F.col("end_date")).alias("date_key"))


FACT_COLUMNS = GRAIN + ["date_key", "score_numeric", "score_raw", "score_available", "sample_size", "footnote"]


def fact_measures(measures: DataFrame) -> DataFrame:
    """One row per curated measure row with its period's ``date_key``."""
    return measures.select(
        *GRAIN,
        date_key(F.col("end_date")).alias("date_key"),
        "score_numeric",
        "score_raw",
        "score_available",
        "sample_size",
        "footnote",
    )


def _pivot_value(p: PivotColumn) -> Column:
    if p.kind == "raw":
        return F.col("score_raw")
    if p.kind == "minutes":
        return F.col("score_numeric")
    return plain_decimal(F.col("score_raw"))


def pivot_measures(fact: DataFrame) -> DataFrame:
    """One row per facility: each key measure's latest-period value.

    The latest row is the greatest end date, then start date, and is used even
    when its score is unavailable (an older scored period never fills in).
    """
    aggs = [
        F.max(
            F.when(
                F.col("measure_id") == F.lit(p.measure_id),
                F.struct(
                    F.col("end_date").alias("e"),
                    F.col("start_date").alias("s"),
                    _pivot_value(p).alias("v"),
                ),
            )
        ).alias(p.name)
        for p in PIVOT_COLUMNS
    ]
    wide = fact.groupBy("facility_id").agg(*aggs)
    return wide.select(
        "facility_id",
        *[F.col(f"{p.name}.v").cast("string" if p.kind == "raw" else "double").alias(p.name) for p in PIVOT_COLUMNS],
    )


def rank_national(pivot: DataFrame, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """``facility_id, <measure>, national_rank`` for every facility of the pivot."""
    return rank_desc(pivot.select("facility_id", measure), measure, out="national_rank")


def rank_in_state(pivot: DataFrame, dim_h: DataFrame, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """``facility_id, state, <measure>, state_rank``; NULL state is one group."""
    with_state = pivot.select("facility_id", measure).join(
        dim_h.select("facility_id", "state"), "facility_id", "left"
    )
    ranked = rank_desc(with_state, measure, partition=["state"], out="state_rank")
    return ranked.select("facility_id", "state", measure, "state_rank")


def control_tower_mart(dim_h: DataFrame, pivot: DataFrame, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """One row per facility of the dimension: attributes, pivoted measures,
    national and in-state ranks over the mart's own facilities."""
    wide = dim_h.select(*CURATED_FACILITY_COLUMNS).join(pivot, "facility_id", "left")
    ranked = rank_overall_and_within(wide, measure, "state", "national_rank", "state_rank")
    return ranked.select(*MART_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The modelled layer (lazy DataFrames)."""

    dim_hospital: DataFrame
    dim_measure: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    mart: DataFrame


def build_star(spark: SparkSession, curated: Curated, measure: str = DEFAULT_RANK_MEASURE) -> Star:
    """Staging views, dimensions, fact and mart from the curated tables."""
    stg_h, stg_m = staging_views(spark, curated)
    dh = dim_hospital(stg_h)
    fact = fact_measures(stg_m)
    return Star(
        dim_hospital=dh,
        dim_measure=dim_measure(stg_m),
        dim_date=dim_date(stg_m),
        fact=fact,
        mart=control_tower_mart(dh, pivot_measures(fact), measure),
    )


def write_star(star: Star, root: str) -> None:
    """Write every table of the modelled layer under ``root``, replacing
    earlier output."""
    star.dim_hospital.write.mode("overwrite").parquet(f"{root}/dim_hospital")
    star.dim_measure.write.mode("overwrite").parquet(f"{root}/dim_measure")
    star.dim_date.write.mode("overwrite").parquet(f"{root}/dim_date")
    star.fact.write.mode("overwrite").parquet(f"{root}/fct_ed_throughput")
    star.mart.write.mode("overwrite").parquet(f"{root}/mart_ed_control_tower")


def read_star(spark: SparkSession, root: str) -> Star:
    """The modelled layer as :func:`write_star` wrote it."""
    names = ["dim_hospital", "dim_measure", "dim_date", "fct_ed_throughput", "mart_ed_control_tower"]
    return Star(*[spark.read.parquet(f"{root}/{name}") for name in names])
