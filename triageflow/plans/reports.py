"""Dashboard figures and analysis queries over the curated tables and mart.

All figures are unweighted over facilities: sample sizes are text and are
never used as weights. Medians are exact (Spark's ``median`` keeps a
value-to-count map per group, merged from partial aggregates, so a hot group
costs its distinct values, not its rows); the ``*_approx`` queries use
sketches whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions import MINUTE_MEASURES, blank_to_null, normalize_code
from triageflow.operators.dedup import keep_latest
from triageflow.operators.ranking import rank_desc
from triageflow.plans.ingest import ED_CONDITION, filter_condition
from triageflow.plans.star import DEFAULT_RANK_MEASURE, ED_MEASURES
from triageflow.sources.tables import FACILITY_ATTRIBUTES, GRAIN


def kpi_ed_time(mart: DataFrame, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """Each facility's minutes next to the national unweighted average."""
    rows = mart.where(F.col(measure).isNotNull()).select("facility_id", "state", F.col(measure).alias("minutes"))
    national = mart.agg(F.avg(measure).alias("national_avg_minutes"))
    # The national figure is one row: broadcasting it is bounded.
    return rows.crossJoin(F.broadcast(national)).select(
        "facility_id",
        "state",
        "minutes",
        "national_avg_minutes",
        (F.col("minutes") - F.col("national_avg_minutes")).alias("diff_minutes"),
    )


def facility_average(mart: DataFrame, column: str, out: str = "avg_minutes") -> DataFrame:
    """One row: facilities with a value and their unweighted mean."""
    return mart.agg(
        F.count(column).cast("long").alias("facilities"),
        F.avg(column).alias(out),
    )


def kpi_transfer_delay(mart: DataFrame) -> DataFrame:
    """Average ED time before transfer across facilities."""
    return facility_average(mart, "op_18d_minutes")


def kpi_psychiatric_delay(mart: DataFrame) -> DataFrame:
    """Average ED time of psychiatric and mental-health patients."""
    return facility_average(mart, "op_18c_minutes")


def kpi_left_before_seen(mart: DataFrame) -> DataFrame:
    """Average percent of patients who left before being seen."""
    return facility_average(mart, "op_22_pct", out="avg_pct")


def top_bottlenecks(mart: DataFrame, n: int = 10, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """Facilities ranked within the top ``n`` nationally and in their state,
    ties at the boundary included."""
    national = mart.where(F.col("national_rank") <= n).select(
        F.lit("NATIONAL").alias("scope"),
        "facility_id",
        "facility_name",
        F.col(measure).alias("minutes"),
        F.col("national_rank").alias("rank"),
    )
    in_state = mart.where(F.col("state").isNotNull() & (F.col("state_rank") <= n)).select(
        F.col("state").alias("scope"),
        "facility_id",
        "facility_name",
        F.col(measure).alias("minutes"),
        F.col("state_rank").alias("rank"),
    )
    return national.unionByName(in_state)


def state_comparison(mart: DataFrame, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """Per state: facilities, mean, median and maximum minutes, and the order
    of states by median (1 + states with a strictly larger median)."""
    per_state = (
        mart.where(F.col(measure).isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).cast("long").alias("facilities"),
            F.avg(measure).alias("avg_minutes"),
            F.median(measure).cast("double").alias("median_minutes"),
            F.max(measure).cast("double").alias("max_minutes"),
        )
    )
    # One row per state: a window over them is small at any size.
    order = F.rank().over(Window.orderBy(F.col("median_minutes").desc()))
    return per_state.withColumn("state_order", order.cast("long"))


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per mart column, how many facilities got, lost, changed or kept their value between two versions.

    A facility that one version lacks counts as NULL in every column there. All
    columns are counted in one pass over the joined versions.
    """
    old, new = (df.select(*[F.col(c).alias(f"{tag}_{c}") for c in before.columns]) for df, tag in ((before, "b"), (after, "a")))
    counts, rows = [], []
    for c in before.columns:
        b, a = F.col(f"b_{c}"), F.col(f"a_{c}")
        kinds = {"added": b.isNull() & a.isNotNull(), "removed": b.isNotNull() & a.isNull(), "changed": b != a, "unchanged": b.eqNullSafe(a)}
        counts += [F.count_if(found).alias(f"{kind}_{c}") for kind, found in kinds.items()]
        rows.append(F.struct(F.lit(c).alias("column_name"), *[F.col(f"{kind}_{c}").alias(kind) for kind in kinds]))
    both = old.join(new, F.col("b_facility_id") == F.col("a_facility_id"), "full")
    return both.agg(*counts).select(F.inline(F.array(*rows)))


def volume_mix(mart: DataFrame) -> DataFrame:
    """Count and share of facilities per ED volume band."""
    banded = mart.where(F.col("ed_volume").isNotNull())
    counts = banded.groupBy(F.col("ed_volume").alias("band")).agg(F.count(F.lit(1)).cast("long").alias("facilities"))
    total = banded.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "band", "facilities", (F.col("facilities") / F.col("_total")).alias("share")
    )


def national_median(mart: DataFrame, measure: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """Facilities with a value and the exact median of the values."""
    return mart.agg(
        F.count(measure).cast("long").alias("facilities"),
        F.median(measure).cast("double").alias("median_minutes"),
    )


def _approx_median(column: str | F.Column, accuracy: int = 10000) -> F.Column:
    # The smallest value reaching half the rows, and the next one: their mean
    # is the exact median whenever the sketch is exact, and within the
    # sketch's rank error otherwise.
    both = F.percentile_approx(column, F.array(F.lit(0.5), F.lit(0.5 + 1e-9)), accuracy)
    return ((both[0] + both[1]) / 2).cast("double")


def national_median_approx(mart: DataFrame, measure: str = DEFAULT_RANK_MEASURE, accuracy: int = 10000) -> DataFrame:
    """Exact facility count and a sketch-based median (bounded memory)."""
    return mart.agg(
        F.count(measure).cast("long").alias("facilities"),
        _approx_median(measure, accuracy).alias("median_minutes"),
    )


def state_quantiles_approx(mart: DataFrame, measure: str = DEFAULT_RANK_MEASURE, accuracy: int = 10000) -> DataFrame:
    """Per state: exact count, sketch-based 50th and 90th percentiles."""
    q = F.percentile_approx(measure, F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        mart.where(F.col(measure).isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).cast("long").alias("facilities"), q.alias("_q"))
        .select(
            "state",
            "facilities",
            F.col("_q")[0].cast("double").alias("p50_minutes"),
            F.col("_q")[1].cast("double").alias("p90_minutes"),
        )
    )


def distinct_facilities_approx(source: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Per normalized state: estimated number of distinct facility ids.

    One scan fills a sketch of at most 2**``lg_buckets`` buckets per state,
    merged from partial aggregates. It stores small sets as they are, so
    counts of some hundreds are exact and larger ones are within about 2%.
    """
    ed = filter_condition(source).where(F.col("facility_id").isNotNull())
    state = F.nullif(normalize_code("state"), F.lit("")).alias("state")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("facility_id", F.lit(lg_buckets)))
    return ed.groupBy(state).agg(estimate.cast("double").alias("estimated_facilities"))


def measure_coverage(measures: DataFrame) -> DataFrame:
    """Per measure and period: reporting facilities and available scores."""
    return (
        measures.groupBy("measure_id", "start_date", "end_date")
        .agg(
            F.count(F.lit(1)).cast("long").alias("facilities"),
            F.count_if(F.col("score_available")).cast("long").alias("available"),
        )
        .withColumn("available_share", F.col("available") / F.col("facilities"))
    )


def facility_time_trend(measures: DataFrame) -> DataFrame:
    """Minutes per period next to the facility's previous period.

    The window is partitioned by facility and measure: after grain
    deduplication each partition holds one row per reporting period, so even
    the largest facility's partition is bounded by the number of periods.
    """
    rows = measures.where(F.col("measure_id").isin(*MINUTE_MEASURES))
    w = Window.partitionBy("facility_id", "measure_id").orderBy("end_date", "start_date")
    prev = F.lag("score_numeric").over(w)
    return rows.select(
        *GRAIN,
        F.col("score_numeric").alias("minutes"),
        prev.alias("previous_minutes"),
        (F.col("score_numeric") - prev).alias("change_minutes"),
    )


def state_period_trend(measures: DataFrame, dim_h: DataFrame, measure_id: str = "OP_18b") -> DataFrame:
    """Per state and period: facilities, median and mean minutes."""
    rows = measures.where((F.col("measure_id") == measure_id) & F.col("score_numeric").isNotNull())
    with_state = rows.join(dim_h.select("facility_id", "state"), "facility_id", "left")
    return with_state.groupBy("state", "start_date", "end_date").agg(
        F.count(F.lit(1)).cast("long").alias("facilities"),
        F.median("score_numeric").cast("double").alias("median_minutes"),
        F.avg("score_numeric").alias("avg_minutes"),
    )


def state_rank_stability(measures: DataFrame, dim_h: DataFrame, measure_id: str = "OP_18b") -> DataFrame:
    """Per state and period: facilities ranked in it and in the period before, and
    how many of them changed rank or moved towards the longest time."""
    period, before = ["start_date", "end_date"], ["previous_start_date", "previous_end_date"]
    rows = measures.where((F.col("measure_id") == measure_id) & F.col("score_numeric").isNotNull())
    rows = rows.select("facility_id", *period, "score_numeric").join(dim_h.select("facility_id", "state"), "facility_id", "left")
    ranked = rank_desc(rows, "score_numeric", ["state", *period])
    # One row per reporting period: a window over them is small at any size.
    order = Window.orderBy("end_date", "start_date")
    periods = rows.select(*period).distinct().select(*period, *[F.lag(c).over(order).alias(b) for c, b in zip(period, before, strict=True)])
    earlier = ranked.select("facility_id", *[F.col(c).alias(b) for c, b in zip(period, before, strict=True)], F.col("rank").alias("previous_rank"))
    both = ranked.join(periods, period).join(earlier, ["facility_id", *before])
    return both.groupBy("state", *period, *before).agg(
        F.count(F.lit(1)).alias("facilities"),
        F.count_if(F.col("rank") != F.col("previous_rank")).alias("changed"),
        F.count_if(F.col("rank") < F.col("previous_rank")).alias("worsened"),
    )


def footnote_frequency(measures: DataFrame) -> DataFrame:
    """Per footnote code: curated rows carrying it and distinct facilities."""
    codes = F.array_distinct(
        F.filter(F.transform(F.split(F.col("footnote"), ","), lambda x: F.trim(x)), lambda x: x != F.lit(""))
    )
    exploded = measures.where(F.col("footnote").isNotNull()).select(
        "facility_id", F.explode(codes).alias("code")
    )
    return exploded.groupBy("code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("facility_id").cast("long").alias("facilities"),
    )


def missing_ed_measures(dim_h: DataFrame, fact: DataFrame) -> DataFrame:
    """Per facility: how many ED measures have an available latest score and
    which ones do not (ascending ids)."""
    aggs = [
        F.max(
            F.when(
                F.col("measure_id") == F.lit(m),
                F.struct(F.col("end_date").alias("e"), F.col("start_date").alias("s"), F.col("score_available").alias("a")),
            )
        ).alias(f"_m{i}")
        for i, m in enumerate(ED_MEASURES)
    ]
    latest = fact.where(F.col("measure_id").isin(*ED_MEASURES)).groupBy("facility_id").agg(*aggs)
    joined = dim_h.select("facility_id").join(latest, "facility_id", "left")
    reported = [F.coalesce(F.col(f"_m{i}.a"), F.lit(False)) for i in range(len(ED_MEASURES))]
    return joined.select(
        "facility_id",
        sum(r.cast("long") for r in reported).cast("long").alias("reported"),
        F.array_compact(
            F.array(*[F.when(~r, F.lit(m)) for r, m in zip(reported, ED_MEASURES, strict=True)])
        ).alias("missing"),
    )


def conflicting_facility_attributes(source: DataFrame) -> DataFrame:
    """Facilities whose attribute values disagree across their ED rows."""
    ed = filter_condition(source).select(*[blank_to_null(c).alias(c) for c in ["facility_id", *FACILITY_ATTRIBUTES]])
    ed = ed.where(F.col("facility_id").isNotNull())
    # Distinct counts multiply their input rows, so equal rows are merged before.
    ed = ed.groupBy("facility_id", *FACILITY_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("rows")]
    for i, c in enumerate(FACILITY_ATTRIBUTES):
        distinct = F.count_distinct(c) + F.max(F.col(c).isNull()).cast("long")
        aggs.append(distinct.alias(f"_d{i}"))
    per_facility = ed.groupBy("facility_id").agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("attribute"), F.col(f"_d{i}").cast("long").alias("distinct_values"))
            for i, c in enumerate(FACILITY_ATTRIBUTES)
        ]
    )
    return (
        per_facility.select("facility_id", F.col("rows").cast("long").alias("rows"), F.explode(pairs).alias("p"))
        .where(F.col("p.distinct_values") > 1)
        .select("facility_id", "p.attribute", "p.distinct_values", "rows")
    )


def conflicting_scores(landing_measures: DataFrame) -> DataFrame:
    """Text grains delivered more than once with different scores."""
    per_grain = landing_measures.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        (F.count_distinct("score") + F.max(F.col("score").isNull()).cast("long")).cast("long").alias("distinct_scores"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return per_grain.where(F.col("distinct_scores") > 1)


def condition_overview(all_measures: DataFrame) -> DataFrame:
    """Per condition and measure: the latest period's coverage and median minutes."""
    latest = keep_latest(
        all_measures.select("condition", "facility_id", "measure_id", "end_date", "start_date", "score_available", "score_numeric"),
        ["condition", "facility_id", "measure_id"],
        ["end_date", "start_date"],
    )
    minutes = F.when(F.col("measure_id").isin(*MINUTE_MEASURES), F.col("score_numeric"))
    return (
        latest.groupBy("condition", "measure_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("facilities"),
            F.count_if(F.col("score_available")).cast("long").alias("available"),
            F.median(minutes).cast("double").alias("median_minutes"),
        )
        .select(
            "condition",
            "measure_id",
            "facilities",
            "available",
            (F.col("available") / F.col("facilities")).alias("available_share"),
            "median_minutes",
        )
    )


__all__ = [
    "ED_CONDITION",
    "condition_overview",
    "conflicting_facility_attributes",
    "conflicting_scores",
    "distinct_facilities_approx",
    "facility_average",
    "facility_time_trend",
    "footnote_frequency",
    "kpi_ed_time",
    "kpi_left_before_seen",
    "kpi_psychiatric_delay",
    "kpi_transfer_delay",
    "mart_changes",
    "measure_coverage",
    "missing_ed_measures",
    "national_median",
    "national_median_approx",
    "state_comparison",
    "state_period_trend",
    "state_rank_stability",
    "state_quantiles_approx",
    "top_bottlenecks",
    "volume_mix",
]


# Predictors of the arrival-to-departure time, in order of preference.
IMPUTE_PREDICTORS = ["op_18a_minutes", "op_18d_minutes", "op_18c_minutes"]


def impute_ed_time(mart: DataFrame, target: str = DEFAULT_RANK_MEASURE) -> DataFrame:
    """Fill a facility's missing ``target`` minutes from its other measures.

    For each predictor (all-patient, transfer and psychiatric ED times) a
    ratio ``target / predictor`` is fitted as the (sketched) median over facilities
    that report both, per ED volume band (a band without such facilities uses the
    national ratio). A facility without ``target`` gets its first available
    predictor times that ratio; with no predictor, the median ``target`` of
    its state, else the national median. Observed values are kept as they
    are. Returns ``facility_id, state, ed_volume, <target>, imputed_minutes,
    method``.
    """
    def ratio(p: str) -> F.Column:
        both = F.col(target).isNotNull() & F.col(p).isNotNull() & (F.col(p) > 0)
        return F.when(both, F.col(target) / F.col(p))

    # One aggregation per grouping: per volume band, per state, national.
    by_band = mart.groupBy(F.col("ed_volume").alias("_band")).agg(
        *[_approx_median(ratio(p)).alias(f"_r_{p}") for p in IMPUTE_PREDICTORS]
    )
    by_state = mart.groupBy(F.col("state").alias("_state")).agg(F.median(target).alias("_state_med"))
    national = mart.agg(
        *[_approx_median(ratio(p)).alias(f"_n_{p}") for p in IMPUTE_PREDICTORS], F.median(target).alias("_nat_med")
    )
    rows = mart.select("facility_id", "state", "ed_volume", target, *IMPUTE_PREDICTORS)
    rows = rows.join(by_band, rows["ed_volume"].eqNullSafe(by_band["_band"]), "left").drop("_band")
    rows = rows.join(by_state, rows["state"].eqNullSafe(by_state["_state"]), "left").drop("_state")
    # The national figures are one row: broadcasting them is bounded.
    rows = rows.crossJoin(F.broadcast(national))

    estimate = F.lit(None).cast("double")
    method = F.lit(None).cast("string")
    for p in reversed(IMPUTE_PREDICTORS):
        r = F.coalesce(F.col(f"_r_{p}"), F.col(f"_n_{p}"))
        usable = F.col(p).isNotNull() & r.isNotNull()
        estimate = F.when(usable, F.col(p) * r).otherwise(estimate)
        method = F.when(usable, F.lit(f"ratio_{p}")).otherwise(method)
    estimate = F.coalesce(estimate, F.col("_state_med"), F.col("_nat_med"))
    method = F.coalesce(
        method,
        F.when(F.col("_state_med").isNotNull(), F.lit("state_median")),
        F.when(F.col("_nat_med").isNotNull(), F.lit("national_median")),
    )
    observed = F.col(target).isNotNull()
    return rows.select(
        "facility_id",
        "state",
        "ed_volume",
        target,
        F.when(observed, F.col(target)).otherwise(estimate).cast("double").alias("imputed_minutes"),
        F.when(observed, F.lit("observed")).otherwise(method).alias("method"),
    )
