"""Named queries over a folder of delivered tables.

Each function takes a session and the folder holding the Parquet tables
(``care_measures``, ``measure_releases``, ``extract_files``) and returns a
lazy DataFrame. They compose the operators and plans of this package; the
docstring of each says what it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow import functions as fx
from triageflow.operators.dedup import keep_smallest
from triageflow.plans import checks, forecast, history, ingest, releases, reports, standardize, star
from triageflow.session import workspace
from triageflow.sources.tables import CURATED_MEASURE_COLUMNS, SOURCE_COLUMNS, care_measures, measure_releases


def _curated(spark: SparkSession, folder: str) -> standardize.Curated:
    return standardize.curated_from_source(care_measures(spark, folder))


def _star(spark: SparkSession, folder: str) -> star.Star:
    return star.build_star(spark, _curated(spark, folder))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back."""
    path = f"{workspace(df.sparkSession, 'tables')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _written_curated(spark: SparkSession, folder: str) -> standardize.Curated:
    """The curated tables as written, for queries that use them several times."""
    cur = _curated(spark, folder)
    return standardize.Curated(
        facilities=_written(cur.facilities, "hospital_standardized"),
        measures=_written(cur.measures, "ed_throughput_standardized"),
        quarantined=cur.quarantined,
    )


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    """The mart as written: reports scan it instead of building it again for each reference."""
    return _written(_star(spark, folder).mart, "mart_ed_control_tower")


# ---------------------------------------------------------------- projections


def filter_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows of the Emergency Department condition, compared exactly."""
    return ingest.filter_condition(care_measures(spark, folder))


def extract_measures(spark: SparkSession, folder: str) -> DataFrame:
    """ED rows projected to the nine measure columns, repeats kept."""
    return ingest.extract_measures(care_measures(spark, folder))


def extract_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """One facility reference row per facility id of the ED rows."""
    return ingest.extract_facilities(care_measures(spark, folder))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """ED rows renamed to curated measure column names through an explicit map."""
    return ingest.rename_columns(ingest.filter_condition(care_measures(spark, folder)))


def normalize_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """ED rows with every value trimmed and blanks turned into NULL."""
    return ingest.normalize_blanks(ingest.filter_condition(care_measures(spark, folder)), SOURCE_COLUMNS)


# ------------------------------------------------------------------- scalars


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct facility name next to its space-trimmed form."""
    names = care_measures(spark, folder).select(F.col("facility_name").alias("raw_value")).distinct()
    return names.where(F.col("raw_value").isNotNull()).select("raw_value", fx.trim_spaces("raw_value").alias("trimmed"))


def normalize_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct state value next to its trimmed upper-case code."""
    vals = care_measures(spark, folder).select(F.col("state").alias("raw_value")).distinct()
    return vals.where(F.col("raw_value").isNotNull()).select("raw_value", fx.normalize_code("raw_value").alias("code"))


def pad_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct ZIP code next to its five-character form."""
    vals = care_measures(spark, folder).select(F.col("zip_code").alias("raw_value")).distinct()
    return vals.where(F.col("raw_value").isNotNull()).select("raw_value", fx.pad_zip("raw_value").alias("zip5"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct county and telephone values with UNKNOWN in place of NULL."""
    src = care_measures(spark, folder)
    parts = [
        src.select(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")).distinct()
        for c in ("county_parish", "telephone_number")
    ]
    both = parts[0].unionByName(parts[1])
    return both.select("column_name", "raw_value", fx.fill_default("raw_value").alias("filled"))


def parse_score(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (measure, score) pairs with minutes and a parse-error flag."""
    pairs = care_measures(spark, folder).select("measure_id", "score").distinct()
    return pairs.select(
        "measure_id",
        "score",
        fx.score_minutes("measure_id", "score").alias("score_numeric"),
        fx.minutes_parse_error("measure_id", "score").alias("parse_error"),
    )


def flag_available(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct score values with their availability flag."""
    scores = care_measures(spark, folder).select("score").distinct()
    return scores.select("score", fx.is_available("score").alias("score_available"))


def parse_period_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct period-bound texts with the parsed date and a validity flag."""
    src = care_measures(spark, folder)
    texts = (
        src.select(F.col("start_date").alias("raw_value"))
        .unionByName(src.select(F.col("end_date").alias("raw_value")))
        .where(F.col("raw_value").isNotNull())
        .distinct()
    )
    parsed = fx.parse_mdy_date("raw_value")
    return texts.select("raw_value", parsed.alias("parsed"), parsed.isNotNull().alias("valid"))


# ------------------------------------------------------------------ dedup


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One whole extract row per facility id, chosen by a fixed rule."""
    src = care_measures(spark, folder)
    return keep_smallest(src, ["facility_id"], SOURCE_COLUMNS[1:])


def dedup_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """One whole extract row per facility, measure and period text."""
    src = care_measures(spark, folder)
    keys = ["facility_id", "measure_id", "start_date", "end_date"]
    order = [c for c in SOURCE_COLUMNS if c not in keys]
    return keep_smallest(src, keys, order, spread=True)


# ------------------------------------------------------------ standardize


def standardize_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, renamed facility reference."""
    return _curated(spark, folder).facilities


def standardize_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient typing of the landing measure extract, nothing quarantined."""
    land = ingest.landing(care_measures(spark, folder))
    return standardize.standardize_measures(land.measures)


def standardize_all_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Curated measure rows of every condition, keyed by condition, as written.

    Rows set aside, those without an id included, are written to the quarantine.
    """
    measures, quarantined = standardize.curate_all_conditions(care_measures(spark, folder))
    _written(quarantined, "all_conditions_quarantine")
    return _written(measures, "all_conditions_standardized")


# ------------------------------------------------------------------ quality


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts after each ingestion and standardization step."""
    return checks.stage_row_counts(care_measures(spark, folder))


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landing and curated extract has rows."""
    return checks.check_not_empty(care_measures(spark, folder))


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL key counts of the landing extracts before quarantine."""
    return checks.check_null_keys(care_measures(spark, folder))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate grain keys before and after deduplication."""
    return checks.check_duplicate_keys(care_measures(spark, folder))


def validate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The first failing gate check per extract."""
    return checks.validate_extract(care_measures(spark, folder))


def check_column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-load NOT NULL and width violations of the curated tables."""
    return checks.check_column_constraints(care_measures(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside by the jobs, by reason."""
    return checks.quarantine_report(spark, care_measures(spark, folder))


def conflicting_facility_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities whose attributes disagree across their ED rows."""
    return reports.conflicting_facility_attributes(care_measures(spark, folder))


def conflicting_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Grains delivered more than once with different scores."""
    return reports.conflicting_scores(ingest.landing(care_measures(spark, folder)).measures)


# ------------------------------------------------------------------ star


def staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """``stg_ed_throughput`` as read through its registered name."""
    _, stg_m = star.staging_views(spark, _curated(spark, folder))
    return stg_m


def dim_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Facility dimension."""
    return _star(spark, folder).dim_hospital


def dim_measure(spark: SparkSession, folder: str) -> DataFrame:
    """Measure dimension with categories."""
    return _star(spark, folder).dim_measure


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting-period dimension."""
    return _star(spark, folder).dim_date


def fact_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure fact with the period's date key."""
    return _star(spark, folder).fact


def pivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value of each key ED measure at facility grain."""
    return star.pivot_measures(_star(spark, folder).fact)


def rank_national(spark: SparkSession, folder: str) -> DataFrame:
    """National bottleneck rank by median ED time."""
    return star.rank_national(star.pivot_measures(_star(spark, folder).fact))


def rank_in_state(spark: SparkSession, folder: str) -> DataFrame:
    """In-state bottleneck rank by median ED time."""
    s = _star(spark, folder)
    return star.rank_in_state(star.pivot_measures(s.fact), s.dim_hospital)


def control_tower_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The facility-grain mart with both ranks, written as ``mart_ed_control_tower``."""
    return _mart(spark, folder)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling job's result: the mart built from the curated tables."""
    return _mart(spark, folder)


def test_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness, not-null and relationship tests over the star schema."""
    root = workspace(spark, "star")
    star.write_star(star.build_star(spark, _written_curated(spark, folder)), root)
    return checks.test_star_schema(star.read_star(spark, root))


def missing_ed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per facility, ED measures without an available latest score."""
    s = _star(spark, folder)
    return reports.missing_ed_measures(s.dim_hospital, s.fact)


# ---------------------------------------------------------------- reports


def kpi_ed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Facility ED minutes next to the national average."""
    return reports.kpi_ed_time(_mart(spark, folder))


def kpi_transfer_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Average ED time before transfer."""
    return reports.kpi_transfer_delay(_mart(spark, folder))


def kpi_psychiatric_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Average psychiatric ED time."""
    return reports.kpi_psychiatric_delay(_mart(spark, folder))


def kpi_left_before_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Average percent who left before being seen."""
    return reports.kpi_left_before_seen(_mart(spark, folder))


def top_bottlenecks(spark: SparkSession, folder: str) -> DataFrame:
    """Worst ten facilities nationally and per state, ties included."""
    return reports.top_bottlenecks(_mart(spark, folder))


def state_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """States compared and ordered by median ED time."""
    return reports.state_comparison(_mart(spark, folder))


def volume_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities per ED volume band and their share."""
    return reports.volume_mix(_mart(spark, folder))


def national_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact national median of facility ED times."""
    return reports.national_median(_mart(spark, folder))


def national_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based national median of facility ED times."""
    return reports.national_median_approx(_mart(spark, folder))


def state_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and 90th percentile per state."""
    return reports.state_quantiles_approx(_mart(spark, folder))


def distinct_facilities_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog count of distinct reporting facilities per state."""
    return reports.distinct_facilities_approx(care_measures(spark, folder))


def measure_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting facilities and available scores per measure and period."""
    return reports.measure_coverage(_curated(spark, folder).measures)


def facility_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Period-over-period change of each facility's ED times."""
    return reports.facility_time_trend(_curated(spark, folder).measures)


def state_period_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Median ED time per state and period."""
    cur = _curated(spark, folder)
    return reports.state_period_trend(cur.measures, cur.facilities)


def state_rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities whose in-state rank changed from one reporting period to the next."""
    cur = _written_curated(spark, folder)
    return reports.state_rank_stability(cur.measures, star.dim_hospital(cur.facilities))


def footnote_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each footnote code appears on curated rows."""
    return reports.footnote_frequency(_curated(spark, folder).measures)


def condition_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-period coverage per condition and measure."""
    measures, _ = standardize.curate_all_conditions(care_measures(spark, folder))
    return reports.condition_overview(measures)


# ---------------------------------------------------------------- releases


def _typed_releases(spark: SparkSession, folder: str) -> releases.TypedReleases:
    return releases.type_releases(measure_releases(spark, folder))


def replay_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Per release in order: grains inserted, updated, unchanged; table size."""
    return releases.replay_releases(_curated(spark, folder).measures, _typed_releases(spark, folder).valid)


def kpi_history_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's headline figures for the base extract and after each release."""
    return history.kpi_history(_curated(spark, folder).measures, _typed_releases(spark, folder).valid, measure_releases(spark, folder))


def rank_suspicious_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each release's ED times in the order in which they should be checked."""
    return releases.suspicious_scores(_curated(spark, folder).measures, _typed_releases(spark, folder).valid)


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per release: grains new, changed or the same against the base."""
    return releases.release_changes(_curated(spark, folder).measures, _typed_releases(spark, folder).valid)


def facility_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Dated versions of facility attributes across releases."""
    return releases.facility_attribute_history(measure_releases(spark, folder))


def facility_attribute_conflicts_by_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release rows whose facility attributes differ from the curated facility table."""
    return releases.attribute_conflicts(measure_releases(spark, folder), _curated(spark, folder).facilities)


def measure_release_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each release that the incremental loads set aside, by reason; writes those rows."""
    set_aside = _written(_typed_releases(spark, folder).quarantined, "release_quarantine")
    return releases.quarantine_report(measure_releases(spark, folder), set_aside)


def check_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Merged fact keys with no matching dimension row."""
    cur = _written_curated(spark, folder)
    s = star.build_star(spark, cur)
    merged = _written(releases.merge_releases(cur.measures, _typed_releases(spark, folder).valid), "merged_measures")
    return releases.referential_orphans(merged, s.dim_hospital, s.dim_measure, s.dim_date)


def impute_ed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median ED time for facilities that do not report it."""
    return reports.impute_ed_time(_mart(spark, folder))


def forecast_ed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Median ED time that each facility can expect for its next period, beside a backtest."""
    cur = _written_curated(spark, folder)
    return forecast.forecast_ed_time(cur.facilities, cur.measures)
