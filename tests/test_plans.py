"""Plan shape: filters reach the Parquet scan and only needed columns are read."""

from __future__ import annotations

import os
import re

from triageflow.plans import ingest, queries, standardize, star
from triageflow.sources.tables import care_measures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_condition_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(queries.extract_measures(spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(condition,Emergency Department)" in plan


def test_single_column_query_reads_one_column(spark, data_dir):
    plan = _plan(queries.trim_text(spark, os.path.join(data_dir, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<facility_name:string>" for s in schemas)


def test_mart_has_no_whole_table_window_over_facilities(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(star.build_star(spark, standardize.curated_from_source(source)).mart)
    specs = re.findall(r"(\w+\([^()]*\)) windowspecdefinition\(([^,]*)", plan)
    assert specs
    for func, first in specs:
        unpartitioned = " DESC" in first or " ASC" in first
        if unpartitioned:
            # Only the bounded per-bucket totals are ranked without partition keys.
            assert "_bn" in func


def test_measure_rows_are_not_sorted_before_they_reach_the_task_of_their_key(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001"))
    for deduped in (standardize.dedup_grain(ingest.extract_measures(source)), standardize.curate_all_conditions(source)[0]):
        assert "Sort" not in _plan(deduped).split("Exchange")[-1]


def test_only_chosen_facility_rows_are_cleaned(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001"))
    for facilities in (ingest.landing(source).facilities, ingest.unquarantined_facilities(source)):
        compared = _plan(facilities).split("Exchange")[-1]
        assert "trim(facility_id" in compared and "trim(facility_name" not in compared


def test_repeated_facility_rows_are_merged_before_any_are_sorted(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001"))
    for facilities in (ingest.extract_facilities(source), ingest.landing(source).facilities, ingest.unquarantined_facilities(source)):
        first_step = _plan(facilities).split("Exchange")[-1]
        assert "HashAggregate" in first_step and "Sort" not in first_step


def test_dates_are_parsed_once_for_each_row(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(standardize.typed_measures(ingest.extract_measures(source)))
    assert plan.count("as date)") == 2
