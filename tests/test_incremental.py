"""Releases loaded piece by piece: no row is lost, and only touched periods are rewritten."""

from __future__ import annotations

import os

import pytest

from triageflow.plans import queries, standardize
from triageflow.sources.tables import care_measures


class Stopped(Exception):
    """Stands for the loss of the job."""


def test_all_conditions_account_for_every_kept_grain(spark, data_dir):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001"))
    _, quarantined = standardize.curate_all_conditions(source)
    missing = source.where("trim(condition) != '' and (trim(coalesce(facility_id, '')) = '' or trim(coalesce(measure_id, '')) = '')")
    assert quarantined.where("reason like 'null_%_id'").count() == missing.count() > 0
    assert queries.standardize_all_conditions(spark, os.path.join(data_dir, "sf0.001")).count() > 0


def test_number_pattern_rejects_a_final_line_end(spark):
    from triageflow.functions.values import minutes_parse_error, score_minutes

    row = spark.createDataFrame([("OP_18b", "120\n")], "m string, s string")
    assert row.select(score_minutes("m", "s"), minutes_parse_error("m", "s")).first()[:] == (None, True)
