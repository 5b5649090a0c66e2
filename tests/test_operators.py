"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from triageflow.operators.dedup import keep_latest, keep_smallest
from triageflow.operators.quality import ValidationError, duplicate_key_stats, enforce, gate_report
from triageflow.operators.ranking import order_bucket, rank_desc


def _null_safe(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_null_safe)


def _brute_smallest(rows, key_idx, order_idx):
    best = {}
    for r in rows:
        k = tuple(r[i] for i in key_idx)
        sort_key = tuple((r[i] is None, r[i] or "") for i in order_idx)
        if k not in best or sort_key < best[k][0]:
            best[k] = (sort_key, r)
    return sorted((v[1] for v in best.values()), key=_null_safe)


def test_keep_smallest_matches_brute_force_and_ignores_partitioning(spark):
    rnd = random.Random(7)
    vals = [None, "", "a", "b", "B", "é", "a "]
    rows = [(rnd.choice(["k1", "k2", None]), rnd.choice(vals), rnd.choice(vals)) for _ in range(300)]
    rows += [("hot", rnd.choice(vals), rnd.choice(vals)) for _ in range(300)]  # one key with half the rows
    df = spark.createDataFrame(rows, "k string, a string, b string")
    expected = _brute_smallest(rows, [0], [1, 2])
    for parts in (1, 3, 11):
        got = _rows(keep_smallest(df.repartition(parts), ["k"], ["a", "b"]))
        assert got == expected
    once = keep_smallest(df, ["k"], ["a", "b"])
    assert _rows(keep_smallest(once, ["k"], ["a", "b"])) == _rows(once)


def test_keep_latest_prefers_dated_rows(spark):
    df = spark.createDataFrame(
        [("f", None, "x"), ("f", "2024-01-01", "y"), ("f", "2023-01-01", "z"), ("g", None, "w")],
        "k string, d string, v string",
    )
    assert _rows(keep_latest(df, ["k"], ["d"])) == [("f", "2024-01-01", "y"), ("g", None, "w")]


def test_rank_example(spark):
    df = spark.createDataFrame([("a", 300.0), ("b", 300.0), ("c", 200.0), ("d", None)], "id string, v double")
    got = dict((r["id"], r["rank"]) for r in rank_desc(df, "v").collect())
    assert got == {"a": 1, "b": 1, "c": 3, "d": None}


def test_rank_matches_brute_force_within_groups(spark):
    rnd = random.Random(3)
    pool = [0.0, -0.0, 1.5, 2.0, 2.0000001, 1e9, -3.25, 1e-300, 163.0, 299.0, None]
    rows = [(i, rnd.choice(["S1", "S2", None]), rnd.choice(pool)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    got = {r["id"]: r["rank"] for r in rank_desc(df, "v", partition=["g"]).collect()}
    for i, g, v in rows:
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 is not None and v2 > v)


def test_order_bucket_is_monotone(spark):
    vals = sorted({0.0, 1.0, 2.0, 3.9999, 4.0, 4.0000001, 1e-12, 7e300, -1.0, -2.0, -1e-9, 0.5, 255.99, 256.0})
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    buckets = [r[0] for r in df.orderBy("v").select(order_bucket(F.col("v"))).collect()]
    assert buckets == sorted(buckets)


def test_duplicate_key_stats_counts_groups_and_surplus(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    r = duplicate_key_stats(df, ["k"]).collect()[0]
    assert (r["duplicate_keys"], r["surplus_rows"]) == (2, 3)


def test_gates_raise_naming_extract(spark):
    empty = spark.createDataFrame([], "k string")
    with pytest.raises(ValidationError, match="'t1'.*empty"):
        enforce(gate_report(empty, "t1", ["k"], True))
    nulls = spark.createDataFrame([("a",), (None,)], "k string")
    with pytest.raises(ValidationError, match="null_key:k"):
        enforce(gate_report(nulls, "t2", ["k"], True))
    dups = spark.createDataFrame([("a",), ("a",)], "k string")
    with pytest.raises(ValidationError, match="duplicate_keys"):
        enforce(gate_report(dups, "t3", ["k"], True))
    enforce(gate_report(dups, "t4", ["k"], False))  # landing gates allow repeats


def test_attribute_history_does_not_depend_on_slice_width(spark, data_dir):
    import os

    from triageflow.plans.releases import facility_attribute_history
    from triageflow.sources.tables import measure_releases

    rel = measure_releases(spark, os.path.join(data_dir, "odd"))
    widths = [1, 60, 3600, 10**9]
    results = [_rows(facility_attribute_history(rel, chunk_seconds=w)) for w in widths]
    assert all(r == results[0] for r in results[1:])


def test_overall_and_within_ranks_match_separate_ranks(spark):
    from triageflow.operators.ranking import rank_overall_and_within

    rnd = random.Random(11)
    rows = [(i, rnd.choice(["A", "B", None]), rnd.choice([None, 1.0, 2.0, 2.0, 5.5, 300.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    both = _rows(rank_overall_and_within(df, "v", "g", "n", "w"))
    sep = rank_desc(rank_desc(df, "v", out="n"), "v", partition=["g"], out="w")
    assert both == _rows(sep)
