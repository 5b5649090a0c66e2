"""Reports on releases and rank changes against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from triageflow.plans import queries, releases
from triageflow.sources.tables import measure_releases


@pytest.fixture
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_attribute_conflicts(spark, folder):
    curated = {r["facility_id"]: r for r in queries.standardize_facilities(spark, folder).collect()}
    expected = Counter()
    for r in releases.release_attributes(measure_releases(spark, folder)).collect():
        if known := curated.get(r["facility_id"]):
            for c in releases.HISTORY_ATTRIBUTES:
                if r[c] != known[c]:
                    expected[r["release_id"], r["facility_id"], c, r[c], known[c]] += 1
    found = queries.facility_attribute_conflicts_by_release(spark, folder).collect()
    assert {tuple(r)[:-1]: r["rows"] for r in found} == expected and len(found) == len(expected) > 0


def test_quarantine_report_has_every_release_and_reason(spark, folder):
    rows = {(r["change_seq"], r["release_id"], r["reason"]) for r in releases.type_releases(measure_releases(spark, folder)).quarantined.collect()}
    expected = Counter(r[1:] for r in rows)
    found = {(r["release_id"], r["reason"]): r["rows"] for r in queries.measure_release_quarantine_report(spark, folder).collect()}
    assert {k: n for k, n in found.items() if n} == expected
    assert len(found) == 5 * measure_releases(spark, folder).select("release_id").distinct().count()


def test_state_rank_stability(spark, folder):
    states = {r["facility_id"]: r["state"] for r in queries.dim_hospital(spark, folder).collect()}
    times = defaultdict(dict)  # period: facility: minutes
    for r in queries.fact_measures(spark, folder).where("measure_id = 'OP_18b' and score_numeric is not null").collect():
        times[r["end_date"], r["start_date"]][r["facility_id"]] = r["score_numeric"]

    def rank(period, facility):
        mine = times[period][facility]
        return 1 + sum(v > mine for f, v in times[period].items() if states.get(f) == states.get(facility))

    expected, order = defaultdict(lambda: [0, 0, 0]), sorted(times)
    for before, now in zip(order, order[1:]):
        for f in times[now].keys() & times[before].keys():
            row, old, new = expected[states.get(f), now[1], now[0], before[1], before[0]], rank(before, f), rank(now, f)
            row[0], row[1], row[2] = row[0] + 1, row[1] + (old != new), row[2] + (new < old)
    found = {tuple(r)[:5]: list(r)[5:] for r in queries.state_rank_stability(spark, folder).collect()}
    assert found == expected and found
