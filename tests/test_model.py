"""The versioned model: releases in any portions and order, and exact medians."""

from __future__ import annotations

import os
import statistics
from dataclasses import replace

import numpy as np
import pytest

from triageflow.operators.ranking import grouped_medians


def test_medians_of_groups_one_of_which_is_large(spark):
    rng = np.random.default_rng(4)
    rows = [("large", float(x)) for x in rng.normal(0, 1000, 20_001).round(1)] + [("large", None), (None, 2.0), (None, -3.5), ("none", None)]
    rows += [(f"g{i}", float(x)) for i in range(30) for x in rng.integers(-3, 3, i + 1)]
    found = {r["k"]: r["median"] for r in grouped_medians(spark.createDataFrame(rows, "k string, v double"), "v", ["k"]).collect()}
    groups = {k: [v for g, v in rows if g == k and v is not None] for k, _ in rows}
    assert found == {k: statistics.median(v) for k, v in groups.items() if v}
