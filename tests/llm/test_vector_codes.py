"""Vector codes against plain whole-number distances, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from triageflow.llm import vector_codes as vc

RNG = np.random.default_rng(3)
SCHEMA = "vec_id bigint, embedding array<double>, codes string, error string"


def plain_nearest(parts, entries):
    distances = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e)) for e in entries] for p in parts]
    return [d.index(min(d)) for d in distances], [min(d) for d in distances]


@pytest.mark.parametrize("width", [1, 3, 8, 13])
def test_nearest_entry_equals_plain_distances(width):
    parts, entries = RNG.integers(-9000, 9000, (200, width)), RNG.integers(-9000, 9000, (16, width))
    entries[5] = entries[2]  # a tie goes to the lower number
    parts[0] = entries[5]
    for kind in (np.int64, object):
        found, distance = vc.nearest(parts.astype(kind), entries.astype(kind))
        assert (found.tolist(), distance.tolist()) == plain_nearest(parts, entries)


def test_sequency_order_counts_sign_changes():
    rows = vc.transform(np.eye(8, dtype=np.int64))[vc.sequency_order(8)]
    assert [(np.diff(r) != 0).sum() for r in rows] == list(range(8))


def plain_codes(vectors, parts, entries, rounds):
    whole = [[math.floor(4096 * x) for x in v] for _, v in sorted(vectors)]
    width, codes, errors = len(whole[0]) // parts, [], [0] * len(whole)
    for k in range(parts):
        rows = [v[k * width : (k + 1) * width] for v in whole]
        book = [list(r) for r in rows[:entries]]
        for _ in range(rounds):
            chosen, _ = plain_nearest(rows, book)
            for e in set(chosen):
                mine = [r for r, c in zip(rows, chosen) if c == e]
                book[e] = [sum(column) // len(mine) for column in zip(*mine)]
        chosen, distance = plain_nearest(rows, book)
        codes.append(chosen)
        errors = [a + b for a, b in zip(errors, distance)]
    return [bytes(c) for c in zip(*codes)], [min(e, (1 << 63) - 1) for e in errors]


@pytest.mark.parametrize("scale", [1, 1e6])  # the larger numbers need more than 64 bits
def test_codes_equal_a_plain_version(spark, scale):
    vectors = [(i, (RNG.normal(size=12) * scale).tolist()) for i in range(60)]
    vectors += [(100 + i, vectors[0][1]) for i in range(40)]  # many equal vectors
    table = spark.createDataFrame([(i, v, "own", None) for i, v in vectors], SCHEMA).repartition(3)
    books = vc.learn_codebooks(table, parts=4, entries=5, rounds=3)
    rows = sorted(vc.encode_vectors(table, books).collect())
    assert ([bytes(r["codes"]) for r in rows], [r["error"] for r in rows]) == plain_codes(vectors, 4, 5, 3)


def test_odd_vectors(spark):
    odd = [(1, None), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, [float("-inf"), 0.0]), (None, [0.5, 0.5]), (6, [0.5]), (7, []), (7, [0.25, 0.0])]
    table = spark.createDataFrame([(i, v, None, None) for i, v in odd], SCHEMA)
    kept = vc.usable_vectors(table)
    assert kept.count() == 4
    codes = vc.encode_vectors(kept, vc.learn_codebooks(kept))
    assert codes.columns == ["vec_id", "embedding", "codes", "error"] and codes.count() == 4
    none = table.limit(0)
    assert vc.encode_vectors(none, vc.learn_codebooks(none)).count() == 0
