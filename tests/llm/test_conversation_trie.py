"""The prefix trie against a dictionary of prefixes, on chat turns made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from triageflow.llm import conversation_trie as ct

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_trie(rows, further=()):
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*turns, *further}}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(node):
        return [node, *(n for child in children[node] for n in below(child))]

    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), sum(not children[x] for x in below(n)),
         sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(n) if x), sorted(c for c in m if paths[c] == n))
        for n, m in members.items()
    )


def found_trie(trie):
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r["a"], r["b"]].append(r["conv_id"])
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    rows = [(r, [-1 if r[n] is None else r[n] for n in names]) for r in trie.nodes.collect()]
    return sorted((*values, sorted(ends[r["a"], r["b"]])) for r, values in rows)


@pytest.mark.parametrize("piece", [2, ct.PIECE])
@pytest.mark.parametrize("hot_share", [3, ct.HOT_SHARE])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, piece, hot_share):
    monkeypatch.setattr(ct, "PIECE", piece)
    monkeypatch.setattr(ct, "HOT_SHARE", hot_share)
    rng = np.random.default_rng(1)
    rows = [(int(c), t, ["user", "bot"][t % 2], "é" * int(rng.integers(0, 3)), "own") for c in range(40) for t in range(int(rng.integers(0, 8)))]
    rows += [(50, 1, None, None, None), (50, None, "user", "x", None), (50, 1, "user", "b", None), (None, 1, "user", "x", None), rows[0]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    more = spark.createDataFrame([(60,), (50,), (None,)], "conv_id bigint")
    assert found_trie(ct.build_trie(table, more)) == plain_trie(rows, [60])


def test_one_conversation_longer_than_a_piece(spark, monkeypatch):
    monkeypatch.setattr(ct, "PIECE", 16)
    rows = [(c, t, "user", "a" if t < 150 else str(c), None) for c in (1, 2) for t in range(200)]
    assert found_trie(ct.build_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(rows)


def test_no_conversations(spark):
    trie = ct.build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def test_slot_table_is_minimal_and_knows_what_it_holds():
    digests = np.unique(np.random.default_rng(2).integers(0, 1 << 63, (5000, 2)).astype(np.uint64), axis=0)
    table = ct.SlotTable(digests[::2])
    assert sorted(table.slots(digests[::2])) == list(range(len(digests[::2])))
    assert (table.slots(digests[1::2]) == -1).all()
