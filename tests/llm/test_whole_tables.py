"""Corpus queries on tables written for the tests, and operators on columns named like their own."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from triageflow.llm import byte_network, jaccard_join, line_dedup, repeated_text

RNG = np.random.default_rng(8)


def prose(words: int) -> str:
    return " ".join("".join(RNG.choice(list("abcdefgh"), 5)) for _ in range(words))


def test_unrepeated_text_query_matches_brute_force(spark, tmp_path):
    """All columns, for passages shared by two to thirty documents, overlaps, self-repeats and odd texts."""
    passages, size = [prose(n) for n in (70, 80, 300)], repeated_text.LENGTH
    texts = [f"{prose(30)} {passages[i % 3]} {prose(20)}" for i in range(30)]
    texts += [passages[2][300:1100] + "é", passages[0] * 2, "x" * (size - 1), "x" * size, "y" * (size + 1), "", None, prose(400)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    expected = []
    for doc_id, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((doc_id, len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(tuple(r) for r in repeated_text.unrepeated_text(spark, str(tmp_path)).collect()) == expected


def test_columns_named_like_internal_ones_come_back_unchanged(spark):
    names = ["text_key", "repeated", "_bytes", "own", "gone_id", "kept_key", "set_key", "at"]
    rows = [(i, prose(40), *[f"{n}{i}" for n in names]) for i in range(5)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    for result in (
        line_dedup.drop_repeated_lines(docs),
        jaccard_join.drop_similar(docs),
        byte_network.classify(docs, byte_network.ByteNetwork.start()),
    ):
        assert result.columns[: len(docs.columns)] == docs.columns
        assert sorted(tuple(r)[: len(docs.columns)] for r in result.collect()) == rows
