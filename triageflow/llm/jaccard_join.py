"""Similarity join of documents on their sets of five-word shingles.

Texts with the same set of shingles are one class from the start. Classes are
summarised by MinHash values in bands; the numbers of bands and rows follow from
the similarity and the recall asked for. Classes that share a band are candidates,
and candidates are compared on their full shingle sets. Pairs are counted inside
the tasks that compare them and never written out, however large a group is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm.common import documents, own_column, set_apart, settle
from triageflow.llm.decontaminate import hash_words, mix, split_words

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 100
BLOCK_SETS = 1000  # candidates compared in one task: so many sets on each side,
BLOCK_SHINGLES = 1_000_000  # or so many shingles


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find ``recall`` of the pairs at ``similarity``."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of five consecutive words; a shorter text is one shingle, an empty one has none."""
    words = hash_words(split_words(text))
    count = max(len(words) - SHINGLE + 1, min(len(words), 1))
    total = np.zeros(count, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        total = mix(total + words[k : k + count], k + 1)
    return np.unique(total)


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per set and band; the sets must not be empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets])[:-1]
    multipliers = np.random.default_rng(3).integers(1, 1 << 62, bands * rows).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    found = np.zeros((len(sets), bands), np.uint64)
    for k, factor in enumerate(multipliers):
        smallest = np.minimum.reduceat(((flat * factor) >> np.uint64(32)).astype(np.uint32), starts)
        found[:, k // rows] = mix(found[:, k // rows] + smallest, k + 1)
    return found


def sign(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, text_key, the class key of the shingle set, its size, and its band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingle_set(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in part.column("text")]
                filled = [s for s in sets if len(s)]
                hashes = iter(band_hashes(filled, bands, rows).view(np.int64)) if filled else iter([])
                made = {
                    "set_key": pa.array([md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "bands": pa.array([next(hashes) if len(s) else None for s in sets], pa.list_(pa.int64())),
                }
                part = part.drop_columns(["text"])
                for name, column in made.items():
                    part = part.append_column(name, column)
                yield part

    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(
        run, f"doc_id {id_type}, text_key bigint, set_key binary, n_shingles bigint, bands array<bigint>"
    )


def connect(edges: DataFrame, purpose: str) -> DataFrame:
    """node and the smallest node it is connected with, for edges ``a``-``b``.

    Every round points the neighbours of a node at the smallest of them, first
    upwards and then downwards, until nothing changes. A node never gathers its
    neighbours in one task: minima are partial aggregates.
    """
    now = settle(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), purpose)
    before, step = None, 0
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        up = both.join(smallest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        up = settle(up.where("a != b"), f"{purpose}_up_{step}")
        smallest = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(smallest, "a").select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
        now = settle(down.select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).where("a != b").distinct(), f"{purpose}_{step}")


def compare_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets reach the Jaccard similarity: a square of booleans, false on the diagonal."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set alone is in no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, [first, first + width]))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[at], column[at] - first] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def _compare(similarity: float):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").reset_index(drop=True)
        linked = compare_sets([np.asarray(s).view(np.uint64) for s in group["shingles"]], similarity)
        side, copies = group["side"].to_numpy(), group["copies"].to_numpy()
        if group["left"].iat[0] != group["right"].iat[0]:
            linked &= side[:, None] != side  # pairs of one side are counted in that side's own task
        label = np.arange(len(group))
        while True:  # the smallest row that each row is connected with
            near = np.where(linked, label, len(group)).min(axis=1, initial=len(group))
            new = np.minimum(label, near)
            new = new[new]
            if (new == label).all():
                break
            label = new
        return pd.DataFrame(
            {"set_key": group["set_key"], "root": group["set_key"].to_numpy()[label], "links": (linked * copies).sum(axis=1)}
        )

    return run


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: doc_id, text_key, class_id, copy_of, n_links.

    ``class_id`` is the smallest id among all documents connected by links,
    ``copy_of`` the smallest among those with the same shingles, and ``n_links``
    the number of other documents at the similarity or above. A text without
    words has no links and is a class of its own.
    """
    signed = settle(sign(docs, *choose_bands(similarity, recall)), "signatures")
    sets = signed.where(F.col("set_key").isNotNull())
    classes = settle(
        sets.groupBy("set_key").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"),
            F.min("doc_id").alias("copy_of"),
            F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        ),
        "classes",
    )
    banded = classes.select("set_key", F.posexplode("bands").alias("band", "hash"))
    leaders = banded.groupBy("band", "hash").agg(F.min("set_key").alias("leader"), F.count(F.lit(1)).alias("n"))
    meets = banded.join(leaders.where("n > 1").drop("n"), ["band", "hash"])
    groups = connect(meets.select(F.col("set_key").alias("a"), F.col("leader").alias("b")), "candidates")
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = classes.drop("bands").join(groups, F.col("set_key") == F.col("node")).drop("node")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = members.join(sizes, "component").withColumn("side", F.pmod(F.xxhash64("set_key"), F.col("blocks")))

    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), F.col("text").cast("string").alias("text"))
    chosen = members.join(texts, F.col("first.doc_id").eqNullSafe(F.col("id")) & (F.col("first.text_key") == F.col("key")))

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_buffer().to_pybytes()).view(np.int64) for t in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(found, pa.list_(pa.int64())))

    wanted = chosen.select("component", "set_key", "copies", "blocks", "side", "text").mapInArrow(
        add_shingles, "component binary, set_key binary, copies bigint, blocks bigint, side bigint, shingles array<bigint>"
    )
    # A large group is dealt out as pairs of blocks, each compared in a task of its own.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = wanted.withColumn("other", others).select(
        "component", "set_key", "copies", "side", "shingles",
        F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"),
    )
    compared = settle(
        dealt.groupBy("component", "left", "right").applyInPandas(_compare(similarity), "set_key binary, root binary, links bigint"),
        "links",
    )
    joined = connect(compared.select(F.col("set_key").alias("a"), F.col("root").alias("b")), "groups")
    links = compared.groupBy("set_key").agg(F.sum("links").alias("links"))
    rows = (
        classes.select("set_key", "copy_of", "copies")
        .join(joined, F.col("set_key") == F.col("node"), "left")
        .join(links, "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    smallest = rows.groupBy("component").agg(F.min("copy_of").alias("class_id"))
    known = rows.join(smallest, "component").select(
        "set_key", "class_id", "copy_of", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return signed.join(known, "set_key", "left").select(
        "doc_id",
        "text_key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest id. Texts without words all stay."""
    found = similar_documents(docs)
    stays = found.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")
    )
    keyed = set_apart(docs).withColumn("text_key", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key"))
    return keyed.join(stays, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select(*map(own_column, docs.columns))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return similar_documents(documents(spark, folder)).drop("text_key")
