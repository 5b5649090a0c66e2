"""Removal of every byte that lies in a long string occurring more than once.

A string repeats when 400 bytes starting at one place also start at another, in
the same document or any other. To find all of them without sorting every suffix
of the corpus, each place gets the smallest hash among the 128-byte strings inside
its 400 bytes. Equal strings have equal smallest hashes, so places are compared
only within the runs that share one. Runs with equal text are settled at once; the
suffixes of the others are sorted by polynomial prefix hashes, and neighbours with
equal hashes are compared byte by byte. A string with too many different
surroundings for one task is dealt out instead, by a digest of every place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm.common import documents, settle

LENGTH = 400  # bytes of a string that counts as repeated
GRAM = 128  # bytes of the hashed strings inside it
STEP = 4_000_000  # bytes worked on at a time
SORTED_BYTES = 1_000_000  # bytes whose suffixes are sorted together, on average
LARGE_BUCKET = 8_000_000  # bytes around one shared string from which on no single task holds them

BASE = 0x5851F42D4C957F2D  # odd, so that powers have inverses modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(count, np.uint64(base))
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; ``window_hashes`` takes those of any window from them."""
    return np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(INVERSE, len(text)), dtype=np.uint64))


def window_hashes(prefixes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the string of ``length`` bytes at every place where one fits."""
    found = (prefixes[length:] - prefixes[:-length]) * powers(BASE, len(prefixes) - length)
    found = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return found ^ (found >> np.uint64(29))


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:count], from_left[width - 1 : width - 1 + count])


def runs_of(text: bytes) -> np.ndarray:
    """Runs of places with the same smallest hash: first place, last place, hash, may repeat itself.

    A run can repeat a string of its own only if its smallest hash is left behind
    and met again further on.
    """
    found = [np.zeros((4, 0), np.int64)]
    for begin in range(0, max(len(text) - LENGTH + 1, 0), STEP):  # overlapping stretches of a very long text
        part = np.frombuffer(text, np.uint8, min(STEP + LENGTH - 1, len(text) - begin), begin)
        grams = window_hashes(prefix_hashes(part), GRAM)
        smallest = sliding_minima(grams, LENGTH - GRAM + 1)
        cuts = np.flatnonzero(np.diff(smallest)) + 1
        first = np.append(0, cuts)
        last = np.append(cuts, len(smallest)) - 1
        met_again = np.append((grams[: len(smallest) - 1] == smallest[:-1]) & (smallest[1:] == smallest[:-1]), False)
        again = np.add.reduceat(met_again.astype(np.int64), first)
        found.append(np.stack([first + begin, last + begin, smallest[first].view(np.int64), again]))
    return np.concatenate(found, axis=1)


def find_runs(keyed: DataFrame) -> DataFrame:
    """doc_id, text_key and the runs: places, bucket (the smallest hash), again, and a digest of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows, found, digests = [], [], []
                for k, scalar in enumerate(part.column("text")):
                    text = scalar.as_buffer().to_pybytes() if scalar.is_valid else b""
                    runs = runs_of(text)
                    rows.append(np.full(runs.shape[1], k))
                    found.append(runs)
                    view = memoryview(text)
                    digests += [xxhash.xxh3_128_digest(view[a : b + LENGTH]) for a, b in zip(*runs[:2].tolist())]
                columns = np.concatenate(found, axis=1)
                out = part.select(["doc_id", "text_key"]).take(pa.array(np.concatenate(rows), pa.int64()))
                for name, column in zip(("first", "last", "bucket", "again"), columns):
                    out = out.append_column(name, pa.array(column, pa.int64()))
                yield out.append_column("digest", pa.array(digests, pa.binary()))

    id_type = keyed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key bigint, first bigint, last bigint, bucket bigint, again bigint, digest binary"
    return keyed.select("doc_id", "text_key", "text").mapInArrow(run, schema)


def repeated_places(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, which of its places start a string that also starts elsewhere in these texts.

    Suffixes are sorted by the hash of their first LENGTH bytes; equal neighbours
    are then compared byte by byte, so a collision never removes text.
    """
    hashes = [window_hashes(prefix_hashes(np.frombuffer(t, np.uint8)), LENGTH) for t in texts]
    counts = np.array([len(h) for h in hashes])
    begins = np.cumsum(counts) - counts
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")
    equal = np.flatnonzero(every[order[1:]] == every[order[:-1]])
    found = np.zeros(len(every), bool)
    pairs = np.stack([order[equal], order[equal + 1]], axis=1)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    owner = np.searchsorted(begins, pairs, "right") - 1
    # Places that follow each other in both texts are compared as one longer string.
    goes_on = (np.diff(pairs, axis=0) == 1).all(axis=1) & (np.diff(owner, axis=0) == 0).all(axis=1)
    edges = np.flatnonzero(np.concatenate([[True], ~goes_on, [True]])) if len(pairs) else np.zeros(1, np.int64)
    for first, after in zip(edges[:-1].tolist(), edges[1:].tolist()):
        a, b = owner[first].tolist()
        i, j = pairs[first].tolist()
        p, q, count = i - int(begins[a]), j - int(begins[b]), after - first
        whole = texts[a][p : p + count - 1 + LENGTH] == texts[b][q : q + count - 1 + LENGTH]
        for k in [slice(0, count)] if whole else [slice(k, k + 1) for k in range(count)]:
            if whole or texts[a][p + k.start : p + k.start + LENGTH] == texts[b][q + k.start : q + k.start + LENGTH]:
                found[i + k.start : i + k.stop] = found[j + k.start : j + k.stop] = True
    return np.split(found, np.cumsum(counts)[:-1])


def spans_of(marks: np.ndarray) -> np.ndarray:
    """First and last index of every run of true values, flattened."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return np.stack([edges[::2], edges[1::2] - 1], axis=1).ravel() if len(edges) else edges


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    found = repeated_places(group["part"].tolist())
    return pd.DataFrame({"bucket": group["bucket"], "digest": group["digest"], "spans": [spans_of(f) for f in found]})


def find_apart(parts: DataFrame) -> DataFrame:
    """bucket, digest and spans of ``parts``, as ``_compare`` finds them, with no task holding a whole bucket.

    Every place is known by a 128-bit digest of its string. Occurrences are
    partial counts, so a string in very many texts is no hot key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                strings, owner, places = [], [], []
                for k, part in enumerate(rows.column("part")):
                    view = memoryview(part.as_buffer())
                    count = len(view) - LENGTH + 1
                    strings += [xxhash.xxh3_128_digest(view[i : i + LENGTH]) for i in range(count)]
                    owner.append(np.full(count, k))
                    places.append(np.arange(count))
                out = rows.select(["bucket", "digest"]).take(pa.array(np.concatenate(owner), pa.int64()))
                yield out.append_column("at", pa.array(np.concatenate(places), pa.int64())).append_column(
                    "string", pa.array(strings, pa.binary())
                )

    places = settle(parts.select("bucket", "digest", "part").mapInArrow(run, "bucket bigint, digest binary, at bigint, string binary"), "places")
    repeated = places.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return places.join(repeated, "string").groupBy("bucket", "digest").agg(F.flatten(F.collect_list(F.array("at", "at"))).alias("spans"))


def cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """What stays of a text, the bytes removed, and the number of removed runs; spans are first and last places."""
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, spans[::2], 1)
    np.add.at(edge, spans[1::2] + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept, len(text) - len(kept), len(spans_of(gone)) // 2


def remove_repeated_text(docs: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    Texts are judged as UTF-8 bytes, so what stays of a character may be no
    character. An empty or NULL text keeps nothing and loses nothing. A row
    delivered twice repeats itself, and both lose the text.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    runs = settle(find_runs(keyed), "runs")
    alike = settle(
        runs.groupBy("bucket", "digest").agg(
            F.count(F.lit(1)).alias("times"),
            F.max("again").alias("again"),
            F.min(F.struct("doc_id", "text_key", "first", "last")).alias("one"),
        ),
        "alike",
    )
    length = F.col("one.last") - F.col("one.first") + LENGTH
    mixed = alike.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("texts"), F.max("again").alias("met_again"), (F.sum(length) > large_bucket).alias("large")
    )
    unsettled = settle(alike.join(mixed.where("texts > 1 or met_again > 0").select("bucket", "large"), "bucket"), "unsettled")
    size = unsettled.where(~F.col("large")).agg(F.sum(length)).first()[0] or 0
    wanted = (
        unsettled.groupBy(F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key"))
        .agg(F.collect_list(F.struct("bucket", "digest", "large", F.col("one.first"), F.col("one.last"))).alias("parts"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    part = F.substring(F.col("text").cast("binary"), F.col("p.first").cast("int") + 1, (F.col("p.last") - F.col("p.first")).cast("int") + LENGTH)
    parts = keyed.join(wanted, same).select("text", F.explode("parts").alias("p")).select("p.bucket", "p.digest", "p.large", part.alias("part"))
    parts = settle(parts.dropDuplicates(["bucket", "digest"]), "parts")
    # Equal strings share a bucket, so any set of whole buckets can be sorted together.
    together = F.pmod("bucket", F.lit(size // SORTED_BYTES + 1)).alias("together")
    compared = parts.where(~F.col("large")).drop("large").groupBy(together).applyInPandas(
        _compare, "bucket bigint, digest binary, spans array<bigint>"
    )
    compared = compared.unionByName(find_apart(parts.where("large")))
    whole = alike.where("times > 1").select("bucket", "digest", F.lit(None).cast("array<bigint>").alias("spans"))
    some = compared.where(F.size("spans") > 0).join(alike.where("times = 1").select("bucket", "digest"), ["bucket", "digest"])
    verdicts = settle(whole.unionByName(some), "verdicts")
    places = F.coalesce(F.transform("spans", lambda at: at + F.col("first")), F.array("first", "last"))
    spans = (
        runs.join(verdicts, ["bucket", "digest"])
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.flatten(F.collect_list(places)).alias("spans"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                texts = [t.as_buffer().to_pybytes() for t in rows.column("text")]
                found = [s.values.to_numpy() if s.is_valid else np.zeros(0, np.int64) for s in rows.column("spans")]
                kept, removed, runs_removed = zip(*[cut(t, s) for t, s in zip(texts, found)])
                out = rows.select(["doc_id"]).append_column("n_bytes", pa.array([len(t) for t in texts], pa.int64()))
                out = out.append_column("n_removed", pa.array(removed, pa.int64()))
                yield out.append_column("n_spans", pa.array(runs_removed, pa.int64())).append_column("kept", pa.array(kept, pa.binary()))

    id_type = keyed.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return keyed.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(remove, schema)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much repeated text every document loses, and a digest of what stays."""
    return remove_repeated_text(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
