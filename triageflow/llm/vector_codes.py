"""Compression of vectors into short codes, in whole numbers throughout.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. Parts and entries, padded with zeros to a
power of two, go through the Walsh-Hadamard transform, which multiplies every squared
distance by the padded length. Its coefficients are compared in sequency order: the
first ones hold most of a smooth part, so most entries are out of the race early.
Only whole numbers are added and compared, so every machine finds the same codes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triageflow.llm.common import settle

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # steps of a whole number for each unit of a component
ROWS = 20_000  # vectors compared at a time
LARGEST = (1 << 63) - 1


def sequency_order(size: int) -> np.ndarray:
    """Coefficients of a transform of ``size`` from the fewest sign changes to the most."""
    rows = transform(np.eye(size, dtype=np.int64))
    return np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))


def transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform along the last axis, whose length is a power of two."""
    shape, half = values.shape, 1
    while half < shape[-1]:
        pairs = values.reshape(*shape[:-1], -1, 2, half)
        values = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(shape)
        half *= 2
    return values


def whole_numbers(components: np.ndarray, width: int, scale: int = SCALE) -> np.ndarray:
    """floor(scale * x) of every component: 64-bit, or Python's own numbers where squares over ``width`` need more room."""
    wide = components.astype(np.float64)
    if np.abs(wide).max(initial=0) * scale < largest_component(width):
        return np.floor(wide * scale).astype(np.int64)  # scaling by a power of two is exact
    exact = [int(x) * scale if abs(x) >= 1 << 52 else math.floor(x * scale) for x in wide.ravel().tolist()]
    return np.array(exact, object).reshape(wide.shape)


def padded_size(width: int) -> int:
    """The power of two that ``width`` components are padded to."""
    return 1 << max(width - 1, 0).bit_length()


def widened(rows: np.ndarray, size: int) -> np.ndarray:
    """The rows with zeros appended up to ``size`` columns."""
    out = np.zeros((len(rows), size), rows.dtype)
    out[:, : rows.shape[1]] = rows
    return out


def largest_component(width: int) -> int:
    """Below this, the transformed squares of a part add up to less than 64 bits."""
    return math.isqrt((1 << 61) // padded_size(width) ** 3)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part its nearest entry (the lower number of equals) and the squared distance."""
    width = parts.shape[1]
    size = padded_size(width)
    order = sequency_order(size)
    x, e = (transform(widened(v, size))[:, order] for v in (parts, entries))
    first = -(-size // 4)
    so_far = ((x[:, None, :first] - e[None, :, :first]) ** 2).sum(axis=2)
    # The full distance of the most promising entry is a bound that the nearest one can't exceed.
    bound = ((x - e[so_far.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(so_far <= bound[:, None])
    total = so_far[row, entry]
    while first < size:
        stop = min(first * 2, size)
        total = total + ((x[row, first:stop] - e[entry, first:stop]) ** 2).sum(axis=1)
        stays = total <= bound[row]
        row, entry, total, first = row[stays], entry[stays], total[stays], stop
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, starts) if len(starts) else total
    best = np.flatnonzero(total == least[row])
    best = best[np.diff(row[best], prepend=-1) > 0]
    return entry[best], least // size


@dataclass(frozen=True)
class Codebooks:
    """``entries[part][number]`` is a tuple of whole numbers; ``width`` components make a part."""

    entries: list[list[tuple[int, ...]]]
    width: int

    def arrays(self) -> list[np.ndarray]:
        small = all(abs(x) < largest_component(self.width) for book in self.entries for entry in book for x in entry)
        return [np.array(book, np.int64 if small else object).reshape(len(book), self.width) for book in self.entries]


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds finite numbers only."""
    def bad(x: Column) -> Column:
        wide = x.cast("double")
        return x.isNull() | F.isnan(wide) | (F.abs(wide) == float("inf"))

    return vectors.where(F.col(column).isNotNull() & ~F.coalesce(F.exists(column, bad), F.lit(False)))


def _parts(batch: pa.RecordBatch, column: str, parts: int, width: int) -> np.ndarray:
    """The vectors' parts in whole numbers, part position first; a shorter vector counts as padded with zeros."""
    sizes = batch.column(column).value_lengths().to_numpy(zero_copy_only=False)
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(sizes), parts * width))
    filled[np.arange(parts * width) < sizes[:, None]] = flat
    return whole_numbers(filled, width).reshape(len(sizes), parts, width).swapaxes(0, 1)


def learn_codebooks(
    vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks:
    """Codebooks fitted to all ``vectors`` by ``rounds`` of assigning and averaging.

    They start as the parts of the vectors with the smallest keys. Tasks hand on one
    sum for each entry, so neither shuffles nor the driver hold more than the
    codebooks, however many vectors are equal. Fewer vectors than entries make
    smaller codebooks, and an empty table makes empty ones.
    """
    length = vectors.agg(F.max(F.size(column))).first()[0] or 0
    width = -(-length // parts)
    smallest = [r[0] for r in vectors.where(F.col(key).isNotNull()).select(key).distinct().orderBy(key).limit(entries).collect()]
    seeds = vectors.where(F.col(key).isin(smallest)).groupBy(key).agg(F.min(column).alias(column)).orderBy(key).select(column).collect()
    first = pa.RecordBatch.from_pydict({column: pa.array([s[0] for s in seeds], pa.list_(pa.float64()))})
    books = Codebooks([[tuple(e) for e in p.tolist()] for p in _parts(first, column, parts, width)], width)
    for _ in range(rounds if seeds else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays = shared.value.arrays()
            counts = np.zeros((parts, len(arrays[0])), np.int64)
            sums = np.zeros((*counts.shape, width), object)
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    for k, part in enumerate(_parts(batch.slice(start, ROWS), column, parts, width)):
                        chosen, _ = nearest(part, arrays[k])
                        counts[k] += np.bincount(chosen, minlength=counts.shape[1])
                        here = np.zeros((counts.shape[1], width), part.dtype)
                        np.add.at(here, chosen, part)
                        sums[k] += here.astype(object)
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_pydict(
                {"part": part, "entry": entry, "n": counts[part, entry], "place": [list(range(width))] * len(part),
                 "total": pa.array([[str(x) for x in row] for row in sums[part, entry]], pa.list_(pa.string()))},
                pa.schema({"part": pa.int64(), "entry": pa.int64(), "n": pa.int64(), "place": pa.list_(pa.int64()), "total": pa.list_(pa.string())}),
            )

        added = vectors.select(column).mapInArrow(add_up, "part long, entry long, n long, place array<long>, total array<string>")
        each = added.select("part", "entry", "n", F.explode(F.arrays_zip("place", "total")).alias("p"))
        found = each.groupBy("part", "entry", "p.place").agg(F.sum("n"), F.sum(F.col("p.total").cast("decimal(38,0)"))).collect()
        fresh = [[list(entry) for entry in book] for book in books.entries]
        for k, entry, place, n, total in found:
            fresh[k][entry][place] = int(total) // n
        books = Codebooks([[tuple(entry) for entry in book] for book in fresh], width)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, column: str = "embedding") -> DataFrame:
    """The input's columns plus ``codes``, one byte for each part, and ``error``, the squared distance in all.

    An error beyond 64 bits is given as the largest 64-bit number.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, width = shared.value.arrays(), shared.value.width
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                found = [nearest(p, b) for p, b in zip(_parts(rows, column, len(arrays), width), arrays)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                errors = np.minimum(sum(f[1] for f in found), LARGEST).astype(np.int64)
                yield rows.append_column("codes", pa.array([c.tobytes() for c in codes], pa.binary())).append_column("error", pa.array(errors))

    kept = vectors.drop("codes", "error")
    added = [T.StructField("codes", T.BinaryType()), T.StructField("error", T.LongType())]
    return kept.mapInArrow(run, T.StructType([*kept.schema, *added]))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all usable rows of ``embeddings``, each beside the error of its label."""
    vectors = settle(usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")), "vectors")
    books = learn_codebooks(vectors)
    encoded = settle(encode_vectors(vectors, books).drop("embedding"), "codes")
    by_label = encoded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in books.entries for entry in book for x in entry)
    return encoded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )
