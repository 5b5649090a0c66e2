"""Documents that contain a benchmark item, also with words changed, added or lost.

At most a fifth of an item's words may be edited. An item cut into one piece more
than that has at least one piece that no edit touches, so every text that contains
the item holds one of its pieces word for word. Pieces are looked up by hash, and
the text around a found piece is compared with the item by exact edit distance.

Places are looked up only where enough word triples of the items are near, as many as
the edits must leave intact. For item lengths where none may be left, all places are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from triageflow.llm.common import documents

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MAX_EDITS = 0.2  # share of an item's words
TRIPLE = 3
BITS = 24  # the bitmaps sent to all tasks have 2**BITS bits, however many items there are

_GOLD = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads bits


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words; punctuation and white space separate them."""
    return WORD.findall(text.lower())


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def mix(values: np.ndarray, salt: int) -> np.ndarray:
    """A hash of each value, another one for every salt."""
    values = (values ^ np.uint64(salt * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)) * _GOLD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def triples(hashes: np.ndarray) -> np.ndarray:
    """A hash of every three consecutive words."""
    if len(hashes) < TRIPLE:
        return hashes[:0]
    return mix(mix(mix(hashes[:-2], 1) + hashes[1:-1], 2) + hashes[2:], 3)


def window_sizes(longest: int) -> np.ndarray:
    """Window lengths in words, each about a quarter longer than the one before."""
    sizes = [TRIPLE]
    while sizes[-1] < longest:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 5 // 4))
    return np.array(sizes)


def size_of(words: int) -> int:
    """The largest window length that an item of so many words fills."""
    sizes = window_sizes(words)
    return int(sizes[sizes <= words][-1])


def shared_triples(size: int) -> tuple[int, int]:
    """For items of a window size: triples that survive the allowed edits, and words they may stretch over."""
    lengths = [n for n in range(size, size * 5 // 4 + 2) if size_of(n) == size]
    left = min(n - TRIPLE + 1 - TRIPLE * int(n * MAX_EDITS) for n in lengths)
    return max(0, left), lengths[-1] + int(lengths[-1] * MAX_EDITS)


def piece_lengths(words: int) -> np.ndarray:
    """Lengths of the pieces of an item, one piece more than edits are allowed."""
    pieces = int(words * MAX_EDITS) + 1
    return np.diff(np.arange(pieces + 1) * words // pieces)


def keys(hashes: np.ndarray, starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each start, another one for every window size."""
    padded = np.append(hashes, np.zeros(length, np.uint64))
    key = np.full(len(starts), np.uint64(size * 4099 + length))
    for step in range(length):
        key = mix(key + padded[starts + step], 5)
    return key


def bits_of(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITS)).astype(np.int64)


def edit_distance(item: list[bytes], text: list[bytes]) -> int:
    """Fewest word edits that turn the item into some stretch of the text."""
    ids: dict[bytes, int] = {}
    row = np.zeros(len(text) + 1, np.int64)
    other = np.array([ids.setdefault(w, len(ids)) for w in text], np.int64)
    steps = np.arange(len(text) + 1)
    for word in item:
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (other != ids.get(word, -1)))
        row = np.minimum.accumulate(below - steps) + steps
    return int(row.min())


def cut_items(items: DataFrame) -> DataFrame:
    """item_id, the item's words, window size, triple hashes and the keys of its pieces; items of under three words are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column("text")):
                words = split_words(text.as_buffer().to_pybytes()) if text.is_valid else []
                if len(words) < TRIPLE:
                    continue
                hashes = hash_words(words)
                size, lengths = size_of(len(words)), piece_lengths(len(words))
                starts = np.cumsum(lengths) - lengths
                found = np.concatenate([keys(hashes, starts[lengths == n], size, int(n)) for n in np.unique(lengths)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").slice(k, 1),
                        pa.array([b" ".join(words).decode(errors="replace")]),
                        pa.array([size], pa.int32()),
                        pa.array([triples(hashes).view(np.int64)], pa.list_(pa.int64())),
                        pa.array([np.unique(found).view(np.int64)], pa.list_(pa.int64())),
                    ],
                    ["item_id", "item", "size", "triples", "keys"],
                )

    narrow = items.select("item_id", F.col("text").cast("string").alias("text"))
    id_type = narrow.schema["item_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"item_id {id_type}, item string, size int, triples array<bigint>, keys array<bigint>")


def bitmap(cut: DataFrame, column: str) -> np.ndarray:
    """Which leading bits occur among the hashes: 2**BITS booleans, packed."""
    places = F.transform(column, lambda h: F.shiftrightunsigned(h, 64 - BITS))
    marked = cut.select(F.explode(places).alias("place")).distinct().toArrow().column("place").to_numpy()
    packed = np.zeros(1 << BITS, bool)
    packed[marked] = True
    return np.packbits(packed)


def look_up(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = bits_of(values)
    return (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1


def candidate_windows(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """Stretches of text that may hold an item: doc_id, text_key, the words around, and the keys to look up."""
    sizes = sorted(r["size"] for r in cut.select("size").distinct().collect())
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((np.array(sizes), bitmap(cut, "triples"), bitmap(cut, "keys")))

    def windows(words: list[list[bytes]]) -> Iterator[tuple[int, str, np.ndarray]]:
        # All texts lie in one array, with more room between them than any window spans.
        lengths, known_triples, known_keys = shared.value
        spans = {size: shared_triples(size) for size in lengths.tolist()}
        room = np.zeros(max([reach for _, reach in spans.values()], default=0) + TRIPLE, np.uint64)
        counts = np.array([len(w) for w in words])
        begins = np.concatenate([[0], np.cumsum(counts + len(room))])[:-1]
        flat = np.concatenate([part for w in words for part in (hash_words(w), room)])
        total = np.concatenate([[0], np.cumsum(look_up(known_triples, triples(flat)), dtype=np.int64)])
        inside = np.zeros(len(flat), bool)
        for begin, count in zip(begins, counts):
            inside[begin : begin + count] = True
        for size, (enough, reach) in spans.items():
            # A place counts if some stretch that an item may fill covers it and has enough triples.
            rich = np.concatenate([[0], np.cumsum(total[reach:] - total[:-reach] >= enough)])
            upto = np.pad(rich, (reach, len(flat) + 1 - len(rich)), "edge")
            places = np.flatnonzero(inside & (upto[reach + 1 :] > upto[1 : len(flat) + 1]))
            words_of_size = [n for n in range(size, size * 5 // 4 + 2) if size_of(n) == size]
            hits = []
            for length in sorted({int(n) for whole in words_of_size for n in piece_lengths(whole)}):
                found = keys(flat, places, size, length)
                match = look_up(known_keys, found).astype(bool)
                hits.append((places[match], found[match]))
            at, found = (np.concatenate(column) for column in zip(*hits))
            order = np.argsort(at, kind="stable")
            at, found = at[order], found[order]
            # Neighbouring pieces belong to the same item: the text around them is compared with it once.
            for near in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > size) + 1):
                if len(near):
                    doc = int(np.searchsorted(begins, at[near[0]], "right")) - 1
                    first, last = at[near[[0, -1]]] - begins[doc]
                    around = words[doc][max(0, int(first) - reach) : int(last) + reach + 1]
                    yield doc, b" ".join(around).decode(errors="replace"), np.unique(found[near])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part.column("text")
                words = [split_words(t.as_buffer().to_pybytes()) if t.is_valid else [] for t in texts]
                found = list(windows(words))
                rows = part.select(["doc_id", "text_key"]).take(pa.array([row for row, _, _ in found], pa.int64()))
                yield rows.append_column("around", pa.array([text for _, text, _ in found], pa.string())).append_column(
                    "keys", pa.array([some.view(np.int64) for _, _, some in found], pa.list_(pa.int64()))
                )

    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    id_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {id_type}, text_key bigint, around string, keys array<bigint>")


@pandas_udf(IntegerType())
def word_edits(item: pd.Series, text: pd.Series) -> pd.Series:
    """Word edit distance between an item and the closest stretch of a text."""
    return pd.Series([edit_distance(a.split(), b.split()) for a, b in zip(item, text)], dtype="int32")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and item it contains: doc_id, text_key, item_id, item_words, edits.

    At most a fifth of the item's words may differ. Items of under three words,
    and empty or NULL texts, never match. ``text_key`` is a hash of the text
    that tells documents with the same id apart.
    """
    cut = cut_items(items).cache()
    index = cut.select("item_id", "item", F.explode("keys").alias("key"))
    windows = candidate_windows(docs, cut)
    pairs = (
        windows.select("doc_id", "text_key", "around", F.explode("keys").alias("key"))
        .join(index, "key")
        .select("doc_id", "text_key", "item_id", "item", "around")
        .distinct()
    )
    n_words = F.size(F.split("item", " "))
    compared = pairs.withColumn("edits", word_edits("item", "around")).where(F.col("edits") <= n_words * MAX_EDITS)
    return compared.groupBy("doc_id", "text_key", "item_id").agg(
        F.first(n_words).alias("item_words"), F.min("edits").alias("edits")
    )


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item."""
    found = find_leaks(docs, items).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key"))
    same = F.col("doc_id").eqNullSafe(F.col("leak_id")) & (F.xxhash64("text") == F.col("leak_key"))
    return docs.join(found.distinct(), same, "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and how closely."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_leaks(documents(spark, folder), items).drop("text_key")
