"""A quality classifier: a small convolutional network over raw bytes, in numpy.

Learned filters slide over the whole text. Their responses are max-pooled over
overlapping chunks, a dense layer turns each chunk into a quality logit, and a
soft minimum over the chunks gives the document's probability, so one bad part
counts even in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triageflow.llm.common import documents, id_bucket

WIDTH = 8  # bytes seen by a filter
STRIDE = 4
HALF = 256  # bytes of half a chunk; chunks overlap by half
SLICE = 256  # half chunks convolved at a time, so that memory stays small
KEEP_SCORE = 0.3

# The bounded training sample: labelled documents of each class, whole texts.
FIT_GOOD = 2500
FIT_BAD = 1500


@dataclass
class ByteNetwork:
    """Weights: byte filters, then a dense layer on pooled responses."""

    filters: np.ndarray  # WIDTH x 256 x F
    bias: np.ndarray  # F
    hidden: np.ndarray  # F x H
    hidden_bias: np.ndarray  # H
    out: np.ndarray  # H + 1, the last is the bias

    @staticmethod
    def start(n_filters: int = 32, n_hidden: int = 16, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)

        def draw(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return ByteNetwork(
            draw(0.35, WIDTH, 256, n_filters),
            np.zeros(n_filters, np.float32),
            draw(n_filters**-0.5, n_filters, n_hidden),
            np.zeros(n_hidden, np.float32),
            draw(n_hidden**-0.5, n_hidden + 1),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out]


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each zero-padded to whole half chunks; half chunks per text."""
    halves = np.array([-(-(len(t) + WIDTH) // HALF) for t in texts], np.int64)
    flat = np.frombuffer(b"".join(t.ljust(n * HALF, b"\0") for t, n in zip(texts, halves)) + bytes(WIDTH), np.uint8)
    return flat, halves


def respond(net: ByteNetwork, flat: np.ndarray, first: int, count: int) -> np.ndarray:
    """Filter responses of ``count`` half chunks: half chunk x position x filter."""
    at = slice(first * HALF, (first + count) * HALF)
    total = np.take(net.filters[0], flat[at][::STRIDE], axis=0)
    for j in range(1, WIDTH):
        total += np.take(net.filters[j], flat[at.start + j : at.stop + j][::STRIDE], axis=0)
    return total.reshape(count, HALF // STRIDE, -1)


def pool(net: ByteNetwork, flat: np.ndarray, halves: int) -> np.ndarray:
    """The largest response of each filter in each half chunk."""
    parts = [respond(net, flat, i, min(SLICE, halves - i)).max(axis=1) for i in range(0, halves, SLICE)]
    return np.concatenate(parts) if parts else np.zeros((0, net.bias.size), np.float32)


def chunk_partner(halves: np.ndarray) -> np.ndarray:
    """For each half chunk the next one of its text, or itself at the text's end."""
    partner = np.arange(1, halves.sum() + 1)
    partner[np.cumsum(halves) - 1] -= 1
    return partner


def document_logits(net: ByteNetwork, pooled: np.ndarray, halves: np.ndarray) -> dict[str, np.ndarray]:
    """Everything from pooled responses to one quality logit per text."""
    partner = chunk_partner(halves)
    chunks = np.maximum(pooled, pooled[partner])
    active = np.maximum(chunks + net.bias, 0)
    inner = np.maximum(active @ net.hidden + net.hidden_bias, 0)
    logits = np.clip(inner @ net.out[:-1] + net.out[-1], -30, 30)
    starts = np.cumsum(halves) - halves
    weight = np.exp(-logits)
    total = np.add.reduceat(weight, starts)
    return {
        "partner": partner,
        "active": active,
        "inner": inner,
        "share": weight / np.repeat(total, halves),
        "logit": -np.log(total / halves),
    }


def score_texts(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality per text."""
    if not texts:
        return np.zeros(0)
    flat, halves = lay_out(texts)
    logit = document_logits(net, pool(net, flat, int(halves.sum())), halves)["logit"]
    return 1 / (1 + np.exp(-logit.astype(np.float64)))


def _gradients(net: ByteNetwork, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
    flat, halves = lay_out(texts)
    n = int(halves.sum())
    best, where = [], []
    for i in range(0, n, SLICE):
        seen = respond(net, flat, i, min(SLICE, n - i))
        where.append(seen.argmax(axis=1))
        best.append(seen.max(axis=1))
    pooled, where = np.concatenate(best), np.concatenate(where)
    made = document_logits(net, pooled, halves)
    wrong = (1 / (1 + np.exp(-made["logit"])) - labels) / len(texts)
    by_chunk = (np.repeat(wrong, halves) * made["share"]).astype(np.float32)
    inner, active, partner = made["inner"], made["active"], made["partner"]
    d_out = np.append(by_chunk @ inner, by_chunk.sum())
    d_inner = by_chunk[:, None] * net.out[:-1] * (inner > 0)
    d_active = d_inner @ net.hidden.T * (active > 0)
    # The response that won the chunk lies in its own half or in the next one.
    own = pooled >= pooled[partner]
    half = np.where(own, np.arange(n)[:, None], partner[:, None])
    column = np.broadcast_to(np.arange(pooled.shape[1]), half.shape)
    at = half * HALF + where[half, column] * STRIDE
    d_filters = np.empty_like(net.filters)
    size = pooled.shape[1]
    for j in range(WIDTH):
        cell = flat[at + j].astype(np.int64) * size + column
        d_filters[j] = np.bincount(cell.ravel(), d_active.ravel(), 256 * size).reshape(256, size)
    return [d_filters, d_active.sum(0), active.T @ d_inner, d_inner.sum(0), d_out]


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.004) -> ByteNetwork:
    """Train with Adam; the same input gives the same network."""
    net, rng = ByteNetwork.start(), np.random.default_rng(11)
    weights = net.weights()
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    steps, step = max(1, epochs * -(-len(texts) // batch)), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for i in range(0, len(texts), batch):
            some, step = order[i : i + batch], step + 1
            speed = rate * (1 - 0.9 * step / steps)
            for w, g, a, b in zip(weights, _gradients(net, [texts[k] for k in some], labels[some]), first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= speed * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return net


def training_sample(docs: DataFrame, labels: DataFrame, good: int = FIT_GOOD, bad: int = FIT_BAD) -> DataFrame:
    """At most ``good`` and ``bad`` labelled documents outside the held-out fifth, picked by hashed id."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    picked = [
        known.where((F.col("quality") == label) & (id_bucket(F.col("doc_id"), 5) != 0))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(n)
        for label, n in ((1, good), (0, bad))
    ]
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id"
    )


def train(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the network on the bounded sample; without labels it stays untrained and calls all documents good."""
    sample = training_sample(docs, labels).toArrow().sort_by("doc_id")
    texts = [t.encode() for t in sample.column("text").to_pylist()]
    quality = sample.column("quality").to_numpy().astype(np.float32)
    if len(set(quality.tolist())) < 2:
        net = ByteNetwork.start()
        net.out[:] = 0
        return net
    return fit(texts, quality)


def classify(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """The input's columns plus ``score``: the probability of good quality.

    A NULL text is scored as an empty one. The whole text is read, whatever its length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    data = "_".join(["bytes", *docs.columns])  # no column can have this name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, scores, start = batch.column(data), [], 0
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts] or [0])
            while start < len(texts):  # a few MB of text at a time
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + 4_000_000)))
                part = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts[start:stop]]
                scores.append(score_texts(shared.value, part))
                start = stop
            yield batch.drop_columns([data]).append_column("score", pa.array(np.concatenate(scores or [np.zeros(0)])))

    schema = T.StructType([f for f in docs.schema if f.name != "score"] + [T.StructField("score", T.DoubleType())])
    source = docs.drop("score").withColumn(data, F.col("text").cast("binary"))
    return source.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality probability of every document, learned from the labelled ones outside the held-out fifth."""
    docs = documents(spark, folder).select("doc_id", "text")
    net = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return classify(docs, net).select(
        "doc_id",
        (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
