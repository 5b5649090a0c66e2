"""A language model of variable-length contexts: a probabilistic suffix tree over bytes.

Texts are read as their lower-case words, one space between two words and a line
end after the last, so every byte of that spelling is a symbol and every list of
words has exactly one spelling. A context is kept only where the symbols after it
diverge from those after its next shorter suffix. The score of a text adds, symbol
by symbol, the smoothed probability in the longest kept suffix of what came before.

All counts come from one pass over the training texts and are summed by Spark. The
tree itself stays small at any corpus size: a context must make up at least
``MIN_SHARE`` of all positions, so no more than 1 / MIN_SHARE contexts of each
length exist.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm.common import documents, id_bucket, settle

DEPTH = 6  # symbols of the longest context
MIN_SHARE = 1e-5
MIN_DIVERGENCE = 6.0  # nats by which a context must improve on its suffix, over all its occurrences
END = b"\n"  # never part of a word
COMMON_WORD = 1e-6  # a word with at least this share of all tokens is looked up in memory: at most a million words
LANES = 4096
STEP = 1_000_000  # bytes of text worked on at a time; a longer text is worked on alone
HELD = 1_000_000  # distinct contexts, and a quarter as many words, that a task counts before it passes them on


def portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about STEP bytes of text, so that memory does not depend on how rows are batched."""
    ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column("text")] or [0])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + STEP)))
        yield batch.slice(start, stop - start)
        start = stop


def read_words(text: pa.Scalar) -> list[bytes]:
    """Lower-case words of a text; a NULL text has none."""
    return text.as_buffer().to_pybytes().lower().split() if text.is_valid else []


def spell(documents_words: list[list[bytes]]) -> np.ndarray:
    """Documents one after another as symbols, each closed by the end symbol."""
    flat = np.frombuffer(b"".join(b" ".join(w) + END for w in documents_words), np.uint8)
    return np.where(flat == 0, np.uint8(1), flat)  # zero stands for "before the text"


def count_contexts(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct context of DEPTH symbols with the symbol after it, packed in an integer, and its count."""
    codes = symbols.astype(np.uint64)
    before = np.concatenate([np.zeros(DEPTH - 1, np.uint8), np.frombuffer(END, np.uint8), symbols])
    inside = np.ones(len(symbols), bool)  # still in the same document, going back
    for back in range(1, DEPTH + 1):
        symbol = before[DEPTH - back : DEPTH - back + len(symbols)]
        codes |= np.where(inside, symbol, 0).astype(np.uint64) << np.uint64(8 * back)
        inside &= symbol != END[0]
    return np.unique(codes, return_counts=True)


def add_counts(codes: np.ndarray, counts: np.ndarray, more: np.ndarray, more_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two tables of distinct contexts and their counts as one."""
    both = np.concatenate([codes, more])
    order = np.argsort(both, kind="stable")
    both = both[order]
    first = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
    summed = np.add.reduceat(np.concatenate([counts, more_counts])[order], first) if len(both) else counts
    return both[first], summed


def corpus_counts(training: DataFrame) -> DataFrame:
    """word or context, and how often it occurs: the only thing gathered from the corpus."""

    def rows(known: Counter, codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = pa.RecordBatch.from_arrays(
            [
                pa.array([*known, *repeat(None, len(codes))], pa.binary()),
                pa.array(np.concatenate([np.zeros(len(known), np.int64), codes.view(np.int64)])),
                pa.array(np.concatenate([np.fromiter(known.values(), np.int64, len(known)), counts])),
            ],
            ["word", "context", "n"],
        )
        for start in range(0, found.num_rows, 100_000):
            yield found.slice(start, 100_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        known, (codes, counts) = Counter(), none
        for batch in batches:
            for part in portions(batch):
                words = [read_words(t) for t in part.column("text")]
                known.update(chain.from_iterable(words))
                known[END] += len(words)
                codes, counts = add_counts(codes, counts, *count_contexts(spell(words)))
                if len(codes) > HELD or len(known) > HELD // 4:
                    yield from rows(known, codes, counts)
                    known, (codes, counts) = Counter(), none
        yield from rows(known, codes, counts)

    found = training.select("text").mapInArrow(run, "word binary, context bigint, n bigint")
    return settle(found.groupBy("word", "context").agg(F.sum("n").alias("n")), "corpus_counts")


def frequent_contexts(counts: DataFrame) -> DataFrame:
    """length, context, total, and the symbols that follow: contexts above MIN_SHARE, at every length."""
    grams = counts.where(F.col("word").isNull()).select(F.col("context").alias("gram"), "n")
    levels = None
    for length in range(DEPTH, -1, -1):
        # Contexts one symbol shorter are summed from these, far fewer rows than the grams themselves.
        context = F.shiftrightunsigned("gram", 8)
        whole = F.lit(True) if length == 0 else F.shiftrightunsigned(context, 8 * (length - 1)) > 0
        level = (
            grams.where(whole)
            .groupBy(F.lit(length).alias("length"), context.alias("context"))
            .agg(
                F.sum("n").alias("total"),
                F.collect_list(F.col("gram").bitwiseAND(255)).alias("symbols"),
                F.collect_list("n").alias("counts"),
            )
        )
        levels = level if levels is None else levels.unionByName(level)
        shorter = F.col("gram").bitwiseAND((1 << 8 * length) - 1)
        grams = settle(grams.groupBy(shorter.alias("gram")).agg(F.sum("n").alias("n")), f"grams_{length}") if length else grams
    total = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = (F.col("total") >= total * MIN_SHARE) | (F.col("length") == 0) | (F.col("context") == END[0])
    return levels.where(often)


@dataclass
class SuffixTree:
    """The kept contexts as an automaton: one row per state, one column per symbol class."""

    classes: np.ndarray  # class of each byte
    follow: np.ndarray  # state x class: next state
    kept: np.ndarray  # state: row of its longest kept suffix
    logs: np.ndarray  # row x class: log10 probability

    def score(self, symbols: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after what precedes it.

        No state reaches back over DEPTH symbols, so stretches of the sequence are
        scored side by side, each warmed up on the symbols before it.
        """
        width = -(-len(symbols) // LANES)
        ends = np.full(DEPTH, END[0], np.uint8)
        padded = self.classes[np.concatenate([ends, symbols, np.full(width * LANES - len(symbols), END[0], np.uint8)])]
        one = padded.itemsize
        lanes = np.lib.stride_tricks.as_strided(padded, (width + DEPTH, LANES), (one, width * one))
        state, out, size = np.zeros(LANES, np.int64), np.empty((width, LANES), np.float32), self.follow.shape[1]
        follow, logs = self.follow.ravel(), self.logs.ravel()
        for step in range(width + DEPTH):
            symbol = lanes[step].astype(np.int64)
            if step >= DEPTH:
                out[step - DEPTH] = logs[self.kept[state] * size + symbol]
            state = follow[state * size + symbol].astype(np.int64)
        return out.T.ravel()[: len(symbols)]


def grow_tree(contexts: pa.Table) -> SuffixTree:
    """Smooth, test and link the frequent contexts, shortest first."""
    rows = sorted(contexts.to_pylist(), key=lambda r: (r["length"], r["context"]))
    root = rows[0] if rows else {"total": 0, "symbols": [], "counts": [], "length": 0, "context": 0}
    seen = sorted({*root["symbols"], END[0]})
    classes = np.full(256, len(seen), np.int16)
    classes[seen] = np.arange(len(seen))
    size = len(seen) + 1  # the last class is any byte never seen
    first = np.full(size, 0.5)
    first[classes[root["symbols"]]] += root["counts"]
    chances = [first / (root["total"] + 128.0)]
    smooth = {(0, 0): chances[0]}  # length and context: chances of the next symbol
    kept: dict[tuple[int, int], int] = {(0, 0): 0}
    for row in rows[1:]:
        length, context = row["length"], row["context"]
        parent = smooth.get((length - 1, context & ((1 << 8 * (length - 1)) - 1)), chances[0])
        at, counts = classes[row["symbols"]], np.array(row["counts"], float)
        own = parent * len(at)
        own[at] += counts
        own /= row["total"] + len(at)
        smooth[length, context] = own
        gain = float((counts * np.log(own[at] / parent[at])).sum())
        if gain >= MIN_DIVERGENCE or context == END[0]:
            kept[length, context] = len(chances)
            chances.append(own)
    nodes = {(0, 0)} | {(1, END[0])}
    for length, context in kept:
        nodes |= {(n, context >> 8 * (length - n)) for n in range(1, length + 1)}
    order = sorted(nodes)
    number = {node: i for i, node in enumerate(order)}
    follow, suffix = np.zeros((len(order), size), np.int32), np.zeros(len(order), np.int64)
    row_of = np.zeros(len(order), np.int64)
    children: dict[int, list[tuple[int, int]]] = {}
    for (length, context), i in number.items():
        if length:
            children.setdefault(number[length - 1, context >> 8], []).append((int(classes[context & 255]), i))
    for i, node in enumerate(order):  # a suffix is shorter, so its row is complete
        if node[0]:
            follow[i] = follow[suffix[i]]
        for symbol, child in children.get(i, []):
            suffix[child] = follow[i, symbol] if node[0] else 0
            follow[i, symbol] = child
        row_of[i] = kept.get(node, row_of[suffix[i]])
    follow[:, classes[END[0]]] = number[1, END[0]]  # nothing reaches over the end of a document
    return SuffixTree(classes, follow, row_of, np.log10(np.array(chances)).astype(np.float32))


def learn(counts: DataFrame) -> SuffixTree:
    """The tree for gathered counts; its size is bounded by MIN_SHARE and DEPTH."""
    return grow_tree(frequent_contexts(counts).toArrow())


def score_documents(docs: DataFrame, counts: DataFrame, tree: SuffixTree) -> DataFrame:
    """The input's columns without ``text``, plus n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is a smoothed unigram score. Common words are looked up in
    memory; the few occurrences of each rarer word are joined with its count.
    An empty or NULL text is the end token alone. Repeated rows are scored one by one.
    """
    words = counts.where(F.col("word").isNotNull()).select("word", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, vocabulary = int(size[0]), int(size[1])
    common = words.where(F.col("n") >= max(1, tokens * COMMON_WORD)).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((common, tree))
    loaded: dict[str, tuple] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = shared.value
        if "known" not in loaded:
            found = table.column("word").to_pylist()
            loaded["known"] = dict(zip(found, range(len(found)))), np.log10(np.append(table.column("n").to_numpy(), 0) + 0.1)
        number, logs = loaded["known"]
        for batch in batches:
            for part in portions(batch):
                texts = [read_words(t) for t in part.column("text")]
                n_tokens = np.array([len(w) + 1 for w in texts])
                flat = [w for words in texts for w in (*words, END)]
                ids = np.fromiter(map(number.get, flat, repeat(-1)), np.int64, len(flat))
                firsts = np.cumsum(n_tokens) - n_tokens
                rare = ids < 0
                offsets = np.append(0, np.cumsum(np.add.reduceat(rare.astype(np.int64), firsts)))
                rare_words = pa.array([flat[i] for i in np.flatnonzero(rare)], pa.binary())
                symbols = spell(texts)
                lengths = np.array([sum(map(len, w)) + max(len(w), 1) for w in texts])
                made = {
                    "n_tokens": pa.array(n_tokens),
                    "n_common": pa.array(n_tokens - np.diff(offsets)),
                    "common_score": pa.array(np.add.reduceat(np.where(rare, 0.0, logs[ids]), firsts)),
                    "score": pa.array(np.add.reduceat(model.score(symbols).astype(np.float64), np.cumsum(lengths) - lengths)),
                    "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare_words),
                }
                part = part.drop_columns(["text"])
                for name, column in made.items():
                    part = part.append_column(name, column)
                yield part

    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_common", "common_score", "rare", "row")
    kept = docs.drop(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    added = "n_tokens bigint, n_common bigint, common_score double, score double, rare array<binary>"
    scored = kept.mapInArrow(run, f"{schema}, {added}" if schema else added)
    scored = settle(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_score"))
    )
    none, zero = F.lit(0).cast("long"), F.lit(0.0)
    floor = F.log10(F.lit(tokens + 0.1 * (vocabulary + 1)))
    return scored.join(rest, "row", "left").select(
        *[c for c in kept.columns if c != "text"],
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", zero) - F.col("n_tokens") * floor).alias("base_score"),
        "score",
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a model of the nine tenths that are not held out."""
    docs = documents(spark, folder).select("doc_id", "text", (id_bucket(F.col("doc_id"), 10) == 0).alias("held_out"))
    counts = corpus_counts(docs.where(~F.col("held_out")))
    return score_documents(docs, counts, learn(counts))
