"""Quality rules judged per document and per host.

Every document is measured on its whole text. The share of a host's documents
that break a rule is shrunk towards the share over all hosts with a beta prior
fitted to the hosts themselves, so a host with three documents is not condemned
by one of them. Documents of a condemned host are dropped with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triageflow.llm.common import SPACE, documents, settle

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside a window of three words that occurs twice or more in the list."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : len(words) - 2 + shift] |= again
    return int(inside.sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """The five measures of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return (
        len(words),
        len(text.translate(None, SPACE + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        rows = [measure_text(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        columns = list(np.array(rows, np.int64).reshape(-1, len(MEASURES)).T)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("host"), *map(pa.array, columns)], ["doc_id", "host", *MEASURES]
        )


def measure_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the five measures of every document's whole text."""
    narrow = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    fields = [narrow.schema["doc_id"], narrow.schema["host"], *(T.StructField(m, T.LongType()) for m in MEASURES)]
    return narrow.mapInArrow(_measure, T.StructType(fields))


def document_failures() -> dict[str, Column]:
    """The rules a document can break, over the measured columns."""
    return {
        "short": F.col("n_words") < MIN_WORDS,
        "repeats": F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT,
        "symbols": F.col("n_symbols") > F.col("n_words") * MAX_SYMBOLS_PER_WORD,
    }


def host_verdicts(measured: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and the verdict.

    The prior's mean is the failure rate over all documents. Its weight comes
    from how much more the hosts' rates differ than chance would explain
    (method of moments for beta-binomial counts).
    """
    rules = document_failures()
    hosts = (
        measured.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("host_docs"), *[F.count_if(c).alias(f"failed_{r}") for r, c in rules.items()])
    )
    n, prior = F.col("host_docs"), []
    for rule in rules:
        failed = F.col(f"failed_{rule}")
        prior += [F.sum(failed).alias(f"all_{rule}"), F.sum(failed * failed / n).alias(f"square_{rule}")]
    totals = hosts.agg(F.sum(n).alias("docs"), F.count(F.lit(1)).alias("hosts"), *prior)
    judged = hosts.crossJoin(F.broadcast(totals))
    for rule in rules:
        mean = F.col(f"all_{rule}") / F.col("docs")
        spread = F.try_divide(F.col(f"square_{rule}") - mean * F.col(f"all_{rule}"), mean * (1 - mean))
        excess = F.try_divide(spread - F.col("hosts"), F.col("docs") - F.col("hosts"))
        alike = F.least(F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(1e-6)), F.lit(0.999))
        weight = 1 / alike - 1
        judged = judged.withColumn(f"rate_{rule}", (F.col(f"failed_{rule}") + mean * weight) / (n + weight))
    worst = F.greatest(*[F.col(f"rate_{rule}") for rule in rules])
    return judged.select(
        "host", "host_docs", *[f"rate_{rule}" for rule in rules], (worst > max_failure_rate).alias("host_failed")
    )


def apply_host_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures, own failure and the final decision for every document.

    A NULL text counts as empty, so it fails for having too few words. A
    document without a host is judged by its own measures alone. Repeated rows
    are judged one by one; an empty table gives an empty result.
    """
    measured = settle(measure_documents(docs, host), "measures")
    rules = document_failures()
    failed = rules["short"] | rules["repeats"]
    return (
        measured.join(host_verdicts(measured), "host", "left")
        .withColumn("base_failed", failed)
        .withColumn("host_failed", F.coalesce("host_failed", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, their own and their host's."""
    judged = apply_host_rules(documents(spark, folder))
    rates = [f"rate_{rule}" for rule in document_failures()]
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_docs", *rates, "host_failed")
