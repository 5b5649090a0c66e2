"""From raw documents to token ids, in five stages.

Every stage works on all that the one before it kept, and all but the last return
the columns of ``documents``. ``run`` writes each stage's result to the shared
checkpoint folder, so a lost executor never costs more than part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm import byte_network, decontaminate, jaccard_join, line_dedup, pieces
from triageflow.llm.common import documents, settle


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality network rejects; it learns from the folder's labels."""
    net = byte_network.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = byte_network.classify(docs, net)
    return scored.where(F.col("score") >= byte_network.KEEP_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines seen before, and documents of which nothing is left."""
    left = line_dedup.drop_repeated_lines(docs)
    left = left.where((F.col("n_deleted") == 0) | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        left = left.withColumn("n_chars", F.when(F.col("n_deleted") > 0, size).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's piece ids, by the vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, pieces.read_model(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good_text),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
