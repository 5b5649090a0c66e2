"""Document lengths in flat token files that have no index.

A file is a plain run of token ids in which one id ends each document. Blocks of
a file are searched on their own, wherever a document happens to be cut, and a
prefix scan over the blocks' summaries puts the cut documents together again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triageflow.llm.common import settle

BLOCKS_PER_GROUP = 4096  # the scan runs over groups of blocks first, then inside each


def scan_blocks(blocks: DataFrame, separator: int, token_type: str) -> DataFrame:
    """file, block, its number of tokens, and where the separator occurs in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column("data"):
                tokens = np.frombuffer(data.as_buffer() if data.is_valid else b"", token_type)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                ["file", "block", "size", "ends"],
            )

    narrow = blocks.select("file", F.col("block").cast("long").alias("block"), "data")
    added = [T.StructField("size", T.LongType()), T.StructField("ends", T.ArrayType(T.LongType()))]
    return narrow.mapInArrow(run, T.StructType([narrow.schema["file"], narrow.schema["block"], *added]))


def count_tokens(blocks: DataFrame, separator: int, token_type: str = "<u2") -> DataFrame:
    """One row per document: file, its number in the file, first token, tokens without the separator.

    ``blocks`` holds ``file``, ``block`` (the order within the file) and
    ``data`` (whole tokens, little-endian). Two separators in a row enclose an
    empty document. Tokens after a file's last separator form a document with
    ``ended`` false. An empty file has no documents.
    """
    found = settle(scan_blocks(blocks, separator, token_type), "token_blocks")
    last_end = F.get("ends", F.size("ends") - 1) + 1  # NULL where the block has no separator
    summary = found.select(
        "file", "block", "size", "ends", F.floor(F.col("block") / BLOCKS_PER_GROUP).alias("part"),
        F.size("ends").cast("long").alias("closed"), last_end.alias("last_end"),
    )
    inside = Window.partitionBy("file", "part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    local = summary.withColumns(
        {
            "base": F.coalesce(F.sum("size").over(inside), F.lit(0)),
            "number": F.coalesce(F.sum("closed").over(inside), F.lit(0)),
        }
    ).withColumn("opened", F.max(F.col("base") + F.col("last_end")).over(inside))
    parts = local.groupBy("file", "part").agg(
        F.sum("size").alias("part_size"),
        F.sum("closed").alias("part_closed"),
        F.max(F.col("base") + F.col("last_end")).alias("part_end"),
    )
    across = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.withColumns(
            {
                "part_base": F.coalesce(F.sum("part_size").over(across), F.lit(0)),
                "part_number": F.coalesce(F.sum("part_closed").over(across), F.lit(0)),
            }
        )
        .withColumn("part_opened", F.coalesce(F.max(F.col("part_base") + F.col("part_end")).over(across), F.lit(0)))
        .withColumn("file_end", F.max(F.col("part_base") + F.col("part_size")).over(Window.partitionBy("file")))
        .drop("part_size", "part_closed", "part_end")
    )
    placed = local.join(carried, ["file", "part"])
    base = F.col("part_base") + F.col("base")
    opened = F.coalesce(F.col("part_base") + F.col("opened"), F.col("part_opened"))

    def document(end: Column, at: Column) -> Column:
        start = F.when(at > 0, base + F.get("ends", at - 1) + 1).otherwise(opened)
        return F.struct(
            (F.col("part_number") + F.col("number") + at).alias("document"),
            start.alias("first_token"),
            (base + end - start).alias("n_tokens"),
            F.lit(True).alias("ended"),
        )

    rest_start = F.coalesce(base + F.col("last_end"), opened)
    rest = F.struct(
        (F.col("part_number") + F.col("number") + F.col("closed")).alias("document"),
        rest_start.alias("first_token"),
        (F.col("file_end") - rest_start).alias("n_tokens"),
        F.lit(False).alias("ended"),
    )
    is_last = (base + F.col("size") == F.col("file_end")) & (F.col("size") > 0) & (rest_start < F.col("file_end"))
    documents = F.concat(F.transform("ends", document), F.when(is_last, F.array(rest)).otherwise(F.array().cast("array<struct<document:bigint,first_token:bigint,n_tokens:bigint,ended:boolean>>")))
    return placed.select("file", F.inline(documents))
