"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.session import workspace

# ASCII white space; everything else belongs to a word.
SPACE = b" \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and never a recomputation of what came before.
    """
    path = f"{workspace(df.sparkSession, 'llm')}/{purpose}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and, in the struct ``own``, all other columns, whose names then clash with none added later."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("own")] if others else []))


def own_column(name: str) -> Column:
    """A column of the table that was given to ``set_apart``."""
    return F.col(name if name in ("doc_id", "text") else f"own.`{name}`").alias(name)


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id's text modulo ``buckets``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets
