"""Removal of lines that repeat an earlier run of lines.

A run counts as repeated when it holds at least ``MIN_RUN`` characters and also
stands earlier in the corpus. Such a run, however long and in however short lines,
is covered by its shortest parts of that size: one begins at each line, one ends at
each. Where such a part ends depends on its text alone, so equal runs have equal
parts, and only the first place of each part must be known: no pairs are compared.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm.common import documents, own_column, set_apart

MIN_RUN = 60  # characters of the shortest run that is deleted; line ends do not count


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``; with the id it identifies a document.

    Rows equal in both are one document delivered twice and share its fate.
    """
    return docs.withColumn("text_key", F.xxhash64("text"))


def parts_from_lines(text: Column, places: Column, min_run: int, back: bool) -> Column:
    """From each line that is not empty, the shortest part with ``min_run`` characters, or NULL near the end.

    ``places`` numbers those lines. ``previous`` is the number of the one before.
    """
    long_line, short_lines = rf"[^\n]{{{min_run},}}+", rf"(?:[^\n]\n*+){{{min_run - 1}}}[^\n]++"
    parts = F.regexp_extract_all(text, F.lit(rf"\G\n*+(?=({long_line}|{short_lines}))[^\n]++"), F.lit(1))
    rows = F.arrays_zip(parts, places, F.concat(F.array(F.lit(-1)), places))
    names = "array<struct<part: string, at: int, previous: int>>"
    return F.transform(rows.cast(names), lambda row: row.withField("back", F.lit(back)))


def line_parts(keyed: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """One row per part: its hash, the line ``at`` which it begins or ends, and how many lines after that one to delete too.

    A part may begin or end with empty lines. Only parts that begin with text need
    to delete more than one line: those cover the lines with too little text on
    either side to begin or end a part within the same run.
    """
    rows = keyed.where(F.length("text") > 0).select("doc_id", "text_key", F.split("text", "\n").alias("lines"))
    filled = F.filter(F.transform("lines", lambda line, at: F.when(line != "", at)), lambda at: at.isNotNull())
    # A long line is a part by itself, so its hash, written out to be as long as a part, can stand for it.
    digits = max(min_run, 20)
    short = F.transform(
        "lines", lambda line: F.when(F.length(line) < min_run, line).otherwise(F.lpad(F.xxhash64(line).cast("string"), digits, "0"))
    )
    rows = rows.select(
        "doc_id", "text_key", F.array_join(short, "\n").alias("text"), F.size("lines").alias("n"), filled.alias("filled")
    )
    from_end = F.transform(F.reverse("filled"), lambda at: F.col("n") - 1 - at)
    ahead = parts_from_lines(F.col("text"), F.col("filled"), min_run, False)
    back = parts_from_lines(F.reverse("text"), from_end, min_run, True)
    found = rows.select("doc_id", "text_key", "n", F.explode_outer(F.concat(ahead, back)).alias("p")).where("p.part is not null")
    more = F.length("p.part") - F.length(F.replace("p.part", F.lit("\n"), F.lit("")))
    found = found.select(
        "doc_id", "text_key", "n", "p.at", "p.back", F.xxhash64("p.part").alias("part"), more.alias("more"),
        F.explode(F.sequence(F.lit(0), F.col("p.at") - F.col("p.previous") - 1)).alias("empty"),
    )
    at = F.col("at") - F.col("empty")
    return found.where(~F.col("back") | (F.col("more") + F.col("empty") > 0)).select(
        "doc_id",
        "text_key",
        F.xxhash64("part", "empty", "back").alias("part"),
        F.when(F.col("back"), F.col("n") - 1 - at).otherwise(at).alias("at"),
        F.when(F.col("back") | (F.col("empty") > 0), 0).otherwise(F.col("more")).alias("more"),
    )


def repeated_lines(keyed: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Per document, the positions of lines in runs that occur earlier in the corpus.

    Earlier means a smaller id, or a smaller position in the same document.
    Every part is compared with its first occurrence only, never with all others.
    """
    parts = line_parts(keyed, min_run)
    place = F.struct("doc_id", "text_key", "at")
    first = parts.groupBy("part").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
    later = parts.join(first.where(F.col("times") > 1), "part").where(place != F.col("first"))
    lines = later.select("doc_id", "text_key", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("more"))).alias("at"))
    return lines.groupBy("doc_id", "text_key").agg(F.collect_set("at").alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The input with repeated runs of lines deleted from ``text``, plus ``n_lines`` and ``n_deleted``.

    The first occurrence of every line stays. Empty and NULL texts come back
    unchanged with no line deleted. A text whose lines all repeat becomes empty.
    """
    keyed = with_text_key(set_apart(docs))
    gone = repeated_lines(keyed).withColumnsRenamed({"doc_id": "gone_id", "text_key": "gone_key"})
    joined = keyed.join(
        gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_key")), "left"
    )
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeated")
    text = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    kept_text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(text)
    return joined.select(
        *[kept_text.alias(c) if c == "text" else own_column(c) for c in docs.columns if c not in ("n_lines", "n_deleted")],
        F.when(F.length("text") > 0, F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_deleted"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one already has."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_deleted", "text")
