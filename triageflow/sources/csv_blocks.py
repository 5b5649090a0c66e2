"""Source CSV files read in parallel, however large a single file is.

A quoted field may hold line ends, so a place in the middle of a file doesn't show
whether it lies inside quotes. Spark reads the files as lines, many tasks to a file, and
the lines are written as blocks of text with the number of their quotes. A prefix scan
over those numbers gives the quote state at the start of every block; then each block is
split into records on its own. Only records that cross a block's edge are put together
from their parts. Quotes must enclose whole fields and be doubled inside, as CSV writers do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triageflow.session import workspace
from triageflow.sources.tables import SOURCE_COLUMNS, SOURCE_HEADER_NAMES

BLOCK_CHARS = 4_000_000
PLACE = ["file_name", "start", "part"]  # a block's file, the byte where its split starts, its number in the split


def write_blocks(spark: SparkSession, path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """All files under ``path`` as blocks of whole lines; a file's first block also has its ``header``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import csv
        import io

        key, part, lines, size = None, 0, [], 0

        def block() -> pa.RecordBatch:
            text, header = "\n".join(lines) + "\n", None
            if key[1] == 0 and part == 0:
                header = next((r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if r), [])
            row = {"file_name": key[0], "start": key[1], "part": part, "quotes": text.count('"'), "header": header, "text": text}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            names, starts = batch.column("file_name").to_pylist(), batch.column("start").to_pylist()
            for name, start, line in zip(names, starts, batch.column("value").to_pylist()):
                if (name, start) != key or size >= block_chars:
                    if lines:
                        yield block()
                    part = part + 1 if (name, start) == key else 0
                    key, lines, size = (name, start), [], 0
                lines.append(line)
                size += len(line) + 1
        if lines:
            yield block()

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("file_name", text), ("start", number), ("part", number), ("quotes", number), ("header", pa.list_(text)), ("text", text)])
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"))
    ddl = "file_name string, start long, part long, quotes long, header array<string>, text string"
    target = f"{workspace(spark, 'source_blocks')}/blocks"
    lines.mapInArrow(run, ddl).write.parquet(target)
    return spark.read.schema(ddl).parquet(target)


def _split(text: str, inside: bool) -> tuple[str, str, str]:
    """The end of a record begun earlier, whole records, and the start of one that goes on later."""
    import numpy as np

    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(data == 10)
    closed = ends[(np.cumsum(data == 34)[ends] + inside) % 2 == 0] + 1
    if not len(closed):
        return (text, "", "") if inside else ("", "", text)
    first, last = int(closed[0]) if inside else 0, int(closed[-1])
    return tuple(data[a:b].tobytes().decode() for a, b in ((0, first), (first, last), (last, len(data))))


def _records(text: str) -> Iterator[list[str]]:
    import csv
    import io

    csv.field_size_limit(2**31 - 1)
    return (r for r in csv.reader(io.StringIO(text, newline="")) if r)


def csv_records(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """``file_name`` and ``fields``, the named columns of every record by the header of its file.

    A file without one of the columns fails with an error naming both. Columns that a
    short record lacks are empty.
    """
    headers = blocks.where(F.col("header").isNotNull()).select("file_name", "header")
    wanted = F.array(*map(F.lit, names))
    lacking = headers.select("file_name", F.get(F.array_except(wanted, "header"), F.lit(0)).alias("name")).where("name is not null").first()
    if lacking:
        raise ValueError(f"{lacking['file_name']}: required column {lacking['name']!r} is missing from the header")
    before = Window.partitionBy("file_name").orderBy("start", "part").rowsBetween(Window.unboundedPreceding, -1)
    state = blocks.select(*PLACE, "quotes", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    state = state.withColumn("left_open", (F.col("quotes") + F.col("inside").cast("long")) % 2 == 1).drop("quotes")
    known = blocks.select(*PLACE, "text", F.col("header").isNotNull().alias("first")).join(state.join(headers, "file_name"), PLACE)
    names = list(names)

    def arranged(row: dict, records: Iterator[list[str]]) -> pa.RecordBatch:
        at = [row["header"].index(n) for n in names]
        fields = [[r[p] if p < len(r) else "" for p in at] for r in records]
        return pa.RecordBatch.from_pylist([{"file_name": row["file_name"], "fields": f} for f in fields], record_schema)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records = _records(_split(row["text"], row["inside"])[1])
                if row["first"]:
                    next(records, None)
                yield arranged(row, records)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                head, _, tail = _split(row["text"], row["inside"])
                found = [(opens, text) for opens, text in ((0, head), (1, tail)) if text]
                yield pa.RecordBatch.from_pylist([{**{c: row[c] for c in (*PLACE, "header")}, "opens": o, "text": t} for o, t in found], edge_schema)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield arranged(row, _records(row["text"]))

    string, number = pa.string(), pa.int64()
    record_schema = pa.schema([("file_name", string), ("fields", pa.list_(string))])
    edge_schema = pa.schema([("file_name", string), ("start", number), ("part", number), ("header", pa.list_(string)), ("opens", number), ("text", string)])
    cut = known.where("inside or left_open").mapInArrow(edges, "file_name string, start long, part long, header array<string>, opens long, text string")
    # Only blocks whose edge lies inside a record have rows here.
    so_far = Window.partitionBy("file_name").orderBy("start", "part", "opens").rowsBetween(Window.unboundedPreceding, 0)
    parts = cut.withColumn("record", F.sum("opens").over(so_far))
    ordered = F.array_sort(F.collect_list(F.struct("start", "part", "opens", "text")))
    stitched = parts.groupBy("file_name", "record").agg(F.first("header").alias("header"), F.concat_ws("", F.transform(ordered, lambda p: p["text"])).alias("text"))
    ddl = "file_name string, fields array<string>"
    return known.mapInArrow(whole, ddl).unionByName(stitched.mapInArrow(joined, ddl))


def read_source_csv(spark: SparkSession, path: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The 16 extract columns of all source CSV files under ``path``, each with a header of its own.

    Columns are matched by name, in any order; others are ignored. An empty field is NULL;
    every other value, including the text NULL, is kept exactly. A missing path or column
    fails with an error naming it.
    """
    records = csv_records(write_blocks(spark, path, block_chars), SOURCE_HEADER_NAMES)
    return records.select(*[F.nullif(F.col("fields")[i], F.lit("")).alias(c) for i, c in enumerate(SOURCE_COLUMNS)])
