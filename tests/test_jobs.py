"""Jobs that write layers: reruns, gates and end-to-end equality."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from triageflow.operators.quality import ValidationError
from triageflow.plans import ingest, jobs, queries
from triageflow.sources import csv_blocks
from triageflow.sources.tables import  care_measures


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_refresh_rerun_gives_same_layers(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path / "tower")
    first = _bag(jobs.refresh(spark, folder, root))
    second = _bag(jobs.refresh(spark, folder, root))
    assert first == second
    assert first == _bag(queries.control_tower_mart(spark, folder))


def test_ingest_gate_stops_before_writing(spark, data_dir, tmp_path):
    source = care_measures(spark, os.path.join(data_dir, "sf0.001")).withColumn("condition", F.lit("Sepsis Care"))
    raw_root = str(tmp_path / "raw")
    with pytest.raises(ValidationError, match="empty"):
        ingest.run_ingest(source, raw_root)
    assert not os.path.exists(raw_root)


def test_failed_gate_keeps_earlier_outputs(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    raw_root = str(tmp_path / "raw")
    jobs.ingest_job(spark, folder, raw_root)
    before = spark.read.parquet(f"{raw_root}/measure_extract").count()
    bad = care_measures(spark, folder).withColumn("condition", F.lit("other"))
    with pytest.raises(ValidationError):
        ingest.run_ingest(bad, raw_root)
    assert spark.read.parquet(f"{raw_root}/measure_extract").count() == before


def test_sink_and_layer_queries(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    single = jobs.sink_csv_single(spark, folder).collect()[0]
    mart_rows = queries.control_tower_mart(spark, folder).count()
    assert (single["data_files"], single["header_lines"], single["records"], single["roundtrip_equal"]) == (
        1,
        1,
        mart_rows,
        True,
    )
    layers = {r["layer"]: (r["path_suffix"], r["equal"]) for r in jobs.layer_roundtrip(spark, folder).collect()}
    assert layers == {"raw": ("raw/hospital_reference", True), "curated": ("curated/hospital_reference", True)}
    landing = ingest.landing(care_measures(spark, folder)).measures
    assert _bag(jobs.sink_csv(spark, folder)) == _bag(landing)
    assert _bag(jobs.scan_landing_csv(spark, folder)) == _bag(landing)
    facilities = queries.standardize_facilities(spark, folder)
    assert _bag(jobs.replace_typed_table(spark, folder)) == _bag(facilities)


@pytest.mark.parametrize("block_chars", [1, 60, csv_blocks.BLOCK_CHARS])
@pytest.mark.parametrize("split_bytes", ["64", "128m"])
def test_records_of_one_file_are_the_same_however_it_is_split(spark, tmp_path, block_chars, split_bytes):
    """Made-up records with quotes, commas and line ends inside fields, in two files with headers of their own."""
    names = ["id", "note"]
    rows = [[str(i), ['plain', 'two\nlines', 'a "quoted", word\n\n"', "", "\r\n", "é\n" * 60][i % 6]] for i in range(60)]
    for k, order in enumerate(([0, 1], [1, 0])):
        with open(tmp_path / f"{k}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator=["\n", "\r\n"][k])
            writer.writerows([[r[o] for o in order] + ["more"] for r in [names, *rows[k * 30 : k * 30 + 30]]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        blocks = csv_blocks.write_blocks(spark, str(tmp_path), block_chars)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = csv_blocks.csv_records(blocks, names).collect()
    assert sorted(r["fields"] for r in found) == sorted(rows)
    assert blocks.select("file_name", "start").distinct().count() > 2 or split_bytes != "64"


def test_refresh_stopped_between_stages_ends_as_a_clean_run(spark, data_dir, tmp_path):
    folder, root = os.path.join(data_dir, "sf0.001"), str(tmp_path / "tower")
    jobs.ingest_job(spark, folder, f"{root}/raw")  # stopped after the first stage
    assert _bag(jobs.refresh(spark, folder, root)) == _bag(queries.control_tower_mart(spark, folder))
