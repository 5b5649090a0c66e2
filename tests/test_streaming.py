"""Streaming jobs against brute-force batch versions, and restarts."""

from __future__ import annotations

import os

import pandas as pd

from triageflow.plans import jobs, queries


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _releases_pd(data_dir, sf="sf0.001"):
    pdf = pd.read_parquet(os.path.join(data_dir, sf, "measure_releases.parquet"))
    return pdf.drop_duplicates("change_seq")


def test_registered_streams_go_on_from_their_root(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.release_arrival_lag, jobs.stream_release_upserts, jobs.stream_source_files):
        root = str(tmp_path / job.__name__)
        first = _bag(job(spark, folder, root))
        written = sorted(p.name for p in (tmp_path / job.__name__).rglob("part-*"))
        assert _bag(job(spark, folder, root)) == first != []
        assert sorted(p.name for p in (tmp_path / job.__name__).rglob("part-*")) == written  # no file is read again
