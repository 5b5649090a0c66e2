"""CSV text parsing, CSV sinks, layers and the strict warehouse load.

All file bodies below are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest

from triageflow.plans import load
from triageflow.sources import catalog
from triageflow.sources.tables import SOURCE_HEADER_NAMES


def _files(spark, items, kind="source"):
    return spark.createDataFrame([(n, kind, b) for n, b in items], "file_name string, kind string, body string")


def _source_body(rows, extra=True, crlf=False):
    header = list(reversed(SOURCE_HEADER_NAMES)) + (["Record Status"] if extra else [])
    lines = [",".join(f'"{h}"' if "/" in h else h for h in header)]
    for r in rows:
        vals = list(reversed(r)) + (["Active"] if extra else [])
        lines.append(",".join(vals))
    sep = "\r\n" if crlf else "\n"
    return sep.join(lines) + sep


def test_layers_reject_unknown_names_and_modes(tmp_path):
    root = str(tmp_path)
    assert catalog.layer_path(root, "raw", "x").endswith("/raw/x")
    with pytest.raises(ValueError, match="gold"):
        catalog.layer_path(root, "gold", "x")
    with pytest.raises(ValueError, match="ftp"):
        catalog.storage_root("ftp", root)
    with pytest.raises(ValueError):
        catalog.storage_root("s3", root)


HOSPITAL_HEADER = "facility_id,facility_name,address,city,state,zip_code,county,telephone_number"


def test_strict_load_rejects_whole_files(spark, tmp_path):
    good = HOSPITAL_HEADER + "\n00000001,Good,1 MAIN ST,CITY,MD,00601,C,UNKNOWN\n00000001,Good,1 MAIN ST,CITY,MD,00601,C,UNKNOWN\n"
    bad_state = HOSPITAL_HEADER + "\n00000002,Ok,1 ST,C,MD,1,C,P\n00000003,Bad,1 ST,C,MDX,1,C,P\n"
    extra = HOSPITAL_HEADER + "\n00000004,Ok,1 ST,C,MD,1,C,P,EXTRA\n"
    null_name = HOSPITAL_HEADER + "\n00000005,NULL,1 ST,C,MD,1,C,P\n"
    measure_header = "facility_id,measure_id,measure_name,start_date,end_date,score_numeric,score_raw,score_available,sample_size,footnote"
    bad_date = measure_header + "\n00000001,OP_18b,m,2024-02-30,2024-12-31,1.0,1,true,5,\n"
    long_note = measure_header + "\n00000001,OP_18b,m,2024-01-01,2024-12-31,1.0,1,true,5,12345678901\n"
    bad_minutes = measure_header + "\n00000001,OP_18b,m,2024-01-01,2024-12-31,abc,1,true,5,\n"
    ok_measure = measure_header + '\r\n00000001,OP_18b,"m, x",2024-01-01,2024-12-31,,NULL,false,,"2, 3"\r\n'
    files = spark.createDataFrame(
        [
            ("h_good", "hospital_standardized", good),
            ("h_state", "hospital_standardized", bad_state),
            ("h_extra", "hospital_standardized", extra),
            ("h_null", "hospital_standardized", null_name),
            ("m_date", "ed_throughput_standardized", bad_date),
            ("m_note", "ed_throughput_standardized", long_note),
            ("m_min", "ed_throughput_standardized", bad_minutes),
            ("m_ok", "ed_throughput_standardized", ok_measure),
        ],
        "file_name string, kind string, body string",
    )
    result = load.run_load(spark, files, "loadtest", str(tmp_path / "loadtest.db"))
    decision = {r["file_name"]: (r["loaded"], r["records"]) for r in result.report.collect()}
    assert decision == {
        "h_good": (True, 2),
        "h_state": (False, 2),
        "h_extra": (False, 1),
        "h_null": (False, 1),
        "m_date": (False, 1),
        "m_note": (False, 1),
        "m_min": (False, 1),
        "m_ok": (True, 1),
    }
    assert spark.table("loadtest.hospital_standardized").count() == 2
    m = spark.table("loadtest.ed_throughput_standardized").collect()
    assert len(m) == 1 and m[0]["measure_name"] == "m, x" and m[0]["score_raw"] is None
    assert m[0]["score_available"] is False and m[0]["footnote"] == "2, 3"
    audit = {r["table_name"]: r["row_count"] for r in load.load_audit(spark, "loadtest").collect()}
    assert audit == {"HOSPITAL_STANDARDIZED": 2, "ED_THROUGHPUT_STANDARDIZED": 1}
