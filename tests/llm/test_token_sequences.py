"""Token files written and read back, on texts made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from triageflow.llm import token_sequences as ts

TEXTS = [None, "", "Hello,  world!", "don't\tstop\r\nNOW 123 é́  x", "a\x1cb ", "word " * 3000, "x" * 5000, "Hello,  world!"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def ids_of(model, text):
    return [*Tokenizer.from_str(model).encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encoded_apart_give_the_ids_of_the_whole_text(model, monkeypatch):
    monkeypatch.setattr(ts, "STRETCH", 50)
    monkeypatch.setattr(ts, "MEMORY", 3)
    coder = ts.WordEncoder(model)
    for text in TEXTS[1:]:
        assert [*np.concatenate([np.zeros(0, int), *coder.encode(text)]), 1] == ids_of(model, text)


@pytest.mark.parametrize("file_tokens", [1, 4000, ts.FILE_TOKENS])
def test_documents_come_back_in_order(spark, tmp_path, model, file_tokens):
    rows = [(None if i == 6 else i, t, "own") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    files = ts.write_sequences(docs, model, 1, f"file://{tmp_path}/tokens", length=16, file_tokens=file_tokens)
    found = sorted(ts.read_documents(files, docs.schema["doc_id"].dataType).collect(), key=lambda r: r["start"])
    order = [6, 0, 1, 2, 3, 4, 5, 7]  # the missing id comes first
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 3, 4, 5, 7]
    expected = [ids_of(model, TEXTS[i]) for i in order]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == expected
    assert [r["start"] for r in found] == [sum(map(len, expected[:i])) for i in range(len(order))]


def test_sequences_are_views_of_the_file(spark, tmp_path, model):
    docs = spark.createDataFrame([(1, "word " * 40_000), (2, "end")], "doc_id bigint, text string").coalesce(1)
    files = ts.write_sequences(docs, model, 1, str(tmp_path / "tokens"), length=32)
    total = files.agg(F.sum("n_tokens")).first()[0]
    for row in files.where("n_tokens > 100").collect():
        file, before = ts.SequenceFile(row["file"]), pa.total_allocated_bytes()
        ids, mask = file[len(file) - 1]
        assert len(ids) == len(mask) == 32 and not ids.flags.owndata and (ids[mask.true_count :] == 0).all()
        assert pa.total_allocated_bytes() - before < 4096
        assert sum(file[i][1].true_count for i in range(len(file))) == row["n_tokens"] <= total
        with pytest.raises(IndexError):
            file[len(file)]


def test_no_documents(spark, tmp_path, model):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    files = ts.write_sequences(none, model, 1, str(tmp_path / "tokens"))
    assert ts.read_documents(files, none.schema["doc_id"].dataType).count() == 0
