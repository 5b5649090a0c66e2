"""Token ids in Arrow files of equal-length sequences.

Documents follow each other in ascending order of their ids, each closed by an end
id, and the run of tokens is cut into sequences of one length. A file holds record
batches of fixed-size lists: ``ids``, in two bytes each if the vocabulary allows, and
``mask``, one bit each, which is false for the padding of the file's last sequence.
``ended`` names the documents that end in a sequence, and ``ends`` their last tokens'
places in it. A reader maps the file into memory and sees any sequence without copying it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from triageflow.llm.common import documents, settle
from triageflow.session import workspace

LENGTH = 2048  # tokens of a sequence
ROWS = 128  # sequences of a record batch
FILE_TOKENS = 1 << 26  # a file is closed after the document that reaches this
MEMORY = 800_000  # encoded words kept by a worker process
STRETCH = 1_000_000  # characters of a very long text encoded at a time
SPACE = re.compile("[ \n]")
CLOSING = ".,;:!?"


class WordEncoder:
    """Ids of whole texts by a tokenizer that never joins characters across spaces, or a letter with a full stop.

    Such a tokenizer gives each stretch between these places the same ids wherever it
    stands, so a stretch is encoded once and then remembered. The first ones stay in
    memory: common words come early.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tool = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids in order, one array for each million characters or so."""
        start = 0
        while start < len(text):
            space = SPACE.search(text, start + STRETCH)
            stop = space.start() if space else len(text)
            words = text[start:stop].replace("\n", " ").split(" ")
            fresh = self.learn(set(words).difference(self.known))
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
            if len(self.known) > MEMORY:
                for word in fresh:
                    del self.known[word]
            start = stop

    def learn(self, words: set[str]) -> set[str]:
        """Encode and remember new words; a closing mark is encoded apart from its word."""
        closed = {w for w in words if w[-1] in CLOSING and w[-2:-1].isalpha()}
        plain = ((words - closed) | {w[:-1] for w in closed} | {w[-1] for w in closed}).difference(self.known)
        found = self.tool.encode_batch_fast(list(plain), add_special_tokens=False)
        self.known.update((word, np.array(ids.ids, np.uint32).tobytes()) for word, ids in zip(plain, found))
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in closed)
        return plain | closed


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    return WordEncoder(tokenizer)


class SequenceWriter:
    """Writes one file, a batch of full sequences at a time."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, length: int, token_type: pa.DataType) -> None:
        self.kind = token_type.to_pandas_dtype()
        self.length, self.held, self.size, self.total = length, [], 0, 0
        self.ends: list[int] = []  # where documents end, from the first held token on
        self.ended: list = []
        self.schema = pa.schema([("ids", pa.list_(token_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("ended", pa.list_(id_type)), ("ends", pa.list_(pa.int32()))])
        self.out = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        while self.size >= self.length * ROWS:
            self.flush(ROWS)

    def end(self, doc_id: object, end: int) -> None:
        """Close a document with its end id."""
        self.ends.append(self.size)
        self.ended.append(doc_id)
        self.add(np.array([end], np.uint32))

    def flush(self, rows: int) -> None:
        flat, size = np.concatenate(self.held), rows * self.length
        ids = np.zeros(size, self.kind)
        ids[: len(flat)] = flat[:size]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (ids, np.arange(size) < len(flat))]
        closed = int(np.searchsorted(self.ends, size))
        ends = np.array(self.ends[:closed], np.int32)
        offsets = pa.array(np.searchsorted(ends, np.arange(rows + 1) * self.length), pa.int32())
        names = pa.array(self.ended[:closed], self.schema.field("ended").type.value_type)
        lists += [pa.ListArray.from_arrays(offsets, a) for a in (names, pa.array(ends % self.length))]
        self.out.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))
        self.held, self.size = [flat[size:]], max(len(flat) - size, 0)
        self.ends, self.ended = [e - size for e in self.ends[closed:]], self.ended[closed:]

    def close(self) -> None:
        if self.size:
            self.flush(-(-self.size // self.length))
        self.out.close()


class SequenceFile:
    """Random access to a written file; sequences are views of the mapped file."""

    def __init__(self, path: str) -> None:
        store, name = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))

    def __len__(self) -> int:
        batches = self.reader.num_record_batches
        return (batches - 1) * ROWS + self.reader.get_batch(batches - 1).num_rows if batches else 0

    def __getitem__(self, at: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of one sequence."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        row = self.reader.get_batch(at // ROWS).slice(at % ROWS, 1)
        return row.column("ids").flatten().to_numpy(), row.column("mask").flatten()

    def documents(self) -> Iterator[tuple[list, list[bytes]]]:
        """For each batch the documents that end in it, and their ids as little-endian 32-bit numbers."""
        rest: list[bytes] = []
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()[: batch.column("mask").flatten().true_count]
            row = np.repeat(np.arange(batch.num_rows), batch.column("ends").value_lengths().to_numpy())
            cuts = [0, *(row * batch.schema.field("ids").type.list_size + batch.column("ends").flatten().to_numpy() + 1).tolist()]
            found = [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
            if found:
                found[0], rest = b"".join([*rest, found[0]]), []
            rest.append(ids[cuts[-1] :].astype("<u4").tobytes())
            yield batch.column("ended").flatten().to_pylist(), found


def write_sequences(docs: DataFrame, tokenizer: str, end: int, folder: str, length: int = LENGTH, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write all texts under ``folder``, which every executor must reach; one row per file.

    Returns ``file``, ``n_tokens`` and ``first_token``, the tokens in all files before. A
    NULL or empty text is an end id alone; a NULL id comes first; rows with the same id
    stay in the order they are read. A task that is run again writes new files, and
    only those of the finished run are in the result. No document crosses files.
    """
    largest = max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end)
    token_type = pa.uint16() if largest < 1 << 16 else pa.uint32()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = encoder(shared.value), TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        names, sizes, writer, sink = [], [], None, None
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    names.append(f"tokens-{task.partitionId():06d}-{len(names):05d}-{task.taskAttemptId()}.arrow")
                    sink = store.open_output_stream(f"{base}/{names[-1]}")
                    writer = SequenceWriter(sink, batch.schema.field("doc_id").type, length, token_type)
                for ids in coder.encode(text.as_py() or ""):
                    writer.add(ids)
                writer.end(doc_id, end)
                if writer.total >= file_tokens:
                    writer.close()
                    sink.close()
                    sizes.append(writer.total)
                    writer = None
        if writer is not None:
            writer.close()
            sink.close()
            sizes.append(writer.total)
        yield pa.RecordBatch.from_pydict({"file": pa.array([f"{folder}/{n}" for n in names], pa.string()), "n_tokens": pa.array(sizes, pa.int64())})

    files = settle(ordered.mapInArrow(run, "file string, n_tokens long"), "token_files")
    # One row for each file: a window over them is small at any size.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame, id_type: T.DataType) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (tokens of all documents before) and ``ids``, four bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("file").to_pylist(), batch.column("first_token").to_pylist()):
                for names, found in SequenceFile(path).documents():
                    sizes = np.array([len(f) // 4 for f in found], np.int64)
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.RecordBatch.from_pydict({"doc_id": names, "start": pa.array(starts), "ids": pa.array(found, pa.binary())}, schema)

    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("start", pa.int64()), ("ids", pa.binary())])
    spread = files.select("file", "first_token").repartition(max(files.count(), 1))
    return spread.mapInArrow(run, T.StructType([T.StructField("doc_id", id_type), T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())]))


def token_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None, end: int = 1) -> DataFrame:
    """Write all ``documents`` as token files; return place, length and checksum of each as read back.

    ``tokenizer`` is a tokenizer file; by default ``word_bpe_49k.json`` in the folder
    that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        model = f.read()
    docs = documents(spark, folder)
    files = write_sequences(docs, model, end, workspace(spark, "token_sequences"))
    return read_documents(files, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", F.floor(F.length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
