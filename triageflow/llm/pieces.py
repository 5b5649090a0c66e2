"""SentencePiece encoding and decoding with a piece vocabulary.

The best segmentation is the one whose pieces have the highest total score. An
Aho-Corasick automaton over all pieces reads the text once; at each position its
output links name every piece that ends there, and each relaxes the best score
of that position (Viterbi). Characters without a piece become byte pieces, so
any text decodes to exactly what was encoded.

The highest total score is SentencePiece's own rule for unigram models. It segments BPE
models by merging pairs instead, so with such a model most lines get other, and more,
pieces here than from that library, although they decode to the same text. Don't feed
them to a model that was trained on the library's ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triageflow.llm.common import documents

MARK = "▁"  # stands for a space inside pieces
BYTE_PENALTY = 10.0  # below the worst piece, for each character without a piece
MEMORY = 200_000  # segmented words kept per task


class PieceCodec:
    """Encoder and decoder for one serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(known.get_piece_size())
        self.bytes = {int(known.id_to_piece(i)[3:5], 16): i for i in ids if known.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model needs all 256 byte pieces, else some texts could not be decoded")
        self.text = [b""] * len(ids)
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.automaton, worst, self.split = ahocorasick.Automaton(), 0.0, True
        for i in ids:
            if known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i):
                continue
            piece, score = known.id_to_piece(i), known.get_score(i)
            self.automaton.add_word(piece, (len(piece), score, i))
            self.text[i] = piece.replace(MARK, " ").encode()
            self.split &= MARK not in piece.lstrip(MARK)
            worst = min(worst, score)
        self.automaton.make_automaton()
        self.unknown = worst - BYTE_PENALTY
        self.seen: dict[str, list[int]] = {}

    def segment(self, text: str) -> list[int]:
        """Best pieces for a stretch of text in which spaces are already marked."""
        size = len(text)
        best, back = [0.0] + [-np.inf] * size, [(1, -1)] * (size + 1)
        done = 0  # positions up to here are settled, but for what ends at them

        def fall_back(upto: int) -> None:
            # A character is spelled in bytes where no piece made a better path.
            nonlocal done
            while done < upto:
                done += 1
                if best[done - 1] + self.unknown > best[done]:
                    best[done], back[done] = best[done - 1] + self.unknown, (1, -1)

        for end, (length, score, piece) in self.automaton.iter(text):
            fall_back(end)
            if best[end + 1 - length] + score > best[end + 1]:
                best[end + 1], back[end + 1] = best[end + 1 - length] + score, (length, piece)
        fall_back(size)
        found: list[int] = []
        while size:
            length, piece = back[size]
            if piece < 0:
                found.extend(self.bytes[b] for b in reversed(text[size - 1].encode()))
            else:
                found.append(piece)
            size -= length
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text. An empty text has none."""
        if not text:
            return []
        out: list[int] = []
        # A mark that is really in the text is spelled in bytes, to tell it from a space.
        for k, part in enumerate(text.split(MARK)):
            if k:
                out.extend(self.bytes[b] for b in MARK.encode())
            marked = (part if k else " " + part).replace(" ", MARK)
            for word in self.words(marked):
                pieces = self.seen.get(word)
                if pieces is None:
                    if len(self.seen) >= MEMORY:
                        self.seen.clear()
                    pieces = self.segment(word)
                    if len(word) < 100:
                        self.seen[word] = pieces
                out.extend(pieces)
        return out

    def words(self, marked: str) -> Iterator[str]:
        """Stretches that no piece crosses: spaces and the word after them."""
        if not self.split:
            yield marked
            return
        spaces = ""
        for k, word in enumerate(marked.split(MARK)):
            spaces += MARK * bool(k)
            if word:
                yield spaces + word
                spaces = ""
        if spaces:
            yield spaces

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given."""
        joined = b"".join([self.text[i] for i in ids])
        return joined[1:].decode() if joined else ""


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file, or ``piece_bpe_32k.model`` in a folder; its size is bounded by its vocabulary."""
    with open(os.path.join(path, "piece_bpe_32k.model") if os.path.isdir(path) else path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The input's columns plus ``pieces``, the ids of the whole text, and ``n_pieces``.

    An empty text has no pieces; a NULL text has NULL pieces and NULL count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column("text")
                ids = [np.array(tool.encode(t.as_py()), np.int32) if t.is_valid else None for t in texts]
                sizes = [None if i is None else len(i) for i in ids]
                yield part.append_column("pieces", pa.array(ids, pa.list_(pa.int32()))).append_column(
                    "n_pieces", pa.array(sizes, pa.int64())
                )

    kept = docs.drop("pieces", "n_pieces")
    added = [T.StructField("pieces", T.ArrayType(T.IntegerType())), T.StructField("n_pieces", T.LongType())]
    return kept.mapInArrow(run, T.StructType([*kept.schema, *added]))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The input's columns plus ``decoded``, the text that its ``pieces`` spell; NULL stays NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                pieces = part.column("pieces")
                texts = [tool.decode(p.values.to_numpy().tolist()) if p.is_valid else None for p in pieces]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    kept = encoded.drop("decoded")
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("decoded", T.StringType())]))


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces, and whether they decode to the same text.

    ``tokenizer`` is a model file or a folder of tokenizers; by default the
    folder that ``TOKENIZER_DIR`` names.
    """
    model = read_model(tokenizer or os.environ["TOKENIZER_DIR"])
    encoded = encode_documents(documents(spark, folder).select("doc_id", "text"), model)
    return decode_documents(encoded, model).select(
        "doc_id", "n_pieces", "pieces", F.col("decoded").eqNullSafe(F.col("text")).alias("same_text")
    )
