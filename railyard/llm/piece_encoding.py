"""SentencePiece encoding and decoding with a table of distinct chunks.

SentencePiece turns every space into a marker before it segments a text. When no piece
of the vocabulary holds a marker behind another character, no piece can reach from one
marked word into the next, so a text's ids are the ids of its marked words in a row. A
task then segments each distinct marked word once and joins the ids back by position.
Models without that property segment whole texts.

Ids are packed as little-endian unsigned 32-bit integers, four bytes each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from railyard.llm.texts import map_batches, raw, text_bytes, text_groups, tokenizer_file
from railyard.session import read_table

MARKER = "▁"
TABLE_CHUNKS = 1 << 17  # distinct chunks that a task remembers before it starts its table anew
ROWS = 500  # documents encoded or decoded at a time

_CHUNK = re.compile(" ( *[^ ]*)")


def marked_words(text: str) -> list[str]:
    """The chunks that each begin with a run of markers, in order, short of their first marker."""
    if not text:
        return []
    marked = " " + text.replace(MARKER, " ")
    return _CHUNK.findall(marked) if "  " in marked else marked[1:].split(" ")


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def chunks_are_independent(model: bytes) -> bool:
    """Whether a text's ids are the ids of its marked words, one after another."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    return (
        rules.add_dummy_prefix
        and rules.escape_whitespaces
        and not rules.remove_extra_whitespaces
        and not rules.precompiled_charsmap
        and not proto.trainer_spec.treat_whitespace_as_suffix
        and proto.trainer_spec.byte_fallback
        and not any(MARKER in piece.piece.lstrip(MARKER) for piece in proto.pieces)
    )


class Encoder:
    """Encodes texts with one model, remembering the ids of distinct marked words."""

    def __init__(self, model: bytes, table_chunks: int = TABLE_CHUNKS):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.chunked = chunks_are_independent(model)
        self.table_chunks = table_chunks
        self.begin, self.end = (_pack([i]) for i in (self.processor.bos_id(), self.processor.eos_id()))
        self._start_table()

    def _start_table(self) -> None:
        self.table = {"": _pack([self.processor.piece_to_id(MARKER)])}

    def _learn(self, chunks: set[str]) -> None:
        """Segment the chunks that the table lacks."""
        missing = [chunk for chunk in chunks if chunk not in self.table]
        if len(self.table) + len(missing) > self.table_chunks:
            self._start_table()
            missing = list(chunks - self.table.keys())
        self.table.update(zip(missing, map(_pack, self.processor.encode(missing, num_threads=1))))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each text's packed ids between the begin and the end id."""
        for group in text_groups(texts):
            decoded = [text.decode("utf-8", "replace") for text in group]
            if self.chunked:
                split = [marked_words(text) for text in decoded]
                self._learn(set().union(*split))
                ids = (b"".join(map(self.table.__getitem__, chunks)) for chunks in split)
            else:
                ids = map(_pack, self.processor.encode(decoded, num_threads=1))
            yield from (self.begin + packed + self.end for packed in ids)


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_texts(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: `id_col` and `ids`, the packed ids of the whole text.

    A missing or empty text gives the begin and end ids alone. Repeated rows are each
    encoded; other columns, whatever their names, are left out.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _encoder(model.value)
        ids = pa.array(list(encoder.encode(text_bytes(batch, "_text"))), pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_col, "ids"])

    rows = docs.select(F.col(id_col), raw(text_col).alias("_text"))
    return map_batches(rows, encode, rows.select(id_col, F.col("_text").alias("ids")).schema, ROWS)


def decode_ids(encoded: DataFrame, model_path: str, *, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """`encoded` with `text_col`, the text that the packed ids in `ids_col` stand for (missing ids: empty)."""
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        processor = _encoder(model.value).processor
        packed = text_bytes(batch, ids_col)
        texts = pa.array([processor.decode(np.frombuffer(ids, "<u4").tolist()) if ids else "" for ids in packed], pa.string())
        return pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text_col])

    return map_batches(encoded, decode, encoded.withColumn(text_col, F.lit("")).schema, ROWS)


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    path = model_path or tokenizer_file("piece_bpe_32k.model")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
