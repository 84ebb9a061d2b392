"""Removal of lines that many documents share, found with two Bloom filters.

A first pass over the documents fills two filters with hashes of their lines: one for
hashes seen once, one for hashes seen again. A second pass looks every line up in the
"seen again" filter. Only such suspects are shuffled, to count the documents that hold
them and to choose the one that keeps the line. Documents are then rebuilt without the
others' copies.

The filters are built in segments, each by its own task. Only the second one is broadcast,
and its size follows the number of repeated lines, so that lines found once stay rare
among the suspects as the corpus grows. Past some billion lines the filters fill up, which
makes more lines suspects and costs shuffling, but changes nothing in the result. A
128-bit digest stands for a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.texts import free_names, lower, map_batches, raw, text_bytes
from railyard.session import durable, read_table

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
FILTER_BITS = 1 << 31  # places of each filter while it is filled
_SEGMENTS = 64
_SEGMENT_BITS = 1 << 23  # the most places that a segment keeps for the broadcast, 64 MB in all
_ROOM = 16  # places for each one that is taken

_BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, min_characters: int = MIN_CHARACTERS) -> list[bytes | None]:
    """For each line, the digest of its stripped, lower-cased form; None where that is too short."""
    keys = [line.strip(_BLANKS) for line in lower(text).split(b"\n")]
    return [
        xxhash.xxh3_128_digest(key)
        if len(key) >= 4 * min_characters
        or (len(key) >= min_characters and len(key.decode("utf-8", "replace")) >= min_characters)
        else None
        for key in keys
    ]


def _own_keys(text: bytes, min_characters: int) -> list[bytes]:
    return list(set(line_keys(text, min_characters)) - {None})


def _bits(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """Two filter positions for each key."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2) & np.uint64(filter_bits - 1)


class Repeats(NamedTuple):
    """The hashes that were seen again: packed bits of all segments, each segment's first byte, and its places less one."""

    packed: np.ndarray
    starts: np.ndarray
    masks: np.ndarray

    def may_hold(self, bits: np.ndarray, filter_bits: int) -> np.ndarray:
        """Whether both places of each hash are taken."""
        segments = bits // np.uint64(filter_bits // _SEGMENTS)
        places = bits & self.masks[segments]
        found = self.packed[self.starts[segments] + (places >> np.uint64(3))]
        return (found >> (np.uint8(7) - (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _packed(taken: np.ndarray, most: int) -> bytes:
    """The taken places as packed bits, folded to a power of two with room for them, `most` at most."""
    size = max(8, min(most, _SEGMENT_BITS, 1 << (_ROOM * len(taken)).bit_length()))
    places = np.zeros(size, bool)
    places[taken & (size - 1)] = True
    return np.packbits(places).tobytes()


def _seen_again(docs: DataFrame, min_characters: int, filter_bits: int) -> Repeats:
    """The filter of line hashes that occur in more than one document."""
    segment_bits = filter_bits // _SEGMENTS

    def positions(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = [key for text in text_bytes(batch, "_text") for key in _own_keys(text, min_characters)]
        distinct, counts = np.unique(_bits(keys, filter_bits), axis=0, return_counts=True)
        bits = np.sort(np.repeat(distinct, np.minimum(counts, 2), axis=0).ravel())
        edges = np.searchsorted(bits, np.arange(_SEGMENTS + 1, dtype=np.uint64) * np.uint64(segment_bits))
        parts = [
            (bits[begin:end] % np.uint64(segment_bits)).astype(np.uint32).tobytes() for begin, end in zip(edges, edges[1:])
        ]
        return pa.RecordBatch.from_arrays([pa.array(range(_SEGMENTS), pa.int32()), pa.array(parts)], names=["segment", "bits"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(segment_bits, bool), np.zeros(segment_bits, bool)
        for batch in batches:
            segment = batch.column(0)[:1]
            for part in batch.column(1).to_pylist():
                bits, counts = np.unique(np.frombuffer(part, np.uint32), return_counts=True)
                again[bits[(counts > 1) | once[bits]]] = True
                once[bits] = True
        yield pa.RecordBatch.from_arrays([segment, pa.array([_packed(np.flatnonzero(again), segment_bits)])], names=["segment", "bits"])

    schema = "segment int, bits binary"
    segments = map_batches(docs, positions, schema).groupBy("segment").applyInArrow(fill, schema).collect()
    filled = {row.segment: bytes(row.bits) for row in segments}
    parts = [filled.get(segment, bytes(1)) for segment in range(_SEGMENTS)]
    sizes = np.array([len(part) for part in parts], np.uint64)
    return Repeats(np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes, sizes * np.uint64(8) - np.uint64(1))


def repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """(`_doc`, `_keys`): the digests of the lines that each document loses to another one.

    A line of at least `min_characters` found in `min_documents` rows stays only where
    the id is largest. `min_documents` is 2 or more.
    """
    rows = docs.select(F.col(id_col).alias("_doc"), raw(text_col).alias("_text"))
    again = docs.sparkSession.sparkContext.broadcast(_seen_again(rows, min_characters, filter_bits))

    def suspects(batch: pa.RecordBatch) -> pa.RecordBatch:
        holders: dict[bytes, list] = {}
        for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch, "_text")):
            if keys := _own_keys(text, min_characters):
                bits = _bits(keys, filter_bits)
                for at in np.flatnonzero(again.value.may_hold(bits, filter_bits)):
                    holders.setdefault(keys[at], []).append(doc)
        return pa.RecordBatch.from_arrays(
            [pa.array(list(holders), pa.binary()), pa.array(list(holders.values()), pa.list_(batch.schema.field(0).type))],
            names=["key", "holders"],
        )

    schema = rows.select(F.lit(b"").alias("key"), F.array("_doc").alias("holders")).schema
    found = durable(map_batches(rows, suspects, schema))
    confirmed = (
        found.groupBy(F.col("key").alias("repeated"))
        .agg(F.sum(F.size("holders")).alias("documents"), F.max(F.array_max("holders")).alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    return (
        found.join(confirmed, F.col("key") == F.col("repeated"))
        .select("key", "keeper", F.explode("holders").alias("_doc"))
        .filter(~F.col("_doc").eqNullSafe(F.col("keeper")))
        .groupBy("_doc")
        .agg(F.collect_set("key").alias("_keys"))
    )


def _without(text: bytes, dropped: list[bytes] | None, min_characters: int) -> tuple[bytes, int, int]:
    """The text without the dropped lines, its lines before, and how many went."""
    lines = text.split(b"\n")
    if not dropped:
        return text, len(lines), 0
    gone = set(dropped)
    kept = [line for line, key in zip(lines, line_keys(text, min_characters)) if key not in gone]
    return b"\n".join(kept), len(lines), len(lines) - len(kept)


def dedup_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Per row of `docs`: `id_col`, the remaining `text`, `n_lines` before and `n_dropped`.

    Every row counts as a document, repeated rows too; rows with the largest id all keep
    the line. Rows without an id keep a line only where no row with one holds it. A
    missing or empty text is one empty line. A text that loses all lines is empty.
    """
    options = {"min_characters": min_characters, "min_documents": min_documents, "filter_bits": filter_bits}
    lost = repeated_lines(docs, id_col=id_col, text_col=text_col, **options)
    rows = docs.select(F.col(id_col), raw(text_col).alias("_text"))
    joined = rows.join(lost, F.col(id_col).eqNullSafe(F.col("_doc")), "left").select(id_col, "_text", "_keys")

    def rebuild(batch: pa.RecordBatch) -> pa.RecordBatch:
        rebuilt = [
            _without(text, keys, min_characters)
            for text, keys in zip(text_bytes(batch, "_text"), batch.column(2).to_pylist())
        ]
        texts, before, dropped = zip(*rebuilt)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before), pa.array(dropped)],
            names=[id_col, "text", "n_lines", "n_dropped"],
        )

    schema = rows.select(id_col, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_lines")).withColumn(
        "n_dropped", F.lit(0).cast("long")
    )
    return map_batches(joined, rebuild, schema.schema)


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`docs` with all rows and columns, its texts without the lines that `dedup_lines` drops.

    `options` are the limits that `dedup_lines` takes. Texts that lose nothing stay as
    they are, missing ones too.
    """
    min_characters = options.get("min_characters", MIN_CHARACTERS)
    lost = repeated_lines(docs, id_col=id_col, text_col=text_col, **options)
    doc, keys_ = free_names(docs, "_doc", "_keys")
    joined = docs.join(lost.toDF(doc, keys_), F.col(id_col).eqNullSafe(F.col(doc)), "left").drop(doc)

    def rebuild(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.schema.get_field_index(text_col)
        texts = batch.column(at).cast(pa.binary()).to_pylist()
        kept = [
            _without(text, keys, min_characters)[0] if keys and text else text
            for text, keys in zip(texts, batch.column(batch.num_columns - 1).to_pylist())
        ]
        columns = batch.columns[:-1]
        columns[at] = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return map_batches(joined, rebuild, docs.schema)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others hold them too, and a digest of what stays."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
