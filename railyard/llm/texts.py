"""Shared pieces of the text operators: batches of raw bytes, words, and row filters.

Text columns travel to Python as UTF-8 bytes inside Arrow batches. A missing text
counts as an empty one everywhere in this package.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cases A-Z, keeps digits, letters and every non-ASCII byte, blanks the rest.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


def lower(text: bytes) -> bytes:
    """The text with A-Z lower-cased; other letters stay as they are."""
    return text.translate(_LOWER_BYTES)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes, b"" where missing."""
    values = batch.column(batch.schema.get_field_index(column))
    return [value or b"" for value in values.cast(pa.binary()).to_pylist()]


def text_groups(texts: list[bytes], size: int = 2 << 20) -> Iterator[list[bytes]]:
    """The texts in runs of about `size` bytes, for work that needs a multiple of a text's memory."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held > size:
            yield group
            group, held = [], 0
    yield group


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many more underscores before it as `df` needs to have no such column."""
    taken = {column.lower() for column in df.columns}
    return ["_" * next(n for n in range(len(taken) + 1) if "_" * n + name.lower() not in taken) + name for name in names]


def raw(column: str) -> Column:
    """The column as UTF-8 bytes, empty where missing."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def _pieces(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose last column, a text, adds up to `size` bytes or little more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    rows: int | None = None,
    size: int | None = None,
) -> DataFrame:
    """`function` applied to every Arrow batch of `df`; to save memory, to `rows` rows or about `size` bytes of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows or batch.num_rows or 1):
                part = batch.slice(start, rows)
                yield from map(function, _pieces(part, size) if size else [part])

    return df.mapInArrow(run, schema)


def keep_rows(docs: DataFrame, text_col: str, keep: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text `keep` accepts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(keep(text_bytes(batch, text_col)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
