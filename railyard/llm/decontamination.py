"""Benchmark decontamination: find benchmark passages that occur verbatim in documents.

Every Arrow batch of documents is a shard with its own word-level suffix array. Each
suffix of each benchmark item is binary-searched in it, which yields all places where
the item's next `window` words occur. Neighbouring hits of one item are joined into the
longest verbatim matches. No document text is shuffled.

Words outside the benchmark's vocabulary end every match, so only runs of known words
long enough to hold a window enter the array.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.texts import keep_rows, map_batches, raw, text_bytes, words
from railyard.session import durable, read_table

WINDOW = 10
BLOCK_BYTES = 8 << 20  # benchmark text searched per pass

_MATCHES = "array<struct<start:int,length:int,item_id:string>>"


class Suffixes(NamedTuple):
    """The searchable suffixes of a block of benchmark items."""

    vocabulary: dict[bytes, int]
    tokens: np.ndarray  # word numbers of all items
    starts: np.ndarray  # where each suffix begins in `tokens`
    lengths: np.ndarray  # words that must agree: the window, or a whole short item
    items: np.ndarray  # item of each suffix
    item_ids: list[str]


def item_suffixes(rows: list[tuple[str | None, bytes]], window: int) -> Suffixes:
    """Suffixes with at least `window` words left; a shorter item counts as one window."""
    vocabulary: dict[bytes, int] = {}
    tokens: list[int] = []
    starts: list[int] = []
    lengths: list[int] = []
    items: list[int] = []
    for item, (_, text) in enumerate(rows):
        numbers = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words(text)]
        if numbers:
            size = min(window, len(numbers))
            count = len(numbers) - size + 1
            starts += range(len(tokens), len(tokens) + count)
            lengths += [size] * count
            items += [item] * count
            tokens += numbers
    return Suffixes(
        vocabulary,
        np.array(tokens, np.int64),
        np.array(starts, np.int64),
        np.array(lengths, np.int64),
        np.array(items, np.int64),
        [item_id or "" for item_id, _ in rows],
    )


def _runs(tokens: np.ndarray, shortest: int) -> np.ndarray:
    """Positions inside runs of at least `shortest` known words, each run followed by one unknown word."""
    known = np.concatenate(([0], (tokens > 0).astype(np.int8), [0]))
    edges = np.flatnonzero(np.diff(known))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= shortest
    begins, sizes = begins[long], (ends - begins)[long] + 1
    offsets = np.cumsum(sizes) - sizes
    return np.repeat(begins - offsets, sizes) + np.arange(sizes.sum())


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `tokens` sorted by the `depth` words that follow, by prefix doubling."""
    ranks = tokens
    reach = 1
    while reach < depth:
        ahead = np.concatenate((ranks[reach:], np.zeros(min(reach, len(ranks)), ranks.dtype)))[: len(ranks)]
        _, ranks = np.unique(ranks * (int(ranks.max(initial=0)) + 1) + ahead, return_inverse=True)
        ranks = np.where(tokens > 0, ranks + 1, 0)
        reach *= 2
    return np.argsort(ranks, kind="stable")


def _narrow(
    column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, order: np.ndarray, depth: int, after: bool
) -> np.ndarray:
    """For each interval of `order`, the first place whose word at `depth` is not below (or is above) `wanted`."""
    low, high = low.copy(), high.copy()
    last = len(column) - 1
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = column[np.minimum(order[np.minimum(middle, last)] + depth, last)]
        right = open_ & ((found <= wanted) if after else (found < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def find_windows(tokens: np.ndarray, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """(position, suffix) of every place in `tokens` where a benchmark suffix's window occurs."""
    none = np.zeros(0, np.int64)
    if not len(suffixes.starts):
        return none, none
    places = _runs(tokens, int(suffixes.lengths.min()))
    if not len(places):
        return none, none
    column = np.concatenate((tokens, [0]))[places]
    deepest = int(suffixes.lengths.max())
    order = suffix_array(column, deepest)
    alive = np.arange(len(suffixes.starts))
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(order))
    positions, found = [none], [none]
    for depth in range(deepest):
        wanted = suffixes.tokens[suffixes.starts[alive] + depth]
        low, high = (
            _narrow(column, low, high, wanted, order, depth, after=False),
            _narrow(column, low, high, wanted, order, depth, after=True),
        )
        complete = (suffixes.lengths[alive] == depth + 1) & (low < high)
        counts = (high - low)[complete]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        positions.append(places[order[np.repeat(low[complete], counts) + within]])
        found.append(np.repeat(alive[complete], counts))
        stays = (low < high) & ~complete
        alive, low, high = alive[stays], low[stays], high[stays]
        if not len(alive):
            break
    return np.concatenate(positions), np.concatenate(found)


def shard_matches(texts: list[bytes], suffixes: Suffixes) -> tuple[np.ndarray, list[int]]:
    """Longest verbatim matches in a shard of documents, and each document's word count.

    A match is a row (document, start, length, item), in words from the document's start.
    """
    number = suffixes.vocabulary.get
    counts: list[int] = []
    numbers: list[int] = []
    for text in texts:
        found = words(text)
        counts.append(len(found))
        numbers += [number(word, 0) for word in found]
        numbers.append(0)
    positions, which = find_windows(np.array(numbers, np.int64), suffixes)
    items = suffixes.items[which]
    lengths = suffixes.lengths[which]
    diagonal = positions - suffixes.starts[which]
    order = np.lexsort((positions, diagonal, items))
    positions, items, lengths, diagonal = positions[order], items[order], lengths[order], diagonal[order]
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(items) != 0) | (np.diff(diagonal) != 0) | (np.diff(positions) > lengths[:-1])
    heads = np.flatnonzero(first)
    tails = np.append(heads[1:], len(order))[: len(heads)] - 1
    begins = np.cumsum(np.array(counts) + 1) - np.array(counts) - 1
    owners = np.searchsorted(begins, positions[heads], side="right") - 1
    matches = np.stack(
        (owners, positions[heads] - begins[owners], positions[tails] + lengths[tails] - positions[heads], items[heads]),
        axis=1,
    )
    return matches[np.lexsort((matches[:, 3], matches[:, 2], matches[:, 1], matches[:, 0]))], counts


def _blocks(
    benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int
) -> Iterator[tuple[int, list[tuple[str | None, bytes]]]]:
    """The benchmark's distinct items in blocks of about `block_bytes` of text, each with the number still to come."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), raw(text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for part in range(count):
        yield count - part - 1, [(row.item_id, bytes(row.text)) for row in items.filter(block == part).collect()]


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Per row of `docs`: `id_col`, `n_words` and `matches`, the longest verbatim matches.

    A match has `start` and `length` in words and the matching `item_id`; it covers at
    least `window` words, or a whole shorter item. Repeated document rows are each
    answered; repeated items count once; a missing item id reads as an empty string.
    Documents without words, and empty tables on either side, give empty matches.
    A benchmark beyond `block_bytes` is searched in several passes over the documents.
    """
    spark = docs.sparkSession
    found = docs.select(
        F.col(id_col), F.lit(0).alias("n_words"), F.array().cast(_MATCHES).alias("matches"), raw(text_col).alias("_text")
    )
    for to_come, rows in _blocks(benchmark, item_col, item_text_col, block_bytes):
        shared = spark.sparkContext.broadcast(item_suffixes(rows, window))

        def search(batch: pa.RecordBatch, shared=shared, keep_text=to_come > 0) -> pa.RecordBatch:
            suffixes = shared.value
            matches, counts = shard_matches(text_bytes(batch, "_text"), suffixes)
            lists = batch.column(2).to_pylist()
            for owner, start, length, item in matches.tolist():
                lists[owner].append({"start": start, "length": length, "item_id": suffixes.item_ids[item]})
            columns = [batch.column(0), pa.array(counts, pa.int32()), pa.array(lists, batch.schema.field(2).type)]
            return pa.RecordBatch.from_arrays(
                columns + [batch.column(3)] * keep_text, names=batch.schema.names[: 3 + keep_text]
            )

        found = map_batches(found, search, found.schema if to_come else found.drop("_text").schema)
        if to_come:
            found = durable(found)
    return found


def covered_words(matches: Column) -> Column:
    """How many words lie inside at least one match."""
    empty = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))

    def extend(so_far: Column, match: Column) -> Column:
        end = match["start"] + match["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(so_far["end"], match["start"]))
        return F.struct(
            F.greatest(so_far["end"], end).alias("end"), (so_far["covered"] + fresh).alias("covered")
        )

    return F.aggregate(F.array_sort(matches), empty, extend, lambda total: total["covered"])


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, with all their columns.

    Documents without words stay. Everything else follows `find_matches`.
    """
    for to_come, rows in _blocks(benchmark, item_col, item_text_col, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(item_suffixes(rows, window))

        def clean(texts: list[bytes], shared=shared) -> list[bool]:
            matches, _ = shard_matches(texts, shared.value)
            affected = set(matches[:, 0].tolist())
            return [row not in affected for row in range(len(texts))]

        docs = keep_rows(docs, text_col, clean)
        if to_come:
            docs = durable(docs)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    hit = covered_words(F.col("matches")).cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        "matches",
    )
