"""Ranked lexical search: the documents that match each of many queries best, by matrix products.

A first pass over the documents counts how many hold each word of the queries. A second one
turns documents into tiles of word impacts, which saturate with a word's occurrences and
fall with the document's length. Queries form tiles too: their own words only, weighted by
rarity. The product of two tiles adds a score for every query and document in it.

All impacts and weights are whole numbers. A tile is cut before a sum could reach 2 ** 53,
so that products of floats are exact, and equal scores are really equal. Each task keeps k
documents a query, with smaller ids first among equal scores.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.texts import raw, text_bytes, text_groups, words
from railyard.session import durable, read_table

TOP = 20
BLOCK_BYTES = 4 << 20  # query text searched per pass
TILE_ITEMS = 256
TILE_WORDS = 4_096
TILE_DOCUMENTS = 1_024

_IMPACT = 1_000_000  # no impact reaches it
_EXACT = 1 << 53  # floats hold every smaller whole number
_NO_ID = (1 << 63) - 1
_DOCUMENTS, _WORDS = -1, -2  # stand for the totals among the counted words


class Tile(NamedTuple):
    """The weights of some words (columns) in consecutive queries (rows)."""

    first: int
    words: np.ndarray
    weights: np.ndarray


def word_weight(documents: int, holders: int) -> int:
    """A word's rarity, from the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def impacts(times: np.ndarray, sizes: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a word found `times` times adds in documents of `sizes` words, before its weight."""
    length = 75 + 25 * sizes * documents // max(total, 1)
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def query_tiles(queries: list[Counter[int]], weights: np.ndarray) -> list[Tile]:
    """Tiles for the queries' word counts, each small enough for exact sums."""
    tiles = []
    for first in range(0, len(queries), TILE_ITEMS):
        some = queries[first : first + TILE_ITEMS]
        own = np.array(sorted(set().union(*some)), np.int64)
        highest = np.array([max(query[word] for query in some) for word in own.tolist()], np.int64) * weights[own]
        part = np.cumsum(highest) // (_EXACT // _IMPACT // 4) + np.arange(len(own)) // TILE_WORDS
        for columns in np.split(np.arange(len(own)), np.flatnonzero(np.diff(part)) + 1):
            # A word repeated so often that it fills a tile alone is multiplied as integers.
            kind = np.float64 if highest[columns].sum() * _IMPACT < _EXACT else np.int64
            counts = [[query[word] for word in own[columns].tolist()] for query in some]
            tiles.append(Tile(first, own[columns], (np.array(counts, np.int64) * weights[own[columns]]).astype(kind)))
    return tiles


class Best:
    """The k best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, np.int64)
        self.hits = [np.zeros(0, np.int64)] * 3  # query, document, score

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of documents (columns) for the queries from `first` on (rows)."""
        least = self.least[first : first + len(scores)]
        if len(ids) >= self.k:
            np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k], out=least)
        at, column = np.nonzero(scores >= least[:, None])
        if not len(at):
            return
        new = (at + first, ids[column], scores[at, column])
        query, found, score = (np.concatenate(pair) for pair in zip(self.hits, new))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.hits = [column[place < self.k] for column in (query, found, score)]


def _word_counts(texts: list[bytes], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and (text, word, times) of the vocabulary's words in them."""
    found, sizes = array("q"), []
    unknown = len(vocabulary)
    for text in texts:
        own = words(text)
        sizes.append(len(own))
        found.extend([vocabulary.get(word, unknown) for word in own])
    sizes = np.array(sizes, np.int64)
    numbers = np.frombuffer(found, np.int64)
    owners = np.repeat(np.arange(len(texts)), sizes)
    known = numbers < unknown
    cells, times = np.unique(owners[known] * (unknown + 1) + numbers[known], return_counts=True)
    return sizes, cells // (unknown + 1), cells % (unknown + 1), times


def _holders(texts: DataFrame, vocabulary: dict[bytes, int]) -> Counter[int]:
    """How many documents hold each word of the vocabulary, and the totals of documents and words."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        held: Counter[int] = Counter()
        for batch in batches:
            for text in text_bytes(batch, "_text"):
                if own := words(text):
                    held[_DOCUMENTS] += 1
                    held[_WORDS] += len(own)
                    held.update(vocabulary[word] for word in set(own).intersection(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.int64()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    counted = texts.select("_text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return Counter({row.word: row.n for row in counted.collect()})


def _search(texts: DataFrame, queries: list[bytes], k: int) -> DataFrame:
    """(`item`, `doc_id`, `score`): at least the k best documents for each of `queries`, by its number."""
    vocabulary: dict[bytes, int] = {}
    counts = [Counter(vocabulary.setdefault(word, len(vocabulary)) for word in words(query)) for query in queries]
    holders = _holders(texts, vocabulary)
    documents, total = holders[_DOCUMENTS], holders[_WORDS]
    weights = np.array([word_weight(documents, holders[word]) for word in range(len(vocabulary))], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, query_tiles(counts, weights)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tiles = shared.value
        best = Best(len(queries), k)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            texts_ = text_bytes(batch, "_text")
            for start in range(0, len(texts_), TILE_DOCUMENTS):
                for group in text_groups(texts_[start : start + TILE_DOCUMENTS]):
                    sizes, owners, numbers, times = _word_counts(group, vocabulary)
                    values = impacts(times, sizes[owners], documents, total)
                    scores: dict[int, np.ndarray] = {}
                    for tile in tiles:
                        at = np.searchsorted(tile.words, numbers)
                        inside = at < len(tile.words)
                        inside[inside] = tile.words[at[inside]] == numbers[inside]
                        dense = np.zeros((len(tile.words), len(group)), tile.weights.dtype)
                        dense[at[inside], owners[inside]] = values[inside]
                        product = (tile.weights @ dense).astype(np.int64)
                        scores[tile.first] = scores[tile.first] + product if tile.first in scores else product
                    for first, found in scores.items():
                        best.add(first, ids[start : start + len(group)], found)
                    start += len(group)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.hits], names=["item", "doc_id", "score"])

    return texts.mapInArrow(rank, "item long, doc_id long, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    k: int = TOP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The `k` documents that match the text of each row of `items` best: `item_id`, `rank` from 1, `doc_id`, `score`.

    Only documents with a score above 0 count; equal scores rank by ascending id, those
    without an id last. Ids are integers. Repeated documents are ranked one by one;
    repeated items count once, and items that share an id but not a text are answered
    each. Missing texts have no words: as documents they match nothing, as items they find
    nothing. Items beyond `block_bytes` of text are searched in several passes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), raw(text_col).alias("_text"))
    asked = durable(items.select(F.col(item_col).alias("item_id"), raw(item_text_col).alias("_query")).distinct())
    size = asked.agg(F.sum(F.octet_length("_query"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "_query"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame(
            [(number, row.item_id) for number, row in enumerate(rows)],
            asked.select(F.lit(0).cast("long").alias("item"), "item_id").schema,
        )
        found = _search(texts, [bytes(row["_query"]) for row in rows], k)
        best = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best = best.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.when(F.col("doc_id") < _NO_ID, F.col("doc_id")).alias("doc_id"), "score"
        )
        ranked.append(durable(best) if blocks > 1 else best)
    every = ranked[0]
    for more in ranked[1:]:
        every = every.unionByName(more)
    return every


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest in wording to each benchmark item, over the whole table."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
