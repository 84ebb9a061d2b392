"""Stupid-backoff language model scores of documents under the corpus itself.

A word after another one scores log(c(pair) / c(first word)) if the corpus holds the pair
at least `MIN_PAIRS` times, and log(BACKOFF * c(word) / c(all words)) otherwise.

Every word and every pair has its own count. Those of the most frequent words are broadcast.
Their pairs form a table that is partitioned by the pair's hash. Every document's pairs are
sent to the same partitions, looked up there, and summed per document. A pair only adds the
difference to its backed-off score, so partitions need nothing from each other.

Rarer words are known by their hash. A pair with one of them goes to the rare word's
partition, where that word's own count is at hand too. A pair of two rare words goes to
both: the first word's partition adds the score of the pair if the corpus holds it, the
second word's the backed-off score if not.

Pairs of the `_COMMON` most frequent words are counted first and broadcast as well, a table
of fixed size. Every other pair holds a word that makes up less than one in `_COMMON` of all
words, so no partition is flooded by a pair that most documents share, and each count is
sent to one partition only. Pairs are counted per batch of documents before they are sent.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.texts import map_batches, raw, text_bytes, words
from railyard.session import durable, read_table

VOCABULARY = 200_000  # words whose counts are broadcast
BACKOFF = 0.4
MIN_PAIRS = 2

_ALL_WORDS, _ALL_DOCUMENTS = b" ", b""  # stand for the totals among the counted words
_LEVELS = 64  # levels of frequency between a count and its double
_START = 0  # place of the text's start
_WORD_BITS = 20
_RARE = np.uint64(1 << 63)  # marks the hash of a word without a place
_NEXT = np.uint64(1 << 62)  # marks a neighbour that comes after the rare word, not before it
_COMMON_BITS = 10
_COMMON = 1 << _COMMON_BITS  # places whose pairs are broadcast
_BUCKET_WORDS = 1 << 22
_COUNT_BYTES = 16 << 20  # text whose pairs are counted together
_LOOKUP_BYTES = 8 << 20  # text whose pairs are held together for the lookup
_SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd multipliers that spread keys over their high bits
_SPREAD_NEIGHBOUR = np.uint64(0xC2B2AE3D27D4EB4F)


class Places(dict[bytes, int]):
    """The frequent words' places; any other word gives its marked hash."""

    def __missing__(self, word: bytes) -> int:
        return 1 << 63 | xxhash.xxh3_64_intdigest(word) >> 2


class Vocabulary(NamedTuple):
    """The frequent words' places, every place's count, and the corpus's size."""

    places: Places
    counts: np.ndarray
    words: int
    documents: int

    def backed_off(self) -> np.ndarray:
        """The score of each place without its predecessor."""
        return _backed_off(np.maximum(self.counts, 1), self.words)


def _backed_off(counts: np.ndarray, everything: int) -> np.ndarray:
    return np.log(BACKOFF * counts / max(everything, 1))


def read_vocabulary(texts: DataFrame, size: int = VOCABULARY) -> Vocabulary:
    """The most frequent words of `_text`, `size` at most, each found twice or more.

    Words are taken by levels of frequency, the highest first, as long as a whole level
    fits. Only the levels' sizes and the chosen words reach the driver.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter[bytes] = Counter()
        documents = 0
        for text in text_bytes(batch, "_text"):
            own = words(text)
            found.update(own)
            documents += bool(own)
        found[_ALL_WORDS], found[_ALL_DOCUMENTS] = sum(found.values()), documents
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values())], names=["word", "n"])

    is_total = F.col("word").isin(_ALL_WORDS, _ALL_DOCUMENTS)
    counted = map_batches(texts.select("_text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = durable(counted.filter(is_total | (F.col("n") > 1)).withColumn("level", F.floor(F.log2("n") * _LEVELS)))
    totals = {bytes(row.word): row.n for row in counted.filter(is_total).collect()}
    repeated = counted.filter(~is_total)
    taken, least = 0, math.inf
    for row in repeated.groupBy("level").count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > size:
            break
        least = row.level
    rows = sorted(repeated.filter(F.col("level") >= least).collect(), key=lambda row: (-row.n, row.word))
    documents, everything = totals.get(_ALL_DOCUMENTS, 0), totals.get(_ALL_WORDS, 0)
    counts = np.array([documents, *(row.n for row in rows)])
    return Vocabulary(Places({bytes(row.word): place for place, row in enumerate(rows, 1)}), counts, everything, documents)


def _pairs(texts: list[bytes], places: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of words, and (first word, second word) of every word and the one before it."""
    found = array("Q")
    sizes = []
    for text in texts:
        own = words(text)
        sizes.append(len(own))
        found.extend(map(places.__getitem__, own))
    second = np.frombuffer(found, np.uint64)
    first = np.concatenate((np.zeros(1, np.uint64), second))[:-1]
    sizes = np.array(sizes, np.int64)
    starts = np.cumsum([0, *sizes])[:-1]
    first[starts[sizes > 0]] = _START
    return sizes, first, second


def _common_keys(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs consist of common words, and the keys of those pairs."""
    common = (first | second) < _COMMON
    return common, (first[common] << np.uint64(_COMMON_BITS) | second[common]).astype(np.int64)


def _gains(first: np.ndarray, second: np.ndarray, seen: np.ndarray, single: np.ndarray, backed_off: np.ndarray) -> np.ndarray:
    """What pairs of frequent words, each seen `MIN_PAIRS` times or more, add to their backed-off scores."""
    return np.log(seen / single[first]) - backed_off[second]


def _common_gains(texts: DataFrame, places: Broadcast, vocabulary: Vocabulary) -> np.ndarray:
    """What each pair of common words adds to its backed-off score, by key; `_COMMON` squared values."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first, second = _pairs(text_bytes(batch, "_text"), places.value)
        keys, seen = np.unique(_common_keys(first, second)[1], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(seen)], names=["pair", "n"])

    counted = map_batches(texts, count, "pair long, n long", size=_LOOKUP_BYTES).groupBy("pair").agg(F.sum("n").alias("n"))
    found = counted.filter(F.col("n") >= MIN_PAIRS).toArrow()
    keys, seen = found["pair"].to_numpy(), found["n"].to_numpy()
    gains = np.zeros(_COMMON * _COMMON)
    gains[keys] = _gains(keys >> _COMMON_BITS, keys & (_COMMON - 1), seen, vocabulary.counts, vocabulary.backed_off())
    return gains


def _rare_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, rare word, marked neighbour) of every rare word in the pairs; pairs of two rare words appear twice."""
    begins, ends = np.flatnonzero(first >= _RARE), np.flatnonzero(second >= _RARE)
    return (
        np.concatenate((begins, ends)),
        np.concatenate((first[begins], second[ends])),
        np.concatenate((second[begins] | _NEXT, first[ends])),
    )


def _rare_keys(rare: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """One number for each rare word with its neighbour, above all keys of frequent pairs."""
    return rare * _SPREAD + neighbours * _SPREAD_NEIGHBOUR | _RARE


def _rare_scores(
    rare: np.ndarray, neighbours: np.ndarray, single: np.ndarray, backed_off: np.ndarray, everything: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of a partition's rare words with their neighbours, and what each adds to a document's score."""
    keys, at, place = np.unique(_rare_keys(rare, neighbours), return_index=True, return_inverse=True)
    seen = np.bincount(place, minlength=len(keys))
    begins = neighbours[at] & _NEXT != 0
    others = neighbours[at] & ~_NEXT
    _, word = np.unique(rare[at], return_inverse=True)
    own = np.bincount(word, np.where(begins, 0, seen))[word]  # every word comes after another one or the start
    frequent = others < _RARE
    places = np.where(frequent, others, 0).astype(np.int64)
    held = seen >= MIN_PAIRS
    as_first = np.where(held, np.log(seen / own) - np.where(frequent, backed_off[places], 0.0), 0.0)
    as_second = np.where(
        held, np.where(frequent, np.log(seen / np.maximum(single[places], 1)), 0.0), _backed_off(own, everything)
    )
    return keys, np.where(begins, as_first, as_second)


def _by_bucket(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of `keys` by bucket, and where each bucket begins and ends in it."""
    buckets = (keys * _SPREAD >> np.uint64(64 - bits)).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    return order, np.searchsorted(buckets[order], np.arange((1 << bits) + 1))


def _slices(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.array([values[begin:end].tobytes() for begin, end in zip(edges, edges[1:])], pa.binary())


def _joined(column: pa.ChunkedArray, kind: str = "<u8") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def score_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", vocabulary_size: int = VOCABULARY
) -> DataFrame:
    """`doc_id`, `n_words` and `log_score`, the mean natural-log score of a word, for every id in `docs`.

    Low scores mark text unlike the rest of the corpus. A document without words has no
    score. Rows with the same id, or with none, are scored together as one document.
    `vocabulary_size` limits the counts that are broadcast and does not change the scores.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("doc_id"), raw(text_col).alias("_text"))
    vocabulary = read_vocabulary(texts, min(vocabulary_size, (1 << _WORD_BITS) - 1))
    bits = min(16, max(4, math.ceil(math.log2(max(1, vocabulary.words / _BUCKET_WORDS)))))
    places = context.broadcast(vocabulary.places)
    common_gains = context.broadcast(_common_gains(texts.select("_text"), places, vocabulary))
    counts = context.broadcast((vocabulary.counts, vocabulary.backed_off(), vocabulary.words))
    shift = np.uint64(_WORD_BITS)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first, second = _pairs(text_bytes(batch, "_text"), places.value)
        _, rare, neighbours = _rare_pairs(first, second)
        both = first | second
        keys = (first << shift | second)[(both >= _COMMON) & (both < _RARE)]
        del first, second, both
        keys, seen = np.unique(keys, return_counts=True)
        order, edges = _by_bucket(keys, bits)
        columns = [pa.array(range(1 << bits), pa.int32()), _slices(keys[order], edges), _slices(seen[order].astype("<u4"), edges)]
        order, edges = _by_bucket(rare, bits)
        columns += [_slices(rare[order], edges), _slices(neighbours[order], edges)]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "pairs", "seen", "rare", "neighbours"])

    def explode(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, first, second = _pairs(text_bytes(batch, "_text"), places.value)
        owners = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), sizes)
        common, common_keys = _common_keys(first, second)
        frequent = ((first | second) < _RARE) & ~common
        keys, times = np.unique(
            owners[frequent] << shift + shift | first[frequent] << shift | second[frequent], return_counts=True
        )
        at, rare, neighbours = _rare_pairs(first, second)
        documents = np.concatenate((keys >> shift + shift, owners[at])).astype(np.int64)
        keys &= np.uint64((1 << 2 * _WORD_BITS) - 1)
        by_document = np.argsort(documents, kind="stable")
        order, edges = _by_bucket(np.concatenate((keys, rare))[by_document], bits)
        order = by_document[order]
        documents = documents[order]
        keys = np.concatenate((keys, _rare_keys(rare, neighbours)))[order]
        times = np.concatenate((times, np.ones(len(rare), np.int64)))[order].astype("<u4")
        ids = batch.column(0)
        known = second < _RARE
        base = np.bincount(owners[known].astype(np.int64), counts.value[1][second[known].astype(np.int64)], batch.num_rows)
        base += np.bincount(owners[common].astype(np.int64), common_gains.value[common_keys], batch.num_rows)
        rows = []
        for bucket, (begin, end) in enumerate(zip(edges, edges[1:])):
            own, held = np.unique(documents[begin:end], return_counts=True)
            rows.append((bucket, ids.take(pa.array(own)), held, keys[begin:end].tobytes(), times[begin:end].tobytes(), None, None))
        # One more row, in any bucket, holds every document's size and what its broadcast counts give.
        anywhere = xxhash.xxh3_64_intdigest(sizes.tobytes()) % (1 << bits)
        rows.append((anywhere, ids, np.zeros(batch.num_rows, np.int64), b"", b"", base, sizes))
        return pa.RecordBatch.from_pylist(
            [
                {
                    "bucket": bucket,
                    "docs": own.to_pylist(),
                    "held": held.astype("<u4").tobytes(),
                    "pairs": pairs,
                    "times": repeats,
                    "base": None if score is None else score.tobytes(),
                    "words": None if length is None else length.tobytes(),
                }
                for bucket, own, held, pairs, repeats, score, length in rows
            ],
            schema=pa.schema(
                [("bucket", pa.int32()), ("docs", pa.list_(batch.schema.field(0).type))]
                + [(name, pa.binary()) for name in ("held", "pairs", "times", "base", "words")]
            ),
        )

    def look_up(table: pa.Table, exploded: pa.Table) -> pa.Table:
        single, backed_off, everything = counts.value
        keys, place = np.unique(_joined(table["pairs"]), return_inverse=True)
        seen = np.bincount(place, _joined(table["seen"], "<u4"), len(keys))
        keys, seen = keys[seen >= MIN_PAIRS], seen[seen >= MIN_PAIRS]
        first, second = (keys >> shift).astype(np.int64), (keys & np.uint64((1 << _WORD_BITS) - 1)).astype(np.int64)
        gains = _gains(first, second, seen, single, backed_off)
        rare, added = _rare_scores(_joined(table["rare"]), _joined(table["neighbours"]), single, backed_off, everything)
        keys = np.concatenate((keys, rare, np.array([0xFFFFFFFFFFFFFFFF], np.uint64)))
        gains = np.concatenate((gains, added, np.zeros(1)))
        ids, scores, sizes = [], [], []
        for row in exploded.select(["docs", "held", "pairs", "times", "base", "words"]).to_batches(max_chunksize=64):
            for docs_, held, pairs, times, base, length in zip(row.column(0), *(c.to_pylist() for c in row.columns[1:])):
                if base is not None:
                    scores.append(np.frombuffer(base, np.float64))
                    sizes.append(np.frombuffer(length, np.int64))
                else:
                    wanted = np.frombuffer(pairs, np.uint64)
                    at = np.searchsorted(keys, wanted)
                    gained = np.where(keys[at] == wanted, gains[at], 0.0) * np.frombuffer(times, "<u4")
                    counts_ = np.frombuffer(held, "<u4")
                    scores.append(np.bincount(np.repeat(np.arange(len(counts_)), counts_), gained, len(counts_)))
                    sizes.append(np.zeros(len(counts_), np.int64))
                ids.append(docs_.values)
        kind = exploded.schema.field("docs").type.value_type
        return pa.table(
            {
                "doc_id": pa.chunked_array(ids, kind),
                "score": np.concatenate([np.zeros(0), *scores]),
                "words": np.concatenate([np.zeros(0, np.int64), *sizes]),
            }
        )

    table = map_batches(texts, count, "bucket int, pairs binary, seen binary, rare binary, neighbours binary", size=_COUNT_BYTES)
    schema = texts.select(F.lit(0).alias("bucket"), F.array("doc_id").alias("docs"))
    for name in ("held", "pairs", "times", "base", "words"):
        schema = schema.withColumn(name, F.lit(None).cast("binary"))
    exploded = map_batches(texts, explode, schema.schema, size=_LOOKUP_BYTES)
    parts = texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("words")).schema
    return (
        table.groupBy("bucket")
        .cogroup(exploded.groupBy("bucket"))
        .applyInArrow(look_up, parts)
        .groupBy("doc_id")
        .agg(F.sum("words").alias("n_words"), F.sum("score").alias("total"))
        .select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("log_score"))
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's words are under a language model of the whole table."""
    return score_documents(read_table(spark, data_dir, "documents"))
