"""Exact top-k search by inner product over integer vectors.

The longest vectors are searched first, which already gives every query a score that its
later hits must reach. All vectors are then processed by descending length. Along the
principal axes of the longest ones, the leading rotated components give a partial sum,
and the Cauchy-Schwarz inequality bounds the rest. Queries and vectors whose bounds all
stay below the k-th score so far are skipped; the others are scored exactly.

Queries are broadcast in blocks of a fixed size. Each task keeps k hits a query at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.session import durable, read_table

SCALE = 64
TOP = 20
QUERY_SHARE = 20  # one id in so many is a query
BLOCK_QUERIES = 1 << 14
LONGEST = 2_048  # vectors searched first

_CHUNK = 512  # candidates bounded together
_SURE = 1 + 1e-9  # covers the rounding of bounds


class Rotated(NamedTuple):
    """Integer vectors with what their bounds need."""

    ids: np.ndarray
    whole: np.ndarray
    head: np.ndarray  # leading rotated components
    rest: np.ndarray  # length of the other components
    length: np.ndarray


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """The right singular vectors, strongest first."""
    floats = vectors.astype(np.float64)
    return np.linalg.eigh(floats.T @ floats)[1][:, ::-1]


def rotate(ids: np.ndarray, whole: np.ndarray, axes: np.ndarray) -> Rotated:
    turned = whole.astype(np.float64) @ axes
    kept = -(-3 * axes.shape[1] // 4)
    return Rotated(
        ids, whole, turned[:, :kept], np.linalg.norm(turned[:, kept:], axis=1), np.linalg.norm(turned, axis=1)
    )


class Best:
    """The k best hits of every query in a block: higher scores first, then smaller ids."""

    def __init__(self, queries: Rotated, k: int, least: np.ndarray | None = None):
        self.queries, self.k = queries, k
        self.least = np.full(len(queries.ids), -np.inf) if least is None else least.copy()
        self.hits = [np.zeros(0, np.int64)] * 3  # query, id, score

    def add(self, found: Rotated) -> None:
        """Search a chunk of vectors that is sorted by descending length."""
        rows = np.flatnonzero(self.queries.length * found.length.max(initial=0) * _SURE >= self.least)
        bound = self.queries.head[rows] @ found.head.T + np.outer(self.queries.rest[rows], found.rest)
        slack = np.outer(self.queries.length[rows], found.length) * (_SURE - 1)
        possible = bound + slack >= self.least[rows, None]
        rows, columns = rows[possible.any(axis=1)], np.flatnonzero(possible.any(axis=0))
        if not len(rows):
            return
        scores = self._products(rows, columns, found)
        other = self.queries.ids[rows, None] != found.ids[columns]
        if len(columns) >= self.k:
            others = np.where(other, scores, -np.inf)
            reached = np.partition(others, -self.k, axis=1)[:, -self.k]
            self.least[rows] = np.maximum(self.least[rows], reached)
        at, where = np.nonzero(other & (scores >= self.least[rows, None]))
        new = (rows[at], found.ids[columns[where]], scores[at, where].astype(np.int64))
        self._keep(*(np.concatenate(pair) for pair in zip(self.hits, new)))

    def _products(self, rows: np.ndarray, columns: np.ndarray, found: Rotated) -> np.ndarray:
        """Exact inner products: floats hold every integer up to 2 ** 53, longer vectors are multiplied as integers."""
        longest = self.queries.length[rows].max() * found.length[columns].max()
        kind = np.float64 if longest < 1 << 52 else np.int64
        return self.queries.whole[rows].astype(kind) @ found.whole[columns].astype(kind).T

    def _keep(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        first = np.searchsorted(rows, rows)
        place = np.arange(len(rows)) - first
        last = place == self.k - 1
        self.least[rows[last]] = np.maximum(self.least[rows[last]], scores[last])
        kept = place < self.k
        self.hits = [rows[kept], ids[kept], scores[kept]]


def _matrix(rows: list, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of collected rows."""
    return np.array([row.id for row in rows], np.int64), np.array([row.vector for row in rows], np.int64).reshape(-1, size)


def top_products(
    vectors: DataFrame,
    is_query: Column,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    k: int = TOP,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The `k` highest inner products of each query row with the other rows of `vectors`.

    `vector_col` is an array of integers; `is_query` a condition on `id_col`. Returns
    `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id, and a row
    never finds its own id. Rows without an id or a vector take no part. Repeated rows
    count once. Shorter vectors end in zeros. Scores must fit a 64-bit integer.
    """
    given = vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    size = given.agg(F.max(F.size(vector_col))).first()[0] or 1
    padded = F.concat(vector_col, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size(vector_col)))
    length = F.aggregate(padded, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = durable(
        given.select(F.col(id_col).cast("long").alias("id"), padded.alias("vector"), length.alias("length"), is_query.alias("asks"))
    )
    # Of equal vectors, a query can only meet the k smallest ids besides its own.
    copies = Window.partitionBy("vector").orderBy("id")
    searched = (
        rows.select("id", "vector", "length")
        .withColumn("copy", F.dense_rank().over(copies))
        .filter(F.col("copy") <= k + 1)
        .select("id", "vector", "length")
        .distinct()
    )
    searched = durable(searched.sortWithinPartitions(F.desc("length")))
    longest = searched.orderBy(F.desc("length"), "id").limit(LONGEST).collect()
    ids, whole = _matrix(longest, size)
    axes = principal_axes(whole)
    first = rotate(ids, whole, axes)

    asking = rows.filter("asks").select("id", "vector").distinct()
    blocks = max(1, math.ceil(asking.count() / block_queries))
    hits = []
    for block in range(blocks):
        queries = rotate(*_matrix(asking.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect(), size), axes)
        start = Best(queries, k)
        for at in range(0, len(ids), _CHUNK):
            start.add(Rotated(*(part[at : at + _CHUNK] for part in first)))
        shared = vectors.sparkSession.sparkContext.broadcast((queries, start.least, axes))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, least, axes = shared.value
            best = Best(queries, k, least)
            for batch in batches:
                flat = batch.column(1).flatten().to_numpy()
                found = rotate(batch.column(0).to_numpy(), flat.reshape(-1, size), axes)
                for at in range(0, batch.num_rows, _CHUNK):
                    best.add(Rotated(*(part[at : at + _CHUNK] for part in found)))
            rows, found_ids, scores = best.hits
            yield pa.RecordBatch.from_arrays(
                [pa.array(queries.ids[rows]), pa.array(found_ids), pa.array(scores)], names=["query_id", "vec_id", "score"]
            )

        found = searched.select("id", "vector").mapInArrow(search, "query_id long, vec_id long, score long")
        hits.append(durable(found) if blocks > 1 else found)
    every = hits[0]
    for more in hits[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = every.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def scaled_integers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times `scale`, rounded down; NULL where a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by QUERY_SHARE, the TOP others with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled_integers(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % QUERY_SHARE == 0)
