"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Documents whose 64-bit fingerprints differ in at most `radius` bits are linked, and
linked documents form components.

The fingerprint is cut into blocks. Two fingerprints within the radius agree in all but
`radius` blocks, so each combination of the other blocks gives a shard in which they meet.
Every shard has its own BK-tree, whose children are keyed by their Hamming distance to
the parent, and a search only follows edges that can lead into the radius. A shard
reports which fingerprints hang together, not all pairs, so a large group of copies
costs one row per distinct fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.texts import free_names, lower, map_batches, raw, text_bytes
from railyard.operators.graph import components
from railyard.session import durable, read_table

SHINGLE_WORDS = 3
RADIUS = 3
SHARD_SIZE = 256  # fingerprints expected in a shard at most, which sets the number of blocks

_SEED = 42
_BITS = 64
_SEARCH_ROWS = 1 << 21  # (query, node) pairs looked at together
_FOREST_ROWS = 1 << 20  # fingerprints whose trees are held together


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is 1 if it is set in more than half of the hashes of the text's word shingles."""
    found = lower(text).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    begins = [0, *ends]
    span = min(shingle_words, len(found))
    shingles = zip(begins, ends[span - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[begin : end - 1], _SEED) for begin, end in shingles], "<u8")
    counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8)
        counts += np.unpackbits(part, bitorder="little").reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Per row of `docs`: `id_col` and `fingerprint` as a signed 64-bit number; 0 where there are no words."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(text, shingle_words) for text in text_bytes(batch, "_text")], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[id_col, "fingerprint"])

    rows = docs.select(F.col(id_col), raw(text_col).alias("_text"))
    return map_batches(rows, hashed, rows.select(id_col, F.lit(0).cast("long").alias("fingerprint")).schema)


class Forest:
    """BK-trees over distinct fingerprints, one for each shard, held in arrays."""

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        """`shards` numbers each fingerprint's shard and is sorted."""
        self.prints = prints
        _, roots, tree = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = roots[tree]
        self.sizes = np.bincount(tree)[tree]
        at = self.roots.copy()
        waiting = np.setdiff1d(np.arange(len(prints)), roots, assume_unique=True)
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            edge = self._edge(at[waiting], self._distance(waiting, at[waiting]))
            taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            at[waiting] = waiting[first][which]
            waiting = np.delete(waiting, first)
        order = np.argsort(np.concatenate(edges))
        self.edges, self.children = np.concatenate(edges)[order], np.concatenate(children)[order]

    def _distance(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.prints[some] ^ self.prints[others]).astype(np.int64)

    @staticmethod
    def _edge(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return parents * (_BITS + 2) + distances

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose fingerprints are within the radius, a batch of searches at a time."""
        batches = np.cumsum(self.sizes) // _SEARCH_ROWS
        for queries in np.split(np.arange(len(self.prints)), np.flatnonzero(np.diff(batches)) + 1):
            nodes = self.roots[queries]
            while len(queries):
                distances = self._distance(queries, nodes)
                near = (distances <= radius) & (queries != nodes)
                yield queries[near], nodes[near]
                low = np.searchsorted(self.edges, self._edge(nodes, np.maximum(distances - radius, 0)))
                high = np.searchsorted(self.edges, self._edge(nodes, np.minimum(distances + radius, _BITS) + 1))
                counts = high - low
                within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                nodes = self.children[np.repeat(low, counts) + within]
                queries = np.repeat(queries, counts)


def _merge(labels: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Labels after joining the linked positions: each part keeps its smallest one."""
    while (labels[some] != labels[others]).any():
        least = np.minimum(labels[some], labels[others])
        np.minimum.at(labels, labels[some], least)
        np.minimum.at(labels, labels[others], least)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _shard_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links from each fingerprint to the first one of its part, for rows sorted by shard."""

    def search(table: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.ones(len(prints), bool)
        starts[1:] = (np.diff(table) != 0) | (key[1:] != key[:-1])
        labels = np.arange(len(prints))
        for some, others in Forest(prints.view(np.uint64), np.cumsum(starts)).links(radius):
            labels = _merge(labels, some, others)
        linked = np.flatnonzero(labels != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[labels[linked]])], names=["src", "dst"])

    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        held = [np.concatenate((old, new.to_numpy())) for old, new in zip(held, batch.columns)]
        if len(held[0]) >= _FOREST_ROWS:
            last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
            if not last.all():
                yield search(*(column[~last] for column in held))
                held = [column[last] for column in held]
    if len(held[0]):
        yield search(*held)


def _blocks(count: int, radius: int, shard_size: int) -> int:
    """The fewest blocks for which a shard is expected to hold no more than `shard_size` fingerprints."""
    return next(
        (b for b in range(radius + 1, radius + 6) if count / 2 ** (_BITS * (b - radius) // b) <= shard_size), radius + 5
    )


def similar_fingerprints(prints: DataFrame, radius: int = RADIUS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (`src`, `dst`) that connect all distinct `fingerprint`s within the radius of each other."""
    blocks = _blocks(prints.count(), radius, shard_size)
    edges = [_BITS * block // blocks for block in range(blocks + 1)]
    masks = [
        sum((1 << edges[block + 1]) - (1 << edges[block]) for block in chosen)
        for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [mask - (1 << _BITS) if mask >> (_BITS - 1) else mask for mask in masks]
    shards = F.array(
        *(
            F.struct(F.lit(table).cast("long").alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
            for table, mask in enumerate(signed)
        )
    )
    rows = prints.select(F.explode(shards).alias("shard"), "fingerprint").select("shard.table", "shard.key", "fingerprint")
    dealt = rows.repartition("table", "key").sortWithinPartitions("table", "key")
    return dealt.mapInArrow(lambda batches: _shard_links(batches, radius), "src long, dst long").distinct()


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Per row of `docs`: `id_col`, `fingerprint` and `component_id`, the smallest id it is linked to.

    Links reach over several steps and include the row itself. Texts without words share
    the fingerprint 0. Repeated rows are each answered. A component without any id has
    none to report.
    """
    marked = durable(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    smallest = durable(marked.groupBy("fingerprint").agg(F.min(id_col).alias("smallest")))
    parts = components(similar_fingerprints(smallest.select("fingerprint"), radius))
    placed = smallest.join(parts, F.col("fingerprint") == F.col("v"), "left").select(
        F.col("fingerprint").alias("print"), "smallest", F.coalesce("component", "fingerprint").alias("part")
    )
    joined = placed.groupBy("part").agg(F.min("smallest").alias("component_id"))
    answers = placed.join(joined, "part").select("print", "component_id")
    return marked.join(answers, F.col("fingerprint") == F.col("print")).select(id_col, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of `docs`, with all its columns, for each group of near copies: the one with the smallest id.

    Rows without an id come last. Among rows with the same id, or with none, the text's
    digest decides, and of rows that share that too, any one stays. `options` are those of
    `near_duplicates`.
    """
    digest = F.unhex(F.sha2(raw(text_col), 256))
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), digest.alias("digest"))
    own, copy = free_names(docs, "_key", "_copy")
    keyed = docs.withColumn(own, key)
    found = near_duplicates(keyed.select(own, text_col), id_col=own, text_col=text_col, **options)
    counted = durable(found.groupBy(F.col(own).alias(copy), "component_id").count())
    is_first = F.col(copy) == F.col("component_id")
    several = counted.filter(~is_first | (F.col("count") > 1)).select(copy)
    repeated = counted.filter(is_first & (F.col("count") > 1)).select(copy)
    same = F.col(own) == F.col(copy)
    single = keyed.join(several, same, "left_anti")
    return single.unionByName(keyed.join(repeated, same, "left_semi").dropDuplicates([own])).drop(own)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id among its near copies."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
