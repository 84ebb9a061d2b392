"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Documents and virtual nodes of the shards share one ring of hash cells. A document goes
to the next virtual node clockwise. A shard takes no more than its even share of the
rows; whatever overflows continues clockwise to the next shard with room. Row counts
therefore differ by one at most, while a change of the shard count moves few documents.

Only the number of rows in each of the ring's cells is needed to plan this, so the plan
has a fixed size at any scale. Each document then finds its place from its rank within
its cell.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.session import read_table

CELL_BITS = 16
CELLS = 1 << CELL_BITS
REPLICAS = 64
SHARDS = 16


def virtual_nodes(shards: int, replicas: int = REPLICAS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order. A shard's nodes don't depend on the others."""
    return sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{replica}".encode()).digest()[: CELL_BITS // 8]), shard)
        for shard in range(shards)
        for replica in range(replicas)
    )


def plan_ring(counts: dict[int, int], shards: int, replicas: int = REPLICAS) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each cell, pieces (begin, end, shard, slot): which ranks go to which shard, from which slot on.

    Every cell first fills the shard it belongs to. Then the rest overflows clockwise.
    """
    nodes = virtual_nodes(shards, replicas)
    cells = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    pieces: dict[int, list[tuple[int, int, int, int]]] = {cell: [] for cell in counts}
    following = list(range(len(nodes)))  # the node itself, or one further on once its shard is full

    def place(cell: int, begin: int, end: int, shard: int) -> int:
        taken = min(end - begin, room[shard] - used[shard])
        if taken:
            pieces[cell].append((begin, begin + taken, shard, used[shard]))
            used[shard] += taken
        return begin + taken

    def next_with_room(node: int) -> int:
        passed = []
        while used[nodes[node][1]] == room[nodes[node][1]]:
            passed.append(node)
            node = following[node] if following[node] != node else (node + 1) % len(nodes)
        for full in passed:
            following[full] = node
        return node

    overflow = []
    for cell in sorted(counts):
        node = bisect_left(cells, cell) % len(nodes)
        begin = place(cell, 0, counts[cell], nodes[node][1])
        if begin < counts[cell]:
            overflow.append((cell, begin, node))
    for cell, begin, node in overflow:
        while begin < counts[cell]:
            node = next_with_room(node)
            begin = place(cell, begin, counts[cell], nodes[node][1])
    return pieces


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, *, id_col: str = "doc_id", text_col: str = "text", replicas: int = REPLICAS
) -> DataFrame:
    """Per row of `docs`: `id_col`, `size`, `text_crc32`, and its `shard` and `slot` within it.

    The size is the text's UTF-8 bytes plus one for its end. Slots of a shard run from 0
    without gaps. A missing text counts as empty. A row without an id takes its place on
    the ring by its text; rows that agree in both get neighbouring slots. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.xxhash64(F.when(F.col(id_col).isNull(), text).otherwise(F.col(id_col).cast("string")))
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")

    counts = {row.cell: row["count"] for row in docs.groupBy(cell.alias("cell")).count().collect()}
    ring = spark.createDataFrame(
        list(plan_ring(counts, shards, replicas).items()),
        "cell int, pieces array<struct<begin:long,end:long,shard:int,first_slot:long>>",
    )
    rows = docs.select(
        F.col(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place.alias("place"),
        cell.alias("cell"),
    )
    order = Window.partitionBy("cell").orderBy("place", id_col, "size", "text_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    piece = F.filter("pieces", lambda piece: F.col("rank") < piece["end"])[0]
    placed = ranked.join(F.broadcast(ring), "cell").withColumn("piece", piece)
    return placed.select(
        id_col,
        "size",
        "text_crc32",
        F.col("piece.shard").alias("shard"),
        (F.col("piece.first_slot") + F.col("rank") - F.col("piece.begin")).alias("slot"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in SHARDS shards whose row counts differ by one at most."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
