import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from railyard.llm.sharding import plan_ring, shard_documents


def table(spark, count):
    return spark.range(count).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("é"), F.col("id")).alias("text"), F.lit(0).alias("shard")
    )


def check_shards(rows, shards):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_shards_are_even_and_slots_gapless(spark):
    for count, shards in ((0, 4), (3, 4), (1000, 16), (5003, 7)):
        check_shards(shard_documents(table(spark, count), shards).collect(), shards)


def test_sizes_checksums_and_odd_rows(spark):
    texts = [None, "", "Ünï", "same", "same", "long " * 30000]
    docs = spark.createDataFrame([(None if i > 2 else i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = shard_documents(docs, 4).collect()
    check_shards(rows, 4)
    wanted = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    assert sorted((row.size, row.text_crc32) for row in rows) == wanted


def test_one_more_shard_moves_few_rows(spark):
    docs = table(spark, 20000)
    before = {row.doc_id: row.shard for row in shard_documents(docs, 16).collect()}
    after = {row.doc_id: row.shard for row in shard_documents(docs, 17).collect()}
    moved = sum(before[doc] != after[doc] for doc in before) / len(before)
    assert moved < 0.25  # hashing by remainder would move 94 %


def test_crowded_cell_overflows_clockwise():
    pieces = plan_ring({5: 100, 40000: 4}, 4)
    assert sum(end - begin for parts in pieces.values() for begin, end, *_ in parts) == 104
    assert len({shard for _, _, shard, _ in pieces[5]}) == 4
    assert [part[0] for part in pieces[5][1:]] == [part[1] for part in pieces[5][:-1]]
