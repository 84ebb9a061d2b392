import math
import random

import pytest
from pyspark.sql import functions as F

from railyard.llm.top_products import nearest_embeddings, scaled_integers, top_products


def expected(rows, k, share):
    kept = {(i, tuple(v)) for i, v in rows if i is not None and v is not None}
    for query, one in sorted(kept):
        if query % share == 0:
            scores = [(-sum(a * b for a, b in zip(one, other)), i) for i, other in kept if i != query]
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
                yield query, rank, i, -score


@pytest.mark.parametrize("block_queries", [1 << 14, 20])
def test_equals_brute_force(spark, block_queries):
    pick = random.Random(3)
    rows = [(i, [pick.randint(-9, 9) for _ in range(8)]) for i in range(900)]
    rows += [(i, [3] * 8) for i in range(900, 1500)]  # many equal vectors
    rows += [(1500, [10**6] * 8), (1501, [0] * 8), (1502, [5]), (1503, []), (1504, None), (None, [1] * 8), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumn("score", F.lit("own")).repartition(7)
    found = top_products(table, F.col("vec_id") % 20 == 0, k=6, block_queries=block_queries)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 6, 20))


def test_repeated_rows_among_equal_vectors_count_once(spark):
    rows = [(i, [9, 9]) for i in range(40)] * 2 + [(i, [1, 1]) for i in range(40, 80)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = top_products(table, F.col("vec_id") % 20 == 0, k=20)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, 20, 20))


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(row) for row in top_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2)]
    assert top_products(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_components_that_are_missing_or_not_finite(spark):
    rows = [([0.5, -0.01],), ([None, 1.0],), ([math.nan],), ([math.inf],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>").select(scaled_integers(F.col("v")))
    assert [row[0] for row in table.collect()] == [[32, -1], None, None, None, None, []]


def test_table_equals_brute_force(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect()
    rows = [(row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in table if row.embedding]
    found = nearest_embeddings(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, 20, 20))
