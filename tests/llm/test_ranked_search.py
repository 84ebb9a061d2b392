import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from railyard.llm.ranked_search import query_tiles, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in word) for word in WORD.findall(text or "")]


def plain_ranking(docs, items, k=20):
    """Scores of all documents for all items, one by one in whole numbers."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [counts for _, counts in counted if counts]
    n, total = len(held), sum(sum(counts.values()) for counts in held)
    holders = Counter(word for counts in held for word in counts)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in counted:
            m = 75 + 25 * sum(counts.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[word] + 1)))
                * (1_000_000_000 * counts[word] // (1000 * counts[word] + 12 * m))
                for word in terms(text)
                if counts[word]
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def given(seed):
    pick = random.Random(seed)
    pool = [f"w{int(pick.expovariate(0.05))}" for _ in range(400)] + ["Été", "don't", "A-b", "日本"]
    docs = [(doc, " ".join(pick.choices(pool, k=pick.randrange(40)))) for doc in range(600)]
    docs += [(doc + 1000, docs[5][1]) for doc in range(60)]
    docs += [(None, docs[5][1]), (None, None), (7, ""), (7, docs[9][1]), (7, docs[9][1]), (8, "w1 " * 30000)]
    items = [(str(item), " ".join(pick.choices(pool, k=pick.randrange(1, 30)))) for item in range(30)]
    items += [("copy", docs[5][1]), ("none", None), ("unknown", "zz yy"), (None, "w1 w2"), ("0", "w1 w3 w3")]
    return docs, items


def test_ranking_equals_plain_scores(spark):
    docs, items = given(1)
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    expected = plain_ranking(docs, items)
    for block_bytes in (1 << 20, 1 << 10):
        rows = rank_documents(documents, asked, block_bytes=block_bytes).collect()
        assert sorted((tuple(row) for row in rows), key=str) == expected
    assert rank_documents(documents, asked.limit(0)).count() == 0
    assert rank_documents(documents.limit(0), asked).count() == 0


def test_sums_of_a_tile_stay_exact():
    weights = np.full(9_000, 20_000, np.int64)
    queries = [Counter({word: 200_000 for word in range(40)}), Counter(range(9_000)), Counter({5: 3_000_000})]
    tiles = query_tiles(queries, weights)
    for tile in tiles:
        assert tile.weights.dtype == np.int64 or tile.weights.sum(axis=1).max() * 1_000_000 < 1 << 53
    whole = np.zeros((3, 9_000), np.int64)
    for tile in tiles:
        whole[:, tile.words] += tile.weights.astype(np.int64)
    assert whole.tolist() == [[query[word] * 20_000 for word in range(9_000)] for query in queries]
