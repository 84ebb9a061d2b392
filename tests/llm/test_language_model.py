import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railyard.llm.language_model import score_documents
from railyard.llm.texts import words


def expected(rows):
    texts = {}
    for doc, text in rows:
        texts.setdefault(doc, []).append([w.decode() for w in words((text or "").encode())])
    every = [text for group in texts.values() for text in group]
    counts = Counter(word for text in every for word in text)
    every = [["<start>", *text] for text in every if text]
    single = Counter(word for text in every for word in text)
    pairs = Counter(pair for text in every for pair in zip(text, text[1:]))
    total = sum(counts.values())
    for doc, group in texts.items():
        score = 0.0
        for text in group:
            places = ["<start>", *text]
            for pair in zip(places, places[1:]):
                found = pairs[pair] / single[pair[0]] if pairs[pair] >= 2 else 0.4 * single[pair[1]] / total
                score += math.log(found)
        length = sum(map(len, group))
        yield doc, length, score / length if length else None


ROWS = [
    (1, "the cat sat on the mat"),
    (2, "The cat sat on a hat, the cat!"),
    (3, None),
    (4, ""),
    (5, "zzz qqq"),
    (8, "vvv www xxx"),
    (9, "on vvv www, yyy the vvv"),
    (6, "the cat " * 20000),
    (7, "the cat sat on the mat"),
    (7, "the cat sat on the mat"),
    (None, "a hat"),
    (None, "été été été"),
]


@pytest.mark.parametrize("size", [200_000, 3, 0])
def test_scores_equal_their_definition(spark, size):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("words", F.lit("own")).repartition(4)
    found = {row.doc_id: (row.n_words, row.log_score) for row in score_documents(docs, vocabulary_size=size).collect()}
    wanted = {doc: (length, score) for doc, length, score in expected(ROWS)}
    assert found.keys() == wanted.keys()
    for doc, (length, score) in wanted.items():
        assert found[doc] == (length, score if score is None else pytest.approx(score))
    assert score_documents(docs.limit(0)).count() == 0


def test_words_seen_nowhere_else_score_lowest(spark):
    common = [(i, "the cat sat on the mat") for i in range(50)]
    unique = [(100 + i, " ".join(f"only{i}x{j}" for j in range(6))) for i in range(50)]
    found = score_documents(spark.createDataFrame(common + unique, "doc_id long, text string")).collect()
    scores = {row.doc_id: row.log_score for row in found}
    assert max(scores[i] for i, _ in unique) < min(scores[i] for i, _ in common)


def test_table_equals_its_definition(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = {row.doc_id: row.log_score for row in score_documents(docs, vocabulary_size=2_000).collect()}
    wanted = {doc: score for doc, _, score in expected([(r.doc_id, r.text) for r in docs.collect()])}
    assert found == {doc: score if score is None else pytest.approx(score) for doc, score in wanted.items()}
