import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.llm.periodic_runs import collapse_runs, document_runs, find_runs


def plain_runs(words, least_repeats=4, least_words=6):
    """Every stretch with a smallest period, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_repeats * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    gone = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


def texts():
    pick = random.Random(3)
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 500, ["a", "b"] * 3, ["a", "b"] * 4, ["a", "b"] * 40 + ["a"])
    for _ in range(300):
        some = [pick.choice("abc") for _ in range(pick.randrange(1, 9))]
        words = []
        while len(words) < 60:
            words += some * pick.choice([1, 1, 2, 4, 6]) + [pick.choice("abcd") for _ in range(pick.randrange(4))]
        yield words
    yield [str(i % 700) for i in range(3000)]
    yield [str(i % 750) for i in range(3000)] + ["end"]


def test_runs_equal_their_definition():
    for words in texts():
        numbers = {word: number for number, word in enumerate(dict.fromkeys(words), 1)}
        found = find_runs(np.array([*map(numbers.get, words), 0], np.int64))
        assert [tuple(run) for run in found.tolist()] == plain_runs(words), words


@pytest.mark.parametrize("least", [2, 3])
def test_fewer_repeats(least):
    for words in list(texts())[:120]:
        numbers = {word: number for number, word in enumerate(dict.fromkeys(words), 1)}
        found = find_runs(np.array([*map(numbers.get, words), 0], np.int64), least, 2)
        assert [tuple(run) for run in found.tolist()] == plain_runs(words, least, 2), words


def test_documents_are_collapsed_each_for_itself(spark):
    given = [" ".join(words) for words in texts()]
    given += [None, "", " \t", "é\xa0é " * 9, "x\n" * 7 + "x y", given[40], given[40]]
    rows = [(None if at % 50 == 7 else at // 2, text) for at, text in enumerate(given)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own"))
    expected = []
    for doc, text in rows:
        words = [word for word in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if word]
        runs = plain_runs(words)
        expected.append((str(doc), runs, plain_collapse(words, runs)))
    found = collapse_runs(docs).collect()
    assert sorted((str(row.doc_id), [tuple(run) for run in row.runs], row.text) for row in found) == sorted(expected)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b c " + "x " * 8 + "y z " * 4 + "end"
    docs = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = {row.doc_id: row for row in document_runs(docs).collect()}
    assert rows[1][1:6] == (2, 3, 8, 1, 8000)
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
