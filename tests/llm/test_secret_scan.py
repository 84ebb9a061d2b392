import re

import pytest
from pyspark.sql import functions as F

from railyard.llm.secret_scan import RULES, find_secrets, trigram_query

# All keys and passwords here are made up for the tests.
TEXTS = [
    None,
    "",
    "nothing to see",
    'é🙂 Password = "hunter22", token:abc; api_key=Zz.9-8/7 apikey: short',
    "password=token: abcdef secret==abcdef",
    "AKIA" + "A1" * 8 + " AKIASHORT AKIAAKIA" + "Z" * 13,
    "0123456789abcdef01234567 0123456789abcdef0123456 " + "f" * 60 + "G",
    "passwd='ABCDEF'\nSECRET : 123456",
    "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9 + " xoxb-1234567890-abc",
    "token=abcdef " * 3000,
    "api key = 12345678, apikey=12345678",
    "same token=abcdef",
    "same token=abcdef",
]


def expected(text):
    spans = []
    for number, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            if len(match.group(rule.group)) >= rule.least:
                spans.append((match.start(), number, match.end()))
    return sorted(spans)


def test_spans_equal_a_plain_scan(spark):
    rows = [(None if i == 4 else i, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("own"))
    found = {(row.doc_id, tuple(map(tuple, row.spans))) for row in find_secrets(docs).collect()}
    assert found == {(doc, tuple(expected(text))) for doc, text in rows}
    assert find_secrets(docs).count() == len(rows)
    assert find_secrets(docs.limit(0)).count() == 0


def test_table_equals_a_plain_scan(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = {row.doc_id: list(map(tuple, row.spans)) for row in find_secrets(docs).collect()}
    assert found == {row.doc_id: expected(row.text) for row in docs.collect()}
    assert any(found.values())


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("abcd", [{"abc", "bcd"}]),
        ("(?i)(Token|key)=", [{"key", "ey="}, {"tok", "oke", "ken", "en="}]),
        ("abc(d)?", [{"abc"}]),
        ("ab[xy]", [{"abx"}, {"aby"}]),
        ("(abc)+def", [{"abc", "def"}]),
        ("abc|d", []),
        ("[0-9a-f]{24,}", []),
        ("a.b.c", []),
    ],
)
def test_trigram_queries(pattern, query):
    assert sorted(map(sorted, trigram_query(pattern))) == sorted(map(sorted, query))
