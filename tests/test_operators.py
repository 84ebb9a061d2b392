"""Numbering, newest-row-per-key and the newer-wins upsert, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from railyard.operators.dedup import latest_per_key
from railyard.operators.numbering import number_rows, sort_keys
from railyard.operators.upsert import classify_against, upsert

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 2, 1)


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 500, numPartitions=7).select((F.col("id") * 7919 % 500).alias("k"))
    rows = number_rows(df, sort_keys(["k"]), "n", start=10).orderBy("n").collect()
    assert [r.n for r in rows] == list(range(10, 510))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_number_rows_nulls_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",)], "k string")
    rows = number_rows(df, sort_keys(["k"]), "n").orderBy("n").collect()
    assert [r.k for r in rows] == ["a", "b", None]


def test_latest_per_key_null_lowest_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [(None, T1, "a"), (None, T2, None), ("k", None, "x"), ("k", T1, "y")], "key string, ts timestamp_ntz, v string"
    )
    got = {r.key: r.v for r in latest_per_key(df, ["key"], [F.col("ts"), F.col("v")]).collect()}
    assert got == {None: None, "k": "y"}


def _target(spark):
    return spark.createDataFrame(
        [(1, "D1", None, "old", T1), (2, "D2", "c", "keep", T2)],
        "id long, doc string, cont string, attr string, load_dttm timestamp_ntz",
    )


def test_upsert_newer_wins_nulls_overwrite_and_new_ids(spark):
    source = spark.createDataFrame(
        [("D1", None, None, T2), ("D2", "c", "stale", T1), ("D3", None, "new", T2)],
        "doc string, cont string, attr string, load_dttm timestamp_ntz",
    )
    out = upsert(_target(spark), source, ["doc", "cont"], ["attr", "load_dttm"], "id")
    got = {r.id: (r.doc, r.attr, r.load_dttm) for r in out.collect()}
    assert got == {1: ("D1", None, T2), 2: ("D2", "keep", T2), 3: ("D3", "new", T2)}


def test_upsert_replay_changes_nothing(spark):
    source = spark.createDataFrame([("D1", None, "x", T2)], "doc string, cont string, attr string, load_dttm timestamp_ntz")
    first = upsert(_target(spark), source, ["doc", "cont"], ["attr", "load_dttm"], "id")
    rows1 = sorted(first.collect())
    second = upsert(spark.createDataFrame(rows1, first.schema), source, ["doc", "cont"], ["attr", "load_dttm"], "id")
    assert sorted(second.collect()) == rows1


def test_classify_counts_targets(spark):
    target = spark.createDataFrame(
        [("D1", None, T1), ("D1", None, T2), ("D2", "c", T2)], "doc string, cont string, load_dttm timestamp_ntz"
    )
    source = spark.createDataFrame(
        [("D1", None, T2), ("D2", "c", T2), ("D3", None, T1)], "doc string, cont string, load_dttm timestamp_ntz"
    )
    got = {r.doc: (r.action, r.target_rows) for r in classify_against(source, target, ["doc", "cont"]).collect()}
    assert got == {"D1": ("update", 2), "D2": ("stale", 1), "D3": ("insert", 0)}
