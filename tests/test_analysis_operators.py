"""Medians, running totals, graph measures and the volume forecast on small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from railyard.operators import graph, learn, quality
from railyard.operators.numbering import running_total


def test_running_total_runs_across_partitions(spark):
    rows = spark.range(300).repartition(6).withColumn("amount", F.col("id") % 7)
    found = {row.id: row.total for row in running_total(rows, [F.col("id")], "amount", "total").collect()}
    total = 0
    for number in range(300):
        total += number % 7
        assert found[number] == total


def test_lower_median_of_every_group(spark):
    pick = random.Random(1)
    rows = [(group, float(pick.randrange(9))) for group in range(12) for _ in range(1 + group * 5)]
    found = {row.g: (row.rows, row.med) for row in quality.lower_median(spark.createDataFrame(rows, "g int, v double"), "g", "v", "med").collect()}
    for group in range(12):
        values = sorted(v for g, v in rows if g == group)
        assert found[group] == (len(values), values[(len(values) - 1) // 2])


def test_tariff_outliers(spark):
    rows = [(n, 1, 100 + n % 3, 1.0) for n in range(30)] + [(99, 1, 10000, 1.0), (98, 2, 5, 1.0), (97, None, 5, 1.0)]
    table = spark.createDataFrame(rows, "shipment_id long, cargo_id long, tariff long, volume double")
    assert [tuple(row) for row in quality.tariff_outliers(table).collect()] == [(99, 1, 10000.0, 101.0, 1.0)]


def test_components_of_a_long_chain(spark):
    chain = [(n * 37 % 200, (n + 1) * 37 % 200) for n in range(150)] + [(500, 501), (900, 900)]
    found = {row.v: row.component for row in graph.components(spark.createDataFrame(chain, "src long, dst long")).collect()}
    joined = {n * 37 % 200 for n in range(151)}
    assert found == {n: min(joined) for n in joined} | {500: 500, 501: 500, 900: 900}


def test_page_rank_solves_its_equation(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (1, 4, 1)]
    found = {row.station_code: row.rank for row in graph.page_rank(spark.createDataFrame(edges, "src long, dst long, w long")).collect()}
    out = {v: sum(w for s, _, w in edges if s == v) for v in found}
    idle = sum(found[v] for v in found if not out[v])
    for vertex, rank in found.items():
        flow = sum(found[s] * w / out[s] for s, d, w in edges if d == vertex)
        assert rank == pytest.approx(0.15 / 4 + 0.85 * (flow + idle / 4), abs=1e-9)
    assert sum(found.values()) == pytest.approx(1)


def test_forecast_uses_the_whole_history(spark):
    months = [("KZ", dt.date(2023 + n // 12, n % 12 + 1, 1), 100.0 + n) for n in range(30)]
    rows = spark.createDataFrame([*months, ("RU", dt.date(2025, 1, 1), 7.0)], "departure_country string, month date, volume double")
    found = {(row.departure_country, str(row.month)): row.forecast_volume for row in learn.forecast_volume(rows).collect()}
    assert found["KZ", "2025-07-01"] == pytest.approx(130) and found["KZ", "2025-09-01"] == pytest.approx(132)
    assert found["RU", "2025-02-01"] == pytest.approx(7)
