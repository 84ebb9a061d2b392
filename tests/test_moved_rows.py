"""Wide rows move between machines as seldom as the work allows."""

import datetime as dt

import pytest

from railyard import model
from railyard.operators import numbering, quality, star
from railyard.plans import load, staging
from railyard.plans.store import SCHEMAS, datamart_rows, with_month
from tests.freight import drop, rows_of


def moves(df):
    """How often the plan moves rows, broadcasts aside."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange " in line and "BroadcastExchange" not in line for line in plan.splitlines())


@pytest.fixture
def nothing_is_small(spark):
    """Tables in these tests are too small to show what large ones would do."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_land_where_they_are_read(spark, nothing_is_small):
    files, lines = drop(spark, ("a.csv", 1, [{}, {}]), ("bad.csv", 2, [{"wagon_number": "12,5"}]))
    staged = staging.stage(files, lines)
    assert moves(staged.landing) == moves(staged.quarantine) == 0
    assert (staged.landing.count(), staged.quarantine.count()) == (2, 1)


def test_copies_go_and_rows_are_numbered_in_one_move(spark, monkeypatch):
    seen, stored = [], numbering.stored
    monkeypatch.setattr(numbering, "stored", lambda df: seen.append(moves(df)) or stored(df))
    rows = rows_of(spark, "landing", *({"wagon_number": n % 5, "sender": None if n % 5 else "Mine"} for n in range(40)))
    found = load.dedup_rows(rows.repartition(4)).select("stg_id", "wagon_number").collect()
    assert sorted(map(tuple, found)) == [(n + 1, n) for n in range(5)]
    assert seen == [1]


def test_large_loads_are_sorted_in_more_ranges(spark, monkeypatch):
    ranges, stored = [], numbering.stored
    monkeypatch.setattr(numbering, "stored", lambda df: ranges.append(df.rdd.getNumPartitions()) or stored(df))
    monkeypatch.setattr(load, "_ROWS_PER_RANGE", 4, raising=False)
    found = load.dedup_rows(rows_of(spark, "landing", *({"wagon_number": n % 30} for n in range(40))))
    assert sorted(map(tuple, found.select("stg_id", "wagon_number").collect())) == [(n + 1, n) for n in range(30)]
    assert ranges == [10]


def test_a_column_that_decides_is_carried_once(spark):
    rows = rows_of(spark, "cargo_dim", {"cargo_code": 1, "cargo_name": "coal"}, {"cargo_code": 1, "cargo_name": "ore"})
    found = star.dimension_source(rows, model.CARGO)
    assert "cargo_name, cargo_name#" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(row.cargo_code, row.cargo_name) for row in found.collect()] == [(1, "ore")]


def test_survivors_meet_the_fact_where_they_are_chosen(spark, nothing_is_small):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = rows_of(spark, "work_dedup", *({"stg_id": n, "wagon_number": n % 3, "load_dttm": early} for n in range(6)))
    for spec in model.DIMENSIONS:
        rows = rows.selectExpr("*", f"stg_id AS {spec.id_col}")
    held = [{"wagon_number": 1, "load_dttm": late}, {"wagon_number": 1}, {"wagon_number": 2, "load_dttm": dt.datetime(2024, 1, 1)}, {"wagon_number": 9}]
    found = star.classified_survivors(rows, rows_of(spark, "shipment_fact", *held))
    assert moves(found) == 1
    result = found.select("wagon_number", "sender_id", "action", "target_rows").collect()
    assert sorted(map(tuple, result)) == [(0, 3, "insert", 0), (1, 4, "stale", 2), (2, 5, "update", 1)]


def test_only_replacing_rows_are_looked_up_in_the_datamart(spark):
    mart = rows_of(spark, "datamart", {"id": 1, "wagon_number": 1, "load_dttm": dt.datetime(2025, 1, 1)})
    fresh = rows_of(spark, "datamart", *({"id": 5 + n, "wagon_number": n, "load_dttm": dt.datetime(2025, 2, 1)} for n in (1, 2)))
    changes = star.datamart_changes(mart, fresh)
    assert sorted((row.id, row.replaces) for row in changes.collect()) == [(1, True), (7, False)]
    assert star.datamart_rest(mart, changes).isEmpty()


def test_survivors_leave_other_columns_behind(spark):
    rows = rows_of(spark, "work_dedup", {"stg_id": 1, "cargo_name": "ore"})
    for spec in model.DIMENSIONS:
        rows = rows.selectExpr("*", f"1L AS {spec.id_col}")
    assert set(star.fact_survivors(rows).columns) == {*model.FACT_COLUMNS, "stg_id"} - {"shipment_id"}


def test_dimensions_gather_landed_rows_once(spark):
    landing = rows_of(spark, "landing", {"cargo_code": 11, "cargo_name": "ore"}, {"cargo_code": 12, "cargo_name": "coal"})
    cargo = rows_of(spark, "cargo_dim", {"cargo_id": 7, "cargo_code": 11, "cargo_name": "ore"})
    after = star.upsert_dimension(cargo, landing, model.CARGO)
    assert "arrival_date" not in after._jdf.queryExecution().optimizedPlan().toString()  # a column of landed rows only
    assert sorted((row.cargo_id, row.cargo_code) for row in after.collect()) == [(7, 11), (8, 12)]


def test_ids_are_found_without_moving_text(spark, nothing_is_small):
    names = {"wagon_type": "tank", "sender": "Mine", "receiver": "Mill", "cargo_name": "ore"}
    rows = rows_of(spark, "work_dedup", {"stg_id": 1, **names}, {"stg_id": 2})
    dims = {spec.name: rows_of(spark, spec.name, {spec.id_col: 7, **{c: names.get(c) for c in spec.columns}}) for spec in model.DIMENSIONS}
    found = star.attach_ids(rows, dims).select("stg_id", "wagon_id", "sender_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "wagon_type" in line]
    assert sorted(map(tuple, found.collect())) == [(1, 7, None), (2, None, None)]


def test_new_shipments_stay_where_they_were_numbered(spark, nothing_is_small):
    fact = rows_of(spark, "shipment_fact", {"shipment_id": 4, "wagon_number": 1, "tariff": 5})
    reports = rows_of(spark, "shipment_fact", {"wagon_number": 1, "tariff": 5}, {"wagon_number": 2, "sender_id": 3})
    earlier, new = star.upsert_fact(fact, reports, 5)
    assert moves(with_month("shipment_fact", new)) == 0
    found = star.touched_shipments(earlier.unionByName(new), reports, 5)
    assert sorted((row.id, row.wagon_number, row.sender_id) for row in found.collect()) == [(4, 1, None), (5, 2, 3)]


def test_wide_rows_are_kept_in_columns(spark):
    files, lines = drop(spark, ("a.csv", 1, [{}, {"wagon_number": "12,5"}]))
    for rows in staging.split_lines(lines, files):
        assert "FileScan parquet" in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 1


def test_datamart_rows_are_gathered_before_they_get_wide(spark):
    dims = {spec.name: rows_of(spark, spec.name, {spec.id_col: 1}) for spec in model.DIMENSIONS}
    rows = datamart_rows(star.latest_shipments(rows_of(spark, "shipment_fact", {"shipment_id": 7, "sender_id": 1})), dims)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RebalancePartitions") > plan.rindex("Join LeftOuter")
    assert [row.id for row in rows.select(*SCHEMAS["datamart"].fieldNames()).collect()] == [7]


def test_duplicate_report_compares_lines_without_moving_their_text(spark):
    files, lines = drop(spark, ("a.csv", 1, [{"payer": "1", "renter": None}, {"payer": None, "renter": "1"}, {"payer": None, "renter": "1"}]))
    report = quality.duplicate_report(files, lines)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "cargo_name" in line]
    assert [(row.lines, row.distinct_lines) for row in report.collect()] == [(3, 2)]
