"""Dimension ids, fact survivors, the star join and the datamart merge on hand-made rows."""

import datetime as dt
import os

from railyard import model
from railyard.operators import star
from railyard.plans import analysis
from tests.freight import only, rows_of

T1, T2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
PLACE = {
    "destination_country": "RU",
    "destination_station_rus_code": 1,
    "destination_station_sng_code": 2,
    "receiver_okpo": "9",
}


def test_natural_key_wins_then_the_lowest_id(spark):
    dim = rows_of(
        spark,
        "consignee_dim",
        {**PLACE, "consignee_id": 5, "receiver": "Mill"},
        {**PLACE, "consignee_id": 3, "receiver": "Yard"},
        {**PLACE, "consignee_id": 4, "receiver": "Yard"},
        {**PLACE, "consignee_id": 1, "receiver": "Port", "receiver_okpo": None},
    )
    rows = rows_of(
        spark,
        "landing",
        {**PLACE, "receiver": "Mill"},
        {**PLACE, "receiver": "Yard"},
        {**PLACE, "receiver": "New"},
        {**PLACE, "receiver": "Port", "receiver_okpo": None},
    )
    found = star.attach_id(rows, dim, model.CONSIGNEE)
    assert only(found, "receiver", "consignee_id") == [("Mill", 5), ("New", 3), ("Port", None), ("Yard", 3)]


def test_missing_wagon_cells_match_each_other(spark):
    dim = rows_of(spark, "wagon_dim", {"wagon_id": 7, "wagon_type": "tank"}, {"wagon_id": 8, "wagon_type": "tank", "renter": "R"})
    rows = rows_of(spark, "landing", {"wagon_type": "tank"}, {"wagon_type": "tank", "renter": "R"}, {"wagon_type": None})
    assert only(star.attach_id(rows, dim, model.WAGON), "renter", "wagon_id") == [("R", 8), (None, 7), (None, None)]


def test_survivor_has_a_sender_then_is_newest(spark):
    schema = "stg_id long, sender_id long, load_dttm timestamp_ntz, document_number string"
    rows = spark.createDataFrame(
        [(1, 5, T1, "A"), (2, None, T2, "A"), (3, 5, T1, "B"), (4, 6, T2, "B"), (5, 6, T2, "B"), (6, None, T1, None)], schema
    )
    for column in model.FACT_KEY:
        if column not in rows.columns:
            rows = rows.selectExpr("*", f"CAST(NULL AS STRING) AS {column}")
    assert only(star.fact_survivors(rows), "stg_id") == [(1,), (5,), (6,)]


def test_datamart_row_is_replaced_only_by_a_newer_one(spark):
    def mart(*rows):
        return rows_of(spark, "datamart", *rows)

    old = mart(
        {"id": 1, "document_number": "A", "load_dttm": T1, "sender": "old"},
        {"id": 2, "document_number": "B", "load_dttm": T2, "sender": "old"},
    )
    fresh = mart(
        {"id": 9, "document_number": "A", "load_dttm": T2, "sender": None},
        {"id": 8, "document_number": "B", "load_dttm": T2, "sender": "new"},
        {"id": 3, "document_number": "C", "load_dttm": T1, "sender": "new"},
    )
    merged = star.merge_datamart(old, fresh)
    assert only(merged, "id", "document_number", "sender") == [(1, "A", None), (2, "B", "old"), (3, "C", "new")]


def test_reports_read_only_what_they_need(spark, data_root):
    report = analysis.top_receiving_countries(spark, os.path.join(data_root, "sf0.001"))
    tables = {path.rpartition("/")[2].partition(".")[0] for path in report.inputFiles()}
    assert tables == {"shipment_fact", "consignee_dim"}
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "destination_country" in plan
    assert not any(column in plan for column in ("wagon_km", "source_file_name", "sender_id", "destination_region"))
