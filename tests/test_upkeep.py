"""Withdrawn files, merged copies, attribute histories and demo snapshots, on small made-up warehouses."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from railyard import model
from railyard.operators.history import dimension_versions, volume_completeness
from railyard.plans.store import Warehouse, new_root, seed
from tests.freight import drop, only, rows_of

OLD = dt.datetime(2024, 5, 1)
FILES = [
    ("a.csv", 1, [{}, {"document_number": "D2", "sender": "Pit"}, {"document_number": "D5", "shipment_date": None}]),
    ("b.csv", 2, [{"arrival_date": "09.03.2025"}, {"document_number": "D6", "departure_station_rus_code": "109"}]),
    # The last file changes a station code, by which other files' shipments find their sender.
    ("c.csv", 3, [
        {"document_number": "D2", "sender": "Pit", "arrival_date": "10.03.2025"},
        {"document_number": "D3", "shipment_date": "01.02.2024", "sender": "New", "cargo_code": "12", "wagon_type": "tank"},
        {"document_number": "D7", "departure_station_rus_code": "109", "departure_region": "West", "cargo_name": "coal"},
        {"document_number": "D8", "shipment_date": "05.03.2025", "wagon_number": "7", "arrival_date": "12.03.2025"},
        {"document_number": None, "cargo_code": None},
    ]),
]


def base_warehouse(spark):
    """A warehouse as an earlier load left it, with values that all three files overwrite or leave alone."""
    sender = {"sender_id": 5, "departure_country": "KZ", "departure_station_rus": "Aktau", "departure_station_sng": "AKT",
              "sender": "Mine", "sender_okpo": "007", "payer": "Payer", "departure_region": "Old", "load_dttm": OLD,
              "departure_station_rus_code": 100}
    shipment = {"shipment_id": 9, "shipment_date": dt.date(2025, 3, 5), "wagon_number": 7, "document_number": "D8",
                "volume": decimal.Decimal("10.50"), "tariff": 100, "sender_id": 5, "load_dttm": OLD}
    newer = {**shipment, "shipment_id": 10, "document_number": "D7", "wagon_number": 51000001, "load_dttm": dt.datetime(2026, 1, 1)}
    tables = {spec.name: rows_of(spark, spec.name) if spec is not model.SENDER else rows_of(spark, spec.name, sender) for spec in model.DIMENSIONS}
    wh = Warehouse(spark, new_root(spark))
    seed(wh, tables | {"shipment_fact": rows_of(spark, "shipment_fact", shipment, newer)})
    return wh


def state(wh):
    """All tables but the log, with ids replaced by what they stand for."""
    fact = wh.read("shipment_fact")
    for spec in model.DIMENSIONS:
        own = wh.read(spec.name).select(spec.id_col, *[F.col(c).alias(f"{spec.name}_{c}") for c in spec.columns])
        fact = fact.join(own, spec.id_col, "left").drop(spec.id_col)
    tables = {"fact": fact.drop("shipment_id"), "datamart": wh.read("datamart").drop("id")}
    tables |= {spec.name: wh.read(spec.name).drop(spec.id_col) for spec in model.DIMENSIONS}
    tables |= {"landing": wh.read("landing"), "work": wh.read("work_dedup").drop("stg_id")}
    tables["ledger"] = wh.read("processed_files").drop("processed_at")
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def test_versions_of_an_attribute(spark):
    spec = model.CARGO
    days = [dt.datetime(2025, 1, day) for day in range(1, 9)]
    landed = [(7, "ore", 1, "a"), (7, "ore", 2, "b"), (7, "coal", 3, "a"), (7, "ore", 3, "b"), (7, None, 5, "c"), (7, None, 6, "c"), (7, "ore", 7, "d"), (None, "x", 2, "b")]
    landing = rows_of(spark, "landing", *({"cargo_code": code, "cargo_name": name, "load_dttm": days[day], "source_file_name": file} for code, name, day, file in landed))
    given = rows_of(spark, "cargo_dim", {"cargo_id": 1, "cargo_code": 7, "cargo_name": "sand"}, {"cargo_id": 2, "cargo_name": "x"}, {"cargo_id": 3, "cargo_name": "y"})
    found = dimension_versions(landing, given, spec)
    assert only(found, "cargo_code", "version", "cargo_name", "valid_from", "valid_to") == sorted([
        (7, 1, "sand", None, days[1]),
        (7, 2, "ore", days[1], days[5]),
        (7, 3, None, days[5], days[7]),
        (7, 4, "ore", days[7], None),
        (None, 1, "y", None, days[2]),
        (None, 2, "x", days[2], None),
    ], key=str)


def test_volume_known_by_month(spark):
    def row(day, volume, reported):
        return {"shipment_date": day, "volume": None if volume is None else decimal.Decimal(volume), "load_dttm": reported}

    march, may = dt.date(2025, 3, 9), dt.date(2025, 5, 1)
    landed = rows_of(spark, "landing", row(march, 30, dt.datetime(2025, 4, 30, 23)), row(march, 10, dt.datetime(2025, 6, 1)), row(may, None, dt.datetime(2025, 6, 2)), row(None, 1, OLD))
    fact = rows_of(spark, "shipment_fact", row(march, 30, dt.datetime(2025, 5, 1)), row(march, 10, dt.datetime(2025, 3, 31)), row(march, 60, dt.datetime(2025, 6, 9)), row(march, 5, None))
    first = dt.date(2025, 3, 1)
    assert [tuple(map(str, found)) for found in only(volume_completeness(landed, fact), "month", "reported_month", "new_shipments", "new_volume", "known_volume", "known_share")] == [
        (str(first), "2025-03-01", "1", "10.00", "10.00", "0.1"),
        (str(first), "2025-04-01", "1", "30.00", "40.00", "0.4"),
        (str(first), "2025-06-01", "1", "60.00", "100.00", "1.0"),
        ("2025-05-01", "2025-06-01", "1", "0.00", "0.00", "None"),
    ]
