"""Which files land, what their rows become, and what the log says."""

import datetime as dt
from decimal import Decimal

from railyard.plans import staging
from tests.freight import drop, only, rows_of


def test_files_are_decided_whole(spark):
    files, lines = drop(
        spark,
        ("a.csv", 1, [{}, {}]),
        ("copy.csv", 2, [{}], {"digest": "a.csv"}),
        ("seen.csv", 3, [{}]),
        ("bad.xlsx", 4, [{}, {"cargo_class": "40000", "volume": "12,5"}, {"volume": "100000000"}]),
        ("strange.csv", 5, [{"volume": "x"}], {"header": "none"}),
        ("empty.csv", 6, []),
        ("notes.txt", 7, [{}]),
        ("upper.CSV", 8, [{}]),
        ("break.csv", 9, [{"tariff": "12\n"}]),
    )
    ledger = rows_of(spark, "processed_files", {"message_id": "seen.csv"})
    staged = staging.stage(staging.attempted_files(files, ledger), lines)
    assert only(staged.accepted, "file_name", "lines") == [("a.csv", 2), ("empty.csv", 0)]
    assert only(staged.rejected, "file_name", "reason", "bad_cells", "bad_columns") == [
        ("bad.xlsx", "bad_cells", 3, ["cargo_class", "volume"]),
        ("break.csv", "bad_cells", 1, ["tariff"]),
        ("strange.csv", "no_header", 0, []),
    ]
    assert staged.quarantine.count() == 5
    log = staging.load_log_rows(staged)
    assert only(log.filter("error_message IS NULL"), "file_name", "rows_inserted", "status") == [
        ("a.csv", 2, "success"),
        ("empty.csv", 0, "success"),
    ]
    assert only(log.filter("error_message <> ''"), "rows_inserted", "status") == [(0, "failed")] * 3


def test_landing_rows_are_typed_and_stamped(spark):
    line = {"wagon_number": "12.0", "volume": "1.005", "shipment_date": "31.02.2024", "sender": " ", "payer": "N/A"}
    files, lines = drop(spark, ("a b.csv", 1, [line]), ("c.xls", 2, [line]))
    rows = staging.stage(staging.attempted_files(files, rows_of(spark, "processed_files")), lines).landing.orderBy("source_file_name").collect()
    assert [(r.wagon_number, r.volume, r.shipment_date, r.payer) for r in rows] == [(12, Decimal("1.01"), None, None)] * 2
    assert [(r.sender, r.source_file_name, r.load_dttm.day) for r in rows] == [(" ", "a b.csv", 1), (None, "c.xls", 2)]
    assert rows[0].load_dttm == dt.datetime(2025, 4, 1)
