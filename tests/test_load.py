"""A load is all or nothing: stopped loads leave no trace, and a replay changes nothing."""

import os

import pytest

from railyard import model
from railyard.plans import jobs, loading
from railyard.plans.load import run_load
from railyard.plans.store import Warehouse, new_root, seed, start_empty
from tests.compare import normalise
from tests.freight import contents, drop, only, rows_of

TABLES = ["landing", "quarantine", "work_dedup", *(s.name for s in model.DIMENSIONS), "shipment_fact", "datamart",
          "load_log", "processed_files"]


class Stop(Exception):
    pass


def folder(spark, more=()):
    return drop(
        spark,
        ("a.csv", 1, [{}, {}, {"document_number": "D2", "sender": "Pit"}]),
        ("bad.csv", 2, [{"wagon_number": "12,5"}]),
        ("b.csv", 3, [{"arrival_date": "09.03.2025"}, {"document_number": "D3", "shipment_date": "01.02.2025"}]),
        *more,
    )


def load(spark, root, files, stop_at=None):
    def after_write(table):
        if table == stop_at:
            raise Stop

    run_load(spark, Warehouse(spark, root), *files, after_write=after_write)
    return contents(Warehouse(spark, root))


@pytest.fixture(scope="module")
def whole(spark):
    return load(spark, new_root(spark), folder(spark))


def test_nothing_shows_before_the_commit(spark, whole):
    root, written = new_root(spark), []

    def after_write(table):
        written.append(table)
        assert Warehouse(spark, root).version == 0

    run_load(spark, Warehouse(spark, root), *folder(spark), after_write=after_write)
    assert written == TABLES
    assert contents(Warehouse(spark, root)) == whole


def test_stop_during_a_write(spark, whole, monkeypatch):
    root = new_root(spark)
    write = Warehouse._write

    def breaks(self, table, rows):
        if table == "shipment_fact":
            write(self, table, rows)
            raise Stop
        return write(self, table, rows)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_write", breaks)
        with pytest.raises(Stop):
            load(spark, root, folder(spark))
    assert not any(contents(Warehouse(spark, root)).values())
    assert load(spark, root, folder(spark)) == whole


def test_replays_and_idle_loads_change_nothing(spark, whole):
    root = new_root(spark)
    nothing = drop(spark, ("bad.csv", 2, [{"wagon_number": "12,5"}]))
    load(spark, root, nothing)
    idle = load(spark, root, nothing)
    assert len(idle["load_log"]) == len(idle["quarantine"]) == 1 and not idle["shipment_fact"]
    once = load(spark, root, folder(spark))
    assert {t: once[t] for t in ("shipment_fact", "datamart")} == {t: whole[t] for t in ("shipment_fact", "datamart")}
    assert load(spark, root, folder(spark)) == once
    assert load(spark, root, nothing) == once


def test_new_file_arrives_before_the_rerun(spark):
    more = [("c.csv", 4, [{"document_number": "D4"}])]
    root, plain = new_root(spark), new_root(spark)
    with pytest.raises(Stop):
        load(spark, root, folder(spark), stop_at="sender_dim")
    assert load(spark, root, folder(spark, more)) == load(spark, plain, folder(spark, more))


def test_two_loads_at_once_cannot_both_commit(spark):
    root = new_root(spark)
    one, other = Warehouse(spark, root), Warehouse(spark, root)
    one.append("processed_files", rows_of(spark, "processed_files", {"message_id": "1"}))
    one.commit()
    other.append("processed_files", rows_of(spark, "processed_files", {"message_id": "2"}))
    with pytest.raises(FileExistsError):
        other.commit()
    assert only(Warehouse(spark, root).read("processed_files"), "message_id") == [("1",)]


def test_each_seed_replaces_the_last(spark, data_root):
    snapshot = jobs.snapshot(spark, os.path.join(data_root, "sf0.001"))
    root = new_root(spark)
    seed(Warehouse(spark, root), snapshot)
    snapshot["shipment_fact"] = snapshot["shipment_fact"].limit(10)
    seed(Warehouse(spark, root), snapshot)
    assert Warehouse(spark, root).read("shipment_fact").count() == 10
    start_empty(Warehouse(spark, root))
    assert not any(contents(Warehouse(spark, root)).values())


def test_rerun_after_failure_equals_one_uninterrupted_load(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    uninterrupted = loading.upsert_shipment_fact(spark, data_dir).collect()
    rerun = loading.rerun_after_failure(spark, data_dir, stop_at="sender_dim").collect()
    assert normalise(rerun) == normalise(uninterrupted)
    assert len({row.shipment_id for row in rerun}) == len(rerun)
