"""Dropped CSV files: any column order and language, quoted cells, and a load from the folder."""

import csv

from railyard import model
from railyard.plans.loading import load_csv_folder
from railyard.plans.store import Warehouse, new_root
from tests.freight import CELLS, only

LABEL = {name: label for label, name in model.RUSSIAN_HEADERS.items()}


def write(folder, name, header, *lines, start=""):
    with open(folder / name, "w", encoding="utf-8", newline="") as file:
        file.write(start)
        csv.writer(file).writerows([header, *lines])


def test_folder_loads_into_the_warehouse(spark, tmp_path):
    names = list(CELLS)
    write(tmp_path, "a.csv", names, CELLS.values(), CELLS.values())
    write(tmp_path, "b.csv", [LABEL[c] for c in reversed(names)], [*reversed({**CELLS, "document_number": "D2"}.values())])
    write(tmp_path, "strange.csv", ["what"], ["3"])
    root = new_root(spark)
    for _ in range(2):
        load_csv_folder(spark, Warehouse(spark, root), str(tmp_path))
        wh = Warehouse(spark, root)
        assert only(wh.read("load_log"), "file_name", "rows_inserted", "status") == [
            ("a.csv", 2, "success"),
            ("b.csv", 1, "success"),
            ("strange.csv", 0, "failed"),
        ]
        assert only(wh.read("datamart"), "document_number", "sender") == [("D1", "Mine"), ("D2", "Mine")]
