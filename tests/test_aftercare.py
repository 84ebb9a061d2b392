"""Rescued lines, corrected shipments, changed attributes and dashboards after a load, on small made-up warehouses."""

import datetime as dt
import decimal
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from railyard.operators import companies
from railyard.plans import analysis, jobs, loading
from tests.freight import drop, only, rows_of

DAYS = [dt.datetime(2025, 1, day) for day in range(1, 9)]


def test_companies_join_by_number_then_name(spark):
    landing = rows_of(
        spark, "landing",
        {"sender": "Mine", "sender_okpo": " 0071 ", "payer": "mine ", "renter": "Twice", "load_dttm": DAYS[1]},
        {"receiver": "MINE\u00a0 Ltd", "receiver_okpo": "71", "operator": "mine ltd", "load_dttm": DAYS[2]},
        {"sender": "Twice", "sender_okpo": "1", "receiver": "Twice", "receiver_okpo": "2"},
        {"sender": "Solo", "sender_okpo": "00", "wagon_owner": " SOLO", "receiver": " ", "receiver_okpo": "9", "payer": ""},
    )
    wagons = rows_of(spark, "wagon_dim", {"wagon_owner": "solo", "load_dttm": DAYS[0]})
    assert only(companies.company_registry([landing, wagons]), "okpo", "name", "spellings", "roles") == sorted([
        ("71", "mine ltd", 4, ["operator", "payer", "receiver", "sender"]),
        ("1", "Twice", 1, ["sender"]),
        ("2", "Twice", 1, ["receiver"]),
        (None, "Twice", 1, ["renter"]),
        (None, "solo", 3, ["sender", "wagon_owner"]),
    ], key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_registry_against_plain_grouping(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    dims = jobs.dimensions(spark, data_dir)
    mentions = set()
    for table in [analysis.landing(spark, data_dir), dims["sender_dim"], dims["consignee_dim"], dims["wagon_dim"]]:
        for role, number in companies.ROLES.items():
            if role in table.columns:
                okpo = F.col(number) if number else F.lit(None)
                for name, raw in table.select(role, okpo).distinct().collect():
                    if name and name.strip():
                        mentions.add((role, name, " ".join(name.split()).lower(), (raw or "").strip().lstrip("0") or None))
    owners, groups = defaultdict(set), defaultdict(list)
    for _, _, folded, okpo in mentions:
        owners[folded] |= {okpo} - {None}
    for role, name, folded, okpo in mentions:
        okpo = okpo or (next(iter(owners[folded])) if len(owners[folded]) == 1 else None)
        groups[okpo, None if okpo else folded].append((role, name))
    expected = sorted(((okpo, len({name for _, name in group}), sorted({role for role, _ in group})) for (okpo, _), group in groups.items()), key=str)
    assert only(analysis.company_registry(spark, data_dir), "okpo", "spellings", "roles") == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_line_is_accounted_for(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    found = loading.load_reconciliation(spark, data_dir).collect()
    assert all(row.lines == sum(row[3:]) and min(row[2:]) >= 0 for row in found)
    loadable = loading.discover_drop_files(spark, data_dir)
    assert sum(row.lines for row in found) == jobs.lines(spark, data_dir).join(loadable, "file_id").count()
    actions = {row.action: row["count"] for row in loading.classify_fact_changes(spark, data_dir).groupBy("action").count().collect()}
    assert {"insert": sum(r.inserted for r in found), "update": sum(r.updated for r in found), "stale": sum(r.stale for r in found)} == {
        "insert": 0, "update": 0, "stale": 0, **actions,
    }
