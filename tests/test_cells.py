"""Cell typing, NULL tokens and the rules that reject a file."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from railyard.functions import cells
from railyard.functions.dates import parse_mixed_date

D = dt.date


def test_mixed_dates(spark):
    cases = {
        "45292": D(2024, 1, 1),
        "45292.99": D(2024, 1, 1),
        "60": D(1900, 2, 28),
        "-0.5": D(1899, 12, 29),
        "03.04.2024": D(2024, 4, 3),
        "03/04/2024": D(2024, 4, 3),
        "03-04-2024": D(2024, 4, 3),
        "03.04.2024 10:30": D(2024, 4, 3),
        "3.4.2024 7:05:09": D(2024, 4, 3),
        "2024-04-03": D(2024, 4, 3),
        "04/13/2024": D(2024, 4, 13),
        "31.02.2024": None,
        "20240115": None,
        "soon": None,
        "": None,
        " ": None,
        "NA": None,
        "03.04/2024": None,
        "03.04.2024 24:00": None,
        "03.04.2024 9:60": None,
        "2024-4-3 23:59:59": D(2024, 4, 3),
        "2024-04": None,
        "2024-04-03T10:00": None,
        "29/02/2023": None,
        "132321": None,
        "-81183": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "raw string")
    got = {r.raw: r.d for r in df.select("raw", F.expr(parse_mixed_date("raw")).alias("d")).collect()}
    assert got == cases


def test_typing_and_rules(spark):
    rows = [
        ("wagon_number", "123.0", 123, None),
        ("wagon_number", "12.5", None, "integer"),
        ("wagon_number", " ", None, "integer"),
        ("cargo_class", "40000", None, "short"),
        ("cargo_class", "2.00", 2, None),
        ("cargo_class", "99999999999999999999", None, "short"),
        ("cargo_class", "2.5", None, "integer"),
        ("wagon_number", "99999999999999999999", None, "integer"),
        ("volume", "1.005", Decimal("1.01"), None),
        ("volume", "12,5", None, "decimal"),
        ("volume", "100000000", None, "decimal"),
        ("volume", "99999999.994", Decimal("99999999.99"), None),
        ("departure_railway", "ABCDEFGHIJK", "ABCDEFGHIJK", "length"),
        ("sender_okpo", "00012345", "00012345", None),
    ]
    for name, raw, typed, rule in rows:
        df = spark.createDataFrame([(raw,)], "c string")
        got = df.selectExpr(f"{cells.typed_cell(name, 'c')} AS t", f"{cells.violation_rule(name, 'c')} AS r").first()
        assert (got.t, got.r) == (typed, rule), name + " " + raw


def test_null_tokens_depend_on_format(spark):
    df = spark.createDataFrame([("NA",), (" ",), ("",), ("x",)], "c string")
    book = [r[0] for r in df.selectExpr(cells.clean_cell("c", "true")).collect()]
    text = [r[0] for r in df.selectExpr(cells.clean_cell("c", "false")).collect()]
    assert book == [None, None, None, "x"]
    assert text == [None, " ", None, "x"]
