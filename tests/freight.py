"""Small made-up drop folders: files with decoded lines, ready for a load."""

import datetime as dt

from pyspark.sql import functions as F

from railyard import model
from railyard.plans.store import SCHEMAS

CELLS = {
    "shipment_date": "05.03.2025",
    "wagon_number": "51000001",
    "document_number": "D1",
    "departure_country": "KZ",
    "departure_station_rus": "Aktau",
    "departure_station_sng": "AKT",
    "departure_station_rus_code": "101",
    "departure_station_sng_code": "201",
    "sender": "Mine",
    "sender_okpo": "007",
    "payer": "Payer",
    "destination_country": "RU",
    "destination_station_rus": "Samara",
    "destination_station_sng": "SAM",
    "destination_station_rus_code": "102",
    "destination_station_sng_code": "202",
    "receiver": "Mill",
    "receiver_okpo": "009",
    "wagon_type": "gondola",
    "wagon_owner": "Owner",
    "cargo_code": "11",
    "cargo_name": "ore",
    "volume": "10.5",
    "tariff": "100",
}


def drop(spark, *files):
    """(listing, lines) for files given as (name, day of drop, lines or None, options)."""
    listing, rows = [], []
    for number, (name, day, lines, *options) in enumerate(files, 1):
        options = options[0] if options else {}
        listing.append(
            (
                number,
                "/data/incoming/" + name,
                name,
                "." + name.rpartition(".")[2],
                100,
                dt.datetime(2025, 4, day),
                options.get("digest", name),
                options.get("header", "en"),
            )
        )
        rows += [(number, *({**CELLS, **line}.get(c) for c in model.CELL_COLUMNS)) for line in lines]
    columns = "file_id long, path string, file_name string, suffix string, size_bytes long, dropped_at timestamp_ntz"
    return (
        spark.createDataFrame(listing, columns + ", content_digest string, header_lang string"),
        spark.createDataFrame(rows, "file_id long, " + ", ".join(f"{c} string" for c in model.CELL_COLUMNS)),
    )


def rows_of(spark, table, *rows):
    """A warehouse table with the given cells; the others are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def contents(wh):
    """Every table's rows, in a form that compares."""
    return {table: sorted(map(str, wh.read(table).drop("load_ts", "processed_at").collect())) for table in SCHEMAS}


def only(df, *columns):
    return sorted((tuple(row) for row in df.select(*map(F.col, columns)).collect()), key=str)
