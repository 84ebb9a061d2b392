"""The warehouse as versioned Parquet tables under one root folder.

A load writes every new table state once, to a folder of its own. `commit` then makes
all of them visible together with one small file that lists each table's current
folders. A load that stops earlier leaves the warehouse as it was, because nothing
points at its folders. No table is overwritten while somebody reads it.

Fact, datamart and the dashboards' summary are split by shipment month, so a load rewrites
only the months it touches. Landing rows are only ever added. They stay where they were read,
since sorting such wide rows by month would move all of them between machines.
"""

from __future__ import annotations

import copy
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard import model
from railyard.operators.star import describe, latest_shipments, month_of
from railyard.session import scratch_path

# Tables split by month, with the date that decides.
MONTHLY_TABLES = {"shipment_fact": "shipment_date", "datamart": "shipment_date", "dashboard_summary": "month"}
NO_MONTH = "none"  # the part of rows without a shipment date

_PART = "shipment_month"
_WHOLE = "all"


def _fact_schema() -> T.StructType:
    types = {
        "shipment_id": T.LongType(),
        "cargo_id": T.LongType(),
        "sender_id": T.LongType(),
        "wagon_id": T.LongType(),
        "consignee_id": T.LongType(),
        "load_dttm": T.TimestampNTZType(),
        "source_file_name": T.StringType(),
    }
    return T.StructType([T.StructField(c, types.get(c) or model.cell_type(c)) for c in model.FACT_COLUMNS])


def _dim_schema(spec: model.DimensionSpec) -> T.StructType:
    fields = [T.StructField(spec.id_col, T.LongType())]
    fields += [T.StructField(c, model.cell_type(c)) for c in spec.columns]
    fields += [T.StructField("load_dttm", T.TimestampNTZType()), T.StructField("source_file_name", T.StringType())]
    return T.StructType(fields)


def _history_schema(spec: model.DimensionSpec) -> T.StructType:
    fields = [*((c, model.cell_type(c)) for c in spec.key), ("version", T.LongType())]
    fields += [(c, model.cell_type(c)) for c in spec.attributes]
    fields += [("valid_from", T.TimestampNTZType()), ("valid_to", T.TimestampNTZType())]
    return T.StructType([T.StructField(*field) for field in fields])


def _mart_schema() -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    for c in model.DATAMART_COLUMNS[1:]:
        fields.append(T.StructField(c, T.TimestampNTZType() if c == "load_dttm" else model.cell_type(c)))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "landing": model.LANDING_SCHEMA,
    "quarantine": T.StructType([T.StructField("file_id", T.LongType()), T.StructField("reason", T.StringType())]
                               + list(model.RAW_CELLS_SCHEMA.fields)),
    "work_dedup": T.StructType([T.StructField("stg_id", T.LongType())] + list(model.LANDING_SCHEMA.fields)),
    "shipment_fact": _fact_schema(),
    "datamart": _mart_schema(),
    "dashboard_summary": T.StructType(
        [T.StructField("month", T.DateType())]
        + [T.StructField(c, model.cell_type(c)) for c in ("cargo_class", "wagon_type", "departure_country", "destination_country")]
        + [
            T.StructField("shipments", T.LongType()),
            T.StructField("volume", T.DecimalType(20, 2)),
            T.StructField("tariff", T.LongType()),
            T.StructField("wagon_km", T.LongType()),
        ]
    ),
    "load_log": T.StructType(
        [
            T.StructField("log_id", T.LongType()),
            T.StructField("load_ts", T.TimestampNTZType()),
            T.StructField("source_table", T.StringType()),
            T.StructField("target_table", T.StringType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("rows_inserted", T.LongType()),
            T.StructField("status", T.StringType()),
            T.StructField("error_message", T.StringType()),
            T.StructField("content_digest", T.StringType()),
        ]
    ),
    "processed_files": T.StructType(
        [
            T.StructField("message_id", T.StringType()),
            T.StructField("filename", T.StringType()),
            T.StructField("file_size", T.LongType()),
            T.StructField("processed_at", T.TimestampNTZType()),
        ]
    ),
}
for _spec in model.DIMENSIONS:
    SCHEMAS[_spec.name] = _dim_schema(_spec)
    SCHEMAS[_spec.history_name] = _history_schema(_spec)


class FileSystem:
    """Small files and listings through Hadoop's FileSystem, so any cluster store works."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def resolve(self, path: str):
        """The Hadoop path and the file system that holds it."""
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def names(self, folder: str) -> list[str]:
        """Names of the entries in a folder; none if it doesn't exist."""
        p, fs = self.resolve(folder)
        return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []

    def read_text(self, path: str) -> str:
        p, fs = self.resolve(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file whole or not at all; fails if it exists."""
        draft, fs = self.resolve(f"{path}.{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not fs.rename(draft, self.resolve(path)[0]):
            raise FileExistsError(path)


class Warehouse:
    """Warehouse tables under `root`: reads see this object's writes, others see them after `commit`.

    An earlier `version` can be read as long as its folders exist; nothing can be committed on top of it.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        numbers = [int(name[:-5]) for name in self.fs.names(f"{self.root}/_states") if name.endswith(".json")]
        self.version = max(numbers, default=0) if version is None else version
        self._folders: dict[str, dict[str, list[str]]] = (
            json.loads(self.fs.read_text(self._state_file(self.version))) if self.version else {}
        )

    def _state_file(self, version: int) -> str:
        return f"{self.root}/_states/{version:012d}.json"

    def _load(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(*folders)

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The table, or only some shipment months of it; empty if nothing was written."""
        parts = self._folders.get(table, {})
        chosen = parts if months is None else [month for month in months if month in parts]
        return self._load(table, [folder for part in chosen for folder in parts[part]])

    def _write(self, table: str, rows: DataFrame) -> dict[str, list[str]]:
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        columns = SCHEMAS[table].fieldNames()
        if table not in MONTHLY_TABLES:
            rows.select(*columns).write.parquet(folder, compression="zstd")
            return {_WHOLE: [folder]}
        if _PART not in rows.columns:
            rows = gather_months(table, rows.select(*columns))
        rows.select(*columns, _PART).write.partitionBy(_PART).parquet(folder, compression="zstd")
        found = [name for name in self.fs.names(folder) if name.startswith(f"{_PART}=")]
        return {name.partition("=")[2]: [f"{folder}/{name}"] for name in found}

    def replace(self, table: str, rows: DataFrame) -> None:
        """The table becomes `rows`."""
        self._folders[table] = self._write(table, rows)

    def replace_months(self, table: str, rows: DataFrame, months: list[str] = (), more: DataFrame | None = None) -> None:
        """The shipment months that occur in `rows`, `more` or `months` become `rows` and `more`; others stay."""
        others = {part: folders for part, folders in self._folders.get(table, {}).items() if part not in months}
        written = self._write(table, rows)
        for part, folders in (self._write(table, more) if more is not None else {}).items():
            written.setdefault(part, []).extend(folders)
        self._folders[table] = others | written

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add `rows` to the table and return them as written."""
        added = self._write(table, rows)
        parts = copy.deepcopy(self._folders.get(table, {}))
        for part, folders in added.items():
            parts.setdefault(part, []).extend(folders)
        self._folders[table] = parts
        return self._load(table, [folder for folders in added.values() for folder in folders])

    def changed_months(self, table: str, since: Warehouse) -> list[str]:
        """The months of `table` that were written after the state `since`; no rows are read."""
        now, then = self._folders.get(table, {}), since._folders.get(table, {})
        return sorted(month for month in now.keys() | then.keys() if now.get(month) != then.get(month))

    def commit(self) -> None:
        """Make everything this object wrote the warehouse's state. Fails if another load did so meanwhile."""
        self.fs.write_text(self._state_file(self.version + 1), json.dumps(self._folders))
        self.version += 1


def month_label(date: Column) -> Column:
    """The part that a row with this shipment date belongs to."""
    return F.coalesce(month_of(date), F.lit(NO_MONTH))


def with_month(table: str, rows: DataFrame) -> DataFrame:
    """Rows for a table that is split by month, with their month as a further column. They are written from where they lie."""
    return rows.withColumn(_PART, month_label(F.col(MONTHLY_TABLES[table])))


def gather_months(table: str, rows: DataFrame) -> DataFrame:
    """`with_month`, and each month's rows together."""
    return with_month(table, rows).hint("rebalance", _PART).sortWithinPartitions(_PART)


def datamart_rows(shipments: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Datamart rows ready to write. Shipments are gathered by month before the dimensions make them several times wider."""
    return describe(gather_months("datamart", shipments), dims, [*model.DATAMART_COLUMNS, _PART])


def new_root(spark: SparkSession, label: str = "warehouse") -> str:
    return scratch_path(spark, label)


def seed(wh: Warehouse, snapshot: dict[str, DataFrame], with_datamart: bool = True) -> None:
    """Demo mode: each table in `snapshot` replaces the warehouse's, ids and values kept.

    With all of dimensions and fact given, the datamart is built from them.
    """
    for name, rows in snapshot.items():
        wh.replace(name, rows)
    if with_datamart:
        dims = {spec.name: wh.read(spec.name) for spec in model.DIMENSIONS}
        wh.replace("datamart", datamart_rows(latest_shipments(wh.read("shipment_fact")), dims))
    wh.commit()


def start_empty(wh: Warehouse) -> None:
    """Live mode: every warehouse table is empty."""
    for table in [*(spec.name for spec in model.DIMENSIONS), "shipment_fact", "datamart"]:
        wh.replace(table, wh.spark.createDataFrame([], SCHEMAS[table]))
    wh.commit()
