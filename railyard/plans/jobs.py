"""Jobs over a folder of input tables: the warehouse as an earlier load left it plus newly dropped files.

`data_dir` holds one Parquet table per name: the drop-folder listing
(`freight_files`), the decoded lines of the dropped files (`freight_rows`), the
ledger of processed files (`seen_files`) and the warehouse snapshot (`wagon_dim`,
`sender_dim`, `consignee_dim`, `cargo_dim`, `shipment_fact`). Each job builds a fresh
warehouse in the session's shared folder, seeds it from the snapshot, and runs the
load as far as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import model
from railyard.plans import staging
from railyard.plans.load import LoadResult, run_load
from railyard.plans.store import Warehouse, new_root, seed
from railyard.session import read_table

SNAPSHOT_TABLES = [s.name for s in model.DIMENSIONS] + ["shipment_fact"]


def snapshot(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES}


def dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, data_dir, s.name) for s in model.DIMENSIONS}


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "freight_files")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "freight_rows").select("file_id", *model.CELL_COLUMNS)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seen_files").select(
        "message_id", "filename", F.col("file_size").cast("long"), F.col("processed_at").cast("timestamp_ntz")
    )


def staged(spark: SparkSession, data_dir: str) -> staging.Staged:
    """The new files under the staging rules, without a warehouse."""
    return staging.stage(staging.attempted_files(files(spark, data_dir), ledger(spark, data_dir)), lines(spark, data_dir))


def seeded_warehouse(spark: SparkSession, data_dir: str, tables: list[str] = SNAPSHOT_TABLES, with_datamart: bool = True) -> Warehouse:
    """A new warehouse holding the given snapshot tables and the ledger of earlier loads."""
    wh = Warehouse(spark, new_root(spark))
    given = {name: read_table(spark, data_dir, name) for name in tables}
    seed(wh, given | {"processed_files": ledger(spark, data_dir)}, with_datamart)
    return wh


def loaded_warehouse(
    spark: SparkSession, data_dir: str, through: str = "datamart", dimensions: list[model.DimensionSpec] = model.DIMENSIONS
) -> tuple[Warehouse, LoadResult]:
    """Seed a new warehouse with the tables that the load reads, and run it through `through`."""
    tables = {"landing": [], "work_dedup": [], "dimensions": [spec.name for spec in dimensions]}.get(through, SNAPSHOT_TABLES)
    wh = seeded_warehouse(spark, data_dir, tables, with_datamart=through == "datamart")
    return wh, load_into(spark, wh, data_dir, through=through, dimensions=dimensions)


def load_into(spark: SparkSession, wh: Warehouse, data_dir: str, **options) -> LoadResult:
    """Load the dropped files into `wh`; `options` are those of `run_load`."""
    return run_load(spark, wh, files(spark, data_dir), lines(spark, data_dir), **options)
