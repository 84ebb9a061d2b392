"""Loading jobs: from the drop folder through staging, the star schema and the datamart.

Each function takes a session and the folder of input tables and returns the table
the job produces (already written where the job writes one).
"""

from __future__ import annotations

import contextlib
import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import model
from railyard.functions.dates import parse_mixed_date
from railyard.operators import quality, star
from railyard.plans import jobs
from railyard.plans.load import LoadResult, run_load
from railyard.plans.store import SCHEMAS, Warehouse, new_root, seed, start_empty
from railyard.session import durable, read_table
from railyard.sources import manifest
from railyard.sources.csv_files import read_csv_files, read_headers


def discover_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files a load may read, with size and load rank (drop time, then path)."""
    return manifest.discover(jobs.files(spark, data_dir)).select(
        "file_id", "path", "file_name", "suffix", "size_bytes", "load_rank"
    )


def skip_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or skip each loadable file by content: seen before, or a copy of an earlier file.

    The files to load are staged, which marks them in the ledger, so that they are not read again.
    """
    jobs.loaded_warehouse(spark, data_dir, through="landing")
    decisions = manifest.skip_decisions(jobs.files(spark, data_dir), jobs.ledger(spark, data_dir))
    return decisions.select("file_id", "file_name", "action")


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw date cell and the date it parses to (or NULL)."""
    rows = jobs.lines(spark, data_dir)
    raw = rows.select(F.explode(F.array(*[F.col(c) for c in model.DATE_COLUMNS])).alias("raw_value"))
    distinct = raw.filter(F.col("raw_value").isNotNull()).distinct()
    return distinct.select("raw_value", F.expr(parse_mixed_date("raw_value")).alias("parsed_date"))


def stage_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed landing rows of every accepted new file (the staging job: landing, log, ledger)."""
    _, result = jobs.loaded_warehouse(spark, data_dir, through="landing")
    return result.landing


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files rejected whole, with their bad-cell count and columns; their lines go to quarantine."""
    _, result = jobs.loaded_warehouse(spark, data_dir, through="landing")
    return result.staged.rejected


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time and plain base name stamped on each accepted file's rows."""
    return jobs.staged(spark, data_dir).accepted.select(
        "file_id",
        F.col("file_name").alias("source_file_name"),
        F.col("dropped_at").cast("timestamp_ntz").alias("load_dttm"),
    )


def load_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-log rows written for each attempted file."""
    wh, _ = jobs.loaded_warehouse(spark, data_dir, through="landing")
    return wh.read("load_log").select("file_name", "rows_inserted", "status", "error_message")


def processed_files_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after a load: earlier entries plus every accepted file."""
    wh, _ = jobs.loaded_warehouse(spark, data_dir, through="landing")
    return wh.read("processed_files")


def dedup_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landing rows with stg_id numbered in the total column order."""
    wh, _ = jobs.loaded_warehouse(spark, data_dir, through="work_dedup")
    return wh.read("work_dedup")


def _dimension_after_load(spark: SparkSession, data_dir: str, spec: model.DimensionSpec) -> DataFrame:
    wh, _ = jobs.loaded_warehouse(spark, data_dir, through="dimensions", dimensions=[spec])
    return wh.read(spec.name)


def upsert_wagon_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_load(spark, data_dir, model.WAGON)


def upsert_sender_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_load(spark, data_dir, model.SENDER)


def upsert_consignee_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_load(spark, data_dir, model.CONSIGNEE)


def merge_cargo_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dimension_after_load(spark, data_dir, model.CARGO)


def _with_ids(wh: Warehouse) -> DataFrame:
    return star.attach_ids(wh.read("work_dedup"), {spec.name: wh.read(spec.name) for spec in model.DIMENSIONS})


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = jobs.loaded_warehouse(spark, data_dir, through="dimensions")
    return _with_ids(wh)


def resolve_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wagon, sender, consignee and cargo id of every deduplicated landing row."""
    return _resolved(spark, data_dir).select("stg_id", "wagon_id", "sender_id", "consignee_id", "cargo_id")


def fact_survivor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one landed row per shipment key that goes to the fact."""
    return star.fact_survivors(_resolved(spark, data_dir)).select(*model.FACT_KEY, "stg_id", "load_dttm", "sender_id")


def classify_fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surviving shipment as insert, update or stale against the fact before the load."""
    return star.classified_survivors(_resolved(spark, data_dir), read_table(spark, data_dir, "shipment_fact"), keep=[])


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the load left the lines of each dropped file: skipped, rejected, merged, outvoted or in the fact."""
    before = jobs.ledger(spark, data_dir)
    wh, result = jobs.loaded_warehouse(spark, data_dir, through="dimensions")
    fact = read_table(spark, data_dir, "shipment_fact")
    return quality.line_outcomes(
        manifest.skip_decisions(jobs.files(spark, data_dir), before),
        result.staged.rejected,
        jobs.lines(spark, data_dir),
        wh.read("work_dedup"),
        star.classified_survivors(_with_ids(wh), fact, keep=model.LINEAGE_COLUMNS),
    )


def upsert_shipment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after the load (touched months rewritten)."""
    wh, _ = jobs.loaded_warehouse(spark, data_dir, through="shipment_fact")
    return wh.read("shipment_fact")


def star_join_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide datamart rebuilt from the given fact and dimensions."""
    snap = jobs.snapshot(spark, data_dir)
    return star.star_join(snap["shipment_fact"], snap)


def merge_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The datamart after merging this load's fact changes."""
    wh, _ = jobs.loaded_warehouse(spark, data_dir)
    return wh.read("datamart")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full load into the seeded warehouse; returns the resulting datamart."""
    wh, _ = jobs.loaded_warehouse(spark, data_dir)
    return wh.read("datamart")


def load_csv_folder(spark: SparkSession, wh: Warehouse, folder: str) -> LoadResult:
    """One full load of the CSV files dropped into `folder`: read, validate, land, and fold into the warehouse."""
    headers = read_headers(spark, folder)
    files = durable(manifest.list_folder(spark, folder, headers))
    ids = F.broadcast(files.select("file_id", "file_name"))
    lines = read_csv_files(spark, folder, headers).join(ids, "file_name").drop("file_name")
    return run_load(spark, wh, files, lines, drop_folder=folder.rstrip("/") + "/")


def table_sizes(wh: Warehouse) -> DataFrame:
    """The row count of every warehouse table."""
    counts = [wh.read(table).agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(table)) for table in SCHEMAS]
    return reduce(DataFrame.unionByName, counts).select("table_name", "row_count")


class StopLoad(RuntimeError):
    """Raised to interrupt a load after a chosen table write."""


def rerun_after_failure(spark: SparkSession, data_dir: str, stop_at: str = "shipment_fact") -> DataFrame:
    """Stop a load after writing `stop_at`, run it again, then once more; returns the fact.

    Each run opens the warehouse anew. The stopped one leaves no trace, the second one
    loads everything, and the third changes nothing.
    """
    root = jobs.seeded_warehouse(spark, data_dir).root
    files, lines = jobs.files(spark, data_dir), jobs.lines(spark, data_dir)

    def stop(table: str) -> None:
        if table == stop_at:
            raise StopLoad(table)

    with contextlib.suppress(StopLoad):
        run_load(spark, Warehouse(spark, root), files, lines, after_write=stop)
    run_load(spark, Warehouse(spark, root), files, lines)
    run_load(spark, Warehouse(spark, root), files, lines)
    return Warehouse(spark, root).read("shipment_fact")


def seed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse started empty (live mode), then replaced by the snapshot (demo mode); returns the fact."""
    wh = Warehouse(spark, new_root(spark))
    start_empty(wh)
    seed(wh, jobs.snapshot(spark, data_dir))
    return wh.read("shipment_fact")


LAYERS = {
    "staging": ["landing", "work_dedup", "wagon_extract", "sender_extract", "consignee_extract", "cargo_extract",
                "load_log"],
    "dwh": ["wagon_dim", "sender_dim", "consignee_dim", "cargo_dim", "shipment_fact"],
    "datamart": ["datamart"],
    "etl": ["processed_files"],
}


EXTRACTS = {spec.name.replace("_dim", "_extract"): spec for spec in model.DIMENSIONS}


def _table_schema(name: str):
    return SCHEMAS[EXTRACTS[name].name if name in EXTRACTS else name]


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four layers with their typed, commented tables, and fill them from one load.

    Returns one row per table: layer, table_name, columns, row_count.
    """
    wh, result = jobs.loaded_warehouse(spark, data_dir)
    root = new_root(spark, "catalog")
    stamp = _dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
    created = []
    for layer, tables in LAYERS.items():
        database = f"railyard_{layer}_{stamp}"
        spark.sql(f"CREATE DATABASE {database} COMMENT '{layer} layer' LOCATION '{root}/{layer}'")
        for table in tables:
            schema = _table_schema(table)
            columns = ", ".join(
                f"`{f.name}` {f.dataType.simpleString()}"
                + (f" COMMENT '{model.RUSSIAN_BY_ENGLISH[f.name]}'" if f.name in model.RUSSIAN_BY_ENGLISH else "")
                for f in schema.fields
            )
            spark.sql(f"CREATE TABLE {database}.{table} ({columns}) USING parquet COMMENT '{table}'")
            if table in EXTRACTS:
                source = star.dimension_source(result.landing, EXTRACTS[table])
                rows = source.withColumn(EXTRACTS[table].id_col, F.lit(None).cast("long"))
            else:
                rows = wh.read(table)
            rows.select(*schema.fieldNames()).write.insertInto(f"{database}.{table}")
            counted = spark.table(f"{database}.{table}").agg(F.count("*").alias("row_count"))
            created.append(
                counted.select(
                    F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(len(schema)).alias("columns"), "row_count"
                )
            )
    return reduce(DataFrame.unionByName, created)
