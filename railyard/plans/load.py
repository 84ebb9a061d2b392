"""One warehouse load: dropped files through staging, deduplication, dimensions, fact and datamart.

Tables are written in that order, then the load log and the ledger of processed files.
All of it becomes visible in one commit at the end, so a load that stops anywhere leaves
the warehouse as it was and is simply run again. Load times come from the files' drop
times, so a repeat stamps the same values. A replay of finished input changes nothing:
accepted files are in the ledger, and rejected ones are in the log.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import model
from railyard.operators import star
from railyard.operators.dedup import exact_distinct
from railyard.operators.numbering import number_rows, sort_keys
from railyard.operators.upsert import next_id, prefixed, same
from railyard.plans import staging
from railyard.plans.store import Warehouse, datamart_rows, month_label, with_month
from railyard.session import stored

_ROWS_PER_RANGE = 50_000  # landed rows take about a kilobyte each in memory

STEPS = ["landing", "work_dedup", "dimensions", "shipment_fact", "datamart"]


def dedup_rows(landing: DataFrame) -> DataFrame:
    """Distinct landing rows numbered 1..N in the order of all 42 columns, NULLs last.

    Ranges of that order hold all copies of a row, so rows move once for both steps. Large loads
    get more ranges than the session's shuffles have, so that each can be sorted in memory.
    """
    order = sort_keys(model.LANDING_COLUMNS)
    ranges = landing.count() // _ROWS_PER_RANGE
    enough = ranges <= int(landing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    gathered = landing.select(*model.LANDING_COLUMNS).repartitionByRange(*([] if enough else [ranges]), *order)
    numbered = number_rows(exact_distinct(gathered), order, "stg_id")
    return numbered.select("stg_id", *model.LANDING_COLUMNS)


@dataclass
class LoadResult:
    """What one load did: its files' outcomes and the rows it landed."""

    staged: staging.Staged
    landing: DataFrame


def new_files(wh: Warehouse, files: DataFrame, drop_folder: str = model.DEFAULT_DROP_FOLDER, only: DataFrame | None = None) -> DataFrame:
    """The files of the manifest that the warehouse has neither loaded nor rejected, or those among `only` (file_id)."""
    failed = wh.read("load_log").filter(F.col("status") == "failed")
    return staging.attempted_files(files, wh.read("processed_files"), drop_folder, only, failed)


def run_load(
    spark: SparkSession,
    wh: Warehouse,
    files: DataFrame,
    lines: DataFrame,
    drop_folder: str = model.DEFAULT_DROP_FOLDER,
    after_write: Callable[[str], None] | None = None,
    clock: _dt.datetime | None = None,
    through: str = "datamart",
    dimensions: Sequence[model.DimensionSpec] = tuple(model.DIMENSIONS),
    attempted: DataFrame | None = None,
    survivors_from_history: bool = False,
) -> LoadResult:
    """Run one load of the dropped `files` (manifest) whose decoded `lines` are given, and commit it.

    `through` stops the warehouse part after that step ("landing" is the staging job
    alone), and `dimensions` limits which of them are updated; the load log and the
    ledger are always written last. `after_write` is called with each table's name once
    that table is written. `attempted` says which files to try, by default all new ones;
    with `survivors_from_history` each shipment key's fact survivor is chosen among all
    rows of that key landed so far, not only this load's (used when files arrive one at
    a time).
    """
    started = clock or _dt.datetime.now()
    notify = after_write or (lambda table: None)
    log = wh.read("load_log")
    if attempted is None:
        attempted = new_files(wh, files, drop_folder)
    staged = staging.stage(attempted, lines)

    landing = wh.append("landing", staged.landing)
    notify("landing")
    if not staged.rejected.isEmpty():
        wh.append("quarantine", staged.quarantine)
        notify("quarantine")
    if through != "landing" and not staged.accepted.isEmpty():
        fold_rows(wh, landing, survivors_from_history, notify, through, dimensions)

    wh.append("load_log", _log_rows(staged, next_id(log, "log_id"), started))
    notify("load_log")
    wh.append("processed_files", staging.ledger_rows(staged, started))
    notify("processed_files")
    wh.commit()
    return LoadResult(staged, landing)


def fold_rows(
    wh: Warehouse,
    landing: DataFrame,
    from_history: bool = True,
    notify: Callable[[str], None] = lambda table: None,
    through: str = "datamart",
    dimensions: Sequence[model.DimensionSpec] = tuple(model.DIMENSIONS),
) -> None:
    """Take rows that have landed on to dimensions, fact and datamart, without a commit; `run_load` explains the options."""
    last = STEPS.index(through)
    if not from_history:
        wh.replace("work_dedup", dedup_rows(landing))
        notify("work_dedup")
    if last < STEPS.index("dimensions"):
        return

    def update(spec: model.DimensionSpec) -> None:
        wh.replace(spec.name, star.upsert_dimension(wh.read(spec.name), landing, spec))

    # The dimensions don't depend on each other, and each takes a few short jobs.
    with ThreadPoolExecutor(len(dimensions)) as pool:
        list(pool.map(inheritable_thread_target(update), dimensions))
    for spec in dimensions:
        notify(spec.name)
    if last < STEPS.index("shipment_fact"):
        return

    dims = {spec.name: wh.read(spec.name) for spec in model.DIMENSIONS}
    months = [row[0] for row in landing.select(month_label(F.col("shipment_date"))).distinct().collect()]
    if from_history:
        keys = prefixed(landing.select(*model.FACT_KEY).distinct(), "_k_")
        pool = star.attach_ids(wh.read("landing").join(keys, same(model.FACT_KEY, "_k_"), "left_semi"), dims)
        latest = star.row_order(model.LANDING_COLUMNS)
    else:
        pool, latest = star.attach_ids(wh.read("work_dedup"), dims), None
    fact = wh.read("shipment_fact", months)
    survivors = stored(star.classified_survivors(pool, fact, last=latest))
    first_id = next_id(wh.read("shipment_fact"), "shipment_id")
    earlier, new = star.upsert_fact(fact, survivors, first_id)
    wh.replace_months("shipment_fact", earlier, months, more=with_month("shipment_fact", new))
    notify("shipment_fact")
    if last < STEPS.index("datamart"):
        return

    touched = star.touched_shipments(wh.read("shipment_fact", months), survivors, first_id)
    mart = wh.read("datamart", months)
    changes = stored(star.datamart_changes(mart, touched))
    wh.replace_months("datamart", star.datamart_rest(mart, changes), months, more=datamart_rows(changes, dims))
    notify("datamart")


def _log_rows(staged: staging.Staged, first_id: int, started: _dt.datetime) -> DataFrame:
    """The load-log rows of this load's files."""
    numbered = number_rows(staging.load_log_rows(staged), sort_keys(["file_name", "file_id"]), "log_id", first_id)
    return (
        numbered.withColumn("load_ts", F.lit(started).cast("timestamp_ntz"))
        .withColumn("source_table", F.lit("drop_folder"))
        .withColumn("target_table", F.lit("landing"))
    )
