"""Data-quality checks and file reports.

Parquet tables hold no constraints, so each warehouse constraint is a query that
returns its violations. File reports work on raw decoded lines and the landing rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard import model
from railyard.operators.numbering import running_total
from railyard.session import durable

_TABLE_KEYS = [(s.name, s.id_col, s.key) for s in model.DIMENSIONS] + [
    ("shipment_fact", "shipment_id", model.FACT_KEY)
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Natural keys (without NULLs) and ids occurring on two or more rows of each table."""
    found = []
    for name, id_col, key in _TABLE_KEYS:
        t = tables[name]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        natural = t.filter(complete).groupBy(*key).agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("row_count"))
        ids = t.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(
            F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("row_count")
        )
        for key_name, g in (("natural", natural), ("id", ids)):
            found.append(
                g.filter(F.col("row_count") > 1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(key_name).alias("key_name"),
                    F.col("first_id").cast("long"),
                    F.col("row_count").cast("long"),
                )
            )
    return _union(found)


def check_fact_references(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL dimension id matches no dimension row."""
    found = []
    for spec in model.DIMENSIONS:
        known = dims[spec.name].select(F.col(spec.id_col).alias("_known")).distinct()
        refs = fact.filter(F.col(spec.id_col).isNotNull()).select("shipment_id", spec.id_col)
        missing = refs.join(known, refs[spec.id_col] == known["_known"], "left_anti")
        found.append(
            missing.select("shipment_id", F.lit(spec.id_col).alias("column_name"), F.col(spec.id_col).alias("missing_id"))
        )
    return _union(found)


def data_quality_profile(lines: DataFrame) -> DataFrame:
    """Per raw column: cells, missing cells (NULL or a NULL token), distinct other values, longest value."""
    long = lines.select(*model.CELL_COLUMNS).unpivot([], model.CELL_COLUMNS, "column_name", "value")
    missing = F.col("value").isNull() | F.col("value").isin(*model.WORKBOOK_NULL_TOKENS)
    present = F.when(~missing, F.col("value"))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.countDistinct(present).alias("distinct_values"),
        F.max(F.length(present)).cast("int").alias("max_length"),
    )


def duplicate_report(loadable: DataFrame, lines: DataFrame) -> DataFrame:
    """Per loadable file: lines, distinct lines, distinct raw shipment keys, keys seen in an earlier file."""
    order = F.struct("dropped_at", "path").alias("load_order")
    rows = lines.join(F.broadcast(loadable.select("file_id", order)), "file_id")
    per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    # Lines are compared by a digest of all cells, each with its length, instead of moving them.
    cells = ", ".join(f"coalesce(concat(octet_length({c}), ':', {c}), '-')" for c in model.CELL_COLUMNS)
    digest = F.expr(f"unhex(sha2(concat({cells}), 256))").alias("line")
    distinct_lines = rows.select("file_id", digest).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("distinct_lines")
    )
    keys = rows.select("file_id", "load_order", *model.FACT_KEY).distinct()
    first = F.min("load_order").over(Window.partitionBy(*model.FACT_KEY))
    key_stats = keys.withColumn("_first", first).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("_first") < F.col("load_order"), 1)).alias("keys_seen_before"),
    )
    out = (
        loadable.select("file_id")
        .join(per_file, "file_id", "left")
        .join(distinct_lines, "file_id", "left")
        .join(key_stats, "file_id", "left")
    )
    return out.select(
        "file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["lines", "distinct_lines", "keys", "keys_seen_before"]]
    )


def cargo_name_variants(lines: DataFrame) -> DataFrame:
    """Cargo codes whose raw names collide after trimming white space and lower-casing."""
    t = lines.filter(F.col("cargo_code").isNotNull() & F.col("cargo_name").isNotNull()).select(
        "cargo_code", "cargo_name"
    ).distinct()
    folded = F.lower(F.regexp_replace("cargo_name", r"(?U)^\s+|\s+$", ""))
    g = t.groupBy("cargo_code").agg(
        F.count(F.lit(1)).alias("raw_variants"), F.countDistinct(folded).alias("folded_variants")
    )
    return g.filter(F.col("raw_variants") > F.col("folded_variants"))


def cargo_name_history(landing: DataFrame) -> DataFrame:
    """Cargo codes named two or more ways, every spelling, and the name the newest row gives."""
    t = landing.filter(F.col("cargo_code").isNotNull())
    g = t.groupBy("cargo_code").agg(
        F.array_sort(F.collect_set("cargo_name")).alias("names"),
        F.countDistinct("source_file_name").alias("files"),
        F.max(F.struct("load_dttm", "source_file_name", "cargo_name")).getField("cargo_name").alias("kept_name"),
    )
    return g.filter(F.size("names") >= 2).select("cargo_code", "names", "files", "kept_name")


def fact_file_overlap(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Per shipment month: keys only in the new files, in both, and only in the fact."""
    key = model.FACT_KEY
    files = landing.select(*key).distinct().withColumn("_in_files", F.lit(True))
    facts = fact.select(*[F.col(c).alias("_f_" + c) for c in key]).distinct().withColumn("_in_fact", F.lit(True))
    cond = reduce(lambda a, b: a & b, [files[c].eqNullSafe(facts["_f_" + c]) for c in key])
    j = files.join(facts, cond, "full")
    m = F.trunc(F.coalesce(F.col("shipment_date"), F.col("_f_shipment_date")), "month")
    return j.groupBy(m.alias("month")).agg(
        F.count(F.when(F.col("_in_files") & F.col("_in_fact").isNull(), 1)).alias("new_keys"),
        F.count(F.when(F.col("_in_files") & F.col("_in_fact"), 1)).alias("known_keys"),
        F.count(F.when(F.col("_in_files").isNull() & F.col("_in_fact"), 1)).alias("fact_only"),
    )


def new_counterparties(landing: DataFrame, sender_dim: DataFrame, consignee_dim: DataFrame) -> DataFrame:
    """Senders and receivers in the new rows that no dimension row knows, with their first file."""

    def parties(role: str, name: str, okpo: str, dim: DataFrame) -> DataFrame:
        known = dim.select(F.col(name).alias("_n"), F.col(okpo).alias("_o")).distinct()
        rows = landing.select(F.col(name).alias("name"), F.col(okpo).alias("okpo"), "load_dttm", "source_file_name")
        fresh = rows.join(known, rows["name"].eqNullSafe(known["_n"]) & rows["okpo"].eqNullSafe(known["_o"]), "left_anti")
        return fresh.groupBy("name", "okpo").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(F.struct("load_dttm", "source_file_name")).getField("source_file_name").alias("first_file"),
        ).select(F.lit(role).alias("role"), "name", "okpo", "rows", "first_file")

    return parties("sender", "sender", "sender_okpo", sender_dim).unionByName(
        parties("receiver", "receiver", "receiver_okpo", consignee_dim)
    )


def file_arrival_lag(landing: DataFrame) -> DataFrame:
    t = landing.filter(F.col("shipment_date").isNotNull()).withColumn(
        "lag", F.datediff(F.to_date("load_dttm"), F.col("shipment_date"))
    )
    return t.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").cast("double").alias("mean_lag"),
        F.count(F.when(F.col("lag") > 30, 1)).alias("late_lines"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("future_lines"),
    )


def lower_median(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """(`group`, rows, `name`): the smallest value whose cumulative share of its group's rows reaches one half.

    Values are counted first. Running counts over the sorted distinct values then find
    the median, so a group of any size is spread over many tasks.
    """
    counts = durable(rows.groupBy(group, value).agg(F.count("*").alias("_rows")))
    sizes = counts.groupBy(group).agg(F.sum("_rows").alias("rows"))
    running = running_total(counts, [F.col(group), F.col(value)], "_rows", "_through")
    starts = running.groupBy(group).agg(F.min(F.col("_through") - F.col("_rows")).alias("_before"))
    reached = running.join(sizes, group).join(starts, group).filter(2 * (F.col("_through") - F.col("_before")) >= F.col("rows"))
    return reached.groupBy(group, "rows").agg(F.min(value).alias(name))


def tariff_outliers(fact: DataFrame, min_rows: int = 20, width: float = 5.0) -> DataFrame:
    """Shipments whose tariff per unit of volume is more than `width` MADs from their cargo's median rate."""
    t = fact.filter(F.col("cargo_id").isNotNull() & F.col("tariff").isNotNull() & (F.col("volume") > 0)).select(
        "shipment_id", "cargo_id", (F.col("tariff").cast("double") / F.col("volume").cast("double")).alias("rate")
    )
    med = lower_median(t, "cargo_id", "rate", "med").filter(F.col("rows") >= min_rows).drop("rows")
    dev = t.join(med, "cargo_id").withColumn("_dev", F.abs(F.col("rate") - F.col("med")))
    mad = lower_median(dev, "cargo_id", "_dev", "mad").drop("rows")
    out = dev.join(mad, "cargo_id").filter((F.col("mad") > 0) & (F.col("_dev") > width * F.col("mad")))
    return out.select("shipment_id", "cargo_id", "rate", "med", "mad")


def line_outcomes(
    decisions: DataFrame, rejected: DataFrame, lines: DataFrame, distinct: DataFrame, classified: DataFrame
) -> DataFrame:
    """Where a load left every line of the dropped files: one row per `file_name` and `dropped_at`.

    Of a file's `lines`, some are `skipped` or `rejected` with the whole file, some are `copies`
    of another line, and some are `outvoted` by another row for the same shipment. The rest is
    `inserted`, `updated` or `stale`. The seven always add up to `lines`.

    `decisions` says which files the load skipped, `distinct` holds its landing rows without
    copies, and `classified` those chosen for the fact with what became of them.
    """
    sizes = lines.groupBy("file_id").agg(F.count("*").alias("n"))
    files = decisions.join(sizes, "file_id", "left").join(rejected.select("file_id", "reason"), "file_id", "left")
    skipped, spoilt = F.col("action") != "load", F.col("reason").isNotNull()

    def lines_of(condition: Column) -> Column:
        return F.sum(F.when(condition, F.coalesce("n", F.lit(0))).otherwise(0))

    per_file = files.groupBy("file_name", F.col("dropped_at").cast("timestamp_ntz").alias("dropped_at")).agg(
        lines_of(F.lit(True)).alias("lines"),
        lines_of(skipped).alias("skipped"),
        lines_of(~skipped & spoilt).alias("rejected"),
        lines_of(~skipped & ~spoilt).alias("landed"),
    )
    file = [F.col("source_file_name").alias("file_name"), F.col("load_dttm").alias("dropped_at")]
    actions = {"inserted": "insert", "updated": "update", "stale": "stale"}
    kept = distinct.groupBy(*file).agg(F.count("*").alias("kept"))
    chosen = classified.groupBy(*file).agg(*[F.count_if(F.col("action") == action).alias(name) for name, action in actions.items()])
    counted = per_file.join(kept, ["file_name", "dropped_at"], "left").join(chosen, ["file_name", "dropped_at"], "left").na.fill(0)
    return counted.selectExpr(
        "file_name", "dropped_at", "lines", "skipped", "rejected", "landed - kept AS copies",
        "kept - inserted - updated - stale AS outvoted", *actions,
    )
