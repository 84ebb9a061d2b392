"""Files to landing rows: skip already-processed content, validate cells, reject bad files, type the rest.

Input is the manifest of dropped files and their decoded lines (one row per line:
`file_id` plus the 40 raw text cells, as any reader in `railyard.sources` produces).
One pass over the lines decides every file and is made durable, one row per file. The
lines of accepted files are then typed in a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard import model
from railyard.functions import cells
from railyard.session import durable, stored
from railyard.sources import manifest

_FILE_COLUMNS = ["file_id", "path", "file_name", "suffix", "size_bytes", "dropped_at", "content_digest", "header_lang"]
_IS_BAD = f"coalesce({', '.join(cells.violation_rule(c, c) for c in cells.CHECKED_COLUMNS)}) IS NOT NULL"


def clean_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the given files with NULL tokens removed; file attributes attached.

    Here and below the listing goes to the lines, which are hundreds of times more and far wider.
    """
    kept = [c for c in _FILE_COLUMNS if c in files.columns]
    joined = lines.join(F.broadcast(files.select(*kept)), "file_id")
    return joined.selectExpr(*kept, *[f"{cells.clean_cell(c)} AS {c}" for c in model.CELL_COLUMNS])


def cell_violations(cleaned: DataFrame) -> DataFrame:
    """Bad cells grouped by value: file_id, column_name, raw_value, rule and their number, `cells`.

    The counts are made durable before rows without a bad cell are dropped. A filter on
    top of the rules would make the optimizer combine dozens of their expressions.
    """
    checks = [f"named_struct('column_name', '{c}', 'raw_value', {c}, 'rule', {cells.violation_rule(c, c)})" for c in cells.CHECKED_COLUMNS]
    bad = F.expr(f"filter(array({', '.join(checks)}), cell -> cell.rule IS NOT NULL)")
    found = cleaned.select("file_id", F.explode_outer(bad).alias("bad")).groupBy("file_id", "bad.column_name", "bad.raw_value", "bad.rule")
    return durable(found.agg(F.count("*").alias("cells"))).filter(F.col("column_name").isNotNull())


def decide_files(attempted: DataFrame, lines: DataFrame) -> DataFrame:
    """`attempted` with `lines`, `bad_cells`, `bad_columns` and `reason`, NULL for a file that lands.

    A file is rejected whole if it has no known header or holds a bad cell.
    """
    cleaned = clean_lines(lines, attempted)
    bad = [F.expr(f"count({cells.violation_rule(c, c)})").alias(c) for c in cells.CHECKED_COLUMNS]
    counts = cleaned.groupBy("file_id").agg(F.count("*").alias("lines"), *bad)
    columns = ", ".join(f"CASE WHEN {c} > 0 THEN '{c}' END" for c in cells.CHECKED_COLUMNS)
    per_file = durable(
        counts.selectExpr(
            "file_id", "lines", " + ".join(cells.CHECKED_COLUMNS) + " AS _bad", f"array_sort(array_compact(array({columns}))) AS _columns"
        )
    )
    no_header = F.col("header_lang") == "none"
    return attempted.join(per_file, "file_id", "left").select(
        *attempted.columns,
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(no_header, 0).otherwise(F.coalesce("_bad", F.lit(0))).cast("long").alias("bad_cells"),
        F.when(no_header | F.col("_columns").isNull(), F.array().cast("array<string>")).otherwise(F.col("_columns")).alias("bad_columns"),
        F.when(no_header, "no_header").when(F.col("_bad") > 0, "bad_cells").alias("reason"),
    )


def typed_landing(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines as typed landing rows: 40 cells, load_dttm = drop time, source_file_name = file name."""
    return cleaned.selectExpr(
        *[f"{cells.typed_cell(c, c)} AS {c}" for c in model.CELL_COLUMNS],
        "CAST(dropped_at AS timestamp_ntz) AS load_dttm",
        "file_name AS source_file_name",
    )


def split_lines(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines of `files` without a bad cell as landing rows, and the others as they were.

    Every line's verdict is stored before lines are taken by it.
    """
    kept = [c for c in _FILE_COLUMNS if c in files.columns]
    cleaned = lines.join(F.broadcast(files.select(*kept)), "file_id").selectExpr(
        *kept, f"struct({', '.join(model.CELL_COLUMNS)}) AS _raw", *[f"{cells.clean_cell(c)} AS {c}" for c in model.CELL_COLUMNS]
    )
    judged = stored(cleaned.selectExpr("*", f"{_IS_BAD} AS _bad"))
    return typed_landing(judged.filter("NOT _bad")), judged.filter("_bad").select("file_id", "_raw.*")


def accepted_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Landing rows of those `files` that `decide_files` would not reject.

    Nothing is stored on the way: for the few lines of a micro-batch, each further job takes
    longer than reading them again.
    """
    cleaned = clean_lines(lines, files.filter(~F.col("header_lang").eqNullSafe("none")))
    verdicts = cleaned.groupBy("file_id").agg(F.expr(f"bool_or({_IS_BAD})").alias("_bad"))
    return typed_landing(cleaned.join(F.broadcast(verdicts.filter("NOT _bad").select("file_id")), "file_id"))


@dataclass
class Staged:
    """What staging makes of the dropped files. `outcomes` is durable, the rest is lazy."""

    outcomes: DataFrame  # every attempted file with its line count and, if rejected, the reason
    landing: DataFrame  # typed landing rows of accepted files
    quarantine: DataFrame  # raw lines of rejected files

    @property
    def accepted(self) -> DataFrame:
        return self.outcomes.filter(F.col("reason").isNull())

    @property
    def rejected(self) -> DataFrame:
        rejected = self.outcomes.filter(F.col("reason").isNotNull())
        return rejected.select("file_id", "file_name", "reason", "bad_cells", "bad_columns")


def attempted_files(
    files: DataFrame,
    ledger: DataFrame,
    drop_folder: str = model.DEFAULT_DROP_FOLDER,
    only_files: DataFrame | None = None,
    failed: DataFrame | None = None,
) -> DataFrame:
    """The files that a load tries; `only_files` (file_id) limits them to some files, as a stream does.

    Skip decisions always follow the whole manifest's load order, so which files load
    does not depend on how files are grouped into runs. Content in `failed`
    (content_digest) was rejected and logged before; it is not attempted again.
    """
    decisions = manifest.skip_decisions(files, ledger, drop_folder)
    attempted = decisions.filter(F.col("action") == "load").drop("action")
    if only_files is not None:
        attempted = attempted.join(only_files.select("file_id"), "file_id", "left_semi")
    if failed is not None:
        attempted = attempted.join(failed.select("content_digest"), "content_digest", "left_anti")
    return durable(attempted.select(*[c for c in _FILE_COLUMNS if c in attempted.columns]))


def stage(attempted: DataFrame, lines: DataFrame) -> Staged:
    """Decide the attempted files by their lines, and type the lines of those that land."""
    outcomes = durable(decide_files(attempted, lines))
    rejected = outcomes.filter(F.col("reason").isNotNull()).select("file_id", "reason")
    return Staged(
        outcomes,
        typed_landing(clean_lines(lines, outcomes.filter(F.col("reason").isNull()))),
        lines.join(F.broadcast(rejected), "file_id"),
    )


def load_log_rows(staged: Staged) -> DataFrame:
    """One load-log row per attempted file: landed line count and success or failure."""
    landed = F.col("reason").isNull()
    cells_found = F.concat(F.lit(" ("), F.col("bad_cells"), F.lit(" in "), F.array_join("bad_columns", ", "), F.lit(")"))
    message = F.concat(F.lit("rejected: "), F.col("reason"), F.when(F.col("bad_cells") > 0, cells_found).otherwise(""))
    return staged.outcomes.select(
        "file_id",
        "file_name",
        "content_digest",
        F.when(landed, F.col("lines")).otherwise(0).alias("rows_inserted"),
        F.when(landed, "success").otherwise("failed").alias("status"),
        F.when(~landed, message).alias("error_message"),
    )


def ledger_rows(staged: Staged, processed_at) -> DataFrame:
    """Ledger entries for the accepted files of this load."""
    return staged.accepted.select(
        F.col("content_digest").alias("message_id"),
        F.col("file_name").alias("filename"),
        F.col("size_bytes").cast("long").alias("file_size"),
        F.lit(processed_at).cast("timestamp_ntz").alias("processed_at"),
    )
