"""Newer-wins upsert of one table into another (SCD type 1), expressed as joins.

Rule: insert a source key absent from the target; overwrite a target row whose key
matches and whose version is strictly older than the source's; otherwise keep the
target row. NULL-valued source columns do overwrite (no coalesce). Keys compare
null-safely. Ids of existing rows never change; new keys get ids above the current
maximum, numbered in key order so a rerun assigns the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.operators.numbering import number_rows, sort_keys


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """`df` with `prefix` before every column name."""
    return df.toDF(*[prefix + c for c in df.columns])


def same(columns: list[str], prefix: str) -> Column:
    """Each column equals its prefixed counterpart, NULL equal to NULL."""
    return F.expr(" AND ".join(f"{c} <=> {prefix}{c}" for c in columns))


def is_newer(target_version: Column, source_version: Column) -> Column:
    """True only when the target version is strictly older; equal or NULL versions keep the target."""
    return F.coalesce(target_version < source_version, F.lit(False))


def classify_against(source: DataFrame, target: DataFrame, key: list[str], version: str = "load_dttm") -> DataFrame:
    """Per source row: 'insert' (key absent), 'update' (some target row strictly older) or 'stale'.

    The target is first reduced to one row per key (row count, oldest version), so the
    join never fans out however many target rows share a key.
    """
    per_key = target.groupBy(*key).agg(
        F.count(F.lit(1)).alias("target_rows"), F.min(version).alias("_oldest")
    )
    joined = source.join(prefixed(per_key, "_t_"), same(key, "_t_"), "left")
    action = (
        F.when(F.col("_t_target_rows").isNull(), F.lit("insert"))
        .when(is_newer(F.col("_t__oldest"), F.col(version)), F.lit("update"))
        .otherwise(F.lit("stale"))
    )
    return joined.select(
        *source.columns,
        action.alias("action"),
        F.coalesce(F.col("_t_target_rows"), F.lit(0)).cast("long").alias("target_rows"),
    )


def next_id(target: DataFrame, id_col: str) -> int:
    """First id above the target's current maximum (one scalar to the driver)."""
    top = target.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def updated_rows(target: DataFrame, source: DataFrame, key: list[str], update_cols: list[str], version: str = "load_dttm") -> DataFrame:
    """Every target row, with `update_cols` taken from the source row of its key (at most one) if that is newer."""
    s = prefixed(source.select(*key, *dict.fromkeys(update_cols + [version])), "_s_")
    return target.join(s, same(key, "_s_"), "left").selectExpr(
        *[f"CASE WHEN {version} < _s_{version} THEN _s_{c} ELSE {c} END AS {c}" if c in update_cols else c for c in target.columns]
    )


def added_rows(target: DataFrame, source: DataFrame, key: list[str], id_col: str, first_new_id: int | None = None) -> DataFrame:
    """The source rows whose key the target lacks, as target rows with new ids."""
    fresh = source.join(prefixed(target.select(*key), "_k_"), same(key, "_k_"), "left_anti")
    return numbered_rows(target, fresh, key, id_col, first_new_id)


def numbered_rows(target: DataFrame, fresh: DataFrame, key: list[str], id_col: str, first_new_id: int | None = None) -> DataFrame:
    """Rows with keys that the target lacks, as target rows with new ids. They are stored in the order of `key`."""
    start = first_new_id if first_new_id is not None else next_id(target, id_col)
    numbered = number_rows(fresh, sort_keys(key), id_col, start)
    return numbered.select(
        *[F.col(c) if c in numbered.columns else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns]
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    update_cols: list[str],
    id_col: str,
    version: str = "load_dttm",
    first_new_id: int | None = None,
) -> DataFrame:
    """Target after applying `source` (at most one row per key) with the newer-wins rule.

    Returns the target's columns: every target row (updated or kept) plus one new row
    per unmatched source key.
    """
    return updated_rows(target, source, key, update_cols, version).unionByName(added_rows(target, source, key, id_col, first_new_id))
