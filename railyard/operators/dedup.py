"""Exact deduplication and "newest row per key" selection.

`latest_per_key` is an aggregate, not a window: `max(struct(order..., payload...))`
keeps the greatest row per key with a partial (map-side) aggregate before the
shuffle, so a key holding a large share of the rows is combined where it lies instead
of being sent whole to one task. Struct comparison is field by field with NULL lowest,
which is exactly "greatest, NULL lowest" ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[Column | str], keep: list[str] | None = None) -> DataFrame:
    """One row per `key` (NULLs group together): the row with the greatest `order` tuple.

    `order` expressions compare left to right, NULL lowest. The result has the key
    columns and `keep` (default: every other column), in the input's column order.
    A column that `order` gives by its name is carried only once.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in key]
    order_fields = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    ordered = {o: f"_o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    best = F.max(F.struct(*order_fields, *[c for c in keep if c not in ordered])).alias("_best")
    out = df.groupBy(*key).agg(best)
    return out.selectExpr(*[c if c in key else f"_best.{ordered.get(c, c)} AS {c}" for c in df.columns if c in key or c in keep])


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) collapse to one."""
    return df.dropDuplicates()
