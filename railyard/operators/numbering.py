"""Dense 1..N numbering in a total order without funnelling rows through one task.

A window with no PARTITION BY moves every row into one partition. Here rows are
range-partitioned and sorted (one shuffle), tagged with their partition and position,
made durable, and each partition's starting offset is the number of rows before it. There is
one offset per partition, so they fit into an expression at any data size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import durable, stored

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def sort_keys(columns: list[str], descending: bool = False) -> list[Column]:
    """Ascending, NULLs last (or descending, NULLs first) on each column: NULL is the greatest value."""
    if descending:
        return [F.col(c).desc_nulls_first() for c in columns]
    return [F.col(c).asc_nulls_last() for c in columns]


def running_total(df: DataFrame, order: list[Column], amount: str, total_col: str) -> DataFrame:
    """Add `total_col`: the sum of `amount` over all rows up to this one in `order`, a total order on `df`."""
    part = F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS)
    tagged = durable(df.orderBy(*order).withColumn("_part", part))
    sums = tagged.groupBy(F.col("_part").alias("_at")).agg(F.sum(amount).alias("_sum"))
    before = F.sum("_sum").over(Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select("_at", F.coalesce(before, F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = tagged.withColumn(total_col, F.sum(amount).over(within))
    joined = totals.join(F.broadcast(offsets), F.col("_part") == F.col("_at"))
    return joined.withColumn(total_col, F.col(total_col) + F.col("_offset")).drop("_part", "_at", "_offset")


def number_rows(df: DataFrame, order: list[Column], id_col: str, start: Column | int = 1) -> DataFrame:
    """Add `id_col` = start, start+1, ... following `order`, which must be a total order on `df`."""
    tagged = stored(df.orderBy(*order).withColumn("_rowtag", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rowtag"), _POSITION_BITS)
    sizes = {row[0]: row[1] for row in tagged.groupBy(part).agg(F.count(F.lit(1))).collect()}
    before = accumulate((sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0)
    offset = F.get(F.expr(f"array({', '.join(f'{n}L' for n in before)})"), part.cast("int"))
    position = F.col("_rowtag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return tagged.withColumn(id_col, (offset + position + start_col).cast("long")).drop("_rowtag")
