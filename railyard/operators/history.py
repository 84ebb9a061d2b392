"""What was known when: versions of overwritten dimension attributes, and volumes by reporting month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard import model
from railyard.model import DimensionSpec
from railyard.operators.dedup import latest_per_key

MONEY = "decimal(20,2)"


def dimension_versions(landing: DataFrame, dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each natural key's versions, from what files and earlier loads reported about it.

    One observation counts per key and load time: that of the last file name, then of the
    greatest attributes. A version holds from the observation that brought it until the
    next one that differs. A value that comes back is a new version.
    """
    columns = [*spec.key, *spec.attributes, *model.LINEAGE_COLUMNS]
    order = ["source_file_name", *spec.attributes]
    seen = landing.select(*columns).unionByName(dimension.select(*columns))
    observed = latest_per_key(seen, [*spec.key, "load_dttm"], order, keep=spec.attributes)
    by_time = Window.partitionBy(*spec.key).orderBy(F.col("load_dttm").asc_nulls_first())
    values = F.struct(*spec.attributes)
    changes = observed.withColumn("_before", F.lag(values).over(by_time)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values)
    )
    return changes.select(
        *spec.key,
        F.row_number().over(by_time).cast("long").alias("version"),
        *spec.attributes,
        F.col("load_dttm").alias("valid_from"),
        F.lead("load_dttm").over(by_time).alias("valid_to"),
    )


def volume_completeness(landing: DataFrame, fact: DataFrame) -> DataFrame:
    """Per shipment month and month of first report: shipments, volume, and the share known by then."""
    columns = [*model.FACT_KEY, "load_dttm"]
    reports = landing.select(*columns).unionByName(fact.select(*columns))
    reports = reports.filter("shipment_date is not null and load_dttm is not null")
    shipments = reports.groupBy(*model.FACT_KEY).agg(F.min("load_dttm").alias("reported"))
    found = shipments.groupBy(
        F.trunc("shipment_date", "month").alias("month"), F.trunc(F.to_date("reported"), "month").alias("reported_month")
    ).agg(F.count("*").alias("new_shipments"), F.coalesce(F.sum("volume"), F.lit(0)).cast(MONEY).alias("new_volume"))
    month = Window.partitionBy("month")
    known = F.sum("new_volume").over(month.orderBy("reported_month").rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
    total = F.sum("new_volume").over(month)
    share = F.when(total != 0, known.cast("double") / total.cast("double"))
    return found.select("*", known.alias("known_volume"), share.alias("known_share"))
