"""Dashboard and analysis queries over the wide datamart (and the fact).

Each is a grouping with map-side partial aggregation; top-k lists use Spark's
ordered-take (per-partition top-k merged once), and per-group rankings run over
already aggregated rows, which are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.session import durable

MONEY = "decimal(20,2)"


def month(c: str = "shipment_date") -> Column:
    return F.trunc(F.col(c), "month")


def year(c: str = "shipment_date") -> Column:
    return F.year(F.col(c)).cast("int")


def _volume_sum(null_as_zero: bool = False) -> Column:
    s = F.sum("volume")
    return (F.coalesce(s, F.lit(0)) if null_as_zero else s).cast(MONEY).alias("volume")


def _traffic_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("shipments"),
        _volume_sum(),
        F.sum("tariff").cast("long").alias("tariff"),
        F.sum("wagon_km").cast("long").alias("wagon_km"),
    ]


def traffic_over_time(mart: DataFrame) -> DataFrame:
    return mart.groupBy(month().alias("month")).agg(*_traffic_measures())


def cargo_breakdown(mart: DataFrame) -> DataFrame:
    """Detail (level 0), subtotal per wagon type (1) and grand total (2) in one rollup."""
    g = mart.rollup("wagon_type", "cargo_class").agg(
        F.count(F.lit(1)).alias("shipments"), _volume_sum(), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "wagon_type", F.col("cargo_class").cast("short"), "shipments", "volume")


def _top_countries(mart: DataFrame, column: str, k: int) -> DataFrame:
    g = (
        mart.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(_volume_sum(), F.count(F.lit(1)).alias("shipments"), F.sum("tariff").cast("long").alias("tariff"))
    )
    order = [F.col("volume").desc_nulls_last(), F.col(column).asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, "volume",
                      "shipments", "tariff")


def top_sending_countries(mart: DataFrame, k: int = 10) -> DataFrame:
    return _top_countries(mart, "departure_country", k)


def top_receiving_countries(mart: DataFrame, k: int = 10) -> DataFrame:
    return _top_countries(mart, "destination_country", k)


def filtered_report(
    mart: DataFrame,
    date_from: str = "2024-01-01",
    date_to: str = "2024-12-31",
    cargo_classes: tuple[int, ...] = (1, 2),
    origin_country: str = "РОССИЯ",
) -> DataFrame:
    """Monthly traffic by destination for one date range, cargo classes and origin country."""
    f = mart.filter(
        F.col("shipment_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date"))
        & F.col("cargo_class").isin(*cargo_classes)
        & (F.col("departure_country") == origin_country)
    )
    return f.groupBy(month().alias("month"), "destination_country").agg(*_traffic_measures())


def drill_down(mart: DataFrame, origin_country: str = "КАЗАХСТАН") -> DataFrame:
    """Regions (level 1) and region-station pairs (level 2) of one origin country."""
    f = mart.filter(F.col("departure_country") == origin_country)
    g = f.rollup("departure_region", "departure_station_rus").agg(
        F.count(F.lit(1)).alias("shipments"),
        _volume_sum(),
        F.countDistinct("wagon_number").alias("wagons"),
        F.grouping_id().alias("_g"),
    )
    return g.filter(F.col("_g") < 3).select(
        F.when(F.col("_g") == 0, 2).otherwise(1).cast("int").alias("level"),
        "departure_region",
        "departure_station_rus",
        "shipments",
        "volume",
        "wagons",
    )


def country_flow_matrix(mart: DataFrame) -> DataFrame:
    return mart.groupBy(year().alias("year"), "departure_country", "destination_country").agg(
        F.count(F.lit(1)).alias("shipments"), _volume_sum()
    )


def station_corridor_volume(mart: DataFrame, k: int = 20) -> DataFrame:
    codes = ["departure_station_rus_code", "destination_station_rus_code"]
    g = (
        mart.filter(F.col(codes[0]).isNotNull() & F.col(codes[1]).isNotNull())
        .groupBy(*codes)
        .agg(_volume_sum(True), F.count(F.lit(1)).alias("shipments"), F.countDistinct("wagon_number").alias("wagons"))
    )
    order = [F.col("volume").desc(), F.col(codes[0]).asc(), F.col(codes[1]).asc()]
    top = g.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *codes, "volume",
                      "shipments", "wagons")


def _lower_median(c: str, fraction: float = 0.5) -> Column:
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {c})")


def transit_time_stats(mart: DataFrame) -> DataFrame:
    t = mart.filter(F.col("shipment_date").isNotNull() & F.col("arrival_date").isNotNull()).withColumn(
        "transit", F.datediff("arrival_date", "shipment_date")
    )
    return t.groupBy("departure_country", "destination_country").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("transit").cast("double").alias("mean_days"),
        _lower_median("transit").cast("int").alias("median_days"),
        F.max("transit").cast("int").alias("max_days"),
    )


def late_arrival_rate(mart: DataFrame) -> DataFrame:
    t = mart.filter(F.col("estimated_arrival_date").isNotNull() & F.col("arrival_date").isNotNull())
    g = t.groupBy("operator", month().alias("month")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("arrival_date") > F.col("estimated_arrival_date"), 1)).alias("late"),
    )
    return g.withColumn("late_share", (F.col("late") / F.col("arrivals")).cast("double"))


def release_delay_by_station(mart: DataFrame) -> DataFrame:
    t = mart.filter(
        F.col("arrival_date").isNotNull()
        & F.col("release_date").isNotNull()
        & F.col("destination_station_rus_code").isNotNull()
    ).withColumn("delay", F.datediff("release_date", "arrival_date"))
    return t.groupBy("destination_station_rus_code").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("delay").cast("double").alias("mean_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.count(F.when(F.col("delay") > 3, 1)).alias("over_3"),
    )


def wagon_turnaround(fact: DataFrame) -> DataFrame:
    """Gaps between a wagon's successive distinct shipment dates; dates are made distinct before the window."""
    wagons = fact.filter(F.col("wagon_number").isNotNull())
    rows = wagons.groupBy("wagon_number").agg(F.count(F.lit(1)).alias("shipments"))
    dates = wagons.filter(F.col("shipment_date").isNotNull()).select("wagon_number", "shipment_date").distinct()
    gaps = dates.withColumn(
        "gap", F.datediff("shipment_date", F.lag("shipment_date").over(Window.partitionBy("wagon_number").orderBy("shipment_date")))
    )
    per = gaps.groupBy("wagon_number").agg(
        F.count(F.lit(1)).alias("loading_days"),
        F.avg("gap").cast("double").alias("mean_gap"),
        F.max("gap").cast("int").alias("max_gap"),
        F.min("shipment_date").alias("first_date"),
        F.max("shipment_date").alias("last_date"),
    )
    return rows.join(per, "wagon_number", "left").select(
        "wagon_number",
        "shipments",
        F.coalesce(F.col("loading_days"), F.lit(0)).cast("long").alias("loading_days"),
        "mean_gap",
        "max_gap",
        "first_date",
        "last_date",
    )


def month_over_month_growth(mart: DataFrame) -> DataFrame:
    g = (
        mart.filter(F.col("departure_country").isNotNull() & F.col("shipment_date").isNotNull())
        .groupBy("departure_country", month().alias("month"))
        .agg(_volume_sum(True))
    )
    prev = g.select(
        F.col("departure_country").alias("_c"),
        F.add_months("month", 1).alias("_m"),
        F.col("volume").alias("prev_volume"),
    )
    j = g.join(prev, (g["departure_country"] == prev["_c"]) & (g["month"] == prev["_m"]), "left")
    growth = F.when(F.col("prev_volume") != 0, F.col("volume").cast("double") / F.col("prev_volume").cast("double") - 1)
    return j.select("departure_country", "month", "volume", "prev_volume", growth.cast("double").alias("growth"))


def tariff_per_wagon_km(mart: DataFrame) -> DataFrame:
    t = mart.filter(F.col("tariff").isNotNull() & (F.col("wagon_km") > 0))
    g = t.groupBy("cargo_class", "transport_type").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("tariff").cast("long").alias("tariff"),
        F.sum("wagon_km").cast("long").alias("wagon_km"),
    )
    return g.withColumn("tariff_per_km", (F.col("tariff") / F.col("wagon_km")).cast("double"))


def transport_type_share(mart: DataFrame) -> DataFrame:
    g = (
        mart.filter(F.col("shipment_date").isNotNull())
        .groupBy(month().alias("month"), "transport_type")
        .agg(_volume_sum(True))
    )
    total = F.sum("volume").over(Window.partitionBy("month"))
    share = F.when(total != 0, F.col("volume").cast("double") / total.cast("double"))
    return g.select("month", "transport_type", "volume", share.alias("share"))


def top_cargo_per_region(mart: DataFrame, k: int = 3) -> DataFrame:
    g = (
        mart.filter(F.col("departure_region").isNotNull() & F.col("cargo_code").isNotNull())
        .groupBy("departure_region", "cargo_code")
        .agg(_volume_sum(True), F.count(F.lit(1)).alias("shipments"))
    )
    rank = F.row_number().over(
        Window.partitionBy("departure_region").orderBy(F.col("volume").desc(), F.col("cargo_code").asc())
    )
    ranked = g.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    return ranked.select("departure_region", "rank", "cargo_code", "volume", "shipments")


def operator_market_share(mart: DataFrame) -> DataFrame:
    g = (
        mart.filter(F.col("shipment_date").isNotNull())
        .groupBy(year().alias("year"), "operator")
        .agg(_volume_sum(True))
    )
    total = F.sum("volume").over(Window.partitionBy("year"))
    share = F.when(total != 0, F.col("volume").cast("double") / total.cast("double"))
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("volume").desc(), F.col("operator").asc_nulls_last())
    )
    return g.select("year", "operator", "volume", share.alias("share"), rank.cast("int").alias("rank"))


def sender_running_volume(fact: DataFrame) -> DataFrame:
    g = (
        fact.filter(F.col("sender_id").isNotNull() & F.col("shipment_date").isNotNull())
        .groupBy("sender_id", month().alias("month"))
        .agg(_volume_sum(True), F.count(F.lit(1)).alias("shipments"))
    )
    w = (
        Window.partitionBy("sender_id", F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return g.select("sender_id", "month", "volume", "shipments", F.sum("volume").over(w).cast(MONEY).alias("ytd_volume"))


def owner_fleet_usage(mart: DataFrame) -> DataFrame:
    g = (
        mart.filter(F.col("shipment_date").isNotNull())
        .groupBy(year().alias("year"), "wagon_owner")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.countDistinct("wagon_number").alias("wagons"),
            F.sum("wagon_km").cast("long").alias("wagon_km"),
        )
    )
    per_wagon = F.when(F.col("wagons") > 0, F.col("wagon_km") / F.col("wagons"))
    return g.withColumn("km_per_wagon", per_wagon.cast("double"))


def approx_distinct_wagons(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per month; rsd 1% keeps estimates well within 5% of the truth."""
    t = mart.filter(F.col("shipment_date").isNotNull() & F.col("wagon_number").isNotNull())
    return t.groupBy(month().alias("month")).agg(
        F.approx_count_distinct("wagon_number", rsd).cast("long").alias("wagons_est")
    )


def approx_transit_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches per origin country (rank error 1/accuracy)."""
    t = mart.filter(
        F.col("departure_country").isNotNull() & F.col("shipment_date").isNotNull() & F.col("arrival_date").isNotNull()
    ).withColumn("transit", F.datediff("arrival_date", "shipment_date"))
    return t.groupBy("departure_country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("transit", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("transit", 0.9, accuracy).cast("int").alias("p90"),
    )


def heavy_hitter_stations(mart: DataFrame, share: float = 0.01) -> DataFrame:
    """Origin stations carrying at least `share` of all rows.

    Counting per station is a partial aggregate (one small row per station and task
    before the shuffle), so the counts are exact at no extra cost and satisfy any
    approximation bound. The total is the sum of the same counts.
    """
    counts = durable(mart.groupBy("departure_station_rus_code").agg(F.count("*").alias("rows_est")))
    total = counts.agg(F.sum("rows_est")).first()[0] or 0
    return counts.filter(F.col("departure_station_rus_code").isNotNull() & (F.col("rows_est") >= share * total))


def dashboard_summary(mart: DataFrame) -> DataFrame:
    """Shipments, volume, tariff and wagon-km for each month, cargo class, wagon type and pair of countries that occur together.

    Every filter of the dashboards by time, cargo or geography can be answered from it.
    """
    month = F.trunc("shipment_date", "month").alias("month")
    return mart.groupBy(month, "cargo_class", "wagon_type", "departure_country", "destination_country").agg(
        F.count("*").alias("shipments"),
        F.sum("volume").cast("decimal(20,2)").alias("volume"),
        F.sum("tariff").alias("tariff"),
        F.sum("wagon_km").alias("wagon_km"),
    )
