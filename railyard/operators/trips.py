"""Wagon movements: wagons under way by day, wagons loaded again too early, and empty runs.

A wagon number may stand for a large share of all shipments (placeholders do). Rows are
therefore reduced to one per wagon and day before any step that orders a wagon's days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard import model
from railyard.operators.dedup import latest_per_key
from railyard.session import durable

MONEY = "decimal(20,2)"


def _busy_periods(trips: DataFrame) -> DataFrame:
    """(`wagon_number`, `begin`, `end`): the longest stretches of days that a wagon's trips cover together."""
    days = trips.groupBy("wagon_number", "shipment_date").agg(F.max("arrival_date").alias("end"))
    ordered = Window.partitionBy("wagon_number").orderBy("shipment_date")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = days.withColumn("begins", F.coalesce(F.col("shipment_date") > before, F.lit(True)).cast("int"))
    numbered = begins.withColumn("period", F.sum("begins").over(ordered))
    periods = numbered.groupBy("wagon_number", "period").agg(F.min("shipment_date").alias("begin"), F.max("end").alias("end"))
    return periods.select("wagon_number", "begin", "end")


def _changes(rows: DataFrame, day: str, **amounts: Column) -> DataFrame:
    """What each day adds to the running totals."""
    names = ("wagons", "volume", "open_shipments")
    return rows.select(F.col(day).alias("day"), *[amounts.get(name, F.lit(0)).cast(MONEY).alias(name) for name in names])


def wagons_en_route(fact: DataFrame) -> DataFrame:
    """Per calendar day: distinct wagons and volume under way, and shipments so far without an arrival.

    Each shipment key counts once, by its newest row. Departures and arrivals are events;
    the totals run over one row per day, so a trip is never spread over its days.
    """
    columns = [*model.FACT_KEY, "arrival_date", "load_dttm", "shipment_id"]
    order = [F.col("load_dttm"), -F.col("shipment_id")]
    dated = fact.select(*columns).filter("shipment_date is not null")
    shipments = durable(latest_per_key(dated, model.FACT_KEY, order, keep=["arrival_date"]))
    trips = shipments.filter("arrival_date > shipment_date")
    periods = _busy_periods(trips.filter("wagon_number is not null"))
    volume = F.coalesce("volume", F.lit(0))
    events = (
        _changes(periods, "begin", wagons=F.lit(1))
        .unionByName(_changes(periods, "end", wagons=F.lit(-1)))
        .unionByName(_changes(trips, "shipment_date", volume=volume))
        .unionByName(_changes(trips, "arrival_date", volume=-volume))
        .unionByName(_changes(shipments.filter("arrival_date is null"), "shipment_date", open_shipments=F.lit(1)))
    )
    totals = ["wagons", "volume", "open_shipments"]
    per_day = events.groupBy("day").agg(*[F.sum(name).alias(name) for name in totals])
    span = shipments.agg(F.min("shipment_date").alias("first"), F.max("shipment_date").alias("last")).filter("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    running = [F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in totals]
    return calendar.join(per_day, "day", "left").select("day", *running).select(
        "day", F.col("wagons").cast("long"), F.col("volume").cast(MONEY), F.col("open_shipments").cast("long")
    )


def overlapping_wagon_trips(fact: DataFrame) -> DataFrame:
    """Shipments whose wagon was loaded again after departure and before arrival.

    Every shipment is looked up in its wagon's sorted loading dates, which are as many as
    there are days at most.
    """
    dated = fact.select("shipment_id", "wagon_number", "shipment_date", "arrival_date").filter(
        "wagon_number is not null and shipment_date is not null"
    )
    loadings = dated.groupBy("wagon_number").agg(F.array_sort(F.collect_set("shipment_date")).alias("dates"))
    trips = dated.filter("arrival_date > shipment_date").join(loadings.filter(F.size("dates") > 1), "wagon_number")
    # At most one loading date a day can lie between departure and arrival.
    later = F.slice("dates", F.array_position("dates", F.col("shipment_date")).cast("int") + 1, F.datediff("arrival_date", "shipment_date"))
    between = trips.withColumn("between", F.filter(later, lambda day: day < F.col("arrival_date")))
    return between.filter(F.size("between") > 0).select(
        "shipment_id", "wagon_number", "shipment_date", "arrival_date",
        F.col("between")[0].alias("next_loading"), F.size("between").cast("long").alias("loadings"),
    )


def _place(code: str) -> Column:
    """A station code that sorts after all others when it is missing."""
    return F.struct(F.col(code).isNull().alias("missing"), F.col(code).alias("code"))


def empty_wagon_runs(mart: DataFrame) -> DataFrame:
    """How often wagons were unloaded at one station and loaded next at another one.

    A wagon's trips are ordered by date, departure and destination. Trips of one day are
    compared with each other, and the first one with the last one of the wagon's day before.
    """
    trips = durable(
        mart.filter("wagon_number is not null and shipment_date is not null")
        .select("wagon_number", "shipment_date", _place("departure_station_rus_code").alias("start"), _place("destination_station_rus_code").alias("goal"))
        .distinct()
    )
    within = Window.partitionBy("wagon_number", "shipment_date").orderBy("start", "goal")
    same_day = trips.select("wagon_number", F.lag("goal.code").over(within).alias("from_station"), F.col("start.code").alias("to_station"))
    days = trips.groupBy("wagon_number", "shipment_date").agg(
        F.min(F.struct("start", "goal")).alias("first"), F.max(F.struct("start", "goal")).alias("last")
    )
    by_day = Window.partitionBy("wagon_number").orderBy("shipment_date")
    next_day = days.select(
        "wagon_number", F.lag("last.goal.code").over(by_day).alias("from_station"), F.col("first.start.code").alias("to_station")
    )
    runs = same_day.unionByName(next_day).filter("from_station <> to_station")
    return runs.groupBy("from_station", "to_station").agg(
        F.count("*").alias("runs"), F.countDistinct("wagon_number").alias("wagons")
    )
