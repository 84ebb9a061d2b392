"""Station network analyses as iterative DataFrame jobs.

The graph is first reduced to distinct weighted edges (one row per station pair),
so iterations work on a table bounded by the number of station pairs, never on the
shipments. Every few iterations the state is made durable in the shared folder, which
cuts the lineage and lets a lost executor recompute only from the last copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.session import durable

SRC, DST = "departure_station_rus_code", "destination_station_rus_code"


def station_edges(mart: DataFrame) -> DataFrame:
    """Directed weighted edges (src, dst, w) from rows with both station codes."""
    return (
        mart.filter(F.col(SRC).isNotNull() & F.col(DST).isNotNull())
        .groupBy(F.col(SRC).alias("src"), F.col(DST).alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def components(links: DataFrame) -> DataFrame:
    """(v, component) for every id in `links` (src, dst): the smallest id it is connected to.

    Each round offers every vertex, and the vertex that its label names, the labels of
    its neighbours, and then replaces labels by their own labels. Whole parts are joined
    in this way, so the rounds grow with the logarithm of a chain's length. They end when
    no label moves.
    """
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = durable(both.distinct())
    labels = durable(
        both.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("least")).select(
            "v", F.least("v", "least").alias("component")
        )
    )
    while True:
        of_neighbour = labels.select(F.col("v").alias("dst"), F.col("component").alias("label"))
        heard = both.join(of_neighbour, "dst").groupBy(F.col("src").alias("v")).agg(F.min("label").alias("label"))
        heard = labels.join(heard, "v").withColumn("label", F.least("label", "component"))
        of_label = labels.select(F.col("v").alias("component"), F.col("component").alias("label"))
        offers = (
            heard.select("v", "label", F.col("component").alias("before"))
            .unionByName(heard.select(F.col("component").alias("v"), "label"), allowMissingColumns=True)
            .unionByName(labels.join(of_label, "component").select("v", "label"), allowMissingColumns=True)
        )
        moved = durable(offers.groupBy("v").agg(F.min("label").alias("component"), F.max("before").alias("before")))
        labels = moved.select("v", "component")
        if moved.filter(F.col("component") != F.col("before")).isEmpty():
            return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Each station's part of the network: the smallest station code connected to it."""
    return components(edges).select(F.col("v").alias("station_code"), "component")


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly; ranks sum to 1.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N), D the rank held by
    vertices without out-links. Rounds end when no rank changes by more than
    `tolerance` / N, which the damping guarantees. N and D are single numbers.
    """
    out_weight = edges.groupBy(F.col("src").alias("v")).agg(F.sum("w").alias("out_w"))
    vertices = durable(
        edges.select(F.col("src").alias("v"))
        .unionByName(edges.select(F.col("dst").alias("v")))
        .distinct()
        .join(out_weight, "v", "left")
    )
    n = vertices.count()
    weights = out_weight.withColumnRenamed("v", "src")
    links = durable(edges.join(weights, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    ranks = vertices.select("v", "out_w", F.lit(1.0 / max(n, 1)).alias("r"), F.lit(None).cast("double").alias("before"))
    while True:
        held = ranks.filter(F.col("out_w").isNull()).agg(F.coalesce(F.sum("r"), F.lit(0.0))).first()[0]
        flow = (
            links.join(ranks.select(F.col("v").alias("src"), "r"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("inflow"))
        )
        rank = F.lit((1 - damping + damping * held) / max(n, 1)) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))
        ranks = durable(ranks.join(flow, "v", "left").select("v", "out_w", rank.alias("r"), F.col("r").alias("before")))
        if ranks.filter(F.abs(F.col("r") - F.col("before")) > tolerance / max(n, 1)).isEmpty():
            return ranks.select(F.col("v").alias("station_code"), F.col("r").alias("rank"))
