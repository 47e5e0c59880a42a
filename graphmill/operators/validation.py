"""Checks on the inputs: asymmetric and dangling adjacency, split rows, event lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.sources.stage import stored
from graphmill.sources.tables import adjacency_rows, declared_vertices, kept_events, listed_edges, utc_day


def one_way_pairs(adjacency: DataFrame) -> DataFrame:
    """``(src, dst, dst_declared)``: listed pairs ``src != dst`` not listed back.

    Both directions of a pair meet under one unordered key, so one aggregation
    finds the pairs written one way only.
    """
    pairs = listed_edges(adjacency).where(F.col("src") != F.col("dst")).distinct()
    keyed = pairs.select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    one_way = (
        keyed.groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("_dirs"), F.max("forward").alias("_fwd"))
        .where(F.col("_dirs") == 1)
        .select(
            F.when(F.col("_fwd"), F.col("a")).otherwise(F.col("b")).alias("src"),
            F.when(F.col("_fwd"), F.col("b")).otherwise(F.col("a")).alias("dst"),
        )
    )
    declared = stored(declared_vertices(adjacency), "declared").select(F.col("vid").alias("dst"), F.lit(True).alias("_d"))
    return one_way.join(declared, "dst", "left").select(
        "src", "dst", F.coalesce("_d", F.lit(False)).alias("dst_declared")
    )


def undeclared_neighbours(adjacency: DataFrame) -> DataFrame:
    """``(vid, listed_by)``: listed ids with no row of their own, and how many vertices list them."""
    # counted before the join, so that an id which most vertices list is one row there
    listed = listed_edges(adjacency).distinct().groupBy(F.col("dst").alias("vid")).agg(F.count(F.lit(1)).alias("listed_by"))
    return listed.join(declared_vertices(adjacency), "vid", "left_anti")


def repeated_vertex_rows(adjacency: DataFrame) -> DataFrame:
    """``(vid, rows, null_lists)``: vertices whose list spans several distinct rows."""
    return (
        adjacency.select("vid", "adjacent")
        .dropDuplicates(["vid", "adjacent"])
        .groupBy("vid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("adjacent").isNull(), True)).alias("null_lists"),
        )
        .where(F.col("rows") >= 2)
    )


def joined_lists(adjacency: DataFrame) -> DataFrame:
    """``(vid, length)``: length of each declared vertex's joined list, repeats counted."""
    return adjacency_rows(adjacency).groupBy("vid").agg(
        F.sum(F.size("adjacent")).cast("bigint").alias("length")
    )


_MICROS_PER_SECOND = 1_000_000


def lateness_by_day(events: DataFrame) -> DataFrame:
    """Per UTC load date of each event's first delivery: volume, lateness and redelivery."""
    kept = kept_events(events)
    delay = F.unix_micros("loaded_at") - F.unix_micros("event_time")
    return kept.groupBy(utc_day("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > F.lit(3600 * _MICROS_PER_SECOND), True)).alias("late_1h"),
        F.count(F.when(delay > F.lit(86400 * _MICROS_PER_SECOND), True)).alias("late_1d"),
        F.floor(F.max(delay) / F.lit(_MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
        F.count(F.when(F.col("deliveries") > 1, True)).alias("redelivered"),
    )


def edge_log_summary(events: DataFrame) -> DataFrame:
    """One-row profile of an edge event log; distinct counts are exact."""
    kept = kept_events(events)
    edges = kept.where(F.col("dst").isNotNull())
    pairs = edges.select("src", "dst").distinct().agg(F.count(F.lit(1))).scalar()
    sources = edges.select("src").distinct().agg(F.count(F.lit(1))).scalar()
    vertices = (
        edges.select(F.explode(F.array("src", "dst")).alias("x"))
        .distinct()
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return kept.agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("dst").isNull(), True)).alias("null_dst"),
        F.count(F.when(F.col("dst").isNotNull(), True)).alias("edges"),
    ).select(
        "rows", "events", "null_dst", "edges",
        pairs.alias("pairs"), vertices.alias("vertices"), sources.alias("sources"),
        kept.where(F.col("src") == F.col("dst")).agg(F.count(F.lit(1))).scalar().alias("self_loops"),
    )
