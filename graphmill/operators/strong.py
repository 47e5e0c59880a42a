"""Strongly connected components: vertices that directed paths join in both directions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.operators.components import connected_components, spread_minimum
from graphmill.sources.stage import fresh_folder, save_stage, stored


def _on_cycles(edges: DataFrame) -> DataFrame:
    """The edges whose ends both have an edge coming in and one going out; others are on no cycle."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("vid"), F.lit(True).alias("out")),
                                          F.struct(F.col("dst").alias("vid"), F.lit(False).alias("out")))).alias("end"))
    inner = stored(ends.groupBy("end.vid").agg(F.max("end.out").alias("o"), F.min("end.out").alias("i")).where("o AND NOT i"), "inner-vertices")
    return edges.join(inner.select(F.col("vid").alias("src")), "src", "left_semi").join(
        inner.select(F.col("vid").alias("dst")), "dst", "left_semi").select("src", "dst")


def strong_components(edges: DataFrame) -> DataFrame:
    """``(vid, component)``: each vertex with the smallest id strongly connected to it.

    In each turn every vertex takes the smallest id that reaches it as its
    colour.  A colour's own vertex then searches backwards inside its colour:
    what it meets both reaches it and is reached by it, and is its component.
    No component has two colours, so edges between colours drop out with those
    of finished vertices, until no edge is left (Orzan, *On distributed
    verification and verified distribution*, 2004).  Edges that are on no cycle
    by their ends alone are taken out before each turn.
    """
    folder = fresh_folder(edges.sparkSession, "strong")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct()
    left, turn = save_stage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), f"{folder}/0"), 0
    found = vertices.withColumn("component", F.col("vid"))
    while not left.isEmpty():
        turn += 1
        before, now = 0, left.count()
        while not before or 0 < now < 0.9 * before:  # as long as it takes out a good part
            left = stored(_on_cycles(left), "on-cycles")
            before, now = now, left.count()
        if now == 0:
            break
        own = left.select(F.col("src").alias("vid")).distinct().withColumn("component", F.col("vid"))
        colours = spread_minimum(left, own)
        inside = left.join(colours.select(F.col("vid").alias("src"), F.col("component").alias("c")), "src").join(
            colours.select(F.col("vid").alias("dst"), F.col("component").alias("d")), "dst").where("c = d")
        inside = save_stage(inside.select("src", "dst"), f"{folder}/{turn}-inside")
        back = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        done = spread_minimum(back, colours.where(F.col("vid") == F.col("component")))
        found = found.unionByName(done)
        left = save_stage(inside.join(done.select(F.col("vid").alias("src")), "src", "left_anti").join(
            done.select(F.col("vid").alias("dst")), "dst", "left_anti").select("src", "dst"), f"{folder}/{turn}")
    return found.groupBy("vid").agg(F.min("component").alias("component"))


def weak_and_strong_components(edges: DataFrame) -> DataFrame:
    """``(vid, weak_component, strong_component)``: each vertex with the smallest id of both its components.

    Each strong component counts as one vertex when directions are ignored, so
    that only edges between different ones are left to be followed.  Its label
    is its smallest id, and the smallest of these labels is that of the whole.
    """
    strong = stored(strong_components(edges), "strong-components")
    between = edges.join(strong.select(F.col("vid").alias("src"), F.col("component").alias("a")), "src").join(
        strong.select(F.col("vid").alias("dst"), F.col("component").alias("b")), "dst").where("a != b")
    between = stored(between.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "edges-between")
    weak = stored(connected_components(between, strong.select(F.col("component").alias("vid")).distinct()), "weak-components")
    return strong.withColumnRenamed("component", "strong_component").join(
        weak.select(F.col("vid").alias("strong_component"), F.col("component").alias("weak_component")), "strong_component").select(
        "vid", "weak_component", "strong_component")
