"""The edges that first joined separate parts of a graph: its minimum spanning forest in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.sources.stage import fresh_folder, save_stage


def _roots(parents: DataFrame, folder: str) -> DataFrame:
    """``(part, root)``: follow each ``part``'s ``parent`` to the end, twice as far in each round."""
    spark = parents.sparkSession
    back = parents.select(F.col("part").alias("parent"), F.col("parent").alias("next"))
    # two parts that chose the same edge point at each other: the smaller one is the root
    root = F.when((F.col("next") == F.col("part")) & (F.col("part") < F.col("parent")), F.col("part")).otherwise(F.col("parent"))
    parents, step, moving = save_stage(parents.join(back, "parent").select("part", root.alias("parent")), f"{folder}/0"), 0, True
    while moving:
        step += 1
        back = parents.select(F.col("part").alias("parent"), F.col("parent").alias("next"))
        moved = parents.join(back, "parent").select("part", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved"))
        moved = save_stage(moved, f"{folder}/{step}")
        moving = not moved.where("moved").isEmpty()
        parents = spark.read.schema(parents.schema).parquet(f"{folder}/{step}")
    return parents.withColumnRenamed("parent", "root")


def first_links(edges: DataFrame) -> DataFrame:
    """The rows of ``edges`` whose ends no earlier rows connect; direction is ignored.

    ``edges`` has ``event_id, src, dst, event_time``, and rows are in order of
    ``event_time``, then ``event_id``.  These rows are the minimum spanning
    forest in that order.  It grows by Borůvka's method: every part takes its
    earliest edge to another part, parts joined by these edges become one, and
    edges inside a part drop out.  Each round at least halves the parts.
    """
    spark = edges.sparkSession
    folder = fresh_folder(spark, "first-links")
    link = F.struct("event_time", "event_id", "src", "dst")
    left = edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), link.alias("link"))
    # of several edges between two parts only the earliest can matter
    left = save_stage(left.groupBy("a", "b").agg(F.min("link").alias("link")), f"{folder}/0-left")
    taken, turn = left.select("link").limit(0), 0
    while not left.isEmpty():
        turn += 1
        ends = left.select(F.explode(F.array(F.struct(F.col("a").alias("part"), F.col("b").alias("parent")),
                                             F.struct(F.col("b").alias("part"), F.col("a").alias("parent")))).alias("end"), "link")
        chosen = save_stage(
            ends.groupBy("end.part").agg(F.min(F.struct("link", "end.parent")).alias("first")).select("part", "first.parent", "first.link"),
            f"{folder}/{turn}-chosen")
        taken = taken.unionByName(chosen.select("link"))
        roots = _roots(chosen.select("part", "parent"), f"{folder}/{turn}-roots")
        moved = left.join(roots.select(F.col("part").alias("a"), F.col("root").alias("x")), "a").join(
            roots.select(F.col("part").alias("b"), F.col("root").alias("y")), "b").where(F.col("x") != F.col("y"))
        left = save_stage(moved.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.min("link").alias("link")),
                          f"{folder}/{turn}-left")
    return taken.distinct().select("link.event_id", "link.src", "link.dst", "link.event_time")
