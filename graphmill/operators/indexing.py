"""Graphs as matrices: vertices numbered without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.sources.sinks import number_lines
from graphmill.sources.stage import stored
from graphmill.sources.tables import edge_multiplicity


def vertex_numbers(edges: DataFrame) -> DataFrame:
    """``(index, vid)``: all ends of edges, numbered 0, 1, 2, ... in ascending order of id."""
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct()
    return number_lines(vertices, ["vid"], F.col("vid")).select((F.col("line_no") - 1).alias("index"), F.col("line").alias("vid"))


def adjacency_matrix(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``(i, j, value)``: how many edges lead from vertex number ``i`` to number ``j``.

    ``numbers`` is a stored table ``(index, vid)``; an edge with an end that has
    no number is left out.
    """
    counted = stored(edge_multiplicity(edges), "edge-counts")
    return (
        counted.join(numbers.select(F.col("vid").alias("src"), F.col("index").alias("i")), "src")
        .join(numbers.select(F.col("vid").alias("dst"), F.col("index").alias("j")), "dst")
        .select("i", "j", F.col("times").cast("double").alias("value"))
    )
