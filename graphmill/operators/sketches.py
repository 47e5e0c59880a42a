"""Approximate counts for logs too large to count exactly.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
sketch (``percentile_approx``) are mergeable aggregates: each task builds a
fixed-size sketch and only sketches are shuffled, so memory per group does not
grow with the data.  With a group for each vertex, only vertices whose edges
take more room than a sketch get one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.operators.degree import out_degree
from graphmill.sources.stage import stored

# Relative standard deviation of the distinct-count sketches.
NEIGHBOUR_RSD = 0.01
VERTEX_RSD = 0.004
# Vertices with more edges than this get a sketch, which takes about the room of 1,600 ids.
SKETCHED_EDGES = 2_000
# Quantile sketch accuracy: rank error is about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 20_000


def approx_distinct_neighbours(edges: DataFrame, rsd: float = NEIGHBOUR_RSD,
                               sketched_edges: int = SKETCHED_EDGES) -> DataFrame:
    """``(vid, neighbours)``: approximate distinct destinations per source.

    Sources with up to ``sketched_edges`` edges are counted exactly, so that
    memory follows the number of edges and not that of vertices.
    """
    edges = stored(edges.select("src", "dst"), "edges")
    large = stored(edges.groupBy("src").agg(F.count(F.lit(1)).alias("edges")).where(F.col("edges") > sketched_edges), "large")
    marked = edges.join(large, "src", "left")
    few = marked.where(F.col("edges").isNull()).select("src", "dst").distinct()
    many = marked.where(F.col("edges").isNotNull())
    return few.groupBy(F.col("src").alias("vid")).agg(F.count("dst").alias("neighbours")).unionByName(
        many.groupBy(F.col("src").alias("vid")).agg(F.approx_count_distinct("dst", rsd).alias("neighbours")))


def approx_distinct_vertices(edges: DataFrame, rsd: float = VERTEX_RSD) -> DataFrame:
    """``(vertices, sources, pairs)``: approximate distinct ids, sources and pairs.

    One pass: both ends of every edge feed the vertex sketch, and the source
    end also feeds the source and pair sketches.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("x"), F.lit(True).alias("is_src")),
                F.struct(F.col("dst").alias("x"), F.lit(False).alias("is_src")),
            )
        ).alias("e"),
        "src",
        "dst",
    )
    is_src = F.col("e.is_src")
    return ends.agg(
        F.approx_count_distinct("e.x", rsd).alias("vertices"),
        F.approx_count_distinct(F.when(is_src, F.col("src")), rsd).alias("sources"),
        F.approx_count_distinct(F.when(is_src, F.struct("src", "dst")), rsd).alias("pairs"),
    )


def approx_degree_quantiles(edges: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(p50, p90, p99, p999, max_degree)`` of the out-degrees; the maximum is exact."""
    degrees = out_degree(edges)
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99, 0.999], accuracy)
    return degrees.agg(q.alias("q"), F.max("degree").alias("max_degree")).select(
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        F.col("q")[3].alias("p999"),
        "max_degree",
    )
