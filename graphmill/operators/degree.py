"""Degree counts and histograms.

Every count here is a hash aggregation with map-side partial aggregation, so a
vertex holding a large share of all edges (a crawler following everyone) is
combined on the map side before the shuffle and never lands whole in one task.
Histograms have at most ``sqrt(2E)`` rows (the distinct degrees of E edges),
which bounds the few operators that order a histogram in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphmill.sources.stage import stored
from graphmill.sources.tables import simple_undirected


def out_degree(edges: DataFrame) -> DataFrame:
    """``(vid, degree)``: edge rows per source vertex; repeats and self-loops count."""
    return edges.groupBy(F.col("src").alias("vid")).agg(F.count(F.lit(1)).alias("degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(vid, degree)``: edge rows per destination vertex."""
    return edges.groupBy(F.col("dst").alias("vid")).agg(F.count(F.lit(1)).alias("degree"))


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """``(degree, num_vertices)``: vertices per degree value."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("num_vertices"))


def degree_report(edges: DataFrame) -> DataFrame:
    """The whole degree job: out-degrees, then how many vertices have each."""
    return degree_distribution(out_degree(edges))


def distinct_out_degree(edges: DataFrame) -> DataFrame:
    """``(vid, neighbours, edges)``: distinct and total out-neighbours per source.

    Spark plans the distinct count as an aggregation on ``(src, dst)`` first,
    so repeated follows are combined before any per-source grouping.
    """
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    return per_pair.groupBy(F.col("src").alias("vid")).agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("times").alias("edges")
    )


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(vid, out_degree, in_degree, out_neighbours)`` for every vertex on either end.

    No join: repeated pairs are combined first, then each pair contributes one
    row to each end and a single aggregation sums them, with map-side partial
    sums, so a hub on either end is spread over all map tasks.
    """
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    zero = F.lit(0).cast("bigint")
    ends = per_pair.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("vid"), F.col("times").alias("o"), zero.alias("i"),
                         F.lit(1).cast("bigint").alias("n")),
                F.struct(F.col("dst").alias("vid"), zero.alias("o"), F.col("times").alias("i"),
                         zero.alias("n")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("vid").agg(
        F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"), F.sum("n").alias("out_neighbours")
    )


def list_degrees(adjacency_rows: DataFrame) -> DataFrame:
    """``(vid, degree)``: entries listed per declared vertex over all its rows."""
    return adjacency_rows.groupBy("vid").agg(
        F.sum(F.size("adjacent")).cast("bigint").alias("degree")
    )


def undirected_degrees(edges: DataFrame) -> DataFrame:
    """``(vid, degree)`` in the simple undirected graph (no direction, repeats or loops)."""
    pairs = simple_undirected(edges)
    ends = pairs.select(F.col("u").alias("vid")).unionByName(pairs.select(F.col("v").alias("vid")))
    return ends.groupBy("vid").agg(F.count(F.lit(1)).alias("degree"))


def neighbour_degrees(edges: DataFrame) -> DataFrame:
    """``(degree, num_vertices, mean_neighbour_degree)`` in the simple undirected graph.

    A neighbour counts once for each vertex of that degree that it is linked to.
    """
    pairs = stored(simple_undirected(edges), "pairs")
    ends = pairs.select("u", "v").unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    degrees = stored(ends.groupBy("v").agg(F.count(F.lit(1)).alias("degree")), "degrees")
    around = ends.join(degrees, "v").groupBy("u").agg(F.count(F.lit(1)).alias("degree"), F.sum("degree").alias("sum"))
    return around.groupBy("degree").agg(
        F.count(F.lit(1)).alias("num_vertices"), (F.sum("sum") / F.sum("degree")).alias("mean_neighbour_degree"))


def degree_ccdf(degrees: DataFrame) -> DataFrame:
    """``(degree, at_least, share)``: vertices with at least each occurring degree.

    Built on the histogram, whose size is bounded by the square root of the
    edge count, so the running sum over it is cheap.
    """
    hist = degree_distribution(degrees)
    from_top = Window.orderBy(F.desc("degree")).rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy()
    return hist.select(
        "degree",
        F.sum("num_vertices").over(from_top).alias("at_least"),
        F.sum("num_vertices").over(everyone).alias("_total"),
    ).select(
        "degree", "at_least", (F.col("at_least") / F.col("_total")).alias("share")
    )


def top_by_degree(degrees: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, vid, degree, share)``: the ``k`` highest degrees, ties to the smaller id.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of
    ``k`` rows per partition; ``share`` divides by the total degree, computed as
    a scalar subquery.
    """
    total = degrees.agg(F.sum("degree")).scalar()
    top = degrees.orderBy(F.desc("degree"), F.asc("vid")).limit(k)
    order = Window.orderBy(F.desc("degree"), F.asc("vid"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "vid",
        "degree",
        (F.col("degree") / total).alias("share"),
    )
