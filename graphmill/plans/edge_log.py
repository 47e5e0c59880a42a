"""Jobs over the follow-edge event log (``edge_events``).

Each job reads the log from a data folder, keeps one row per event (its
earliest delivery) and only edges with a known destination, and computes one
result.  The ``*_SQL`` constants state the same results in plain SQL over the
table, for checking the jobs against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators import degree, motifs, sketches, traversal, validation
from graphmill.operators.components import component_sizes, connected_components
from graphmill.plans.inputs import edge_events, edges, output_folder
from graphmill.sources.sinks import counts_lines, write_lines, write_parquet

# Kept events and follow edges of the log, as SQL.
EDGES_CTE = """
WITH kept AS (
  SELECT event_id, src, dst, event_time, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn
    FROM edge_events) t
  WHERE rn = 1),
edges AS (SELECT src, dst FROM kept WHERE dst IS NOT NULL)
"""


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per source vertex."""
    return degree.out_degree(edges(spark, data_dir))


OUT_DEGREE_SQL = EDGES_CTE + "SELECT src AS vid, count(*) AS degree FROM edges GROUP BY src"


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges per destination vertex."""
    return degree.in_degree(edges(spark, data_dir))


IN_DEGREE_SQL = EDGES_CTE + "SELECT dst AS vid, count(*) AS degree FROM edges GROUP BY dst"


def degree_distribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-degree histogram, written as a Parquet table and as sorted text lines."""
    out = output_folder(spark, "degree_distribution", out_dir)
    hist = write_parquet(degree.degree_report(edges(spark, data_dir)), f"{out}/histogram")
    write_lines(counts_lines(hist, "degree", "num_vertices"), f"{out}/text")
    return hist


DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
SELECT degree, count(*) AS num_vertices
FROM (SELECT src, count(*) AS degree FROM edges GROUP BY src) d GROUP BY degree
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree, in-degree and distinct out-neighbours of every vertex on an edge."""
    return degree.vertex_degrees(edges(spark, data_dir))


VERTEX_DEGREES_SQL = EDGES_CTE + """
, pairs AS (SELECT src, dst, count(*) AS times FROM edges GROUP BY src, dst)
SELECT vid, sum(o) AS out_degree, sum(i) AS in_degree, sum(n) AS out_neighbours FROM (
  SELECT src AS vid, times AS o, 0 AS i, 1 AS n FROM pairs
  UNION ALL
  SELECT dst AS vid, 0 AS o, times AS i, 0 AS n FROM pairs) t
GROUP BY vid
"""


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree histogram."""
    return degree.degree_distribution(degree.in_degree(edges(spark, data_dir)))


IN_DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
SELECT degree, count(*) AS num_vertices
FROM (SELECT dst, count(*) AS degree FROM edges GROUP BY dst) d GROUP BY degree
"""


def distinct_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and total out-neighbours per source vertex."""
    return degree.distinct_out_degree(edges(spark, data_dir))


DISTINCT_OUT_DEGREE_SQL = EDGES_CTE + """
SELECT src AS vid, count(DISTINCT dst) AS neighbours, count(*) AS edges FROM edges GROUP BY src
"""


def undirected_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree histogram of the simple undirected graph."""
    return degree.degree_distribution(degree.undirected_degrees(edges(spark, data_dir)))


UNDIRECTED_DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
, pairs AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst),
ends AS (SELECT u AS x FROM pairs UNION ALL SELECT v FROM pairs)
SELECT degree, count(*) AS num_vertices
FROM (SELECT x, count(*) AS degree FROM ends GROUP BY x) d GROUP BY degree
"""


def degree_ccdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with at least each out-degree, and their share."""
    return degree.degree_ccdf(degree.out_degree(edges(spark, data_dir)))


DEGREE_CCDF_SQL = EDGES_CTE + """
, d AS (SELECT src, count(*) AS degree FROM edges GROUP BY src),
h AS (SELECT degree, count(*) AS n FROM d GROUP BY degree)
SELECT degree,
       CAST(sum(n) OVER (ORDER BY degree DESC) AS BIGINT) AS at_least,
       sum(n) OVER (ORDER BY degree DESC) / sum(n) OVER () AS share
FROM h
"""


def top_hubs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the most outgoing edges."""
    return degree.top_by_degree(degree.out_degree(edges(spark, data_dir)), k)


TOP_HUBS_SQL = EDGES_CTE + """
, d AS (SELECT src AS vid, count(*) AS degree FROM edges GROUP BY src)
SELECT CAST(rank AS INTEGER) AS rank, vid, degree, share FROM (
  SELECT row_number() OVER (ORDER BY degree DESC, vid) AS rank, vid, degree,
         degree / (SELECT count(*) FROM edges) AS share FROM d) t
WHERE rank <= 10
"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the log."""
    return validation.edge_log_summary(edge_events(spark, data_dir))


GRAPH_SUMMARY_SQL = EDGES_CTE + """
SELECT (SELECT count(*) FROM edge_events) AS rows,
       (SELECT count(*) FROM kept) AS events,
       (SELECT count(*) FROM kept WHERE dst IS NULL) AS null_dst,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges) p) AS pairs,
       (SELECT count(*) FROM (SELECT src AS x FROM edges UNION SELECT dst FROM edges) v) AS vertices,
       (SELECT count(DISTINCT src) FROM edges) AS sources,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops
"""


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct vertices following each other."""
    return motifs.reciprocal_pairs(edges(spark, data_dir))


RECIPROCAL_PAIRS_SQL = EDGES_CTE + """
SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(*) AS follows
FROM edges WHERE src <> dst
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE src < dst) > 0 AND count(*) FILTER (WHERE src > dst) > 0
"""


def two_hop_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step walk counts between vertices."""
    return motifs.two_hop_walks(edges(spark, data_dir))


TWO_HOP_WALKS_SQL = EDGES_CTE + """
, a AS (SELECT src, dst, count(*) AS t FROM edges GROUP BY src, dst)
SELECT x.src, y.dst, CAST(sum(x.t * y.t) AS BIGINT) AS walks
FROM a x JOIN a y ON x.dst = y.src GROUP BY x.src, y.dst
"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles and undirected edges of the simple undirected graph."""
    return motifs.triangle_count(edges(spark, data_dir))


TRIANGLE_COUNT_SQL = EDGES_CTE + """
, p AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst)
SELECT (SELECT count(*) FROM p a JOIN p b ON a.v = b.u JOIN p c ON c.u = a.u AND c.v = b.v)
         AS triangles,
       (SELECT count(*) FROM p) AS edges
"""


def write_counts_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The out-degree histogram as numbered ``degree<TAB>count`` lines, also written as text."""
    out = output_folder(spark, "degree_text", out_dir)
    lines = counts_lines(degree.degree_report(edges(spark, data_dir)), "degree", "num_vertices")
    write_lines(lines, f"{out}/text")
    return lines


WRITE_COUNTS_TEXT_SQL = EDGES_CTE + """
, d AS (SELECT src, count(*) AS degree FROM edges GROUP BY src),
h AS (SELECT degree, count(*) AS n FROM d GROUP BY degree)
SELECT row_number() OVER (ORDER BY degree) AS line_no,
       CAST(degree AS VARCHAR) || chr(9) || CAST(n AS VARCHAR) AS line
FROM h
"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of the follow graph with damping 0.85."""
    return traversal.pagerank(edges(spark, data_dir))


def approx_distinct_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct out-neighbours per source."""
    return sketches.approx_distinct_neighbours(edges(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based out-degree percentiles."""
    return sketches.approx_degree_quantiles(edges(spark, data_dir))


def approx_distinct_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct vertices, sources and pairs."""
    return sketches.approx_distinct_vertices(edges(spark, data_dir))


def edges_to_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Adjacency lists (sorted, repeats kept) of every source vertex, written as Parquet."""
    out = output_folder(spark, "edges_to_adjacency", out_dir)
    lists = adjacency_lists(edges(spark, data_dir))
    return write_parquet(lists, f"{out}/adjacency")


def adjacency_lists(e: DataFrame) -> DataFrame:
    """``(vid, adjacent)``: each source's destinations in ascending order, repeats kept.

    Repeats are counted before the lists are built, so what is gathered per
    vertex is one entry per distinct neighbour.
    """
    counted = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("times"))
    gathered = counted.groupBy(F.col("src").alias("vid")).agg(
        F.array_sort(F.collect_list(F.struct("dst", "times"))).alias("_l")
    )
    return gathered.select(
        "vid",
        F.flatten(F.transform("_l", lambda x: F.array_repeat(x["dst"], x["times"].cast("int")))).alias(
            "adjacent"
        ),
    )


def event_lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lateness per load day."""
    return validation.lateness_by_day(edge_events(spark, data_dir))


EVENT_LATENESS_BY_DAY_SQL = """
WITH r AS (
  SELECT event_id, event_time, loaded_at,
         row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS rn,
         count(*) OVER (PARTITION BY event_id) AS deliveries
  FROM edge_events),
k AS (SELECT *, epoch_us(loaded_at) - epoch_us(event_time) AS delay FROM r WHERE rn = 1)
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, count(*) AS events,
       count(*) FILTER (WHERE delay > 3600000000) AS late_1h,
       count(*) FILTER (WHERE delay > 86400000000) AS late_1d,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered
FROM k GROUP BY 1
"""


def follow_graph_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the connected components of the follow graph read as undirected."""
    return component_sizes(connected_components(edges(spark, data_dir)))


COMMON_NEIGHBOURS_SQL = EDGES_CTE + """
, out AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
pairs AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM out),
shared AS (
    SELECT a, b, count(*) AS shared FROM pairs
    JOIN out x ON x.src = a AND x.dst <> b JOIN out y ON y.src = b AND y.dst = x.dst GROUP BY a, b)
SELECT a, b, coalesce(shared, 0) AS shared FROM pairs LEFT JOIN shared USING (a, b)
"""


def common_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of linked vertices, how many third vertices both follow."""
    return motifs.common_neighbours(edges(spark, data_dir))
