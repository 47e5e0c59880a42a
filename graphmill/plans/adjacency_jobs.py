"""Jobs over adjacency lists (``adjacency``): labels, components and checks.

The adjacency rules are shared by every job: copies of a row count once, null
lists are empty, null elements are dropped, a vertex's rows together form its
list, and the vertices are the declared ids plus every listed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators import components as cc
from graphmill.operators import degree, validation
from graphmill.operators.traversal import hop_distances
from graphmill.plans.inputs import adjacency, output_folder
from graphmill.sources.sinks import counts_lines, write_lines, write_parquet
from graphmill.sources.stage import stored
from graphmill.sources.tables import (
    adjacency_rows,
    all_vertices,
    declared_vertices,
    listed_edges,
)

# The adjacency rules as SQL: clean rows, listed pairs, declared and all vertices.
ADJACENCY_CTE = """
WITH rows_ AS (SELECT DISTINCT vid, adjacent FROM adjacency),
clean AS (
  SELECT vid, list_filter(coalesce(adjacent, []::BIGINT[]), lambda x: x IS NOT NULL) AS adjacent
  FROM rows_),
listed AS (SELECT vid AS src, unnest(adjacent) AS dst FROM clean),
declared AS (SELECT DISTINCT vid FROM adjacency),
vertices AS (SELECT vid FROM declared UNION SELECT dst FROM listed),
sym AS (SELECT src, dst FROM listed WHERE src <> dst UNION SELECT dst, src FROM listed WHERE src <> dst)
"""

# Five-round labels: smallest declared id within five listed steps.
FIVE_ROUND_LABELS = """
reach(vid, label, hops) AS (
  SELECT vid, vid, 0 FROM declared
  UNION
  SELECT l.dst, r.label, r.hops + 1 FROM reach r JOIN listed l ON l.src = r.vid WHERE r.hops < 5),
five AS (SELECT vid, min(label) AS component FROM reach GROUP BY vid)
"""

# True components: smallest id reachable over symmetric edges.
TRUE_LABELS = """
cc(vid, label) AS (
  SELECT vid, vid FROM vertices
  UNION
  SELECT s.dst, c.label FROM cc c JOIN sym s ON s.src = c.vid WHERE c.label < s.dst),
comp AS (SELECT vid, min(label) AS component FROM cc GROUP BY vid)
"""


def _recursive(*parts: str) -> str:
    """Join CTE fragments into one ``WITH RECURSIVE`` prefix."""
    body = ADJACENCY_CTE.replace("WITH rows_", "WITH RECURSIVE rows_", 1)
    return body + "".join(", " + p for p in parts)


def adjacency_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many declared vertices list each number of entries (the degree job on adjacency lists)."""
    return degree.degree_distribution(degree.list_degrees(adjacency_rows(adjacency(spark, data_dir))))


ADJACENCY_DEGREE_DISTRIBUTION_SQL = ADJACENCY_CTE + """
SELECT degree, count(*) AS num_vertices FROM (
  SELECT vid, sum(len(adjacent)) AS degree FROM clean GROUP BY vid) d
GROUP BY degree
"""


def initial_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared vertex labelled with its own id."""
    return cc.initial_labels(adjacency(spark, data_dir))


INITIAL_LABELS_SQL = ADJACENCY_CTE + "SELECT vid, vid AS component FROM declared"


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed pairs with their number of occurrences."""
    return cc.adjacency_to_edges(adjacency(spark, data_dir))


ADJACENCY_TO_EDGES_SQL = ADJACENCY_CTE + """
SELECT src, dst, count(*) AS times FROM listed GROUP BY src, dst
"""


def neighbour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-round label messages per recipient."""
    adj = adjacency(spark, data_dir)
    return cc.neighbour_labels(cc.adjacency_to_edges(adj), cc.initial_labels(adj))


NEIGHBOUR_LABELS_SQL = ADJACENCY_CTE + """
SELECT dst AS vid, src AS component, count(*) AS messages FROM listed GROUP BY dst, src
"""


def propagate_min_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after one round of propagation."""
    adj = adjacency(spark, data_dir)
    return cc.propagate_min_label(listed_edges(adj), cc.initial_labels(adj))


PROPAGATE_MIN_LABEL_SQL = ADJACENCY_CTE + """
SELECT vid, min(c) AS component FROM (
  SELECT vid, vid AS c FROM declared UNION ALL SELECT dst, src FROM listed) t
GROUP BY vid
"""


def bounded_components(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Labels after five rounds; each round is kept under ``stage_dir`` when one is given."""
    return cc.bounded_components(adjacency(spark, data_dir), 5, stage_dir)


BOUNDED_COMPONENTS_SQL = _recursive(FIVE_ROUND_LABELS) + "SELECT vid, component FROM five"


def bounded_component_sizes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vertices per five-round label, also written as sorted ``component<TAB>size`` text."""
    out = output_folder(spark, "bounded_component_sizes", out_dir)
    sizes = write_parquet(
        cc.component_sizes(cc.bounded_components(adjacency(spark, data_dir), 5)), f"{out}/sizes"
    )
    write_lines(counts_lines(sizes, "component", "size"), f"{out}/text")
    return sizes


BOUNDED_COMPONENT_SIZES_SQL = _recursive(FIVE_ROUND_LABELS) + """
SELECT component, count(*) AS size FROM five GROUP BY component
"""


def resume_component_rounds(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """The five-round job on a stage folder, continuing from its last complete round.

    Run it again with the same ``stage_dir`` after a stop and it picks up where
    the last fully written round left off.
    """
    stage_dir = stage_dir or output_folder(spark, "resumable_rounds", None)
    return cc.bounded_components(adjacency(spark, data_dir), 5, stage_dir, resume=True)


RESUME_COMPONENT_ROUNDS_SQL = BOUNDED_COMPONENTS_SQL


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """True components of the lists read as undirected, labelled by their smallest id."""
    return cc.adjacency_components(adjacency(spark, data_dir))


CONNECTED_COMPONENTS_SQL = _recursive(TRUE_LABELS) + "SELECT vid, component FROM comp"


def connected_component_sizes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sizes of the true components, also written as sorted ``component<TAB>size`` text."""
    out = output_folder(spark, "connected_component_sizes", out_dir)
    sizes = write_parquet(
        cc.component_sizes(cc.adjacency_components(adjacency(spark, data_dir))), f"{out}/sizes"
    )
    write_lines(counts_lines(sizes, "component", "size"), f"{out}/text")
    return sizes


CONNECTED_COMPONENT_SIZES_SQL = _recursive(TRUE_LABELS) + """
SELECT component, count(*) AS size FROM comp GROUP BY component
"""


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many true components have each size."""
    sizes = cc.component_sizes(cc.adjacency_components(adjacency(spark, data_dir)))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


COMPONENT_SIZE_DISTRIBUTION_SQL = _recursive(TRUE_LABELS) + """
SELECT size, count(*) AS components
FROM (SELECT component, count(*) AS size FROM comp GROUP BY component) s GROUP BY size
"""


def largest_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest true components with their declared-vertex counts."""
    from pyspark.sql import Window

    adj = adjacency(spark, data_dir)
    labels = cc.adjacency_components(adj)
    declared = declared_vertices(adj).select("vid", F.lit(1).alias("_d"))
    sizes = (
        labels.join(declared, "vid", "left")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("size"), F.count("_d").alias("declared"))
    )
    top = sizes.orderBy(F.desc("size"), F.asc("component")).limit(k)
    order = Window.orderBy(F.desc("size"), F.asc("component"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "component", "size", "declared"
    )


LARGEST_COMPONENTS_SQL = _recursive(TRUE_LABELS) + """
, s AS (SELECT c.component, count(*) AS size, count(d.vid) AS declared
        FROM comp c LEFT JOIN declared d ON c.vid = d.vid GROUP BY c.component)
SELECT CAST(rank AS INTEGER) AS rank, component, size, declared FROM (
  SELECT row_number() OVER (ORDER BY size DESC, component) AS rank, * FROM s) t
WHERE rank <= 10
"""


def component_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, undirected edges and one-way listed pairs of each true component."""
    adj = adjacency(spark, data_dir)
    labels = stored(cc.adjacency_components(adj), "components")
    pairs = listed_edges(adj).where(F.col("src") != F.col("dst")).distinct()
    keyed = pairs.groupBy(F.least("src", "dst").alias("vid"), F.greatest("src", "dst").alias("_v")).agg(
        F.count(F.lit(1)).alias("_dirs")
    )
    per_comp = (
        keyed.join(labels, "vid")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("edges"),
            F.count(F.when(F.col("_dirs") == 1, True)).alias("one_way"),
        )
    )
    vertices = cc.component_sizes(labels).withColumnRenamed("size", "vertices")
    return vertices.join(per_comp, "component", "left").select(
        "component",
        "vertices",
        F.coalesce("edges", F.lit(0)).alias("edges"),
        F.coalesce("one_way", F.lit(0)).alias("one_way"),
    )


COMPONENT_EDGE_COUNTS_SQL = _recursive(TRUE_LABELS) + """
, p AS (SELECT DISTINCT src, dst FROM listed WHERE src <> dst),
k AS (SELECT least(src, dst) AS u, greatest(src, dst) AS v, count(*) AS dirs FROM p GROUP BY 1, 2),
e AS (SELECT c.component, count(*) AS edges, count(*) FILTER (WHERE dirs = 1) AS one_way
      FROM k JOIN comp c ON c.vid = k.u GROUP BY c.component),
n AS (SELECT component, count(*) AS vertices FROM comp GROUP BY component)
SELECT n.component, n.vertices, coalesce(e.edges, 0) AS edges, coalesce(e.one_way, 0) AS one_way
FROM n LEFT JOIN e ON n.component = e.component
"""


def split_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """True components that five rounds of propagation report as several labels."""
    adj = adjacency(spark, data_dir)
    true = cc.adjacency_components(adj)
    five = cc.bounded_components(adj, 5).withColumnRenamed("component", "five")
    return (
        true.join(five, "vid", "left")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("size"), F.countDistinct("five").alias("labels"))
        .where(F.col("labels") > 1)
    )


SPLIT_COMPONENTS_SQL = _recursive(FIVE_ROUND_LABELS, TRUE_LABELS) + """
SELECT c.component, count(*) AS size, count(DISTINCT f.component) AS labels
FROM comp c LEFT JOIN five f ON c.vid = f.vid
GROUP BY c.component HAVING count(DISTINCT f.component) > 1
"""


def label_rounds_to_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds directed propagation needs, against the fixed five, with label counts."""
    adj = adjacency(spark, data_dir)
    five, _ = cc.propagate_labels(adj, 5)
    after_five = five.select("component").distinct().count()
    fixed, log = cc.propagate_labels(adj, None)
    at_fixed = fixed.select("component").distinct().count()
    components = cc.adjacency_components(adj).select("component").distinct().count()
    return spark.createDataFrame(
        [(log.last_change, after_five, at_fixed, components)],
        "rounds bigint, labels_after_five bigint, labels_at_fixed_point bigint, components bigint",
    )


def hop_distance_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected hop distance from the declared vertex with the longest list."""
    adj = adjacency(spark, data_dir)
    source = (
        validation.joined_lists(adj)
        .orderBy(F.desc("length"), F.asc("vid"))
        .limit(1)
        .select("vid")
    )
    e = listed_edges(adj).where(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return hop_distances(both, source, symmetric=True)


def symmetrise_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Symmetric, sorted, loop-free lists for every vertex, written as Parquet."""
    out = output_folder(spark, "symmetric_adjacency", out_dir)
    return write_parquet(symmetric_lists(adjacency(spark, data_dir)), f"{out}/adjacency")


def symmetric_lists(adj: DataFrame) -> DataFrame:
    """``(vid, adjacent, self_loop)``: neighbours in either direction, ascending and distinct."""
    e = listed_edges(adj)
    loops = e.where(F.col("src") == F.col("dst")).select(
        F.col("src").alias("vid"), F.lit(True).alias("_loop")
    ).distinct()
    plain = e.where(F.col("src") != F.col("dst"))
    both = (
        plain.select(F.col("src").alias("vid"), F.col("dst").alias("n"))
        .unionByName(plain.select(F.col("dst").alias("vid"), F.col("src").alias("n")))
        .distinct()
    )
    lists = both.groupBy("vid").agg(F.array_sort(F.collect_list("n")).alias("adjacent"))
    return (
        all_vertices(adj)
        .join(lists, "vid", "left")
        .join(loops, "vid", "left")
        .select(
            "vid",
            F.coalesce("adjacent", F.array().cast("array<bigint>")).alias("adjacent"),
            F.coalesce("_loop", F.lit(False)).alias("self_loop"),
        )
    )


def one_way_adjacency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed pairs written in one direction only."""
    return validation.one_way_pairs(adjacency(spark, data_dir))


ONE_WAY_ADJACENCY_PAIRS_SQL = ADJACENCY_CTE + """
, p AS (SELECT DISTINCT src, dst FROM listed WHERE src <> dst)
SELECT p.src, p.dst, p.dst IN (SELECT vid FROM declared) AS dst_declared
FROM p WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)
"""


def undeclared_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed ids without a row of their own."""
    return validation.undeclared_neighbours(adjacency(spark, data_dir))


UNDECLARED_NEIGHBOURS_SQL = ADJACENCY_CTE + """
SELECT dst AS vid, count(DISTINCT src) AS listed_by FROM listed
WHERE dst NOT IN (SELECT vid FROM declared) GROUP BY dst
"""


def repeated_vertex_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared vertices whose list spans several distinct rows."""
    return validation.repeated_vertex_rows(adjacency(spark, data_dir))


REPEATED_VERTEX_ROWS_SQL = """
SELECT vid, count(*) AS rows, count(*) FILTER (WHERE adjacent IS NULL) AS null_lists
FROM (SELECT DISTINCT vid, adjacent FROM adjacency) t GROUP BY vid HAVING count(*) >= 2
"""

