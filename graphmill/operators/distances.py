"""How many hops apart the vertices of a graph are, from one mergeable counter per vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from graphmill.operators.routing import Routes
from graphmill.sources.stage import fresh_folder, remove_own_folder, save_stage, stored
from graphmill.sources.tables import simple_undirected

#: Vertices from which distances are measured; a graph with no more of them is measured exactly.
SOURCES = 1024
_WORD = 64


def neighbourhood_function(edges: DataFrame, sources: int = SOURCES) -> list[int]:
    """For h = 0, 1, 2, ...: pairs of a source and a vertex at most h hops from it, itself included.

    The graph is read as undirected and simple.  Each vertex holds the set of
    sources that it has heard of, one bit for each, and in every round takes the
    union of its neighbours' sets; the bits set after h rounds are the pairs.
    The list ends when no set grows any more.  Sources are the ``sources``
    vertices whose ids have the smallest hashes, which is a random sample that
    every run repeats.
    """
    spark = edges.sparkSession
    folder = fresh_folder(spark, "distances")
    pairs = stored(simple_undirected(edges), "pairs").select(F.col("u").alias("src"), F.col("v").alias("dst"))
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    vertices = stored(both.select(F.col("src").alias("vid")).distinct(), "vertices")
    chosen = [r.vid for r in vertices.orderBy(F.xxhash64("vid"), "vid").limit(sources).collect()]
    if not chosen:
        return [0]
    words = [f"w{k}" for k in range(-(-len(chosen) // _WORD))]
    bits = spark.createDataFrame([(v, k) for k, v in enumerate(chosen)], "vid bigint, bit int")
    bit = F.expr(f"shiftleft(1L, bit % {_WORD})")
    state = vertices.join(F.broadcast(bits), "vid", "left").select(
        "vid", *(F.when(F.floor(F.col("bit") / _WORD) == k, bit).otherwise(F.lit(0).cast("bigint")).alias(w) for k, w in enumerate(words)))
    state = save_stage(state, f"{folder}/0")
    known = F.sum(sum((F.bit_count(w) for w in words), F.lit(0))).cast("bigint")
    reached = [state.agg(known).first()[0]]
    own = vertices.select(F.col("vid").alias("src"), F.col("vid").alias("dst"))
    with Routes(stored(both.unionByName(own), "routes")) as routes:
        while len(reached) < 2 or reached[-1] > reached[-2]:
            hops = len(reached)
            union = routes.deliver(state).groupBy(F.col("dst").alias("vid")).agg(*(F.bit_or(w).alias(w) for w in words))
            state = save_stage(union, f"{folder}/{hops}")
            remove_own_folder(spark, f"{folder}/{hops - 1}")
            reached.append(state.agg(known).first()[0])
    return reached[:-1]


def distance_summary(edges: DataFrame, sources: int = SOURCES, share: float = 0.9) -> DataFrame:
    """``(mean_distance, effective_diameter)`` over all connected pairs of distinct vertices; one row.

    The effective diameter is the number of hops within which ``share`` of the
    pairs lie, on a straight line between whole hops.  Both are null if no two
    vertices are connected.  With more vertices than ``sources`` they are
    estimates from so many sources and every vertex.
    """
    reached = neighbourhood_function(edges, sources)
    pairs = [r - reached[0] for r in reached]
    mean = diameter = None
    if pairs[-1]:
        mean = sum(h * (pairs[h] - pairs[h - 1]) for h in range(1, len(pairs))) / pairs[-1]
        wanted = share * pairs[-1]
        h = next(h for h, n in enumerate(pairs) if n >= wanted)
        diameter = h - 1 + (wanted - pairs[h - 1]) / (pairs[h] - pairs[h - 1])
    return edges.sparkSession.createDataFrame([Row(mean, diameter)], "mean_distance double, effective_diameter double")
