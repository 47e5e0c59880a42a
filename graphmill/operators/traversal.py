"""Iterative traversals: breadth-first hop distances and PageRank.

Both loops keep the loop-invariant edge table partitioned on its join key and
cached, write each iteration's small state to a stage table, and decide when
to stop from the written table, so every iteration is a fixed-size plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmill.operators.components import ConvergenceError
from graphmill.operators.routing import Routes
from graphmill.sources.stage import fresh_folder, remove_own_folder, save_stage, stored


def hop_distances(edges: DataFrame, source: DataFrame, stage_dir: str | None = None,
                  symmetric: bool = False) -> DataFrame:
    """``(vid, hops)``: fewest edges from the single vertex in ``source`` (``vid``).

    ``edges`` (``src, dst``) is followed in its stored direction; pass both
    directions for an undirected graph.  Each round expands the frontier by one
    hop, removes vertices already reached, and appends the new frontier as its
    own ``hops=d`` partition; the loop stops when a round reaches no new vertex.
    With ``symmetric`` edges (each in both directions) a step leads at most one
    hop back, so a round only looks at the last two frontiers.
    """
    spark = edges.sparkSession
    stage_dir = stage_dir or fresh_folder(spark, "hops")
    adj = edges.select("src", "dst").distinct().repartition("src").persist()
    source.select("vid").write.mode("errorifexists").parquet(f"{stage_dir}/hops=0")
    frontier = spark.read.parquet(f"{stage_dir}/hops=0")
    d = 0
    while True:
        d += 1
        known = [f"{stage_dir}/hops={h}" for h in range(max(0, d - 2), d)] if symmetric else [stage_dir]
        reached = spark.read.parquet(*known).select("vid")
        nxt = (
            frontier.join(adj, frontier["vid"] == adj["src"])
            .select(F.col("dst").alias("vid"))
            .distinct()
            .join(reached, "vid", "left_anti")
        )
        path = f"{stage_dir}/hops={d}"
        nxt.write.mode("errorifexists").parquet(path)
        frontier = spark.read.parquet(path)
        if frontier.isEmpty():
            break
    adj.unpersist()
    return spark.read.parquet(stage_dir).select("vid", F.col("hops").cast("bigint"))


def _rank_step(ranks: DataFrame, routes: Routes, damping: float, teleport: float) -> DataFrame:
    """One Jacobi step ``y <- teleport + damping * P y`` reading ``ranks`` exactly once.

    ``routes`` holds every out-link ``(src, dst, p)`` plus an ``own`` row per
    vertex, so a single inner join on ``src`` yields both the shares sent to
    each destination and each vertex's previous value; several steps can then
    be chained lazily.
    """
    sent = routes.deliver(ranks).select(
        F.col("dst").alias("vid"),
        (F.col("p") * F.col("rank")).alias("inflow"),
        F.when(F.col("own"), F.col("rank")).alias("old"),
    )
    return (
        sent.groupBy("vid")
        .agg(F.sum("inflow").alias("inflow"), F.max("old").alias("old"))
        .select(
            "vid",
            (F.lit(teleport) + F.lit(damping) * F.col("inflow")).alias("rank"),
            "old",
        )
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5,
             max_iterations: int = 1000, steps_per_stage: int = 10,
             stage_dir: str | None = None) -> DataFrame:
    """``(vid, rank)``: PageRank over weighted directed edges, summing to 1.

    Each vertex ``u`` passes ``damping * rank(u)`` to its destinations in
    proportion to edge multiplicity; vertices without out-edges spread theirs
    evenly over all vertices; every vertex gets ``(1 - damping) / |V|``.

    With uniform teleport and uniform redistribution of dangling mass, the
    PageRank vector is proportional to the solution of
    ``y = damping * P y + 1/|V|`` where ``P`` only holds real out-links
    (Langville and Meyer, *Deeper Inside PageRank*, 2004).  That iteration needs
    no global sum per step, so ``steps_per_stage`` steps run as one lazy plan;
    then ``y`` is written to a stage table (cutting lineage: a lost executor
    costs at most one block) and the largest relative change of the block's
    last step is checked.  The loop stops once it is below ``tolerance`` and
    raises if ``max_iterations`` steps did not get there; ranks are ``y``
    normalised to sum 1.
    """
    spark = edges.sparkSession
    stage_dir = stage_dir or fresh_folder(spark, "pagerank")
    weights = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    out_w = stored(weights.groupBy("src").agg(F.sum("weight").alias("out_weight")), "out-weights")
    vertices = save_stage(
        edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct(),
        f"{stage_dir}/vertices",
    )
    links = (
        weights.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"), F.lit(False).alias("own"))
    )
    selves = vertices.select(
        F.col("vid").alias("src"), F.col("vid").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("own")
    )
    with Routes(save_stage(links.unionByName(selves), f"{stage_dir}/routes")) as routes:
        return _iterate_ranks(vertices, routes, damping, tolerance, max_iterations, steps_per_stage, stage_dir)


def _iterate_ranks(vertices: DataFrame, routes: Routes, damping: float, tolerance: float,
                   max_iterations: int, steps_per_stage: int, stage_dir: str) -> DataFrame:
    spark = vertices.sparkSession
    n = vertices.count()
    if n == 0:
        return vertices.select("vid", F.lit(0.0).alias("rank"))
    teleport = 1.0 / n
    ranks = vertices.select("vid", F.lit(teleport).alias("rank"))
    done_steps, previous = 0, None
    while done_steps < max_iterations:
        block = min(steps_per_stage, max_iterations - done_steps)
        y = ranks
        for _ in range(block):
            y = _rank_step(y.select("vid", "rank"), routes, damping, teleport)
        done_steps += block
        path = f"{stage_dir}/step-{done_steps:06d}"
        staged = save_stage(
            y.select("vid", "rank", (F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("change")),
            path,
        )
        if previous is not None:
            remove_own_folder(spark, previous)
        previous = path
        ranks = staged.select("vid", "rank")
        if staged.agg(F.max("change")).first()[0] < tolerance:
            total = staged.agg(F.sum("rank")).scalar()
            return staged.select("vid", (F.col("rank") / total).alias("rank"))
    raise ConvergenceError(f"PageRank not within tolerance after {max_iterations} steps")
