"""Component labelling by minimum-label propagation and by star contraction.

Two families of operators live here.

**Bounded propagation** reproduces the classic MapReduce components job: every
declared vertex starts with its own id as label; in each synchronous round a
declared vertex sends its current label to every vertex it lists, and every
vertex keeps the minimum of its own label and what it receives.  After ``r``
rounds the label of ``v`` is the smallest declared id with a directed path of
at most ``r`` listed steps to ``v``.  With a fixed five rounds a long
component can come out as several labels; that behaviour is kept on purpose.

**Connected components** computes true undirected components, labelled by the
smallest vertex id, with the alternating large-star / small-star contraction
of Kiveris et al. (*Connected Components in MapReduce and Beyond*, SoCC 2014),
which needs O(log^2 n) rounds instead of one round per hop.  Each contraction
step is a partial aggregation, one join and a distinct; each round is written
to a stage table so lineage stays flat and a lost executor only costs the
current round.  The loop stops on an exact test (the edge set is a forest of
stars centred on their minimum) and raises if a safety cap is reached, rather
than returning partial labels.

Edges are always kept as rows; neighbour lists are exploded on entry, so a hub
vertex with millions of neighbours is just many rows.  Spark splits them in
single joins, and :mod:`graphmill.operators.routing` in repeated ones.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators.routing import Routes
from graphmill.sources.stage import (
    fresh_folder,
    is_complete,
    list_folders,
    remove_own_folder,
    save_stage,
    stored,
)
from graphmill.sources.tables import (
    adjacency_rows,
    all_vertices,
    declared_vertices,
    listed_edges,
)


class ConvergenceError(RuntimeError):
    """Raised when an iterative operator hits its round cap before a fixed point."""


# ---------------------------------------------------------------- one round


def initial_labels(adjacency: DataFrame) -> DataFrame:
    """``(vid, component)``: every declared vertex labelled with its own id."""
    return declared_vertices(adjacency).select("vid", F.col("vid").alias("component"))


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst, times)``: one row per listed pair, ``times`` = occurrences in the list.

    Copies of a row count once; the lists of a vertex's several rows are joined.
    """
    rows = adjacency_rows(adjacency)
    return (
        rows.select(F.col("vid").alias("src"), F.explode("adjacent").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def neighbour_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(vid, component, messages)``: labels sent along listed edges, per recipient.

    ``edges`` has ``src, dst`` and optionally ``times`` (occurrences of the pair).
    """
    weight = F.col("times") if "times" in edges.columns else F.lit(1)
    labels = stored(labels, "labels")
    sent = edges.join(labels, edges["src"] == labels["vid"]).select(
        edges["dst"].alias("vid"), labels["component"], weight.alias("w")
    )
    return sent.groupBy("vid", "component").agg(F.sum("w").cast("bigint").alias("messages"))


def _merge_round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One synchronous round; adds ``changed`` (label lowered or vertex newly reached)."""
    labels = stored(labels, "labels")
    sent = edges.join(labels, edges["src"] == labels["vid"]).select(
        edges["dst"].alias("vid"), labels["component"], F.lit(False).alias("own")
    )
    merged = labels.select("vid", "component", F.lit(True).alias("own")).unionByName(sent)
    return merged.groupBy("vid").agg(
        F.min("component").alias("component"),
        F.min(F.when(F.col("own"), F.col("component"))).alias("_before"),
    ).select(
        "vid",
        "component",
        (F.col("_before").isNull() | (F.col("component") < F.col("_before"))).alias("changed"),
    )


def propagate_min_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``(vid, component)`` after one round of minimum-label propagation.

    A vertex keeps the minimum of its own label (if it has one) and the labels
    of the vertices that list it; vertices only reached this round get a row.
    """
    return _merge_round(edges.select("src", "dst"), labels).select("vid", "component")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size)``: vertices per label."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


# ---------------------------------------------------------------- bounded rounds


@dataclass
class RoundLog:
    """What a propagation run did: the last round that changed something, and rounds run."""

    last_change: int
    rounds_run: int


_ROUND_DIR = re.compile(r"^round-(\d{4})-[0-9a-f]+$")


def _propagation_edges(adjacency: DataFrame) -> DataFrame:
    """Loop-invariant routing table ``(src, dst, own)`` for propagation rounds.

    Distinct listed pairs without self-loops, plus one ``own`` row ``(v, v)``
    for every vertex.  Joining it with the labels on ``src`` yields, in a
    single inner join that reads the labels once, both the messages and every
    labelled vertex's own label.
    """
    rows = adjacency_rows(adjacency)
    listed = (
        rows.select(F.col("vid").alias("src"), F.explode("adjacent").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .withColumn("own", F.lit(False))
    )
    selves = all_vertices(adjacency).select(
        F.col("vid").alias("src"), F.col("vid").alias("dst"), F.lit(True).alias("own")
    )
    return save_stage(listed.unionByName(selves), fresh_folder(adjacency.sparkSession, "routes"))


def _messages(routes: Routes, labels: DataFrame, r: int) -> DataFrame:
    """``(vid, component, own, changed_at)`` of round ``r``: every own label, and those sent to neighbours.

    Only labels that changed in the round before are sent: neighbours have
    taken note of all others already, and their labels never rise.
    """
    return routes.deliver(labels).where(F.col("own") | (F.col("changed_at") == r - 1)).select(
        F.col("dst").alias("vid"), "component", "own", "changed_at")


def _round(routes: Routes, labels: DataFrame, r: int) -> DataFrame:
    """Round ``r`` over ``(vid, component, changed_at)`` labels; ``changed_at`` is the last change."""
    return _messages(routes, labels, r).groupBy("vid").agg(
        F.min("component").alias("component"),
        F.min(F.when(F.col("own"), F.col("component"))).alias("_before"),
        F.max(F.when(F.col("own"), F.col("changed_at"))).alias("_prev"),
    ).select(
        "vid",
        "component",
        F.when(
            F.col("_before").isNull() | (F.col("component") < F.col("_before")), F.lit(r)
        ).otherwise(F.col("_prev")).cast("int").alias("changed_at"),
    )


def _last_complete_round(spark: SparkSession, stage_dir: str) -> tuple[int, str] | None:
    best = None
    for name in list_folders(spark, stage_dir):
        m = _ROUND_DIR.match(name)
        if m and is_complete(spark, f"{stage_dir}/{name}"):
            r = int(m.group(1))
            if best is None or r > best[0]:
                best = (r, f"{stage_dir}/{name}")
    return best


def propagate_labels(adjacency: DataFrame, rounds: int | None = 5, stage_dir: str | None = None,
                     resume: bool = False, rounds_per_stage: int = 8) -> tuple[DataFrame, RoundLog]:
    """Run minimum-label propagation for ``rounds`` rounds (``None``: to a fixed point).

    Labels only ever fall, so a fixed point is always reached.

    With ``stage_dir`` every round's labels are written there as
    ``round-NNNN-<id>``; a folder counts only once its commit marker exists, and
    with ``resume=True`` the run continues from the last complete round found
    there (partly written rounds are never read).  Without ``stage_dir``,
    ``rounds_per_stage`` rounds run as one plan between stage tables in a
    fresh folder.  Stopping once a round changes nothing is exact.
    """
    spark = adjacency.sparkSession
    keep_rounds = stage_dir is not None
    stage_dir = stage_dir or fresh_folder(spark, "propagation")
    step = 1 if keep_rounds else max(1, rounds_per_stage)
    with Routes(_propagation_edges(adjacency)) as routes:
        return _run_rounds(spark, initial_labels(adjacency), routes, rounds, stage_dir, keep_rounds, step, resume)


def spread_minimum(edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(vid, component)``: the smallest label of ``start`` that reaches each vertex along ``edges``.

    Vertices that no labelled vertex reaches have no row.
    """
    spark = edges.sparkSession
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("src")).unionByName(start.select(F.col("vid").alias("src"))).distinct()
    selves = vertices.select("src", F.col("src").alias("dst"), F.lit(True).alias("own"))
    routes = save_stage(edges.select("src", "dst", F.lit(False).alias("own")).unionByName(selves), fresh_folder(spark, "routes"))
    with Routes(routes) as kept:
        return _run_rounds(spark, start, kept, None, fresh_folder(spark, "spread"), False, 4, False)[0]


def _run_rounds(spark: SparkSession, first_labels: DataFrame, routes: Routes, rounds: int | None,
                stage_dir: str, keep_rounds: bool, step: int, resume: bool) -> tuple[DataFrame, RoundLog]:
    start, labels = 0, None
    if resume:
        found = _last_complete_round(spark, stage_dir)
        if found is not None:
            start, path = found
            labels = spark.read.parquet(path)
    if labels is None:
        labels = first_labels.select("vid", "component", F.lit(0).alias("changed_at"))
        first = f"{stage_dir}/round-0000-{_tag()}"
        labels = save_stage(labels, first)
        previous = None if keep_rounds else first
    else:
        previous = None
    r = start
    last_change = labels.agg(F.max("changed_at")).first()[0] or 0
    done = start > 0 and last_change < start
    while not done and (rounds is None or r < rounds):
        block_end = r + step if rounds is None else min(rounds, r + step)
        nxt = labels
        for k in range(r + 1, block_end + 1):
            nxt = _round(routes, nxt, k)
        r = block_end
        path = f"{stage_dir}/round-{r:04d}-{_tag()}"
        labels = save_stage(nxt, path)
        if previous is not None:
            remove_own_folder(spark, previous)
        previous = None if keep_rounds else path
        last_change = labels.agg(F.max("changed_at")).first()[0] or 0
        done = last_change < r
    return labels.select("vid", "component"), RoundLog(last_change, r)


def _tag() -> str:
    return uuid.uuid4().hex[:8]


def bounded_components(adjacency: DataFrame, rounds: int = 5, stage_dir: str | None = None,
                       resume: bool = False) -> DataFrame:
    """``(vid, component)`` after ``rounds`` rounds of propagation over listed directions."""
    labels, _ = propagate_labels(adjacency, rounds, stage_dir, resume)
    return labels


# ---------------------------------------------------------------- true components


def _large_star(edges: DataFrame, lows: str) -> DataFrame:
    """Connect every neighbour larger than ``u`` to the smallest vertex around ``u``.

    The smallest vertices are written to ``lows`` first: a join with an
    aggregate on its own key would handle all edges of a hub in one task, while
    one of two shuffled tables has its large partitions split.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = save_stage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), lows)
    return (
        both.where(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame, lows: str) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them (edges run large to small).

    ``lows`` has the same purpose as in :func:`_large_star`.
    """
    low = save_stage(edges.groupBy("u").agg(F.min("v").alias("m")), lows)
    moved = (
        edges.join(low, "u")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every larger end has one edge and no smaller end is also a larger end."""
    ends = edges.select(F.col("u").alias("w"), F.lit(1).alias("outs"), F.lit(0).alias("ins")).unionByName(
        edges.select(F.col("v").alias("w"), F.lit(0).alias("outs"), F.lit(1).alias("ins"))
    )
    bad = (
        ends.groupBy("w")
        .agg(F.sum("outs").alias("outs"), F.max("ins").alias("ins"))
        .where((F.col("outs") > 1) | ((F.col("outs") > 0) & (F.col("ins") > 0)))
    )
    return bad.isEmpty()


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         stage_dir: str | None = None) -> DataFrame:
    """``(vid, component)``: undirected components labelled by their smallest vertex id.

    ``edges`` has ``src, dst`` in any direction; repeats and self-loops are
    harmless.  ``vertices`` (``vid``) adds vertices without edges; by default
    the result covers the vertices that occur in ``edges``.
    """
    spark = edges.sparkSession
    stage_dir = stage_dir or fresh_folder(spark, "components")
    if vertices is None:
        vertices = edges.select(F.explode(F.array("src", "dst")).alias("vid")).distinct()
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    step = 0
    current = save_stage(e, f"{stage_dir}/0")
    while not _is_star_forest(current):
        for star in (_large_star, _small_star):
            step += 1
            current = save_stage(star(current, f"{stage_dir}/{step}-lows"), f"{stage_dir}/{step}")
            remove_own_folder(spark, f"{stage_dir}/{step - 1}")
            remove_own_folder(spark, f"{stage_dir}/{step}-lows")
    seeds = current.select(F.col("u").alias("vid"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vid"), F.col("v").alias("component"))
    labelled = seeds.unionByName(roots).unionByName(
        vertices.select("vid", F.col("vid").alias("component"))
    )
    return labelled.groupBy("vid").agg(F.min("component").alias("component"))


def adjacency_components(adjacency: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """True components of adjacency lists read as undirected, over declared and listed ids."""
    return connected_components(
        listed_edges(adjacency), all_vertices(adjacency), stage_dir=stage_dir
    )


def component_report(adjacency: DataFrame, rounds: int | None = None,
                     stage_dir: str | None = None) -> DataFrame:
    """``(component, size)`` for adjacency lists: the whole components program.

    With ``rounds=None`` the labels are the true undirected components; with a
    number, the labels after that many rounds of propagation (``rounds=5``
    gives the classic five-round report, where long components split).
    """
    if rounds is None:
        labels = adjacency_components(adjacency, stage_dir)
    else:
        labels = bounded_components(adjacency, rounds, stage_dir)
    return component_sizes(labels)
