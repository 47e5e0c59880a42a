"""Readers for the columnar inputs and the rules that turn them into graphs.

Two stored forms feed most jobs:

* an **edge event log** (``event_id, src, dst, event_time, loaded_at``) where an
  event may be delivered more than once; the kept copy of an event is its row
  with the earliest ``loaded_at``, and rows equal in ``event_id`` and
  ``loaded_at`` are exact copies;
* **adjacency lists** (``vid, adjacent``) where a vertex may have several rows,
  rows may be re-exported copies, lists may be null and elements may be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


# ---------------------------------------------------------------- edge events


def kept_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the columns of its earliest-loaded row.

    A single hash aggregation with map-side partial aggregation, so repeated
    deliveries are combined before the shuffle on ``event_id``; a hot ``src``
    does not matter here because the key is the event.
    """
    return events.groupBy("event_id").agg(
        F.min_by("src", "loaded_at").alias("src"),
        F.min_by("dst", "loaded_at").alias("dst"),
        F.min_by("event_time", "loaded_at").alias("event_time"),
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def follow_edges(events: DataFrame, with_time: bool = False) -> DataFrame:
    """Directed edges ``(src, dst)`` of the event log: kept events with a known ``dst``.

    Repeated follows under new event ids stay separate edges, and self-loops
    are kept.
    """
    cols = ["src", "dst"] + (["event_id", "event_time", "loaded_at"] if with_time else [])
    return kept_events(events).where(F.col("dst").isNotNull()).select(*cols)


def edge_multiplicity(edges: DataFrame, weight: str = "times") -> DataFrame:
    """``(src, dst, times)``: how often each directed pair occurs."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias(weight))


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected pairs ``(u, v)`` with ``u < v``; direction, repeats and loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("u"),
            F.greatest("src", "dst").alias("v"),
        )
        .distinct()
    )


# ---------------------------------------------------------------- adjacency


def adjacency_rows(adjacency: DataFrame) -> DataFrame:
    """Adjacency rows with re-exported copies removed and lists cleaned.

    Rows equal in ``vid`` and ``adjacent`` count once (compared as stored); then a
    null list becomes empty and null elements are dropped.  A vertex may still
    have several rows, whose lists together form its list.
    """
    return (
        adjacency.select("vid", "adjacent")
        .dropDuplicates(["vid", "adjacent"])
        .select(
            "vid",
            F.filter(
                F.coalesce(F.col("adjacent"), F.array().cast("array<bigint>")),
                lambda x: x.isNotNull(),
            ).alias("adjacent"),
        )
    )


def listed_edges(adjacency: DataFrame) -> DataFrame:
    """``(src, dst)``: one row per listed neighbour occurrence, repeats kept."""
    return adjacency_rows(adjacency).select(
        F.col("vid").alias("src"), F.explode("adjacent").alias("dst")
    )


def declared_vertices(adjacency: DataFrame) -> DataFrame:
    """``(vid)``: the ids that have an adjacency row of their own."""
    return adjacency.select("vid").distinct()


def all_vertices(adjacency: DataFrame) -> DataFrame:
    """``(vid)``: declared ids plus every listed id."""
    listed = listed_edges(adjacency).select(F.col("dst").alias("vid"))
    return adjacency.select("vid").unionByName(listed).distinct()


def undirected_listed_edges(adjacency: DataFrame) -> DataFrame:
    """Every listed neighbour as an undirected edge ``(src, dst)``, in both directions.

    Self-loops are dropped: they never join two vertices.
    """
    e = listed_edges(adjacency).where(F.col("src") != F.col("dst")).distinct()
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
