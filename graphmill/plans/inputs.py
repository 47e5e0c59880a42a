"""Shared input and output handling for the jobs in :mod:`graphmill.plans`.

A job reads its tables from a folder holding ``<name>.parquet`` files and, when
it writes results, writes them under an output folder.  When the caller gives
no output folder, a fresh one is made under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators.matrix import entries
from graphmill.sources.stage import fresh_folder
from graphmill.sources.tables import follow_edges, read_table


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` if given, else a new folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else fresh_folder(spark, job)


def edge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``edge_events`` log."""
    return read_table(spark, data_dir, "edge_events")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, dst)`` follow edges: one kept row per event, known destinations only."""
    return follow_edges(edge_events(spark, data_dir))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``adjacency`` table."""
    return read_table(spark, data_dir, "adjacency")


def matrices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(M, N)`` as ``(i, j, value)`` entries with known values."""
    me = read_table(spark, data_dir, "matrix_entries")
    return entries(me, "M"), entries(me, "N")


def matrix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of both matrices with known values, keeping the ``matrix`` column."""
    return read_table(spark, data_dir, "matrix_entries").where(F.col("value").isNotNull())
