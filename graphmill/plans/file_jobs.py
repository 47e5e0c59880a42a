"""The three classic programs from text files to text files.

Each takes the paths of its input files or folders and of a new output folder,
and returns the rows as read back from the written text.  A malformed input
line stops the job, which quotes it, before anything is written to the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators import components as cc
from graphmill.operators import degree
from graphmill.operators import matrix as mx
from graphmill.sources import text
from graphmill.sources.sinks import counts_lines, matrix_lines, write_lines
from graphmill.sources.stage import fresh_folder, path_exists, save_stage


def _result(spark: SparkSession, out: str, make, lines) -> DataFrame:
    """Compute the whole result with ``make`` before its ``lines`` are written; returns the lines read back."""
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    try:
        rows = save_stage(make(), fresh_folder(spark, "file-job"))
    except Exception as err:
        text.raise_malformed(err)
        raise
    write_lines(lines(rows), out)
    return spark.read.text(out)


def _counts(written: DataFrame, key: str, count: str) -> DataFrame:
    field = F.split("value", "\t")
    return written.select(field[0].cast("bigint").alias(key), field[1].cast("bigint").alias(count))


def degree_file(spark: SparkSession, edges: str, out: str) -> DataFrame:
    """``(degree, num_vertices)`` of an edge list, written as sorted ``degree<TAB>num_vertices`` lines."""
    return _counts(_result(spark, out, lambda: degree.degree_report(text.read_edge_list(spark, edges)),
                           lambda rows: counts_lines(rows, "degree", "num_vertices")), "degree", "num_vertices")


def components_file(spark: SparkSession, adjacency: str, out: str, work: str) -> DataFrame:
    """``(component, size)`` after five label rounds, written as sorted lines; each round is kept under ``work``."""
    return _counts(_result(
        spark, out,
        lambda: cc.component_sizes(cc.bounded_components(text.read_adjacency_list(spark, adjacency), 5, stage_dir=f"{work}/rounds")),
        lambda rows: counts_lines(rows, "component", "size")), "component", "size")


def matmul_file(spark: SparkSession, m: str, n: str, out: str, work: str) -> DataFrame:
    """``(i, j, value)`` of M x N, written as ``i j<TAB>value`` lines; the partial products are kept under ``work``."""
    written = _result(
        spark, out,
        lambda: mx.sparse_matmul(text.read_sparse_matrix(spark, m), text.read_sparse_matrix(spark, n), stage_path=f"{work}/products"),
        matrix_lines)
    field = F.split("value", "[ \t]")
    return written.select(field[0].cast("bigint").alias("i"), field[1].cast("bigint").alias("j"), field[2].cast("double").alias("value"))
