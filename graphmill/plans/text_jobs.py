"""The three batch programs end to end, from raw text lines to sorted text results.

Inputs are line tables (``edge_lines``, ``adjacency_lines``, ``matrix_lines``:
one raw line per row).  Each program comes in a strict form, which fails on
the first malformed line and then writes nothing, and a form that sets
malformed lines aside in a quarantine table and goes on.

Strict jobs compute their (small) result into a stage table first; only if
every line parsed is the result written to the output folder, which must not
exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators import components as cc
from graphmill.operators import degree
from graphmill.operators import matrix as mx
from graphmill.plans.inputs import output_folder
from graphmill.sources import text
from graphmill.sources.sinks import counts_lines, matrix_lines, write_lines
from graphmill.sources.stage import fresh_folder, path_exists, save_stage
from graphmill.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _staged(df: DataFrame, job: str) -> DataFrame:
    """Materialise a strict result, turning a parse failure into :class:`MalformedLineError`."""
    try:
        return save_stage(df, fresh_folder(df.sparkSession, job))
    except Exception as err:
        text.raise_malformed(err)
        raise


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


# ---------------------------------------------------------------- readers


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(src, dst)`` rows of ``edge_lines``; fails on a malformed line when run."""
    return text.strict_rows(_lines(spark, data_dir, "edge_lines"), text.EDGE)


def read_adjacency_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(vid, adjacent)`` rows of ``adjacency_lines``; fails on a malformed line."""
    return text.strict_rows(_lines(spark, data_dir, "adjacency_lines"), text.ADJACENCY)


def read_sparse_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(matrix, i, j, value)`` rows of ``matrix_lines``; fails on a malformed line."""
    return text.strict_rows(_lines(spark, data_dir, "matrix_lines"), text.MATRIX, keep=["matrix"])


def _quarantine(spark: SparkSession, data_dir: str, table: str, kind: str, keep: list[str],
                out_dir: str | None) -> DataFrame:
    out = output_folder(spark, f"quarantine_{table}", out_dir)
    _, bad = text.split_lines(
        _lines(spark, data_dir, table), kind, f"{out}/clean", f"{out}/quarantine",
        keep=keep, quarantine_keep=["line_id"],
    )
    return bad.select("line_id", "line")


def quarantine_edge_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split ``edge_lines`` into typed rows and rejected lines; returns the rejected ones."""
    return _quarantine(spark, data_dir, "edge_lines", text.EDGE, ["line_id"], out_dir)


def quarantine_adjacency_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split ``adjacency_lines`` into typed rows and rejected lines; returns the rejected ones."""
    return _quarantine(spark, data_dir, "adjacency_lines", text.ADJACENCY, ["line_id"], out_dir)


def quarantine_matrix_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split ``matrix_lines`` into typed rows and rejected lines; returns the rejected ones."""
    return _quarantine(spark, data_dir, "matrix_lines", text.MATRIX, ["line_id", "matrix"], out_dir)


# ---------------------------------------------------------------- degree program


def degree_report_from_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-degree histogram of ``edge_lines``, written as sorted ``degree<TAB>count`` text."""
    out = output_folder(spark, "degree_report", out_dir)
    _refuse_existing(spark, f"{out}/text")
    edges = text.strict_rows(_lines(spark, data_dir, "edge_lines"), text.EDGE)
    hist = _staged(degree.degree_report(edges), "degree_report")
    write_lines(counts_lines(hist, "degree", "num_vertices"), f"{out}/text")
    return hist


def degree_report_skip_bad(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histogram of the valid lines of ``edge_lines``; malformed lines go to a quarantine table."""
    out = output_folder(spark, "degree_report_skip_bad", out_dir)
    lines = _lines(spark, data_dir, "edge_lines")
    clean, _ = text.split_lines(
        lines, text.EDGE, f"{out}/clean", f"{out}/quarantine", quarantine_keep=["line_id", "file"]
    )
    hist = save_stage(degree.degree_report(clean), f"{out}/histogram")
    write_lines(counts_lines(hist, "degree", "num_vertices"), f"{out}/text")
    return hist


# ---------------------------------------------------------------- components program


def component_report_five_rounds_from_text(spark: SparkSession, data_dir: str,
                                           out_dir: str | None = None,
                                           stage_dir: str | None = None) -> DataFrame:
    """Five-round component sizes of ``adjacency_lines``, each round saved, sizes as text.

    Rounds are saved under ``stage_dir`` (a fresh stage folder by default); a
    rerun with the same ``stage_dir`` resumes from the last complete round.
    """
    out = output_folder(spark, "component_report_five_rounds", out_dir)
    _refuse_existing(spark, f"{out}/text")
    stage_dir = stage_dir or fresh_folder(spark, "five_rounds")
    adj = text.strict_rows(_lines(spark, data_dir, "adjacency_lines"), text.ADJACENCY)
    try:
        labels = cc.bounded_components(adj, 5, stage_dir=stage_dir, resume=True)
    except Exception as err:
        text.raise_malformed(err)
        raise
    sizes = save_stage(cc.component_sizes(labels), fresh_folder(spark, "sizes"))
    write_lines(counts_lines(sizes, "component", "size"), f"{out}/text")
    return sizes


def component_report_from_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """True component sizes of ``adjacency_lines`` read as undirected, written as sorted text."""
    out = output_folder(spark, "component_report", out_dir)
    _refuse_existing(spark, f"{out}/text")
    adj = text.strict_rows(_lines(spark, data_dir, "adjacency_lines"), text.ADJACENCY)
    adj = _staged(adj, "adjacency_parsed")
    sizes = save_stage(cc.component_sizes(cc.adjacency_components(adj)), fresh_folder(spark, "sizes"))
    write_lines(counts_lines(sizes, "component", "size"), f"{out}/text")
    return sizes


def component_report_skip_bad(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-round component sizes of the valid lines; malformed lines are quarantined."""
    out = output_folder(spark, "component_report_skip_bad", out_dir)
    clean, _ = text.split_lines(
        _lines(spark, data_dir, "adjacency_lines"), text.ADJACENCY, f"{out}/clean",
        f"{out}/quarantine", quarantine_keep=["line_id"],
    )
    labels = cc.bounded_components(clean, 5, stage_dir=f"{out}/rounds")
    sizes = save_stage(cc.component_sizes(labels), f"{out}/sizes")
    write_lines(counts_lines(sizes, "component", "size"), f"{out}/text")
    return sizes


# ---------------------------------------------------------------- matrix program


def _operands(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    m = rows.where(F.col("matrix") == "M").select("i", "j", "value")
    n = rows.where(F.col("matrix") == "N").select("i", "j", "value")
    return m, n


def sparse_matmul_from_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M x N from ``matrix_lines``: partial products kept as a stage table, cells as text."""
    out = output_folder(spark, "sparse_matmul_text", out_dir)
    _refuse_existing(spark, f"{out}/text")
    rows = text.strict_rows(_lines(spark, data_dir, "matrix_lines"), text.MATRIX, keep=["matrix"])
    m, n = _operands(rows)
    try:
        product = mx.sparse_matmul(m, n, stage_path=fresh_folder(spark, "partial_products"))
        product = save_stage(product, fresh_folder(spark, "product"))
    except Exception as err:
        text.raise_malformed(err)
        raise
    write_lines(matrix_lines(product), f"{out}/text")
    return product


def sparse_matmul_skip_bad(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M x N from the valid lines of ``matrix_lines``; malformed lines are quarantined."""
    out = output_folder(spark, "sparse_matmul_skip_bad", out_dir)
    clean, _ = text.split_lines(
        _lines(spark, data_dir, "matrix_lines"), text.MATRIX, f"{out}/clean", f"{out}/quarantine",
        keep=["matrix"], quarantine_keep=["line_id"],
    )
    m, n = _operands(clean)
    product = save_stage(mx.sparse_matmul(m, n), f"{out}/product")
    write_lines(matrix_lines(product), f"{out}/text")
    return product
