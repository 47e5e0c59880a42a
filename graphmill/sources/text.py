"""Strict readers for the three comma-separated text formats.

Formats (no header, no quoting):

* edge list       ``src,dst[,ignored...]``
* adjacency list  ``vid[,neighbour...]``   (a lone id is an isolated vertex)
* sparse matrix   ``i,j,value[,ignored...]``

Every reader works on a DataFrame of lines - either the rows of a stored
line table (``line_id, file, line``) or ``spark.read.text`` output - and comes
in two flavours:

* **strict**: any malformed line fails the job with an error quoting it.  The
  check is a filter, which column pruning leaves alone, so a job that only uses
  ``src`` still rejects ``1,x``.
* **split**: valid lines become typed rows, malformed lines are kept aside
  unchanged in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.functions.parsing import is_integer, is_number, split_fields, to_double, to_long

EDGE = "edge list"
ADJACENCY = "adjacency list"
MATRIX = "sparse matrix"

MALFORMED_PREFIX = "malformed line"


class MalformedLineError(ValueError):
    """Raised by strict jobs when an input line does not parse."""


def _fields_col(line_col: str) -> Column:
    return split_fields(F.col(line_col))


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, ``src`` and ``dst`` to a DataFrame of edge list lines."""
    f = "_fields"
    return (
        lines.withColumn(f, _fields_col(line_col))
        .withColumn(
            "valid",
            (F.size(f) >= 2) & is_integer(F.get(f, 0)) & is_integer(F.get(f, 1)),
        )
        .withColumn("src", to_long(F.get(f, 0)))
        .withColumn("dst", to_long(F.get(f, 1)))
        .drop(f)
    )


def parse_adjacency_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, ``vid`` and ``adjacent`` to a DataFrame of adjacency list lines."""
    f = "_fields"
    return (
        lines.withColumn(f, _fields_col(line_col))
        .withColumn("valid", F.forall(f, is_integer))
        .withColumn("vid", to_long(F.get(f, 0)))
        .withColumn(
            "adjacent",
            F.transform(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))), to_long),
        )
        .drop(f)
    )


def parse_matrix_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid``, ``i``, ``j`` and ``value`` to a DataFrame of sparse matrix lines."""
    f = "_fields"
    third = F.get(f, 2)
    return (
        lines.withColumn(f, _fields_col(line_col))
        .withColumn(
            "valid",
            (F.size(f) >= 3)
            & is_integer(F.get(f, 0))
            & is_integer(F.get(f, 1))
            & is_number(F.coalesce(third, F.lit(""))),
        )
        .withColumn("i", to_long(F.get(f, 0)))
        .withColumn("j", to_long(F.get(f, 1)))
        .withColumn("value", to_double(third))
        .drop(f)
    )


_PARSERS = {EDGE: parse_edge_lines, ADJACENCY: parse_adjacency_lines, MATRIX: parse_matrix_lines}
_TYPED = {EDGE: ["src", "dst"], ADJACENCY: ["vid", "adjacent"], MATRIX: ["i", "j", "value"]}


def _guard(parsed: DataFrame, kind: str, line_col: str) -> DataFrame:
    where = F.lit("")
    if "line_id" in parsed.columns:
        where = F.concat(F.lit(" (line_id "), F.col("line_id").cast("string"), F.lit(")"))
    message = F.concat(F.lit(f"{MALFORMED_PREFIX} in {kind}"), where, F.lit(": "), F.col(line_col))
    return parsed.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message)))


def strict_rows(lines: DataFrame, kind: str, keep: list[str] | None = None,
                line_col: str = "line") -> DataFrame:
    """Typed rows of ``lines``; executing the result fails on the first malformed line.

    ``keep`` lists columns of ``lines`` to carry along (for example ``matrix``).
    """
    parsed = _PARSERS[kind](lines, line_col)
    return _guard(parsed, kind, line_col).select(*(keep or []), *_TYPED[kind])


def valid_rows(lines: DataFrame, kind: str, keep: list[str] | None = None,
               line_col: str = "line") -> DataFrame:
    """Typed rows of the valid lines only; malformed lines are left out."""
    parsed = _PARSERS[kind](lines, line_col)
    return parsed.where("valid").select(*(keep or []), *_TYPED[kind])


def invalid_lines(lines: DataFrame, kind: str, keep: list[str] | None = None,
                  line_col: str = "line") -> DataFrame:
    """The malformed lines, unchanged, with the ``keep`` columns (e.g. ``line_id``)."""
    parsed = _PARSERS[kind](lines, line_col)
    return parsed.where(~F.col("valid")).select(*(keep or []), line_col)


def split_lines(lines: DataFrame, kind: str, clean_path: str, quarantine_path: str,
                keep: list[str] | None = None, quarantine_keep: list[str] | None = None,
                line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed rows to ``clean_path`` and malformed ones to ``quarantine_path``.

    Both outputs are Parquet folders; the call fails if either exists.  Returns
    the two written tables.
    """
    spark = lines.sparkSession
    valid_rows(lines, kind, keep, line_col).write.mode("errorifexists").parquet(clean_path)
    bad_keep = quarantine_keep if quarantine_keep is not None else [
        c for c in ("line_id", "file", "matrix") if c in lines.columns
    ]
    invalid_lines(lines, kind, bad_keep, line_col).write.mode("errorifexists").parquet(
        quarantine_path
    )
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.text`` of a file or folder, with the text column named ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read edge list text files into ``(src, dst)``."""
    return strict_rows(read_lines(spark, path), EDGE)


def read_adjacency_list(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read adjacency list text files into ``(vid, adjacent)``."""
    return strict_rows(read_lines(spark, path), ADJACENCY)


def read_sparse_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Strictly read sparse matrix text files into ``(i, j, value)``."""
    return strict_rows(read_lines(spark, path), MATRIX)


def raise_malformed(error: Exception) -> None:
    """Re-raise a Spark error caused by a strict reader as :class:`MalformedLineError`."""
    text = str(error)
    if MALFORMED_PREFIX in text:
        start = text.index(MALFORMED_PREFIX)
        raise MalformedLineError(text[start:].splitlines()[0]) from error
    raise error
