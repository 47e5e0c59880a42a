"""Text sinks: sorted, tab-separated result files.

Results are written as one text folder of part files whose concatenation, in
file-name order, is sorted numerically by key.  The folder must not exist yet.

Line numbers are assigned without a single-task window: rows are range
partitioned on the sort key, each range is counted, the (few) per-range counts
are turned into offsets, and each row's number is its range offset plus its
position inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmill.sources.stage import fresh_folder, save_stage


def number_lines(df: DataFrame, order_cols: list[str], line: Column,
                 stage_path: str | None = None) -> DataFrame:
    """``(line_no, line)``: ``line`` for each row, numbered from 1 in ``order_cols`` order.

    ``order_cols`` must identify a row (the sink's keys are unique), so the
    numbering is deterministic.
    """
    spark = df.sparkSession
    stage_path = stage_path or fresh_folder(spark, "lines")
    ranged = (
        df.select(*order_cols, line.alias("line"))
        .repartitionByRange(*order_cols)
        .withColumn("_range", F.spark_partition_id())
    )
    staged = save_stage(ranged, stage_path)
    sizes = staged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    # one row per range partition: a bounded table, safe to number in one task
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(*order_cols)
    return (
        staged.join(F.broadcast(offsets), "_range")
        .select(
            (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias("line_no"),
            "line",
        )
    )


def write_lines(numbered: DataFrame, path: str, single_file: bool = False) -> None:
    """Write numbered lines as text in ``line_no`` order; fails if ``path`` exists."""
    out = numbered.orderBy("line_no").select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def counts_lines(df: DataFrame, key: str, count: str, stage_path: str | None = None) -> DataFrame:
    """``(line_no, line)`` with line ``key<TAB>count`` in ascending key order."""
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(count).cast("string"))
    return number_lines(df, [key], line, stage_path)


def write_counts_text(df: DataFrame, path: str, key: str, count: str,
                      single_file: bool = False) -> DataFrame:
    """Write a histogram or sizes table as ``key<TAB>count`` lines in numeric key order.

    Returns the written lines with their 1-based line numbers.
    """
    numbered = counts_lines(df, key, count)
    write_lines(numbered, path, single_file)
    return numbered


def shortest_decimal(value: Column) -> Column:
    """A double as the shortest decimal that reads back to the same double.

    The form is Spark's: ``1.0E7`` style from 10^7 up and below 10^-3, and
    ``NaN``, ``Infinity``, ``-Infinity``.  Before Java 19 some doubles are cast
    to text with a digit too many; so the digits are rounded to ever more
    places until the result reads back.
    """
    text = value.cast("string")
    digits = F.substring_index(text, "E", 1)
    power = F.substring(text, F.length(digits) + 1, F.length(text))
    exact = digits.try_cast("decimal(38,20)")

    def rounded(places: int) -> Column:
        shorter = F.round(exact, places)
        written = F.concat(shorter.cast("string"), power)
        fits = (written.try_cast("double") == value) & ((power == "") | (F.abs(shorter) < 10))
        return F.when(fits, written)

    return F.coalesce(F.when(value == 0, text), *(rounded(k) for k in range(1, 17)), text)


def matrix_lines(matrix: DataFrame, stage_path: str | None = None) -> DataFrame:
    """``(line_no, line)`` with line ``i j<TAB>value`` in row-major order.

    Values are written by :func:`shortest_decimal`.
    """
    line = F.concat(
        F.col("i").cast("string"), F.lit(" "), F.col("j").cast("string"),
        F.lit("\t"), shortest_decimal(F.col("value")),
    )
    return number_lines(matrix, ["i", "j"], line, stage_path)


def write_matrix_text(matrix: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write a coordinate matrix as ``i j<TAB>value`` lines in row-major order."""
    numbered = matrix_lines(matrix)
    write_lines(numbered, path, single_file)
    return numbered


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
