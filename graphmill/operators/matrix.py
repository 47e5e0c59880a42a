"""Sparse matrices in coordinate form: products, sums and profiles.

A matrix is a DataFrame ``(i, j, value)`` with no stored shape; repeated
coordinates are allowed and add up.  Only stored entries take part in a
product, so absent and zero cells stay different: a product cell exists when
at least one pair of entries meets on the inner index, even if it sums to 0.0.

The product is an equi-join on the inner index followed by a sum per cell.
One dense inner index makes the join quadratic for that key even when its
input is small, which byte-based skew detection can miss.  The join here
therefore measures the fan-out of every inner index first (a cheap
aggregation of both inputs) and splits the heaviest keys: the larger side of
a hot key is spread over several salt buckets and the smaller side is
replicated to each bucket.  What counts as hot follows from the total number
of products, so that the list of split keys, which is broadcast, has a fixed
bound at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join partial products a task should produce at most before a key is split.
PRODUCTS_PER_TASK = 5_000_000
# Tasks for each ``PRODUCTS_PER_TASK`` products, so that one has room for a key that is just not split.
TASKS_PER_SHARE = 4
# A key is split from this part of all products on.  At most so many keys can
# reach it, and they have at most twice as many buckets together, so the list of
# split keys can be broadcast whatever the size of the matrices.
SPLIT_PARTS = 10_000


def entries(matrix_entries: DataFrame, name: str) -> DataFrame:
    """``(i, j, value)``: the stored entries of one matrix with a known value."""
    return matrix_entries.where((F.col("matrix") == name) & F.col("value").isNotNull()).select(
        "i", "j", "value"
    )


def sum_cells(matrix: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """Add up the values that share a coordinate; cancelling sums give 0.0."""
    return matrix.groupBy(*keys).agg(F.sum("value").alias("value"))


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap ``i`` and ``j``; entries are kept one for one."""
    rest = [c for c in matrix.columns if c not in ("i", "j", "value")]
    return matrix.select(*rest, F.col("j").alias("i"), F.col("i").alias("j"), "value")


def inner_fanout(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``(k, m_entries, n_entries, products)`` for every key present on both sides."""
    lc = left.groupBy(F.col(left_key).alias("k")).agg(F.count(F.lit(1)).alias("m_entries"))
    rc = right.groupBy(F.col(right_key).alias("k")).agg(F.count(F.lit(1)).alias("n_entries"))
    return lc.join(rc, "k").withColumn("products", F.col("m_entries") * F.col("n_entries"))


def _salt(rows: DataFrame, split_keys: DataFrame, key: str, side: str, spread: list[str]) -> DataFrame:
    """Give each row the salt buckets it belongs to.

    On a split key, rows of the side being spread get one bucket from a hash of
    ``spread``; rows of the other side are replicated into every bucket.
    """
    salted = rows.join(F.broadcast(split_keys), rows[key] == split_keys["_k"], "left")
    spread_here = F.col("_spread") == F.lit(side)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_buckets"))
    salt = (
        F.when(F.col("_buckets").isNull(), F.array(F.lit(0).cast("bigint")))
        .when(spread_here, F.array(bucket.cast("bigint")))
        .otherwise(F.sequence(F.lit(0).cast("bigint"), (F.col("_buckets") - 1).cast("bigint")))
    )
    return salted.withColumn("_salt", F.explode(salt)).drop("_k", "_buckets", "_spread")


def skew_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_spread: list[str], right_spread: list[str],
              products_per_task: int = PRODUCTS_PER_TASK, split_parts: int = SPLIT_PARTS) -> DataFrame:
    """Inner equi-join ``left[left_key] == right[right_key]`` that splits high fan-out keys.

    ``*_spread`` name columns that vary within a key on each side and are used
    to hash rows into buckets.  The result has every column of both inputs
    except the keys plus a single key column named after ``left_key``; it is
    exactly the plain inner join.

    The number of tasks follows from the number of products: small partitions
    that Spark puts together by their bytes may hold far too many, and what is
    added up per cell in a task takes memory for each product.
    """
    fan = inner_fanout(left, right, left_key, right_key)
    total = fan.agg(F.sum(F.col("products").cast("double"))).first()[0] or 0.0
    bucket_products = max(float(products_per_task), total / split_parts)
    split_keys = (
        fan.where(F.col("products") > F.lit(bucket_products))
        .select(
            F.col("k").alias("_k"),
            F.least(
                F.ceil(F.col("products") / F.lit(bucket_products)),
                F.greatest("m_entries", "n_entries"),
            ).alias("_buckets"),
            F.when(F.col("m_entries") >= F.col("n_entries"), F.lit("l"))
            .otherwise(F.lit("r"))
            .alias("_spread"),
        )
    )
    ls = _salt(left, split_keys, left_key, "l", left_spread)
    rs = _salt(right.withColumnRenamed(right_key, "_rk"), split_keys, "_rk", "r", right_spread)
    if total > products_per_task:
        tasks = int(TASKS_PER_SHARE * total / bucket_products) + 1
        ls, rs = ls.repartition(tasks, left_key, "_salt"), rs.repartition(tasks, "_rk", "_salt")
    joined = ls.join(rs, (ls[left_key] == rs["_rk"]) & (ls["_salt"] == rs["_salt"]))
    return joined.drop("_rk", "_salt")


def partial_products(m: DataFrame, n: DataFrame, split_skew: bool = True) -> DataFrame:
    """``(i, k, j, value)``: every product of an M entry and an N entry meeting on ``k``.

    Repeated and copied entries pair as often as they occur; IEEE rules apply
    to the products (for example infinity times zero is NaN).
    """
    a = m.select("i", F.col("j").alias("k"), F.col("value").alias("a"))
    b = n.select(F.col("i").alias("k"), "j", F.col("value").alias("b"))
    if split_skew:
        joined = skew_join(a, b, "k", "k", ["i", "a"], ["j", "b"])
    else:
        joined = a.join(b, "k")
    return joined.select("i", "k", "j", (F.col("a") * F.col("b")).alias("value"))


def sparse_matmul(m: DataFrame, n: DataFrame, stage_path: str | None = None,
                  split_skew: bool = True) -> DataFrame:
    """``(i, j, value)``: the sparse product M x N over stored entries.

    Partial sums per cell run in the join's own stage before the shuffle on
    ``(i, j)``.  With ``stage_path`` the partial products are written there
    first and the sum continues from the written table.
    """
    products = partial_products(m, n, split_skew)
    if stage_path is not None:
        products.write.mode("errorifexists").parquet(stage_path)
        products = m.sparkSession.read.schema(products.schema).parquet(stage_path)
    return sum_cells(products.select("i", "j", "value"))


def elementwise_sum(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(i, j, value)``: M + N over the union of stored coordinates."""
    return sum_cells(m.select("i", "j", "value").unionByName(n.select("i", "j", "value")))


def hadamard(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(i, j, value)``: cell sums of M times cell sums of N, where both hold the cell."""
    a = sum_cells(m).withColumnRenamed("value", "a")
    b = sum_cells(n).withColumnRenamed("value", "b")
    return a.join(b, ["i", "j"]).select("i", "j", (F.col("a") * F.col("b")).alias("value"))


def line_sums(matrix: DataFrame, axis: str, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, axis, total, entries)``: sums along rows (``axis='i'``) or columns (``'j'``)."""
    keys = keys or []
    return matrix.groupBy(*keys, axis).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("entries")
    )


def row_nnz_distribution(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, cells, rows)``: how many rows hold each number of distinct stored cells."""
    keys = keys or []
    per_row = (
        matrix.select(*keys, "i", "j").distinct().groupBy(*keys, "i").agg(
            F.count(F.lit(1)).alias("cells")
        )
    )
    return per_row.groupBy(*keys, "cells").agg(F.count(F.lit(1)).alias("rows"))


def frobenius(matrix: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(*keys, cells, norm)``: distinct cells and the Frobenius norm after summing repeats."""
    keys = keys or []
    cells = sum_cells(matrix, tuple(keys) + ("i", "j"))
    return cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
    )


def trace_of_product(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(trace, pairs)``: sum of ``a * b`` over M(i, k, a), N(k, i, b), without the full product."""
    a = m.select("i", F.col("j").alias("k"), F.col("value").alias("a"))
    b = n.select(F.col("i").alias("k"), F.col("j").alias("i"), F.col("value").alias("b"))
    pairs = a.join(b, ["i", "k"])
    return pairs.agg(
        F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0.0)).alias("trace"),
        F.count(F.lit(1)).alias("pairs"),
    )


def top_cells_per_row(matrix: DataFrame, k: int = 5) -> DataFrame:
    """``(i, j, value, rank)``: per row, the ``k`` largest non-NaN cells, ties to smaller ``j``.

    The ``rank <= k`` filter over ``row_number`` lets Spark keep only ``k`` rows
    per row index on the map side before the shuffle, so a row with very many
    cells is cut down in parallel.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("i").orderBy(F.desc("value"), F.asc("j"))
    return (
        matrix.where(~F.isnan("value"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("i", "j", "value", "rank")
    )


def is_zero(value: Column) -> Column:
    """True for 0.0 and -0.0."""
    return value == F.lit(0.0)


def profile(matrix_entries: DataFrame) -> DataFrame:
    """Per matrix: rows, special values, distinct and repeated cells, index bounds."""
    per_cell = matrix_entries.groupBy("matrix", "i", "j").agg(F.count(F.lit(1)).alias("_n"))
    cells = per_cell.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("_n") >= 2, True)).alias("repeated_cells"),
    )
    v = F.col("value")
    rows = matrix_entries.groupBy("matrix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), True)).alias("null_values"),
        F.count(F.when(F.isnan(v), True)).alias("nan_values"),
        F.count(F.when(F.abs(v) == F.lit(float("inf")), True)).alias("infinite_values"),
        F.count(F.when(is_zero(v), True)).alias("zero_values"),
        F.min("i").alias("min_i"),
        F.max("i").alias("max_i"),
        F.min("j").alias("min_j"),
        F.max("j").alias("max_j"),
    )
    return rows.join(cells, "matrix").select(
        "matrix", "rows", "null_values", "nan_values", "infinite_values", "zero_values",
        "cells", "repeated_cells", "min_i", "max_i", "min_j", "max_j",
    )
