"""Sparse matrix operators against dense numpy arithmetic on small random matrices."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphmill.operators import factorization, matrix, spectrum
from graphmill.sources import sinks

SCHEMA = "i bigint, j bigint, value double"


def _random_entries(rnd, rows, cols, count, hot_col=None, hot_share=0.0):
    out = []
    for _ in range(count):
        j = hot_col if hot_col is not None and rnd.random() < hot_share else rnd.randrange(cols)
        out.append((rnd.randrange(rows), j, rnd.choice([-2.0, -0.5, 0.0, 0.25, 1.0, 3.5])))
    return out


def _dense(entries, rows, cols):
    a = np.zeros((rows, cols))
    for i, j, v in entries:
        a[i, j] += v
    return a


def _product_cells(m, n):
    """Cells of M x N that at least one pair of stored entries reaches."""
    return {(i, j) for i, k, _ in m for k2, j, _ in n if k == k2}


@pytest.mark.parametrize("split_skew", [True, False])
def test_sparse_matmul_matches_dense_product(spark, split_skew):
    rnd = random.Random(5)
    m = _random_entries(rnd, 30, 20, 200, hot_col=0, hot_share=0.3)
    n = _random_entries(rnd, 20, 25, 150, hot_col=None)
    n += [(0, j, 1.0) for j in range(25)]  # a dense inner row 0 meets the hot column of M
    mdf = spark.createDataFrame(m, SCHEMA)
    ndf = spark.createDataFrame(n, SCHEMA)
    got = {(r.i, r.j): r.value for r in matrix.sparse_matmul(mdf, ndf, split_skew=split_skew).collect()}
    want = _dense(m, 30, 20) @ _dense(n, 20, 25)
    assert set(got) == _product_cells(m, n)
    for (i, j), v in got.items():
        assert v == pytest.approx(want[i, j], abs=1e-9)


def test_skew_join_splits_hot_keys_and_stays_exact(spark):
    rnd = random.Random(9)
    left = spark.createDataFrame(
        [(0 if rnd.random() < 0.5 else rnd.randrange(50), x, float(x)) for x in range(400)], "k bigint, i bigint, a double"
    )
    right = spark.createDataFrame(
        [(0 if rnd.random() < 0.5 else rnd.randrange(50), y, float(y)) for y in range(300)], "k bigint, j bigint, b double"
    )
    split = matrix.skew_join(left, right, "k", "k", ["i"], ["j"], products_per_task=500)
    plain = left.join(right, "k")
    cols = ["k", "i", "a", "j", "b"]
    assert sorted(split.select(cols).collect()) == sorted(plain.select(cols).collect())


def test_products_follow_ieee_rules(spark):
    m = spark.createDataFrame([(0, 0, float("inf")), (1, 0, -0.0)], SCHEMA)
    n = spark.createDataFrame([(0, 0, 0.0), (0, 1, 2.0)], SCHEMA)
    got = {(r.i, r.j): r.value for r in matrix.sparse_matmul(m, n).collect()}
    assert math.isnan(got[(0, 0)])
    assert got[(0, 1)] == float("inf")
    assert got[(1, 0)] == 0.0 and got[(1, 1)] == 0.0


def test_sums_transpose_and_trace(spark):
    rnd = random.Random(2)
    m = _random_entries(rnd, 12, 12, 80)
    n = _random_entries(rnd, 12, 12, 80)
    mdf, ndf = spark.createDataFrame(m, SCHEMA), spark.createDataFrame(n, SCHEMA)
    a, b = _dense(m, 12, 12), _dense(n, 12, 12)
    got = {(r.i, r.j): r.value for r in matrix.elementwise_sum(mdf, ndf).collect()}
    for (i, j), v in got.items():
        assert v == pytest.approx(a[i, j] + b[i, j])
    t = {(r.i, r.j): r.value for r in matrix.sum_cells(matrix.transpose(mdf)).collect()}
    for (i, j), v in t.items():
        assert v == pytest.approx(a[j, i])
    trace = matrix.trace_of_product(mdf, ndf).first().trace
    assert trace == pytest.approx(np.trace(a @ b))
    norm = matrix.frobenius(mdf).first().norm
    assert norm == pytest.approx(np.linalg.norm(a))


def test_top_cells_per_row_keeps_k_largest_with_ties_to_smaller_j(spark):
    cells = [(0, j, v) for j, v in enumerate([1.0, 5.0, 5.0, float("nan"), 2.0, 7.0, 0.0])]
    cells += [(1, 0, -1.0)]
    df = spark.createDataFrame(cells, SCHEMA)
    got = [(r.i, r.j, r.rank) for r in matrix.top_cells_per_row(df, 3).orderBy("i", "rank").collect()]
    assert got == [(0, 5, 1), (0, 1, 2), (0, 2, 3), (1, 0, 1)]


def test_factorization_predicts_held_out_cells_of_a_low_rank_matrix(spark):
    rng = np.random.default_rng(4)
    u, v = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    full = u @ v.T
    cells = [(i, j, float(full[i, j])) for i in range(60) for j in range(40)]
    rnd = random.Random(1)
    rnd.shuffle(cells)
    train, test = cells[:1900], cells[1900:]
    model, i0, j0 = factorization.fit_factors(
        spark.createDataFrame(train, SCHEMA), rank=4, iterations=20, reg=0.01
    )
    held = spark.createDataFrame(test, SCHEMA)
    shifted = held.withColumn("_i", (F.col("i") - i0).cast("int")).withColumn("_j", (F.col("j") - j0).cast("int"))
    pred = model.transform(shifted).select("value", "prediction").toPandas()
    rmse = float(np.sqrt(np.nanmean((pred["value"] - pred["prediction"]) ** 2)))
    assert rmse < 0.15 * float(np.std(full))


def test_tasks_of_a_join_grow_with_its_products_not_with_its_bytes(spark):
    left = spark.createDataFrame([(x % 40, x) for x in range(400)], "k bigint, i bigint")
    right = spark.createDataFrame([(y % 40, y) for y in range(400)], "k bigint, j bigint")
    joined = matrix.skew_join(left.hint("merge"), right.hint("merge"), "k", "k", ["i"], ["j"], products_per_task=500)
    at = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in at) == 4000
    assert max(r["count"] for r in at) <= 1000


def test_skew_join_with_capped_buckets_stays_exact(spark):
    left = spark.createDataFrame([(0, x, 1.0) for x in range(50)] + [(1, 99, 2.0)], "k bigint, i bigint, a double")
    right = spark.createDataFrame([(0, y, 3.0) for y in range(40)] + [(2, 7, 1.0)], "k bigint, j bigint, b double")
    split = matrix.skew_join(left, right, "k", "k", ["i"], ["j"], products_per_task=1, split_parts=3)
    cols = ["k", "i", "a", "j", "b"]
    assert sorted(split.select(cols).collect()) == sorted(left.join(right, "k").select(cols).collect())


def test_doubles_are_written_with_the_fewest_digits(spark):
    rnd = random.Random(8)
    values = [struct.unpack("<d", rnd.randbytes(8))[0] for _ in range(3000)]
    values += [x * 10.0**k for x in (3.125, -1.1, 2.0, 9.999999999999999, 0.1 + 0.2) for k in range(-9, 24)]
    values = [v for v in values if math.isfinite(v) and abs(v) > 1e-300] + [0.0, -0.0, float("inf"), -float("inf")]
    text = [r.text for r in spark.createDataFrame([(v,) for v in values], "value double").select(
        sinks.shortest_decimal(F.col("value")).alias("text")).collect()]
    assert text[-4:] == ["0.0", "-0.0", "Infinity", "-Infinity"]
    digits = lambda t: t.lower().split("e")[0].replace(".", "").replace("-", "").strip("0")
    for v, t in zip(values[:-4], text):
        assert float(t) == v and len(digits(t)) == len(digits(repr(v))), (v, t)
    assert spark.sql("SELECT 3.125e21D AS v").select(sinks.shortest_decimal(F.col("v"))).first()[0] == "3.125E21"


@pytest.mark.parametrize("seed,shape", [(1, (30, 20)), (2, (1, 40)), (3, (25, 25))])
def test_dominant_eigenvalue(spark, seed, shape):
    rng = np.random.default_rng(seed)
    dense = rng.normal(size=shape) * (rng.random(shape) < 0.4)
    if seed == 3:  # the two largest eigenvalues differ by 1 %
        u, _ = np.linalg.qr(rng.normal(size=shape))
        dense = u * np.sqrt(np.append([100.0, 99.0], rng.random(23) * 50))
    cells = [(int(i) - 3, int(j), float(dense[i, j]) / 2) for i, j in zip(*np.nonzero(dense))] * 2
    want = np.linalg.norm(dense, 2) ** 2
    assert spectrum.dominant_eigenvalue(spark.createDataFrame(cells, SCHEMA)) == pytest.approx(want, rel=1e-3)


def test_dominant_eigenvalue_without_cells(spark):
    assert spectrum.dominant_eigenvalue(spark.createDataFrame([(1, 2, 3.0), (1, 2, -3.0)], SCHEMA)) == 0
