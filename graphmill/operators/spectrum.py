"""The largest eigenvalue of M × Mᵀ, by sparse products with a vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmill.operators.components import ConvergenceError
from graphmill.operators.matrix import sum_cells
from graphmill.sources.stage import fresh_folder, save_stage, stored


def _total(df: DataFrame, value: Column) -> float:
    return df.agg(F.sum(value)).first()[0] or 0.0


def dominant_eigenvalue(matrix: DataFrame, tolerance: float = 1e-4, max_steps: int = 500) -> float:
    """The largest eigenvalue of M × Mᵀ for ``matrix`` (``i, j, value``, finite; repeats add up).

    Lanczos steps: each multiplies the last vector by Mᵀ and M and takes out its
    parts along the last two, which leaves a small tridiagonal matrix with
    nearly the same largest eigenvalue.  Unlike with plain power iteration, two
    close eigenvalues do not slow this down much.  It ends when the residual
    bound of the estimate is within ``tolerance`` of it and the estimate has
    settled, and fails after ``max_steps``.  Without a non-zero cell the result
    is 0.
    """
    folder = fresh_folder(matrix.sparkSession, "eigenvalue")
    cells = stored(sum_cells(matrix).where(F.col("value") != 0), "cells")
    start = cells.select("i").distinct().select("i", (F.xxhash64("i") / 2.0**63).alias("x"), F.lit(0.0).alias("before"))
    vector = save_stage(start, f"{folder}/0")
    length = _total(vector, F.col("x") * F.col("x")) ** 0.5
    if not length:
        return 0.0
    vector = vector.withColumn("x", F.col("x") / length)
    diagonal, beside, estimate = [], [], 0.0
    for step in range(1, max_steps + 1):
        across = cells.join(vector.select("i", "x"), "i").groupBy("j").agg(F.sum(F.col("value") * F.col("x")).alias("y"))
        zero = F.lit(0.0)
        product = cells.join(stored(across, "across"), "j").select("i", (F.col("value") * F.col("y")).alias("next"), zero.alias("x"), zero.alias("before"))
        product = product.unionByName(vector.select("i", zero.alias("next"), "x", "before"))
        product = save_stage(product.groupBy("i").agg(*(F.sum(c).alias(c) for c in ("next", "x", "before"))), f"{folder}/{step}")
        diagonal.append(_total(product, F.col("next") * F.col("x")))
        rest = F.col("next") - F.col("x") * diagonal[-1] - F.col("before") * (beside[-1] if beside else 0.0)
        length = _total(product, rest * rest) ** 0.5
        values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))
        last, estimate = estimate, float(values[-1])
        if length * abs(vectors[-1, -1]) <= tolerance * estimate and (
                estimate - last <= tolerance * estimate / 10 or length <= 1e-12 * estimate):
            return estimate
        beside.append(length)
        vector = product.select("i", (rest / length).alias("x"), F.col("x").alias("before"))
    raise ConvergenceError(f"the largest eigenvalue did not settle within {max_steps} steps")
