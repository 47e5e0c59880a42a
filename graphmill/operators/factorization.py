"""Low-rank factorisation of a sparse matrix's stored cells with Spark ML's ALS.

Alternating least squares fits ``value[i, j] ~ u_i . v_j`` over the stored
cells only (absent cells are unknown, not zero).  ALS is distributed by Spark
ML: factor blocks are partitioned and shuffled between the row and column
solves, and it checkpoints through the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INT_SPAN = 2**31 - 1


def _shift(cells: DataFrame, col: str) -> tuple[DataFrame, int]:
    lo, hi = cells.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return cells.withColumn(f"_{col}", F.lit(0)), 0
    if hi - lo > _INT_SPAN:
        raise ValueError(f"index {col} spans more than 2^31 values; ALS ids are 32-bit")
    return cells.withColumn(f"_{col}", (F.col(col) - F.lit(lo)).cast("int")), lo


def fit_factors(cells: DataFrame, rank: int = 8, iterations: int = 15, reg: float = 0.05,
                seed: int = 7):
    """Fit ALS to finite ``(i, j, value)`` cells; returns the model and the index shifts."""
    from pyspark.ml.recommendation import ALS

    finite = cells.where(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    shifted, i0 = _shift(finite, "i")
    shifted, j0 = _shift(shifted, "j")
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="_i", itemCol="_j",
        ratingCol="value", coldStartStrategy="nan", seed=seed, checkpointInterval=5,
    )
    return als.fit(shifted), i0, j0


def factorize(cells: DataFrame, rank: int = 8, iterations: int = 15, reg: float = 0.05) -> DataFrame:
    """``(i, j, value, estimate)`` for each finite stored cell after fitting rank-``rank`` factors."""
    model, i0, j0 = fit_factors(cells, rank, iterations, reg)
    finite = cells.where(~F.isnan("value") & (F.abs("value") != F.lit(float("inf"))))
    shifted = finite.withColumn("_i", (F.col("i") - F.lit(i0)).cast("int")).withColumn(
        "_j", (F.col("j") - F.lit(j0)).cast("int")
    )
    return model.transform(shifted).select(
        "i", "j", "value", F.col("prediction").cast("double").alias("estimate")
    )


def row_factors(model, i0: int) -> DataFrame:
    """``(i, factors)``: the learned row factors."""
    return model.userFactors.select((F.col("id") + F.lit(i0)).cast("bigint").alias("i"), "features")


def column_factors(model, j0: int) -> DataFrame:
    """``(j, factors)``: the learned column factors."""
    return model.itemFactors.select((F.col("id") + F.lit(j0)).cast("bigint").alias("j"), "features")
