"""Jobs over the two stored sparse matrices (``matrix_entries``): M is ``'M'``, N is ``'N'``.

Entries with a null value are unknown and left out; every other entry counts,
repeated coordinates and exact copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.operators import matrix as mx
from graphmill.plans.inputs import matrices, matrix_entries, output_folder
from graphmill.sources.sinks import matrix_lines, write_lines, write_parquet
from graphmill.sources.stage import stored
from graphmill.sources.tables import read_table

# The two operands as SQL.
MATRIX_CTE = """
WITH m AS (SELECT i, j, value FROM matrix_entries WHERE matrix = 'M' AND value IS NOT NULL),
n AS (SELECT i, j, value FROM matrix_entries WHERE matrix = 'N' AND value IS NOT NULL),
e AS (SELECT matrix, i, j, value FROM matrix_entries WHERE value IS NOT NULL)
"""

PRODUCT_SQL = MATRIX_CTE + """
, c AS (SELECT m.i, n.j, sum(m.value * n.value) AS value FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
"""


def partial_products(spark: SparkSession, data_dir: str, stage_path: str | None = None) -> DataFrame:
    """Every product of an M entry with an N entry on the same inner index.

    With ``stage_path`` the products are kept there as a Parquet table.
    """
    m, n = matrices(spark, data_dir)
    products = mx.partial_products(m, n)
    if stage_path is not None:
        return write_parquet(products, stage_path)
    return products


PARTIAL_PRODUCTS_SQL = MATRIX_CTE + """
SELECT m.i, m.j AS k, n.j, m.value * n.value AS value FROM m JOIN n ON m.j = n.i
"""


def sum_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matrix, the sum of the entries at each coordinate."""
    return mx.sum_cells(matrix_entries(spark, data_dir), ("matrix", "i", "j"))


SUM_CELLS_SQL = MATRIX_CTE + "SELECT matrix, i, j, sum(value) AS value FROM e GROUP BY matrix, i, j"


def sparse_matmul(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M x N, written as a Parquet table."""
    out = output_folder(spark, "sparse_matmul", out_dir)
    m, n = matrices(spark, data_dir)
    return write_parquet(mx.sparse_matmul(m, n), f"{out}/product")


SPARSE_MATMUL_SQL = PRODUCT_SQL + "SELECT i, j, value FROM c"


def write_matrix_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """M x N as numbered ``i j<TAB>value`` lines, also written as one text folder."""
    out = output_folder(spark, "matrix_text", out_dir)
    m, n = matrices(spark, data_dir)
    lines = matrix_lines(mx.sparse_matmul(m, n))
    write_lines(lines, f"{out}/text")
    return lines


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix transposed, entry for entry."""
    return mx.transpose(matrix_entries(spark, data_dir).select("matrix", "i", "j", "value"))


MATRIX_TRANSPOSE_SQL = MATRIX_CTE + "SELECT matrix, j AS i, i AS j, value FROM e"


def matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """M + N over the union of coordinates."""
    m, n = matrices(spark, data_dir)
    return mx.elementwise_sum(m, n)


MATRIX_SUM_SQL = MATRIX_CTE + """
SELECT i, j, sum(value) AS value FROM (SELECT * FROM m UNION ALL SELECT * FROM n) t GROUP BY i, j
"""


def hadamard_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elementwise product on coordinates held by both."""
    m, n = matrices(spark, data_dir)
    return mx.hadamard(m, n)


HADAMARD_PRODUCT_SQL = MATRIX_CTE + """
, a AS (SELECT i, j, sum(value) AS v FROM m GROUP BY i, j),
b AS (SELECT i, j, sum(value) AS v FROM n GROUP BY i, j)
SELECT a.i, a.j, a.v * b.v AS value FROM a JOIN b ON a.i = b.i AND a.j = b.j
"""


def matrix_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row sums and entry counts of each matrix."""
    return mx.line_sums(matrix_entries(spark, data_dir), "i", ["matrix"])


MATRIX_ROW_SUMS_SQL = MATRIX_CTE + """
SELECT matrix, i, sum(value) AS total, count(*) AS entries FROM e GROUP BY matrix, i
"""


def matrix_col_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column sums and entry counts of each matrix."""
    return mx.line_sums(matrix_entries(spark, data_dir), "j", ["matrix"])


MATRIX_COL_SUMS_SQL = MATRIX_CTE + """
SELECT matrix, j, sum(value) AS total, count(*) AS entries FROM e GROUP BY matrix, j
"""


def matrix_row_nnz_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each matrix hold each number of distinct cells."""
    return mx.row_nnz_distribution(matrix_entries(spark, data_dir), ["matrix"])


MATRIX_ROW_NNZ_DISTRIBUTION_SQL = MATRIX_CTE + """
SELECT matrix, cells, count(*) AS rows FROM (
  SELECT matrix, i, count(DISTINCT j) AS cells FROM e GROUP BY matrix, i) t
GROUP BY matrix, cells
"""


def matrix_frobenius_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cells and Frobenius norm of each matrix."""
    return mx.frobenius(matrix_entries(spark, data_dir), ["matrix"])


MATRIX_FROBENIUS_NORM_SQL = MATRIX_CTE + """
SELECT matrix, count(*) AS cells, sqrt(sum(v * v)) AS norm FROM (
  SELECT matrix, i, j, sum(value) AS v FROM e GROUP BY matrix, i, j) t
GROUP BY matrix
"""


def matrix_chain_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """(M x N) x N^T, feeding the first product's cells into the second."""
    m, n = matrices(spark, data_dir)
    p = stored(mx.sparse_matmul(m, n), "first-product")  # the second product reads it several times
    r = mx.sparse_matmul(p, mx.transpose(n))
    return r.select("i", F.col("j").alias("l"), "value")


MATRIX_CHAIN_PRODUCT_SQL = PRODUCT_SQL + """
SELECT c.i, n.i AS l, sum(c.value * n.value) AS value FROM c JOIN n ON c.j = n.j GROUP BY c.i, n.i
"""


def product_top_cells(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per row of M x N, the ``k`` largest cells."""
    m, n = matrices(spark, data_dir)
    return mx.top_cells_per_row(mx.sparse_matmul(m, n), k)


PRODUCT_TOP_CELLS_SQL = PRODUCT_SQL + """
SELECT i, j, value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT i, j, value, row_number() OVER (PARTITION BY i ORDER BY value DESC, j) AS rank
  FROM c WHERE NOT isnan(value)) t
WHERE rank <= 5
"""


def product_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace of M x N and the number of pairs on its diagonal."""
    m, n = matrices(spark, data_dir)
    return mx.trace_of_product(m, n)


PRODUCT_TRACE_SQL = MATRIX_CTE + """
SELECT coalesce(sum(m.value * n.value), 0.0) AS trace, count(*) AS pairs
FROM m JOIN n ON m.j = n.i AND m.i = n.j
"""


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape bounds, repeats and special values of each stored matrix."""
    return mx.profile(read_table(spark, data_dir, "matrix_entries"))


MATRIX_PROFILE_SQL = """
WITH c AS (SELECT matrix, i, j, count(*) AS n FROM matrix_entries GROUP BY matrix, i, j),
cs AS (SELECT matrix, count(*) AS cells, count(*) FILTER (WHERE n >= 2) AS repeated_cells
       FROM c GROUP BY matrix)
SELECT r.matrix, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(value)) AS nan_values,
       count(*) FILTER (WHERE isinf(value)) AS infinite_values,
       count(*) FILTER (WHERE value = 0.0) AS zero_values,
       any_value(cs.cells) AS cells, any_value(cs.repeated_cells) AS repeated_cells,
       min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j
FROM matrix_entries r JOIN cs ON r.matrix = cs.matrix GROUP BY r.matrix
"""


def inner_index_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inner index, the entries on each side and the products the join will create."""
    m, n = matrices(spark, data_dir)
    return mx.inner_fanout(m, n, "j", "i")


INNER_INDEX_FANOUT_SQL = MATRIX_CTE + """
, a AS (SELECT j AS k, count(*) AS m_entries FROM m GROUP BY j),
b AS (SELECT i AS k, count(*) AS n_entries FROM n GROUP BY i)
SELECT a.k, m_entries, n_entries, m_entries * n_entries AS products FROM a JOIN b ON a.k = b.k
"""


def matrix_factorization(spark: SparkSession, data_dir: str, rank: int = 8) -> DataFrame:
    """Low-rank factors of M's finite cells; returns each cell with its reconstruction."""
    from graphmill.operators.factorization import factorize

    m, _ = matrices(spark, data_dir)
    return factorize(mx.sum_cells(m), rank=rank)
