"""graphmill: graph and sparse-matrix analytics as Spark DataFrame jobs.

The package turns edge lists, adjacency lists and coordinate-format sparse
matrices into DataFrames and runs the classic batch analyses over them:
degree counts and histograms, minimum-label component propagation (for a fixed
number of rounds or to convergence), sparse matrix products, and a set of
validation, sketching and streaming jobs around them.

Sub-packages:

* ``functions`` - column expressions (strict text parsing, text formatting).
* ``sources``   - readers for the text and Parquet inputs, sinks and stage tables.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs that read a folder of tables and compose operators.
* ``streaming`` - Structured Streaming and incremental versions of the jobs.
"""

__version__ = "0.1.0"
