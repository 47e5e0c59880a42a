"""Stage tables: intermediate results written to shared storage and read back.

Iterative jobs cut their lineage by writing each round to Parquet under the
cluster's checkpoint folder (``spark.checkpoint.dir``) and continuing from the
files.  A written table survives the loss of executors, resets the optimizer's
size estimates to real file sizes, and lets a stopped job resume.

Only when the session names no checkpoint folder and runs in local mode does
this module create a private temporary folder; on a cluster it refuses, since a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def stage_root(spark: SparkSession) -> str:
    """The folder under which stage tables are written.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset and the
    master is local, a fresh temporary folder is created and registered as the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for stage tables"
        )
    root = tempfile.mkdtemp(prefix="graphmill-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under :func:`stage_root` for one run of a job."""
    return f"{stage_root(spark)}/graphmill/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds a completely written table (its commit marker is present)."""
    return path_exists(spark, f"{folder}/{SUCCESS_MARKER}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a stage folder that the calling job created earlier in the same run."""
    fs, p = _fs_path(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of a folder (empty if it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def save_stage(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and continue from the written files.

    The returned DataFrame has the same columns and types, and a plan that
    starts at the files, so lineage and optimizer estimates do not grow across
    iterations.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a stage table of its own and read back.

    For one row per key that is joined to many: Spark splits the partition of a
    hot key only if both sides of the join are shuffled for it, which an
    aggregate on the same key is not.
    """
    return save_stage(df, fresh_folder(df.sparkSession, name))


def free_shuffles(spark: SparkSession) -> None:
    """Have the files of finished shuffles deleted now, before a step that writes large ones of its own.

    Spark deletes them once the driver has collected the objects that stand for
    them, which may otherwise take until long after the job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def keep_partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys`` and kept in memory (spilling to disk).

    For the loop-invariant side of an iterative join: the state joined to it
    each round arrives hash-partitioned on the same key from the previous
    round's aggregation, so a round shuffles only the small per-vertex
    messages, never the edge table again.  Lost blocks are rebuilt from the
    (written) input, so this survives executor loss; call ``unpersist`` when
    the loop ends.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(partitions, *keys).persist(StorageLevel.MEMORY_AND_DISK)
    # Fill the cache now: an adaptive plan reports its final partitioning only
    # after it has run, and until then every join would shuffle the table again.
    kept.count()
    return kept


def read_stage(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stage table written by :func:`save_stage`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files in a folder (empty if it does not exist)."""
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
