"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

Each document's digest is a leaf.  Every eight consecutive digests are hashed
together into their parent, first among the documents of one language, then
among the languages, until one root is left.  A document and the siblings on
its way up are enough to compute the root again, so that a reader can tell an
altered document without the rest of the dataset.

Leaves are placed by range partitioning and grouped into aligned blocks of 512.
A block keeps each of its levels as one string of hexadecimal digests: parents
are hashes of fixed-width pieces of it, and the siblings of a digest are what
stands beside it in its piece.  The roots of the blocks are the leaves of the
next, 512 times smaller round.  No row or task holds more than one block of a
language, however many documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphmill.sources.stage import fresh_folder, save_stage

#: Digests that are hashed together, and the levels and leaves of a block.
FAN, LEVELS = 8, 3
BLOCK = FAN**LEVELS
#: Characters of a digest.
HEX = 64

#: Siblings on the way from a leaf to a root.
PATH = "array<struct<left:string,right:string>>"

#: What the leaf of a document covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each with its length in front, so that no two rows read the same.

    A value is written as its number of UTF-8 bytes, a colon and the value; a null as ``-``.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the row's place in its ``group`` from 0 on, and ``total``, the rows of the group."""
    ranged = rows.repartitionByRange("group", *order).withColumn("slice", F.spark_partition_id())
    ranged = save_stage(ranged, fresh_folder(rows.sparkSession, "manifest-leaves"))
    whole = Window.partitionBy("group")
    sizes = ranged.groupBy("group", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "group", "slice", F.sum("n").over(whole).alias("total"),
        (F.sum("n").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("first"))
    place = F.row_number().over(Window.partitionBy("group", "slice").orderBy(*order)) - 1
    return ranged.withColumn("place", place).join(sizes, ["group", "slice"]).withColumn("at", F.col("first") + F.col("place"))


def _piece(level: Column, at: Column) -> Column:
    """The digests that are hashed together with the one at ``at`` of a level, itself included."""
    return F.substring(level, (F.floor(at / FAN) * FAN * HEX + 1).cast("int"), F.lit(FAN * HEX))


def _parents(level: Column) -> Column:
    """The level above: one digest for each piece of ``level``."""
    pieces = F.sequence(F.lit(0), F.ceil(F.length(level) / (FAN * HEX)).cast("int") - 1)
    return F.array_join(F.transform(pieces, lambda i: F.sha2(_piece(level, i * FAN), 256)), "")


def _siblings(levels: Column, at: Column) -> Column:
    """For each level of a block, the digests left and right of the way up from place ``at``."""

    def beside(level: Column, height: Column) -> Column:
        own = F.floor(at / F.pow(F.lit(FAN), height)).cast("int")
        piece, skip = _piece(level, own), own % FAN * HEX
        return F.struct(F.substring(piece, F.lit(1), skip).alias("left"),
                        F.substring(piece, skip + HEX + 1, F.lit(FAN * HEX)).alias("right"))

    return F.transform(levels, beside)


def _climb(nodes: DataFrame) -> DataFrame:
    """``group, at, keep, root, path`` for each ``group, at, total, node, keep``.

    ``root`` is the root of the group, ``path`` the siblings from the node up to it.
    """
    blocks = nodes.groupBy("group", "total", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "node", "keep"))).alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join("nodes.node", ""))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))
    levels = F.array(*(f"level{k}" for k in range(LEVELS + 1)))
    # a group that fits into one block ends where a single digest is left
    height = F.lit(LEVELS)
    for k in reversed(range(LEVELS)):
        height = F.when(F.col("total") <= FAN**k, k).otherwise(height)
    blocks = save_stage(
        blocks.select("group", "total", "block", F.col("nodes.keep").alias("keep"), F.slice(levels, F.lit(1), height).alias("levels"),
                      F.element_at(levels, height + 1).alias("top")),
        fresh_folder(nodes.sparkSession, "manifest-blocks"))
    above = blocks.select("group", "block", F.col("top").alias("root"), F.array().cast(PATH).alias("above"))
    tall = blocks.where(F.col("total") > BLOCK)
    if not tall.isEmpty():
        higher = _climb(tall.select("group", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                                    F.col("top").alias("node"), F.lit(None).cast("string").alias("keep")))
        above = above.join(blocks.where(F.col("total") <= BLOCK), ["group", "block"], "left_semi").unionByName(
            higher.select("group", F.col("at").alias("block"), "root", F.col("path").alias("above")))
    placed = blocks.join(above, ["group", "block"]).select("*", F.posexplode("keep").alias("place", "kept"))
    return placed.select("group", (F.col("block") * BLOCK + F.col("place")).alias("at"), F.col("kept").alias("keep"), "root",
                         F.concat(_siblings(F.col("levels"), F.col("place")), "above").alias("path"))


def prove(documents: DataFrame, *also: str) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` of each document, and the columns ``also``.

    ``subroot`` is the root of the document's language, ``root`` that of the
    dataset.  ``path`` lists the digests left and right of the way from the
    leaf to the root, level by level.  Within a language leaves are in order of
    ``doc_id``, a null first; languages are in order of their UTF-8 bytes, a
    null first and apart from an empty one.  Rows that repeat an id are next to
    each other, copies of a row are leaves of their own, and other columns do
    not matter.  An empty table has no roots and gives no rows.
    """
    group = F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit("="), "lang"))
    leaves = documents.select(group.alias("group"), "doc_id", leaf_digest(*FIELDS).alias("node"),
                              F.struct("doc_id", leaf_digest(*FIELDS).alias("leaf"), *also).alias("keep"))
    lower = _climb(_numbered(leaves, "doc_id", "node"))
    subroots = lower.where("at = 0").select(F.lit("").alias("group"), F.col("group").alias("keep"), F.col("root").alias("node"))
    upper = _climb(_numbered(subroots, "keep")).select(F.col("keep").alias("group"), F.col("root").alias("top"), F.col("path").alias("above"))
    return lower.join(upper, "group").select("keep.*", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                             F.concat("path", "above").alias("path"))


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to with the siblings of ``path``; the dataset's root if the leaf is unaltered."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


def path_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
