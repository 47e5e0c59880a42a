"""Link documents whose word shingles overlap: a sparse product of documents by shingles.

The overlap of all pairs of documents is the product of their incidence matrix
with its transpose.  Only the part that can matter is computed:

* Documents with equal shingle sets are one row of the matrix.
* Of each row only the rarest columns enter, enough of them that any two linked
  documents still meet in ``need`` of them.  Rare columns come first, so that a
  passage that many documents quote is in hardly any row's part.

Rows that meet in a column are gathered in *families*, each named after one
row, and a family's product is computed with whole sets, in blocks of bounded
size that are spread over all tasks.  Columns of near copies mostly agree on
the row they name, so a document is in few families.  A block only returns
which of its rows belong together, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from graphmill.llm.words import Words, blocks, mix, shingle_sets
from graphmill.operators.components import connected_components
from graphmill.sources.stage import fresh_folder, remove_own_folder, save_stage, stored
from graphmill.sources.tables import read_table

WORDS = 5
#: Shingles that are counted together before the frequent ones are passed on.
COUNTED = 1 << 22
#: A shingle is frequent from this part of all shingles on, so that there are at most as many.
FREQUENT = 1 << 21
#: Pairs that a block compares, for each entry of the matrix in an average partition.
PAIRS_PER_ENTRY = 4
#: Rows of a block, at least and at most, and its shingles.
BLOCK_ROWS = 32, 4096
BLOCK_SHINGLES = 1 << 21
#: Cells of the part of a block that is multiplied at a time.
CELLS = 1 << 22


def _columns_of(size):
    """How many of its rarest columns a row enters: a linked row has ``1 + size // 16`` of them too, or more."""
    return size - (3 * size + 3) // 4 + 1 + size // 16


def frequent_shingles(documents: DataFrame) -> np.ndarray:
    """Hashes of the frequent shingles, the most frequent last; at most ``FREQUENT``."""
    schema = pa.schema([("shingle", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            value, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= COUNTED // FREQUENT
            return pa.RecordBatch.from_arrays([
                pa.array([None, *value[often].view(np.int64)], pa.int64()), pa.array([size, *n[often]], pa.int64())], schema=schema)

        for batch in batches:
            for texts in blocks(batch.column("text")):
                held.append(shingle_sets(Words(texts, lower=True), WORDS)[1])
                size += len(held[-1])
                if size >= COUNTED:
                    yield counted()
                    held, size = [], 0
        if size:
            yield counted()

    counts = save_stage(documents.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(
        F.sum("n").alias("n")), fresh_folder(documents.sparkSession, "shingle-counts"))
    total = counts.where("shingle is null").agg(F.sum("n")).first()[0] or 0
    often = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= total / FREQUENT)).toArrow()
    order = np.lexsort((often.column("shingle"), often.column("n")))
    return often.column("shingle").to_numpy()[order].view(np.uint64)


def _incidence(text: Column, frequent: np.ndarray) -> Column:
    """``(size, digest, other, columns)``: a text's set by size and two digests, and its rarest columns."""
    by_hash = np.argsort(frequent)
    known = frequent[by_hash]
    kind = pa.struct([("size", pa.int64()), ("digest", pa.int64()), ("other", pa.int64()), ("columns", pa.list_(pa.int64()))])

    def rows(texts: pa.Array) -> pa.Array:
        row, value = shingle_sets(Words(texts, lower=True), WORDS)
        size = np.bincount(row, minlength=len(texts))
        ends = np.concatenate([[0], np.cumsum(size)])

        def digest(of: np.ndarray) -> pa.Array:  # sums wrap around, so the order of a set doesn't matter
            return pa.array(np.diff(np.concatenate([[np.uint64(0)], np.cumsum(of, dtype=np.uint64)])[ends]).view(np.int64))

        rank = np.zeros(len(value), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, value), len(known) - 1)
            rank = np.where(known[at] == value, by_hash[at] + 1, 0)
        order = np.argsort(row * (len(known) + 1) + rank, kind="stable")
        chosen = np.minimum(_columns_of(size), size)
        first = np.arange(len(value)) - ends[row] < chosen[row]
        columns = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(chosen)]), pa.int32()),
                                           pa.array(value[order][first].view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(size), digest(mix(value)), digest(mix(~value)), columns], fields=list(kind))

    @F.arrow_udf("struct<size bigint, digest bigint, other bigint, columns array<bigint>>")
    def incidence(texts: pa.Array) -> pa.Array:
        parts = [rows(t) for t in blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return incidence.asNondeterministic()(text)


def together(texts: pa.Array) -> np.ndarray:
    """For each text the first one that it can be reached from over links, by comparing all pairs."""
    parts, before = [], 0
    for t in blocks(texts):
        row, value = shingle_sets(Words(t, lower=True), WORDS)
        parts.append((row + before, value))
        before += len(t)
    row, value = (np.concatenate(x) for x in zip(*parts))
    n = len(texts)
    size = np.bincount(row, minlength=n)
    _, column, often = np.unique(value, return_inverse=True, return_counts=True)
    shared = often > 1
    place = np.cumsum(shared) - 1
    met = shared[column]
    row, column = row[met], place[column[met]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap, width = np.zeros((n, n), np.float32), max(CELLS // n, 1)  # counts are exact below 2**24
    for begin in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((n, width), np.float32)
        part[row[low:high], column[low:high] - begin] = 1
        overlap += part @ part.T
    a, b = np.nonzero((100 * overlap >= 75 * (size[:, None] + size - overlap)) & (size > 0))
    first = np.arange(n)
    while True:
        smaller = first.copy()
        np.minimum.at(smaller, first[a], first[b])
        smaller = smaller[smaller[first]]
        if (smaller == first).all():
            return first
        first = smaller


def _entries(rows: DataFrame) -> DataFrame:
    """``(column, id, size, alone)`` of the matrix, without columns of one row and rows that share too few.

    ``alone`` is the part of a row's columns that no other row entered.  A
    column has no more entries than there are near copies of one text, each of
    which spreads over a third of its shingles, so no column is a large part.
    """
    spark = rows.sparkSession
    entries = rows.select("id", F.explode("columns").alias("column"))
    met = save_stage(entries.withColumn("n", F.count("*").over(Window.partitionBy("column"))).where("n > 1").select("column", "id"),
                     fresh_folder(spark, "shared-columns"))
    # a linked row may be a quarter smaller, and then enters fewer columns
    enough = save_stage(
        met.groupBy("id").agg(F.count("*").alias("shared")).join(
            rows.select("id", "size", F.size("columns").alias("entered")), "id").where("shared >= 1 + 3 * size div 64")
        .select("id", "size", (1 - F.col("shared") / F.col("entered")).alias("alone")), fresh_folder(spark, "sharing-rows"))
    return save_stage(met.join(enough, "id"), fresh_folder(spark, "entries"))


def _families(entries: DataFrame) -> DataFrame:
    """``(id, size, family)``: any two rows that share a column are in a family together.

    A column names the row that has the largest part of its columns in common
    with others: the text that copies were made from, if it is there.  Each row
    is in the family that most of its columns name.  Only where the rows of a
    column are in different families by that, all of them are also in the one
    that the column names.
    """
    spark = entries.sparkSession
    names = stored(entries.groupBy("column").agg(F.min_by("id", F.struct("alone", "id")).alias("named")), "column-names")
    named = stored(entries.join(names, "column").select("column", "id", "size", "named"), "named-columns")
    main = stored(named.groupBy("id", "size", "named").agg(F.count("*").alias("n")).groupBy("id", "size").agg(
        F.max_by("named", F.struct("n", "named")).alias("family")), "main-families")
    split = stored(named.join(main.select("id", "family"), "id").groupBy("column").agg(
        F.min("family").alias("low"), F.max("family").alias("high")).where("low != high").select("column"), "split-columns")
    others = named.join(split, "column", "left_semi").select("id", "size", F.col("named").alias("family"))
    return save_stage(main.unionByName(others).distinct(), fresh_folder(spark, "families"))


def _block_rows(entries: DataFrame) -> int:
    """How many rows a block may have: the larger the matrix, the larger the blocks that still leave tasks even."""
    share = entries.count() / int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    least, most = BLOCK_ROWS
    return min(max(int((2 * PAIRS_PER_ENTRY * share) ** 0.5), least), most)


def _blocks(families: DataFrame, block_rows: int) -> DataFrame:
    """``(id, family, block)``: families in blocks of bounded size, so that any two rows of one meet in a block.

    A large family is dealt out in pieces of half a block, and each two pieces are a block.
    """
    full = F.greatest(F.count("*") / block_rows, F.sum("size") / BLOCK_SHINGLES)
    pieces = stored(families.groupBy("family").agg(F.count("*").alias("rows"), full.alias("full")).where("rows > 1").select(
        "family", F.when(F.col("full") <= 1, 1).otherwise(F.ceil(2 * F.col("full"))).cast("bigint").alias("pieces")), "pieces")
    own = F.pmod(F.xxhash64("id"), "pieces")
    other = F.explode(F.expr("if(pieces = 1, array(0L), filter(sequence(0L, pieces - 1), p -> p != own))"))
    return families.join(pieces, "family").withColumn("own", own).withColumn("other", other).select(
        "id", "family", (F.least("own", "other") * F.col("pieces") + F.greatest("own", "other")).alias("block"))


def _components(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """``(vid, component)`` of all rows that are linked with another one."""
    placed = stored(_blocks(_families(entries), _block_rows(entries)), "blocks")
    texts = stored(documents.join(placed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]).select(F.col("doc_id").alias("id"), "text"), "texts-to-compare")

    def links(block: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        first = together(block.column("text").combine_chunks())
        linked = first != np.arange(len(first))
        return pa.table({"src": ids[linked], "dst": ids[first[linked]]})

    found = placed.join(texts, "id").groupBy("family", "block").applyInArrow(links, "src bigint, dst bigint")
    return stored(connected_components(stored(found, "links")), "linked")


def similar_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  A text with fewer than five words has its whole
    sequence as its only shingle; a null text, or one without words, has none
    and is linked with nothing.  A repeated row gets its result again, and a
    row without an id is in the component of its copies but makes no links.
    """
    spark, documents = documents.sparkSession, documents.select("doc_id", "text")
    folder = fresh_folder(spark, "incidence")
    matrix = save_stage(
        documents.select("doc_id", _incidence(F.col("text"), frequent_shingles(documents)).alias("r")).select("doc_id", "r.*"),
        f"{folder}/matrix")
    rows = save_stage(matrix.drop("columns"), f"{folder}/rows")
    classes = save_stage(
        rows.where("size > 0 and doc_id is not null").groupBy("size", "digest", "other").agg(F.min("doc_id").alias("id")),
        fresh_folder(spark, "equal-sets"))
    firsts = matrix.join(classes.select("id", F.col("digest").alias("of")), (F.col("doc_id") == F.col("id")) & (
        F.col("digest") == F.col("of"))).select("id", "size", "columns").dropDuplicates(["id"])
    entries = _entries(firsts)
    remove_own_folder(spark, f"{folder}/matrix")
    labels = _components(entries, documents)
    named = save_stage(classes.join(labels, F.col("id") == F.col("vid"), "left").select(
        F.col("size").alias("s"), F.col("digest").alias("d"), F.col("other").alias("o"),
        F.coalesce("component", "id").alias("component")), fresh_folder(spark, "named-sets"))
    same = (F.col("size") == F.col("s")) & (F.col("digest") == F.col("d")) & (F.col("other") == F.col("o"))
    return rows.join(named, same, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near copies: of each component, the document with the smallest id.

    Of rows that repeat an id one stays.  Rows without an id all stay.
    """
    spark = documents.sparkSession
    copies = save_stage(similar_documents(documents).where("component_id != doc_id").select(
        "doc_id").distinct(), fresh_folder(spark, "near-copies"))
    kept = documents.join(copies, "doc_id", "anti")
    repeated = save_stage(documents.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"),
                          fresh_folder(spark, "repeated-ids"))
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "anti").unionByName(
        kept.join(repeated, "doc_id", "semi").dropDuplicates(["doc_id"])).select(*documents.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near copies among a data folder's documents."""
    return similar_documents(read_table(spark, data_dir, "documents"))
