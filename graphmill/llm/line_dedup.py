"""Remove lines that repeat an earlier line, exactly or with a few edits.

Two lines within ``edits`` insertions, deletions or substitutions must share a
piece: cut the shorter one into ``edits + 1`` segments, and at least one of
them stands unchanged in the longer one, shifted by no more than the edits
before it allow.  Every line is therefore indexed by its segments and probes
the index with the few substrings that could match a segment of a line of its
own length or up to ``edits`` shorter.  Lines that meet and whose letter counts
are close are verified by edit distance, computed in a band of ``edits`` around
the diagonal, first of all against the earliest line that they meet.

All of it runs as joins and aggregations over built-in functions.  Lines
travel as hashes, so that a line that a third of all documents repeat is one
row after map-side aggregation; texts move only for lines that have a candidate.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphmill.sources.stage import fresh_folder, free_shuffles, save_stage
from graphmill.sources.tables import read_table

EDITS = 2
#: Shorter lines are everyday phrases: only exact repeats within one text go.
MIN_CHARS = 20
#: Characters whose counts are compared before a pair is verified, eight groups to a number.
LETTERS = ("eaintors", "dlucmphg", ("b", "f", "y", "w", "k", "v", "jqxz", "89"), "01234567")
#: Numbers of 64 bits in the filter that finds the lines wanted; it is sent to every task, so its size is fixed.
SLOTS = 1 << 18
#: Pairs of lines, for each key of a line, that are tested without further rounds against the earliest line.
PAIRS_PER_ENTRY = 2


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, at, line, id``: the lines long enough to compare; ``version`` tells texts of one id apart."""
    return (
        documents.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .withColumn("id", F.xxhash64("line"))
    )


def _short_repeats(documents: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, at``: the lines too short to compare, but not blank, that stand earlier in the same text."""
    short = lambda line: (F.length(line) < min_chars) & line.rlike(r"\S")
    lines = F.filter(F.split("text", "\n"), short)
    return (
        documents.where(F.size(F.array_distinct(lines)) < F.size(lines))
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(short(F.col("line")))
        .groupBy("doc_id", "version", F.xxhash64("line").alias("id")).agg(F.collect_set("at").alias("places"))
        .select("doc_id", "version", F.explode(F.array_except("places", F.array(F.array_min("places")))).alias("at"))
    )


def _letter_counts(line: Column) -> Column:
    """The count of each group in ``LETTERS``, at most 255, in one byte each."""
    count = lambda group: F.least(F.length(line) - F.length(F.translate(line, group, "")), F.lit(255)).cast("bigint")
    return F.struct(*(reduce(add, (F.shiftleft(count(g), 8 * k) for k, g in enumerate(groups))).alias(f"n{i}")
                      for i, groups in enumerate(LETTERS)))


def _letters_differ(a: str, b: str) -> Column:
    byte = lambda x, i, k: F.shiftrightunsigned(F.col(f"{x}.n{i}"), 8 * k).bitwiseAND(F.lit(255))
    return reduce(add, (F.abs(byte(a, i, k) - byte(b, i, k)) for i in range(len(LETTERS)) for k in range(8)))


def _segment(line: Column, length: Column, k: int, parts: int, shift: int = 0) -> Column:
    """Key of the substring that stands ``shift`` after segment ``k`` of a line of ``length``."""
    start, end = F.floor(length * k / parts), F.floor(length * (k + 1) / parts)
    return F.xxhash64(F.lit(k), length, F.substring(line, start + shift + 1, end - start))


def _segments(line: Column, edits: int) -> Column:
    return F.array(*(_segment(line, F.length(line), k, edits + 1) for k in range(edits + 1)))


def _substrings(line: Column, edits: int) -> Column:
    """Keys of all substrings that may equal a segment of a line up to ``edits`` shorter.

    Of the shifts that ``edits`` allow, those are enough at which the edits
    before the segment are no more than the segments before it, and likewise
    behind it.
    """
    keys = []
    for shorter in range(edits + 1):
        for k in range(edits + 1):
            after = edits - k
            keys += [_segment(line, F.length(line) - shorter, k, edits + 1, shift)
                     for shift in range(max(-k, shorter - after), min(k, shorter + after) + 1)]
    return F.array(*keys)


def _meetings(lines: DataFrame, edits: int) -> DataFrame:
    """``(key, id, indexed)``: the keys that different lines share, at least one of them as a segment.

    A line's own segments are among the substrings that it probes with, so each
    key of a line travels once.
    """
    line = F.col("line")
    described = lines.select("id", F.struct(_segments(line, edits).alias("index"), _substrings(line, edits).alias("probe")).alias(
        "d")).groupBy("id").agg(F.first("d").alias("d"))
    keyed = described.select("id", "d.index", F.explode(F.array_distinct("d.probe")).alias("key")).select(
        "key", "id", F.array_contains("index", F.col("key")).alias("indexed"))
    bucket = Window.partitionBy("key")
    return keyed.select("*", F.count("*").over(bucket).alias("n"), F.max("indexed").over(bucket).alias("found")).where(
        "n > 1 and found").select("key", "id", "indexed")


def _maybe_among(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``lines`` without most of those whose ``id`` is not in ``wanted``, found without a shuffle.

    Each wanted id sets one bit.  The more ids there are, the more other lines pass.
    """
    slot, bit = F.pmod("id", F.lit(SLOTS)), F.expr("cast(shiftrightunsigned(id, 58) as int)")
    bits = wanted.groupBy(slot.alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(id, 58) as int))")).alias("bits"))
    return lines.withColumn("slot", slot).join(F.broadcast(bits), "slot").where(F.getbit("bits", bit) == 1).select("id", "line")


def _near_later(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``id``: of each pair ``(a, b)`` within ``edits`` edits the line that came later."""
    of = lambda end: texts.select(F.col("id").alias(end), F.col("line").alias(f"line_{end}"), F.col("first").alias(f"first_{end}"))
    return pairs.distinct().join(of("a"), "a").join(of("b"), "b").where(F.levenshtein("line_a", "line_b", edits) >= 0).select(
        F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("id")).distinct()


def near_earlier_lines(lines: DataFrame, firsts: DataFrame, edits: int = EDITS) -> DataFrame:
    """``id`` of the lines that a different line within ``edits`` edits came before.

    ``lines`` has ``line`` and ``id``, its hash; ``firsts`` has the place where
    each ``id`` stands ``first``.  One earlier line is enough, so a group of
    near copies is not compared pair by pair: all lines of a key are tested
    against the earliest one, which then leaves the key, and this is repeated
    on keys that still have undecided lines.  When few pairs are left, or a
    round no longer halves them, all of those are tested.
    """
    spark = lines.sparkSession
    met = save_stage(_meetings(lines, edits), fresh_folder(spark, "line-meetings"))
    free_shuffles(spark)
    wanted = save_stage(met.select("id").distinct(), fresh_folder(spark, "line-wanted"))
    # joined after grouping, as a semi join would be moved ahead of the filter and shuffle all lines
    texts = save_stage(_maybe_among(lines, wanted).groupBy("id").agg(F.first("line").alias("line")).join(
        wanted.join(firsts, "id"), "id"), fresh_folder(spark, "line-texts"))
    entries = save_stage(met.join(texts.select("id", "first", _letter_counts(F.col("line")).alias("letters")), "id").withColumn(
        "near", F.lit(False)), fresh_folder(spark, "line-entries"))
    close = lambda a, b: _letters_differ(f"{a}.letters", f"{b}.letters") <= 2 * edits
    near, before = wanted.limit(0), float("inf")
    while True:
        pairs, rows = entries.groupBy("key").agg(F.count_if(~F.col("near")).alias("open"), F.count("*").alias("n")).where(
            "open > 0 and n > 1").agg(F.sum(F.col("open") * (F.col("n") - 1)), F.sum("n")).first()
        if not pairs:
            return near
        if pairs <= PAIRS_PER_ENTRY * rows or pairs > before / 2:
            a, b = entries.where("not near").alias("a"), entries.alias("b")
            left = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("b.first") < F.col("a.first"))
                          & (F.col("a.indexed") | F.col("b.indexed")) & close("a", "b"))
            return near.unionAll(_near_later(left.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), texts, edits)).distinct()
        pivots = save_stage(entries.groupBy("key").agg(F.min_by(F.struct("id", "letters"), "first").alias("pivot")).select(
            "key", "pivot.*"), fresh_folder(spark, "line-pivots"))
        tested = entries.where("not near").alias("a").join(pivots.alias("b"), "key").where(
            (F.col("a.id") != F.col("b.id")) & close("a", "b")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        found = save_stage(_near_later(tested, texts, edits), fresh_folder(spark, "line-near"))
        near, before = near.unionAll(found), pairs
        entries = save_stage(
            entries.join(pivots.select("key", "id"), ["key", "id"], "anti").join(found.withColumn("now", F.lit(True)), "id", "left")
            .select("key", "id", "indexed", "first", "letters", (F.col("near") | F.col("now").isNotNull()).alias("near")),
            fresh_folder(spark, "line-entries"))


def repeated_lines(documents: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, version, repeats``: the positions of the lines that each text should lose.

    Documents count in the order of their ids.  The first occurrence of a line
    stays unless a line within ``edits`` edits came before it; all later
    occurrences go.  Lines under ``min_chars`` go only where the same text has
    them before, exactly; blank lines stay.
    """
    spark = documents.sparkSession
    lines = _lines(documents, min_chars)
    places = save_stage(lines.select("doc_id", "version", "at", "id"), fresh_folder(spark, "line-places"))
    place = F.struct("doc_id", "version", "at")
    firsts = save_stage(places.groupBy("id").agg(F.min(place).alias("first")), fresh_folder(spark, "line-firsts"))
    near = near_earlier_lines(lines, firsts, edits).withColumn("near", F.lit(True))
    known = save_stage(firsts.join(near, "id", "left"), fresh_folder(spark, "line-verdicts"))
    repeats = places.join(known, "id").where(F.col("near") | (place != F.col("first"))).select("doc_id", "version", "at")
    return repeats.unionAll(_short_repeats(documents, min_chars)).groupBy("doc_id", "version").agg(F.collect_set("at").alias("repeats"))


def dedupe_lines(documents: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and their number as ``removed_lines``.

    All columns and rows stay.  A null or empty text is left as it is.  A
    repeated row loses the same lines as its first copy; different texts under
    one id count as different documents.
    """
    repeats = save_stage(repeated_lines(documents, edits, min_chars).select(F.col("doc_id").alias("of"), "version", "repeats"),
                         fresh_folder(documents.sparkSession, "line-repeats"))
    free_shuffles(documents.sparkSession)
    lines = F.col("lines")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeats"))
    text = F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    joined = rows.join(repeats, F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("row.text") == F.col("version")), "left")
    # a column of its own, as the text would be split again for each line otherwise
    joined = joined.withColumn("lines", F.when(F.col("repeats").isNotNull(), F.split("row.text", "\n")))
    columns = [F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(text).alias("text") if c == "text"
               else F.col("row")[c].alias(c) for c in documents.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("repeats"), F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, the text without repeated lines, and how many it lost, for a data folder's documents."""
    return dedupe_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
