"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of copies that the mix takes of it on
average.  Of all rates that give each source its target number of words, the
mix uses those nearest to 1 in relative entropy.  They have the form
``exp(tilt * size)``, at most ``MAX_COPIES``, with one tilt per source, which
is where the convex dual of the problem is flat.  Newton steps find all tilts
together; each step is one aggregation over the distinct document sizes of
each source, not over documents.

Rates become whole copies by systematic rounding: documents are lined up by
source and size, and one gets a copy whenever the running sum of rates passes
a whole number.  Neighbours in that order are about as long, so a source's
words miss their target by no more than about one of its longest documents.
The sum may start at any fraction; each source takes the one of ``PHASES``
starts that comes nearest to its target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from graphmill.llm.words import word_count
from graphmill.sources.stage import fresh_folder, remove_own_folder, save_stage
from graphmill.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
TOLERANCE = 1e-6
MAX_STEPS = 100
#: Rates are summed as whole numbers of this fraction, so that sums don't depend on their order.
UNIT = 1 << 20
PHASES = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, mean, target)`` for ``(source, size, n)`` counts of documents.

    Sources in code point order, null last, take the weights in turn and share
    the total number of words by them.  No target exceeds ``MAX_COPIES`` times
    its source; what is cut off goes to the others by weight.  The windows see
    one row per source.
    """
    of = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = of.select("*", F.element_at(F.lit(list(weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
                         (MAX_COPIES * F.col("source_size")).alias("most"))
    # Filling the sources that reach their limit first, the level of words per
    # unit of weight rises up to the one that all the others end at.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return weighted.withColumn("level", level).select(
        "source", "source_size", (F.col("source_size") / F.col("documents")).alias("mean"),
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def _rate(size: F.Column, mean: F.Column, tilt: F.Column) -> F.Column:
    """The rate of a document; one without words keeps the rate 1."""
    return F.when(size > 0, F.exp(F.least(tilt * size / mean, F.lit(math.log(MAX_COPIES))))).otherwise(1.0)


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's rates give its target.

    Newton steps, kept between the closest tilts known to give too few and too
    many words; a step that leaves them is replaced by their middle.
    """
    spark = sizes.sparkSession
    folder = fresh_folder(spark, "mix-tilts")
    full = F.col("target") >= MAX_COPIES * F.col("source_size") * (1 - 1e-12)
    state = save_stage(targets.select(
        "*", F.when(full, 1e12).otherwise(0.0).alias("tilt"), F.lit(-1e6).alias("low"),
        (F.col("mean") * math.log(MAX_COPIES) + 1).alias("high"), full.alias("done")), f"{folder}/0")
    for step in range(1, MAX_STEPS + 1):
        size, words = F.col("s.size"), F.col("s.size") * F.col("s.n")
        rate = _rate(size, F.col("t.mean"), F.col("t.tilt"))
        sums = (
            sizes.alias("s").join(state.where("not done").alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .groupBy(F.col("s.source").alias("of")).agg(
                F.sum(words * rate).alias("taken"),
                F.sum(F.when(rate < MAX_COPIES, words * rate * size / F.col("t.mean"))).alias("slope")))
        over = F.col("taken") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.col("slope")
        moved = state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "mean", "target",
            F.when(F.col("done") | (F.abs(over) <= TOLERANCE * F.col("target")), F.col("tilt"))
            .when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"),
            (F.col("done") | (F.abs(over) <= TOLERANCE * F.col("target"))
             | (high - low <= 1e-13 * F.greatest(F.abs(low), F.abs(high)))).alias("done"))
        state = save_stage(moved, f"{folder}/{step}")
        remove_own_folder(spark, f"{folder}/{step - 1}")
        if state.where("not done").isEmpty():
            return state
    raise RuntimeError(f"the mix did not settle within {MAX_STEPS} Newton steps")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` for each row of ``documents``.

    ``documents`` has ``doc_id, text, source`` and may have more columns.  A
    null or empty text has size 0 and is kept once; documents without a source
    form a source of their own; repeated rows are mixed as separate documents.
    The same table gives the same copies again, however it is partitioned.
    """
    spark = documents.sparkSession
    sized = save_stage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                       fresh_folder(spark, "mix-sizes"))
    sizes = save_stage(sized.groupBy("source", "size").agg(F.count("*").alias("n")), fresh_folder(spark, "mix-counts"))
    tilts = balance(sizes, save_stage(source_targets(sizes, weights), fresh_folder(spark, "mix-targets")))
    rate = F.round(_rate(F.col("size"), F.col("mean"), F.col("tilt")) * UNIT).cast("bigint")
    line = save_stage(
        sized.join(tilts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", rate.alias("rate"))
        .repartitionByRange("source", "size", "doc_id").withColumn("range", F.spark_partition_id()),
        fresh_folder(spark, "mix-line"))
    # Running sums of a source: those of the ranges before, and those inside the range.
    before = line.groupBy("source", "range").agg(F.sum("rate").alias("rate")).select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("rate").over(
            Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.sum("rate").over(Window.partitionBy("range", "source").orderBy("size", "doc_id").rowsBetween(
        Window.unboundedPreceding, 0))
    sums = save_stage(
        line.withColumn("sum", inside).join(
            before, (F.col("range") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "source", "size", "source_size", "target", "rate",
                (F.col("sum") + F.col("before")).alias("sum")),
        fresh_folder(spark, "mix-sums"))

    def copies(phase: F.Column | int) -> F.Column:
        return F.floor((F.col("sum") + phase) / UNIT) - F.floor((F.col("sum") - F.col("rate") + phase) / UNIT)

    phases = [UNIT * k // PHASES for k in range(PHASES)]
    missed = [F.struct(F.abs(F.sum(copies(p) * F.col("size")) - F.first("target")).alias("by"), F.lit(p).alias("phase"))
              for p in phases]
    best = save_stage(sums.groupBy(F.col("source").alias("of")).agg(F.array_min(F.array(*missed))["phase"].alias("phase")),
                      fresh_folder(spark, "mix-phases"))
    return sums.join(best, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies(F.col("phase"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it, with all their columns."""
    mix = mix_sources(documents, weights).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("size", "copies"))).alias("each"))  # one entry but for repeated ids
    row = F.struct(*[documents[c] for c in documents.columns]).alias("row")
    numbered = documents.select("doc_id", row, word_count(documents["text"]).alias("size")).withColumn(
        "nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("size")))
    copies = F.element_at("each", F.col("nth"))["copies"].cast("int")
    return numbered.join(mix.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of"))).select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of a data folder by the default weights."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
