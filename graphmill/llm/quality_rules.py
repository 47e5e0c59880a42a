"""Quality rules whose cutoffs come with a bound on how many good documents they reject.

Each document gets four junk signals.  A fixed ladder of cutoffs runs from
loose to strict; a document's *step* is the first step of the ladder at which
any signal exceeds its cutoff.  Labelled documents then decide, for each
stratum (language), how far down the ladder the rules may go: a step is
certified while an exact binomial test shows that at most ``risk`` of the
stratum's good documents fall at it or before.  The steps are tested from
loose to strict and the first failure ends the sequence, so that only the
number of strata needs a multiple-testing correction.  Of the certified steps
the loosest one that catches the most labelled junk is taken.  A stratum with
too few labels certifies nothing, and only the base rules apply to it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from graphmill.llm.words import Words, in_blocks, mix, per_text, windows
from graphmill.sources.stage import fresh_folder, save_stage
from graphmill.sources.tables import read_table

#: Largest share of a stratum's good documents that the rules may reject.
RISK = 0.03
#: Chance that the share is exceeded in any stratum.
FAILURE = 0.05
STEPS = 20
#: Cutoff of each signal at the loosest and at the strictest step.
LADDER = {
    "symbol share": (0.40, 0.02),
    "capital share": (0.80, 0.10),
    "punctuation share": (0.50, 0.08),
    "repeated line share": (0.60, 0.15),
}
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = pa.struct([(n, pa.int64()) for n in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "step")])


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _marks("#*$%&|<>")
_CAPITAL = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _marks("!\"'()+,-./:;=?@[\\]^_`{}~")
_NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_BLANK = " \t\n\v\f\r"


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside 5-word windows that occur there more than once."""
    at, value = windows(words, words.hashes(), 5)
    value = mix(value + words.row[at].astype(np.uint64))
    order = np.argsort(value)
    same = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    again = at[np.unique(np.concatenate([order[same], order[same + 1]]))]
    change = np.zeros(len(words.row) + 6, np.int64)
    change[again] += 1
    change[again + 5] -= 1
    covered = np.cumsum(change)[: len(words.row)] > 0
    return per_text(covered, words.first)


def _repeated_lines(text: str | None) -> tuple[int, int]:
    lines = [x for x in (text or "").split("\n") if x.strip(_BLANK)]
    return len(lines), len(lines) - len(set(lines))


def _counts_of(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    inside = np.zeros(len(words.raw) + 1, np.int64)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    chars = per_text(inside & _NEW_CHARACTER[words.raw], words.offsets)
    count = lambda table: per_text(table[words.raw], words.offsets)
    symbols = count(_SYMBOL)
    lines, repeated = np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2).T
    shares = [symbols / np.maximum(chars, 1), count(_CAPITAL) / np.maximum(chars, 1),
              count(_PUNCTUATION) / np.maximum(chars, 1), repeated / np.maximum(lines, 1)]
    step = np.full(len(texts), STEPS + 1)
    for share, (loose, strict) in zip(shares, LADDER.values()):
        cutoffs = np.linspace(loose, strict, STEPS)  # step k rejects what exceeds cutoffs[k - 1]
        step = np.minimum(step, STEPS + 1 - np.searchsorted(cutoffs[::-1], share, "left"))
    return [words.count, chars, symbols, repeated, _repeated_words(words), step]


def junk_counts(text: F.Column) -> F.Column:
    """A struct of the base counts of a text and the ladder step that first rejects it.

    A null text counts as empty: all counts are 0 and no step rejects it.
    """
    names = ", ".join(f"{f.name} bigint" for f in COUNTS)

    @F.arrow_udf(f"struct<{names}>")
    def counts(texts: pa.Array) -> pa.Array:
        return in_blocks(_counts_of, texts, COUNTS)

    return counts.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def base_failed(n_words: F.Column, n_repeat_words: F.Column) -> F.Column:
    """Too few words, or too many of them in repeated passages."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def binomial_tail(failures: int, n: int, p: float) -> float:
    """P(X <= failures) for X ~ Binomial(n, p), summed exactly from the largest term down."""
    if failures >= n * p:
        return 1.0  # never significant: the bound would lie above p
    term = math.exp(math.lgamma(n + 1) - math.lgamma(failures + 1) - math.lgamma(n - failures + 1)
                    + failures * math.log(p) + (n - failures) * math.log1p(-p))
    total, k = 0.0, failures
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k / (n - k + 1) * (1 - p) / p
        k -= 1
    return total


def certified_steps(labelled: DataFrame, risk: float = RISK, failure: float = FAILURE) -> DataFrame:
    """``(stratum, cut)``: the last ladder step at which each stratum's rules reject.

    ``labelled`` has ``stratum``, ``step`` and ``good`` (boolean) for documents
    that pass the base rules.  Strata in which no step can be certified are
    left out.
    """
    tally = labelled.groupBy("stratum", "step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("junk"))
    strata = tally.where("good > 0").select("stratum").distinct().count()

    @F.pandas_udf("double")
    def tail(failures: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(int(x), int(m), risk) for x, m in zip(failures, n)], dtype=float)

    # at most STEPS + 1 rows a stratum, so its window is small
    whole = Window.partitionBy("stratum")
    so_far = whole.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    tested = tally.select(
        "stratum", "step", F.sum("good").over(so_far).alias("lost"), F.sum("good").over(whole).alias("n"),
        F.sum("junk").over(so_far).alias("caught"),
    ).where(f"step <= {STEPS} and n > 0").withColumn("tail", tail("lost", "n"))
    certified = tested.withColumn("worst", F.max("tail").over(so_far)).where(
        F.col("worst") <= failure / max(strata, 1))
    return certified.groupBy("stratum").agg(
        F.min_by("step", F.struct(-F.col("caught"), "step")).alias("cut")).where("cut is not null")


def _labelled(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that pass the base rules and have a label; repeated labels count once, as junk if any says so."""
    graded = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return counted.where("not base_failed").select("doc_id", "stratum", "step").join(graded, "doc_id")


def _counted(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.col("lang").alias("stratum"), junk_counts(F.col("text")).alias("c")).select(
        "doc_id", "stratum", "c.*", base_failed(F.col("c.n_words"), F.col("c.n_repeat_words")).alias("base_failed"))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``kept``, and the ``step`` and ``cut`` behind it.

    ``documents`` has ``doc_id, text, lang`` and may have more columns;
    ``labels`` has ``doc_id, quality`` (1 is good).  A null or empty text fails
    the base rules, a null language is a stratum of its own, a repeated row is
    judged again each time, and an empty table gives an empty result.
    """
    spark = documents.sparkSession
    counted = save_stage(_counted(documents), fresh_folder(spark, "quality-counts"))
    cuts = save_stage(certified_steps(_labelled(counted, labels)), fresh_folder(spark, "quality-cuts"))
    return counted.join(cuts.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("step") > F.coalesce("cut", F.lit(0)))).alias("kept"), "step", "cut")


def keep_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns.

    The counts are taken again in the filtering pass, which costs less than
    moving every text through a join.
    """
    spark = documents.sparkSession
    cuts = save_stage(certified_steps(_labelled(_counted(documents), labels)), fresh_folder(spark, "quality-cuts"))
    row, c = F.struct(*[documents[x] for x in documents.columns]).alias("row"), F.col("c")
    judged = documents.select(row, junk_counts(documents["text"]).alias("c"))
    return judged.join(cuts, F.col("row.lang").eqNullSafe(F.col("stratum")), "left").where(
        ~base_failed(c["n_words"], c["n_repeat_words"]) & (c["step"] > F.coalesce("cut", F.lit(0)))).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of a data folder by the labels beside it."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
