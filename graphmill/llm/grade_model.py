"""Ordinal quality model: expected grade and tail probability of every document.

The model has one weight per hashed text feature and one threshold between
each grade and the next:

    P(grade >= k) = sigmoid(sum of the document's weights - threshold k)

All grades share the weights, so that few ratings of one grade still profit
from those of the others.  Features say whether a word occurs, whether a pair
of characters ends some word, and how often words are repeated.  The weights
are fitted on a bounded sample of rated documents with an L1 penalty, which
leaves most of them at 0; all documents are then scored in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm.words import Words, blocks, in_blocks, mix
from graphmill.sources.tables import read_table

#: Rated documents that the model is fitted on at most, the same ones each time.
SAMPLE = 20_000
BUCKETS = 1 << 18
STEPS = 200
RATE = 0.1
PENALTY = 3e-4


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray  # by feature
    thresholds: np.ndarray  # ascending, one less than there are grades


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` for the distinct features of each text."""
    words = Words(texts, lower=True)
    written = Words(texts).raw
    word = words.hashes()
    ending = written[words.end - 1].astype(np.uint64) | (
        written[np.maximum(words.end - 2, words.start)].astype(np.uint64) << np.uint64(8))
    distinct = np.unique(mix(word + words.row.astype(np.uint64)), return_index=True)[1]
    share = np.bincount(words.row[distinct], minlength=len(texts)) / np.maximum(words.count, 1)
    kinds = [word, mix(ending + np.uint64(1 << 20)), mix((share * 8).astype(np.uint64) + np.uint64(1 << 40))]
    feature = (np.concatenate(kinds) % np.uint64(BUCKETS)).astype(np.int64)
    row = np.concatenate([words.row, words.row, np.arange(len(texts))])
    return np.divmod(np.unique(row * BUCKETS + feature), BUCKETS)


def fit(row: np.ndarray, feature: np.ndarray, grade: np.ndarray) -> GradeModel:
    """Maximum likelihood with an L1 penalty, by proximal steps scaled to each weight's gradients."""
    n, top = len(grade), max(int(grade.max(initial=0)), 1)
    below = np.clip(np.cumsum(np.bincount(grade, minlength=top + 1))[:-1] / max(n, 1), 0.01, 0.99)
    x = np.concatenate([np.zeros(BUCKETS), np.log(below / (1 - below))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1 if n else 0):
        score, bounds = np.bincount(row, x[feature], minlength=n), np.concatenate([[-np.inf], x[BUCKETS:], [np.inf]])
        upper, lower = _sigmoid(bounds[grade + 1] - score), _sigmoid(bounds[grade] - score)
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_threshold = np.bincount(grade + 1, -up, minlength=top + 2) + np.bincount(grade, low, minlength=top + 2)
        slope = np.concatenate([np.bincount(feature, (up - low)[row], minlength=BUCKETS), by_threshold[1:-1]]) / n
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        pace = RATE / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        x -= pace * mean / (1 - 0.9**step)
        x[:BUCKETS] = np.sign(x[:BUCKETS]) * np.maximum(np.abs(x[:BUCKETS]) - pace[:BUCKETS] * PENALTY, 0)
        x[BUCKETS:].sort()
    return GradeModel(x[:BUCKETS], x[BUCKETS:])


def fit_grades(documents: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on at most ``sample`` of the documents that ``ratings`` (``doc_id, grade`` from 0) rates.

    A document rated more than once has its lowest grade.
    """
    rated = ratings.where("grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(texts):
            row, feature = text_features(block)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(block)))])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    found = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "grade", features("text").alias("features")).toArrow().sort_by("doc_id")
    lists = found.column("features").combine_chunks()
    row = np.repeat(np.arange(found.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit(row, lists.flatten().to_numpy(), found.column("grade").to_numpy())


def grade_documents(documents: DataFrame, model: GradeModel, least: int | None = None) -> DataFrame:
    """``(doc_id, expected_grade, tail_probability, kept)`` for each row of ``documents``.

    ``tail_probability`` is that of grade ``least`` (default: the best) or
    better, and a document is kept from one half on.  A null or empty text is
    scored as one without words.
    """
    weights, thresholds = model.weights.astype(np.float32), model.thresholds
    least = len(thresholds) if least is None else least
    kind = pa.struct([("expected_grade", pa.float64()), ("tail_probability", pa.float64())])

    def scores(texts: pa.Array) -> list[np.ndarray]:
        row, feature = text_features(texts)
        score = np.bincount(row, weights[feature], minlength=len(texts))
        tails = _sigmoid(score[:, None] - thresholds)
        return [tails.sum(axis=1), tails[:, least - 1]]

    @F.arrow_udf("struct<expected_grade double, tail_probability double>")
    def grade(texts: pa.Array) -> pa.Array:
        return in_blocks(scores, texts, kind)

    return documents.select("doc_id", grade.asNondeterministic()("text").alias("g")).select(
        "doc_id", "g.*", (F.col("g.tail_probability") >= 0.5).alias("kept"))


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from quality labels: 0 toxic, 1 poor, 2 good; null where a label is missing."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document of a data folder by a model of the ratings beside it."""
    documents = read_table(spark, data_dir, "documents")
    return grade_documents(documents, fit_grades(documents, ratings_of(read_table(spark, data_dir, "labels"))))
