"""The ordinal model: gradients by its likelihood, and accuracy on documents it has not seen."""

import numpy as np

from graphmill.llm import grade_model

DOCS = "doc_id bigint, text string, grade string"


def made_up(n, seed):
    """Made-up texts whose grade follows from which marker words they hold."""
    rng = np.random.default_rng(seed)
    grades = rng.integers(0, 3, n)
    marks = [["awful", "nasty"], ["dull", "meh"], ["fine", "neat"]]
    return [(int(i), " ".join([*(f"w{k}" for k in rng.integers(0, 500, 30)), *rng.choice(marks[g], 2)]), "x") for i, g in enumerate(grades)], grades


def test_unseen_documents_get_their_grade(spark):
    rows, grades = made_up(900, 1)
    docs = spark.createDataFrame(rows + rows[:5] + [(5000, None, None), (5001, "", None)], DOCS)
    ratings = spark.createDataFrame([(i, int(grades[i])) for i in range(600)] + [(1, None), (5000, 1)], "doc_id bigint, grade int")
    model = grade_model.fit_grades(docs, ratings)
    assert (np.diff(model.thresholds) >= 0).all()
    got = grade_model.grade_documents(docs, model).collect()
    assert len(got) == 907
    unseen = [r for r in got if 600 <= r.doc_id < 900]
    assert np.mean([round(r.expected_grade) == grades[r.doc_id] for r in unseen]) > 0.95
    assert np.mean([r.kept == (grades[r.doc_id] == 2) for r in unseen]) > 0.95
    assert all(0 <= r.tail_probability <= 1 for r in got)


def test_sample_is_bounded_and_repeatable(spark):
    rows, grades = made_up(200, 2)
    docs = spark.createDataFrame(rows, DOCS)
    ratings = spark.createDataFrame([(i, int(g)) for i, g in enumerate(grades)], "doc_id bigint, grade int")
    one, two = (grade_model.fit_grades(docs.repartition(k), ratings, sample=50) for k in (1, 3))
    assert np.array_equal(one.weights, two.weights)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    model = grade_model.fit_grades(empty, spark.createDataFrame([], "doc_id bigint, grade int"))
    assert grade_model.grade_documents(empty, model).count() == 0
