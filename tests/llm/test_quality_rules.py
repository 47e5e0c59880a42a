"""Quality rules against plain Python counts and an exact binomial sum."""

import math
import re

import pytest

from graphmill.llm import quality_rules

DOCS = "doc_id bigint, text string, lang string, n_words string"
ODD = [None, "", "   \n\t ", "one", "a b c d e a b c d e f", "x\n x\nx\n\nx \nx", "é É\x0b#%$ <b>|&*",
       "w " * 4000, "spam " * 30 + "  end", "No break\r\nline\r\nline\r\n"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)} if len(runs) < 500 else set(range(len(words)))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_counts_match_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(ODD)], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for row in quality_rules.quality_verdicts(docs, labels).collect():
        want = plain_counts(ODD[row.doc_id])
        assert tuple(row)[1:6] == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row.kept == (not row.base_failed)


def test_binomial_tail_is_exact():
    for n, p, x in ((10, 0.3, 1), (200, 0.05, 4), (50, 0.5, 0)):
        assert quality_rules.binomial_tail(x, n, p) == pytest.approx(
            sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(x + 1)))


def test_only_strata_with_enough_labels_get_cutoffs(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    junk = " ".join(f"word{i}%%%" for i in range(40))
    rows = [(i, junk if i % 4 == 0 else clean, "big" if i < 800 else None, "") for i in range(820)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(820)] + [(1, 1), (2, None)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(820) if i % 4 or i >= 800}
    left = quality_rules.keep_quality(docs, labels)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert quality_rules.quality_verdicts(docs, spark.createDataFrame([], "doc_id bigint, quality int")).count() == 0
