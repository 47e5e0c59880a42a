"""Periodic runs against trying every start and period, on short and odd texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from graphmill.llm import periodic_runs as pr


def plain_runs(words):
    """Every maximal stretch with its smallest period, by definition."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def made_text(rng):
    words = []
    while len(words) < rng.choice([0, 5, 40, 300]):
        part = [rng.choice("ab" if rng.random() < 0.3 else "abcdefghijklmnopqrst") for _ in range(rng.randrange(1, 30))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[: rng.randrange(len(part))]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(3)
    texts = [made_text(rng) for _ in range(600)]
    word = np.array([ord(w) for t in texts for w in t])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.cumsum([0, *map(len, texts)])
    want = [(s + first[k], n, q) for k, t in enumerate(texts) for s, n, q in plain_runs(t)]
    assert len(want) > 300
    assert list(map(tuple, pr.runs(word, text).tolist())) == want


def test_one_word_and_one_period_over_long_texts():
    n = 200_000
    assert pr.runs(np.zeros(n, np.int64), np.zeros(n, np.int64)).tolist() == [[0, n, 1]]
    period = np.arange(n) % 4999
    assert pr.runs(period, np.zeros(n, np.int64)).tolist() == [[0, n, 4999]]


def test_texts_without_repeats(spark):
    loop = "\n".join(["x  y\tz"] * 5)
    texts = [None, "", " \n", "a b\x0b c", "é é é é é é é", f"first {loop} x last", "k " * 6 + "j k " * 6, "plain prose " * 3]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id int, text string, runs string").repartition(2)
    got = {r.doc_id: r.found for r in rows.select("doc_id", pr.collapse_runs("text").alias("found")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words)
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert got[5].text == "first x y z last"


def test_steadiest_run(spark):
    runs = "from_json('[[9, 8, 2], [3, 12, 3], [1, 8, 2], [1, 4, 1]]', 'array<array<bigint>>')"
    runs = f"transform({runs}, r -> struct(r[0] start, r[1] length, r[2] period))"
    row = spark.range(1).select(pr.steadiest_run(F.expr(runs)).alias("best"), pr.steadiest_run(F.expr(f"slice({runs}, 1, 0)")).alias("none"))
    assert tuple(row.first().best) == (1, 4, 1) and row.first().none is None
