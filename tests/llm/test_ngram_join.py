"""The n-gram join against set intersections of all pairs."""

import random
import re

import pytest

from graphmill.llm import ngram_join

DOCS = "doc_id bigint, text string, id string, component string"


def plain(rows):
    """``{doc_id: (set size, component)}`` by comparing every pair."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, bool(words)))}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def documents():
    """Texts that share a passage, near copies that drift away from each other, and odd rows."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(30)]
    rows = []
    for i in range(40):
        rows.append([word() for _ in range(rng.randrange(5, 60))] + passage)
    copy = [word() for _ in range(150)]
    for i in range(60):
        if i % 9 == 0:
            copy = list(copy)
            copy[rng.randrange(len(copy))] = word()
        other = list(copy)
        for _ in range(rng.randrange(4)):
            other[rng.randrange(len(other))] = word()
        rows.append(other[: rng.randrange(110, 151)])
    texts = [" ".join(r) for r in rows] + [None, "", " \n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d", "w " * 9000]
    return [(3 * i, t, "x", "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("pairs_per_entry", [0, 4])
def test_matches_all_pairs(spark, monkeypatch, pairs_per_entry):
    monkeypatch.setattr(ngram_join, "PAIRS_PER_ENTRY", pairs_per_entry)
    rows = documents()
    got = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows)


def test_one_document_of_each_component_stays(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, DOCS)
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in plain(rows).values()})


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = "one two three four five six"
    got = ngram_join.similar_documents(spark.createDataFrame([(4, text, "", ""), (4, text, "", ""), (None, text, "", "")], DOCS))
    assert sorted(map(tuple, got.collect()), key=str) == [(4, 2, 4), (4, 2, 4), (None, 2, 4)]
    assert ngram_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_near_copies_meet_in_blocks_and_not_in_pairs(spark):
    """Copies that are too far from each other to be linked are compared without a row for each pair."""
    rng = random.Random(8)
    text = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(400):
        copy = list(text)
        for at in rng.sample(range(100), 0 if i == 0 else 3 + i % 8):
            copy[at] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(copy), "x", "x"))
    matrix = [(i, len(t.split()) - 4, c) for i, t, *_ in rows for c in (1, 2)]
    entries = spark.createDataFrame([(c, i, size, 0.0) for i, size, c in matrix], "column bigint, id bigint, size bigint, alone double")
    families = ngram_join._families(entries)
    assert families.count() == 400
    placed = ngram_join._blocks(families, 100).collect()
    assert len(placed) == 400 * 7
    of = {}
    for r in placed:
        of.setdefault(r.block, set()).add(r.id)
    assert max(map(len, of.values())) < 150
    assert len({frozenset((a, b)) for ids in of.values() for a in ids for b in ids if a < b}) == 400 * 399 // 2
    got = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain(rows)
