"""Fingerprints: recovered differences against sets, edited texts against plain slicing."""

import hashlib

import numpy as np
import pytest

from graphmill.llm import fingerprints as fp

DOCS = "doc_id bigint, text string, block string, guest string"


def test_differences_are_recovered():
    rng = np.random.default_rng(1)
    for shared, left, right in ((0, 0, 0), (50, 0, 0), (500, 1, 0), (30, 7, 90), (0, 900, 1), (2000, 300, 250)):
        pool = np.unique(rng.integers(0, 1 << 63, 5000, dtype=np.uint64))
        rng.shuffle(pool)
        a, b = pool[: shared + left], np.concatenate([pool[:shared], pool[shared + left : shared + left + right]])
        only_a, only_b = fp.difference(a, b)
        assert set(only_a) == set(a) - set(b) and set(only_b) == set(b) - set(a)
        assert fp.likeness(a, b) == pytest.approx(shared / (shared + left + right) if shared + left + right else 1)


def test_edits_stay_local_and_white_space_counts():
    words = [f"w{i * i}" for i in range(400)]
    text = " ".join(words)
    edited = fp.paragraph_digests(text.replace("w10000 ", "new "))
    assert 0.85 < fp.likeness(fp.paragraph_digests(text), edited) < 1
    assert fp.fingerprint(fp.paragraph_digests("a b")) != fp.fingerprint(fp.paragraph_digests("a  b"))


@pytest.mark.parametrize("ids", [range(0, 90, 3), [5], [None, 2, 9, 4]])
def test_every_document_meets_the_next(spark, ids):
    texts = ["é" * (i % 7) + " ".join(f"x{i}{k % 40}" for k in range(i * 9 % 100)) for i in range(len(ids))]
    texts[0] = texts[0] or None
    rows = [(i, t, "", "") for i, t in zip(ids, texts)]
    got = {r.doc_id: r for r in fp.compare_edited(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    for (i, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = (set(fp.paragraph_digests(t).tolist()) for t in (text, edited, after))
        assert got[i].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert got[i].near_next == pytest.approx(len(a & c) / len(a | c) if a | c else 1)


def test_empty_table(spark):
    assert fp.compare_edited(spark.createDataFrame([], DOCS)).count() == 0
