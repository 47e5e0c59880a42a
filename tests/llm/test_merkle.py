"""The manifest against a tree built in plain Python, and proofs of altered documents."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from graphmill.llm import merkle

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, root string, path int, node int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """``(root, siblings of each leaf, level by level)``."""
    siblings, level, own = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for k, at in enumerate(own):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            siblings[k] += run[: at % 8] + run[at % 8 + 1 :]
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        own = [at // 8 for at in own]
    return level[0], siblings


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join(parts))


def plain(rows):
    """``{(doc_id, leaf): (subroot, root, digest of all siblings)}``."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    langs = [(list(g), tree([leaf(r) for r in rows if r[2] == lang])) for lang, g in groupby(rows, key=lambda r: r[2])]
    root, above = tree([sub for _, (sub, _) in langs])
    return {(r[0], leaf(r)): (sub, root, digest("".join(own + top)))
            for (group, (sub, siblings)), top in zip(langs, above) for r, own in zip(group, siblings)}


@pytest.mark.parametrize("sizes", [(1,), (9, 1), (8, 64, 65), (1300, 512, 513, 2, 3, 1, 1, 1, 1)])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    langs = [None, "", "de", "é", "en", "a", "b", "c", "z"]
    rows = [(1000 * k + i * 7 % 997, f"Text {i} ß", langs[k], "s" if i % 3 else None, i, "", 0, 0)
            for k, n in enumerate(sizes) for i in range(n)]
    rows[0] = (None, None, *rows[0][2:])
    got = merkle.prove(spark.createDataFrame(rows, DOCS).repartition(5)).withColumn("proof", merkle.path_digest("path"))
    got = got.withColumn("again", merkle.folded_root("leaf", "path")).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in got} == want
    assert all(r.again == r.root for r in got)


def test_altered_and_repeated_documents(spark):
    rows = [(i // 2, "same" if i < 4 else f"T{i}", "en", "s", 4, "", 0, 0) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("sent", merkle.leaf_digest(
        "doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))))
    got = merkle.prove(docs, "sent").withColumn("fits", merkle.folded_root("sent", "path") == F.col("root")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.fits} == {7}


def test_empty_table(spark):
    assert merkle.prove(spark.createDataFrame([], DOCS)).count() == 0
