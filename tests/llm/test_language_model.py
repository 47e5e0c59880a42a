"""The language model against a dictionary version, and on text it has not seen."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from graphmill.llm import language_model as lm
from graphmill.llm.ngram_trie import EliasFano, Level, open_file, to_bytes

DOCS = "doc_id bigint, text string, rare string, n string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(rows):
    """Word-count scores, and interpolated trigram probabilities from dictionaries."""
    train = [tokens(t) for i, t, *_ in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1]
    grams = [Counter(tuple(t[k:k + n]) for t in train for k in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total, distinct = sum(grams[0].values()), len(grams[0])
    kept = [None, {g: c for g, c in grams[1].items() if c >= 2}]
    kept.append({g: c for g, c in grams[2].items() if c >= 2})

    def p(context, word):
        if not context:
            return (grams[0][(word,)] + 0.5) / (total + 0.5 * (distinct + 1))
        lower = p(context[1:], word)
        of = grams[0][context] if len(context) == 1 else kept[1].get(context, 0)
        if not of or (len(context) == 1 and of < 2):
            return lower
        after = {g[-1]: c for g, c in kept[len(context)].items() if g[:-1] == context}
        back = 1 - sum(c - lm.DISCOUNT for c in after.values()) / of
        return max(after.get(word, 0) - lm.DISCOUNT, 0) / of + back * lower

    out = {}
    for i, text, *_ in rows:
        t = tokens(text)
        out[i] = (len(t), sum((w,) in grams[0] for w in t), total, sum(math.log10(p((), w)) for w in t),
                  sum(math.log10(p(tuple(t[max(k - 2, 0):k]), w)) for k, w in enumerate(t)))
    return out


def documents():
    rng = np.random.default_rng(4)
    rows = []
    for i in range(150):
        word, text = 0, []
        for _ in range(rng.integers(1, 60)):
            word = (word * 3 + int(rng.integers(0, 3))) % 40
            text.append(f"W{word}" if rng.random() < 0.95 else f"rare{rng.integers(0, 10**6)}")
        rows.append((i, " ".join(text), "x", "y"))
    return rows + [(1000, None, "", ""), (1001, "", "", ""), (None, "w1 w2", "", ""), (1002, "unseen " * 2000, "", "")]


@pytest.mark.parametrize("most", [30, 1 << 20])
def test_matches_dictionaries(spark, monkeypatch, most):
    monkeypatch.setattr(lm, "MOST", most)
    rows = documents()
    want = plain_scores(rows)
    got = lm.score_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    for r in got:
        n, known, total, base, score = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base)
        # The same with little room for common n-grams, but for the rounding of their probabilities.
        assert r.score == pytest.approx(score, rel=0.02, abs=0.05)
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 1)
    unseen = [r for r in got if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_trie_lookups(tmp_path):
    rng = np.random.default_rng(0)
    for n, top in ((1, 1), (5, 100), (1000, 50), (10_000, 10**9)):
        values, index = np.sort(rng.integers(0, top, n)), rng.integers(0, n, 500)
        assert (EliasFano.build(values).get(index) == values[index]).all()
    key = np.unique(rng.integers(0, 50, 3000) * 200 + rng.integers(0, 200, 3000))
    level = Level.build(key // 200, key % 200, 60, rng.random(len(key)), rng.random(60))
    (tmp_path / "trie").write_bytes(to_bytes([level, level]))
    context, word = rng.integers(-1, 60, 5000), rng.integers(-1, 200, 5000)
    place = {k: i for i, k in enumerate(key.tolist())}
    want = [place.get(c * 200 + w, -1) if c >= 0 and w >= 0 else -1 for c, w in zip(context.tolist(), word.tolist())]
    assert open_file(str(tmp_path / "trie"))[1].find(context, word).tolist() == want


def test_empty_table(spark):
    assert lm.score_documents(spark.createDataFrame([], DOCS)).count() == 0
