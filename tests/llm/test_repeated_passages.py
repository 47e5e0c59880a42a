"""Repeated passages against looking up every string in a dictionary."""

import random

import numpy as np
import pyarrow as pa
import pytest

from graphmill.llm import repeated_passages as rp
from graphmill.llm.suffix_array import first_equal

DOCS = "doc_id bigint, text string, id string, version string, start int"


def plain(rows, length=rp.LENGTH):
    """``{(doc_id, text): (kept bytes, number of spans)}`` by definition."""
    seen, out = {}, {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw) + 1)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen[raw[i : i + length]] = True
        out[doc_id, text] = bytes(b for b, g in zip(raw, gone) if not g), sum(b and not a for a, b in zip(b"\0" + gone, gone))
    return out


def made_texts(seed, count=160):
    rng = random.Random(seed)
    word = ["".join(rng.choice("abcdeé ß") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    say = lambda n: " ".join(rng.choice(word) for _ in range(n))
    shared = [say(n) for n in (17, 25, 60, 200)]
    texts = ["", None, "x" * 99, "ab" * 400, "ab" * 51, "y" * 101, "\0" * 300]
    while len(texts) < count:
        text = " ".join(rng.choice([say(rng.randrange(40)), rng.choice(shared), rng.choice(shared)[7:-9]]) for _ in range(rng.randrange(5)))
        texts.append(text if rng.random() < 0.8 else rng.choice(texts))
    rng.shuffle(texts)
    return texts


def test_first_equal_strings():
    rng = np.random.default_rng(2)
    for letters, size, length in ((2, 3000, 12), (1, 500, 20), (4, 5000, 9), (200, 900, 8), (3, 2000, 31)):
        raw = rng.integers(0, letters, size).astype(np.uint8)
        raw[size // 2 : size // 2 + size // 4] = raw[: size // 4]
        raw[-1] = 255
        text, first = raw.tobytes(), {}
        want = [first.setdefault(text[i : i + length], i) for i in range(size - length)]
        assert first_equal(raw, length)[: size - length].tolist() == want


def test_each_string_is_in_one_passage():
    texts = made_texts(5)
    row, start, stop, gram, *_ = rp.passages(pa.array(texts), rp.LENGTH)
    of, seen = {}, []
    for r, a, b, g in zip(row.tolist(), start.tolist(), stop.tolist(), gram.tolist()):
        for i in range(a, b - rp.LENGTH + 1):
            assert of.setdefault(texts[r].encode()[i : i + rp.LENGTH], g) == g
            seen.append((r, i))
    assert seen == [(r, i) for r, t in enumerate(texts) for i in range(len((t or "").encode()) - rp.LENGTH + 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_kept_bytes_equal_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(rp, "SHARD_BYTES", 5000)
    texts = made_texts(seed)
    ids = random.Random(seed).sample(range(-50, 2000), len(texts))
    rows = [*zip(ids, texts), *list(zip(ids, texts))[:30], (None, texts[9])]
    docs = spark.createDataFrame([(*r, "", "", 0) for r in rows], DOCS).repartition(4)
    got = rp.remove_repeats(docs).collect()
    want = plain(rows)
    assert sorted((r.n_bytes, bytes(r.kept), len(r.removed), str(r.doc_id)) for r in got) == sorted(
        (len((text or "").encode()), *want[doc_id, text], str(doc_id)) for doc_id, text in rows)
    assert all(sum(s.stop - s.start for s in r.removed) + len(r.kept) == r.n_bytes for r in got)


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
