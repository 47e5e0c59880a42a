"""Byte-pair encoding against the tokenizer library, and decoding against the text."""

import os
import random
import sys

import numpy as np
import pytest

from graphmill.llm import byte_bpe, token_counts

DOCS = "doc_id bigint, text string, ids string, row string"


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def texts():
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x250) if c] + list(" 　\u0085 漢字🙂а́") + ["\x1c", "\x1f"]
    out = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(60)]
    out += ["".join(rng.choice("the and ing tion 's 12 ") for _ in range(rng.randrange(300))) for _ in range(60)]
    return out + [None, "", " ", "we're I'LL don't", "<|endoftext|>", "a" * 30_000, "-=" * 400, "x\n\n \n  y  ", "word " * 5000]


@pytest.mark.parametrize("most", [0, 30, 1 << 20])
def test_ids_are_those_of_the_library(spark, ranks, most):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())]
    got = byte_bpe.encode_documents(spark.createDataFrame(rows, DOCS).repartition(3), ranks, most)
    assert got.columns == ["doc_id", "text", "row", "ids"]
    library = token_counts._encoding(ranks)
    for r in got.select("*", byte_bpe.decode_ids(got.ids, ranks).alias("decoded")).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert r.decoded.decode() == (r.text or "")


def test_rare_words_are_merged_together(spark, ranks):
    words = {t for t in texts() if t} | {f"qz{i:x}w" * (1 + i % 60) for i in range(3000)}
    library = byte_bpe._long_encoder(ranks)
    assert {w: np.frombuffer(ids, "<i4").tolist() for w, ids in byte_bpe.word_ids(words, ranks).items()} == {
        w: library.encode_ordinary(w) for w in words}
    # the ranks are no part of the plan, where the driver would hold them many times over
    plan = byte_bpe.encode_documents(spark.createDataFrame([(1, "a b", "", "")], DOCS), ranks)._jdf.queryExecution().toString()
    assert "aggregate(" not in plan and "from_json" not in plan and "keys: [" not in plan


@pytest.mark.parametrize("form", ["{}漢 ", "{}7\n"])
def test_split_agrees_with_the_library_on_all_characters(ranks, form):
    split, library, whole = byte_bpe._splitter(*byte_bpe.exact_pattern()), token_counts._encoding(ranks), byte_bpe._long_encoder(ranks)
    characters = [chr(c) for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for k in range(0, len(characters), 5000):
        text = "".join(map(form.format, characters[k : k + 5000]))
        assert [i for word in split(text) for i in whole.encode_ordinary(word)] == library.encode_ordinary(text)
    assert split("\U00011DB6漢")[0] == "\U00011DB6"


def test_empty_table(spark, ranks):
    assert byte_bpe.encoded_digests(spark.createDataFrame([], DOCS), ranks).count() == 0
