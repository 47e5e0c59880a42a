"""Length tables against sums over plain lists of lengths."""

import os

import pytest

from graphmill.llm import token_counts

TEXTS = [None, "", "a", "hello world", "hello world", "<|endoftext|> is text", "x" * 5000, "é ü ñ " * 300, "  \n\n "]


@pytest.fixture(scope="module")
def ranks():
    return token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE))


def test_sums_at_every_limit(spark, ranks):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_tokens string")
    encode = token_counts._encoding(ranks).encode_ordinary
    lengths = [len(encode(t or "")) for t in TEXTS]
    table = token_counts.document_lengths(docs, ranks)
    rows = {r.n_tokens: r for r in table.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r.n_docs == lengths.count(limit)
        assert r.docs_at_least == sum(n >= limit for n in lengths)
        assert r.tokens_at_least == sum(n for n in lengths if n >= limit)
        assert r.truncated_tokens == sum(min(n, limit) for n in lengths)
        assert r.fitting_share == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    for limit in (0, 1, 3, 100, 10**6):
        assert token_counts.truncated_total(table, limit) == sum(min(n, limit) for n in lengths)


def test_empty_table(spark, ranks):
    table = token_counts.document_lengths(spark.createDataFrame([], "doc_id bigint, text string"), ranks)
    assert table.count() == 0 and token_counts.truncated_total(table, 5) == 0
