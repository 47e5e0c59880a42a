"""Token totals for every context limit, from one exact histogram of document lengths.

Documents are encoded once and only their lengths are kept, as counts per
length.  Sums from the long end of that histogram then answer, for any limit,
how many documents reach it, how many tokens are left after cutting every
document there, and which share of documents fits.
"""

from __future__ import annotations

import base64
import functools
import os

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from graphmill.llm.words import blocks
from graphmill.sources.stage import fresh_folder, save_stage
from graphmill.sources.tables import read_table

#: How text is split before byte pairs are merged; the rank files belong to this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> bytes:
    """A rank file (``base64-token rank`` lines), read where the job is started."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})


def token_count(text: Column, ranks: bytes) -> Column:
    """The number of tokens of a text, without special tokens; 0 for a null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode = _encoding(ranks).encode_ordinary
        return pa.array([len(encode(t or "")) for block in blocks(texts) for t in block.to_pylist()], pa.int64())

    return count(text)


def length_table(lengths: DataFrame) -> DataFrame:
    """Per distinct ``n_tokens`` of ``lengths``: its documents and the sums at that context limit.

    * ``n_docs``: documents of exactly this length
    * ``docs_at_least``, ``tokens_at_least``: documents that reach the limit, and all their tokens
    * ``truncated_tokens``: tokens left when every document is cut at the limit
    * ``fitting_share``: share of documents that are not cut, so that the first
      length with a share of q or more is the q-quantile
    """
    spark = lengths.sparkSession
    # Lengths are dealt out by range, so that no task adds up the whole histogram.
    counts = save_stage(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).repartitionByRange("n_tokens")
        .withColumn("range", F.spark_partition_id()), fresh_folder(spark, "token-lengths"))
    tokens = F.col("n_tokens") * F.col("n_docs")
    totals = counts.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    longer = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    everything = Window.partitionBy()
    after = totals.select("range", *(F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_after") for c in ("docs", "tokens")),
                          *(F.sum(c).over(everything).alias(f"all_{c}") for c in ("docs", "tokens")))
    inside = Window.partitionBy("range").orderBy(F.col("n_tokens").desc())
    summed = counts.withColumn("docs", F.sum("n_docs").over(inside)).withColumn("tokens", F.sum(tokens).over(inside)).join(
        after, "range").withColumn("docs_at_least", F.col("docs") + F.col("docs_after")).withColumn(
        "tokens_at_least", F.col("tokens") + F.col("tokens_after"))
    return summed.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("fitting_share"))


def truncated_total(table: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at ``limit``, which need not be a length that occurs."""
    above = table.where(F.col("n_tokens") >= limit).orderBy("n_tokens").first()
    if above is None:
        return table.agg(F.max("truncated_tokens")).first()[0] or 0
    return above.truncated_tokens - (above.n_tokens - limit) * above.docs_at_least


def document_lengths(documents: DataFrame, ranks: bytes) -> DataFrame:
    """The :func:`length_table` of ``documents``; a null text has length 0, repeated rows count each time."""
    return length_table(documents.select(token_count(F.col("text"), ranks).alias("n_tokens")))


def document_length_table(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token totals of a data folder's documents, by the rank file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return document_lengths(read_table(spark, data_dir, "documents"), ranks)
