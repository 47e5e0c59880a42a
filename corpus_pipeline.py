"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes ``(spark, docs, data_dir)``, works on all rows that the stage
before it kept, and returns a table with the same columns; the last one adds
the token ids.  ``run`` writes every stage's result and reads it back, so a
stage starts from files that outlive any executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm import byte_bpe, line_dedup, ngram_join, quality_rules, source_mix
from graphmill.sources.stage import fresh_folder, save_stage
from graphmill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_quality(docs, read_table(spark, data_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that came before; a document that has no words left by this goes too."""
    deduped = line_dedup.dedupe_lines(docs)
    left = deduped.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*(F.length("text").cast("bigint").alias(c) if c == "n_chars" else c for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words."""
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text, by the rank file in ``$TOKENIZER_DIR``."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return byte_bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", remove_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_stage(stage(spark, docs, data_dir), fresh_folder(spark, name.replace(" ", "-")))
    return docs
