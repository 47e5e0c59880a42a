"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

Encoding splits a text into words and merges each word's bytes pair by pair,
always the pair with the lowest rank.  Many words are merged at once, as rows
of a matrix that loses one column with each merge.  Words are counted over the
whole corpus first, and those that are common enough to be kept at hand are
merged once and written to a table that all tasks read.  Rarer words are merged
in the same way where they occur, once for each block of texts, so that the
table of common words only saves time and every word is encoded.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import sys
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm.token_counts import RANK_FILE, SPLIT_PATTERN, read_ranks
from graphmill.llm.words import blocks
from graphmill.sources.stage import fresh_folder, save_stage
from graphmill.sources.tables import read_table

#: Words whose ids all tasks keep at hand, at most.
COMMON_WORDS = 1 << 19
#: The matrix is copied at each merge; longer words are merged by the tokenizer library.
LONG_WORD = 200
#: Words of up to so many bytes are rows of one matrix.
WIDTHS = (*range(1, 13), 16, 24, 40, 80, LONG_WORD)
#: Rows of one matrix, at most, so that it stays in the processor's cache.
ROWS = 1 << 13
NO_RANK = (1 << 31) - 1
SINGLE_BYTES = {bytes([b]): b for b in range(256)}


@functools.lru_cache(1)
def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token to rank, from ``base64-token rank`` lines."""
    return {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}


class Merges:
    """Which pairs of tokens form another token, by their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.none = max(ranks.values()) + 1  # fills up short rows, and is part of no pair
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left * (self.none + 1) + right] = rank
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(np.fromiter(pairs.values(), np.int32, len(pairs))[order], np.int32(NO_RANK))
        self.of_bytes = self.rank(np.repeat(self.first, 256), np.tile(self.first, 256))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair forms, or ``NO_RANK``."""
        key = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(NO_RANK))

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, 4 bytes each."""
        out = [b""] * len(words)
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = np.searchsorted(WIDTHS, size)
        for w in np.unique(width):
            of_width = np.flatnonzero(width == w)
            for k in range(0, len(of_width), ROWS):
                self._merge_rows(words, size, of_width[k : k + ROWS], WIDTHS[w], out)
        return out

    def _merge_rows(self, words: list[bytes], size: np.ndarray, rows: np.ndarray, n: int, out: list[bytes]) -> None:
        """Put the ids of the words ``rows``, of up to ``n`` bytes each, into ``out``."""
        raw = np.frombuffer(b"".join([words[i].ljust(n) for i in rows.tolist()]), np.uint8).reshape(len(rows), n)
        at = np.arange(n)
        parts = np.where(at < size[rows, None], self.first[raw], np.int32(self.none))
        ranks = np.where(at[1:] < size[rows, None], self.of_bytes[raw[:, :-1] * np.int32(256) + raw[:, 1:]], np.int32(NO_RANK))
        while len(rows):
            each = np.arange(len(rows))
            best = ranks.argmin(1) if n > 1 else each
            token = ranks[each, best] if n > 1 else np.full(len(rows), NO_RANK)
            done = token == NO_RANK
            if done.any():
                ids, ends = parts[done].astype("<i4").tobytes(), (parts[done] != self.none).sum(1)
                for k, (i, end) in enumerate(zip(rows[done].tolist(), ends.tolist())):
                    out[i] = ids[4 * n * k : 4 * (n * k + end)]
                rows, parts, ranks, best, token = (x[~done] for x in (rows, parts, ranks, best, token))
                each = np.arange(len(rows))
            # each row loses the second token of its best pair, and that pair's rank
            parts[each, best] = token
            parts = parts[np.arange(n) != best[:, None] + 1].reshape(len(rows), n - 1)
            ranks = ranks[np.arange(n - 1) != best[:, None]].reshape(len(rows), max(n - 2, 0))
            n -= 1
            before, after = np.flatnonzero(best > 0), np.flatnonzero(best < n - 1)
            ranks[before, best[before] - 1] = self.rank(parts[before, best[before] - 1], token[before])
            ranks[after, best[after]] = self.rank(token[after], parts[after, best[after] + 1])


@functools.lru_cache(1)
def _merges(ranks: bytes) -> Merges:
    return Merges(parse_ranks(ranks))


def word_ids(words: Iterable[str], ranks: bytes) -> dict[str, bytes]:
    """Each word with its ids, 4 bytes each."""
    raw = {word: word.encode() for word in words}
    short = [word for word, of in raw.items() if len(of) <= LONG_WORD]
    ids = dict(zip(short, _merges(ranks).merge([raw[word] for word in short])))
    for word in raw.keys() - ids.keys():
        ids[word] = np.array(_long_encoder(ranks).encode_ordinary(word), "<i4").tobytes()
    return ids


def common_words(documents: DataFrame, ranks: bytes, most: int = COMMON_WORDS) -> str:
    """The folder of a table ``(word, ids)`` of the most common words, by a count over all documents.

    Equally common words are kept or left out together.
    """
    spark = documents.sparkSession
    words = F.explode(F.regexp_extract_all("text", F.lit("(?U)" + SPLIT_PATTERN), F.lit(0)))
    counts = save_stage(documents.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n")),
                        fresh_folder(spark, "word-counts"))
    fewer, least = 0, None
    for n, words in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.col("n").desc()).toLocalIterator():
        if fewer + words > most:
            break
        fewer, least = fewer + words, n

    @F.arrow_udf("binary")
    def ids(words: pa.Array) -> pa.Array:
        words = words.to_pylist()
        of = word_ids(words, ranks)
        return pa.array([of[word] for word in words], pa.binary())

    folder = fresh_folder(spark, "common-words")
    kept = counts.where((F.col("n") >= (least or 1 << 62)) & (F.octet_length("word") <= LONG_WORD)).select("word")
    save_stage(kept.select("word", ids("word").alias("ids")), folder)
    return folder


def _ranges(characters: set[str]) -> str:
    """The characters as ranges of a regular expression's set."""
    codes = np.array(sorted(map(ord, characters)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"\\U{run[0]:08X}-\\U{run[-1]:08X}" for run in runs)


@functools.lru_cache(1)
def exact_pattern() -> tuple[str, str]:
    """The split pattern with letters and numbers as the tokenizer library knows them, and the first that differs.

    Its version of Unicode may differ from that of Python's regular expressions,
    so the library is asked for each class: it leaves out what does not match.
    """
    pattern, differing = SPLIT_PATTERN, {chr(sys.maxunicode)}
    for kind in (r"\p{L}", r"\p{N}"):
        library = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={})
        only_ours, only_theirs = set(), set()
        for first in range(0, sys.maxunicode + 1, 1 << 12):
            characters = "".join(chr(c) for c in range(first, first + (1 << 12)) if not 0xD800 <= c < 0xE000)
            theirs, ours = set(bytes(library.encode_ordinary(characters)).decode()), set(regex.findall(kind, characters))
            only_ours |= ours - theirs
            only_theirs |= theirs - ours
        known = kind
        if only_ours:
            known = f"[{known}--[{_ranges(only_ours)}]]"
        if only_theirs:
            known = f"[{known}||[{_ranges(only_theirs)}]]"
        pattern = pattern.replace(kind, known)
        differing |= only_ours | only_theirs
    return pattern, min(differing)


@functools.lru_cache(1)
def _splitter(pattern: str, first: str) -> Callable[[str], list[str]]:
    """A function that splits a text into words, by what :func:`exact_pattern` found."""
    # few texts have characters from there on, and the exact pattern takes twice as long
    plain, exact = regex.compile(SPLIT_PATTERN).findall, regex.compile(pattern, regex.V1).findall
    special = re.compile(f"[{first}-\U0010FFFF]").search
    return lambda text: exact(text) if special(text) else plain(text)


@functools.lru_cache(1)
def _long_encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=parse_ranks(ranks), special_tokens={})


@functools.lru_cache(1)
def _known(folder: str) -> dict[str, bytes]:
    """The common words as a dictionary, read once in each Python process."""
    store, path = pafs.FileSystem.from_uri(folder)
    table = pq.read_table(path, filesystem=store)
    return dict(zip(table.column("word").to_pylist(), table.column("ids").to_pylist()))


def encode_documents(documents: DataFrame, ranks: bytes, most: int = COMMON_WORDS) -> DataFrame:
    """``documents`` with ``ids``, the tokens of ``text`` as ``array<int>``, without special tokens.

    All rows and columns stay, but for a column ``ids`` that was there before.
    A null or empty text has no tokens.
    """
    folder = common_words(documents, ranks, most)
    pattern = exact_pattern()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        known, find, parts = _known(folder), _splitter(*pattern), []
        for block in blocks(texts):
            words = [find(text or "") for text in block.to_pylist()]
            rare = word_ids(set(chain.from_iterable(words)).difference(known), ranks)
            rows = [b"".join([known.get(word) or rare[word] for word in of]) for of in words]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4"))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return documents.select(*(documents[c] for c in documents.columns if c != "ids"),
                            encode.asNondeterministic()(documents["text"]).alias("ids"))


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that a list of ids stands for: its tokens, one after the other."""
    tokens = parse_ranks(ranks)
    texts = [""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        texts[rank] = token.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(texts, separators=(",", ":"))), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")


def encoded_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what encoding and decoding each text gave."""
    encoded = encode_documents(documents.select("doc_id", "text"), ranks).select(
        "doc_id", "ids", decode_ids(F.col("ids"), ranks).alias("decoded"))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode a data folder's documents by the rank file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return encoded_digests(read_table(spark, data_dir, "documents"), ranks)
