"""Train an n-gram language model on a corpus and score every document with it.

Words and n-grams are counted over all training documents, and every n-gram
that occurs at least twice is kept.  What is not kept goes to the back-off
weights, so the probabilities after each context add up to one:

    P(w | context) = (count - D) / count of context + back-off * P(w | shorter context)

The logarithm of a text's probability is a sum over its runs of one to
``ORDER`` tokens: each kept n-gram adds what it gains over its back-off estimate,
and its own back-off weight, which the token after it is given.  So the order in
which n-grams are looked up does not matter.  Common ones form a compact trie in
a file that tasks map into memory; all others stay in tables and are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm.ngram_trie import Level, open_file, to_bytes
from graphmill.llm.words import Words, blocks, mix
from graphmill.sources.stage import free_shuffles, fresh_folder, save_stage
from graphmill.sources.tables import read_table

ORDER = 3
DISCOUNT = 0.75
#: Occurrences from which an n-gram is kept.
LEAST = 2
#: N-grams of one length, and words, that are sent to all tasks, at most; the others are joined.
MOST = 1 << 20
#: N-grams that are counted together in a task before they are passed on.
COUNTED = 1 << 22
FOLDS = 5
#: The token that ends every document; no word has this hash.
END = np.uint64(0)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a hash of its id; one without an id is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 1, F.lit(False))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, row)`` of each text's words in lower case and its end."""
    words = Words(texts, lower=True)
    ends = words.first[1:]
    return np.insert(np.maximum(words.hashes(), np.uint64(1)), ends, END), np.insert(words.row, ends, np.arange(len(ends)))


def _key(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The key of each n-gram, from those of its first and its last n - 1 tokens."""
    return mix(mix(first) + last)


def _runs(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(at, first, last)``: where each run of ``n`` tokens in one text ends, and the keys of its two parts."""
    keys = hashes
    for _ in range(n - 2):
        keys = np.append(END, _key(keys[:-1], keys[1:]))
    at = np.flatnonzero(row[n - 1 :] == row[: max(len(row) - n + 1, 0)]) + n - 1
    return at, keys[at - 1], keys[at]


def _counted(documents: DataFrame, names: list[str], keys: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
    """Columns ``names`` and ``n``: how often ``keys`` gives each key over all texts, added up in tasks first."""
    schema = pa.schema([(name, pa.int64()) for name in [*names, "n"]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def summed() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held)]
            held.clear()
            if len(columns) == 1:
                key, n = np.unique(columns[0], return_counts=True)
                columns = [key]
            else:
                _, at, n = np.unique(_key(*columns), return_index=True, return_counts=True)
                columns = [c[at] for c in columns]
            return pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(n)], schema=schema)

        for batch in batches:
            for texts in blocks(batch.column("text")):
                held.append(keys(texts))
                if sum(len(h[0]) for h in held) >= COUNTED:
                    yield summed()
        if held:
            yield summed()

    return documents.select("text").mapInArrow(count, ", ".join(f"{name} bigint" for name in schema.names)).groupBy(*names).agg(
        F.sum("n").alias("n"))


class Lexicon:
    """Common words by hash, with their exact counts, and the totals of the training text."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, tokens: int, distinct: int, least: float):
        self.hashes, self.counts, self.tokens, self.distinct = hashes, counts, tokens, distinct
        #: Occurrences from which a word is common.
        self.least = least

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 if it is not common."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def in_ngrams(self, word: np.ndarray) -> np.ndarray:
        """Whether each word, by its number, may stand in an n-gram that is kept."""
        may = np.full(len(word), self.least > LEAST)
        may[word >= 0] = self.counts[word[word >= 0]] >= LEAST
        return may

    def log_p(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def lexicon(counts: DataFrame) -> Lexicon:
    """The most common words of ``(key, n)``, as many as there is room for; equally common ones go together."""
    distinct, tokens = counts.agg(F.count("*"), F.sum("n")).first()
    held, least = 0, None
    for n, words in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.col("n").desc()).toLocalIterator():
        if held + words > MOST:
            break
        held, least = held + words, n
    common = counts.where(F.col("n") >= least).toArrow() if least else pa.table({"key": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    hashes = common.column("key").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Lexicon(hashes[order], common.column("n").to_numpy()[order], tokens or 0, distinct, least or np.inf)


def walk(levels: list[Level], word: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
    """For each length, the node of the n-gram that ends at each token, or -1."""
    nodes = [word]
    follows = np.append(False, row[1:] == row[:-1])
    for level in levels:
        context = np.where(follows, np.append(-1, nodes[-1][:-1]), -1) if len(word) else word
        nodes.append(level.find(context, word))
    return nodes


def train(training: DataFrame, counts: DataFrame, words: Lexicon, order: int = ORDER) -> tuple[list[DataFrame], list[Level]]:
    """The model of the texts of ``training``: a table for each length from one word up, and the trie of common n-grams.

    Tables have ``key``, ``n``, the probability ``p`` after the context, its
    ``gain`` over the back-off estimate and the weight ``back`` of what follows,
    both as logarithms.
    """
    spark = training.sparkSession
    shared = spark.sparkContext.broadcast(words)

    @F.arrow_udf("bigint")
    def key(first: pa.Array, last: pa.Array) -> pa.Array:
        return pa.array(_key(first.to_numpy().view(np.uint64), last.to_numpy().view(np.uint64)).view(np.int64))

    tables, ngrams = [], []
    table = counts.select("key", "n", ((F.col("n") + 0.5) / F.lit(words.tokens + 0.5 * (words.distinct + 1))).alias("p"), F.lit(0.0).alias("gain"))
    for n in range(2, order + 1):

        def parts(texts: pa.Array, n: int = n) -> list[np.ndarray]:
            hashes, row = _tokens(texts)
            may = shared.value.in_ngrams(shared.value.find(hashes))
            at, first, last = _runs(hashes, row, n)
            kept = np.logical_and.reduce([may[at - k] for k in range(n)])
            return [first[kept], last[kept]]

        ngrams.append(save_stage(_counted(training, ["first", "last"], parts).where(F.col("n") >= LEAST), fresh_folder(spark, f"{n}-grams")))
        free_shuffles(spark)
        taken = ngrams[-1].groupBy(F.col("first").alias("of")).agg(F.sum(F.col("n") - DISCOUNT).alias("taken"))
        back = F.log10(1 - F.coalesce("taken", F.lit(0.0)) / F.col("n"))
        tables.append(save_stage(table.join(taken, F.col("key") == F.col("of"), "left").select("key", "n", "p", "gain", back.alias("back")),
                                 fresh_folder(spark, f"{n - 1}-gram-values")))
        context = tables[-1].select(F.col("key").alias("first"), F.col("n").alias("of"), F.pow(F.lit(10.0), "back").alias("weight"))
        shorter = tables[-1].select(F.col("key").alias("last"), F.col("p").alias("lower"))
        backed_off = F.col("weight") * F.col("lower")
        p = (F.col("n") - DISCOUNT) / F.col("of") + backed_off
        table = ngrams[-1].join(context, "first").join(shorter, "last").select(
            key("first", "last").alias("key"), "n", p.alias("p"), F.log10(p / backed_off).alias("gain"))
    tables.append(save_stage(table.withColumn("back", F.lit(0.0)), fresh_folder(spark, f"{order}-gram-values")))
    free_shuffles(spark)
    return tables, common_levels(words, tables, ngrams)


def common_from(words: Lexicon) -> float:
    """Occurrences from which n-grams are in the trie: no more than ``MOST`` of one length can have so many."""
    return max(LEAST, words.tokens / MOST)


def common_levels(words: Lexicon, tables: list[DataFrame], ngrams: list[DataFrame]) -> list[Level]:
    """The trie of common n-grams; the parts of a common n-gram are common too."""
    least, common = words.least, F.col("n") >= common_from(words)

    def values(table: DataFrame, keys: np.ndarray, name: str, least: float) -> np.ndarray:
        """Column ``name`` for each of ``keys``, which are those with ``least`` occurrences."""
        rows = table.where(F.col("n") >= F.lit(float(least))).select("key", name).toArrow()
        of, value = rows.column("key").to_numpy().view(np.uint64), rows.column(name).to_numpy()
        out = np.empty(len(keys))
        out[np.argsort(keys)] = value[np.argsort(of)]
        return out

    levels, keys, last_word = [], words.hashes, np.arange(len(words.hashes))
    for below, table, found in zip(tables, tables[1:], ngrams):
        rows = found.where(common).select("first", "last").toArrow()
        first, last = (rows.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        by_key = np.argsort(keys)
        node = lambda of: by_key[np.searchsorted(keys, of, sorter=by_key)]
        context, word = node(first), last_word[node(last)]
        in_order = np.lexsort((word, context))
        context, word, own = context[in_order], word[in_order], _key(first, last)[in_order]
        levels.append(Level.build(context, word, len(keys), values(table, own, "gain", common_from(words)), values(below, keys, "back", least)))
        keys, last_word, least = own, word, common_from(words)
    return levels


def share_file(spark: SparkSession, levels: list[Level]) -> str:
    """Write the levels to the shared folder and give all tasks the file; returns its name."""
    name, folder = f"{uuid.uuid4().hex}.trie", fresh_folder(spark, "language-model")
    store, path = pafs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(to_bytes(levels))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


_opened: dict[str, list[Level]] = {}


def _levels(name: str) -> list[Level]:
    if name not in _opened:
        _opened.clear()
        _opened[name] = open_file(SparkFiles.get(name))
    return _opened[name]


def score_documents(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Train on the documents that are not held out and score all rows of ``documents`` (``doc_id, text``).

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score``, the log10 probability by smoothed word counts alone, and
    ``score``, that by the model.  A null text counts as empty and has only its
    end; repeated rows are trained on and scored each time.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("version"))
    training = documents.where(~held_out(F.col("doc_id")))
    counts = save_stage(_counted(training, ["key"], lambda texts: [_tokens(texts)[0]]), fresh_folder(spark, "word-counts"))
    words = lexicon(counts)
    tables, levels = train(training, counts, words, order)
    name, in_trie = share_file(spark, levels), common_from(words)
    shared = spark.sparkContext.broadcast(words)
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("gain", pa.float64())])

    def scores(texts: pa.Array) -> pa.Array:
        """What is known of each text from common words and n-grams; other words count as unseen."""
        words, levels = shared.value, _levels(name)
        hashes, row = _tokens(texts)
        word = words.find(hashes)
        common = word >= 0
        alone = np.full(len(word), words.log_p(0))
        alone[common] = words.log_p(words.counts[word[common]])
        gain = np.zeros(len(word))
        nodes = walk(levels, word, row)
        for level, before, node in zip(levels, nodes, nodes[1:]):
            context = np.flatnonzero((row[1:] == row[:-1]) & (before[:-1] >= 0))
            gain[context] += level.back(before[context])
            found = node >= 0
            gain[found] += level.log_p(node[found])
        by_row = lambda x: np.bincount(row, x, minlength=len(texts))
        return pa.StructArray.from_arrays([
            pa.array(by_row(None).astype(np.int64)), pa.array(by_row(common).astype(np.int64)), pa.array(by_row(alone)),
            pa.array(by_row(gain))], fields=list(kind))

    @F.arrow_udf("struct<n_tokens bigint, n_known bigint, base double, gain double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scores(t) for t in blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words and n-grams of each text that are not common but may be in the tables."""
        words, levels = shared.value, _levels(name)
        for batch in batches:
            version, begin = batch.column("version").to_numpy(), 0
            for texts in blocks(batch.column("text")):
                hashes, row = _tokens(texts)
                word = words.find(hashes)
                at = np.flatnonzero(word < 0)
                asked, of = [hashes[at]], [row[at]]
                if in_trie > LEAST:
                    may = words.in_ngrams(word)
                    for n, node in enumerate(walk(levels, word, row)[1:], 2):
                        at, first, last = _runs(hashes, row, n)
                        open_ = np.logical_and.reduce([node[at] < 0, *(may[at - k] for k in range(n))])
                        asked.append(_key(first[open_], last[open_]))
                        of.append(row[at[open_]])
                yield pa.RecordBatch.from_arrays([pa.array(version[begin + np.concatenate(of)]), pa.array(np.concatenate(asked).view(np.int64))],
                                                 names=["of", "key"])
                begin += len(texts)

    scored = save_stage(documents.select("doc_id", "version", score.asNondeterministic()("text").alias("s")).select(
        "doc_id", "version", "s.*"), fresh_folder(spark, "scores"))
    log_p = F.log10((F.col("n") + 0.5) / 0.5)  # over that of an unseen word
    values = tables[0].select("key", F.lit(1).alias("known"), log_p.alias("alone"), F.col("back").alias("more"))
    for table in tables[1:] if in_trie > LEAST else []:
        values = values.unionAll(table.where(F.col("n") < in_trie).select("key", F.lit(0), F.lit(0.0), F.col("gain") + F.col("back")))
    found = save_stage(documents.select("version", "text").mapInArrow(others, "of bigint, key bigint").join(values.hint("shuffle_hash"), "key").groupBy("of").agg(
        F.sum("known").alias("also_known"), F.sum("alone").alias("also"), F.sum("more").alias("more")), fresh_folder(spark, "other-ngrams"))
    free_shuffles(spark)
    # Copies of a row have asked for the same, so each gets its share of the sum.
    copies = scored.groupBy(F.col("version").alias("of")).agg(F.count("*").alias("copies"))
    found = found.join(copies, "of").select("of", *((F.col(c) / F.col("copies")).alias(c) for c in ("also_known", "also", "more")))
    base = F.col("base") + F.coalesce("also", F.lit(0.0))
    return scored.join(found, F.col("version") == F.col("of"), "left").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce(F.round("also_known").cast("bigint"), F.lit(0))).alias("n_known"), F.lit(words.tokens).cast("bigint").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a data folder's documents by a model of four fifths of them."""
    return score_documents(read_table(spark, data_dir, "documents"))
