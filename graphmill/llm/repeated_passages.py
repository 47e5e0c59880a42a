"""Remove every passage of a corpus that already stands earlier in it.

Each string of ``length`` bytes is represented by the smallest hash among the
grams that it holds.  Equal strings have the same one, so the corpus is cut into
passages, stretches of strings with one representative, and passages are sent to
shards by it.  No string is in two passages, and all its copies are in one
shard.  There the suffix array of the passages tells which strings are equal;
all but the first are marked, and what they cover goes.

A passage that occurs again as a whole enters the suffix array once, as its
first occurrence: the strings of all others have an earlier equal.  Each task
sets such repeats aside before anything is shuffled, so that a passage which
stands in a third of all documents is sent once for every few thousand of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm.suffix_array import first_equal
from graphmill.llm.words import blocks, mix, span_hashes, text_bytes
from graphmill.sources.tables import read_table

#: Bytes of the shortest passage that is removed.
LENGTH = 100
#: Bytes of a gram; a passage is compared only if it shares one.
GRAM = 16
#: Bytes of text for each shard.
SHARD_BYTES = 2 << 20
#: Bytes of text that are hashed at a time.
HASHED_BYTES = 1 << 18
#: Bytes of text whose passages are sent together.
SENT_BYTES = 8 << 20
#: In no UTF-8 text, so it ends a passage.
END = b"\xff"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPAN = np.dtype([("id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("stop", "<i4")])
_PASSAGE = np.dtype([*((f, _SPAN[f]) for f in _SPAN.names), ("gram", "<u4"), ("loops", "?")])
_SENT = pa.schema([("shard", pa.int32()), ("passages", pa.binary()), ("text", pa.binary()), ("known", pa.binary())])
_SPANS = pa.schema([("id", pa.int64()), ("version", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on."""
    eight = np.ndarray(len(raw) + 1, "<u8", np.concatenate([raw, np.zeros(8, np.uint8)]), strides=(1,))
    value, width = mix(eight[: max(len(raw) - 7, 0)] + _STEP), 8
    while width < GRAM:
        value = mix(value[:-width] * _STEP + value[width:])
        width *= 2
    return value


def smallest_of(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` neighbours."""
    width = 1
    while width * 2 <= count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - count + width], values[count - width :]) if count > width else values


def passages(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """``(row, start, stop, gram, loops, content)`` of all passages.

    ``start`` and ``stop`` count bytes of the text, ``gram`` is the
    representative, ``loops`` tells if it stands in the passage twice, and
    ``content`` is a hash of the passage.
    """
    raw, offsets = text_bytes(texts)
    if len(raw) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool, np.uint64))
    grams = gram_hashes(raw)
    gram = smallest_of(grams, length - GRAM + 1)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.flatnonzero(row[: len(gram)] == row[length - 1 :])
    gram, of = gram[at], row[at]
    first = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (of[1:] != of[:-1])))[: len(at)]
    start, stop = at[first], np.append(at[first[1:] - 1], at[-1:]) + length
    row, gram, held = of[first], gram[first], stop - start - GRAM + 1
    before = np.cumsum(held) - held
    inside = np.repeat(start - before, held) + np.arange(held.sum())
    loops = np.add.reduceat(grams[inside] == np.repeat(gram, held), before, dtype=np.int64) > 1 if len(row) else row > 0
    return row, start - offsets[row], stop - offsets[row], gram, loops, span_hashes(raw, start, stop)


def _merged(spans: np.ndarray) -> np.ndarray:
    """Spans in order, those that touch in one document as one."""
    if not len(spans):
        return spans
    new = np.append(True, (spans["id"][1:] != spans["id"][:-1]) | (spans["version"][1:] != spans["version"][:-1])
                    | (spans["start"][1:] > spans["stop"][:-1]))
    merged = spans[new]
    merged["stop"] = spans["stop"][np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]
    return merged


def _repeats(found: np.ndarray, content: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first, later)``: the first passage of each content, and those that repeat it; ``found`` is in order.

    Copies of a row have their passages at the same places and are neither.
    """
    _, at, of = np.unique(content, return_index=True, return_inverse=True)
    first = np.zeros(len(found), bool)
    first[at] = True
    place = ["id", "version", "start"]
    return first, found[place] != found[at[of]][place]


def _send(batch: pa.RecordBatch, shards: int, length: int) -> pa.RecordBatch:
    """The distinct passages of a batch by shard, and the spans that repeat them within the batch."""
    batch = batch.sort_by([("id", "ascending"), ("version", "ascending")])
    texts, parts, before = batch.column("text"), [], 0
    for block in blocks(texts, HASHED_BYTES):
        row, *rest = passages(block, length)
        parts.append((row + before, *rest))
        before += len(block)
    row, start, stop, gram, loops, content = (np.concatenate(p) for p in zip(*parts))
    found = np.empty(len(row), _PASSAGE)
    found["id"], found["version"] = batch.column("id").to_numpy()[row], batch.column("version").to_numpy()[row]
    found["start"], found["stop"], found["gram"] = start, stop, gram >> np.uint64(8)
    found["loops"] = loops
    first, later = _repeats(found, content)
    known = _merged(found[later][list(_SPAN.names)].astype(_SPAN)).tobytes()

    raw, offsets = text_bytes(texts)
    raw, begin = raw.tobytes(), offsets[row] + start
    end = begin + stop - start
    shard = (mix(gram) % np.uint64(shards)).astype(np.int64)
    own = np.flatnonzero(first)
    own = own[np.argsort(shard[own], kind="stable")]
    out = []
    for part in np.split(own, np.flatnonzero(np.diff(shard[own])) + 1):
        if len(part):
            text = b"".join([raw[a:b] for a, b in zip(begin[part].tolist(), end[part].tolist())])
            out.append((shard[part[0]], found[part].tobytes(), text, known))
            known = b""
    pack = zstandard.ZstdCompressor().compress
    columns = list(zip(*out)) or [()] * len(_SENT)
    return pa.record_batch([pa.array(columns[0], pa.int32()), *(pa.array(map(pack, c), pa.binary()) for c in columns[1:])], schema=_SENT)


def _compare(sent: pa.Table, length: int) -> pa.Table:
    """The spans of one shard's passages that have an earlier equal."""
    unpack = zstandard.ZstdDecompressor().decompress
    packed, text, known = (b"".join([unpack(x) for x in sent.column(c).to_pylist()]) for c in ("passages", "text", "known"))
    found, known = np.frombuffer(packed, _PASSAGE), [np.frombuffer(known, _SPAN)]
    end = np.cumsum(found["stop"] - found["start"], dtype=np.int64)
    begin = end - (found["stop"] - found["start"])
    content = span_hashes(np.frombuffer(text, np.uint8), begin, end)
    # equal strings have the same representative, in two passages or at two places of one
    _, kind, times = np.unique(found["gram"], return_inverse=True, return_counts=True)
    shared = (times[kind] > 1) | found["loops"]
    order = np.lexsort((found["start"], found["version"], found["id"]))
    order = order[shared[order]]
    found = found[order]
    first, later = _repeats(found, content[order])
    known.append(found[later][list(_SPAN.names)].astype(_SPAN))

    found, own = found[first], order[first]
    if len(found):
        raw = np.frombuffer(b"".join([text[a:b] + END for a, b in zip(begin[own].tolist(), end[own].tolist())]), np.uint8)
        size = found["stop"] - found["start"] + 1
        stop = np.cumsum(size, dtype=np.int64)
        again = np.flatnonzero(first_equal(raw, length) < np.arange(len(raw)))
        of = np.searchsorted(stop, again, "right")
        whole = again + length < stop[of]
        again, of = again[whole], of[whole]
        new = np.flatnonzero(np.append(True, (np.diff(again) != 1) | (np.diff(of) != 0)))[: len(again)]
        last = np.append(new[1:], len(again))[: len(new)] - 1
        spans = found[of[new]][list(_SPAN.names)].astype(_SPAN)
        shift = spans["start"] - (stop - size)[of[new]]
        spans["start"], spans["stop"] = again[new] + shift, again[last] + length + shift
        known.append(spans)
    spans = np.concatenate(known)
    return pa.table([spans[f].copy() for f in _SPAN.names], schema=_SPANS)


def _keyed(documents: DataFrame) -> DataFrame:
    """Add ``id``, the ``doc_id`` with a null as the smallest number, and ``version``, which tells texts of one id apart."""
    return documents.select("*", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.hash("text").alias("version"))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, version, start, stop``: bytes of each text that an earlier equal string of ``length`` bytes covers.

    Spans of a text may overlap.
    """
    texts = _keyed(documents.where("text is not null").select("doc_id", "text")).select("id", "version", "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in blocks(batch.column("text"), SENT_BYTES):
                yield _send(batch.slice(at, len(texts)), shards, length)
                at += len(texts)

    sent = texts.mapInArrow(send, "shard int, passages binary, text binary, known binary")
    return sent.groupBy("shard").applyInArrow(lambda table: _compare(table, length), "id bigint, version int, start int, stop int")


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, list[dict]]:
    """The bytes outside the spans, and the spans joined where they touch."""
    kept, joined, at = [], [], 0
    for span in sorted(spans or [], key=lambda s: s["start"]):
        if joined and span["start"] <= at:
            joined[-1]["stop"] = max(at, span["stop"])
        else:
            kept.append(text[at : span["start"]])
            joined.append(dict(span))
        at = joined[-1]["stop"]
    return b"".join([*kept, text[at:]]), joined


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, kept, removed``: size of each text, its bytes that stay, and the spans that go.

    A byte goes if a string of ``length`` bytes covers it that also begins
    earlier: in a document with a smaller ``doc_id``, or further ahead in the
    same text; the two may overlap.  What is left is not searched again, and as
    a character can be cut in two, ``kept`` is binary.

    A null text is kept as empty.  A null ``doc_id`` comes first, different
    texts of one id are in an arbitrary but fixed order, and copies of a row are
    one document: all of them keep the same.  Other columns do not matter.
    """
    spans = repeated_spans(documents, length).groupBy("id", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array([compress((t or "").encode()) for t in texts.to_pylist()], pa.binary())

    @F.arrow_udf("struct<n_bytes: bigint, kept: binary, removed: array<struct<start: int, stop: int>>>")
    def cut(packed: pa.Array, found: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        texts = [unpack(t) for t in packed.to_pylist()]
        kept, removed = zip(*map(_cut, texts, found.to_pylist())) if texts else ((), ())
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        return pa.StructArray.from_arrays([pa.array(map(len, texts), pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))],
                                          ["n_bytes", "kept", "removed"])

    # texts are shuffled for this join, so they travel compressed
    texts = _keyed(documents.select("doc_id", "text")).select("doc_id", "id", "version", pack("text").alias("packed"))
    return texts.join(spans, ["id", "version"], "left").select(
        "doc_id", cut.asNondeterministic()("packed", "spans").alias("cut")).select("doc_id", "cut.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of a data folder's documents without the passages that repeat earlier ones."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
