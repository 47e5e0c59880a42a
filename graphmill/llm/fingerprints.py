"""Document fingerprints that say which passages two versions differ in.

A text is cut into paragraphs at places that its own words choose, so that an
edit changes only the paragraphs around it.  The digests of the distinct
paragraphs go into an invertible Bloom lookup sketch: each digest is added to
one cell in each of three parts.  Subtracting two sketches cancels what the
versions share.  Cells that hold a single digest then give it away; taking it
out of its other cells frees further ones, until the sketch is empty and the
whole difference is known.  A sketch that is too small for the difference gets
stuck, and both texts are sketched again with twice the cells.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.llm.words import Words, mix, span_hashes
from graphmill.sources.tables import read_table

PARTS = 3
#: Cells of a stored fingerprint.
CELLS = 12
#: One word in so many ends a paragraph.
PARAGRAPH_WORDS = 8

_PART = np.arange(1, PARTS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
COMPARED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                       ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def paragraph_digests(text: str) -> np.ndarray:
    """The distinct digests of a text's paragraphs; white space counts as part of them."""
    words = Words(pa.array([text]))
    if not len(words.raw):
        return np.empty(0, np.uint64)
    start = np.append(0, words.start[1:])  # each word with what follows it, the first with what comes before
    word = span_hashes(words.raw, start, np.append(start[1:], len(words.raw)))
    first = np.append(0, np.flatnonzero(word[:-1] % np.uint64(PARAGRAPH_WORDS) == 0) + 1)
    place = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
    return np.unique(np.add.reduceat(mix(word + mix(place.astype(np.uint64))), first))


def _change(cells: np.ndarray, digests: np.ndarray, times: np.ndarray | int) -> None:
    """Add each digest ``times`` times: rows of ``cells`` are counts, sums of digests and sums of checks."""
    size = np.uint64(cells.shape[1] // PARTS)
    at = (mix(digests + _PART) % size + np.arange(PARTS, dtype=np.uint64)[:, None] * size).astype(np.int64)
    times = np.broadcast_to(np.asarray(times, np.int64).astype(np.uint64), digests.shape)
    for row, value in enumerate((times, digests * times, mix(~digests) * times)):
        np.add.at(cells[row], at, np.broadcast_to(value, at.shape))


def sketch(digests: np.ndarray, size: int = CELLS) -> np.ndarray:
    """The sketch of a set of digests in ``size`` cells; all sums wrap around at 64 bits."""
    cells = np.zeros((3, size), np.uint64)
    _change(cells, digests, 1)
    return cells


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """``(digests only in the first, only in the second)`` of two subtracted sketches; None if it gets stuck."""
    cells, found = difference.copy(), [[], []]
    one = np.uint64(1)
    while cells.any():
        count = cells[0]
        digest = cells[1] * count  # count is 1 or -1 where it matters
        single = ((count == one) | (count == ~np.uint64(0))) & (cells[2] * count == mix(~digest))
        digest, at = np.unique(digest[single], return_index=True)
        if not len(digest) or len(found[0]) > difference.shape[1]:
            return None
        sign = count[single][at].astype(np.int64)
        found[0].append(digest[sign > 0])
        found[1].append(digest[sign < 0])
        _change(cells, digest, -sign)
    return tuple(np.concatenate([np.empty(0, np.uint64), *side]) for side in found)


def difference(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests that only ``a`` and only ``b`` has, by sketches as large as it takes.

    The first ones mostly have room for texts that share nothing.
    """
    size = CELLS
    while size < (len(a) + len(b)) * 1.5:
        size *= 2
    while (found := peel(sketch(a, size) - sketch(b, size))) is None:
        size *= 2
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared digests over all digests; 1 for two empty texts."""
    apart = sum(map(len, difference(a, b)))
    return (len(a) + len(b) - apart) / max(len(a) + len(b) + apart, 1) if len(a) + len(b) else 1.0


def fingerprint(digests: np.ndarray) -> str:
    """The text's smallest sketch as base64: per cell 2 bytes of count, 8 of digests, 4 of checks."""
    count, total, check = sketch(digests)
    return base64.b64encode(count.astype("<u2").tobytes() + total.astype("<u8").tobytes() + check.astype("<u4").tobytes()).decode()


def beside_next(documents: DataFrame) -> DataFrame:
    """``doc_id, text, block, guest``: documents in order of their ids, one partition for each block.

    The first document of a block also visits the block before it, behind its
    last one, and that of the first block visits the last.
    """
    spark = documents.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = documents.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.1 / count) if count > 1 else []
    bounds = np.unique(np.array(bounds, np.int64))

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(), "right"), pa.int32())

    # one row for each block
    firsts = documents.select("doc_id", block("doc_id").alias("block")).groupBy("block").agg(
        F.count_if(F.col("doc_id").isNull()).alias("nulls"), F.min("doc_id").alias("first")).orderBy("block").collect()
    visits = {(None if r.nulls else r.first): firsts[k - 1].block for k, r in enumerate(firsts)}

    @F.arrow_udf("array<int>")
    def places(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(), "right").tolist()
        return pa.array([[b, visits[i]] if i in visits else [b] for b, i in zip(own, ids.to_pylist())], pa.list_(pa.int32()))

    placed = documents.select("doc_id", "text", F.posexplode(places("doc_id")).alias("guest", "block"))
    return placed.repartitionById(count, F.col("block")).sortWithinPartitions("guest", "doc_id", F.xxhash64("text"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text, of the text with its second half replaced, and their likeness.

    The last half of the code points, rounded down, gives way to as many first
    ones of the next document in order of ids (all, if it has fewer); the first
    document comes after the last.  ``near_edited`` and ``near_next`` are the
    likeness to the edited text and to the next document.  A null text counts
    as empty, a row without an id comes first, and rows that repeat an id are
    next to each other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest"))):
                text = text or ""
                now = doc_id, text, paragraph_digests(text)
                if last:
                    i, old, digests = last
                    edited = old[: len(old) - len(old) // 2] + text[: len(old) // 2]
                    new = paragraph_digests(edited)
                    rows.append((i, len(old), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(digests), fingerprint(new),
                                 likeness(digests, new), likeness(digests, now[2])))
                last = None if guest else now
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(_COMPARED)], schema=_COMPARED)

    return beside_next(documents.select("doc_id", "text")).mapInArrow(compare, COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of a data folder's documents, compared with an edited version and the next document."""
    return compare_edited(read_table(spark, data_dir, "documents"))
