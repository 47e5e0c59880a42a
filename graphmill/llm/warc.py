"""WARC archives: write crawled pages, make whole-file gzip archives seekable, read records back.

Some tools compress an archive as one gzip stream, so that its last record can
be had only by inflating everything before it.  ``normalise`` inflates such a
stream once, a piece at a time, and writes each record again as a gzip member
of its own.  A sidecar index beside the archive says where each record starts
and how long it is, and the same lines come back as rows.  Reading is then
spread over tasks by record, not by file.

Files are opened through ``pyarrow.fs``, so a folder may be on any store that
it knows.  A task that runs again writes files under new names; only those
named in the rows of the successful run are read.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmill.sources.stage import fresh_folder, save_stage
from graphmill.sources.tables import read_table

#: Inflated bytes after which a new archive is begun.
ARCHIVE_BYTES = 64 << 20
#: Compressed bytes that one reading task is given.
READ_BYTES = 8 << 20
#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
LEVEL = 3
PIECE = 1 << 20
GZIP = 31  # zlib's window bits for a gzip header and trailer
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

INDEX = "file string, offset bigint, length bigint, record_id string, record_type string"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
_INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                    ("record_id", pa.string()), ("record_type", pa.string())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64())])


def _record(page_id: int, url: str | None, html: str | None, refers_to: int | None, digest: str, date: str) -> bytes:
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    headers["WARC-Payload-Digest"] = f"sha256:{digest}"
    if refers_to is None:
        block = HTTP + (html or "").encode()
        headers["Content-Type"] = "application/http;msgtype=response"
    else:
        block = b""
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, html, payload_digest, refers_to``: what to store for each row of ``pages``.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, that with
    the smallest id is stored (each of its rows, if the id is repeated) and
    the others refer to it.  Only digests are grouped; texts move once at most.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = save_stage(pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")),
                         fresh_folder(spark, "warc-digests"))
    first = digests.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = save_stage(
        digests.join(first, "digest").where("page_id > refers_to").select(
            F.col("page_id").alias("of"), F.col("digest").alias("same"), "refers_to").distinct(),
        fresh_folder(spark, "warc-revisits"))
    rows = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_digest"))
    return rows.join(revisits, (F.col("page_id") == F.col("of")) & (F.col("payload_digest") == F.col("same")), "left").select(
        "page_id", "url", "html", "payload_digest", "refers_to")


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of :func:`with_revisits` as whole-file gzip archives; returns their names as ``file``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        store.create_dir(path)
        out, size, names = None, 0, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to", "payload_digest"))):
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, pack, size = store.open_output_stream(f"{path}/{names[-1]}", compression=None), zlib.compressobj(LEVEL, wbits=GZIP), 0
                record = _record(*row, date)
                out.write(pack.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(pack.flush())
                    out = out.close()
        if out is not None:
            out.write(pack.flush())
            out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array(names, pa.string())})

    return records.mapInArrow(write, "file string")


def stream_records(source) -> Iterator[tuple[bytes, bytes]]:
    """``(head, block)`` of each record of a gzip stream, of one member or many, read a piece at a time."""
    unpack, held = zlib.decompressobj(GZIP), bytearray()
    need, head = 0, b""  # bytes to have before looking again

    def pieces() -> Iterator[bytes]:
        nonlocal unpack
        while data := source.read(PIECE):
            while data:
                yield unpack.decompress(data, PIECE)
                data = unpack.unconsumed_tail
                if unpack.eof:
                    data, unpack = unpack.unused_data, zlib.decompressobj(GZIP)
        yield unpack.flush()

    for piece in pieces():
        held += piece
        while len(held) >= need:
            if not head:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                head = bytes(held[: end + 4])
                need = len(head) + int(_headers(head)["content-length"]) + 4
            else:
                yield head, bytes(held[len(head) : need - 4])
                del held[:need]
                need, head = 0, b""
    if held:
        raise ValueError("the archive ends inside a record")


def normalise(files: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrite gzip archives with a gzip member for each record; returns the index rows.

    ``files`` names archives of the folder ``source`` in its column ``file``.
    The new archives get the same names in ``folder``, each with its index
    beside it as tab-separated lines.  A stream is inflated once and never held
    whole, so an archive may be of any size.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(source)
        target, to = pafs.FileSystem.from_uri(folder)
        target.create_dir(to)
        for name in (n for b in batches for n in b.column("file").to_pylist()):
            new, at, rows = f"{uuid.uuid4().hex[:8]}-{name}", 0, []
            with store.open_input_stream(f"{path}/{name}", compression=None) as old, \
                    target.open_output_stream(f"{to}/{new}", compression=None) as out:
                for head, block in stream_records(old):
                    pack = zlib.compressobj(LEVEL, wbits=GZIP)
                    member = pack.compress(head + block + b"\r\n\r\n") + pack.flush()
                    out.write(member)
                    fields = _headers(head)
                    rows.append((new, at, len(member), fields["warc-record-id"], fields["warc-type"]))
                    at += len(member)
            with target.open_output_stream(f"{to}/{new}.index", compression=None) as index:
                index.write("".join(f"{o}\t{n}\t{r}\t{t}\n" for _, o, n, r, t in rows).encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _INDEX)], schema=_INDEX)

    return files.mapInArrow(rewrite, INDEX)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` points at: size and digest of each stored payload.

    A revisit stores no payload; its digest is the one it declares and its size
    is that of the response that it refers to.
    """
    spark = index.sparkSession

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pafs.FileSystem.from_uri(folder)
        name, archive = None, None
        number = lambda urn: int(re.fullmatch(r"<urn:page:(-?\d+)>", urn)[1]) if urn else None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    name, archive = file, store.open_input_file(f"{path}/{file}")
                archive.seek(offset)
                head, _, block = zlib.decompress(archive.read(length), GZIP).partition(b"\r\n\r\n")
                fields = _headers(head)
                payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
                stored = fields["warc-type"] == "response"
                rows.append((number(fields["warc-record-id"]), len(payload) if stored else None,
                             hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].split(":")[1],
                             fields["warc-type"], number(fields.get("warc-refers-to"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RECORDS)] if rows
                                             else [pa.array([], f.type) for f in _RECORDS], schema=_RECORDS)

    size = index.agg(F.sum("length")).first()[0] or 0
    # An index row is small but stands for a record: the number of tasks follows the archives' bytes.
    spread = index.repartitionByRange(size // READ_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
    records = save_stage(spread.mapInArrow(read, RECORDS), fresh_folder(spark, "warc-records"))
    sizes = records.where("record_type = 'response'").groupBy(
        F.col("page_id").alias("of"), F.col("payload_digest").alias("same")).agg(F.max("payload_bytes").alias("size"))
    full = (F.col("refers_to") == F.col("of")) & (F.col("payload_digest") == F.col("same"))
    return records.join(sizes, full, "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Store ``pages`` (``page_id, url, html``) as seekable archives in ``folder`` and read them back.

    A null page counts as empty and a null address is left out; repeated rows
    get a record each; an empty table writes no record.
    """
    spark = pages.sparkSession
    files = save_stage(write_archives(with_revisits(pages), f"{folder}/whole"), f"{folder}/files")
    spread = files.repartitionByRange(max(files.count(), 1), "file")
    index = save_stage(normalise(spread, f"{folder}/whole", f"{folder}/seekable"), f"{folder}/index")
    return read_records(index, f"{folder}/seekable")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages of a data folder and report every record as read back."""
    return archive_pages(read_table(spark, data_dir, "pages"), fresh_folder(spark, "warc"))
