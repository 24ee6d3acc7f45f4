"""Web archives: writing pages as WARC records, and normalising monolithic gzip files.

Many archives are one gzip stream from end to end, so a record can only be reached by
inflating all before it.  The normaliser inflates such a file once, writes each record as
a gzip member of its own and lists the members' offsets in an index beside the archive.

Archives live in a folder that all executors share, given as a path or URI that pyarrow
can open.  File names carry a fresh number for each attempt of a task, and only the files
of finished tasks are listed, so lost executors leave no half-written archive in use.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.joins import join_small
from gridcast.session import materialize, work_dir

#: Payloads of at least this many bytes are stored once; later copies refer to the first.
MIN_SHARED_BYTES = 100
#: Bytes of records after which a new archive begins.
ARCHIVE_BYTES = 256 << 20
_PIECE = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "archive string, offset long, length long, record_id string, record_type string"


def open_folder(uri: str):
    """The file system and path of a folder."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def record_plan(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows (page_id, url, payload, digest, refers_to): refers_to is the page that stores an
    equal payload, null where the page stores its own."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copies = rows.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("stored_by"), F.count("*").alias("n"))
    shared = copies.where("n > 1 and stored_by is not null").drop("n")
    other = ~F.col("page_id").eqNullSafe(F.col("stored_by"))
    return join_small(rows, shared, "digest").select("page_id", "url", "payload", "digest", F.when(other, F.col("stored_by")).alias("refers_to"))


def warc_record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One record; a revisit has the response's headers and no payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        **({"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of `record_plan` to archives that are one gzip stream each; returns
    their names (archive)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        out, packer, size, names = None, None, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    names.append(f"whole-{uuid.uuid4().hex}.warc.gz")
                    out, packer, size = files.open_output_stream(f"{root}/{names[-1]}", compression=None), zlib.compressobj(1, zlib.DEFLATED, 31), 0
                record = warc_record(*(batch.column(c)[i].as_py() for c in ("page_id", "url", "payload", "digest", "refers_to")))
                out.write(packer.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["archive"])

    return records.mapInArrow(write, "archive string")


class Inflated(io.RawIOBase):
    """The bytes of a gzip file, of one or many members, in one pass."""

    def __init__(self, source):
        self.source, self.unpacker, self.left = source, zlib.decompressobj(31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            data = self.left or self.source.read(_PIECE)
            if not data:
                return 0
            if self.unpacker.eof:
                self.unpacker = zlib.decompressobj(31)
            found = self.unpacker.decompress(data, len(target))
            self.left = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            if found:
                target[: len(found)] = found
                return len(found)


def read_headers(stream) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header block as it stands, and its headers by lower-case name (the
    last one of those that repeat); None at the end of the file."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    block, headers = [line], {}
    while line.strip():
        line = stream.readline()
        block.append(line)
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return b"".join(block), headers


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record, each with an index beside it
    (``<archive>.index``: offset, length, record id and type, tab-separated).

    Returns the index rows (archive, offset, length, record_id, record_type).  A record is
    copied piece by piece, so its size doesn't matter."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                new, rows, offset = f"members-{uuid.uuid4().hex}.warc.gz", [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as source, files.open_output_stream(f"{root}/{new}", compression=None) as out:
                    stream = io.BufferedReader(Inflated(source), _PIECE)
                    while record := read_headers(stream):
                        block, headers = record
                        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                        length = out.write(packer.compress(block))
                        left = int(headers["content-length"])
                        while left:
                            piece = stream.read(min(left, _PIECE))
                            if not piece:
                                raise ValueError(f"{name} ends inside a record")
                            length += out.write(packer.compress(piece))
                            left -= len(piece)
                        length += out.write(packer.compress(b"\r\n\r\n")) + out.write(packer.flush())
                        rows.append((new, offset, length, headers.get("warc-record-id", ""), headers.get("warc-type", "")))
                        offset += length
                with files.open_output_stream(f"{root}/{new}.index", compression=None) as index:
                    index.write("".join("\t".join(map(str, r[1:])) + "\n" for r in rows).encode())
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["archive", "offset", "length", "record_id", "record_type"])

    return archives.mapInArrow(rewrite, _INDEX)


def read_records(archives: DataFrame, folder: str) -> DataFrame:
    """Read normalised archives record by record through their indexes: (record_id,
    record_type, refers_to, url, payload_bytes, payload_digest).

    The payload of an HTTP record is what follows the HTTP headers, that of any other record
    its whole block.  A stored payload is hashed anew and must fit a stated SHA-256 digest; a
    revisit names the size and digest of the payload that it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with files.open_input_stream(f"{root}/{name}.index", compression=None) as index:
                    members = [line.split("\t") for line in index.read().decode().splitlines()]
                rows = []
                with files.open_input_file(f"{root}/{name}") as archive:
                    for offset, length, *_ in members:
                        archive.seek(int(offset))
                        stream = io.BufferedReader(Inflated(io.BytesIO(archive.read(int(length)))))
                        _, headers = read_headers(stream)
                        block = io.BytesIO(stream.read(int(headers["content-length"])))
                        http = {}
                        if headers.get("content-type", "").startswith("application/http"):
                            while (line := block.readline()).strip():
                                key, _, value = line.decode(errors="replace").partition(":")
                                http[key.lower()] = value.strip()
                        payload = block.read()
                        kind, _, digest = headers.get("warc-payload-digest", "").partition(":")
                        size = len(payload)
                        if headers["warc-type"] == "revisit":
                            size = int(http.get("content-length", size))
                        else:
                            own = hashlib.sha256(payload).hexdigest()
                            if kind.lower() == "sha256" and digest.lower() != own:
                                raise ValueError(f"{headers['warc-record-id']} in {name} doesn't fit its digest")
                            digest = own
                        rows.append((headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), headers.get("warc-target-uri"), size, digest))
                columns = list(zip(*rows, strict=True)) or [[]] * 6
                kinds = (pa.string(),) * 4 + (pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["record_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest"]
                )

    return archives.mapInArrow(read, "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string")


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Store pages in normalised archives under `folder` (a fresh shared folder if none is
    given) and return what the archives hold, one row per page: (page_id, payload_bytes,
    payload_digest, record_type, refers_to).

    A null page is an empty payload.  Of pages with equal payloads of at least
    `MIN_SHARED_BYTES` bytes, that with the smallest id is the response that the others
    revisit; rows that repeat its id are responses too."""
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "archives")
    tasks = spark.sparkContext.defaultParallelism
    whole = materialize(write_archives(record_plan(pages, id_col, url_col, html_col), folder))
    index = materialize(normalise_archives(whole.repartition(tasks), folder))
    records = read_records(index.select("archive").distinct().repartition(tasks), folder)
    kind = pages.schema[id_col].dataType

    def page(c: str):
        return F.expr(f"nullif(regexp_extract({c}, '<urn:page:(.*)>', 1), '')").cast(kind)

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
