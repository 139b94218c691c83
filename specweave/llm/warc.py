"""Web archives: writing pages as WARC records and reading archives back in order.

An archive file is a row of gzip members, each holding one record, so a reader can start
at any record and a damaged one spoils no other.  Pages whose payload another page
already has are written as revisit records, which name that page and hold no payload.

Reading is sequential and in bounded memory: compressed bytes are inflated piece by
piece, the record's header gives the length of its block, and the digests in the header
are checked against the bytes as they pass.

Archives are written by the tasks themselves into a folder that all workers share, under
names that no two attempts have in common.  Only files of finished tasks enter the
manifest, so a lost or repeated task leaves at most an unread file behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specweave.storage import checkpoint_dir

CHUNK = 1 << 16
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "intact boolean, payload binary"
)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, given as a path or URI."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri)


def sha1_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(page_id: int | None) -> str:
    """A page's record id: its number in the low half of a UUID, or a random UUID."""
    number = uuid.uuid4() if page_id is None else uuid.UUID(int=page_id % (1 << 64))
    return f"<urn:uuid:{number}>"


def _page_id(record_id: str | None) -> int | None:
    if not record_id:
        return None
    number = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    return None if number >> 64 else number - (1 << 64) * (number >> 63)


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a revisit when ``refers_to`` is given."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = sha1_text(hashlib.sha1(payload).digest())
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{sha1_text(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class ArchiveReader:
    """Reads the records of one archive file in order."""

    def __init__(self, source: BinaryIO, keep_payload: bool = False):
        self.source, self.keep_payload, self.pending = source, keep_payload, b""

    def _member(self) -> Iterator[bytes]:
        """The next gzip member, inflated in pieces of bounded size."""
        inflate = zlib.decompressobj(wbits=31)
        while not inflate.eof:
            data = inflate.unconsumed_tail or self.pending or self.source.read(CHUNK)
            self.pending = b""
            piece = inflate.decompress(data, CHUNK)
            if piece:
                yield piece
            elif not data and not inflate.eof:
                raise ValueError("the archive ends inside a record")
        self.pending = inflate.unused_data

    @staticmethod
    def _head(pieces: Iterator[bytes], start: bytes = b"") -> tuple[dict[str, str], bytes, int]:
        """Header fields by lower-case name, the bytes read beyond them, and their length."""
        while b"\r\n\r\n" not in start:
            piece = next(pieces, b"")
            if not piece:
                raise ValueError("a record ends inside its header")
            start += piece
        head, _, rest = start.partition(b"\r\n\r\n")
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, _, v in lines}, rest, len(head) + 4

    def __iter__(self) -> Iterator[dict]:
        while True:
            self.pending = self.pending or self.source.read(CHUNK)
            if not self.pending:
                return
            pieces = self._member()
            fields, rest, _ = self._head(pieces)
            left = int(fields["content-length"])
            http, payload, used = self._head(pieces, rest)
            left -= used
            digest, kept, size = hashlib.sha1(), [], 0
            while True:
                part = payload[:left]
                digest.update(part)
                size, left = size + len(part), left - len(part)
                if self.keep_payload:
                    kept.append(part)
                if not left:
                    break
                payload = next(pieces, b"")
                if not payload:
                    raise ValueError("a record is shorter than its header says")
            for _ in pieces:  # the two line ends that close a record
                pass
            stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            full = fields["warc-type"] != "revisit"
            yield {
                "page_id": _page_id(fields["warc-record-id"]),
                "url": fields.get("warc-target-uri"),
                "record_type": fields["warc-type"],
                "refers_to": _page_id(fields.get("warc-refers-to")),
                "payload_bytes": int(http["content-length"]),
                "payload_digest": stated,
                "intact": not full or (stated == sha1_text(digest.digest()) and size == int(http["content-length"])),
                "payload": b"".join(kept) if full and self.keep_payload else None,
            }


def write_archives(
    pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
    page_id: str = "page_id", url: str = "url", html: str = "html",
) -> DataFrame:
    """Write a record for each page to ``folder``; returns the manifest (see MANIFEST).

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it.  A NULL html is an empty
    payload.  A page without an id revisits others but is never referred to; rows that
    repeat the smallest id are all responses.  ``folder`` is a path or URI that every
    worker can write to.  Other columns are ignored.
    """
    checkpoint_dir(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
        F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.filter(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first")
        .checkpoint()
    )
    later = F.coalesce(F.col("page_id") != F.col("first"), F.lit(True))
    decided = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(later, F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        store.create_dir(root, recursive=True)
        name, records, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for page, link, payload, first in zip(*batch.columns):
                out.write(encode_record(page.as_py(), link.as_py(), payload.as_py(), first.as_py(), date))
                records += 1
        if out:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder.rstrip('/')}/{name}", "records": records, "bytes": size}])

    return decided.mapInArrow(write, MANIFEST).checkpoint()


def read_archives(manifest: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The records of the archives that ``manifest`` lists by ``path`` (see RECORDS).

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, for revisits
    too; ``intact`` tells whether a response's bytes match its digest and length.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
             ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())]
        )
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = _file_system(path)
                with store.open_input_stream(name, compression=None) as source:
                    rows, size = [], 0
                    for record in ArchiveReader(source, keep_payload):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if len(rows) == 1000 or size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("path").mapInArrow(read, RECORDS)
