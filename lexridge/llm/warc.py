"""Web archives (WARC 1.1): write pages as gzip-per-record archives and read them back.

Every record is a gzip member of its own, so a reader can start at any record. The reader goes
through a file once: it decompresses piece by piece, takes as many bytes as a record's
Content-Length says, and verifies the digests. Pages with equal content are stored once; the others
are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexridge.llm.encoding import slices

_PIECE = 1 << 20
_SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(content: bytes) -> str:
    """The SHA-1 of ``content`` in upper-case base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\0-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_PAGE}{refers_to}>", "WARC-Profile": _SAME_CONTENT}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _inflated(stream) -> Iterator[bytes]:
    """The decompressed content of consecutive gzip members, piece by piece."""
    member, data, begun = zlib.decompressobj(wbits=31), b"", False
    while data := data or stream.read(_PIECE):
        begun = True
        while True:
            piece = member.decompress(data, _PIECE)
            data = member.unconsumed_tail
            yield piece
            if member.eof or not data and len(piece) < _PIECE:
                break
        if member.eof:
            data, member, begun = member.unused_data, zlib.decompressobj(wbits=31), False
    if begun:
        raise ValueError("the archive ends within a record")


class _Reader:
    """Takes bytes up to a mark or by number from an iterator of pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._held = pieces, bytearray()

    def _more(self) -> bool:
        piece = next(self._pieces, None)
        self._held += piece or b""
        return piece is not None

    def take(self, n: int) -> bytes:
        while len(self._held) < n:
            if not self._more():
                raise ValueError("the archive ends within a record")
        taken = bytes(self._held[:n])
        del self._held[:n]
        return taken

    def head(self) -> list[str]:
        """The lines up to the next empty one; none at the end of the file."""
        searched = 0
        while (end := self._held.find(b"\r\n\r\n", max(0, searched - 3))) < 0:
            searched = len(self._held)
            if not self._more():
                if self._held:
                    raise ValueError("the archive ends within a record")
                return []
        return self.take(end + 4)[:-4].decode().split("\r\n")


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_PAGE)
    return int(number) if re.fullmatch(r"-?[0-9]+", number) else None


def records(stream) -> Iterator[tuple]:
    """The records of an open archive, in the columns of ``read_archives``; fails on a wrong digest."""
    reader = _Reader(_inflated(stream))
    while lines := reader.head():
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a record: {lines[0][:80]!r}")
        fields = _fields(lines)
        block = reader.take(int(fields["content-length"]))
        if reader.take(4) != b"\r\n\r\n" or fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, stated = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
        if kind == "response" and digest(payload) != stated:
            raise ValueError(f"damaged content in record {fields['warc-record-id']}")
        size = int(_fields(http.decode().split("\r\n"))["content-length"])
        own, other = _page(fields["warc-record-id"]), _page(fields.get("warc-refers-to"))
        yield own, fields.get("warc-target-uri"), kind, other, size, stated, payload if kind == "response" else None


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to archives under ``path``.

    The content is the html in UTF-8, a null counting as empty. Of rows with equal content of
    ``min_revisit_bytes`` or more, the one with the largest page_id is a response and the others
    revisit it; repeated rows with that page_id are all responses, and so are rows whose equals have
    no page_id either. A null url is left out. An empty table gives an empty listing. Other columns
    are not read. ``path`` must be on storage that all executors share; the table beside the archives
    lists those of committed tasks.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", content.alias("html"), F.sha1(F.encode(content, "utf-8")).alias("digest"))
    firsts = keyed.groupBy("digest").agg(F.max("page_id").alias("first"))
    again = (F.octet_length("html") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    typed = keyed.join(firsts, "digest").select("page_id", "url", "html", F.when(again, F.col("first")).alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slices(batches, "html") for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(f"{folder}/archives")
        name, n = f"archives/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as stream:
            while first:
                stream.write(record(first["page_id"], first["url"], first["html"].encode(), date, first["refers_to"]))
                first, n = next(rows, None), n + 1
        yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [n]})

    typed.mapInArrow(write, "file string, n_records long").write.parquet(f"{path}/files")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives that ``write_archives`` wrote under ``path``, one task per file.

    payload_bytes and payload_digest are of the full content, which revisit records leave out
    (payload is null there).
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*((name, kinds[kind]) for name, kind in (field.split() for field in _SCHEMA.split(", "))))

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for file in (file for some in batches for file in some.column("file").to_pylist()):
            with store.open_input_stream(f"{folder}/{file}", compression=None) as stream:
                rows, size = [], 0
                for row in records(stream):
                    rows.append(row)
                    size += len(row[-1] or b"") + 100
                    if size > 4 * _PIECE:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.parquet(f"{path}/files").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, _SCHEMA)
