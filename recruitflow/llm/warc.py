"""Write web pages as WARC archives and read archives back.

Every record is one gzip member.  A page whose payload another page already has
becomes a revisit of it.  The reader streams: it inflates a file bit by bit, frames
each record by its content length and checks its digests, so it holds one record only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recruitflow.llm.tables import read, stored
from recruitflow.session import fresh_folder

#: A task begins another archive once one has this many bytes.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a shared folder's path or URI, and the path there."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/*", "/", path))


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None,
           date: str) -> bytes:
    """One uncompressed record.  A revisit keeps the reply's head, which tells the length."""
    name = lambda page: f"<urn:page:{quote(page or '', safe='')}>"
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is None:
        block += payload
    else:
        fields += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {PROFILE}"]
    fields += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"WARC-Block-Digest: sha1:{digest(block)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The inflated contents of each gzip member of a file read in chunks."""
    inflate, parts, started = zlib.decompressobj(31), [], False
    for chunk in chunks:
        while chunk:
            started = True
            parts.append(inflate.decompress(chunk))
            chunk = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts, started = zlib.decompressobj(31), [], False
    if started:
        raise ValueError("the archive ends within a record")


def parse(data: bytes) -> dict:
    """A record's fields and payload, once its framing and digests hold."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(fields["Content-Length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: the content length is wrong")
    reply, _, payload = block.partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", reply)[1])
    if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"{fields['WARC-Record-ID']}: the block digest is wrong")
    if fields["WARC-Type"] == "response" and (
            len(payload) != length or fields["WARC-Payload-Digest"] != f"sha1:{digest(payload)}"):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload digest or length is wrong")
    page = lambda value: value and (unquote(value[len("<urn:page:"):-1]) or None)
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "payload": payload if fields["WARC-Type"] == "response" else None, "payload_bytes": length,
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To"))}


def _write(folder: str, date: str) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        out, name, size = None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                deflate = zlib.compressobj(4, wbits=31)
                data = record(row["page_id"], row["url"], row["payload"] or b"", row["refers_to"], date)
                member = deflate.compress(data) + deflate.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})
    return convert


def linked_payloads(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                    revisit_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: the page whose equal payload this one revisits.

    Which page holds a payload is found from ids and digests alone.  The result is stored
    before payloads join it, so Spark can split the copies of a very common payload.
    """
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{html}`").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= revisit_bytes
    holders = stored(rows.where(long_enough).groupBy("sha1").agg(F.max("id").alias("holder"), F.count("*").alias("rows"))
                     .where("rows > 1").select("sha1", "holder"), "payload-holders")
    other = F.when(long_enough & ~F.col("id").eqNullSafe(F.col("holder")), F.col("holder"))
    return rows.join(holders, "sha1", "left").select(
        F.col("id").cast("string").alias("page_id"), "url", "payload", other.cast("string").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
                   html: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row into ``folder`` and list the archives (``archive``).

    Of rows with equal payloads of at least ``revisit_bytes``, that with the largest id
    is a response, and the others revisit it.  A null payload is empty.  Archives left by
    failed attempts are not listed.  ``folder`` is shared by all machines.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(linked_payloads(pages, page_id, url, html, revisit_bytes)
                  .mapInArrow(_write(folder, date), "archive string"), "archives")


def _read(folder: str, with_payload: bool) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = file_system(folder)
        schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.string())])
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with system.open_input_stream(f"{path}/{name}", compression=None) as source:
                    held, size = [], 0
                    for data in members(iter(lambda: source.read(READ_BYTES), b"")):
                        row = parse(data)
                        size += len(data) if with_payload else 200
                        held.append(row if with_payload else row | {"payload": None})
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)
    return convert


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives; a revisit has no payload of its own.

    Each archive is read by a task of its own.  Raises an error if a record's framing or
    digest does not hold.
    """
    # The count is given, because Spark would merge partitions that hold only short names.
    return archives.repartitionByRange(max(archives.count(), 1), "archive").mapInArrow(
        _read(folder, with_payload), "page_id string, url string, payload binary, payload_bytes long, "
        "payload_digest string, record_type string, refers_to string")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record."""
    pages = read(spark, folder, "pages")
    to = fresh_folder(spark, "warc")
    kind = pages.schema["page_id"].dataType
    records = read_archives(write_archives(pages, to), to, with_payload=False)
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
