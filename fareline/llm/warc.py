"""WARC archives in Zstandard form, with a dictionary built from the archived records.

Each archive begins with a skippable frame that holds the dictionary, and each
record is a frame of its own, compressed with that dictionary, so a reader can
start at any record.  The dictionary is trained on all records of its archive.
Pages whose payload was archived before become ``revisit`` records.

Executors write archives through the file system that the folder's URI names.
An archive counts only if the returned manifest lists it, so what failed or
repeated tasks leave behind does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks the skippable frame of the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Uncompressed bytes after which an archive is closed, and the most bytes of its dictionary.
ARCHIVE_BYTES, DICTIONARY_BYTES, LEVEL = 16 << 20, 64 << 10, 6
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` of the page ``refers_to``, which leaves the payload out.

    A page without a key gets a record ID of its own.
    """
    name = f"urn:uuid:{uuid.uuid4()}" if key is None else f"urn:page:{quote(key, safe='')}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~", errors="replace"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{quote(refers_to, safe='')}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Key, type, URL, digest, payload size, referred key and payload (null for a revisit) of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    page = lambda name: unquote(fields[name][len("<urn:page:"):-1]) if fields.get(name, "").startswith("<urn:page:") else None
    response = fields["WARC-Type"] == "response"
    return {"key": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
            "payload_digest": payload_digest(payload) if response else fields["WARC-Payload-Digest"][len("sha1:"):],
            "payload_bytes": len(payload) if response else size, "refers_to": page("WARC-Refers-To"),
            "payload": payload if response else None}


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the records; too few to train on serve as the dictionary themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(out, records: list[bytes]) -> None:
    dictionary = build_dictionary(records)
    content = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    for record in records:
        out.write(compressor.compress(record))


def read_archive(source) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    data, frame, parts = b"", None, []
    while data := data or source.read(1 << 16):
        frame = frame or reader.decompressobj()
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, None, []
    if frame:
        raise ValueError("the archive ends within a record")


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
               min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive every page below ``folder`` and return the manifest: ``path``, ``records`` and ``bytes``.

    The payload is the page's HTML in UTF-8, empty for a null.  Of pages with
    equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    key is a response and the others revisit it; repeated rows of that key are
    all responses.  Pages with a null key revisit a page that has one, and are
    responses if no equal page has.
    """
    from fareline.session import materialize

    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = materialize(rows.groupBy("digest").agg(F.min("key").alias("first")), "warc-firsts")
    revisits = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key")) & (F.octet_length("payload") >= min_revisit_bytes)
    marked = rows.join(firsts, "digest").select(
        F.col("key").cast("string"), "url", "payload", F.when(revisits, F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)

        def close(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{base}/{name}", compression=None) as out:
                write_archive(out, records)
            size = system.get_file_info(f"{base}/{name}").size
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)], "bytes": [size]})

        records, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                records.append(make_record(*(x.as_py() for x in row), date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    return materialize(marked.mapInArrow(write, "path string, records bigint, bytes bigint"), "warc-manifest")


def read_warc(manifest: DataFrame) -> DataFrame:
    """All records of the manifest's archives, which are read in parallel.

    Columns: ``key``, ``record_type``, ``url``, ``payload_digest``,
    ``payload_bytes``, ``refers_to`` and ``payload`` (null for a revisit).
    """
    schema = pa.schema([("key", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, own = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(own, compression=None) as source:
                    for record in read_archive(source):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    archives = manifest.select("path").repartition(max(1, manifest.count()))
    return archives.mapInArrow(read, "key string, record_type string, url string, payload_digest string, "
                                     "payload_bytes bigint, refers_to string, payload binary")
