"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file begins with a ``filedesc`` record that names its version and the fields of its
header lines. Every record has one such line, which ends with the record's declared length.
From these lines the converter makes what WARC asks for: record identifiers (derived from
file and position, so that a repeated run gives the same), ISO timestamps, record types and
SHA-256 payload digests. ``filedesc`` becomes ``warcinfo``, a stored HTTP response becomes
``response`` and anything else ``resource``. Responses whose payload is stored already become
``revisit`` records, which keep their HTTP headers only.

Archives are written and read by Spark's own file sources, so any storage that Spark reaches
will do. Damage never stops a job. Every record has a ``problem``, null if it is whole: one that
the file's end cuts off keeps what is there, and so does one whose payload differs from its
stored digest. Bytes that belong to no readable record are skipped up to the next record and
listed as one row of type ``damaged`` with their number in ``payload_bytes``.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import new as new_hash
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FIRST_VERSION = [b"url", b"ip-address", b"archive-date", b"content-type", b"archive-length"]
_HTTP_END = re.compile(rb"\r?\n\r?\n")
_DATE = re.compile(rb"\d{8,14}")
_MEMBER = b"\x1f\x8b\x08"  # how a gzip member begins
_PIECE = 1 << 20
_BATCH_BYTES = 16_000_000
_END = "\r\n\r\n"

_ARC_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("date", pa.string()), ("uri", pa.string()), ("ip", pa.string()),
    ("media_type", pa.string()), ("digest", pa.string()), ("payload_bytes", pa.int64()), ("http", pa.binary()), ("payload", pa.binary()), ("problem", pa.string()),
])
_WARC_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("date", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("digest", pa.string()), ("payload_bytes", pa.int64()), ("http", pa.binary()), ("payload", pa.binary()), ("problem", pa.string()),
])
_SQL = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_SQL[f.type]}" for f in schema)


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the blank line that ends them, and the payload."""
    if body.startswith(b"HTTP/") and (end := _HTTP_END.search(body)):
        return body[: end.end()], body[end.end() :]
    return b"", body


class _Unpacked(io.RawIOBase):
    """The unpacked bytes of a gzip file. Where a member is damaged or other bytes follow it,
    reading goes on at the next member; ``damaged_at`` is the first such place."""

    def __init__(self, data: bytes):
        self.data, self.at, self.damaged_at = data, 0, None
        self.member, self.start, self.waiting = None, 0, b""

    def readable(self) -> bool:
        return True

    def _damage(self, at: int) -> None:
        self.member, self.waiting = None, b""
        self.damaged_at = at if self.damaged_at is None else self.damaged_at

    def readinto(self, room: memoryview) -> int:
        while True:
            if self.member is None:
                start = self.data.find(_MEMBER, self.at)
                start = len(self.data) if start < 0 else start
                if self.data[self.at : start].strip(b"\0"):
                    self._damage(self.at)
                self.at = self.start = start
                if start == len(self.data):
                    return 0
                self.member = zlib.decompressobj(zlib.MAX_WBITS | 16)
            if not self.waiting:
                self.waiting = self.data[self.at : self.at + _PIECE]
                self.at += len(self.waiting)
            ended = not self.waiting
            try:
                out = self.member.decompress(self.waiting, len(room))
            except zlib.error:
                self.at = self.start + 1
                self._damage(self.start)
                continue
            self.waiting = self.member.unconsumed_tail
            if self.member.eof:
                self.at -= len(self.member.unused_data)
                self.member, self.waiting = None, b""
            elif ended and not out:
                self._damage(self.start)
            if out:
                room[: len(out)] = out
                return len(out)


class _Archive:
    """Lines and bodies of an archive, plain or compressed, and a count of what was skipped."""

    def __init__(self, data: bytes):
        self.packed = _Unpacked(data) if data[:2] == _MEMBER[:2] else None
        self.stream = io.BufferedReader(self.packed, _PIECE) if self.packed else io.BytesIO(data)
        self.at = self.skipped = 0

    def line(self) -> bytes:
        line = self.stream.readline()
        self.at += len(line)
        return line

    def body(self, length: int) -> tuple[bytes, str | None]:
        """The next bytes, and a problem if there are fewer. A damaged length can be huge, so
        no memory is set aside for it."""
        parts, left = [], length
        while left and (part := self.stream.read(min(left, _PIECE))):
            parts.append(part)
            left -= len(part)
        self.at += length - left
        return b"".join(parts), f"cut off {left} bytes before its end" if left else None

    def skip(self, line: bytes) -> None:
        self.skipped += len(line) if line.strip() else 0

    def damage(self, ended: bool = False) -> Iterator[dict]:
        """A row for what was skipped since the last record, and at the end for damaged compression."""
        row = {"type": "damaged", "http": b"", "payload": b""}
        if self.skipped:
            yield row | {"payload_bytes": self.skipped, "problem": f"no record in the lines before byte {self.at}"}
            self.skipped = 0
        if ended and self.packed and self.packed.damaged_at is not None:
            yield row | {"payload_bytes": None, "problem": f"damaged compression from byte {self.packed.damaged_at} on"}


def _arc_header(line: bytes, fields: list[bytes]) -> dict[bytes, bytes] | None:
    """The named values of a header line, or None if it is none. Its URL and its content type
    can hold spaces; the date between them, with enough values on either side, tells them apart."""
    words, place = line.split(b" "), fields.index(b"archive-date")
    after = len(fields) - place - 1
    for k in range(len(words) - after - 1, place - 1, -1):
        if _DATE.fullmatch(words[k]):
            extra = len(words) - k - after
            url = b" ".join(words[: k - place + 1])
            media = b" ".join(words[k + 1 : k + 1 + extra])
            return dict(zip(fields, [url, *words[k - place + 1 : k + 1], media, *words[k + 1 + extra :]], strict=True))
    return None


def arc_records(name: str, data: bytes) -> Iterator[dict]:
    """The records of one ARC file, of either version, plain or compressed."""
    archive, fields = _Archive(data), _FIRST_VERSION
    while raw := archive.line():
        line, start = raw.rstrip(b"\r\n"), archive.at - len(raw)
        length = line.rpartition(b" ")[2]
        names_fields = line.startswith(b"filedesc:")
        if not length.isdigit() or not (names_fields or _arc_header(line, fields)):
            archive.skip(raw)
            continue
        yield from archive.damage()
        body, problem = archive.body(int(length))
        if names_fields:
            named = body.split(b"\n")[1].lower().split() if body.count(b"\n") > 1 else []
            fields = named if b"archive-date" in named[1:-1] else fields
        values = _arc_header(line, fields) or {b"url": line.split(b" ")[0]}
        http, payload = _split_http(body)
        date = values.get(b"archive-date", b"").decode().ljust(14, "0")
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>",
            "type": "warcinfo" if names_fields else "response" if http else "resource",
            "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
            "uri": values[b"url"].decode("utf-8", "replace"),
            "ip": values.get(b"ip-address", b"").decode("utf-8", "replace"),
            "media_type": values.get(b"content-type", b"").decode("utf-8", "replace"),
            "digest": sha256(payload).hexdigest(), "payload_bytes": len(payload), "http": http, "payload": payload, "problem": problem,
        }
    yield from archive.damage(ended=True)


def _agrees(payload: bytes, digest: str) -> bool:
    """Whether a payload has the stored digest, written in base 16 or 32; unknown kinds pass."""
    kind, _, value = digest.partition(":")
    if kind.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = new_hash(kind.lower(), payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == b32encode(found).decode().rstrip("=")


def warc_records(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, plain or compressed, by their declared lengths. The digest
    is that of the payload as stored. The payload of a revisit is stored elsewhere: its digest
    is the declared one, and its size is what its HTTP headers declare."""
    archive = _Archive(data)
    while line := archive.line():
        if not line.startswith(b"WARC/"):
            archive.skip(line)
            continue
        named, header = {}, [line]
        while (line := archive.line()).strip():
            name, _, value = line.partition(b":")
            named[name.lower()] = value.strip().decode("utf-8", "replace")
            header.append(line)
        length, kind, record_id = (named.get(n, "") for n in (b"content-length", b"warc-type", b"warc-record-id"))
        if not (re.fullmatch("[0-9]+", length) and kind and record_id):
            archive.skip(b"".join(header))
            continue
        yield from archive.damage()
        body, problem = archive.body(int(length))
        http, payload = _split_http(body)
        size, digest = len(payload), named.get(b"warc-payload-digest")
        if kind == "revisit":
            declared = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = int(declared[1]) if declared else None
        else:
            found = f"sha256:{sha256(payload).hexdigest()}"
            if digest and digest != found and not _agrees(payload, digest):
                problem = problem or f"payload differs from its digest {digest}"
            digest = found
        yield {
            "record_id": record_id, "type": kind, "date": named.get(b"warc-date"), "uri": named.get(b"warc-target-uri"),
            "refers_to": named.get(b"warc-refers-to"), "digest": digest, "payload_bytes": size, "http": http, "payload": payload, "problem": problem,
        }
    yield from archive.damage(ended=True)


def _batches(records: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"]) + 1000
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_arcs(files: DataFrame) -> DataFrame:
    """The records of ARC files. ``files`` has their ``path`` and ``content``, as Spark's
    ``binaryFile`` source gives them; a file without content has no records."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch["path"], batch["content"], strict=True):
                yield from _batches(arc_records(str(name.as_py()), data.as_py() or b""), _ARC_SCHEMA)

    return files.select("path", "content").mapInArrow(run, _ddl(_ARC_SCHEMA))


def _original_copies(records: DataFrame, rank: Column, least_bytes: int) -> DataFrame:
    """record_id of every response whose payload another one has already, with that one's
    record_id, uri and date."""
    heads = records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
    heads = heads.select("record_id", "digest", F.struct(rank.alias("rank"), "record_id", "uri", "date").alias("head"))
    first = heads.groupBy("digest").agg(F.min("head").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = heads.join(first, "digest").where(F.col("record_id") != F.col("first.record_id"))
    return copies.select("record_id", F.col("first.record_id").alias("refers_to"), F.col("first.uri").alias("first_uri"), F.col("first.date").alias("first_date"))


def convert_arcs(files: DataFrame, path: str, rank: Column | None = None, least_bytes: int = 100) -> None:
    """Write the records of ARC files as compressed WARC files into the new folder ``path``.

    Of responses with equal payloads of at least ``least_bytes``, the one with the smallest
    ``rank`` (a column over the records; by default the capture date) is stored whole and the
    others revisit it; smaller payloads are all stored. :func:`read_arcs` lists what is damaged."""
    records = read_arcs(files).where(F.col("type") != "damaged")
    copies = _original_copies(records, F.col("date") if rank is None else rank, least_bytes)
    rows = records.join(copies, "record_id", "left")
    again = F.col("refers_to").isNotNull()
    body = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    media = F.when(F.length("http") > 0, F.lit("application/http;msgtype=response")).otherwise(F.col("media_type"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    revisit = F.concat(
        line("WARC-Profile", F.lit(profile)), line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Refers-To-Target-URI", F.col("first_uri")), line("WARC-Refers-To-Date", F.col("first_date")),
    )
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")),
        F.when(F.col("type") == "warcinfo", "").otherwise(F.concat(line("WARC-Target-URI", F.col("uri")), line("WARC-IP-Address", F.col("ip")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, revisit).otherwise(""),
        line("Content-Type", media),
        line("Content-Length", F.length(body).cast("string")),
        F.lit("\r\n"),
    )
    # A text column holds any bytes, and every WARC record ends with two line breaks.
    whole = rows.select(F.concat(header.cast("binary"), body).cast("string").alias("value"))
    whole.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(path)


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                yield from _batches(warc_records(data.as_py() or b""), _WARC_SCHEMA)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(run, _ddl(_WARC_SCHEMA))
