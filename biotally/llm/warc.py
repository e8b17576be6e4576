"""Web archives: writing pages as WARC records, and reading archives in byte ranges.

Every record is a gzip member of its own. A reading task gets a range of bytes, looks for the first member that begins in
it and owns all records that do, so that a large archive is read by many tasks and each record by exactly one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotally.llm.storage import stored
from biotally.session import qualified

MAGIC = b"\x1f\x8b\x08"
FILE_BYTES = 1 << 30  # an archive file is closed at this size
RANGE_BYTES = 64 << 20  # read by one task
MAX_TASKS = 20_000  # each reads several ranges if there are more
CHUNK = 1 << 18  # read at once
PROBE = 512  # bytes that are enough to tell whether a record begins
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def located(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it."""
    path = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, length: int, refers_to: int | None) -> bytes:
    """One compressed WARC record. A revisit keeps the HTTP header, with the payload's length, but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    if page_id is not None:
        head.append(("X-Page-ID", str(page_id)))
    if url is not None:
        head.append(("WARC-Target-URI", url.translate({10: "%0A", 13: "%0D"})))
    if refers_to is None:
        block += payload
    else:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("X-Refers-To-Page-ID", str(refers_to))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*head, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """Fields of a decompressed record as in :data:`RECORD`."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    if kind == "revisit":
        length = next((int(x[15:]) for x in http.decode("latin-1").split("\r\n") if x.lower().startswith("content-length:")), None)
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("X-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": number("X-Refers-To-Page-ID"),
            "payload_bytes": length, "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``folder``; returns the archives as ``(path, length)``.

    A null ``html`` is an empty payload. Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest ``page_id`` is kept as a response and the others as revisits of it; pages without ``page_id`` are
    always responses. Each attempt of a task writes files of its own, and only those of successful ones are returned.
    """
    folder = qualified(pages.sparkSession, folder)
    html = F.coalesce(F.col("html"), F.lit(""))
    read = pages.select(F.col("page_id").cast("long"), "url", html.cast("binary").alias("payload"), F.sha1(html.cast("binary")).alias("digest"))
    long_enough = read.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    kept = stored(long_enough.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("page_id").alias("n"))
                  .where("n > 1").drop("n"), "repeated-payloads")
    revisits = stored(long_enough.join(kept, "digest").where("page_id < refers_to")
                      .distinct(), "revisits")
    marked = read.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, length = None, "", 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    path, length = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    system, place = located(path)
                    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                packed = record(page_id, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), len(payload), refers_to)
                out.write(packed)
                length += len(packed)
                if length >= FILE_BYTES:
                    out.close()
                    yield pa.record_batch([pa.array([path]), pa.array([length], pa.int64())], ["path", "length"])
                    out = None
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([length], pa.int64())], ["path", "length"])

    return stored(marked.mapInArrow(write, "path string, length long"), "archives")


def whole_record(content: bytes) -> bool:
    """Whether decompressed bytes are a record of a known type with all of its content."""
    head, _, rest = content.partition(b"\r\n\r\n")
    length = re.search(rb"\r\nContent-Length: (\d+)(?:\r\n|$)", head)
    return b"\r\nWARC-Type: " in head and length is not None and len(rest) >= int(length[1])


class RangeReader:
    """Reads the records that begin in a range of a file, going through its bytes once and forwards."""

    def __init__(self, source, start: int, end: int):
        self.source, self.at, self.end, self.data = source, start, end, bytearray()
        source.seek(start)

    def more(self) -> bool:
        read = self.source.read(CHUNK)
        self.data += read
        return bool(read)

    def member(self) -> tuple[bytes, int] | None:
        """Content and compressed size of the record that the data begins with; None if that is no intact record.

        Its header is looked at first. The gzip member ends with a checksum and a length, which must be right.
        """
        while len(self.data) < PROBE and self.more():
            pass
        try:
            if zlib.decompressobj(31).decompress(self.data[:PROBE], 7) != b"WARC/1.":
                return None
            unpack, parts, used = zlib.decompressobj(31), [], 0
            while not unpack.eof:
                if used == len(self.data) and not self.more():
                    return None
                part = self.data[used:used + CHUNK]
                parts.append(unpack.decompress(part))
                used += len(part)
        except zlib.error:
            return None
        content = b"".join(parts)
        return (content, used - len(unpack.unused_data)) if whole_record(content) else None

    def records(self) -> Iterator[tuple[bytes | None, int]]:
        """``(content, compressed size)`` of all intact records, and ``(None, size)`` for bytes between them that hold none.

        The bytes before the first record of a later range are the end of the record before and not reported.
        """
        skipped, known = 0, self.at == 0
        while self.at < self.end:
            if len(self.data) < len(MAGIC) and not self.more() and not self.data:
                break
            found = self.member() if self.data.startswith(MAGIC) else None
            if found is None:  # on to the next place where a member may begin
                place = self.data.find(MAGIC, 1)
                step = place if place > 0 else max(1, len(self.data) - len(MAGIC) + 1)
                skipped += step
            else:
                if skipped and known:
                    yield None, skipped
                yield found
                step, skipped, known = found[1], 0, True
            del self.data[:step]
            self.at += step
        if skipped and known:
            yield None, skipped


def read_archives(spark: SparkSession, archives: DataFrame, range_bytes: int = RANGE_BYTES, report_damage: bool = False) -> DataFrame:
    """Records of ``archives`` (``path``, ``length``), with the columns of :data:`RECORD`.

    Response payloads are hashed anew; revisits have no payload, and the length and digest of the one they refer to.
    Damaged records are left out; with ``report_damage`` each stretch of bytes without an intact record gives a row of
    type ``damaged`` with its length as ``payload_bytes``. An archive whose records are not compressed one by one is not
    read. A payload that is itself a compressed archive can be taken for records of its own where a range begins in it.
    """
    ranges = archives.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
                             .alias("start")).where("length > 0")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        pack = lambda rows: pa.record_batch([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
        for batch in batches:
            for path, length, start in zip(*(column.to_pylist() for column in batch.columns)):
                system, place = located(path)
                rows, size = [], 0
                with system.open_input_file(place) as source:
                    for content, packed in RangeReader(source, start, min(length, start + range_bytes)).records():
                        if content is not None:
                            rows.append(parse_record(content))
                            size += len(content)
                        elif report_damage:
                            rows.append(dict.fromkeys(names) | {"record_type": "damaged", "payload_bytes": packed})
                        if size > 4 << 20:
                            yield pack(rows)
                            rows, size = [], 0
                yield pack(rows)

    # A range is a small row: without a number of tasks Spark would read all of them in one.
    return ranges.repartition(min(MAX_TASKS, max(1, ranges.count()))).mapInArrow(read, RECORD)
