"""WARC archives of web pages: a writer that stores copies once, and a splittable reader.

Every record is a gzip member of its own, as the format asks for. That makes a file
splittable although gzip is not: a task scans its byte range for the magic number of a
member, takes a candidate for real only if it decompresses to a WARC header, and owns
all records that start inside its range, reading past the end for the last one.
Records follow each other without gaps, so after the first one nothing is searched.

Files are read and written through Arrow's file systems, so a folder can be any URI
that Arrow supports and every executor reaches.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored
from shopledger.llm.workers import send_package

#: Payloads below this many bytes are stored every time.
LEAST_SHARED = 100
#: Bytes of an archive that one task scans.
SPLIT = 8 << 20
#: Tasks that read archives; beyond this many ranges, each takes several.
MOST_TASKS = 20_000
STEP = 1 << 18
MAGIC = b"\x1f\x8b\x08"
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary, full_bytes long, full_digest string"
_NULL_ID = 1 << 127


def record_id(page_id: int | None) -> str:
    """The record name of a page; the number can be read back from it."""
    number = _NULL_ID if page_id is None else page_id + (1 << 63)
    return f"<{uuid.UUID(int=number).urn}>"


def page_number(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>")).int
    return None if number == _NULL_ID else number - (1 << 63)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    address = "".join(c for c in url or "" if c.isprintable())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {address}"] if url is not None else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {SAME}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); a null page is empty.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest id is stored and the others refer to it. Returns the written files,
    ``path`` and ``size``. Only files in that list count: a task that is run again
    writes a new file and leaves the earlier one unlisted.
    """
    send_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = stored(
        full.where((F.octet_length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first"),
        "warc-shared",
    )
    placed = full.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        task, size, out = TaskContext.get(), 0, None
        path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        for batch in batches:
            for row in range(len(batch)):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                page_id, url, data, digest, refers_to = (c[row].as_py() for c in batch.columns)
                size += out.write(member := record(page_id, url, data, digest, refers_to, date)) or len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": [system.get_file_info(path).size]})

    return stored(placed.mapInArrow(write, "path string, size long"), "warc-files")


class _Archive:
    """Reads gzip members of one file from given positions."""

    def __init__(self, file: pa.NativeFile, size: int):
        self.file, self.size = file, size
        self.at, self.data = 0, b""

    def read(self, at: int) -> bytes:
        """Bytes from a position on, at least a header's length unless the file ends."""
        inside = at - self.at
        if not 0 <= inside <= len(self.data) - 512:
            self.at, self.data, inside = at, self.file.read_at(min(STEP, self.size - at), at), 0
        return self.data[inside:] if inside else self.data

    def member(self, at: int) -> tuple[bytes, int] | None:
        """Content and end of the record that starts at a position; None if none does."""
        unpacker, parts, here = zlib.decompressobj(31), [], at
        try:
            while not unpacker.eof and here < self.size:
                data = self.read(here)
                parts.append(unpacker.decompress(data if parts else data[:512]))
                here += (len(data) if len(parts) > 1 else min(512, len(data))) - len(unpacker.unused_data)
                if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        return (b"".join(parts), here) if unpacker.eof else None

    def records(self, start: int, end: int) -> Iterator[bytes]:
        """The records that start in a byte range."""
        while start < end:
            if found := self.member(start):
                yield found[0]
                start = found[1]
                continue
            data = self.read(start + 1) if start + 1 < self.size else b""
            if not data:
                return
            hit = data.find(MAGIC)
            # Without a hit, the last two bytes may begin one that the next read completes.
            start += 1 + (hit if hit >= 0 else max(1, len(data) - 2))


def parse(content: bytes) -> dict:
    """The columns of ``RECORDS`` from an unpacked record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    body = rest[: int(fields["content-length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    sizes = [x.split(b":")[1] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
    refers_to = fields.get("warc-refers-to")
    return {
        "page_id": page_number(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": page_number(refers_to) if refers_to else None,
        "payload": None if refers_to else payload,
        "full_bytes": int(sizes[0]) if sizes else len(payload),
        "full_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
    }


def read_archives(files: DataFrame, folder: str, split: int = SPLIT) -> DataFrame:
    """All records of the archives in ``files`` (``path``, ``size``), columns as in ``RECORDS``.

    ``folder`` is a URI on the same file system. ``payload`` is null for revisits, whose
    ``full_bytes`` and ``full_digest`` describe the payload they share.
    """
    send_package(files.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long")))
    ranges = files.where("size > 0").select("path", "size", starts.alias("start"))
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload", pa.binary()), ("full_bytes", pa.int64()), ("full_digest", pa.string()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(path) as file:
                    rows, held = [], 0
                    for content in _Archive(file, size).records(start, min(size, start + split)):
                        rows.append(parse(content))
                        held += len(content)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A range is a few bytes here and megabytes in the archive, so its number of tasks is not left to the planner.
    tasks = min(max(1, ranges.count()), MOST_TASKS)
    return ranges.repartition(tasks).mapInArrow(read, RECORDS)
