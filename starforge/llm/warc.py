"""Web pages in compressed WARC archives, written and read in parallel.

An archive is a chain of gzip members, one a record: each record's end is the next one's start. To read
it in parallel it is cut into ranges, and a task cannot know where in its range the first record starts.
It therefore reports every place that looks like a record, and where the record there would end. Bytes
that look like a record can also lie inside a payload, such as an archived archive. So the chain
decides: starting at the first byte of each file, pointer jumping follows the reported ends, doubling
its stride each round, and only places on the chain count as records.

Tasks open archives through `pyarrow.fs`, by the scheme of the shared folder (file, hdfs, s3, gs).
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
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored, work_root

ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def _record(kind: str, page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    place = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>"]
    head += [f"WARC-Target-URI: {place}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        head += [f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """(path, bytes) of the archives that hold a record per row of `pages` (page_id, url, html).

    Of rows with equal payloads of at least `least_revisit` bytes, that with the smallest page_id is
    written in full as a response, and the others as revisits that refer to it. A null html is an empty
    payload. Rows that repeat this smallest id are responses too. Archives go to a new folder under the
    session's shared folder; a file counts only once its task has finished and listed it.
    """
    folder = f"{work_root(pages.sparkSession)}/starforge/archives-{uuid.uuid4().hex}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    firsts = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first")), "first-pages")
    joined = rows.join(firsts, "digest")

    def run(batches):
        task = TaskContext.get()
        system, place = _open(folder)
        system.create_dir(place)
        number, out, size, name = 0, None, 0, ""
        for batch in batches:
            for r in batch.to_pylist():
                if out is None:
                    name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{number}.warc.gz"
                    out = system.open_output_stream(f"{place}/{name}", compression=None)
                whole = len(r["payload"]) < least_revisit or r["page_id"] == r["first"]
                digest = base64.b32encode(bytes.fromhex(r["digest"])).decode()
                record = _record("response" if whole else "revisit", r["page_id"], r["url"], r["payload"], digest, r["first"])
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                size += out.write(packer.compress(record) + packer.flush())
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield _listed(f"{folder}/{name}", size)
                    number, out, size = number + 1, None, 0
        if out is not None:
            out.close()
            yield _listed(f"{folder}/{name}", size)

    return stored(joined.mapInArrow(run, "path string, bytes long"), "archive-list")


def _listed(path: str, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "bytes"])


def _member(file: pa.NativeFile, at: int, most: int | None = None) -> tuple[bytes, int] | None:
    """The content of the gzip member at `at` and the offset after it, or None if there is none."""
    file.seek(at)
    unpacker, out, read = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        part = file.read(1 << 16)
        if not part:
            return None
        read += len(part)
        try:
            out.append(unpacker.decompress(part))
        except zlib.error:
            return None
        if out[0] and not out[0].startswith(b"WARC/1."[: len(out[0])]):
            return None
    return b"".join(out), at + read - len(unpacker.unused_data)


def candidates(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, int]]:
    """(offset, offset after it) of everything from `start` to before `end` that looks like a record."""
    file.seek(start)
    data = file.read(end - start + len(MAGIC) - 1)
    at = data.find(MAGIC)
    while at >= 0:
        found = _member(file, start + at)
        if found is not None:
            yield start + at, found[1]
        at = data.find(MAGIC, at + 1)


def record_entries(archives: DataFrame) -> DataFrame:
    """(path, entry, stop): the first true record of each range that has one, and where its range ends."""
    ranges = archives.select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start")
    )

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                system, place = _open(r["path"])
                end = min(r["start"] + RANGE_BYTES, r["bytes"])
                with system.open_input_file(place) as file:
                    found = dict(candidates(file, r["start"], end))
                leaves: dict[int, int | None] = {}
                for at in sorted(found, reverse=True):
                    leaves[at] = found[at] if found[at] >= end else leaves.get(found[at])
                ends = [(at, to) for at, to in leaves.items() if to is not None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["path"]] * len(ends), pa.string()), pa.array([a for a, _ in ends], pa.int64()), pa.array([b for _, b in ends], pa.int64())],
                    ["path", "at", "next"],
                )

    hops = stored(_spread(ranges).mapInArrow(run, "path string, at long, next long"), "record-hops")
    reached = archives.select("path", F.lit(0).cast("long").alias("at"))
    known = 0
    while True:
        ahead = reached.join(hops, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.union(ahead).distinct(), "reached")
        now = reached.count()
        if now == known:
            break
        known = now
        onward = hops.select("path", F.col("at").alias("next"), F.col("next").alias("beyond"))
        hops = stored(hops.join(onward, ["path", "next"]).select("path", "at", F.col("beyond").alias("next")), "record-hops")
    stop = (F.floor(F.col("at") / RANGE_BYTES) + 1) * RANGE_BYTES
    return reached.join(archives, "path").where(F.col("at") < F.col("bytes")).select(
        "path", F.col("at").alias("entry"), F.least(stop, "bytes").alias("stop")
    )


def _spread(ranges: DataFrame) -> DataFrame:
    """One range a task, up to ten thousand tasks."""
    return ranges.repartition(max(1, min(ranges.count(), 10_000)))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """A row per record of `archives` (path, bytes): page_id, record_type, refers_to, payload_bytes,
    payload_digest (SHA-1, base32), and the payload itself (null for revisits, or if not asked for).

    The digest of a payload that is there is computed from its bytes; a damaged one raises. Empty
    archives have no records.
    """

    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                system, place = _open(r["path"])
                with system.open_input_file(place) as file:
                    at, rows = r["entry"], []
                    while at < r["stop"]:
                        content, at = _member(file, at)
                        rows.append(_parsed(content, payloads))
                        if len(rows) == 256:
                            yield _table(rows)
                            rows = []
                yield _table(rows)

    return _spread(stored(record_entries(archives), "record-entries")).mapInArrow(
        run, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def _parsed(content: bytes, payloads: bool) -> tuple:
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if kind == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page, first = (re.search(r"<urn:page:(-?\d+)>", fields.get(f, "")) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    return (
        int(page[1]) if page else None, kind, int(first[1]) if first else None, size, digest,
        body if payloads and kind == "response" else None,
    )


def _table(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
