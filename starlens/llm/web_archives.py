"""WARC archives of web pages, written and read as tables of chunks.

A payload of any size passes through as rows of (record, chunk number, bytes),
so no Python worker holds a whole record. Each chunk that is read carries the byte
count and the digest of the payload so far; the last one's are those of the whole
payload. Of pages with equal payloads one is stored and the others refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.joins import join_spread
from starlens.plans.workspace import materialize

#: Bytes of payload in one row.
CHUNK_BYTES = 1 << 20
#: Compressed size from which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of payload handed on to Spark at once.
BATCH_BYTES = 16 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def _open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and plain path of a folder that all executors reach."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def assign_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add payload_bytes, digest, refers_to and the payload itself to ``pages`` (page_id, url, html).

    Of equal payloads of at least ``min_bytes`` the one with the largest page_id
    is stored; refers_to names it in the others' rows. A null html is an empty
    payload. Rows without a page_id refer to others, and are stored where none of their group has one;
    rows that repeat the id of a stored page are stored too.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).select(
        "page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("digest"), "payload")
    latest = sized.groupBy("digest", "payload_bytes").agg(F.max("page_id").alias("latest"))
    other = (F.col("payload_bytes") >= min_bytes) & F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    return join_spread(sized, latest, ["digest", "payload_bytes"], "page_id").select(
        "page_id", "url", "payload_bytes", "digest", F.when(other, F.col("latest")).alias("refers_to"), "payload")


def _header(page: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A record's headers, and the HTTP headers its block begins with."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"{_ID}{'' if page is None else page}")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{_ID}{'' if page is None else page}>", "WARC-Date": date, "WARC-Target-URI": address,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(http) + (size if refers_to is None else 0))}
    return "\r\n".join(["WARC/1.1", *[f"{k}: {v}" for k, v in fields.items()], "", ""]).encode() + http


def write_archives(records: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write the rows of ``assign_records`` as gzipped WARC files in ``folder``; returns (archive, records).

    Each record is compressed by itself, as readers that seek expect. A task
    that runs again writes files of its own, and only those of finished tasks are
    listed in the result, which is stored in the checkpoint folder.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.greatest(F.ceil(F.octet_length("stored") / CHUNK_BYTES) - 1, F.lit(0))
    chunks = records.withColumn("stored", stored).withColumn("last", last).select(
        "page_id", "url", "payload_bytes", "digest", "refers_to", "last", "stored",
        F.explode(F.sequence(F.lit(0), "last")).alias("chunk")).select(
        "page_id", "url", "payload_bytes", "digest", "refers_to", F.col("chunk") == 0, F.col("chunk") == F.col("last"),
        F.substring("stored", (F.col("chunk") * CHUNK_BYTES + 1).cast("int"), F.lit(CHUNK_BYTES)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open_folder(folder)
        files.create_dir(path, recursive=True)
        task = TaskContext.get()
        written: list[tuple[str, int]] = []
        out = member = None
        for batch in batches:
            for *fields, first, final, data in zip(*[c.to_pylist() for c in batch.columns]):
                if first:
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name = f"pages-{task.partitionId():06}-{task.taskAttemptId()}-{len(written):04}.warc.gz"
                        out = files.open_output_stream(f"{path}/{name}", compression=None)
                        written.append((f"{folder}/{name}", 0))
                    member = gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0)
                    member.write(_header(*fields, stamp))
                    written[-1] = (written[-1][0], written[-1][1] + 1)
                member.write(data)
                if final:
                    member.write(b"\r\n\r\n")
                    member.close()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([w[0] for w in written], pa.string()),
                                          pa.array([w[1] for w in written], pa.int64())], ["archive", "records"])

    return materialize(chunks.mapInArrow(write, "archive string, records long"))


def _headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, names in lower case, and how many bytes they took."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def read_archive(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunks of an archive's records, one after the other, with the payload's size and digest so far."""
    while line := stream.readline():
        if not line.strip():
            continue  # between records
        fields, _ = _headers(stream)
        left = int(fields["content-length"])
        http, size = _headers(stream)
        left -= size
        declared = fields["warc-payload-digest"].removeprefix("sha1:")
        about = _page(fields["warc-record-id"]), fields["warc-type"], _page(fields.get("warc-refers-to"))
        if fields["warc-type"] == "revisit":  # the stored headers tell the payload's size
            yield *about, 0, True, b"", int(http["content-length"]), declared, True
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while left or not chunk:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"the archive ends inside record {fields['warc-record-id']}")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            so_far = base64.b32encode(digest.digest()).decode()
            yield *about, chunk, not left, data, done, so_far, bool(left) or so_far == declared
            chunk += 1


CHUNKS = ("page_id long, record_type string, refers_to long, chunk long, last boolean, data binary, "
          "payload_bytes long, payload_digest string, intact boolean")


def read_chunks(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of ``archives``: a row for each chunk of each record; see ``CHUNKS`` for its columns.

    payload_bytes and payload_digest (SHA-1 in base 32) cover the payload up to
    the chunk's end, so rows with ``last`` describe whole payloads; intact is
    false there when the digest differs from the one in the record's header. Without ``with_data`` the bytes
    are checked but not returned. Each archive is read by one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                files, path = _open_folder(archive)
                with files.open_input_stream(path, compression=None) as raw, gzip.open(raw) as stream:
                    for row in read_archive(stream, chunk_bytes):
                        size += len(row[5]) + 200
                        rows.append(row if with_data else (*row[:5], None, *row[6:]))
                        if size >= BATCH_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
        yield _batch(rows)

    return archives.select("archive").mapInArrow(read, CHUNKS)


_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)],
                                      [c.split()[0] for c in CHUNKS.split(", ")])
