"""WARC archives of web pages with a two-level capture index.

Tasks write the pages they read into archives, one gzip member per record, so texts stay
where they are.  A page whose payload equals that of a page with a smaller id is written as a
revisit that refers to it.  The captures are then sorted by key (the URL with its host
reversed, a space, the page id) into compressed index blocks, and only the first key of each block goes into a sparse directory at the index
file's end.  To find a capture, a reader searches the files' first keys, that file's
directory and one block, each by bisection, and reads just the record's byte range.

Archives and index lie in the shared folder and are reached with pyarrow's file systems.
Every attempt of a task writes files of its own, and only those of attempts that succeeded
are referred to.  A null page counts as empty, a null URL as the empty URL; rows that share
an id are captures of their own.
"""

from __future__ import annotations

import gzip
import json
import os
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.sources.sinks import saved, shared_dir

MIN_REVISIT_BYTES = 100
BLOCK_LINES = 3000
TASK_BYTES = 4 << 20  # compressed records that one task reads
DATE = "1970-01-01T00:00:00Z"  # of pages whose capture time isn't known

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def url_key(url: Column) -> Column:
    """The URL with its host's labels reversed and without scheme, user, port and fragment."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.regexp_replace(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), r"\s", "%20")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def _new_file(folder: str, kind: str) -> tuple[str, pa.NativeFile]:
    """A file of this attempt alone."""
    system, path = _file_system(folder)
    system.create_dir(path, recursive=True)
    task = TaskContext.get()
    name = f"{kind}-{task.partitionId():05d}-{task.taskAttemptId()}.gz"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def _record(page: str, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    block = _HTTP.format(len(payload)).encode() + (b"" if refers_to else payload)
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A record's page id, type, payload (None for a revisit) and the payload's size and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"Content-Length: (\d+)", http)
    page = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload, "payload_bytes": int(size[1]), "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
    }


@dataclass
class CaptureIndex:
    """Where the archives and index files lie, the first key of each index file, and the records' mean size."""

    folder: str
    first_keys: list[bytes]
    files: list[str]
    record_bytes: float


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per page and return the captures: key, page, file, offset, length."""
    payload = F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_column).alias("page"), F.coalesce(F.col(url).cast("string"), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = saved(
        rows.where(F.length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first")
    )
    rows = rows.join(first, "digest", "left").select(
        F.concat_ws(" ", url_key(F.col("url")), "page").alias("key"), F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", "payload", "digest",
        F.when(F.col("first") != F.col("page"), F.col("first")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out = _new_file(folder, "archive")
        with out:
            for batch in batches:
                places = []
                for row in zip(*(batch.column(k).to_pylist() for k in range(1, 6))):
                    member = gzip.compress(_record(*row), 4, mtime=0)
                    places.append((name, out.tell(), len(member)))
                    out.write(member)
                file, offset, length = zip(*places) if places else ((), (), ())
                yield pa.record_batch(
                    [batch.column(0), batch.column(1), pa.array(file, pa.string()), pa.array(offset, pa.int64()), pa.array(length, pa.int64())],
                    ["key", "page", "file", "offset", "length"],
                )

    return saved(rows.mapInArrow(write, "key string, page string, file string, offset long, length long"))


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> CaptureIndex:
    """Sort the captures into compressed blocks with a sparse directory per index file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []
        name = out = None

        def block() -> None:
            member = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            directory.append((lines[0].split("\t", 1)[0], out.tell(), len(member)))
            out.write(member)
            lines.clear()

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, out = _new_file(folder, "index")
                lines.append("\t".join(map(str, row)))
                if len(lines) == block_lines:
                    block()
        if out is not None:
            if lines:
                block()
            tail = gzip.compress(json.dumps(directory).encode(), 6, mtime=0)
            out.write(tail + len(tail).to_bytes(8, "little"))
            out.close()
            yield pa.record_batch({"first_key": [directory[0][0]], "file": [name]})

    ordered = captures.repartitionByRange("key", "page", "file", "offset").sortWithinPartitions("key", "page", "file", "offset")
    files = saved(ordered.mapInArrow(write, "first_key string, file string")).collect()  # a row per index file
    files.sort(key=lambda f: (f["first_key"].encode(), f["file"]))
    size = captures.agg(F.avg("length")).first()[0] or 0.0
    return CaptureIndex(folder, [f["first_key"].encode() for f in files], [f["file"] for f in files], size)


class _Reader:
    """Finds captures by key; holds the directory and block used last, as keys come in order."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.system, self.path = _file_system(index.folder)
        self.open = lru_cache(maxsize=64)(lambda name: self.system.open_input_file(f"{self.path}/{name}"))
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=4)(self._block)

    def _range(self, name: str, offset: int, length: int) -> bytes:
        file = self.open(name)
        file.seek(offset)
        return zlib.decompress(file.read(length), 31)

    def _directory(self, name: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        size = self.open(name).size()
        self.open(name).seek(size - 8)
        length = int.from_bytes(self.open(name).read(8), "little")
        entries = json.loads(self._range(name, size - 8 - length, length))
        return [e[0].encode() for e in entries], [(e[1], e[2]) for e in entries]

    def _block(self, name: str, offset: int, length: int) -> tuple[list[bytes], list[list[str]]]:
        lines = [line.split("\t") for line in self._range(name, offset, length).decode().split("\n")]
        return [line[0].encode() for line in lines], lines

    def captures(self, key: bytes) -> Iterator[dict]:
        """All records captured under a key; equal keys may run over several blocks and files."""
        firsts = self.index.first_keys
        for f in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
            starts, places = self.directory(self.index.files[f])
            for b in range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key)):
                keys, lines = self.block(self.index.files[f], *places[b])
                for _, _, file, offset, length in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                    yield parse_record(self._range(file, int(offset), int(length)))


def read_captures(keys: DataFrame, index: CaptureIndex, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Look up a column of capture keys and read every record under them.

    Returns page, record_type, refers_to, payload (null for revisits), payload_bytes and
    payload_digest.  Keys are dealt to tasks by the size of the records behind them, as the keys
    themselves are small.
    """
    shared = keys.sparkSession.sparkContext.broadcast(index)
    schema = pa.schema(
        [("page", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows = _Reader(shared.value), []
        for batch in batches:
            for key in batch.column(0).to_pylist():
                for row in reader.captures(key.encode()):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, schema)

    wanted = keys.toDF("key").distinct()
    tasks = int(wanted.count() * index.record_bytes // task_bytes) + 1
    ordered = wanted.repartitionByRange(tasks, "key").sortWithinPartitions("key")
    return ordered.mapInArrow(read, "page string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string")


def archive_and_read(pages: DataFrame, id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive all pages in a new folder of the shared one, index them and read every record back."""
    folder = os.path.join(shared_dir(pages.sparkSession), f"archive-{uuid.uuid4().hex}")
    captures = write_archives(pages, folder, id_column, url, html)
    return read_captures(captures.select("key"), build_index(captures, folder))
