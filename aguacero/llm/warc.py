"""WARC archives: writing, normalising and reading back.

Archives are often compressed as one gzip stream, which can only be read from the start.
The normaliser inflates such a file once, writes every record as a gzip member of its own
and lists the members' offsets in a sidecar file, so readers can jump to any record and
share the work on one archive.

Archives lie in any storage that both Spark and ``pyarrow.fs`` reach.  Each file is written
under a name of its own and then renamed, so a repeated task replaces its earlier output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.session import new_run_folder
from aguacero.llm.storage import corpus_table, small_side, stored

#: Payloads from this size on are stored once.
LEAST_SHARED = 1000
#: Uncompressed bytes after which a writer starts the next archive.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, start long, length long, record string"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def urn(page_id: int | None) -> str:
    """A record id that holds the page id; pages without one share an id of their own."""
    return f"<{UUID(int=1 << 64 if page_id is None else page_id & (1 << 64) - 1).urn}>"


def page_of(record_id: str | None) -> int | None:
    """The page id in a record id; null for ids that hold none, as those of other writers."""
    try:
        number = UUID((record_id or "").strip("<>")).int
    except ValueError:
        return None
    return None if number >> 64 else number - (number >> 63 << 64)


def hex_digest(value: str | None) -> str | None:
    """A labelled SHA-1 in base 32 or hexadecimal digits as lower-case hexadecimal; null for other digests."""
    label, _, digest = (value or "").partition(":")
    if label.lower() != "sha1" or len(digest) not in (32, 40):
        return None
    return digest.lower() if len(digest) == 40 else base64.b32decode(digest.upper()).hex()


def shared_payloads(pages: DataFrame) -> DataFrame:
    """``pages`` as ``page_id, url, payload, digest, refers_to``.

    Of the pages with the same payload of ``LEAST_SHARED`` bytes or more, all but that with
    the largest id refer to that one.  A null ``html`` is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    kept = rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    keepers = small_side(stored(kept.select("digest", "keeper"), "shared_payloads"))
    return rows.join(keepers, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("refers_to"))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> list[bytes]:
    """The parts of one record.  A revisit keeps the HTTP header, which states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = b"" if refers_to is not None else payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", urn(page_id)), ("WARC-Date", date),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode())]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", urn(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(http) + len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return [head.encode(), http, body, b"\r\n\r\n"]


class _NewFile:
    """A file that gets its name only when it is complete."""

    def __init__(self, path: str):
        self.files, self.path = FileSystem.from_uri(path)
        self.part = f"{self.path}.{uuid4().hex}.part"
        self.files.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.stream, self.written = self.files.open_output_stream(self.part, compression=None), 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.written += len(data)

    def finish(self) -> None:
        self.stream.close()
        self.files.move(self.part, self.path)


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, archive, size = TaskContext.get().partitionId(), [], None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if archive is None or size >= ARCHIVE_BYTES:
                    if archive:
                        archive.write(packer.flush())
                        archive.finish()
                    made.append(f"{folder}/pages-{task:05d}-{len(made):03d}.warc.gz")
                    archive, size, packer = _NewFile(made[-1]), 0, zlib.compressobj(6, zlib.DEFLATED, 31)
                for part in record_bytes(*(v.as_py() for v in row), date):
                    archive.write(packer.compress(part))
                    size += len(part)
        if archive:
            archive.write(packer.flush())
            archive.finish()
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], ["archive"])
    return write


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``shared_payloads`` as archives of one gzip stream each; returns their paths."""
    return stored(records.mapInArrow(_writer(folder, date), "archive string"), "archives")


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next block of header lines, as it is and by lower-case name; empty at the end of the file."""
    lines = []
    while line := stream.readline():
        lines.append(line)
        if line in (b"\r\n", b"\n"):
            break
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:-1])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, _, value in fields}


def split_members(source: BinaryIO, write: Callable[[bytes], None]) -> Iterator[tuple[int, int, str]]:
    """Copy a compressed archive with a gzip member per record; yields start, length and id of each member.

    The source is inflated once, in pieces, however its members are cut; so is a long record.
    """
    stream, at = io.BufferedReader(gzip.GzipFile(fileobj=source), CHUNK), 0
    while True:
        head, fields = read_head(stream)
        if not head:
            return
        if not head.strip():
            continue
        packer, start, left = zlib.compressobj(6, zlib.DEFLATED, 31), at, int(fields["content-length"])
        piece = head
        while piece:
            data = packer.compress(piece)
            write(data)
            at += len(data)
            piece = stream.read(min(left, CHUNK))
            left -= len(piece)
        if left:
            raise EOFError("the archive ends inside a record")
        data = packer.compress(b"\r\n\r\n") + packer.flush()
        write(data)
        at += len(data)
        yield start, at - start, fields.get("warc-record-id")


def _normaliser(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("archive").to_pylist()):
            target = f"{folder}/{path.rpartition('/')[2]}"
            files, name = FileSystem.from_uri(path)
            archive, index = _NewFile(target), _NewFile(f"{target}.index.json")
            with files.open_input_stream(name, compression=None) as source:
                for start, length, record in split_members(source, archive.write):
                    index.write(json.dumps({"archive": target, "start": start, "length": length, "record": record}).encode() + b"\n")
            archive.finish()
            index.finish()
            yield pa.RecordBatch.from_arrays([pa.array([target])], ["archive"])
    return normalise


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of the column ``archive`` into ``folder``, with its index beside it; returns the new paths."""
    spread = archives.repartition(max(1, archives.count()), "archive")
    return stored(spread.mapInArrow(_normaliser(folder), "archive string"), "normalised_archives")


def _parse(data: bytes) -> tuple:
    """The columns of one record.  Lengths and digests that its headers lack are taken from the payload."""
    stream = io.BytesIO(gzip.decompress(data))
    _, record = read_head(stream)
    block = io.BytesIO(stream.read(int(record["content-length"])))
    http = read_head(block)[1] if record.get("content-type", "").startswith("application/http") else {}
    kind, payload = record.get("warc-type"), block.read()
    revisit = kind == "revisit"
    declared = http.get("content-length", "")
    size = int(declared) if revisit and declared.isdigit() else len(payload)
    digest = hex_digest(record.get("warc-payload-digest")) or (None if revisit else hashlib.sha1(payload).hexdigest())
    return (page_of(record.get("warc-record-id")), record.get("warc-target-uri"), kind, page_of(record.get("warc-refers-to")),
            digest, size, None if revisit else payload)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    opened, archive, rows, size = None, None, [], 0
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
    for batch in batches:
        for path, start, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "start", "length"))):
            if path != opened:
                files, name = FileSystem.from_uri(path)
                opened, archive = path, files.open_input_file(name)
            archive.seek(start)
            rows.append(_parse(archive.read(length)))
            size += len(rows[-1][-1] or b"")
            if size >= 16 * CHUNK or len(rows) >= 10_000:
                yield pack()
                rows, size = [], 0
    if rows:
        yield pack()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the normalised archives in ``folder``, none if there are no archives.

    A revisit has no ``payload`` of its own.  Records of other writers have no ``page_id``.
    """
    indexes = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*.index.json")
    if not indexes.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(indexes):
        return spark.createDataFrame([], RECORD_SCHEMA)
    index = spark.read.schema(INDEX_SCHEMA).json(f"{folder}/*.index.json")
    return index.repartitionByRange("archive", "start").sortWithinPartitions("archive", "start").mapInArrow(_read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list the records that they hold."""
    folder = new_run_folder(spark, "warc")
    archives = write_archives(shared_payloads(corpus_table(spark, tables, "pages")), f"{folder}/streams")
    normalise_archives(archives, f"{folder}/records")
    return read_archives(spark, f"{folder}/records").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
