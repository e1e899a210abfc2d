"""Web archives (gzipped WARC files) as a Spark data source, and web pages archived once each.

``spark.read.format("warc")`` cuts the files into byte ranges.  A task looks for the
gzip magic in its range, takes a place for a record only if the bytes there decode
to a WARC header, and reads every record that starts in the range, past the range's
end if need be.  So one large file is read by many tasks, without an index.

Both directions go through ``pyarrow.fs``, which opens local, HDFS, S3, GCS and Azure paths.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)

from offerlens.session import materialize

MAGIC = b"\x1f\x8b\x08"
#: Bytes behind a magic that are decoded to see whether a record starts there.
PEEK = 1 << 16
#: Bytes given to the decompressor at once, and bytes of records returned at once.
CHUNK, BATCH = 1 << 16, 1 << 24
SUFFIX = ".warc.gz"
_BREAK = b"\r\n"

SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary, file string, offset long")
#: How the record of a page names the page.
PAGE_URN = "urn:x-page:"


# Records

def gzip_record(record_id: str, record_type: str, url: str | None, refers_to: str | None, payload: bytes,
                date: str) -> bytes:
    """One record as a gzip member.  A revisit names the record it repeats and leaves the payload out."""
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    block = _BREAK.join([*http, b"", b"" if record_type == "revisit" else payload])
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and "".join(url.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value), "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + 2 * _BREAK) + packer.flush()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The values of one record.  The digest is computed from the payload where the record holds one."""
    head, _, rest = record.partition(2 * _BREAK)
    fields = _fields(head)
    payload = rest[:int(fields.get("content-length", 0))]
    http = {}
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = payload.partition(2 * _BREAK)
        http = _fields(lines)
    kind = fields.get("warc-type")
    if kind == "revisit":
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        digest = base64.b32decode(digest).hex() if algorithm == "sha1" and len(digest) == 32 else digest or None
        length, payload = http.get("content-length"), None
    else:
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": length and int(length), "payload_digest": digest, "payload": payload}


def records_between(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each record that starts from ``start`` up to but not including ``end``.

    Bytes that only look like a gzip magic are passed over.  A record whose header
    is sound but whose body isn't raises an error, so none is lost unseen.
    """
    file.seek(start)
    data = memoryview(file.read(end - start + PEEK))
    whole = data.obj
    at = whole.find(MAGIC)
    while 0 <= at < end - start:
        size = 1
        if _starts_record(data[at:at + PEEK]):
            file.seek(start + len(data))
            content, size = _member(file, data, at, start)
            yield start + at, content
        at = whole.find(MAGIC, at + size)


def _starts_record(data: memoryview) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 5) == b"WARC/"
    except zlib.error:
        return False


def _member(file: pa.NativeFile, data: memoryview, at: int, start: int) -> tuple[bytes, int]:
    """Content and compressed size of the gzip member at ``at``; what ``data`` lacks is read from the file."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        some = data[end:end + CHUNK] if end < len(data) else file.read(CHUNK)
        try:
            parts.append(unpacker.decompress(some))
        except zlib.error as error:
            raise ValueError(f"damaged WARC record at byte {start + at}: {error}") from error
        if not len(some):
            raise ValueError(f"WARC record at byte {start + at} is cut off")
        end += len(some)
    return b"".join(parts), end - len(unpacker.unused_data) - at


# Data source

@dataclass
class ByteRange(InputPartition):
    path: str
    start: int
    end: int


class WarcReader(DataSourceReader):
    def __init__(self, path: str, range_bytes: int, columns: list[T.StructField]):
        self.path, self.range_bytes, self.columns = path, range_bytes, [c.name for c in columns]

    def partitions(self) -> list[ByteRange]:
        system, folder = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        files = [f for f in found if f.path.endswith(SUFFIX) and "/_" not in f.path[len(folder):]]
        return [ByteRange(f.path, at, min(at + self.range_bytes, f.size))
                for f in files for at in range(0, f.size, self.range_bytes)] or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        types = dict(pair.split() for pair in SCHEMA.split(", "))
        schema = pa.schema([(c, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[types[c]])
                            for c in self.columns])
        rows, size = [], 0
        system, _ = fs.FileSystem.from_uri(self.path)
        with system.open_input_file(partition.path) as file:
            for offset, content in records_between(file, partition.start, partition.end):
                record = parse_record(content) | {"file": partition.path, "offset": offset}
                rows.append({c: record[c] for c in self.columns})
                size += len(record["payload"] or b"") if "payload" in self.columns else 100
                if size >= BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own into a folder of the run; committing the job moves them to their place."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes
        self.run = f"_run-{uuid.uuid4().hex}"
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        system, folder = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{folder}/{self.run}")
        names, file = [], None
        try:
            for batch in iterator:
                columns = [batch.column(c) for c in ("record_id", "record_type", "url", "refers_to", "payload")]
                for row in zip(*columns, strict=True):
                    if file is None or file.tell() >= self.file_bytes:
                        if file is not None:
                            file.close()
                        names.append(f"{uuid.uuid4().hex}{SUFFIX}")
                        file = system.open_output_stream(f"{folder}/{self.run}/{names[-1]}", compression=None)
                    file.write(gzip_record(*(v.as_py() for v in row), date=self.date))
        finally:
            if file is not None:
                file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, folder = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            system.move(f"{folder}/{self.run}/{name}", f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Delete the folder of this run, with what failed attempts left in it."""
        system, folder = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(f"{folder}/{self.run}").type == fs.FileType.Directory:
            system.delete_dir(f"{folder}/{self.run}")


class WarcSource(DataSource):
    """Options: ``rangeBytes`` for a reading task (32 MB), ``fileBytes`` for a written file (1 GB).

    Reading returns the columns of :data:`SCHEMA`, or those of them named in ``.schema(...)``.
    Writing appends records with record_id, record_type, url, refers_to and payload.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: T.StructType) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("rangeBytes", 1 << 25)), schema.fields)

    def writer(self, schema: T.StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to, never overwritten")
        return WarcWriter(self.options["path"], int(self.options.get("fileBytes", 1 << 30)))


# Pages

def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` below ``path``; the html in UTF-8 is the payload, NULL an empty one.

    Of rows with an equal payload of at least ``least_bytes``, the one with the
    largest id is stored whole, the others as revisits of it.  Rows that also share
    that id are stored whole.  A NULL id is smaller than all others.

    Pages are joined with the table of repeated payloads.  While that is small, the
    planner broadcasts it and no page is shuffled; beyond, adaptive execution splits
    a payload that very many pages share.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcSource)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    large = F.octet_length(payload) >= least_bytes
    # Small payloads match nothing; their ids in place of a digest spread them over the tasks of the join.
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        large.alias("large"), F.when(large, F.unhex(F.sha2(payload, 256)))
                        .otherwise(F.col(id_col).cast("string").cast("binary")).alias("digest"))
    repeated = materialize(
        rows.filter("large").groupBy("digest")
        .agg(F.max("id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1 AND first_id IS NOT NULL")
        .select("digest", "first_id"), "corpus", "repeated_payloads")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    records = rows.join(repeated, "digest", "left").select(
        _page_urn(F.col("id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "url", F.when(revisit, _page_urn(F.col("first_id"))).alias("refers_to"), "payload")
    records.write.format("warc").mode("append").save(path)


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit(PAGE_URN), F.coalesce(page_id.cast("string"), F.lit("")))


def read_archive(spark: SparkSession, path: str, columns: str = SCHEMA, range_bytes: int = 1 << 25) -> DataFrame:
    """The records below ``path``; no archive there gives no rows.  ``columns`` are some of :data:`SCHEMA`."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).option("rangeBytes", range_bytes).load(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of the archived pages."""
    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, {len(PAGE_URN) + 1}) AS long)").alias(column)

    records = read_archive(spark, path, "record_id string, record_type string, refers_to string, payload_bytes long, "
                                        "payload_digest string")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to"))
