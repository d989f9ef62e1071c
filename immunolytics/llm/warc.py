"""A Spark data source for WARC archives.

``register(spark)`` makes the format ``warc`` known. Writing makes one archive per
partition, each record a gzip member of its own. The members state their
compressed length in their gzip header, so a reader goes from record to record
without inflating. It plans one partition per archive, inflates the first bytes of
a record to read its headers, tests the pushed-down filters on them, and inflates
the payload only of records that pass, and of none with ``payload`` = ``false``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from immunolytics.llm.storage import opened

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_HEADER = struct.Struct("<4sIBBH2sHII")
HEAD_BYTES = 4096
MIN_SHARED_PAYLOAD = 100


def one_line(value: str) -> str:
    """A header value; line breaks would end it."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def member(row: dict) -> bytes:
    """One record as a gzip member with its lengths in the header. A revisit carries the HTTP head without the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = [f"{name}: {one_line(row[c])}" for c, name in FIELDS.items() if row.get(c) is not None]
    lines += [f"WARC-Profile: {REVISIT}"] * (row["record_type"] == "revisit")
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    record = ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return GZIP_HEADER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, GZIP_HEADER.size + len(body), len(record) & 0xFFFFFFFF) + body


def headers(text: bytes) -> dict[str, str]:
    """The named fields of a header block, names in lower case."""
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def read_record(file: pa.NativeFile, wanted: list[tuple[str, set]], payload: bool) -> tuple[int, dict | None]:
    """The next record's compressed length, 0 at the end, and its row unless a filter refuses it."""
    start = file.tell()
    head = file.read(GZIP_HEADER.size)
    if not head:
        return 0, None
    magic, *_, mark, _, size, _ = GZIP_HEADER.unpack(head)
    if magic != b"\x1f\x8b\x08\x04" or mark != b"sl":
        raise ValueError(f"no record with a stated length at byte {start}")
    inflate, text, left = zlib.decompressobj(-15), b"", size - GZIP_HEADER.size
    while b"\r\n\r\n" not in text or b"\r\n\r\n" not in text.partition(b"\r\n\r\n")[2]:
        chunk = file.read(min(HEAD_BYTES, left))
        left -= len(chunk)
        text += inflate.decompress(chunk)
        if not chunk:
            break
    warc, _, block = text.partition(b"\r\n\r\n")
    fields = headers(warc)
    row = {c: fields.get(name.lower()) for c, name in FIELDS.items()}
    if any(row[c] not in values for c, values in wanted):
        return size, None
    http, _, start_of_payload = block.partition(b"\r\n\r\n")
    row["payload_bytes"] = int(headers(http).get("content-length", 0))
    row["payload"] = None
    if payload and row["record_type"] != "revisit":
        rest = start_of_payload + inflate.decompress(file.read(left))
        row["payload"] = rest[: row["payload_bytes"]]
    return size, row


class WarcReader(DataSourceReader):
    def __init__(self, schema: pa.Schema, options: dict):
        self.schema, self.path = schema, options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and IN on header fields; the others stay with Spark."""
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = opened(self.path)
        root = self.path.rstrip("/")
        files = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [InputPartition(f"{root}/{f.base_name}") for f in files if f.base_name.endswith(".warc.gz")] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, path = opened(partition.value)
        rows, held, at = [], 0, 0
        with store.open_input_file(path) as file:
            while True:
                file.seek(at)
                size, row = read_record(file, self.wanted, self.payload)
                at += size
                if row:
                    rows.append(row)
                    held += len(row["payload"] or b"")
                if rows and (not size or held > 16 << 20 or len(rows) >= 5000):
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, held = [], 0
                if not size:
                    return


class WarcWriter(DataSourceArrowWriter):
    """Each task writes under a name of its own; the driver gives the files of successful tasks their suffix."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, path = opened(self.path)
        store.create_dir(path)
        name = f"{path}/{uuid.uuid4().hex}"
        with store.open_output_stream(name, compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(member(batch.slice(i, 1).to_pylist()[0]))
        message = WriterCommitMessage()
        message.name = name
        return message

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = opened(self.path)
        for m in messages:
            if m is not None:
                store.move(m.name, f"{m.name}.warc.gz")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = opened(self.path)
        for m in messages:
            if m is not None:
                store.delete_file(m.name)


class WarcSource(DataSource):
    """Options: the path, and ``payload`` = ``false`` to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        from pyspark.sql.pandas.types import to_arrow_schema

        return WarcReader(to_arrow_schema(schema), dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_pages(pages: DataFrame, folder: str) -> None:
    """Archive ``page_id``, ``url`` and ``html`` of each page; equal payloads are stored once.

    A payload of at least 100 bytes that several pages share is the response of
    the smallest ``page_id``; the other pages revisit it. A NULL ``html`` is an empty
    payload, a NULL ``page_id`` the record ``page:`` and never the response of others.
    Only digests are grouped; the pages themselves are looked up by their own id.
    """
    register(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.cast("binary").alias("payload"))
    hashed = hashed.withColumn("digest", F.sha2("payload", 256))
    long_ = hashed.where(F.length("payload") >= MIN_SHARED_PAYLOAD).select("page_id", "digest")
    first = long_.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = long_.join(first, "digest").where("page_id != first").select("page_id", "digest", "first").distinct()
    known = hashed.join(revisits, ["page_id", "digest"], "left")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    records = known.select(
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        urn("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(F.col("first").isNotNull(), urn("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records.write.format("warc").mode("append").save(folder)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of every archived page.

    The digest of a response is taken from its payload, that of a revisit from its header.
    """
    register(spark)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d*)>$", 1).try_cast("long")
    records = spark.read.format("warc").load(folder)
    stored = F.regexp_replace("payload_digest", "^sha256:", "")
    return records.select(
        number("record_id").alias("page_id"),
        F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), stored).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
