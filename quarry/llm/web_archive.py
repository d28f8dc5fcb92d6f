"""Web pages as WARC 1.1 archives: writing, and sequential reading with checks.

Every record is one gzip member, so a reader can decompress an archive piece by
piece and always holds one record. Repeated payloads are stored once: later
records are revisits that refer to the first. Tasks write straight to the
target folder through its own file system; a retried task writes new files, and
only files of successful tasks are listed.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path, materialize, remove_at_exit
from quarry.sources.tables import load

# Payloads from this size on are stored once.
REVISIT_BYTES = 100
# An archive is closed once it holds this much.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
FIELDS = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def with_revisits(pages: DataFrame, min_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` (``record_id``, ``uri``, ``payload``) with ``payload_digest``
    and ``refers_to``: the smallest id with an equal payload of at least
    ``min_bytes``, NULL for that record itself and for smaller payloads."""
    digested = pages.withColumn("payload_digest", F.sha2("payload", 256))
    repeated = (
        digested.where(F.octet_length("payload") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    later = F.when(F.col("first") != F.col("record_id"), F.col("first"))
    return digested.join(repeated, "payload_digest", "left").select(*digested.columns, later.alias("refers_to"))


def record(record_id: int | None, uri: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; without an id it is named after its content."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, digest).urn}>" if record_id is None else RECORD_ID.format(record_id),
        "WARC-Date": date,
        # Characters that could end the line are written as per cent codes.
        "WARC-Target-URI": None if uri is None else quote(uri, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else RECORD_ID.format(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (``record_id``, ``uri``, ``payload``) as archives into
    ``folder``, a new folder in shared storage; returns ``path`` and ``records``
    of each archive.

    ``date`` is the capture time for the records. NULL payloads are empty, and
    records without an id are read back without one. An empty table writes
    nothing.
    """
    rows = with_revisits(pages.withColumn("payload", F.coalesce(F.col("payload"), F.lit(b""))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, stream, written, records = "", None, 0, 0
        attempt = TaskContext.get().taskAttemptId()
        number = 0

        def closed() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    name, written, records = f"pages-{attempt:08d}-{number:05d}.warc.gz", 0, 0
                    stream, number = store.open_output_stream(f"{base}/{name}", compression=None), number + 1
                packer = zlib.compressobj(wbits=31)
                whole = record(row["record_id"], row["uri"], row["payload"], row["payload_digest"], row["refers_to"], date)
                member = packer.compress(whole) + packer.flush()
                stream.write(member)
                written, records = written + len(member), records + 1
                if written >= archive_bytes:
                    yield closed()
                    stream = None
        if stream is not None:
            yield closed()

    columns = rows.select("record_id", "uri", "payload", "payload_digest", "refers_to")
    return materialize(columns.mapInArrow(write, "path string, records long"), "archives")


def gzip_members(stream) -> Iterator[bytes]:
    """The content of each member of a gzip stream, decompressed as it is read."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not waiting:
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data or (b"" if member.eof else stream.read(READ_BYTES))
        yield b"".join(parts)
        waiting = waiting or stream.read(READ_BYTES)


def parse_record(content: bytes) -> dict:
    """The fields of one record; raises if its length or a digest is wrong."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    block = rest[:length]
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record is not as long as it says")
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit, prefix = fields["WARC-Type"] == "revisit", RECORD_ID.partition("{")[0]
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")

    def number(name: str) -> int | None:
        value = fields.get(name, "")
        return int(value[len(prefix) : -1]) if value.startswith(prefix) else None

    return {
        "record_id": number("WARC-Record-ID"),
        "uri": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in ``path``, one archive at a time per task.

    Lengths and digests are verified, and a damaged archive fails the job.
    Revisits have no payload; their size and digest are those of the record
    that ``refers_to`` names.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for content in gzip_members(stream):
                        rows.append(parse_record(content))
                        held += len(content)
                        if held >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    long, text = pa.int64(), pa.string()
    schema = pa.schema(zip([field.split()[0] for field in FIELDS.split(", ")], [long, text, text, long, long, text, pa.binary()]))
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, FIELDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ``pages`` table as archives in shared storage and list every
    record as read back from them."""
    folder = fresh_path(spark, f"warc-{uuid.uuid4().hex[:8]}")
    pages = load(spark, base_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload")
    )
    archives = write_archives(pages, folder)
    remove_at_exit(spark, folder)
    return read_archives(archives).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri"
    )
