"""Web archives: pages written as WARC records, and archives rewritten so that every record can be read on its own.

An archive that is one gzip stream can only be read from its start. The normaliser inflates each such stream once,
writes every record as a gzip member of its own and notes where it lies, so that later jobs fetch single records.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import small_side, stored

# What ends a record, and a header.
END = b"\r\n\r\n"

# Bytes after which a task begins another archive file, and bytes of one file that a task reads.
ARCHIVE_BYTES, READ_BYTES = 1 << 30, 64 << 20

# Bytes of output rows that a task gathers before it hands them on.
BATCH_BYTES = 8 << 20

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "path string, start long, size long, record_id string, record_type string, target_uri string"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"


def write_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as WARC records to gzip files in ``folder``, each file one stream.

    The payload is the html in UTF-8, nothing for null. Of the pages with equal payloads of at least ``least_bytes`` bytes
    only the one with the least page_id is written whole, as a response; the others are revisit records that refer
    to it. Rows that repeat the least page_id are responses too. A null page_id comes last and is written as ``none``.
    Records are named ``urn:page:<page_id>``; a null url leaves out the target. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).alias("payload")
    rows = pages.select("page_id", "url", payload).withColumn("digest", sha1_base32(F.col("payload")))
    long = rows.where(F.octet_length("payload") >= least_bytes)
    shared = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    shared = stored(shared.select(F.col("digest").alias("shared"), "first"), "shared-payloads")
    joined = rows.join(small_side(shared), F.col("digest") == F.col("shared"), "left")
    revisit = F.col("shared").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    named = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), named("page_id"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"), F.lit("\r\n")), F.lit("")),
        F.lit(f"WARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: "), named("first"))).otherwise("\r\n"),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"),
    )
    records = joined.withColumn("block", block).select(F.concat(header, "block").alias("record"))
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as archives note it."""
    digest = F.sha1(payload.cast("binary"))
    fives = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrites the archives in ``source``, compressed or not, below ``folder``; returns their index.

    Each archive is read once, as a stream, so a task holds one record at a time. The new files have a gzip
    member per record. The index, stored beside them as ``index``, has a row per record: the file, where the member starts,
    its size, and the record's id, type and target. A task that runs again writes new files, and the index lists only those
    of tasks that ended. An archive that stops within a record is an error. ``folder`` must be storage that pyarrow can open.
    """
    pieces = spark.read.option("lineSep", END.decode()).text(source).select(F.input_file_name().alias("archive"), F.col("value").cast("binary").alias("piece"))
    members = pieces.mapInArrow(lambda batches: _rewrite(batches, folder), INDEX)
    members.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The response and revisit records that ``index`` lists, each fetched from its place.

    record_id, record_type, target_uri and refers_to are as the record has them; payload_bytes and payload_digest are those of the
    full payload, also for a revisit. With ``payload`` a response's bytes follow in a column of that name, null for a revisit.
    A payload that does not have its digest is an error.
    """
    wanted = index.where(F.col("record_type").isin("response", "revisit")).select("path", "start", "size")
    near = F.floor(F.col("start") / READ_BYTES)
    placed = wanted.repartition("path", near).sortWithinPartitions("path", "start")
    return placed.mapInArrow(lambda batches: _fetch(batches, payload), RECORDS + (", payload binary" if payload else ""))


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an archive that comes in pieces, each without the END that followed it."""
    held = bytearray()
    wanted = 0
    for piece in pieces:
        held += piece
        held += END
        while len(held) >= max(wanted, 1):
            while held[:2] == b"\r\n":  # blank lines between records
                del held[:2]
            head = held.find(END)
            if head < 0:
                break
            wanted = head + len(END) + int(header(bytes(held[:head]))["content-length"]) + len(END)
            if len(held) >= wanted:
                yield bytes(held[: wanted - len(END)])
                del held[:wanted]
                wanted = 0
    if held.strip():
        raise ValueError(f"the archive ends within a record: {bytes(held[:200])!r}")


def header(lines: bytes) -> dict[str, str]:
    """The fields of a record's header, or of an HTTP header, by their names in lower case."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _rewrite(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    storage, root = _storage(folder)
    storage.create_dir(root, recursive=True)
    names = [field.split()[0] for field in INDEX.split(", ")]
    out, path, rows = None, "", []
    try:
        for record in _archives(batches):
            if out is None or out.tell() >= ARCHIVE_BYTES:
                if out is not None:
                    out.close()
                name = f"{uuid.uuid4().hex}.warc.gz"
                path, out = f"{folder}/{name}", storage.open_output_stream(f"{root}/{name}", compression=None)
            fields, start = header(record[: record.find(END)]), out.tell()
            out.write(gzip.compress(record + END, 6, mtime=0))
            rows.append((path, start, out.tell() - start, fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri")))
            if len(rows) == 10_000:
                yield _batch(rows, names)
                rows = []
    finally:
        if out is not None:
            out.close()
    if rows:
        yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"start": pa.int64(), "size": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for c, n in zip(zip(*rows, strict=True), names, strict=True)], names=names)


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """The records of a task's archives, whose pieces follow each other in order."""
    pieces = ((archive, piece) for batch in batches for archive, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    following = next(pieces, None)

    def of_one(archive: str) -> Iterator[bytes]:
        nonlocal following
        while following and following[0] == archive:
            yield following[1]
            following = next(pieces, None)

    while following:
        yield from split_records(of_one(following[0]))


def _fetch(batches: Iterator[pa.RecordBatch], payload: bool) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")] + ["payload"] * payload
    opened, source, rows, held = None, None, [], 0
    for batch in batches:
        for path, start, size in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if path != opened:
                if source is not None:
                    source.close()
                storage, name = _storage(path)
                opened, source = path, storage.open_input_file(name)
            source.seek(start)
            head, _, block = gzip.decompress(source.read(size)).partition(END)
            fields = header(head)
            http, _, body = block[: int(fields["content-length"])].partition(END)
            digest, length = fields.get("warc-payload-digest", "").removeprefix("sha1:"), len(body)
            if fields["warc-type"] == "revisit":
                length, body = int(header(http)["content-length"]), None
            elif (found := base64.b32encode(hashlib.sha1(body).digest()).decode()) != (digest or found):
                raise ValueError(f"{fields['warc-record-id']} in {path} has another payload than its digest says")
            else:
                digest = found
            rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-refers-to"), length, digest, *[body] * payload))
            held += 200 + len(body or b"") * payload
            if held >= BATCH_BYTES:
                yield _batch(rows, names)
                rows, held = [], 0
    if source is not None:
        source.close()
    if rows:
        yield _batch(rows, names)
