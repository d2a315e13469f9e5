"""Web archives: write captures as WARC records, read them back and assemble transactions.

A capture is a response or a revisit, with a request and a metadata record that name it in
``WARC-Concurrent-To``. A record ends in two line breaks, so Spark's text writer with that
line separator writes valid archives in parallel, and a lost task is simply written again.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldfacts.llm.words import rows

# Shorter payloads are stored again: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
# Captures in an archive file; readers hold one file at a time.
FILE_CAPTURES = 2_000
# Records, and bytes of their blocks, that a reader passes on at a time.
BATCH_RECORDS, BATCH_BYTES = 2_000, 16 << 20
_RECORD = ("type string, id string, concurrent_to string, refers_to string, target_uri string, "
           "payload_bytes bigint, payload_digest string, block binary")


def with_duplicates(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                    least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """The named columns of ``pages`` with each capture's name and the earlier capture that it repeats.

    ``capture`` names a row by its key, address and payload, so rows that share a key stay apart and rows
    equal in all three are one capture. ``refers_to`` names the capture with the smallest key and an equal
    payload of ``least_bytes`` or more, if that is another one; a null key comes after all others. Null
    payloads are empty.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    hashed = pages.select(key, url, payload).withColumns(
        {"payload_bytes": F.length(body).cast("bigint"), "payload_digest": F.sha2(body, 256)}).withColumn(
        "capture", F.concat_ws(":", F.col(key).cast("string"), F.hex(F.xxhash64(url, "payload_digest"))))
    first = (hashed.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), "capture")).alias("_first"),
                  F.count("*").alias("_n")).where("_n > 1").select("payload_digest", F.col("_first.capture").alias("_first")))
    return (hashed.join(first, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("_first") != F.col("capture"), F.col("_first"))).drop("_first"))


def _header(**fields: Column | str) -> Column:
    """Header lines of the fields that aren't null. Line breaks inside a value become blanks."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), F.translate(F.col(v) if isinstance(v, str) else v, "\r\n", "  "))
             for name, v in fields.items()]
    return F.concat_ws("\r\n", *lines)


def _record(kind: str | Column, record_id: Column, block: Column, **fields: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat(F.lit("WARC/1.1\r\n"),
                    _header(WARC_Type=kind, WARC_Record_ID=record_id, **fields,
                            Content_Length=F.octet_length(block).cast("string")), F.lit("\r\n\r\n"), block)


def write_captures(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   file_captures: int = FILE_CAPTURES) -> None:
    """Write a request, a response or revisit, and a metadata record for every page to gzipped archives in ``path``.

    ``pages`` comes from ``with_duplicates``. A revisit keeps the payload's length and digest, not the payload.
    """
    def record_id(part: str, value: str = "capture") -> Column:
        return F.concat(F.lit(f"<urn:capture:{part}:"), F.col(value), F.lit(">"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
                    F.when(revisit, F.lit("")).otherwise(F.coalesce(F.col(payload), F.lit(""))))
    uri = F.col(url)
    request = F.concat(F.lit("GET "), F.translate(F.coalesce(uri, F.lit("/")), "\r\n", "  "), F.lit(" HTTP/1.1\r\n\r\n"))
    records = F.array(
        _record(F.when(revisit, "revisit").otherwise("response"), record_id("page"), http, WARC_Target_URI=uri,
                WARC_Refers_To=F.when(revisit, record_id("page", "refers_to")),
                WARC_Payload_Digest=F.concat(F.lit("sha256:"), "payload_digest")),
        _record("request", record_id("request"), request, WARC_Target_URI=uri, WARC_Concurrent_To=record_id("page")),
        _record("metadata", record_id("metadata"), F.concat(F.lit("page: "), F.coalesce(F.col(key).cast("string"), F.lit(""))),
                WARC_Target_URI=uri, WARC_Concurrent_To=record_id("page")))
    # The writer ends every record with the separator, which is how a record has to end.
    (pages.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", 3 * file_captures).text(path))


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record of an unpacked archive, one at a time."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers.get("content-length", 0)))


def _payload(headers: dict[str, str], block: bytes) -> tuple[int | None, str | None]:
    """Length and SHA-256 of a capture's payload: as read for responses, as stated for revisits."""
    head, _, payload = block.partition(b"\r\n\r\n")
    if headers.get("warc-type") == "response":
        return len(payload), hashlib.sha256(payload).hexdigest()
    if headers.get("warc-type") != "revisit":
        return None, None
    stated = [line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    return int(stated[0].partition(b":")[2]) if stated else None, digest or None


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the gzipped archives in ``path``. ``payloads=False`` leaves out the blocks of responses.

    Archives may be packed whole or record by record. A task holds one packed archive, and unpacks
    one record after the other. A damaged archive fails the job.
    """
    names = [field.split()[0] for field in _RECORD.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]

    def batch_of(records: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(x), t) for x, t in zip(zip(*records), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (packed,) in rows(batches, "content"):
            out, held = [], 0
            for headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(packed.as_py()))):
                kept = block if payloads or headers.get("warc-type") != "response" else None
                out.append((*map(headers.get, ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")),
                            *_payload(headers, block), kept))
                held += len(kept or b"")
                if len(out) >= BATCH_RECORDS or held >= BATCH_BYTES:
                    yield batch_of(out)
                    out, held = [], 0
            if out:
                yield batch_of(out)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(run, _RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture, with its records nested: ``capture_id, response, request, metadata``.

    Records are joined through the record that they name as concurrent; a record that names none
    stands for its own capture. A part that is missing is null; ``response`` is a revisit for
    repeated payloads. Of repeated parts the one with the smallest record id counts.
    """
    whole = F.struct("id", *(name for name in records.columns if name not in ("id", "concurrent_to")))

    def part(*kinds: str) -> Column:
        mine = F.col("type").isin(*kinds)
        return F.min_by(F.when(mine, whole), F.when(mine, F.col("id")))

    return records.groupBy(F.coalesce("concurrent_to", "id").alias("capture_id")).agg(
        part("response", "revisit").alias("response"), part("request").alias("request"), part("metadata").alias("metadata"))
