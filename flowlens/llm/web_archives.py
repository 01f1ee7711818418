"""Writing pages to WARC archives and reading archives of any record size back as a table of chunks.

Writing is left to Spark's text writer: a WARC record ends with two line breaks, which is the row
separator here, so committed files are whole and a lost task leaves nothing behind. Reading streams
every archive. A record becomes rows (record_id, chunk) of bounded size, each with the number of
payload bytes and the SHA-1 digest up to its end, so no record has to fit in memory and the last row
of a record carries its figures without any grouping.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import job_dir, ship_package
from flowlens.sources.tables import read_table

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20       # payload handed to Spark at once, in at most BATCH_ROWS rows
BATCH_ROWS = 4096
COPY_SALTS = 16             # tasks over which the copies of one payload may spread
RECORD_NAME = "urn:page:"   # record ids are this and the page's key

CHUNK_SCHEMA = """record_id string, chunk long, last boolean, record_type string, target_uri string, refers_to string,
    declared_digest string, declared_bytes long, payload_bytes long, payload_digest string, data binary"""


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column: ten hexadecimal digits at a time give eight base32 digits."""
    quarters = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to gzipped WARC files in the new folder ``folder``.

    Of the rows with one payload of at least ``min_revisit_bytes``, the one with the smallest key
    becomes a response and the others revisit it; rows that repeat this key are responses as well.
    A row without a key revisits a keyed copy, and is a response if there is none. A null payload is
    empty, and a null url leaves its header out. Line breaks in a url are written as %0D and %0A.
    """
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": payload_digest(F.col("payload")), "bytes": F.length("payload")})
    copies = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
              .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(COPY_SALTS - 1))).alias("salt")))
    rows = (rows.withColumn("salt", F.pmod(F.xxhash64("key", "url"), F.lit(COPY_SALTS)).cast("int"))
            .join(copies, ["digest", "salt"], "left"))
    revisit = F.col("first").isNotNull() & ~F.col("order").eqNullSafe(F.col("first"))

    def name(column: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = F.concat_ws(    # leaves nulls out
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("key")), F.lit(f"WARC-Date: {now}"),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.length(http) + F.length(body)), F.lit("\r\n"))
    record = F.concat(header.cast("binary"), http.cast("binary"), body).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def _headers(archive: BinaryIO) -> tuple[dict[str, str], int]:
    """Fields up to an empty line, by lower-case name, and the bytes read. Continued lines are joined."""
    fields, name, size = {}, None, 0
    while line := archive.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, size


def read_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, as chunk rows in order. An empty payload gives one empty chunk."""
    archive = io.BufferedReader(stream, CHUNK_BYTES)
    if archive.peek(2)[:2] == b"\x1f\x8b":
        archive = gzip.GzipFile(fileobj=archive)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue        # empty lines between records
        fields, _ = _headers(archive)
        left, http = int(fields.get("content-length") or 0), {}
        if fields.get("content-type", "").startswith("application/http") and left:
            http, used = _headers(archive)
            left -= used
        record = {
            "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "declared_bytes": int(http["content-length"]) if http.get("content-length", "").isdigit() else None}
        sha1, total, number = hashlib.sha1(), 0, 0
        while number == 0 or left:
            data = archive.read(min(chunk_bytes, left))
            if left and not data:
                raise ValueError(f"archive ends within record {record['record_id']}")
            sha1.update(data)
            total, left = total + len(data), left - len(data)
            yield record | {"chunk": number, "last": not left, "payload_bytes": total, "data": data,
                            "payload_digest": base64.b32encode(sha1.digest()).decode()}
            number += 1


def archive_chunks(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the archives in ``folder``, one row per chunk of at most ``chunk_bytes``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the chunk's end; the row marked
    ``last`` has the whole payload's. What a record's headers say is in the declared columns. An
    archive that is cut off within a record fails the job. An HTTP header is not part of the payload.
    """
    ship_package(spark)
    columns = CHUNK_SCHEMA.replace(",", " ").split()
    types = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in zip(columns[::2], columns[1::2])])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for row in read_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row["data"])
                        if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path")     # lists the files, reads none
    return files.repartition(max(1, files.count())).mapInArrow(read, CHUNK_SCHEMA)


def archived_records(chunks: DataFrame) -> DataFrame:
    """One row per record: key, payload_bytes, payload_digest, record_type and refers_to (the key it revisits).

    Figures of a response are those of the payload read; a revisit has no payload of its own, so its
    figures are the ones that its headers declare for the payload it stands for.
    """
    revisit = F.col("record_type") == "revisit"

    def key(column: str) -> Column:
        return F.nullif(F.substring(column, len(RECORD_NAME) + 1, 1 << 30), F.lit("")).alias(column)

    return chunks.where("last").select(
        key("record_id"), F.when(revisit, F.col("declared_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("declared_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", key("refers_to"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every row of ``pages`` under the shared folder, and list the records read back from the archives."""
    folder = job_dir(spark, "web_archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = archived_records(archive_chunks(spark, folder))
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))
