"""Web archives (WARC 1.1) that hold every distinct payload once.

Headers alone are grouped by payload digest to choose the record that keeps a repeated payload.  That
choice is stored before pages meet it by digest, so that Spark knows its size: it sends a small one to the
pages, which then stay where they are, and can split the pages of a very frequent payload otherwise.  The
others become revisit records that point to the kept one, and all get fresh headers.  Records are written by Spark's text sink, whose line separator is the record separator.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .storage import discard, stored

SEPARATOR = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: each ten hexadecimal digits are eight digits of base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uri_safe(url: Column) -> Column:
    return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archive(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 0,
    records_per_file: int = 1000,
) -> None:
    """Writes one record per page to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the greatest id is a
    response, as are rows that repeat it; the others revisit it.  Smaller payloads are all
    responses.  A null payload is an empty one.  Null ids and URLs leave their header out, and a
    null id yields to any other.
    """
    body = F.coalesce(F.col(payload_column), F.lit(""))
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        _uri_safe(F.col(url_column)).alias("url"),
        body.alias("payload"),
        payload_digest(body).alias("digest"),
    )
    repeated = pages.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    kept = stored(repeated.where("keeper is not null").select("digest", "keeper"), "kept-payloads")
    size = F.octet_length("payload")
    revisit = (size >= min_revisit_bytes) & F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        size.cast("string"), F.lit(SEPARATOR),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))

    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", record_id(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Refers-To", F.when(revisit, record_id(F.col("keeper")))),
        _header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(SEPARATOR),
    )
    records = pages.join(kept, "digest", "left").withColumn("block", block).select(F.concat(head, "block").alias("value"))
    records.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip"
    )
    discard(kept)


def _records(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of each record, by the lengths the headers give."""

    def headers(start: int) -> tuple[dict[str, str], int]:
        end = content.index(b"\r\n\r\n", start)
        lines = content[start:end].decode().split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + 4

    at = 0
    while at < len(content):
        record, body = headers(at)
        http, payload = headers(body)
        end = body + int(record["Content-Length"])
        yield record, http, content[payload:end]
        at = end + len(SEPARATOR)


def _page(record_id: str | None) -> int | None:
    return int(record_id.removeprefix("<urn:page:").removesuffix(">")) if record_id else None


def _read(with_payload: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record, http, payload in _records(gzip.decompress(content.as_py())):
                    digest = record["WARC-Payload-Digest"].removeprefix("sha1:")
                    if record["WARC-Type"] == "response":
                        if b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged record {record.get('WARC-Record-ID')}")
                    rows.append(
                        (
                            _page(record.get("WARC-Record-ID")), record.get("WARC-Target-URI"),
                            int(http["Content-Length"]), digest, record["WARC-Type"],
                            _page(record.get("WARC-Refers-To")), payload,
                        )[: 6 + with_payload]
                    )
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                    names = [*(c.split()[0] for c in RECORDS.split(", ")), "payload"]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=names[: len(columns)])

    return run


def read_archive(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of the WARC files in a folder that ``write_archive`` made.

    page_id, url, payload_bytes, payload_digest (both of the full payload, also for revisits),
    record_type, refers_to, and on request ``payload`` (binary; empty for revisits).  Every response
    is checked against its digest.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_read(with_payload), RECORDS + ", payload binary" * with_payload)
