"""Archiving web pages as WARC 1.1, with deduplication of large payloads."""

import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.llm.batches import batches_to_rows
from fluewatch.llm.rows import wrap_rows_with_key
from fluewatch.llm.shared_files import to_arrow_uri, whole_file
from fluewatch.llm.shipping import ship_code
from fluewatch.plans.joins import lookup_join
from fluewatch.sources.files import HadoopDirectory

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = 1000,
    gzip_level: int | None = 1,
) -> int:
    """Write one record per (page_id, url, html) row to a new or empty directory, and return the record count.

    The payload is the html in UTF-8, or empty if null. Identical payloads of at least `min_dedup_bytes` are
    deduplicated: the row with the largest page_id becomes the response record and the rest become revisit
    records. Null ids sort lowest, and ties still produce exactly one response. A null url falls back to the
    record id, and line breaks in urls are percent-encoded. Files are uncompressed if `gzip_level` is None.
    Each task writes one file.
    """
    spark = pages.sparkSession
    target = HadoopDirectory(pages.sparkSession, directory)
    ship_code(spark)
    uri = to_arrow_uri(target.uri)
    target.claim()
    date = F.lit(
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # SHA-1 collisions can be crafted, so a second hash must match as well.
    hashes = {"digest": F.sha1(payload), "check": F.xxhash64(payload)}
    hashed_pages = wrap_rows_with_key(pages, "page_id", "url", "html").withColumns(
        {"payload": payload, **hashes}
    )
    latest = F.max(F.struct("page_id", "key"))
    originals = (
        hashed_pages.filter(F.length("payload") >= min_dedup_bytes)
        .groupBy(*hashes)
        .agg(
            latest["page_id"].alias("original_id"),
            latest["key"].alias("original_key"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
    )
    records = lookup_join(hashed_pages, originals, list(hashes), "left").select(
        _serialize_record(date).alias("record")
    )
    record_counts = records.mapInArrow(
        partial(_write_file, uri=uri, gzip_level=gzip_level), "n_records long"
    )
    return record_counts.agg(F.sum("n_records")).first()[0] or 0


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by `write_archives`.

    A revisit record has the original payload's size and digest, but no html.
    """
    get_field = F.col("fields").getItem
    is_response = F.col("fields")["warc-type"] == "response"
    declared_size = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1)
    declared_digest = F.substring_index(get_field("warc-payload-digest"), ":", -1)
    return records.select(
        get_field("page-id").cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_size.cast("long"))
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        get_field("warc-type").alias("record_type"),
        get_field("refers-to-page-id").cast("long").alias("refers_to"),
        get_field("warc-target-uri").alias("url"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
    )


def _build_record_id(key_column: str, date: Column) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    hex_digest = F.md5(F.concat_ws(" ", key_column, "digest", date))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _serialize_record(date: Column) -> Column:
    is_revisit = F.coalesce(F.col("key") != F.col("original_key"), F.lit(False))
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(
        F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<%s>", _build_record_id("key", date)),
        "WARC-Date": date,
        "WARC-Target-URI": F.coalesce(url, _build_record_id("key", date)),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, F.format_string("<%s>", _build_record_id("original_key", date))
        ),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original_id")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    # A null value makes the whole line null, so concat_ws omits the field.
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), body, F.lit(b"\r\n\r\n"))


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, gzip_level: int | None
) -> Iterator[pa.RecordBatch]:
    records = (record for (record,) in batches_to_rows(batches))
    filename = f"pages-{TaskContext.get().partitionId():08d}.warc"
    if gzip_level is not None:
        records, filename = (
            zlib.compress(record, gzip_level, wbits=31) for record in records
        ), f"{filename}.gz"
    if first_record := next(records, None):
        with whole_file(f"{uri}/{filename}") as stream:
            n_records = sum(
                stream.write(record) > 0 for record in chain([first_record], records)
            )
        yield pa.record_batch({"n_records": [n_records]})
