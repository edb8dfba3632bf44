"""Tests that WARC archives round-trip exactly for any split size and payload. All pages are synthetic."""

import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest

from fluewatch.llm import warc_format
from fluewatch.llm.warc_format import WarcArchive
from fluewatch.llm.warc_reader import read_archives
from fluewatch.llm.warc_writer import extract_archived_pages, write_archives
from tests.llm.corpora import collect_multiset, generate_text


def record(block: bytes, length: int | None = None) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n  line\r\nContent-Length: %d\r\n\r\n"
    return header % (len(block) if length is None else length) + block + b"\r\n\r\n"


@pytest.mark.parametrize("gzip_level, split_bytes", [(1, 8 << 20), (None, 9000)])
def test_pages_round_trip_with_large_duplicates_as_revisit_records(
    spark, tmp_path, gzip_level, split_bytes
):
    large_html = "é" * 500
    small_html = "x" * 999
    duplicate_html = generate_text(1, 300)
    nested_warc = (record(b"inner") * 400).decode()
    expected = [
        (1, "http://a.example/", large_html, "revisit", 9),
        (9, "http://a.example/\r\nWARC-Type: forged", large_html, "response", None),
        (None, "http://a.example/", large_html, "revisit", 9),
        (2, None, small_html, "response", None),
        (3, "", small_html, "response", None),
        (4, "http://b.example/é", None, "response", None),
        (5, "http://b.example/", "", "response", None),
        (6, "http://c.example/", duplicate_html, "response", None),
        (6, "http://c.example/", duplicate_html, "revisit", 6),
        (7, "http://d.example/", nested_warc, "response", None),
        (8, "http://e.example/", generate_text(2, 9000), "response", None),
    ]
    pages_df = spark.createDataFrame(
        [row[:3] for row in expected], "page_id long, url string, html string"
    ).coalesce(2)
    pages_df = pages_df.selectExpr("*", "1 AS key", "1 AS payload", "1 AS digest")
    archive_dir = str(tmp_path / "with space")
    assert write_archives(pages_df, archive_dir, gzip_level=gzip_level) == len(expected)
    records_df = read_archives(spark, archive_dir, split_bytes)
    actual = collect_multiset(extract_archived_pages(records_df).drop("url"), "*")
    assert actual == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            original_id,
            None if original_id else html or "",
        )
        for page_id, _, html, record_type, original_id in expected
        for payload in [(html or "").encode()]
    )
    headers = {
        row.fields["warc-record-id"]: row.fields
        for row in records_df.select("fields").collect()
    }
    originals = [
        headers[fields["warc-refers-to"]]
        for fields in headers.values()
        if fields["warc-type"] == "revisit"
    ]
    assert len(headers) == len(expected) and sorted(
        fields["page-id"] for fields in originals
    ) == ["6", "9", "9"]


def test_ignores_embedded_records_even_when_they_end_on_a_real_boundary(
    spark, tmp_path
):
    # The second block ends with an embedded record that would share the enclosing record's trailer.
    blocks = [
        record(b"nested") * 9,
        b"x" * 150 + record(b"merges")[:-4],
        record(b"", length=10**9),
        b"",
        b"WARC/",
    ]
    gzip_blocks = [gzip.compress(record(b"nested")) * 9, b"plain"]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    # Level 0 stores the inner gzip members verbatim, including their magic bytes.
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in gzip_blocks)
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=100)
    assert collect_multiset(records_df, "payload", "fields.note") == Counter(
        (block, "folded line") for block in blocks + gzip_blocks
    )


@pytest.mark.parametrize("name", ["cut.warc", "cut.warc.gz"])
def test_truncated_archive_raises_instead_of_dropping_records(spark, tmp_path, name):
    first, second = (
        gzip.compress(record(b"a")) if name.endswith("gz") else record(b"a")
        for _ in range(2)
    )
    (tmp_path / name).write_bytes(first + second[:-3])
    with pytest.raises(Exception, match=f"no whole record at offset {len(first)}"):
        read_archives(spark, str(tmp_path), split_bytes=64).collect()


@pytest.mark.parametrize(
    "opening, is_record",
    [
        (b"", False),
        (b"WARC/1.0\r\n", False),
        (record(b"short"), False),
        (record(b"", length=1 << 26)[:-4], True),
    ],
    ids=["no header", "endless header", "longer than stated", "whole record"],
)
def test_probing_decompression_bomb_uses_bounded_memory(opening, is_record):
    # Synthetic payload: 64 MB of zeros, which a page could serve as a small gzip file.
    content = gzip.compress(opening + bytes(1 << 26) + b"\r\n\r\n", 1)
    archive = WarcArchive(io.BytesIO(content), len(content))
    tracemalloc.start()
    try:
        parsed_record = archive.record_at(0, with_block=False)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (parsed_record is not None) == is_record and peak_bytes < 24 << 20


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
@pytest.mark.parametrize("step", [1, 2, 3, 7, 64])
def test_record_parsing_is_independent_of_read_buffer_size(monkeypatch, packed, step):
    monkeypatch.setattr(warc_format, "_READ_BYTES", step)
    blocks = [b"", b"\r\n\r\n", random.Random(step).randbytes(300), b"a" * 2000]
    members = [packed(record(block)) for block in blocks]
    content, offset = b"".join(members), 0
    archive = WarcArchive(io.BytesIO(content), len(content))
    for block, member in zip(blocks, members):
        parsed_record = archive.record_at(offset)
        assert (
            parsed_record.block == block
            and parsed_record.fields["note"] == "folded line"
        )
        assert (
            parsed_record.successor
            == archive.record_at(offset, with_block=False).successor
            == offset + len(member)
        )
        offset = parsed_record.successor
    prefixes = (members[1][:size] for size in range(len(members[1])))
    assert all(
        WarcArchive(io.BytesIO(prefix), len(prefix)).record_at(0) is None
        for prefix in prefixes
    )


@pytest.mark.parametrize(
    "header",
    [
        b"Note: no length",
        b"Content-Length: -0",
        b"no colon\r\nContent-Length: 0",
        b" folded\r\nContent-Length: 0",
    ],
)
def test_record_at_returns_none_for_malformed_header(header):
    content = b"WARC/1.1\r\n" + header + b"\r\n" * 4
    assert WarcArchive(io.BytesIO(content), len(content)).record_at(0) is None
