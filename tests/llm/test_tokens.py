"""Tests for the tokenizer, seekable token shards and the token ledger."""

import io
import struct
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fluewatch.llm import tokenizer
from fluewatch.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from fluewatch.llm.shared_files import to_arrow_uri, whole_file
from fluewatch.llm.token_ledger import JOURNAL_TABLE, TokenLedger
from fluewatch.llm.token_shards import read_token_shards, write_token_shards
from fluewatch.llm.tokenizer import Vocabulary
from fluewatch.sources.store import TableStore
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "a",
    "the",
    "É",
    "'s",
    "'",
    "12",
    "!",
    "<",
    "語",
    "😀",
]
texts = st.none() | st.lists(
    st.sampled_from([*FRAGMENTS, "\x00", "\x1c", "<|endoftext|>"]), max_size=14
).map("".join)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(batch=st.lists(texts, max_size=6))
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, batch):
    ids, offsets = vocabulary.encode(
        pa.array(["before", *batch], pa.string())[1:], end_id=7
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        [*plain_ids(text), 7] for text in batch
    ]


def test_word_cache_eviction_does_not_change_token_ids(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert vocabulary.encode(pa.array([generate_text(seed, 900)]))[
            0
        ].tolist() == plain_ids(generate_text(seed, 900))


def test_invalid_utf8_is_replaced_without_affecting_other_words(vocabulary, plain_ids):
    # The input deliberately contains an invalid UTF-8 byte.
    ids, _ = vocabulary.encode(
        pa.array([b"one tw\xffo threefold fourfold", b"", None]).view(pa.string())
    )
    assert ids.tolist() == plain_ids("one tw\ufffdo threefold fourfold")


def build_seekable_file(*contents: bytes) -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    for content in contents:
        writer.add(content)
    writer.finish()
    return stream.getvalue()


def test_file_conforms_to_zstd_seekable_format():
    file_bytes = build_seekable_file(b"first" * 9, b"second")
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(file_bytes), read_across_frames=True
    )
    assert zstd_reader.read() == b"first" * 9 + b"second"
    assert file_bytes[-41:-33] + file_bytes[-9:] == bytes.fromhex(
        "5e2a4d18 21000000 02000000 80 b1ea928f"
    )
    assert struct.unpack("<II", file_bytes[-17:-9]) == (
        6,
        xxhash.xxh64_intdigest(b"second") % 2**32,
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    file_bytes = build_seekable_file(b"first", b"second", b"third")
    # Deliberately corrupt the second frame.
    reader = FrameReader(
        pa.BufferReader(file_bytes.replace(b"second", b"sec0nd")), "shard"
    )
    assert (reader.read(2), reader.read(0)) == (b"third", b"first")
    with pytest.raises(CorruptFileError, match="frame 1 of shard fails its checksum"):
        reader.read(1)
    for truncated in (file_bytes[:-1], file_bytes[1:], b""):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(truncated), "shard")


def test_failed_write_leaves_file_unchanged_and_retry_overwrites_it(tmp_path):
    path = tmp_path / "shard"
    path.write_bytes(b"first attempt")
    with pytest.raises(ConnectionError), whole_file(path.as_uri()) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert path.read_bytes() == b"first attempt"
    with whole_file(path.as_uri()) as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_shards_round_trip_all_rows_in_order(
    spark, odd_docs, vocabulary, plain_ids, tmp_path, configure, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_token_shards(odd_docs, str(tmp_path), vocabulary, end_id, shard_tokens=300)
    rows = sorted(
        read_token_shards(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, *plain_ids(text), end_id) for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows)
        == expected
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list(tmp_path.glob("*.zst"))) > 3


def test_reads_only_requested_documents(spark, vocabulary, plain_ids, tmp_path):
    shard_dir = tmp_path / "with space"
    docs_df = documents(spark, [(n, generate_text(n, 30)) for n in range(20)])
    write_token_shards(docs_df, str(shard_dir), vocabulary, shard_tokens=400)
    # Deliberately corrupt the first frame of the first shard, which holds document 0.
    first_shard = min(shard_dir.glob("*.zst"))
    first_shard.write_bytes(b"????" + first_shard.read_bytes()[4:])
    requested_df = spark.createDataFrame(
        [(1,), (1,), (19,), (99,), (None,)], "doc_id long"
    )
    result_df = read_token_shards(spark, str(shard_dir), requested_df)
    assert collect_multiset(result_df, "doc_id", "n_tokens") == Counter(
        (n, len(plain_ids(generate_text(n, 30))) + 1) for n in (1, 19)
    )
    with pytest.raises(Exception, match="frame 0 of shard"):
        read_token_shards(spark, str(shard_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(shard_dir), vocabulary)


def compute_expected_totals(docs_df, plain_ids) -> Counter:
    totals = {}
    for row in docs_df.collect():
        counts = np.array([1, len((row.text or "").encode()), len(plain_ids(row.text))])
        totals[row.source, row.lang] = totals.get((row.source, row.lang), 0) + counts
    return Counter((*group, *counts.tolist()) for group, counts in totals.items())


@pytest.fixture
def reopen(spark, tmp_path, vocabulary):
    return lambda: TokenLedger(spark, str(tmp_path), vocabulary)


def collect_ledger_totals(ledger) -> Counter:
    return collect_multiset(
        ledger.totals(), "source", "lang", "n_docs", "n_bytes", "n_tokens"
    )


def test_upserts_and_deletes_update_totals_exactly_once(spark, reopen, stop_at_commit):
    def create_docs(*rows):
        return spark.createDataFrame(
            list(rows), "doc_id long, text string, lang string, source string"
        )

    initial_df = create_docs(
        (1, "one two", "en", "a"),
        (2, "three", "en", "a"),
        (3, "four", "de", "b"),
        (4, "five", "fr", "c"),
    )
    assert reopen().apply(0, initial_df) and not reopen().apply(0, initial_df)
    initial_totals = Counter(
        [("a", "en", 2, 12, 3), ("b", "de", 1, 4, 1), ("c", "fr", 1, 4, 1)]
    )
    upserts_df = create_docs((1, "one two more", "en", "a"), (3, "four", "en", "a"))
    deletes_df = spark.range(3, 9).toDF("doc_id")
    with stop_at_commit(1):
        reopen().apply(1, upserts_df, deletes_df)
    assert collect_ledger_totals(reopen()) == initial_totals
    with stop_at_commit(1, after=True):
        reopen().apply(1, upserts_df, deletes_df)
    assert not reopen().apply(1, upserts_df, deletes_df) and not reopen().apply(
        0, initial_df
    )
    assert reopen().apply(2, deletes=deletes_df.filter("doc_id = 4"))
    assert collect_ledger_totals(reopen()) == Counter([("a", "en", 3, 21, 5)])


def test_snapshots_match_full_recount_and_journal_only_changes(
    spark, odd_docs, no_docs, reopen, plain_ids, tmp_path
):
    def count_journal_rows():
        return TableStore(spark, str(tmp_path)).read(JOURNAL_TABLE).count()

    reopen().apply_snapshot(0, odd_docs)
    assert collect_ledger_totals(reopen()) == compute_expected_totals(
        odd_docs, plain_ids
    )
    updated_df = documents(
        spark,
        [
            (1, "now a text"),
            *EDGE_CASE_ROWS[1:5],
            *EDGE_CASE_ROWS[6:10],
            *EDGE_CASE_ROWS[11:],
            (50, "new"),
        ],
        True,
    )
    reopen().apply_snapshot(1, updated_df)
    assert collect_ledger_totals(reopen()) == compute_expected_totals(
        updated_df, plain_ids
    )
    assert count_journal_rows() == len(EDGE_CASE_ROWS) + (1 + 1) + (2 + 2) + (3 + 2) + 1
    reopen().compact()
    assert count_journal_rows() == updated_df.count()
    reopen().apply_snapshot(2, no_docs)
    assert not collect_ledger_totals(reopen())


def test_totals_are_tracked_per_tokenizer_version(
    spark, reopen, tmp_path, tokenizer_folder
):
    docs_df = documents(spark, [(1, "one  two\n")])
    reopen().apply(0, docs_df)
    word_bpe_ledger = TokenLedger(
        spark,
        str(tmp_path),
        Vocabulary.load(spark, str(tokenizer_folder / "word_bpe_49k.json")),
    )
    assert word_bpe_ledger.apply(0, docs_df)
    actual = {
        row.tokenizer.partition("@")[0]: row.n_tokens
        for row in word_bpe_ledger.totals().collect()
    }
    assert actual == {"byte_bpe_50k": 4, "word_bpe_49k": 2}


def test_journal_folders_are_compacted_across_batches(
    spark, vocabulary, plain_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr("fluewatch.sources.store._FOLDERS_PER_MERGE", 2)
    texts = [generate_text(batch_id, 10 + batch_id) for batch_id in range(4)]
    for batch_id, text in enumerate(texts):
        TokenLedger(spark, str(tmp_path), vocabulary).apply(
            batch_id, documents(spark, [(batch_id % 2, text)]).coalesce(1)
        )
    ledger = TokenLedger(spark, str(tmp_path), vocabulary)
    assert len(TableStore(spark, str(tmp_path)).folders(JOURNAL_TABLE)) == 1
    assert not ledger.apply(3, documents(spark, [(7, "a replay")]))
    n_docs, n_tokens = map(
        sum, zip(*ledger.totals().select("n_docs", "n_tokens").collect())
    )
    assert (n_docs, n_tokens) == (2, sum(len(plain_ids(text)) for text in texts[2:]))


def test_single_document_change_scans_about_one_journal_page(
    spark, vocabulary, tmp_path, rows_moved
):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'one' AS text", "'web' AS source", "'en' AS lang"
    )
    ledger = TokenLedger(spark, str(tmp_path), vocabulary)
    ledger.apply(0, docs_df)
    with rows_moved() as metrics:
        ledger.apply(1, deletes=spark.sql("SELECT 12345L AS doc_id"))
    assert metrics["read"] < 2_000 and collect_ledger_totals(ledger) == {
        ("web", "en", 29_999, 3 * 29_999, 29_999): 1
    }


def test_converts_hadoop_uri_schemes_to_arrow_schemes():
    assert to_arrow_uri("s3a://bucket/tokens/0.zst") == "s3://bucket/tokens/0.zst"
    assert to_arrow_uri("hdfs://names:8020/tokens") == "hdfs://names:8020/tokens"
    with pytest.raises(ValueError, match="webhdfs"):
        to_arrow_uri("webhdfs://names/tokens")
