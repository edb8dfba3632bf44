"""Sharded storage for a tokenized corpus, with random access to individual documents.

<directory>/shard-*.zst      seekable Zstandard, one frame of little-endian token ids per document
<directory>/index.parquet    doc_id, shard, frame, n_tokens
<directory>/shards.parquet   shard, id_bytes and starting token offset; written last as the completion marker
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from fluewatch.llm.batches import rows_to_batches, iter_text_chunks, batches_to_rows
from fluewatch.llm.rows import wrap_rows_with_key
from fluewatch.llm.scratch import stored
from fluewatch.llm.seekable import FrameReader, FrameWriter
from fluewatch.llm.shared_files import to_arrow_uri, open_file, whole_file
from fluewatch.llm.shipping import ship_code
from fluewatch.llm.tokenizer import Vocabulary
from fluewatch.sources.files import HadoopDirectory

_DOCUMENTS_PER_SHARD = 1 << 18
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "frame": pa.int32(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_shards(
    docs: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    end_id: int = 0,
    shard_tokens: int = 1 << 27,
    level: int = 3,
) -> None:
    """Tokenize every document, append `end_id`, and write the token ids in ascending doc_id order.

    A null or empty text produces only `end_id`. Null doc_ids sort first, and ties are broken deterministically
    by text hash. Token ids take two bytes if the vocabulary fits, otherwise four. A shard is closed after
    the document that brings it to `shard_tokens`. The directory must be new or empty.
    """
    target = HadoopDirectory(docs.sparkSession, directory)
    uri = to_arrow_uri(target.uri)
    target.claim()
    id_bytes = (
        2
        if max(
            end_id,
            *Tokenizer.from_str(vocabulary.definition.value).get_vocab().values(),
        )
        < 1 << 16
        else 4
    )
    sort_keys = ["doc_id", F.xxhash64("text"), "key"]
    sorted_docs = (
        wrap_rows_with_key(docs, "doc_id", "text")
        .drop("row")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encode = partial(
        _encode_documents, vocabulary=vocabulary, end_id=end_id, id_bytes=id_bytes
    )
    write = partial(_write_shards, uri=uri, shard_tokens=shard_tokens, level=level)
    index = sorted_docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: rows_to_batches(write(encode(batches)), _INDEX_SCHEMA),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    sizes = (
        stored(index, f"{target.path}/index.parquet")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    # The unpartitioned window is safe because it holds only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    stored(
        sizes.withColumns({"start": start, "id_bytes": F.lit(id_bytes)}),
        f"{target.path}/shards.parquet",
    )


def read_token_shards(
    spark: SparkSession, directory: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those in `doc_ids` without reading any other frame.

    Returns doc_id, start (token offset in the corpus), n_tokens and ids (binary, little-endian
    uint32). A corrupt frame or seek table fails the job with `CorruptFileError`.
    """
    ship_code(spark)
    source = HadoopDirectory(spark, directory)
    index, shards = (
        spark.read.parquet(f"{source.path}/{name}.parquet")
        for name in ("index", "shards")
    )
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
    frames = index.groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("frame", "doc_id"))).alias("frames")
    )
    requests = frames.join(shards, "shard").select(
        "shard", "start", "id_bytes", "frames"
    )
    read = partial(_read_frames, uri=to_arrow_uri(source.uri))
    return requests.repartition(max(shards.count(), 1)).mapInArrow(
        lambda batches: rows_to_batches(
            read(batches_to_rows(batches)), _DOCUMENT_SCHEMA
        ),
        from_arrow_schema(_DOCUMENT_SCHEMA),
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    id_bytes: int,
) -> Iterator[tuple]:
    for batch in iter_text_chunks(batches):
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids.astype(f"<u{id_bytes}"), offsets[1:-1]),
        )


def _write_shards(
    documents: Iterator[tuple], uri: str, shard_tokens: int, level: int
) -> Iterator[tuple]:
    """Write a partition's documents to shards and yield an index row for each document.

    File names and contents depend only on the partition and its sorted rows, so task retries are idempotent.
    """
    for shard_index, first_doc in enumerate(documents):
        shard = f"shard-{TaskContext.get().partitionId():08d}-{shard_index:06d}.zst"
        n_tokens = 0
        with whole_file(f"{uri}/{shard}") as stream:
            writer = FrameWriter(stream, level)
            for doc_id, ids in chain([first_doc], documents):
                yield doc_id, shard, len(writer), len(ids)
                writer.add(ids.tobytes())
                n_tokens += len(ids)
                if n_tokens >= shard_tokens or len(writer) == _DOCUMENTS_PER_SHARD:
                    break
            writer.finish()


def _read_frames(requests: Iterator[tuple], uri: str) -> Iterator[tuple]:
    for shard, start, id_bytes, frames in requests:
        with open_file(f"{uri}/{shard}") as file:
            reader = FrameReader(file, shard)
            for frame, doc_id in (entry.values() for entry in frames):
                ids = np.frombuffer(reader.read(frame), f"<u{id_bytes}")
                yield doc_id, start + int(reader.starts[frame]) // id_bytes, len(
                    ids
                ), ids.astype("<u4").tobytes()
