"""Reading WARC files in parallel splits, without mistaking a payload for a record.

A split can start at any offset, and a payload can contain record-like bytes or even a whole archive,
so reading takes three steps:

1. Each task finds the candidate records in its split, each with a pointer to the next record's
   offset, and follows those pointers until they leave the split.
2. Pointer jumping finds the offsets reachable from the start of the file. The number of passes is
   logarithmic in the number of splits per file, and each pass processes about one row per split.
3. Each task reads the chain of records starting at its split's single reachable offset.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fluewatch.llm.batches import rows_to_batches, batches_to_rows
from fluewatch.llm.scratch import Scratch, stored
from fluewatch.llm.shared_files import to_arrow_uri, open_file
from fluewatch.llm.shipping import ship_code
from fluewatch.llm.warc_format import WarcArchive
from fluewatch.sources.files import HadoopDirectory

_SPLITS_PER_TASK = 8
_POINTER_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "target": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of records does not reach the end of the file."""


def read_archives(
    spark: SparkSession, directory: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read every record in the directory's `.warc` and `.warc.gz` files exactly once. Empty files are skipped.

    Returns path, offset, fields (the header, with lowercase names), http_header (null unless the block
    is an HTTP message) and payload. A truncated or corrupt file fails the job with `CorruptArchiveError`.
    """
    ship_code(spark)
    to_arrow_uri(HadoopDirectory(spark, directory).uri)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(directory)
    )
    files = files.select(F.col("_metadata.file_path").alias("path"), "length").where(
        "length > 0"
    )
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        n or 0 for n in files.agg(F.sum(n_splits), F.max(n_splits)).first()
    )
    n_tasks = max(
        -(-total_splits // _SPLITS_PER_TASK),
        min(total_splits, spark.sparkContext.defaultParallelism),
        1,
    )

    def map_splits(starts: DataFrame, func, schema: pa.Schema) -> DataFrame:
        stop = F.least(
            F.col("offset") - F.col("offset") % split_bytes + split_bytes,
            F.col("length"),
        )
        return (
            starts.select("path", "length", "offset", stop.alias("stop"))
            .repartition(n_tasks)
            .mapInArrow(
                lambda batches: rows_to_batches(func(batches_to_rows(batches)), schema),
                from_arrow_schema(schema),
            )
        )

    splits = files.withColumn(
        "offset",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    with Scratch(spark) as scratch:
        pointers = scratch.store(
            map_splits(splits, _scan_candidate_pointers, _POINTER_SCHEMA)
        )
        entries = _find_reachable_offsets(
            files.select("path", F.lit(0).cast("long").alias("offset")),
            pointers,
            max_splits,
            scratch,
        )
        entries = stored(entries.join(files, "path").where("offset < length"))
    return map_splits(entries, _read_record_chains, _RECORD_SCHEMA)


def _find_reachable_offsets(
    starts: DataFrame, pointers: DataFrame, max_nodes: int, scratch: Scratch
) -> DataFrame:
    """Find the first `max_nodes` offsets of each chain. Each pass doubles the jump distance and the offsets reached."""
    join_keys = ["path", "offset"]
    # A chain enters a split only at the start of the file or at the target of a pointer.
    entry_points = starts.union(pointers.select("path", "target")).distinct()
    reachable = starts
    jumps = pointers.join(entry_points, join_keys, "left_semi")
    for iteration in range(max(max_nodes - 1, 0).bit_length()):
        if iteration:
            next_jumps = jumps.toDF("path", "target", "beyond")
            jumps = scratch.store(
                jumps.join(next_jumps, ["path", "target"]).selectExpr(
                    *join_keys, "beyond AS target"
                )
            )
        reachable = scratch.store(
            reachable.union(
                jumps.join(reachable, join_keys, "left_semi").select("path", "target")
            )
        )
    return reachable


@contextmanager
def _open_archive(path: str, size: int) -> Iterator[WarcArchive]:
    with io.BufferedReader(open_file(path), 1 << 18) as file:
        yield WarcArchive(file, size)


def _scan_candidate_pointers(splits: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a pointer for each candidate record, with path compression within each split.

    In reverse offset order, each candidate inherits its successor's target if that is a candidate in the same split.
    """
    for path, size, start, stop in splits:
        with _open_archive(path, size) as archive:
            candidates = (
                (pos, archive.record_at(pos, with_block=False))
                for pos in archive.magic_offsets(start, stop)
            )
            targets = {
                offset: record.successor for offset, record in candidates if record
            }
        for offset, successor in reversed(targets.items()):
            targets[offset] = targets.get(successor, successor)
            yield path, offset, targets[offset]


def _read_record_chains(entries: Iterator[tuple]) -> Iterator[tuple]:
    for path, size, offset, stop in entries:
        with _open_archive(path, size) as archive:
            while offset < stop:
                if (record := archive.record_at(offset)) is None:
                    raise CorruptArchiveError(
                        f"{path} has no whole record at offset {offset}"
                    )
                fields, http_header, payload = record.fields, None, record.block
                if fields.get("content-type", "").startswith("application/http"):
                    header, _, payload = payload.partition(b"\r\n\r\n")
                    http_header = header.decode("latin-1")
                yield path, offset, list(fields.items()), http_header, payload
                offset = record.successor
