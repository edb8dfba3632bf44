"""Small-file compaction for readings tables partitioned by day. The rows themselves are unchanged.

Compaction can run concurrently with the jobs that load the table. Neither blocks the other, and both commit.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import utc_date, utc_hour
from fluewatch.plans.lineage import checkpoint
from fluewatch.sources.buckets import BucketedTable
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, row_checksum


class CompactionError(RuntimeError):
    """Raised when the compacted files cannot safely replace the originals, which are left in place."""


def compact_days(store: TableStore, table: Table, rows_per_file: int) -> DataFrame:
    """Rewrite the day partitions that have an oversized file or more than twice as many files as needed.

    Returns per-day counts of rows, sensors, distinct arrival hours, and files before and after. Concurrently
    appended rows are preserved, and a partition that another job rewrites keeps that job's version.
    A bucketed table is compacted to one file per day and bucket, regardless of file size.
    """
    file_row_counts = (
        _read_with_file_info(store, table).groupBy("label", "file").count()
    )
    needs_compaction = (F.max("count") > rows_per_file) | (
        F.count("*") > 2 * F.ceil(F.sum("count") / rows_per_file)
    )
    if isinstance(table, BucketedTable):
        needs_compaction = F.count("*") > table.n_buckets
    size_aggs = (
        F.count("*").alias("files_before"),
        F.sum("count").alias("rows_before"),
        needs_compaction.alias("is_due"),
    )
    stats_before = checkpoint(file_row_counts.groupBy("label").agg(*size_aggs))
    if days_to_compact := dict(
        stats_before.filter("is_due").select("label", "rows_before").collect()
    ):
        _rewrite_days(store, table, days_to_compact, rows_per_file)
    arrival_column = next(name for name in table.columns if name.endswith("stored_at"))
    metrics = {
        "n_rows": F.count("*"),
        "n_signals": F.count_distinct("signal_no"),
        "n_loads": F.size(F.collect_set(utc_hour(arrival_column))).cast("long"),
    }
    df = _read_with_file_info(store, table)
    files_after = df.groupBy("label").agg(F.count_distinct("file").alias("files_after"))
    stats_after = df.groupBy("label", "day").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    summary = (
        stats_after.join(stats_before, "label", "left")
        .join(files_after, "label")
        .fillna({"files_before": 0})
    )
    return summary.select("day", *metrics, "files_before", "files_after")


def _read_with_file_info(store: TableStore, table: Table) -> DataFrame:
    df = store.read_folders(table, store.folders(table))
    return df.withColumns(
        {"day": utc_date("ts"), "label": table.label(), "file": F.input_file_name()}
    )


def _rewrite_days(
    store: TableStore,
    table: Table,
    row_counts_by_day: Mapping[str, int],
    rows_per_file: int,
) -> None:
    folders = store.folders(table, row_counts_by_day)
    original_df = store.read_folders(table, folders)
    writer = None
    if not isinstance(table, BucketedTable):
        writer = table.writer(
            _repartition_for_compaction(
                store, table, row_counts_by_day, 2 * rows_per_file
            )
        ).option("maxRecordsPerFile", rows_per_file)
    staged = store.stage(table.rearrange(original_df, folders), writer, merges=1)
    if _checksums(store.read_staged(staged)) != _checksums(original_df):
        raise CompactionError(
            f"the new files of {table.name} do not hold the rows of the old ones"
        )
    store.commit(staged)


def _repartition_for_compaction(
    store: TableStore,
    table: Table,
    row_counts_by_day: Mapping[str, int],
    rows_per_task: int,
) -> DataFrame:
    """Assign each small day to a single task, and range-partition larger days by the table's sort order.

    A task writes at most one partially filled file per day, so targeting two files' worth of rows per task
    leaves headroom for sampling error in the range boundaries.
    """

    def read_days(days: set[str]) -> DataFrame:
        return table.labelled(store.read_folders(table, store.folders(table, days)))

    large_days = {
        day for day, n_rows in row_counts_by_day.items() if n_rows > rows_per_task
    }
    hash_partitioned = read_days(row_counts_by_day.keys() - large_days).repartition(
        *table.divided_by
    )
    if not large_days:
        return hash_partitioned
    n_ranges = sum(map(row_counts_by_day.get, large_days)) // rows_per_task
    # Lets a range boundary fall between rows with equal sort keys. A full hash would add eight incompressible bytes per row.
    tiebreaker = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(64 * n_ranges)
    )
    range_partitioned = (
        read_days(large_days)
        .withColumn("position", tiebreaker)
        .repartitionByRange(n_ranges, *table.order(), "position")
    )
    return hash_partitioned.union(range_partitioned.drop("position"))


def _checksums(df: DataFrame) -> set[tuple]:
    return set(df.groupBy(F.unix_date(utc_date("ts"))).agg(row_checksum(df)).collect())
