"""Output table definitions: schemas, partitioning, file layout and write modes."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fluewatch.functions.clock import utc_date, utc_hour
from fluewatch.plans.lineage import COMPRESSION_OPTIONS

# Spark's partition label for rows with a null timestamp.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet skips whole row groups and pages, so a selective read scans about one of each.
DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": 200_000,
    "parquet.page.row.count.limit": 1_000,
}


@dataclass(frozen=True)
class Partitioning:
    """A partition spec. From `source_column`, `label` derives the partition value and `portion` the shuffle key."""

    name: str
    source_column: str
    label: Callable[[str], Column]
    portion: Callable[[str], Column] = utc_hour

    def column(self) -> Column:
        return self.label(self.source_column).alias(self.name)


def partition_by_hour(time_column: str = "hour_start") -> Partitioning:
    """Partition by the start of the hour, in epoch seconds."""
    return Partitioning("hour_epoch", time_column, F.unix_seconds)


def partition_by_day(time_column: str) -> Partitioning:
    """Partition by UTC date."""
    return Partitioning("utc_date", time_column, utc_date)


def filter_day_partitions(
    labels: Iterable[str], start: datetime | None, stop: datetime | None
) -> list[str]:
    """Return the `partition_by_day` labels whose date overlaps the half-open interval [`start`, `stop`)."""
    first_date = start.astimezone(timezone.utc).date() if start else date.min
    last_date = (
        (stop.astimezone(timezone.utc) - datetime.resolution).date()
        if stop
        else date.max
    )
    return [
        label
        for label in labels
        if first_date.isoformat() <= label <= last_date.isoformat()
    ]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark accepts special characters in it."""
    return "`" + name.replace("`", "``") + "`"


def row_checksum(df: DataFrame) -> Column:
    """Build a checksum aggregate from the row count and the sum of row hashes.

    The hash function skips nulls, so each column's null flag is hashed as well.
    """
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(28,0)")
    return F.concat_ws(":", F.count("*"), F.sum(row_hash))


@dataclass(frozen=True)
class Table:
    """An output table.

    `sorted_by` holds SQL expressions that sort the rows within each file, so that filters on them can skip pages.
    A `clustered` table is also range-partitioned across files in that order, which confines each key to a few
    files and small pages regardless of key cardinality. `bloom_columns` get a Bloom filter in every row group.
    """

    name: str
    schema: str
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()
    clustered: bool = False
    bloom_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    @property
    def divided_by(self) -> list[str]:
        return [self.partitioning.name] if self.partitioning else []

    def label(self) -> Column:
        """Return an expression for each row's partition label."""
        if self.partitioning is None:
            return F.lit("")
        return F.coalesce(
            self.partitioning.column().cast("string"), F.lit(NULL_PARTITION)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels in `df`, excluding the null partition."""
        return sorted(
            label
            for (label,) in df.select(self.label()).distinct().collect()
            if label != NULL_PARTITION
        )

    def append(self, df: DataFrame) -> "Write":
        return Write(self, df)

    def overwrite(self, df: DataFrame, last_wins: bool = False) -> "Write":
        """Replace all rows. `last_wins` allows concurrent overwrites, which suits tables that only mirror an input."""
        return Write(self, df, cleared=None, last_wins=last_wins)

    def replace(self, df: DataFrame, partitions: Iterable[object] = ()) -> "Write":
        """Dynamically overwrite the partitions in `df`, and clear `partitions` even if `df` has no rows for them."""
        return Write(self, df, cleared=frozenset(map(str, partitions)), clears_own=True)

    def substitute(self, df: DataFrame, partitions: Iterable[object]) -> "Write":
        """Overwrite only the given partitions. Rows that belong to other partitions are appended."""
        return Write(self, df, cleared=frozenset(map(str, partitions)))

    def rearrange(self, df: DataFrame, folders: Iterable[str]) -> "Write":
        """Compact `folders`, taken from `TableStore.folders`, into new files. `df` must hold exactly their rows."""
        return Write(self, df, rearranged=frozenset(folders))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and its partition column, if any."""
        return df.select(
            *map(quoted, self.columns),
            *([self.partitioning.column()] if self.partitioning else []),
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition `labelled` rows. A large hour or key is split across tasks, and a small one stays in one file."""
        if self.clustered:
            return df.repartitionByRange(*self.order(), self.tie_breaker())
        if self.partitioning is None:
            return df.hint("rebalance")
        shuffle_key = self.partitioning.portion(self.partitioning.source_column)
        return (
            df.withColumn("_portion", shuffle_key)
            .hint("rebalance", "_portion")
            .drop("_portion")
        )

    def order(self) -> list[Column]:
        return [F.expr(key) for key in (*self.divided_by, *self.sorted_by)]

    def tie_breaker(self) -> Column:
        """Return a row hash that lets range partitioning split rows with equal sort keys, such as null keys."""
        return F.hash(*map(quoted, self.columns))

    def writer(self, repartitioned_df: DataFrame) -> DataFrameWriter:
        options = dict(DATA_SKIPPING_OPTIONS) if self.clustered else {}
        for name in self.bloom_columns:
            options |= {
                f"parquet.bloom.filter.enabled#{name}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
            }
            # With dictionary encoding, Parquet omits the Bloom filter and readers must load the whole dictionary.
            options[f"parquet.enable.dictionary#{name}"] = False
        output_df = (
            repartitioned_df.sortWithinPartitions(*self.order())
            if self.sorted_by
            else repartitioned_df
        )
        return output_df.write.options(**COMPRESSION_OPTIONS, **options).partitionBy(
            *self.divided_by
        )

    def save(self, df: DataFrame, path: str) -> None:
        self.writer(self.dealt(self.labelled(df))).parquet(path)


@dataclass(frozen=True)
class Write:
    """A pending write to a table. `cleared` holds the partitions to overwrite, or None for the whole table."""

    table: Table
    rows: DataFrame
    cleared: frozenset[str] | None = frozenset()
    clears_own: bool = False
    last_wins: bool = False
    rearranged: frozenset[str] | None = None
    is_dealt: bool = False

    def in_place(self) -> "Write":
        """Return a copy of this write that skips the shuffle, for rows that are already suitably distributed.

        Each task writes one sorted file to every table partition it has rows for.
        """
        return replace(self, is_dealt=True)

    def save(self, path: str) -> None:
        if self.is_dealt:
            self.table.writer(self.table.labelled(self.rows)).parquet(path)
        else:
            self.table.save(self.rows, path)
