"""Tables bucketed by a join key, so that joins on that key shuffle only the other side.

Spark reads bucketing metadata only from its catalog. The tables registered here are external tables pointing at a
store's directories, so the session catalog is sufficient and dropping a table does not delete its files.
"""

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.sources.files import HadoopDirectory
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A table hash-bucketed by `bucket_columns`. Each write produces one file per partition and bucket."""

    bucket_columns: tuple[str, ...]
    n_buckets: int

    def dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, *self.bucket_columns)

    def save(self, df: DataFrame, path: str) -> None:
        temp_table = f"{self.name}_write_{uuid.uuid4().hex}"
        writer = self.writer(self.dealt(self.labelled(df))).bucketBy(
            self.n_buckets, *self.bucket_columns
        )
        try:
            writer.sortBy(*self.sorted_by).saveAsTable(
                temp_table,
                "parquet",
                path=HadoopDirectory(df.sparkSession, path).location,
            )
        finally:
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def read(
        self, store: TableStore, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the table like `TableStore.read`, but expose the bucketing metadata to Spark.

        All table versions share one catalog table: each directory is registered as a partition,
        and each read filters to the partitions it needs.
        """
        root = HadoopDirectory(store.spark, store.root).location
        folders = store.folders(self, partitions)
        if not folders:
            return store.read(self, [])
        table_name = f"{self.name}_{_digest(f'{root} {self.schema} {self.bucket_columns} {self.n_buckets}')}"
        store.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, _folder string) USING parquet "
            f"PARTITIONED BY (_folder) CLUSTERED BY ({', '.join(self.bucket_columns)}) INTO {self.n_buckets} BUCKETS "
            f"LOCATION {_quote_sql_literal(f'{root}/{self.name}')}"
        )
        locations = {
            _digest(rel_path): root + rel_path
            for rel_path in (folder.removeprefix(store.root) for folder in folders)
        }
        partition_specs = (
            f"PARTITION (_folder = '{key}') LOCATION {_quote_sql_literal(location)}"
            for key, location in locations.items()
        )
        store.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return (
            store.spark.table(table_name)
            .filter(F.col("_folder").isin(*locations))
            .drop("_folder")
        )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
