"""Read input tables from a Parquet folder and, optionally, a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluewatch.operators.catalog import Catalog
from fluewatch.plans.concurrency import run_concurrently
from fluewatch.settings import DEFAULT_CODES, CatalogCodes
from fluewatch.sources.database import Database, as_subquery
from fluewatch.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table

CATALOG_TABLES = ("t_signal", "t_device_signal", "t_device")
SNAPSHOT_TABLES = tuple(Table(name, INPUT_SCHEMAS[name]) for name in CATALOG_TABLES)


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables stored at `<folder>/<name>.parquet`, each a single file or a folder of files.

    Every call reads the table's current state. The catalog can instead come from `database` or from the
    latest snapshot in `snapshot_dir`. `elsewhere` holds per-table path overrides.
    """

    spark: SparkSession
    folder: str
    database: Database | None = None
    codes: CatalogCodes = DEFAULT_CODES
    snapshot_dir: str | None = None
    elsewhere: Mapping[str, str | None] = field(default_factory=dict)

    def path(self, table_name: str) -> str:
        return str(
            self.elsewhere.get(table_name)
            or f"{str(self.folder).rstrip('/')}/{table_name}.parquet"
        ).rstrip("/")

    def table(self, table_name: str) -> DataFrame:
        if self.database is not None and table_name in CATALOG_TABLES:
            return conform_to_schema(
                self.database.read(self.spark, table_name), table_name
            )
        # Corrupt or missing files must fail the job, regardless of the session configuration.
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return conform_to_schema(reader.parquet(self.path(table_name)), table_name)

    def files(self, table_name: str) -> DataFrame:
        """List the path, length and modificationTime of a table's files without opening them."""
        files_df = self.spark.read.load(
            self.path(table_name), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("path", "length", "modificationTime")

    def catalog(self) -> Catalog:
        if self.snapshot_dir is not None:
            snapshot = TableStore(self.spark, self.snapshot_dir)
            if not all(map(snapshot.has, SNAPSHOT_TABLES)):
                raise FileNotFoundError(f"{snapshot.root} holds no catalog snapshot")
            return Catalog(*map(snapshot.read, SNAPSHOT_TABLES), codes=self.codes)
        tables = run_concurrently(
            self.spark, [partial(self.table, name) for name in CATALOG_TABLES]
        )
        return Catalog(*tables, codes=self.codes)

    def query(self, statement: str, split_column: str | None = None) -> DataFrame:
        """Run a SELECT against the catalog and return the result with its own schema.

        For a database catalog, the query is pushed down and the read may be partitioned on `split_column`. For
        files, Spark runs it with the table names scoped to this statement, leaving the session's views unchanged.
        """
        if self.database is not None and self.snapshot_dir is None:
            return self.database.query(self.spark, statement, split_column)
        catalog = self.catalog()
        tables = dict(
            zip(CATALOG_TABLES, (catalog.signals, catalog.links, catalog.devices))
        )
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_subquery = as_subquery(statement).replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} SELECT * FROM {escaped_subquery}", **tables)

    def readings(self) -> DataFrame:
        """Return the readings from the live feed."""
        return self.table("readings")

    def raw_cells(self) -> DataFrame:
        """Return the key-value store export. Despite its name, the `exceed` table holds every reading."""
        return self.table("exceed")

    def job_runs(self) -> DataFrame:
        return self.table("job_runs")

    def lookup_requests(self) -> DataFrame:
        return self.table("lookup_requests")

    def device_changes(self) -> DataFrame:
        return self.table("device_changes")

    def emission_limits(self) -> DataFrame:
        return self.table("emission_limits")
