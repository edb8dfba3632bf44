"""Partitioned JDBC reads of tables and query results."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

# Dialects that paginate with LIMIT instead of the SQL standard's FETCH.
_LIMIT_DIALECTS = ("jdbc:mysql", "jdbc:mariadb", "jdbc:sqlite")
_NON_COMPARABLE_TYPE_PATTERN = re.compile("CLOB|LONG VARCHAR|JSON|XML", re.IGNORECASE)
_PLAIN_TEXT_PATTERN = re.compile(r"[\w .:/-]*")


@dataclass(frozen=True)
class Database:
    """A relational database, read through JDBC.

    `options` are passed to Spark's JDBC source on every read (user, password, fetchsize). Results are read in up
    to `partitions` parallel partitions. `table_options` overrides this per table, e.g. with Spark's partitionColumn
    and bounds. Each partition is a separate transaction, so the data should not change during a read.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    partitions: int = 1

    def read(
        self, spark: SparkSession, table: str, split_column: str | None = None
    ) -> DataFrame:
        """Read a table, or any other expression that is valid in a FROM clause.

        The read is range-partitioned on `split_column`, by default the first string or exact numeric column.
        Bounds are quantiles computed by the database, which balances partitions for unevenly distributed values.
        Falls back to a single partition if there is no suitable column.
        """
        df = self._reader(spark).load(
            **{"dbtable": table, **self.table_options.get(table, {})}
        )
        if self.partitions < 2 or table in self.table_options:
            return df
        if (partition_field := _find_partition_field(df.schema, split_column)) is None:
            return df
        column = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(partition_field.name)
        if not (bounds := self._quantiles(spark, table, column)):
            return df
        return self._reader(spark).jdbc(
            self.url, table, predicates=build_range_predicates(column, bounds)
        )

    def query(
        self, spark: SparkSession, statement: str, split_column: str | None = None
    ) -> DataFrame:
        """Push a SELECT down to the database. String comparisons follow the database's collation."""
        return self.read(spark, as_subquery(statement), split_column)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **{"url": self.url, "fetchsize": 10000, **self.options}
        )

    def _quantiles(self, spark: SparkSession, table: str, column: str) -> list[object]:
        """Return the upper bound of each partition except the last, fetching only a row count and those values."""
        (n_rows,) = (
            self._reader(spark)
            .load(query=f"SELECT COUNT({column}) AS n_rows FROM {table}")
            .first()
        )
        ranks = sorted(
            {int(n_rows) * i // self.partitions for i in range(1, self.partitions)}
            - {0}
        )
        if not ranks:
            return []
        pagination = (
            "LIMIT 1 OFFSET {}"
            if self.url.startswith(_LIMIT_DIALECTS)
            else "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY"
        )
        sorted_query = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        queries = (
            f"SELECT {rank} AS part_end, {column} FROM ({sorted_query} {pagination.format(rank - 1)}) bound"
            for rank in ranks
        )
        return [
            value
            for _, value in sorted(
                self._reader(spark).load(query=" UNION ALL ".join(queries)).collect()
            )
        ]


def as_subquery(statement: str) -> str:
    """Wrap a SELECT as an aliased subquery. The statement may end in a semicolon or a comment."""
    return "(\n" + statement.strip().removesuffix(";") + "\n) result_rows"


def build_range_predicates(column: str, bounds: list[object]) -> list[str]:
    """Build range predicates such that every row matches exactly one. Nulls match the last.

    Each row is assigned to the first bound it does not exceed, so this holds under any database collation.
    """
    literals = list(dict.fromkeys(map(_to_sql_literal, bounds)))
    above_bounds = [f"{column} > {literal}" for literal in literals]
    predicates = [
        " AND ".join([*above_bounds[:i], f"{column} <= {literal}"])
        for i, literal in enumerate(literals)
    ]
    return [*predicates, f"{' AND '.join(above_bounds)} OR {column} IS NULL"]


def _to_sql_literal(bound: object) -> str:
    """Format a bound as a SQL literal.

    Strings are truncated before any character that might need escaping, since a prefix is still a valid bound.
    """
    return (
        f"'{_PLAIN_TEXT_PATTERN.match(bound)[0]}'"
        if isinstance(bound, str)
        else str(bound)
    )


def _find_partition_field(
    schema: StructType, column_name: str | None
) -> StructField | None:
    candidates = [
        column
        for column in schema
        if isinstance(column.dataType, StringType | IntegralType | DecimalType)
        and not _NON_COMPARABLE_TYPE_PATTERN.search(
            column.metadata.get("jdbcClientType", "")
        )
        and (column_name is None or column.name.lower() == column_name.lower())
    ]
    if column_name is not None and not candidates:
        raise ValueError(
            f"the result has no column {column_name} of comparable text or exact numbers"
        )
    return next(iter(candidates), None)
