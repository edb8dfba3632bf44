"""Tests for catalog SQL queries against files and Spark's bundled Derby (embedded, so no server or port is needed)."""

import pytest
from pyspark.sql import functions as F

from fluewatch.jobs.query_results import build_catalog_statements, read_result
from fluewatch.queries import catalog, steps
from fluewatch.queries.views import CatalogSource
from fluewatch.sources.database import Database, build_range_predicates
from fluewatch.sources.inputs import CATALOG_TABLES, InputTables
from fluewatch.sources.schemas import INPUT_SCHEMAS
from tests.plants import build_small_plant
from tests.support import SO2, STACK, assert_matches_sql, rows, write_inputs

# Synthetic IDs that would break an improperly quoted or escaped SQL literal.
EDGE_CASE_KEYS = ["S'); DROP TABLE t_signal; --", "S\\", "传感器", "", None]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = build_small_plant()
    tables["t_signal"] += [
        (signal_no, "进口", 2**62 + 1, None, SO2) for signal_no in EDGE_CASE_KEYS * 2
    ]
    tables["t_device_signal"] += [
        (signal_no, device_no)
        for signal_no in EDGE_CASE_KEYS
        for device_no in ("D1", None)
    ]
    tables["t_device"] += [("D3", "Vent 3", "B2", 1, STACK)] * 2
    return write_inputs(tmp_path_factory.mktemp("catalog"), **tables)


@pytest.fixture(scope="module")
def url(spark, data_dir):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{data_dir}/derby.log")
    jdbc_url = "jdbc:derby:memory:queries;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(jdbc_url)
    for table in CATALOG_TABLES:
        columns = INPUT_SCHEMAS[table].replace("string", "varchar(200)")
        values = (
            ", ".join(map(literal, row))
            for row in rows(InputTables(spark, data_dir).table(table))
        )
        connection.createStatement().execute(f"CREATE TABLE {table} ({columns})")
        connection.createStatement().execute(
            f"INSERT INTO {table} VALUES ({'), ('.join(values)})"
        )
    yield jdbc_url
    connection.close()


def literal(value) -> str:
    return (
        "NULL"
        if value is None
        else (
            "'" + value.replace("'", "''") + "'"
            if isinstance(value, str)
            else str(value)
        )
    )


def get_partition_sizes(df) -> list[int]:
    return [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]


@pytest.mark.parametrize(
    "split_column, n_parts", [(None, 3), ("device_no", 2), ("customer_id", 2)]
)
def test_filtered_join_is_pushed_down_and_partitioned(
    spark, data_dir, url, rows_moved, split_column, n_parts
):
    statement = build_catalog_statements()["so2"]
    source = CatalogSource(url, jdbc_partitions=4)
    result_df = steps.catalog_scan(
        spark, "unused", statement=statement, split_column=split_column, catalog=source
    )
    with rows_moved() as row_counts:
        actual = rows(result_df)
    assert actual == rows(steps.catalog_scan(spark, data_dir, statement=statement))
    assert (
        row_counts["read"] == len(actual)
        and len(get_partition_sizes(result_df)) >= n_parts
    )


def test_table_without_numeric_columns_is_evenly_partitioned_by_string_column(
    spark, data_dir, url
):
    links_df = InputTables(spark, "unused", Database(url, partitions=3)).table(
        "t_device_signal"
    )
    assert get_partition_sizes(links_df) == [9, 9, 11]
    overpartitioned_df = InputTables(
        spark, "unused", Database(url, partitions=30)
    ).table("t_device_signal")
    assert rows(overpartitioned_df) == rows(
        InputTables(spark, data_dir).table("t_device_signal")
    )


def test_range_predicates_have_no_overlaps_or_gaps_with_unsorted_bounds(spark):
    values_df = spark.range(10).selectExpr("nullif(id, 0) AS n")
    match_count = sum(
        F.expr(predicate).eqNullSafe(True).cast("int")
        for predicate in build_range_predicates("n", [6, 2, 6, 8])
    )
    assert set(rows(values_df, match_count)) == {(1,)}


def test_hourly_queries_return_same_results_from_jdbc_and_files(spark, data_dir, url):
    loaded_df = catalog.load_query_results(
        spark, "unused", source=CatalogSource(url, jdbc_partitions=3)
    )
    assert_matches_sql(
        loaded_df.toDF(*map(str.lower, loaded_df.columns)),
        data_dir,
        "load_query_results",
    )
    assert (
        Database(url, partitions=3)
        .query(spark, "SELECT * FROM t_device WHERE type_id = 0")
        .isEmpty()
    )


def test_query_results_preserve_their_schemas_and_are_replaced_atomically(
    spark, data_dir, output_dir, reopen
):
    def load(**statements):
        return catalog.load_query_results(
            spark, data_dir, statements=statements, output_dir=output_dir
        )

    count_sql = "WITH d AS (SELECT * FROM t_device) SELECT count(*), '{n}' AS `a.b` FROM d -- all of them"
    union_df = load(
        sizes=count_sql,
        none="SELECT type_id AS `a.b`, device_no FROM t_device WHERE false;",
    )
    assert rows(union_df) == [("sizes", 8, "{n}", None)]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        load(sizes="SELECT 1 AS one", none="SELECT type_id / 0 FROM t_device")
    assert read_result(reopen(), "sizes").dtypes == [
        ("count(1)", "bigint"),
        ("a.b", "string"),
    ]
    assert read_result(reopen(), "none").dtypes == [
        ("a.b", "bigint"),
        ("device_no", "string"),
    ]
    assert rows(load(sizes="SELECT 1 AS one")) == [("sizes", 1)]
    with pytest.raises(ValueError, match="name"):
        load(**{"../elsewhere": "SELECT 1"})
