"""Materialize named SQL queries as tables, each with the schema of its query result."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.plans.concurrency import run_concurrently
from fluewatch.settings import DEFAULT_CODES, FLOW, CatalogCodes
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table, quoted

_COLUMNS_KEY_PREFIX = "result_columns:"


def build_catalog_statements(codes: CatalogCodes = DEFAULT_CODES) -> dict[str, str]:
    """Build SQL for the raw catalog data of an hourly run: each metric's sensors with device links, and the devices."""
    sensor_sql = """
        SELECT sensor.signal_no, sensor.signal_name, sensor.customer_id, link.device_no, sensor.signal_type
        FROM t_signal sensor LEFT JOIN t_device_signal link ON link.signal_no = sensor.signal_no
        WHERE sensor.category_id = {}
    """
    statements = {
        metric: sensor_sql.format(code) for metric, code in codes.categories.items()
    }
    statements[FLOW] += f"""
        AND EXISTS (SELECT 1 FROM t_device WHERE device_no = link.device_no AND type_id = {codes.stack_type_id})
    """
    return statements | {
        "devices": "SELECT device_no, device_name, branch_factory, customer_id FROM t_device"
    }


def load_results(
    store: TableStore, inputs: InputTables, statements: Mapping[str, str]
) -> None:
    """Overwrite each named table with its query result. If any query fails, no table is changed."""
    if invalid_names := [
        name for name in statements if not re.fullmatch(r"[A-Za-z]\w*", name)
    ]:
        raise ValueError(
            f"a query's name must be a letter followed by letters, digits or underscores: {invalid_names}"
        )
    if conflicting_names := [
        name
        for name in statements
        if name in store.table_names()
        and _COLUMNS_KEY_PREFIX + name not in store.progress
    ]:
        raise ValueError(
            f"{store.root} already has tables of these names that are no query results: {conflicting_names}"
        )
    results = run_concurrently(
        store.spark,
        [partial(inputs.query, statement) for statement in statements.values()],
    )
    tables = [
        Table(name, df.schema.toNullable().toDDL())
        for name, df in zip(statements, results)
    ]
    schemas = {_COLUMNS_KEY_PREFIX + table.name: table.schema for table in tables}
    store.commit(*map(Table.overwrite, tables, results), progress=schemas)


def get_result_tables(store: TableStore) -> dict[str, Table]:
    """Return the query result tables by name, using the schemas saved in the store's progress metadata."""
    schemas = {
        key.removeprefix(_COLUMNS_KEY_PREFIX): value
        for key, value in store.progress.items()
        if key.startswith(_COLUMNS_KEY_PREFIX)
    }
    return {name: Table(name, schema) for name, schema in schemas.items()}


def read_result(store: TableStore, name: str) -> DataFrame:
    return store.read(get_result_tables(store)[name])


def union_results(store: TableStore, names: Iterable[str]) -> DataFrame:
    """Union stored results, tagged with `query_name`. Missing columns are null; mixed types are cast to string."""
    results = [
        read_result(store, name).select(F.lit(name).alias("query_name"), "*")
        for name in names
    ]
    type_counts = Counter(
        name
        for name, _ in {
            (name.lower(), dtype) for df in results for name, dtype in df.dtypes
        }
    )

    def align_column_type(name: str) -> Column:
        return (
            F.col(quoted(name)).cast("string").alias(name)
            if type_counts[name.lower()] > 1
            else F.col(quoted(name))
        )

    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union, (df.select(*map(align_column_type, df.columns)) for df in results)
    )
