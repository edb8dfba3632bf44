"""Queries on the sensor and device catalog."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fluewatch.jobs import catalog as jobs
from fluewatch.jobs import query_results
from fluewatch.operators import catalog, devices
from fluewatch.queries.views import FILE_CATALOG_SOURCE, CatalogSource, open_store
from fluewatch.sources.inputs import InputTables


def snapshot_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    jdbc_url: str | None = None,
    jdbc_partitions: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Snapshot the catalog from files or a database for report runs, and return the snapshot's column profiles."""
    store = open_store(spark, output_dir)
    jobs.snapshot_catalog(
        store,
        CatalogSource(jdbc_url, jdbc_partitions).inputs(spark, data_dir).catalog(),
    )
    profiles = [
        catalog.profile_columns(store.read(table), table.name)
        for table in jobs.SNAPSHOT_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def signal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable sensors with their metric, customer and device."""
    return catalog.get_reportable_sensors(InputTables(spark, data_dir).catalog())


def customers_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensors per customer and metric, including inlet sensors."""
    return catalog.customers_by_metric(InputTables(spark, data_dir).table("t_signal"))


def device_register(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the cleaned device register with stacks flagged. Devices with conflicting rows are quarantined."""
    store = open_store(spark, output_dir)
    jobs.register_devices(store, InputTables(spark, data_dir).catalog())
    return store.read(jobs.DEVICE_REGISTER)


def merge_device_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored device register and return the current devices."""
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    jobs.merge_device_changes(store, inputs.catalog(), inputs.device_changes())
    return devices.current_devices(store.read(jobs.DEVICE_STATES))


def device_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store and return every version of every device with its validity period (SCD Type 2)."""
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    jobs.rebuild_device_history(store, inputs.catalog(), inputs.device_changes())
    return store.read(jobs.DEVICE_HISTORY)


def shared_signal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices connected by shared sensors. Measurements within a group are not independent."""
    return devices.shared_signal_groups(
        InputTables(spark, data_dir).table("t_device_signal")
    )


def load_query_results(
    spark: SparkSession,
    data_dir: str,
    *,
    statements: Mapping[str, str] | None = None,
    source: CatalogSource = FILE_CATALOG_SOURCE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the results of named SQL queries on the catalog as tables, and return their union tagged with `query_name`.

    The default `statements` fetch each metric's sensors with their devices, and the device list, all as raw data.
    """
    store = open_store(spark, output_dir)
    statements = statements or query_results.build_catalog_statements()
    query_results.load_results(store, source.inputs(spark, data_dir), statements)
    return query_results.union_results(store, statements)
