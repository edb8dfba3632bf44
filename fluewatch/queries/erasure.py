"""Erase an offboarded customer's data from an output directory."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.jobs import (
    bucketing,
    catalog,
    corrections,
    erasure,
    readings,
    restatement,
    retention,
    serving,
    totals,
)
from fluewatch.jobs.query_results import get_result_tables
from fluewatch.jobs.reports import (
    IRREGULAR_HOURS,
    OUTBOX,
    REPORT_TABLES,
    publish_reports,
)
from fluewatch.operators.reports import build_all_reports
from fluewatch.queries.quality import ACTIVE_SIGNAL_SKETCHES
from fluewatch.queries.views import Views, open_store
from fluewatch.sources.inputs import SNAPSHOT_TABLES
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table
from fluewatch.streaming import arrivals, ingest, monitoring, presence, reports, timer

# Tables used to seed a new store, keyed by their names in the erasure receipt.
_SEED_TABLES: Mapping[str, Table] = {
    "readings": retention.RAW_READINGS,
    **{table.name: table for table in SNAPSHOT_TABLES},
    **{f"emissions_by_{report}": table for report, table in REPORT_TABLES.items()},
}
_STREAMING_JOBS = (
    reports.REPORTS_JOB,
    "sliding_means",
    "limit_alerts",
    "inlet_outlet_pairs",
)


def list_erasable_tables(store: TableStore) -> list[Table]:
    """List all tables that jobs may write to a store, sorted by name."""
    modules = catalog, corrections, readings, restatement, retention, serving, totals
    modules += bucketing, ingest, monitoring, presence, reports, timer
    declared_tables = {
        value
        for module in modules
        for value in vars(module).values()
        if isinstance(value, Table)
    }
    declared_tables |= {
        table_factory(job)
        for job in _STREAMING_JOBS
        for table_factory in (arrivals.missed_table, arrivals.open_table)
    }
    declared_tables |= {
        *_SEED_TABLES.values(),
        OUTBOX,
        IRREGULAR_HOURS,
        ACTIVE_SIGNAL_SKETCHES,
        bucketing.bucketed_readings(store),
    }
    tables_by_name = {
        table.name: table for table in declared_tables
    } | get_result_tables(store)
    return [tables_by_name[name] for name in sorted(tables_by_name)]


def erase_customer_data(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase a customer from a store's catalog, readings, reports and messages, and return deleted row counts.

    An empty store is first seeded with copies of the inputs and their reports. `customer_id` may be omitted
    only for a store seeded this way, and defaults to the customer with the most sensor rows. Late readings and
    serving documents under `output_dir` are also erased. Files from earlier runs are logged and left for the
    operator to delete; `jobs.erasure.list_folders_to_purge` lists them.
    """
    store = open_store(spark, output_dir)
    if not store.version:
        _seed_store(store, Views(spark, data_dir))
    if customer_id is None:
        if "largest_customer" not in store.settings:
            raise ValueError(f"name the customer to erase from {store.root}")
        customer_id = store.settings["largest_customer"]
    if customer_id is None:
        return reduce(
            DataFrame.union,
            (
                _summarize_unchanged_table(name, store.read(table))
                for name, table in _SEED_TABLES.items()
            ),
        )
    auxiliary_stores = reports.open_late_readings_store(spark, store.root), TableStore(
        spark, f"{store.root}/serving"
    )
    erasure.erase_customer(
        store, customer_id, list_erasable_tables(store), auxiliary_stores
    )
    receipt_names = {table.name: name for name, table in _SEED_TABLES.items()}
    return erasure.read_receipt(store, customer_id).replace(
        receipt_names, subset="table_name"
    )


def _seed_store(store: TableStore, views: Views) -> None:
    signal_counts = (
        views.catalog.signals.dropna(subset="customer_id")
        .groupBy("customer_id")
        .count()
    )
    largest_customer = signal_counts.orderBy(F.desc("count"), "customer_id").first()
    feed_write, progress = retention.build_initial_load(views.readings)
    snapshot_writes = (
        table.overwrite(views.inputs.table(table.name)) for table in SNAPSHOT_TABLES
    )
    commit_metadata = {
        "progress": progress,
        "settings": {
            "largest_customer": largest_customer and largest_customer.customer_id
        },
    }
    publish_reports(
        store,
        build_all_reports(views.totals, views.catalog),
        (),
        feed_write,
        *snapshot_writes,
        messages=None,
        **commit_metadata,
    )


def _summarize_unchanged_table(table_name: str, df: DataFrame) -> DataFrame:
    counts = (
        F.count("*").alias("n_before"),
        F.lit(0).cast("long").alias("n_deleted"),
        F.count("*").alias("n_after"),
    )
    return df.agg(F.lit(table_name).alias("table_name"), *counts)
