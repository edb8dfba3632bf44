"""Serve stored reports to customers. Stores that already contain reports are never modified."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.clock import ReportClock, epoch_seconds, in_time_range
from fluewatch.jobs.reports import (
    REPORT_TABLES,
    NO_CLOCK_OVERRIDES,
    in_hours,
    publish_reports,
    read_reports,
)
from fluewatch.operators.catalog import Catalog
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.operators.lookups import (
    get_latest_reported_hour,
    build_published_responses,
    count_requests_by_served_hour,
)
from fluewatch.operators.messages import customer_documents
from fluewatch.operators.reports import build_all_reports
from fluewatch.plans.lineage import checkpoint
from fluewatch.sources.store import TableStore
from fluewatch.sources.tables import Table

CUSTOMER_DOCUMENTS = Table(
    "customer_documents",
    "customer_id bigint, report string, hour_start timestamp, n_records bigint, document string",
    sorted_by=("customer_id",),
    clustered=True,
)


def publish_latest_hour(
    store: TableStore, readings: DataFrame, catalog: Catalog, clock: ReportClock
) -> None:
    """Initialize a new store with the latest hour that has report rows, without writing messages."""
    hour = get_latest_reported_hour(readings, catalog, clock)
    if hour is not None:
        totals = compute_signal_totals(readings.filter(in_hours([hour], clock)), clock)
        publish_reports(
            store, build_all_reports(totals, catalog), clock=clock, messages=None
        )


def _get_latest_stored_hour(store: TableStore) -> list[int]:
    """Return the latest stored hour's epoch as a list, empty if there is none. Uses commit metadata, not a scan."""
    return sorted(
        int(hour)
        for table in REPORT_TABLES.values()
        for hour in store.partitions(table)
    )[-1:]


def read_latest_reports(store: TableStore) -> DataFrame:
    """Read the combined reports for the latest stored hour across all customers."""
    return read_reports(store, _get_latest_stored_hour(store))


def read_customer_report(
    store: TableStore, report_name: str, customer_id: int
) -> DataFrame:
    """Read one customer's rows from the latest device, branch or factory report. Empty for an unknown customer."""
    return store.read(
        REPORT_TABLES[report_name], _get_latest_stored_hour(store)
    ).filter(F.col("customer_id") == customer_id)


def read_reports_between(
    store: TableStore, start: datetime | None, stop: datetime | None
) -> DataFrame:
    """Read the combined reports for hours starting in [`start`, `stop`). Partitions are pruned before file listing."""
    start_epoch = epoch_seconds(start) if start else -math.inf
    stop_epoch = epoch_seconds(stop) if stop else math.inf
    stored_hours = {
        int(hour)
        for table in REPORT_TABLES.values()
        for hour in store.partitions(table)
    }
    hours = (hour for hour in stored_hours if start_epoch <= hour <= stop_epoch)
    return read_reports(store, hours).filter(in_time_range("hour_start", start, stop))


def refresh_documents(
    store: TableStore, serving_store: TableStore, customers: DataFrame
) -> None:
    """Overwrite the table in `serving_store` with these customers' documents for the latest hour in `store`."""
    hour_start = F.timestamp_seconds(
        F.lit(max(_get_latest_stored_hour(store), default=None)).cast("long")
    )
    serving_store.commit(
        CUSTOMER_DOCUMENTS.overwrite(
            customer_documents(read_latest_reports(store), customers, hour_start)
        )
    )


def answer_requests(store: TableStore, requests: DataFrame) -> DataFrame:
    """Answer each request from the latest stored hour that had ended at request time. Reads only the served hours."""
    table = REPORT_TABLES["factory"]
    hours = list(map(int, store.partitions(table)))
    request_counts = checkpoint(
        count_requests_by_served_hour(
            requests, hours, NO_CLOCK_OVERRIDES.for_store(store)
        )
    )
    return build_published_responses(
        request_counts, read_reports(store, table.partitions_of(request_counts))
    )
