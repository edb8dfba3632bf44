"""Customer-facing report lookups.

Lookups only read the reports in `output_dir`. They do not scan readings or interfere with a job
publishing to the same store. If nothing has been published yet, the required hours are computed
from the feed in a separate directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fluewatch.jobs import serving
from fluewatch.jobs.reports import (
    NO_CLOCK_OVERRIDES,
    ClockOverrides,
    is_report_store,
    publish_reports,
)
from fluewatch.jobs.restatement import publish_timely_reports
from fluewatch.operators import lookups
from fluewatch.operators.hourly import compute_signal_totals
from fluewatch.operators.messages import UNPAGINATED_FORMAT, MessageFormat
from fluewatch.operators.reports import build_all_reports, select_report
from fluewatch.operators.schedule import build_run_reports
from fluewatch.queries.views import Views, open_store
from fluewatch.sources.inputs import InputTables
from fluewatch.sources.store import TableStore


def _prepare_report_store(
    inputs: InputTables, clock: ClockOverrides, output_dir: str | None
) -> TableStore:
    store = open_store(inputs.spark, output_dir)
    report_clock = clock.for_store(store)
    if not is_report_store(store):
        store = open_store(inputs.spark, None)
        serving.publish_latest_hour(
            store, inputs.readings(), inputs.catalog(), report_clock
        )
    return store


def _lookup_latest_report(
    inputs: InputTables,
    report: str,
    customer_id: int | None,
    clock: ClockOverrides,
    output_dir: str | None,
) -> DataFrame:
    store = _prepare_report_store(inputs, clock, output_dir)
    if customer_id is not None:
        return serving.read_customer_report(store, report, customer_id)
    return select_report(
        lookups.filter_requested_rows(
            serving.read_latest_reports(store), inputs.lookup_requests()
        ),
        report,
    )


def latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest hour's device, branch and factory reports from the stored tables."""
    return serving.read_latest_reports(
        _prepare_report_store(InputTables(spark, data_dir), clock, output_dir)
    )


def latest_customer_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rows of the latest stored reports that match customer lookup requests."""
    inputs = InputTables(spark, data_dir)
    return lookups.filter_requested_rows(
        serving.read_latest_reports(_prepare_report_store(inputs, clock, output_dir)),
        inputs.lookup_requests(),
    )


def customer_device_report(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest device report for one customer, or for all customers who requested it."""
    return _lookup_latest_report(
        InputTables(spark, data_dir), "device", customer_id, clock, output_dir
    )


def customer_branch_report(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest branch report for one customer, or for all customers who requested it."""
    return _lookup_latest_report(
        InputTables(spark, data_dir), "branch", customer_id, clock, output_dir
    )


def customer_factory_report(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the latest factory report for one customer, or for all customers who requested it."""
    return _lookup_latest_report(
        InputTables(spark, data_dir), "factory", customer_id, clock, output_dir
    )


def customer_report_history(
    spark: SparkSession,
    data_dir: str,
    *,
    customer_id: int | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Return report history for a time range: all three reports for one customer, or otherwise every requested report.

    Each hour's files are sorted by customer, so a single-customer query reads about one page per hour and report.
    """
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    report_clock = clock.for_store(store)
    if not is_report_store(store):
        store = open_store(spark, None)
        totals = compute_signal_totals(inputs.readings(), report_clock)
        publish_reports(
            store,
            build_all_reports(totals, inputs.catalog()),
            clock=report_clock,
            messages=None,
        )
    reports = serving.read_reports_between(store, start, stop)
    if customer_id is None:
        return lookups.filter_requested_rows(reports, inputs.lookup_requests())
    return reports.filter(reports["customer_id"] == customer_id)


def customer_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    output_dir: str | None = None,
    serving_dir: str | None = None,
) -> DataFrame:
    """Write each customer's precomputed JSON responses for the latest hour to a serving table and return it.

    The table uses a separate store in `serving_dir`, which defaults to the `serving` subdirectory of `output_dir`.
    """
    inputs = InputTables(spark, data_dir)
    serving_store = open_store(
        spark, serving_dir or output_dir and f"{output_dir}/serving"
    )
    customers = lookups.get_known_customers(
        inputs.table("t_signal"), inputs.table("t_device"), inputs.lookup_requests()
    )
    serving.refresh_documents(
        _prepare_report_store(inputs, clock, output_dir), serving_store, customers
    )
    return serving_store.read(serving.CUSTOMER_DOCUMENTS)


def serve_published_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    clock: ClockOverrides = NO_CLOCK_OVERRIDES,
    messages: MessageFormat = UNPAGINATED_FORMAT,
    output_dir: str | None = None,
) -> DataFrame:
    """Serve each logged lookup with the exact published values for the latest hour as of the request.

    The store is seeded only if empty, using the reports as of the end of each hour.
    """
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, output_dir)
    publish_timely_reports(store, inputs, clock.for_store(store), messages)
    return serving.answer_requests(store, inputs.lookup_requests())


def answer_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each logged lookup, using the job run that was current at request time."""
    views = Views(spark, data_dir)
    runs = views.inputs.job_runs()
    run_reports = build_run_reports(views.readings, runs, views.catalog)
    return lookups.answer_lookups(
        lookups.add_request_outcome(views.inputs.lookup_requests(), runs), run_reports
    )


def lookup_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each customer was served a stale report because of a late or missed job run."""
    inputs = InputTables(spark, data_dir)
    return lookups.lookup_freshness(
        lookups.add_request_outcome(inputs.lookup_requests(), inputs.job_runs())
    )
