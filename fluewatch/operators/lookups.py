"""Resolve customer report requests and summarize the responses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    ReportClock,
    is_valid_at,
    period_index,
    seconds_between,
    utc_date,
)
from fluewatch.functions.emission import exact_sum
from fluewatch.functions.labels import first_matching_label
from fluewatch.operators.catalog import Catalog, is_pollutant, get_outlet_signals
from fluewatch.operators.messages import add_response_document
from fluewatch.operators.readings import has_key
from fluewatch.operators.reports import EMISSION_COLUMNS
from fluewatch.plans.joins import lookup_join

# The request route for each report.
ROUTES = {"device": "bydevice", "branch": "bysubfactory", "factory": "byfactory"}


def route_to_report() -> Column:
    """Map `route` to its report name, or null for an unknown route."""
    return first_matching_label(
        {report: F.col("route") == route for report, route in ROUTES.items()}
    )


def get_known_customers(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids across all tables."""
    customer_ids = reduce(
        DataFrame.unionByName, (table.select("customer_id") for table in tables)
    )
    return customer_ids.filter(F.col("customer_id").isNotNull()).distinct()


def get_latest_reported_hour(
    readings: DataFrame, catalog: Catalog, clock: ReportClock = DEFAULT_CLOCK
) -> int | None:
    """Return the latest hour with report rows, in epoch seconds, without reading the value column."""
    pollutant_signals = get_outlet_signals(catalog.signals, catalog.codes).filter(
        is_pollutant()
    )
    last_seen = (
        readings.filter(has_key() & clock.counts("ts"))
        .groupBy("signal_no")
        .agg(F.max("ts").alias("ts"))
    )
    reportable = last_seen.join(pollutant_signals, "signal_no")
    return reportable.agg(F.unix_seconds(clock.hour_start(F.max("ts")))).first()[0]


def filter_requested_rows(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter the combined reports to rows matching at least one request, without duplicating rows."""
    requested_keys = requests.select(
        route_to_report().alias("report"), "customer_id"
    ).distinct()
    return lookup_join(
        reports, requested_keys, ["report", "customer_id"], "left_semi"
    ).select(*reports.columns)


def count_requests_by_served_hour(
    requests: DataFrame, stored_hours: Sequence[int], clock: ReportClock
) -> DataFrame:
    """Count valid requests per report, customer and latest stored hour that had ended at request time.

    `stored_hours` are in epoch seconds. `hour_start` is null for requests made before the earliest one ended.
    """
    counts = (
        requests.withColumn("report", route_to_report())
        .filter(F.col("report").isNotNull() & (F.col("customer_id") >= 0))
        .groupBy(
            "report",
            "customer_id",
            F.unix_seconds(clock.previous_hour("requested_at")).alias("last_ended"),
        )
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    hours_array = F.from_json(F.lit(str(list(stored_hours))), "array<long>")
    latest_hour = F.timestamp_seconds(
        F.array_max(F.filter(hours_array, lambda hour: hour <= F.col("last_ended")))
    )
    served = lookup_join(
        counts,
        counts.select("last_ended").distinct().withColumn("hour_start", latest_hour),
        ["last_ended"],
    )
    return served.groupBy("report", "hour_start", "customer_id").agg(
        F.sum("n_requests").alias("n_requests")
    )


def build_published_responses(
    request_counts: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build the record count, emission totals and response document for each `count_requests_by_served_hour` row."""
    keys = ["report", "hour_start", "customer_id"]
    requested_rows = lookup_join(
        reports, request_counts.select(*keys), keys, "left_semi"
    )
    totals = requested_rows.groupBy(*keys).agg(
        *(exact_sum(name).alias(name) for name in EMISSION_COLUMNS)
    )
    document = F.when(F.col("hour_start").isNotNull(), F.col("document")).alias(
        "document"
    )
    responses = add_response_document(request_counts, requested_rows, keys).join(
        totals, keys, "left"
    )
    return responses.select(
        *keys, "n_requests", "n_records", *EMISSION_COLUMNS, document
    )


def add_current_run(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `run_id` and `fired_at` of the latest run triggered at or before each request; null if there is none.

    This as-of join is bucketed by hour to avoid sorting requests. Each hour with requests is split into validity
    intervals for its candidate runs: those in that hour and those in the most recent earlier hour with a run.
    """
    triggers = runs.groupBy(
        "fired_at", period_index("fired_at", SECONDS_PER_HOUR).alias("run_hour")
    ).agg(F.max("run_id").alias("run_id"))
    requests_with_hour = requests.withColumn(
        "hour", period_index("requested_at", SECONDS_PER_HOUR)
    )
    previous_run_hour = F.array_max(
        F.filter("run_hours", lambda run_hour: run_hour < F.col("hour"))
    )
    run_intervals = (
        requests_with_hour.select("hour")
        .distinct()
        .withColumn("run_hours", triggers.agg(F.collect_set("run_hour")).scalar())
        .select("hour", F.explode(F.array("hour", previous_run_hour)).alias("run_hour"))
        .join(triggers, "run_hour", "left")
        .select("hour", "run_id", F.col("fired_at").alias("valid_from"))
        .distinct()
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy("hour").orderBy("valid_from")),
        )
    )
    matched = lookup_join(requests_with_hour, run_intervals, ["hour"]).filter(
        is_valid_at(F.col("requested_at"))
    )
    return matched.select(
        *requests.columns, "run_id", F.col("valid_from").alias("fired_at")
    )


def add_request_outcome(
    requests: DataFrame, runs: DataFrame, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Deduplicate requests and add `report` and `status`, plus the served `run_id` and `hour_start` if status is ok."""
    with_run = add_current_run(requests.distinct(), runs).withColumn(
        "report", route_to_report()
    )
    errors = {
        "bad_request": F.col("report").isNull()
        | F.col("customer_id").isNull()
        | (F.col("customer_id") < 0),
        "not_ready": F.col("run_id").isNull(),
    }
    served_columns = {
        "run_id": F.col("run_id"),
        "hour_start": clock.previous_hour("fired_at"),
    }
    with_status = with_run.withColumn(
        "status", first_matching_label(errors, otherwise="ok")
    )
    return with_status.withColumns(
        {name: F.when(_is_ok(), value) for name, value in served_columns.items()}
    )


def _is_ok() -> Column:
    return F.col("status") == "ok"


def answer_lookups(outcomes: DataFrame, run_reports: DataFrame) -> DataFrame:
    """Return each request's record count and emission totals, from the reports of the run that served it."""
    keys = ["run_id", "report", "customer_id"]
    report_totals = run_reports.groupBy(*keys).agg(
        F.count("*").alias("n_records"),
        *(exact_sum(name).alias(name) for name in EMISSION_COLUMNS)
    )
    n_records = F.when(_is_ok(), F.coalesce("n_records", F.lit(0))).alias("n_records")
    return lookup_join(outcomes, report_totals, keys, "left").select(
        "request_id", "status", "run_id", "hour_start", n_records, *EMISSION_COLUMNS
    )


def lookup_freshness(
    outcomes: DataFrame, clock: ReportClock = DEFAULT_CLOCK
) -> DataFrame:
    """Summarize response staleness relative to the last completed hour, per UTC day and customer."""
    hours_behind = (
        seconds_between("hour_start", clock.previous_hour("requested_at"))
        / SECONDS_PER_HOUR
    ).cast("long")
    return (
        outcomes.filter(_is_ok())
        .groupBy(utc_date("requested_at").alias("day"), "customer_id")
        .agg(
            F.count("*").alias("n_answered"),
            F.count_if(hours_behind > 0).alias("n_stale"),
            F.max(hours_behind).alias("max_hours_behind"),
        )
    )
