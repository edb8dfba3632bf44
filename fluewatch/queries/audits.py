"""Audits of the catalog, the feed and the reports."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fluewatch.operators import audits, sketches
from fluewatch.operators.readings import decode_exported_readings
from fluewatch.queries.views import Views
from fluewatch.sources.inputs import InputTables


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog errors that cause emissions to be dropped, zeroed, double-counted or misattributed."""
    return audits.catalog_audit(InputTables(spark, data_dir).catalog())


def reading_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's readings by outcome: included in the reports, or dropped with a reason."""
    inputs = InputTables(spark, data_dir)
    return audits.reading_disposition(inputs.readings(), inputs.catalog())


def unmatched_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with readings but no catalog entry, and reportable sensors with no readings."""
    inputs = InputTables(spark, data_dir)
    return audits.unmatched_signals(inputs.readings(), inputs.catalog())


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a key-range scan for one sensor also returns another sensor's readings."""
    views = Views(spark, data_dir)
    return audits.row_key_collisions(views.inputs.raw_cells(), views.sensors)


def reconcile_store_and_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 2, 27, tzinfo=timezone.utc),
    stop: datetime = datetime(2024, 2, 27, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """Reconcile the store's export with the live feed per sensor, over a period that both cover."""
    inputs = InputTables(spark, data_dir)
    return audits.reconcile_store_and_feed(
        decode_exported_readings(inputs.raw_cells()), inputs.readings(), start, stop
    )


def reconcile_report_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the totals of a customer's device, branch and factory reports."""
    views = Views(spark, data_dir)
    return audits.reconcile_report_levels(views.emissions, views.devices)


def zero_emission_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify zero emissions as either measured or caused by missing data."""
    views = Views(spark, data_dir)
    return audits.zero_emission_causes(views.emissions, views.catalog)


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of readings per device, metric and day, to check against the analysers."""
    views = Views(spark, data_dir)
    return sketches.audit_sample(views.readings, views.sensors, size, seed)
