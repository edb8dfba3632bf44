"""Intermediate results of each report calculation step, for tracing a value back to its source."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fluewatch.functions.row_keys import (
    SECONDS_SUFFIX,
    TimeSuffix,
    encode_key,
    is_encodable,
)
from fluewatch.operators import catalog, hourly, readings, reports
from fluewatch.operators.hourly import SERIES_KEY
from fluewatch.operators.keys import filter_cells
from fluewatch.operators.schedule import count_readings_per_run
from fluewatch.queries.views import FILE_CATALOG_SOURCE, CatalogSource, Views
from fluewatch.sources.inputs import CATALOG_TABLES, InputTables
from fluewatch.sources.schemas import conform_to_schema


def catalog_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "t_signal",
    statement: str | None = None,
    split_column: str | None = None,
    catalog: CatalogSource = FILE_CATALOG_SOURCE,
) -> DataFrame:
    """Read a catalog table and validate its schema, or run an arbitrary SELECT `statement` on the catalog tables.

    For a database source, the statement is pushed down and read in `jdbc_partitions` ranges of `split_column`.
    """
    inputs = catalog.inputs(spark, data_dir)
    if statement is not None:
        return inputs.query(statement, split_column)
    if table not in CATALOG_TABLES:
        raise ValueError(f"table must be one of {', '.join(CATALOG_TABLES)}")
    return conform_to_schema(
        inputs.query(f"SELECT * FROM {table}", split_column), table
    )


def signals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor rows in a pollutant or gas flow category, labelled with their metric."""
    return catalog.get_metric_signals(InputTables(spark, data_dir).table("t_signal"))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each metric, the distinct customers that have a sensor for it."""
    return catalog.customers_by_metric(
        InputTables(spark, data_dir).table("t_signal")
    ).drop("n_signals")


def outlet_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric sensors, excluding inlets and rows with a missing ID, name or customer."""
    return catalog.get_outlet_signals(InputTables(spark, data_dir).table("t_signal"))


def signal_device_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join outlet sensors to all their linked devices; unlinked sensors get a null device."""
    return catalog.get_outlet_sensors(InputTables(spark, data_dir).catalog())


def device_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, branch and owner used in reports for each registered device."""
    return Views(spark, data_dir).devices.drop("type_id", "is_stack")


def stack_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered devices that are stacks."""
    return catalog.get_stack_devices(InputTables(spark, data_dir).catalog())


def flow_signals_on_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable flow sensors, i.e. those linked to a stack."""
    return Views(spark, data_dir).sensors.filter(catalog.is_flow())


def previous_hour_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range read by each scheduled run and the number of readings in it."""
    inputs = InputTables(spark, data_dir)
    return count_readings_per_run(inputs.readings(), inputs.job_runs())


def reading_row_keys(
    spark: SparkSession, data_dir: str, *, suffix: TimeSuffix = SECONDS_SUFFIX
) -> DataFrame:
    """Return each feed reading's row key in the key-value store."""
    encodable_readings = (
        InputTables(spark, data_dir)
        .readings()
        .filter(readings.has_key() & is_encodable("ts", suffix))
    )
    return encodable_readings.select(
        "signal_no", "ts", encode_key("signal_no", "ts", suffix).alias("row_key")
    )


def decode_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    signals: Sequence[str] | None = None,
    start: datetime | None = None,
    stop: datetime | None = None,
    suffix: TimeSuffix = SECONDS_SUFFIX,
) -> DataFrame:
    """Decode readings from the key-value store export, optionally limited to `signals` by a key range scan."""
    cells = filter_cells(
        InputTables(spark, data_dir).raw_cells(), [suffix], signals, start, stop
    )
    return readings.decode_exported_readings(cells, suffix)


def cast_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's raw string and its parsed numeric value."""
    return readings.add_parsed_value(InputTables(spark, data_dir).readings()).drop(
        "stored_at"
    )


def attach_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hourly mean concentration with its device's mean flow; either may be null."""
    return hourly.add_device_flow(Views(spark, data_dir).means).select(
        "hour_start", *SERIES_KEY, "mean_value", "flow"
    )


def emission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emissions from mean concentration and mean flow; the result is null if either is null."""
    return hourly.add_emission(attach_flow(spark, data_dir))


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means and emissions with nulls replaced by 0."""
    return hourly.fill_nulls_with_zero(
        emission_rate(spark, data_dir), "mean_value", "flow", "emission"
    )


def _get_emissions_with_attribute(views: Views, attribute: str) -> DataFrame:
    emissions = views.emissions.select("hour_start", *SERIES_KEY, "emission")
    return reports.add_device_attributes(emissions, views.devices, attribute).select(
        *emissions.columns, attribute
    )


def attach_device_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device emission with the device name."""
    return _get_emissions_with_attribute(Views(spark, data_dir), "device_name")


def attach_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device emission with the branch it rolls up to, if any."""
    return _get_emissions_with_attribute(Views(spark, data_dir), "branch_factory")


def attach_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device emission with both the device's owner and the sensors' customer."""
    return _get_emissions_with_attribute(Views(spark, data_dir), "owner_id")


def branch_emission_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rounded device emissions by hour, customer, branch and pollutant."""
    views = Views(spark, data_dir)
    return reports.sum_emissions(
        reports.join_branches(views.emissions, views.devices),
        ["customer_id", "branch_factory"],
    )


def factory_emission_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rounded device emissions by hour, customer and pollutant."""
    return reports.sum_emissions(Views(spark, data_dir).emissions, ["customer_id"])


def align_device_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three pollutants into columns per hour and device; a pollutant with no readings stays null."""
    return reports.pivot_pollutants(Views(spark, data_dir).emissions, ["device_no"])


def align_branch_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three pollutants into columns per hour and branch, giving the branch report without storing it."""
    views = Views(spark, data_dir)
    return reports.build_branch_report(
        reports.join_branches(views.emissions, views.devices)
    )


def align_factory_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three pollutants into columns per hour and customer, giving the factory report without storing it."""
    return reports.build_factory_report(Views(spark, data_dir).emissions)


def branch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer each branch is reported under in each hour, regardless of which pollutants it has."""
    return align_branch_pollutants(spark, data_dir).drop(*reports.EMISSION_COLUMNS)
