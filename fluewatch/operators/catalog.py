"""Select reportable sensors and map them to their metrics, devices and customers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.labels import has_inlet_keyword, category_to_metric
from fluewatch.plans.joins import left_join_salting_nulls, lookup_join
from fluewatch.settings import DEFAULT_CODES, FLOW, CatalogCodes

DEVICE_ATTRIBUTES = ("device_name", "branch_factory", "customer_id", "type_id")
SENSOR_COLUMNS = ("signal_no", "metric", "customer_id", "device_no")


@dataclass(frozen=True)
class Catalog:
    """Raw sensor, device and link tables, which may contain nulls, duplicates and conflicting rows."""

    signals: DataFrame
    links: DataFrame
    devices: DataFrame
    codes: CatalogCodes = DEFAULT_CODES


def is_flow() -> Column:
    return F.col("metric") == FLOW


def is_pollutant() -> Column:
    return F.col("metric") != FLOW


def is_stack(codes: CatalogCodes) -> Column:
    return F.col("type_id").eqNullSafe(codes.stack_type_id)


def deduplicate_devices(catalog: Catalog) -> DataFrame:
    """Return one row per device id, with `is_registered` true if all of its source rows have the same attributes."""
    attributes = F.struct(*DEVICE_ATTRIBUTES)
    return (
        catalog.devices.filter(F.col("device_no").isNotNull())
        .groupBy("device_no")
        .agg(
            F.min(attributes).alias("row"),
            (F.min(attributes) == F.max(attributes)).alias("is_registered"),
        )
        .select("device_no", "row.*", "is_registered")
    )


def get_registered_devices(catalog: Catalog) -> DataFrame:
    """Return devices without conflicting rows. Conflicts are excluded because choosing a row would be arbitrary."""
    registered = deduplicate_devices(catalog).filter("is_registered")
    return registered.select(
        "device_no", *DEVICE_ATTRIBUTES, is_stack(catalog.codes).alias("is_stack")
    )


def rejected_devices(catalog: Catalog) -> DataFrame:
    """Return the device rows excluded by `get_registered_devices`, with the rejection reason."""
    conflicting_ids = (
        deduplicate_devices(catalog).filter(~F.col("is_registered")).select("device_no")
    )
    conflicting_rows = lookup_join(
        catalog.devices, conflicting_ids, ["device_no"], "left_semi"
    )
    null_id_rows = catalog.devices.filter(F.col("device_no").isNull())
    return conflicting_rows.withColumn("reason", F.lit("conflicting_rows")).unionByName(
        null_id_rows.withColumn("reason", F.lit("no_device"))
    )


def get_stack_devices(catalog: Catalog) -> DataFrame:
    return get_registered_devices(catalog).filter("is_stack").select("device_no")


def deduplicate_links(links: DataFrame) -> DataFrame:
    return links.filter(
        F.col("signal_no").isNotNull() & F.col("device_no").isNotNull()
    ).distinct()


def get_metric_signals(
    signals: DataFrame, codes: CatalogCodes = DEFAULT_CODES
) -> DataFrame:
    """Filter to sensors that measure a pollutant or gas flow, and add their `metric`."""
    is_metric_category = F.col("category_id").isin(*codes.categories.values())
    return signals.filter(is_metric_category).withColumn(
        "metric", category_to_metric(codes)
    )


def _get_valid_signals(
    signals: DataFrame, codes: CatalogCodes, side_filter: Column
) -> DataFrame:
    has_required_ids = F.col("signal_no").isNotNull() & F.col("customer_id").isNotNull()
    valid_signals = get_metric_signals(signals, codes).filter(
        has_required_ids & side_filter
    )
    return valid_signals.select("signal_no", "metric", "customer_id").distinct()


def get_outlet_signals(
    signals: DataFrame, codes: CatalogCodes = DEFAULT_CODES
) -> DataFrame:
    """Return metric sensors that have an id, a customer and a name without an inlet keyword."""
    return _get_valid_signals(signals, codes, ~has_inlet_keyword(codes))


def get_inlet_signals(
    signals: DataFrame, codes: CatalogCodes = DEFAULT_CODES
) -> DataFrame:
    """Return metric sensors that have an id, a customer and a name containing an inlet keyword."""
    return _get_valid_signals(signals, codes, has_inlet_keyword(codes))


def join_device_links(signals: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per sensor and linked device. Unlinked sensors get a single row with a null device."""
    return signals.join(deduplicate_links(links), "signal_no", "left")


def drop_non_stack_flow_sensors(
    sensors: DataFrame, stack_devices: DataFrame
) -> DataFrame:
    """Drop flow sensors that are not on a stack. Pollutant sensors are kept regardless of device."""
    stack_flags = stack_devices.withColumn("on_stack", F.lit(True))
    flagged_sensors = left_join_salting_nulls(
        sensors, stack_flags, "device_no", spread_by=["signal_no"]
    )
    return flagged_sensors.filter(is_pollutant() | F.col("on_stack")).select(
        *SENSOR_COLUMNS
    )


def get_outlet_sensors(catalog: Catalog) -> DataFrame:
    return join_device_links(
        get_outlet_signals(catalog.signals, catalog.codes), catalog.links
    )


def get_inlet_sensors(catalog: Catalog) -> DataFrame:
    return join_device_links(
        get_inlet_signals(catalog.signals, catalog.codes), catalog.links
    )


def get_reportable_sensors(catalog: Catalog) -> DataFrame:
    """Return the distinct (signal_no, metric, customer_id, device_no) whose readings are included in reports."""
    return drop_non_stack_flow_sensors(
        get_outlet_sensors(catalog), get_stack_devices(catalog)
    )


def get_pollutant_sensors(catalog: Catalog) -> DataFrame:
    """Return the reportable pollutant sensors without reading the devices table."""
    return get_outlet_sensors(catalog).filter(is_pollutant())


def filter_linked_sensors(sensors: DataFrame) -> DataFrame:
    return sensors.filter(F.col("device_no").isNotNull())


def customers_by_metric(
    signals: DataFrame, codes: CatalogCodes = DEFAULT_CODES
) -> DataFrame:
    """Count distinct sensors per metric and customer, including inlet and unnamed sensors."""
    customer_signals = get_metric_signals(signals, codes).filter(
        F.col("customer_id").isNotNull()
    )
    return customer_signals.groupBy("metric", "customer_id").agg(
        F.count_distinct("signal_no").alias("n_signals")
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.count_distinct(name).alias("n_distinct"),
        )
        for name in df.columns
    ]
    stats = df.agg(F.array(*profiles).alias("profiles"))
    return stats.select(F.lit(table_name).alias("table_name"), F.inline("profiles"))
