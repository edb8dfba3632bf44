"""Device, branch and factory emission reports.

In every report, a pollutant is null if it has no readings, and 0 if it has readings but no valid mean or
flow. `customer_id` is the device's owner in the device report and the sensors' customer in the other two.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.emission import exact_sum
from fluewatch.functions.labels import first_matching_label
from fluewatch.operators.catalog import (
    Catalog,
    get_reportable_sensors,
    get_registered_devices,
)
from fluewatch.operators.hourly import (
    HOURLY_KEY,
    SERIES_KEY,
    aggregate_totals_to_emissions,
    fill_nulls_with_zero,
)
from fluewatch.plans.joins import left_join_salting_nulls
from fluewatch.settings import POLLUTANTS

EMISSION_COLUMNS = tuple(f"{pollutant}_emission" for pollutant in POLLUTANTS)
# Each report's columns in published order, following `hour_start`.
REPORT_COLUMNS = {
    "device": ("device_no", *EMISSION_COLUMNS, "customer_id"),
    "branch": ("branch_factory", *EMISSION_COLUMNS, "customer_id"),
    "factory": ("customer_id", *EMISSION_COLUMNS),
}
# Columns of the table that combines all three reports, following `report` and `hour_start`.
COMBINED_REPORT_COLUMNS = (
    "customer_id",
    "branch_factory",
    "device_no",
    *EMISSION_COLUMNS,
)
COMBINED_REPORT_KEY = (
    "report",
    "hour_start",
    "customer_id",
    "branch_factory",
    "device_no",
)


def compute_emissions_from_totals(
    totals: DataFrame, catalog: Catalog, period_keys: Sequence[str] = HOURLY_KEY
) -> DataFrame:
    """Compute device emissions from the per-sensor totals of the catalog's reportable sensors."""
    return aggregate_totals_to_emissions(
        totals,
        get_reportable_sensors(catalog).select("signal_no", *SERIES_KEY),
        period_keys,
    )


def add_device_attributes(
    df: DataFrame, devices: DataFrame, *attributes: str
) -> DataFrame:
    """Add the registered device's `device_name`, `branch_factory` or `owner_id`; null if unregistered."""
    device_lookup = devices.withColumnRenamed("customer_id", "owner_id").select(
        "device_no", *attributes
    )
    salt_columns = [
        name
        for name in ("hour_start", "customer_id", "signal_no")
        if name in df.columns
    ]
    return left_join_salting_nulls(df, device_lookup, "device_no", salt_columns)


def _pollutant_sum_aggs() -> list[Column]:
    """Return conditional aggregates that pivot and sum the pollutants in a single pass."""
    return [
        exact_sum(F.when(F.col("metric") == pollutant, F.col("emission"))).alias(name)
        for pollutant, name in zip(POLLUTANTS, EMISSION_COLUMNS)
    ]


def pivot_pollutants(emissions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum emissions by hour and `keys`, with one column per pollutant."""
    return emissions.groupBy("hour_start", *keys).agg(*_pollutant_sum_aggs())


def sum_emissions(emissions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same sums as `pivot_pollutants` in long format, with `metric` and `emission` columns."""
    return emissions.groupBy("hour_start", *keys, "metric").agg(
        exact_sum("emission").alias("emission")
    )


def join_branches(emissions: DataFrame, devices: DataFrame) -> DataFrame:
    """Add `branch_factory` to emissions, dropping devices without a branch."""
    enriched = add_device_attributes(emissions, devices, "branch_factory")
    return enriched.filter(F.col("branch_factory").isNotNull())


def build_device_report(emissions: DataFrame, devices: DataFrame) -> DataFrame:
    enriched = add_device_attributes(
        pivot_pollutants(emissions, ["device_no"]), devices, "owner_id"
    )
    return enriched.withColumnRenamed("owner_id", "customer_id").select(
        "hour_start", *REPORT_COLUMNS["device"]
    )


def build_branch_report(branch_emissions: DataFrame) -> DataFrame:
    """Sum the output of `join_branches` by customer and branch, since branch keys are not unique across customers."""
    pivoted = pivot_pollutants(branch_emissions, ["customer_id", "branch_factory"])
    return pivoted.select("hour_start", *REPORT_COLUMNS["branch"])


def build_factory_report(emissions: DataFrame) -> DataFrame:
    """Sum emissions per customer directly from devices, so devices without a branch are included."""
    return pivot_pollutants(emissions, ["customer_id"])


def _grouping_level() -> Column:
    """Return an aggregate expression that labels each row's grouping set: device, branch or factory."""
    level_conditions = {
        "device": F.grouping("device_no") == 0,
        "branch": F.grouping("branch_factory") == 0,
    }
    return first_matching_label(level_conditions, otherwise="factory")


def _is_reported(level: str) -> Column:
    return (F.col(level) != "branch") | F.col("branch_factory").isNotNull()


def build_all_reports(
    totals: DataFrame, catalog: Catalog, period_keys: Sequence[str] = HOURLY_KEY
) -> DataFrame:
    """Build all three reports from per-sensor totals in one aggregation, as a single table labelled by `report`."""
    return aggregate_combined_reports(
        aggregate_totals_to_emissions(
            totals, get_enriched_sensors(catalog), period_keys
        ),
        period_keys,
    )


def get_enriched_sensors(catalog: Catalog) -> DataFrame:
    """Add the device's `branch_factory` and `owner_id` to reportable sensors, avoiding that join on hourly rows."""
    sensors = get_reportable_sensors(catalog).select("signal_no", *SERIES_KEY)
    return add_device_attributes(
        sensors, get_registered_devices(catalog), "branch_factory", "owner_id"
    )


def aggregate_combined_reports(
    emissions: DataFrame, period_keys: Sequence[str] = HOURLY_KEY
) -> DataFrame:
    """Aggregate device emissions, already enriched with `branch_factory` and `owner_id`, into all three reports."""
    levels = [
        ["device_no", "owner_id"],
        ["customer_id", "branch_factory"],
        ["customer_id"],
    ]
    return (
        emissions.groupingSets(
            [[*period_keys, *keys] for keys in levels],
            *period_keys,
            *levels[0],
            *levels[1],
        )
        .agg(_grouping_level().alias("report"), *_pollutant_sum_aggs())
        .filter(_is_reported("report"))
        .withColumn("customer_id", F.coalesce("customer_id", "owner_id"))
        .select("report", *period_keys, *COMBINED_REPORT_COLUMNS)
    )


def select_report(reports: DataFrame, report_name: str) -> DataFrame:
    """Extract one report from the combined table, with its published columns."""
    return reports.filter(F.col("report") == report_name).select(
        "hour_start", *REPORT_COLUMNS[report_name]
    )


def build_emission_detail(emissions: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each emission with its concentration and flow, filling missing inputs with 0."""
    enriched = add_device_attributes(
        fill_nulls_with_zero(emissions, "mean_value", "flow"), devices, "device_name"
    )
    concentration = F.col("mean_value").alias("concentration")
    return enriched.select(
        "hour_start", *SERIES_KEY, "device_name", concentration, "flow", "emission"
    )


def emission_hierarchy(emissions: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up emissions to device, branch and factory level in long format, all keyed by the sensors' customer."""
    device_keys = ["hour_start", "customer_id", "branch_factory", "device_no", "metric"]
    branch_keys = [key for key in device_keys if key != "device_no"]
    factory_keys = [key for key in branch_keys if key != "branch_factory"]
    return (
        add_device_attributes(emissions, devices, "branch_factory")
        .groupingSets([device_keys, branch_keys, factory_keys], *device_keys)
        .agg(
            _grouping_level().alias("level"),
            exact_sum("emission").alias("emission"),
            F.count("*").alias("n_devices"),
        )
        .filter(_is_reported("level"))
        .select("level", *device_keys, "emission", "n_devices")
    )


def diff_device_reports(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the emission values that differ between two versions of the device report."""

    def unpivot_report(report: DataFrame, value_column: str) -> DataFrame:
        by_metric = report.withColumnsRenamed(dict(zip(EMISSION_COLUMNS, POLLUTANTS)))
        return by_metric.unpivot(
            ["hour_start", "device_no"], list(POLLUTANTS), "metric", value_column
        )

    # Union and group instead of joining, so rows with a null `device_no` match each other.
    combined = unpivot_report(published, "published").unionByName(
        unpivot_report(restated, "restated"), allowMissingColumns=True
    )
    return (
        combined.groupBy("hour_start", "device_no", "metric")
        .agg(F.max("published").alias("published"), F.max("restated").alias("restated"))
        .filter(~F.col("published").eqNullSafe(F.col("restated")))
        .withColumn(
            "change", F.when(F.col("published").isNull(), "added").otherwise("revised")
        )
    )


def diff_combined_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the combined reports, returning `old` and `new` structs and a `change` type per key."""

    def nest_emissions(reports: DataFrame, struct_name: str) -> DataFrame:
        return reports.select(
            *COMBINED_REPORT_KEY, F.struct(*EMISSION_COLUMNS).alias(struct_name)
        )

    combined = nest_emissions(before, "old").unionByName(
        nest_emissions(after, "new"), allowMissingColumns=True
    )
    old, new = F.max("old"), F.max("new")
    return combined.groupBy(*COMBINED_REPORT_KEY).agg(
        old.alias("old"), new.alias("new"), classify_change(old, new).alias("change")
    )


def classify_change(old: Column, new: Column) -> Column:
    return first_matching_label(
        {"added": old.isNull(), "removed": new.isNull(), "kept": old == new}, "revised"
    )
