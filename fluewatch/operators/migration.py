"""Reconcile emissions for plants migrating from a legacy calculation that used the raw catalog.

Under the legacy rules, duplicate catalog rows fan out readings, any row with the stack type makes a device
a stack, and a device's flow is averaged per customer, so a shared device's emissions count once per customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.emission import to_emission_decimal
from fluewatch.functions.labels import has_inlet_keyword
from fluewatch.functions.values import safe_mean
from fluewatch.operators.catalog import (
    SENSOR_COLUMNS,
    Catalog,
    is_flow,
    is_pollutant,
    is_stack,
    get_metric_signals,
)
from fluewatch.operators.hourly import SERIES_KEY, add_emission, fill_nulls_with_zero
from fluewatch.operators.reports import compute_emissions_from_totals, sum_emissions
from fluewatch.plans.joins import broadcast_if_small, lookup_join
from fluewatch.plans.lineage import checkpoint


def migration_differences(totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the hourly factory emissions that differ between the legacy and current rules. Reads `totals` twice."""
    keys = ["hour_start", "customer_id", "metric"]
    legacy = sum_emissions(
        _compute_legacy_emissions(totals, catalog), ["customer_id"]
    ).toDF(*keys, "old_emission")
    current = sum_emissions(
        compute_emissions_from_totals(totals, catalog), ["customer_id"]
    ).toDF(*keys, "new_emission")
    difference = F.try_subtract(
        to_emission_decimal("new_emission"), to_emission_decimal("old_emission")
    )
    return (
        legacy.join(current, keys)
        .filter(difference != 0)
        .withColumn("difference", difference.cast("double"))
    )


def _compute_legacy_emissions(totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute legacy emissions, weighting sensor totals by their catalog row counts to avoid join fan-out."""
    outlets = get_metric_signals(catalog.signals, catalog.codes).filter(
        ~has_inlet_keyword(catalog.codes)
    )
    signals = (
        outlets.dropna(subset=["signal_no", "customer_id"])
        .groupBy("signal_no", "metric", "customer_id")
        .count()
    )
    links = (
        catalog.links.dropna()
        .groupBy("signal_no", "device_no")
        .agg(F.count("*").alias("n_links"))
    )
    weight = (F.col("count") * F.coalesce("n_links", F.lit(1))).alias("weight")
    sensors = broadcast_if_small(
        signals.join(links, "signal_no", "left").select(*SENSOR_COLUMNS, weight)
    )
    total, count = (
        F.sum(F.col(name) * F.col("weight")) for name in ("value_sum", "n_valid")
    )
    grouped_totals = totals.join(sensors, "signal_no").groupBy(
        "hour_start", *SERIES_KEY
    )
    means = checkpoint(grouped_totals.agg(safe_mean(total, count).alias("mean_value")))
    stacks = (
        catalog.devices.filter(is_stack(catalog.codes)).select("device_no").distinct()
    )
    flows = (
        means.filter(is_flow())
        .join(stacks, "device_no")
        .selectExpr("hour_start", "device_no", "mean_value AS flow")
    )
    means_with_flow = lookup_join(
        means.filter(is_pollutant()), flows, ["hour_start", "device_no"], "left"
    )
    return fill_nulls_with_zero(add_emission(means_with_flow), "emission")
