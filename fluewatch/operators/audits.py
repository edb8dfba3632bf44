"""Data quality audits that explain dropped records and discrepancies in the reports."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions import row_keys
from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    utc_date,
    utc_hour,
    in_time_range,
)
from fluewatch.functions.emission import to_emission_decimal
from fluewatch.functions.labels import (
    all_matching_labels,
    first_matching_label,
    has_inlet_keyword,
    loose_id,
    category_to_metric,
)
from fluewatch.functions.values import is_valid_value, parse_reading_value
from fluewatch.operators.catalog import (
    Catalog,
    get_reportable_sensors,
    deduplicate_links,
    is_flow,
    deduplicate_devices,
    get_metric_signals,
    get_registered_devices,
)
from fluewatch.operators.hourly import SERIES_KEY
from fluewatch.operators.readings import has_key, union_sources
from fluewatch.operators.reports import add_device_attributes


def _explode_issues(df: DataFrame, subject_col: str, **conditions: Column) -> DataFrame:
    return df.select(
        F.explode(all_matching_labels(conditions)).alias("issue"),
        F.col(subject_col).alias("subject"),
    )


def catalog_audit(catalog: Catalog) -> DataFrame:
    """Return (issue, subject) for each catalog defect that drops, zeroes, double-counts or misattributes emissions."""
    links = deduplicate_links(catalog.links)

    def find_orphan_keys(key: str, table: DataFrame) -> DataFrame:
        return (
            links.select(key)
            .distinct()
            .join(table.select(key).distinct(), key, "left_anti")
        )

    findings = [
        _find_signal_issues(catalog, links),
        _explode_issues(
            find_orphan_keys("signal_no", catalog.signals),
            "signal_no",
            unknown_signal=F.lit(True),
        ),
        _explode_issues(
            find_orphan_keys("device_no", catalog.devices),
            "device_no",
            unknown_device=F.lit(True),
        ),
        _explode_issues(
            deduplicate_devices(catalog),
            "device_no",
            conflicting_device=~F.col("is_registered"),
            no_branch=F.col("is_registered") & F.col("branch_factory").isNull(),
        ),
    ]
    return reduce(DataFrame.unionByName, findings)


def _find_signal_issues(catalog: Catalog, links: DataFrame) -> DataFrame:
    """Find sensor-level issues. Catalog rows and links are each aggregated to one row per sensor before the join."""
    row = F.struct(*catalog.signals.columns)
    signal_summary = (
        get_metric_signals(catalog.signals, catalog.codes)
        .filter(F.col("signal_no").isNotNull())
        .groupBy("signal_no")
        .agg(
            F.bool_or(F.col("signal_name").isNull()).alias("no_name"),
            F.bool_or(F.col("customer_id").isNull()).alias("no_customer"),
            (F.min(row) != F.max(row)).alias("rows_differ"),
            F.bool_or(is_flow()).alias("is_flow"),
            F.min("customer_id").alias("least_customer"),
            F.max("customer_id").alias("greatest_customer"),
        )
    )
    link_summary = (
        add_device_attributes(
            links, get_registered_devices(catalog), "owner_id", "is_stack"
        )
        .groupBy("signal_no")
        .agg(
            F.count("*").alias("n_devices"),
            F.count_if("is_stack").alias("n_stacks"),
            F.min("owner_id").alias("least_owner"),
            F.max("owner_id").alias("greatest_owner"),
        )
    )
    return _explode_issues(
        signal_summary.join(link_summary, "signal_no", "left"),
        "signal_no",
        no_name=F.col("no_name"),
        no_customer=F.col("no_customer"),
        conflicting_signal=F.col("rows_differ"),
        unlinked=F.col("n_devices").isNull(),
        shared_signal=F.col("n_devices") > 1,
        flow_off_stack=F.col("is_flow") & (F.col("n_stacks") < F.col("n_devices")),
        owner_mismatch=(F.col("least_customer") != F.col("greatest_owner"))
        | (F.col("greatest_customer") != F.col("least_owner")),
    )


def _classify_signal_faults(catalog: Catalog) -> DataFrame:
    """Return each catalogued sensor's `signal_fault`: the filter that removes its last remaining row, or null."""
    filters = {
        "other_category": category_to_metric(catalog.codes).isNotNull(),
        "no_customer": F.col("customer_id").isNotNull(),
        "no_name": F.col("signal_name").isNotNull(),
        "inlet": ~has_inlet_keyword(catalog.codes),
    }
    pass_counts, cumulative_filter = [], F.lit(True)
    for name, condition in filters.items():
        cumulative_filter &= condition
        pass_counts.append(F.count_if(cumulative_filter).alias(name))
    reportable = (
        get_reportable_sensors(catalog)
        .select("signal_no", F.lit(True).alias("is_counted"))
        .distinct()
    )
    faults = {name: F.col(name) == 0 for name in filters} | {
        "flow_off_stack": F.col("is_counted").isNull()
    }
    return (
        catalog.signals.groupBy("signal_no")
        .agg(*pass_counts)
        .join(reportable, "signal_no", "left")
        .select(
            "signal_no",
            F.lit(True).alias("is_known"),
            first_matching_label(faults).alias("signal_fault"),
        )
    )


def reading_disposition(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Count readings and distinct sensors by ingestion date and outcome (`counted` or the drop reason)."""
    row_faults = {
        "no_key": ~has_key(),
        "last_second": ~DEFAULT_CLOCK.counts("ts"),
        "bad_value": ~is_valid_value(F.col("val")),
    }
    signal_counts = readings.groupBy(
        utc_date("stored_at").alias("day"),
        "signal_no",
        first_matching_label(row_faults).alias("row_fault"),
    ).count()
    reason = first_matching_label(
        {
            "no_key": F.col("row_fault") == "no_key",
            "unknown_signal": F.col("is_known").isNull(),
        },
        otherwise=F.coalesce("signal_fault", "row_fault", F.lit("counted")),
    )
    return (
        signal_counts.join(_classify_signal_faults(catalog), "signal_no", "left")
        .groupBy("day", reason.alias("reason"))
        .agg(
            F.sum("count").alias("n_readings"),
            F.count_distinct("signal_no").alias("n_signals"),
        )
    )


def unmatched_signals(readings: DataFrame, catalog: Catalog) -> DataFrame:
    """Return uncatalogued sensors with their likely catalog id, and reportable sensors that have no readings."""
    reading_stats = (
        readings.filter(F.col("signal_no").isNotNull())
        .groupBy("signal_no")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    ids = (
        catalog.signals.select("signal_no")
        .filter(F.col("signal_no").isNotNull())
        .distinct()
    )
    id_lookup = ids.groupBy(loose_id("signal_no").alias("loose_id")).agg(
        F.min("signal_no").alias("likely_signal_no")
    )
    reportable = (
        get_reportable_sensors(catalog)
        .select("signal_no", F.lit(True).alias("is_counted"))
        .distinct()
    )
    catalogued = ids.withColumn("is_known", F.lit(True)).join(
        reportable, "signal_no", "left"
    )
    kinds = {
        "uncatalogued": F.col("is_known").isNull(),
        "silent": F.col("is_counted") & F.col("n_readings").isNull(),
    }
    return (
        reading_stats.join(catalogued, "signal_no", "full")
        .withColumn("kind", first_matching_label(kinds))
        .filter(F.col("kind").isNotNull())
        .join(
            id_lookup,
            (F.col("kind") == "uncatalogued")
            & (loose_id("signal_no") == F.col("loose_id")),
            "left",
        )
        .fillna({"n_readings": 0})
        .select(
            "signal_no", "kind", "n_readings", "first_ts", "last_ts", "likely_signal_no"
        )
    )


def row_key_collisions(raw_cells: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count the rows from other sensors that a row key range scan returns for each sensor and hour.

    Row keys have no delimiter, so a key falls in a sensor's range whenever its prefix is that sensor's id
    and its suffix sorts between the hour's start and end epochs. Instead of testing every range, each key
    is split at every distinct id length, and the suffix determines the single hour it would fall in.
    """
    ids = sensors.select("signal_no").distinct()
    key = F.col("row_key")
    valid_keys = raw_cells.filter(row_keys.is_valid_row_key(key)).select("row_key")
    # Safe to collect regardless of row count: the lists have one entry per id length and one per hour.
    lengths = ids.agg(F.collect_set(F.length("signal_no"))).first()[0]
    hours = valid_keys.agg(
        F.collect_set(F.unix_seconds(utc_hour(row_keys.key_time(key))))
    ).first()[0]
    start = min(hours, default=0)
    stop = min(max(hours, default=0) + SECONDS_PER_HOUR, 10**row_keys.TIME_DIGITS - 1)

    key_str = key.cast("string")
    prefix_length = F.col("cut")
    split_keys = (
        valid_keys.withColumn("cut", F.explode(F.lit(lengths).cast("array<int>")))
        .filter(prefix_length != F.length(key_str) - row_keys.TIME_DIGITS)
        .withColumn("rest", F.substr(key_str, prefix_length + 1))
        .filter(
            F.col("rest").between(
                *(str(epoch).zfill(row_keys.TIME_DIGITS) for epoch in (start, stop))
            )
        )
        .withColumn(
            "met_at",
            F.timestamp_seconds(row_keys.lexicographic_floor_second(F.col("rest"))),
        )
    )
    return (
        split_keys.filter(
            DEFAULT_CLOCK.counts("met_at")
            & F.unix_seconds(utc_hour("met_at")).isin(hours)
        )
        .groupBy(
            F.left(key_str, prefix_length).alias("signal_no"),
            utc_hour("met_at").alias("hour_start"),
            row_keys.key_signal(key).alias("foreign_signal_no"),
        )
        .agg(F.count("*").alias("n_rows"))
        .join(ids, "signal_no")
    )


def reconcile_store_and_feed(
    store: DataFrame, feed: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Count, per sensor, the seconds in which the two sources match, differ, or only one has a reading."""
    combined = union_sources(store=store, feed=feed).filter(
        has_key() & in_time_range("ts", start, stop)
    )
    version = F.struct("stored_at", "val")
    latest_per_second = combined.groupBy("signal_no", F.unix_seconds("ts")).agg(
        *(
            F.max(F.when(F.col("source") == source, version)).alias(source)
            for source in ("store", "feed")
        )
    )
    outcomes = {
        "n_feed_only": F.col("store").isNull(),
        "n_store_only": F.col("feed").isNull(),
        "n_same": parse_reading_value(F.col("store.val")).eqNullSafe(
            parse_reading_value(F.col("feed.val"))
        ),
    }
    classified = latest_per_second.withColumn(
        "outcome", first_matching_label(outcomes, otherwise="n_different")
    )
    names = ("n_same", "n_different", "n_store_only", "n_feed_only")
    return classified.groupBy("signal_no").agg(
        *(F.count_if(F.col("outcome") == name).alias(name) for name in names)
    )


def reconcile_report_levels(emissions: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the discrepancies between each customer's factory, branch and device report totals.

    Each emission is attributed twice: to its sensors' customer for the factory and branch totals, and to
    its device's owner for the device total.
    """
    amount = F.col("amount")
    zero = to_emission_decimal(F.lit(0))
    has_branch = F.col("branch_factory").isNotNull()
    # Output column -> (amount attributed to the sensors' customer, amount attributed to the device's owner).
    attributions = {
        "factory_total": (amount, zero),
        "branch_total": (F.when(has_branch, amount).otherwise(zero), zero),
        "device_total": (zero, amount),
        "unbranched": (F.when(has_branch, zero).otherwise(amount), zero),
        "owner_gap": (amount, -amount),
    }
    to_owner = F.col("to_owner")
    totals = [
        F.try_sum(F.when(to_owner, owner_amount).otherwise(customer_amount))
        .cast("double")
        .alias(name)
        for name, (customer_amount, owner_amount) in attributions.items()
    ]
    return (
        add_device_attributes(emissions, devices, "branch_factory", "owner_id")
        .withColumn("amount", to_emission_decimal("emission"))
        .withColumn("to_owner", F.explode(F.lit([False, True])))
        .withColumn(
            "customer_id",
            F.when(to_owner, F.col("owner_id")).otherwise(F.col("customer_id")),
        )
        .filter(F.col("customer_id").isNotNull())
        .groupBy("hour_start", "customer_id", "metric")
        .agg(*totals)
        .filter((F.col("unbranched") != 0) | (F.col("owner_gap") != 0))
    )


def zero_emission_causes(emissions: DataFrame, catalog: Catalog) -> DataFrame:
    """Label each zero emission with its cause: either a measured zero or the specific missing input."""
    metered = (
        get_reportable_sensors(catalog)
        .filter(is_flow())
        .select("device_no", F.lit(True).alias("has_meter"))
    )
    devices = get_registered_devices(catalog).join(
        metered.distinct(), "device_no", "left"
    )
    causes = {
        "unlinked": F.col("device_no").isNull(),
        "unregistered": F.col("is_stack").isNull(),
        "not_stack": ~F.col("is_stack"),
        "no_flow_signal": F.col("has_meter").isNull(),
        "no_flow_reading": F.col("flow").isNull(),
        "no_concentration": F.col("mean_value").isNull(),
    }
    zero_emissions = add_device_attributes(
        emissions.filter(F.col("emission") == 0), devices, "is_stack", "has_meter"
    )
    return zero_emissions.select(
        "hour_start",
        *SERIES_KEY,
        first_matching_label(causes, otherwise="measured_zero").alias("cause")
    )
