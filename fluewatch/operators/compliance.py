"""Check concentrations against permitted limits and measure gas cleaning efficiency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    DEFAULT_CLOCK,
    SECONDS_PER_HOUR,
    ceil_hour,
    is_valid_at,
    period_index,
    add_seconds,
    seconds_between,
    utc_date,
)
from fluewatch.functions.emission import EMISSION_DIVISOR, exact_sum
from fluewatch.functions.labels import category_to_metric
from fluewatch.functions.values import safe_mean
from fluewatch.operators.catalog import (
    Catalog,
    get_inlet_sensors,
    is_pollutant,
    filter_linked_sensors,
    get_outlet_sensors,
)
from fluewatch.operators.hourly import (
    SERIES_KEY,
    compute_device_means,
    filter_valid_means,
    pivot_metrics,
    value_total_aggs,
)
from fluewatch.operators.trends import peak_hour
from fluewatch.plans.joins import lookup_join
from fluewatch.settings import (
    DEFAULT_CODES,
    FLOW,
    POLLUTANTS,
    RUNNING_FLOW_THRESHOLD,
    CatalogCodes,
)


def compute_hourly_limits(
    limits: DataFrame, codes: CatalogCodes = DEFAULT_CODES
) -> DataFrame:
    """Return the lowest valid limit per device and metric as a step function: `limit_value` applies from `hour_start`.

    A null `hour_start` means an unbounded start, and a null `limit_value` means no limit is in effect.
    """
    periods = (
        limits.withColumn("metric", category_to_metric(codes))
        .filter(
            is_pollutant() & F.col("limit_value").isNotNull() & ~F.isnan("limit_value")
        )
        .groupBy(
            "device_no",
            "metric",
            *(ceil_hour(bound).alias(bound) for bound in ("valid_from", "valid_to"))
        )
        .agg(F.min("limit_value").alias("limit_value"))
    )
    bounds = periods.select(
        "device_no",
        "metric",
        F.explode(F.array("valid_from", "valid_to")).alias("hour_start"),
    )
    is_active = F.when(F.isnull("hour_start"), F.isnull("valid_from")).otherwise(
        is_valid_at(F.col("hour_start"))
    )
    min_limit = F.min(F.when(is_active, F.col("limit_value"))).alias("limit_value")
    return (
        bounds.distinct()
        .join(periods, ["device_no", "metric"])
        .groupBy(*bounds.columns)
        .agg(min_limit)
    )


def limit_exceedances(means: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the rows of `means` that exceed their limit from `compute_hourly_limits`, adding `limit_value`.

    The as-of join uses a union and a window, which avoids pairing each hour with limits from other periods.
    """
    steps = limits.select(
        "device_no", "metric", "hour_start", F.struct("limit_value").alias("step")
    )
    as_of_window = Window.partitionBy("device_no", "metric").orderBy(
        "hour_start", F.isnull("step")
    )
    return (
        filter_valid_means(means)
        .unionByName(steps, allowMissingColumns=True)
        .withColumn(
            "limit_value",
            F.last("step", ignorenulls=True).over(as_of_window)["limit_value"],
        )
        .filter(F.col("mean_value") > F.col("limit_value"))
        .drop("step")
    )


def exceedance_episodes(emissions: DataFrame, limits: DataFrame) -> DataFrame:
    """Group consecutive hours above the limit into episodes, with their duration, peak and total emission."""
    exceedances = limit_exceedances(
        emissions.select("hour_start", *SERIES_KEY, "mean_value", "emission"), limits
    )
    # Gaps and islands: the hour index minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    )
    return (
        exceedances.withColumn(
            "episode", period_index("hour_start", SECONDS_PER_HOUR) - row_number
        )
        .groupBy(*SERIES_KEY, "episode")
        .agg(
            F.min("hour_start").alias("episode_start"),
            add_seconds(F.max("hour_start"), SECONDS_PER_HOUR).alias("episode_end"),
            F.count("*").cast("int").alias("n_hours"),
            F.max("mean_value").alias("peak_mean"),
            peak_hour("mean_value").alias("peak_hour"),
            exact_sum("emission").alias("emission"),
        )
        .drop("episode")
    )


def build_evidence_requests(
    episodes: DataFrame, sensors: DataFrame, margin_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Build time-range requests for each episode, covering the device's sensors for that pollutant and gas flow."""
    ranges = episodes.select(
        "device_no",
        F.explode(F.array("metric", F.lit(FLOW))).alias("metric"),
        add_seconds("episode_start", -margin_seconds).alias("range_start"),
        add_seconds("episode_end", margin_seconds).alias("range_stop"),
    )
    device_sensors = sensors.select("device_no", "metric", "signal_no").distinct()
    return lookup_join(ranges.distinct(), device_sensors, ["device_no", "metric"]).drop(
        "device_no", "metric"
    )


def spike_driven_exceedances(
    totals: DataFrame, spikes: DataFrame, sensors: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return the exceedances that would not occur without the readings in `spikes`.

    Totals are additive, so spike totals are subtracted instead of rescanning the other readings.
    `mean_without_spikes` is null when an hour has no other valid readings.
    """
    keys = ["hour_start", *SERIES_KEY]
    reportable_spikes = spikes.filter(DEFAULT_CLOCK.counts("ts")).withColumn(
        "hour_start", DEFAULT_CLOCK.hour_start("ts")
    )
    spike_means = compute_device_means(
        reportable_spikes.groupBy("signal_no", "hour_start").agg(*value_total_aggs()),
        sensors,
    )
    spike_totals = spike_means.select(
        *keys, F.col("n_valid").alias("n_spikes"), F.col("value_sum").alias("spike_sum")
    )
    mean_without_spikes = safe_mean(
        F.col("value_sum") - F.col("spike_sum"), F.col("n_valid") - F.col("n_spikes")
    )
    return (
        limit_exceedances(compute_device_means(totals, sensors), limits)
        .join(spike_totals, keys)
        .select(
            *keys,
            "limit_value",
            "mean_value",
            "n_spikes",
            mean_without_spikes.alias("mean_without_spikes")
        )
        .filter(~(F.col("mean_without_spikes") > F.col("limit_value")).eqNullSafe(True))
    )


def update_alert_states(
    states: DataFrame, means: DataFrame, limits: DataFrame, hours_to_raise: int = 3
) -> DataFrame:
    """Update each series' alert state with new hourly means. Reads `means` twice.

    A state holds a series' latest hour, its `streak` of consecutive hours above the limit, and `is_open`.
    Returns the previous states plus one per new hour. `is_last` flags the latest state of each series, and
    `event` is "raised" or "cleared" on a state transition.
    """
    keys = [*SERIES_KEY, "hour_start"]
    valid_means = filter_valid_means(means).select(*keys, "mean_value")
    exceedances = limit_exceedances(valid_means, limits).select(
        *keys, F.lit(1).alias("streak")
    )
    timeline = (
        valid_means.join(exceedances, keys, "left")
        .fillna({"streak": 0})
        .unionByName(states, allowMissingColumns=True)
    )

    window = Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    hour = period_index("hour_start", SECONDS_PER_HOUR)
    streak = F.col("streak")
    is_new = F.col("mean_value").isNotNull()
    extends_streak = (streak > 0) & (
        seconds_between(F.lag("hour_start").over(window), "hour_start")
        == SECONDS_PER_HOUR
    )
    state_update = (
        F.when(~is_new, F.col("is_open"))
        .when(streak >= hours_to_raise, True)
        .when(streak == 0, False)
    )
    state_changed = is_new & (
        F.col("is_open") != F.lag("is_open", default=False).over(window)
    )
    return (
        timeline.withColumn(
            "streak_after", F.when(~extends_streak.eqNullSafe(True), hour - streak)
        )
        .withColumn(
            "streak", (hour - F.max("streak_after").over(cumulative_window)).cast("int")
        )
        .withColumn(
            "is_open",
            F.last(state_update, ignorenulls=True)
            .over(cumulative_window)
            .eqNullSafe(True),
        )
        .withColumn(
            "event",
            F.when(
                state_changed, F.when(F.col("is_open"), "raised").otherwise("cleared")
            ),
        )
        .withColumn("is_last", F.lead("hour_start").over(window).isNull())
        .drop("streak_after")
    )


def build_alerts_from_events(events: DataFrame) -> DataFrame:
    """Build one row per alert from a log of alternating "raised" and "cleared" events."""
    cleared_hour = F.lead("hour_start").over(
        Window.partitionBy(*SERIES_KEY).orderBy("hour_start")
    )
    return (
        events.withColumn("cleared_hour", cleared_hour)
        .filter(F.col("event") == "raised")
        .withColumnsRenamed({"hour_start": "raised_hour", "mean_value": "raised_mean"})
        .select(*SERIES_KEY, "raised_hour", "cleared_hour", "raised_mean")
    )


def unmonitored_operation(
    means: DataFrame, sensors: DataFrame, threshold: float = RUNNING_FLOW_THRESHOLD
) -> DataFrame:
    """Count running hours without a valid mean, per UTC day, stack and pollutant the stack has a sensor for.

    These hours contribute no emissions to the reports. `unreported_emission` estimates their emissions from the
    mean concentration of the day's monitored running hours, and is null if there are none.
    """
    flow = F.col(FLOW)
    concentration = F.col("concentration")
    device_metrics = (
        filter_linked_sensors(sensors).select("device_no", "metric").distinct()
    )
    return (
        pivot_metrics(filter_linked_sensors(means), ["device_no"])
        .filter(flow > threshold)
        .unpivot(
            ["hour_start", "device_no", FLOW],
            list(POLLUTANTS),
            "metric",
            "concentration",
        )
        .groupBy(utc_date("hour_start").alias("day"), "device_no", "metric")
        .agg(
            F.count("*").alias("running_hours"),
            F.count_if(concentration.isNull()).alias("unmonitored_hours"),
            (
                F.avg(concentration)
                * F.sum(F.when(concentration.isNull(), flow))
                / EMISSION_DIVISOR
            ).alias("unreported_emission"),
        )
        .filter(F.col("unmonitored_hours") > 0)
        .join(device_metrics, ["device_no", "metric"])
        .select(
            "day",
            "device_no",
            "metric",
            "running_hours",
            "unmonitored_hours",
            "unreported_emission",
        )
    )


def get_gas_cleaning_sensors(catalog: Catalog) -> DataFrame:
    """Return each device's inlet and outlet pollutant sensors, with an `is_inlet` flag."""
    inlets = get_inlet_sensors(catalog).withColumn("is_inlet", F.lit(True))
    outlets = get_outlet_sensors(catalog).withColumn("is_inlet", F.lit(False))
    return filter_linked_sensors(inlets.unionByName(outlets)).filter(is_pollutant())


def removal_efficiency(totals: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the fraction of the pollutant removed between inlet and outlet, per hour and series."""
    means_by_side = compute_device_means(
        totals, get_gas_cleaning_sensors(catalog), period=("hour_start", "is_inlet")
    )
    inlet = F.col("inlet_mean")
    outlet = F.col("outlet_mean")
    return (
        means_by_side.groupBy("hour_start", *SERIES_KEY)
        .agg(
            F.max(F.when(F.col("is_inlet"), F.col("mean_value"))).alias("inlet_mean"),
            F.max(F.when(~F.col("is_inlet"), F.col("mean_value"))).alias("outlet_mean"),
        )
        .filter(inlet.isNotNull() & outlet.isNotNull())
        .withColumn("efficiency", F.when(inlet > 0, 1 - outlet / inlet))
    )
