"""Emission and operating trends across days. All windows run on series aggregated to one row per hour or day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fluewatch.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    local_date,
    local_hour_of_day,
    period_index,
    seconds_between,
    utc_date,
    utc_hour_of_day,
)
from fluewatch.functions.emission import emission_rate, to_emission_decimal, exact_sum
from fluewatch.functions.values import safe_mean
from fluewatch.operators.catalog import filter_linked_sensors
from fluewatch.operators.hourly import SERIES_KEY, filter_valid_means
from fluewatch.operators.reports import sum_emissions, add_device_attributes
from fluewatch.settings import RUNNING_FLOW_THRESHOLD


def peak_hour(value_col: str) -> Column:
    """Build an aggregate that returns the earliest `hour_start` at which `value_col` is at its maximum."""
    return F.min(F.struct(-F.col(value_col), "hour_start"))["hour_start"]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator)


def daily_emission_totals(emissions: DataFrame, time_zone: str) -> DataFrame:
    """Compute the total, peak hour and month-to-date total per factory, pollutant and local day."""
    daily_totals = (
        sum_emissions(emissions, ["customer_id"])
        .groupBy(
            "customer_id", "metric", local_date("hour_start", time_zone).alias("day")
        )
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.try_sum(to_emission_decimal("emission")).alias("day_total"),
            peak_hour("emission").alias("peak_hour"),
        )
    )
    month_window = Window.partitionBy(
        "customer_id", "metric", F.trunc("day", "month")
    ).orderBy("day")
    with_month_to_date = daily_totals.withColumn(
        "month_to_date", F.try_sum("day_total").over(month_window).cast("double")
    )
    return with_month_to_date.withColumn("day_total", F.col("day_total").cast("double"))


def compute_imputed_totals(
    emissions: DataFrame, flow_estimates: DataFrame
) -> DataFrame:
    """Sum emissions per factory, UTC day and pollutant, both as reported and with missing flows imputed.

    `flow_estimates` holds an `estimate` per hour and device. `n_uncovered` counts the device-hours
    that have a concentration but neither a flow nor an estimate, so their emission remains 0.
    """
    is_flow_missing = F.col("mean_value").isNotNull() & F.col("flow").isNull()
    imputed_emission = F.when(
        is_flow_missing, emission_rate(F.col("mean_value"), F.col("estimate"))
    )
    join_keys = ["hour_start", "device_no"]
    return (
        emissions.join(flow_estimates.select(*join_keys, "estimate"), join_keys, "left")
        .groupBy(utc_date("hour_start").alias("day"), "customer_id", "metric")
        .agg(
            exact_sum("emission").alias("reported_total"),
            exact_sum(F.coalesce(imputed_emission, "emission")).alias(
                "substituted_total"
            ),
            F.count(imputed_emission).alias("n_substituted"),
            F.count_if(is_flow_missing & F.col("estimate").isNull()).alias(
                "n_uncovered"
            ),
        )
    )


def top_emitters(emissions: DataFrame, devices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` devices by emissions per UTC day, factory and pollutant, with their share of the total.

    The group total is aggregated separately. When the window only computes a rank, Spark keeps just the
    top N rows of each task before the shuffle, so a large factory's rows never all land in one partition.
    """
    group_keys = ["day", "customer_id", "metric"]
    device_totals = (
        filter_linked_sensors(emissions)
        .groupBy(utc_date("hour_start").alias("day"), *SERIES_KEY)
        .agg(exact_sum("emission").alias("total"))
        .filter(F.col("total") > 0)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("total"), "device_no")
    top_devices = device_totals.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    group_totals = device_totals.groupBy(*group_keys).agg(
        exact_sum("total").alias("overall")
    )
    return add_device_attributes(
        top_devices.join(group_totals, group_keys), devices, "device_name"
    ).select(
        *group_keys,
        "position",
        "device_no",
        "device_name",
        "total",
        (F.col("total") / F.col("overall")).alias("share"),
    )


def day_over_day_change(branch_emissions: DataFrame) -> DataFrame:
    """Compare each branch's daily emissions with the previous day, using only the hours present in both days."""
    branch_keys = ["customer_id", "branch_factory"]
    # Sorting by hour of day first lets lag() return the same hour of the previous day, if present.
    hour_of_day_window = Window.partitionBy(*branch_keys, "metric").orderBy(
        utc_hour_of_day("hour_start"), "hour_start"
    )
    previous_row = F.lag(F.struct("hour_start", "emission")).over(hour_of_day_window)
    return (
        sum_emissions(branch_emissions, branch_keys)
        .withColumn("earlier", previous_row)
        .filter(seconds_between("earlier.hour_start", "hour_start") == SECONDS_PER_DAY)
        .groupBy(utc_date("hour_start").alias("day"), *branch_keys, "metric")
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            exact_sum("emission").alias("total"),
            exact_sum("earlier.emission").alias("previous_total"),
        )
        .withColumn(
            "change_ratio",
            _safe_divide(
                F.col("total") - F.col("previous_total"), F.col("previous_total")
            ),
        )
    )


def rolling_concentration(means: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the rolling mean and maximum of each series' hourly means over the trailing `hours` clock hours."""
    rolling_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("hour").rangeBetween(1 - hours, 0)
    )
    indexed_means = filter_valid_means(means).withColumn(
        "hour", period_index("hour_start", SECONDS_PER_HOUR)
    )
    return indexed_means.select(
        "hour_start",
        *SERIES_KEY,
        F.count("*").over(rolling_window).cast("int").alias("n_hours"),
        F.avg("mean_value").over(rolling_window).alias("rolling_mean"),
        F.max("mean_value").over(rolling_window).alias("rolling_max"),
    )


def operating_time(
    flows: DataFrame, threshold: float = RUNNING_FLOW_THRESHOLD
) -> DataFrame:
    """Count running, stopped and unknown hours, as well as starts and stops, per stack and UTC day."""
    is_running = F.col("running")
    was_running = F.col("was_running")
    counts = {
        "running_hours": F.count_if(is_running),
        "stopped_hours": F.count_if(~is_running),
        "unknown_hours": 24 - F.count("*"),
        "n_starts": F.count_if(is_running & ~was_running),
        "n_stops": F.count_if(~is_running & was_running),
    }
    return (
        flows.withColumn("running", F.col("flow") > threshold)
        .withColumn(
            "was_running",
            F.lag(is_running).over(
                Window.partitionBy("device_no").orderBy("hour_start")
            ),
        )
        .groupBy("device_no", utc_date("hour_start").alias("day"))
        .agg(*(count.cast("int").alias(name) for name, count in counts.items()))
    )


def hour_of_day_profile(emissions: DataFrame, time_zone: str) -> DataFrame:
    """Compute each factory's mean and median emission per local hour of day, and that mean relative to its overall mean."""
    hourly_stats = (
        sum_emissions(emissions, ["customer_id"])
        .groupBy(
            "customer_id",
            "metric",
            local_hour_of_day("hour_start", time_zone).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("n_days"),
            (exact_sum("emission") / F.count("*")).alias("mean_emission"),
            F.median("emission").alias("median_emission"),
            F.try_sum(to_emission_decimal("emission")).alias("total"),
        )
    )
    all_hours_window = Window.partitionBy("customer_id", "metric")
    overall_mean = safe_mean(
        F.try_sum("total").over(all_hours_window),
        F.sum("n_days").over(all_hours_window),
    )
    return hourly_stats.withColumn(
        "relative_level", _safe_divide(F.col("mean_emission"), overall_mean)
    ).drop("total")
