"""Queries for permit compliance and periodic reporting: totals, trends, limit exceedances and removal efficiency."""

from pyspark.sql import DataFrame, SparkSession

from fluewatch.operators import compliance, sketches, trends
from fluewatch.operators.catalog import filter_linked_sensors, get_pollutant_sensors
from fluewatch.operators.quality import detect_reading_spikes
from fluewatch.operators.reports import join_branches
from fluewatch.queries.views import Views
from fluewatch.settings import RUNNING_FLOW_THRESHOLD


def daily_emission_totals(
    spark: SparkSession, data_dir: str, *, time_zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Compute each factory's emissions per local day and for the month to date."""
    return trends.daily_emission_totals(Views(spark, data_dir).emissions, time_zone)


def top_emitters(spark: SparkSession, data_dir: str, *, places: int = 5) -> DataFrame:
    """Return the top `places` devices by contribution to each factory's daily emissions."""
    views = Views(spark, data_dir)
    return trends.top_emitters(views.emissions, views.devices, places)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's daily emissions with the previous day, using only the hours present in both days."""
    views = Views(spark, data_dir)
    return trends.day_over_day_change(join_branches(views.emissions, views.devices))


def hour_of_day_profile(
    spark: SparkSession, data_dir: str, *, time_zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Compute each factory's mean and median emissions by local hour of day, to reveal night-time peaks."""
    return trends.hour_of_day_profile(Views(spark, data_dir).emissions, time_zone)


def rolling_concentration(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Compute each device's rolling mean and maximum concentration for every hour."""
    return trends.rolling_concentration(Views(spark, data_dir).concentrations, hours)


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each factory's raw concentrations over its full history."""
    views = Views(spark, data_dir)
    return sketches.compute_concentration_quantiles(
        views.readings, get_pollutant_sensors(views.catalog)
    )


def operating_time(
    spark: SparkSession, data_dir: str, *, threshold: float = RUNNING_FLOW_THRESHOLD
) -> DataFrame:
    """Derive each stack's daily running hours, starts and stops from its gas flow."""
    return trends.operating_time(Views(spark, data_dir).flows, threshold)


def unmonitored_operation(
    spark: SparkSession, data_dir: str, *, threshold: float = RUNNING_FLOW_THRESHOLD
) -> DataFrame:
    """Find the hours in which a stack ran with a pollutant unmeasured, and estimate the unreported emissions."""
    views = Views(spark, data_dir)
    return compliance.unmonitored_operation(
        views.means, get_pollutant_sensors(views.catalog), threshold
    )


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a device's mean concentration exceeded its permitted limit."""
    views = Views(spark, data_dir)
    return compliance.limit_exceedances(
        views.concentrations.drop("n_rows", "value_sum"), views.limits
    )


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive hours above the limit into episodes, with their duration, peak and total emissions."""
    views = Views(spark, data_dir)
    return compliance.exceedance_episodes(views.emissions, views.limits)


def spike_driven_exceedances(
    spark: SparkSession, data_dir: str, *, deviations: int = 10
) -> DataFrame:
    """Find the hours that exceed the limit only because of isolated spikes, which suggests a sensor fault."""
    views = Views(spark, data_dir)
    spikes = detect_reading_spikes(views.readings, deviations=deviations)
    sensors = filter_linked_sensors(get_pollutant_sensors(views.catalog))
    return compliance.spike_driven_exceedances(
        views.totals, spikes, sensors, views.limits
    )


def removal_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gas cleaning's removal efficiency per pollutant, using the inlet sensors that reports exclude."""
    views = Views(spark, data_dir)
    return compliance.removal_efficiency(views.totals, views.catalog)
