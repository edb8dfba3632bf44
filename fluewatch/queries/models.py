"""Model-based queries: drift detection, regime segmentation, forecasting, imputation and sensor classification."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluewatch.models import forecasts, links, profiles, regression, sensors, series
from fluewatch.operators.hourly import compute_device_emissions
from fluewatch.operators.trends import compute_imputed_totals
from fluewatch.plans.lineage import checkpoint
from fluewatch.queries.views import Views, open_store
from fluewatch.sources.inputs import InputTables

_DEFAULT_CUTOFF = datetime(2024, 3, 2, tzinfo=timezone.utc)


def _score_examples(
    examples: DataFrame,
    model_name: str,
    n_features: int,
    train: bool,
    output_dir: str | None,
) -> DataFrame:
    """Add the saved model's predictions as column `model_name`, retraining the model first if `train` is set."""
    store = open_store(examples.sparkSession, output_dir)
    if train:
        examples = checkpoint(examples)
        training_examples = examples.filter(
            F.col("is_training") & F.col("actual").isNotNull()
        )
        regression.save_model(
            store, model_name, regression.fit_correction(training_examples, n_features)
        )
    return examples.withColumn(
        model_name,
        regression.predict_with_correction(regression.load_model(store, model_name)),
    )


def sensor_drift_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_hours: int = 24,
    slack: float = 0.5,
    threshold: float = 5.0
) -> DataFrame:
    """Return alarms for gradual upward or downward drift in each device's concentrations."""
    return series.detect_drift_alarms(
        Views(spark, data_dir).concentrations, baseline_hours, slack, threshold
    )


def concentration_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device's concentration history into stable regimes to date recalibrations and process upsets."""
    return series.segment_regimes(Views(spark, data_dir).concentrations)


def robust_load_response(
    spark: SparkSession, data_dir: str, *, min_hours: int = 24
) -> DataFrame:
    """Fit an outlier-robust linear regression of each device's concentrations on gas flow."""
    return series.fit_load_response(Views(spark, data_dir).emissions, min_hours)


def device_anomaly_scores(
    spark: SparkSession, data_dir: str, *, min_hours: int = 24
) -> DataFrame:
    """Rank each device's hours by a multivariate anomaly score over its pollutants and flow."""
    return series.compute_anomaly_scores(Views(spark, data_dir).means, min_hours)


def forecast_device_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = _DEFAULT_CUTOFF,
    train: bool = True,
    output_dir: str | None = None
) -> DataFrame:
    """Return one-hour-ahead emission forecasts from `cutoff` onward, with actuals and a historical mean baseline."""
    examples = forecasts.build_emission_examples(
        Views(spark, data_dir).emissions, cutoff
    )
    predictions = _score_examples(
        examples, "forecast", forecasts.NUM_EMISSION_FEATURES, train, output_dir
    )
    return predictions.filter("NOT is_training").select(
        "hour_start", "device_no", "metric", "actual", "baseline", "forecast"
    )


def estimate_missing_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = _DEFAULT_CUTOFF,
    train: bool = True,
    output_dir: str | None = None
) -> DataFrame:
    """Impute missing hourly flows, and score the measured hours from `cutoff` onward as a test set."""
    examples = forecasts.build_flow_examples(Views(spark, data_dir).means, cutoff)
    kind = F.when(F.col("actual").isNull(), "missing").when(
        ~F.col("is_training"), "test"
    )
    return (
        _score_examples(
            examples, "estimate", forecasts.NUM_FLOW_FEATURES, train, output_dir
        )
        .select(
            "hour_start",
            "device_no",
            kind.alias("kind"),
            "actual",
            "baseline",
            "estimate",
        )
        .filter(F.col("kind").isNotNull())
    )


def substituted_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = _DEFAULT_CUTOFF,
    train: bool = True,
    output_dir: str | None = None
) -> DataFrame:
    """Return each factory's daily emissions, both as reported and with missing flows imputed."""
    means = checkpoint(Views(spark, data_dir).means)
    estimates = _score_examples(
        forecasts.build_flow_examples(means, cutoff),
        "estimate",
        forecasts.NUM_FLOW_FEATURES,
        train,
        output_dir,
    )
    return compute_imputed_totals(
        compute_device_emissions(means), estimates.filter(F.col("actual").isNull())
    )


def classify_signal_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sensor's metric from its readings alone, so uncategorised sensors can be labelled."""
    inputs = InputTables(spark, data_dir)
    return sensors.classify_metrics(inputs.readings(), inputs.table("t_signal"))


def detect_unmarked_inlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each pollutant sensor is to be an inlet. Unlabelled inlets inflate reported emissions."""
    inputs = InputTables(spark, data_dir)
    return sensors.score_inlet_probability(inputs.readings(), inputs.table("t_signal"))


def device_profile_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster devices by daily gas flow profile for peer comparison."""
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(Views(spark, data_dir).flows),
        n_clusters,
        seed=seed,
    )


def suggest_signal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely device for each unlinked sensor, whose emissions are otherwise reported as zero."""
    views = Views(spark, data_dir)
    return links.suggest_links(views.totals, views.catalog)
