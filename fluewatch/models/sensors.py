"""Classify sensors from their readings: which metric they measure, and whether they are upstream of gas cleaning.

Both classifiers use naive Bayes with kernel-smoothed histograms. The model is a table of integer counts, so
a sensor's own contribution can be subtracted exactly. This gives leave-one-out scores in a single
pass, independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.labels import has_inlet_keyword, category_to_metric
from fluewatch.operators.catalog import is_pollutant, get_metric_signals
from fluewatch.operators.readings import is_valid
from fluewatch.plans.joins import lookup_join
from fluewatch.plans.lineage import checkpoint
from fluewatch.settings import DEFAULT_CODES, METRICS, CatalogCodes

_BINS_PER_DECADE = 20
# Every feature is an integer bin index in this range, which covers magnitudes from 1e-6 to 1e18.
_BIN_RANGE = (-6 * _BINS_PER_DECADE, 24 * _BINS_PER_DECADE)
_KERNEL_PEAK = 10**8
_KERNEL_WIDTH = 2


def extract_signal_features(readings: DataFrame, min_readings: int) -> DataFrame:
    """Return `n_valid` and the `level` and `spread` of the magnitudes for each sensor with enough valid readings.

    Magnitudes are first counted in logarithmic bins, which limits each sensor to a few hundred values.
    """
    magnitude = F.greatest(F.abs(F.col("val").cast("double")), F.lit(1e-6))
    bin_index = F.floor(F.log10(magnitude) * _BINS_PER_DECADE + 0.5).alias("step")
    # Use upper percentiles, since a stopped device reads near zero for every metric.
    p60, p90 = (
        F.percentile("step", [0.6, 0.9], F.col("count"))[i].cast("int") for i in (0, 1)
    )
    return (
        readings.filter(is_valid())
        .groupBy("signal_no", bin_index)
        .count()
        .groupBy("signal_no")
        .agg(
            F.sum("count").alias("n_valid"),
            p60.alias("level"),
            (p90 - p60).alias("spread"),
        )
        .filter(F.col("n_valid") >= min_readings)
    )


def add_label_scores(
    examples: DataFrame, features: Column, labels: Sequence[object]
) -> DataFrame:
    """Add `scores`, the unnormalised leave-one-out log posterior of each label.

    `features` maps each feature name to its bin index. The score is null if no other example has the label.
    """
    examples = checkpoint(examples)
    exploded = examples.select("*", F.explode(features).alias("trait", "step"))
    is_label = [F.col("label").eqNullSafe(label) for label in labels]
    class_sizes = examples.agg(*(F.count_if(in_class) for in_class in is_label)).first()
    # With a heavy-tailed kernel, a sensor far from all others still favours the nearest class.
    kernel = F.ceil(
        _KERNEL_PEAK / (1 + ((F.col("near") - F.col("step")) / _KERNEL_WIDTH) ** 2) ** 2
    )
    densities = (
        exploded.groupBy("trait", "step", "label")
        .count()
        .withColumn("near", F.explode(F.sequence(*map(F.lit, _BIN_RANGE))))
        .groupBy("trait", "near")
        .agg(
            F.array(
                *(
                    F.sum(in_class.cast("long") * F.col("count") * kernel)
                    for in_class in is_label
                )
            ).alias("weights")
        )
        .withColumnRenamed("near", "step")
    )

    def score_label(label_idx: int) -> Column:
        in_class = is_label[label_idx].cast("long")
        n_others = class_sizes[label_idx] - in_class
        likelihood = F.try_divide(
            F.col("weights")[label_idx] - in_class * _KERNEL_PEAK + 1, n_others
        )
        return F.log(n_others) + F.sum(F.log(likelihood).cast("decimal(18,12)")).cast(
            "double"
        )

    grouped = lookup_join(exploded, densities, ["trait", "step"]).groupBy(
        *examples.columns
    )
    return grouped.agg(F.array(*map(score_label, range(len(labels)))).alias("scores"))


def classify_metrics(
    readings: DataFrame,
    signals: DataFrame,
    codes: CatalogCodes = DEFAULT_CODES,
    min_readings: int = 12,
) -> DataFrame:
    """Return each sensor's predicted metric alongside its catalog `label`, if any.

    Sensors catalogued under a non-metric category, or under multiple categories, are excluded.
    """
    categories = signals.groupBy("signal_no").agg(
        F.min("category_id").alias("category_id"),
        F.max("category_id").alias("other_category_id"),
    )
    label = F.when(
        F.col("category_id") == F.col("other_category_id"), category_to_metric(codes)
    )
    examples = (
        extract_signal_features(readings, min_readings)
        .join(categories, "signal_no", "left")
        .withColumn("label", label)
        .filter(F.col("label").isNotNull() | F.col("category_id").isNull())
    )
    features = F.create_map(F.lit("level"), "level", F.lit("spread"), "spread")
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    predicted = F.get(F.lit(list(METRICS)), best_position - 1).alias("predicted")
    return add_label_scores(examples, features, METRICS).select(
        "signal_no", "n_valid", "label", predicted
    )


def score_inlet_probability(
    readings: DataFrame,
    signals: DataFrame,
    codes: CatalogCodes = DEFAULT_CODES,
    min_readings: int = 12,
) -> DataFrame:
    """Return the probability that each pollutant sensor is an inlet, and whether its name has an inlet keyword."""
    labelled = (
        get_metric_signals(signals, codes)
        .filter(is_pollutant())
        .groupBy("signal_no")
        .agg(
            F.min("metric").alias("metric"),
            F.bool_or(has_inlet_keyword(codes)).alias("label"),
        )
    )
    examples = extract_signal_features(readings, min_readings).join(
        labelled, "signal_no"
    )
    # Levels are only comparable within a pollutant, so use the metric as the feature name.
    scored = add_label_scores(examples, F.create_map("metric", "level"), [True, False])
    inlet = F.col("scores")[0]
    outlet = F.col("scores")[1]
    fallback = (
        F.when(inlet.isNotNull(), 1.0).when(outlet.isNotNull(), 0.0).otherwise(0.5)
    )
    probability = F.coalesce(1 / (1 + F.exp(outlet - inlet)), fallback)
    return scored.select(
        "signal_no",
        F.col("label").alias("named_inlet"),
        probability.alias("inlet_score"),
    )
