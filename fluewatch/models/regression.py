"""Fit a residual correction to a heuristic baseline, using one linear model for all devices.

Input rows hold the `actual` value, the baseline estimate `guess`, a `scale` that normalises for device
size, and `features` in units of that scale. Without training data, predictions fall back to the baseline.
"""

import uuid
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fluewatch.functions.emission import EMISSION_DECIMAL_PLACES
from fluewatch.sources.store import TableStore

_IRLS_ITERATIONS = 3
# Residuals below this fraction of the scale all get the same weight.
_RESIDUAL_FLOOR = 0.02


def _predict_correction(coefficients: Sequence[float]) -> Column:
    return sum(
        (F.col("features")[i] * float(weight) for i, weight in enumerate(coefficients)),
        F.lit(0.0),
    )


def fit_correction(training: DataFrame, n_features: int) -> LinearRegressionModel:
    """Approximate a least absolute deviations fit by iteratively reweighted least squares, for robustness to spikes."""
    label = (F.col("actual") - F.col("guess")) / F.col("scale")
    zero_row = training.sparkSession.range(1).select(
        F.lit([0.0] * n_features), F.lit(0.0)
    )
    examples = (
        training.filter(F.col("scale") > 0)
        .select("features", label.alias("label"))
        .union(zero_row)
    )
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-4, solver="normal"
    )
    coefficients: Sequence[float] = []
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / F.greatest(
            F.abs(F.col("label") - _predict_correction(coefficients)),
            F.lit(_RESIDUAL_FLOOR),
        )
        model = estimator.fit(
            examples.withColumns(
                {"weight": weight, "features": array_to_vector(F.col("features"))}
            )
        )
        coefficients = model.coefficients.toArray()
    return model


def predict_with_correction(model: LinearRegressionModel) -> Column:
    """Return the corrected prediction, clipped at 0. Rounding removes floating-point noise from summation order."""
    prediction = F.col("guess") + F.col("scale") * _predict_correction(
        model.coefficients.toArray()
    )
    return F.round(F.greatest(prediction, F.lit(0.0)), EMISSION_DECIMAL_PLACES)


def save_model(store: TableStore, name: str, model: LinearRegressionModel) -> None:
    """Save the model to a new folder, and only then commit it as the current version of `name`."""
    folder = f"models/{name}-{uuid.uuid4().hex}"
    model.save(f"{store.root}/{folder}")
    store.commit(progress={f"model:{name}": folder})


def load_model(store: TableStore, name: str) -> LinearRegressionModel:
    folder = store.progress.get(f"model:{name}")
    if folder is None:
        raise FileNotFoundError(f"{store.root} holds no model named {name}")
    return LinearRegressionModel.load(f"{store.root}/{folder}")
