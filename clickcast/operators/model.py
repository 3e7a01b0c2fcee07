"""Logistic click model: labels, fitting, weights and scoring.

The fit minimizes

    (1/n) * sum(logloss(y, sigmoid(b + w.x)))
      + reg_param * (elastic_net * sum|s_j w_j| + (1 - elastic_net)/2 * sum (s_j w_j)^2)

with ``s_j`` the sample standard deviation of slot ``j`` over the training
rows and the intercept ``b`` unpenalized; slots with ``s_j = 0`` keep weight 0.
The work is done by :mod:`clickcast.operators.fitting`; the result is a
``pyspark.ml`` model that scores, saves and loads like any other.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.encoder import FittedEncoder
from clickcast.operators.fitting import Problem, SingleClassError, fit_together
from clickcast.schema import ModelSettings

# Largest gradient component, on standardized slots, at which a fit ends.
FIT_TOL = 1e-8


def positive_label(click: Column, positive: int = 1) -> Column:
    """Explicit positive-class label: 1.0 for the positive outcome, else 0.0."""
    return F.when(click == F.lit(positive), 1.0).otherwise(0.0)


def training_rows(impressions: DataFrame, label_col: str = "click") -> DataFrame:
    """Labeled rows usable for training: click 0 or 1 (repeats kept)."""
    return impressions.where(F.col(label_col).isin(0, 1))


def as_model(weights: np.ndarray, settings: ModelSettings) -> LogisticRegressionModel:
    """The ``pyspark.ml`` model with these weights, the last of which is the intercept."""
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", LogisticRegression().uid,
        DenseVector(weights[:-1]), float(weights[-1]))
    return model.setThreshold(settings.threshold)


def fit_models(encoded: DataFrame, problems: list[Problem], tol: float = FIT_TOL) -> list[LogisticRegressionModel]:
    """Fit several models on parts of one encoded frame (``part, label, features``) in shared passes."""
    return [as_model(w, p.settings) for w, p in zip(fit_together(encoded, problems, tol), problems)]


def fit_model(encoded: DataFrame, settings: ModelSettings, tol: float = FIT_TOL) -> LogisticRegressionModel:
    """Fit on an encoded frame holding ``label`` and one-hot ``features``."""
    return fit_models(encoded.withColumn("part", F.lit(0)), [Problem(settings)], tol)[0]


def encode_training(encoder: FittedEncoder, rows: DataFrame, label_col: str = "click") -> DataFrame:
    """Encoded training rows: ``label`` (explicit positive class) and ``features``."""
    return encoder.transform(rows.select(F.col(label_col), *encoder.features)) \
        .select(positive_label(F.col(label_col)).alias("label"), "features")


def weights_frame(spark: SparkSession, encoder: FittedEncoder,
                  model: LogisticRegressionModel) -> DataFrame:
    """One row per slot (feature, value, slot, weight) plus the intercept row."""
    coef = model.coefficients.toArray().tolist()
    rows = [(f, v, s, float(coef[s])) for s, f, v in encoder.slot_rows()]
    rows.append(("(intercept)", None, None, float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, value string, slot int, weight double")


def score(model: LogisticRegressionModel, encoded: DataFrame, keep: list[str]) -> DataFrame:
    """``keep..., margin, probability``: the model applied row by row (no shuffle).

    ``probability`` is the probability of the outcome click = 1, the class
    the explicit label encodes as 1.
    """
    out = model.transform(encoded)
    return out.select(
        *keep,
        vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"))
