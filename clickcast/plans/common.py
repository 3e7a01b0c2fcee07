"""Building blocks shared by the jobs: the shared encoder, the reference fit, scoring."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.hashing import fold_of
from clickcast.operators.encoder import DEFAULT_MAX_VALUES, FittedEncoder, fit_encoder
from clickcast.operators.model import encode_training, fit_model, score, training_rows
from clickcast.schema import REFERENCE_SETTINGS, ModelSettings, Roles, grid_points
from clickcast.session import stored
from clickcast.sources.tables import Tables


def feature_corpus(roles: Roles, *frames: DataFrame) -> DataFrame:
    """Bag union of the feature columns of several tables (repeats count)."""
    parts = [f.select(*roles.features) for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_encoder(tables: Tables, max_values: int | None = DEFAULT_MAX_VALUES) -> FittedEncoder:
    """Encoder fitted on training and scoring rows together, so both share one feature space."""
    roles = tables.roles
    corpus = feature_corpus(roles, tables.impressions, tables.requests)
    return fit_encoder(corpus, roles.features, roles.types, max_values)


def reference_settings(tables: Tables) -> ModelSettings:
    points = grid_points(tables.search_grid, "reference")
    return points[0] if points else REFERENCE_SETTINGS


@dataclass
class FittedClickModel:
    encoder: FittedEncoder
    model: LogisticRegressionModel
    settings: ModelSettings

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``keep..., margin, probability`` for every row of ``rows``."""
        cols = list(dict.fromkeys(keep + self.encoder.features))
        encoded = self.encoder.transform(rows.select(*cols))
        return score(self.model, encoded, keep)


def fit_click_model(encoder: FittedEncoder, rows: DataFrame, settings: ModelSettings,
                    label_col: str = "click") -> FittedClickModel:
    """Fit the logistic model on labeled rows (click 0 or 1 are kept, others dropped)."""
    encoded = encode_training(encoder, training_rows(rows, label_col), label_col)
    return FittedClickModel(encoder, fit_model(encoded, settings), settings)


def reference_model(tables: Tables) -> FittedClickModel:
    """The default model: shared vocabulary, all labeled impressions, grid 'reference'."""
    return fit_click_model(shared_encoder(tables), tables.impressions, reference_settings(tables))


def holdout_model(tables: Tables, holdout_fold: int = 0, k: int = 3) -> tuple[FittedClickModel, DataFrame]:
    """Model fitted on the other folds and the held-out labeled rows it should score.

    Folds hash the id, so the split is deterministic and repeats of an id
    stay together. Returns the model and the held-out rows (all columns).
    """
    labeled = training_rows(tables.impressions).withColumn("fold", fold_of(F.col("id"), k))
    fitted = fit_click_model(shared_encoder(tables), labeled.where(F.col("fold") != holdout_fold),
                             reference_settings(tables))
    return fitted, labeled.where(F.col("fold") == holdout_fold)


def holdout_scores(tables: Tables, keep: list[str] | None = None) -> DataFrame:
    """``id, click, p, keep...`` for held-out fold 0, scored once by the model of folds 1 and 2 and written."""
    keep = [c for c in (keep or []) if c not in ("id", "click")]
    fitted, held = holdout_model(tables)
    scores = fitted.score(held, ["id", "click", *keep]).withColumnRenamed("probability", "p").drop("margin")
    return stored(scores, "held-out-scores")
