"""The whole job on impressions derived from the shared events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.operators.encoder import fit_encoder
from clickcast.plans.common import fit_click_model
from clickcast.schema import REFERENCE_SETTINGS, default_roles
from clickcast.sources.events import impressions_from_events as derive
from clickcast.sources.tables import Tables

# Training rows are those before this hour code (the first 24 days of January 2024).
EVENTS_SPLIT_HOUR = 24012500


def impressions_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-column labeled impressions built from ``events``."""
    return derive(Tables(spark, tables_dir).events)


def ctr_job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the first 24 days of derived impressions, score the rest: ``id, click``."""
    roles = default_roles()
    imps = derive(Tables(spark, tables_dir).events)
    train = imps.where(F.col("hour") < EVENTS_SPLIT_HOUR)
    scoring = imps.where(~(F.col("hour") < EVENTS_SPLIT_HOUR) | F.col("hour").isNull())
    encoder = fit_encoder(imps.select(*roles.features), roles.features, roles.types)
    fitted = fit_click_model(encoder, train, REFERENCE_SETTINGS)
    return fitted.score(scoring, ["id"]).select("id", F.col("probability").alias("click"))
