"""The logistic fit on cases with a known answer."""

import math

import pytest

from clickcast.operators.encoder import fit_encoder
from clickcast.operators.model import SingleClassError, encode_training, fit_model
from clickcast.plans.common import fit_click_model
from clickcast.schema import ModelSettings
from clickcast.sources.tables import Tables

UNPENALIZED = ModelSettings(reg_param=0.0, elastic_net=0.0, max_iter=100)


def _hand_solvable(spark):
    rows = ([("a", 1)] * 2 + [("a", 0)] * 8 + [("b", 1)] * 3 + [("b", 0)] * 3 + [("c", 1)] + [("c", 0)] * 3)
    return spark.createDataFrame(rows, "f string, click int")


def test_one_class_raises(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0)], "f string, click int")
    enc = fit_encoder(df.select("f"), ["f"], {"f": "string"})
    with pytest.raises(SingleClassError):
        fit_model(encode_training(enc, df), UNPENALIZED)


def test_penalty_shrinks_towards_base_rate(spark):
    df = _hand_solvable(spark)
    enc = fit_encoder(df.select("f"), ["f"], {"f": "string"})
    weak = fit_click_model(enc, df, ModelSettings(reg_param=0.0)).model.coefficients.toArray()
    strong = fit_click_model(enc, df, ModelSettings(reg_param=10.0)).model.coefficients.toArray()
    assert abs(strong).sum() < abs(weak).sum()


def test_fit_runs_to_the_optimum(spark, small_dir):
    """The gradient of the objective vanishes however low the settings' iteration limit is."""
    t = Tables(spark, small_dir)
    rows = t.impressions.select("click", "site_category", "C20", "device_model")
    types = {"site_category": "string", "C20": "int", "device_model": "string"}
    enc = fit_encoder(rows.drop("click"), list(types), types)
    weights = [fit_click_model(enc, rows, ModelSettings(reg_param=0.001, max_iter=limit)).model.coefficients.toArray()
               for limit in (2, 500)]
    assert abs(weights[0] - weights[1]).max() < 1e-4
