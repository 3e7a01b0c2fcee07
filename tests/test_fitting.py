"""Several logistic models fitted in shared passes, on made-up rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcast.operators import fitting
from clickcast.operators.encoder import fit_encoder
from clickcast.operators.fitting import Problem, fit_together
from clickcast.operators.model import positive_label
from clickcast.schema import ModelSettings

TYPES = {"f": "string", "g": "string"}


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    made_up = [(i % 3, int(rng.random() < 0.2 + 0.15 * (i % 4)), "abcd"[i % 4], "uvwxyz"[int(rng.integers(6))]) for i in range(600)]
    return spark.createDataFrame(made_up, "part int, click int, f string, g string")


def test_models_of_one_pass_each_reach_their_own_optimum(rows, monkeypatch):
    passes, one_pass = [], fitting._pass
    monkeypatch.setattr(fitting, "_pass", lambda blocks, models: passes.append(len(models)) or one_pass(blocks, models))
    encoder = fit_encoder(rows.select("f", "g"), ["f", "g"], TYPES)
    encoded = encoder.transform(rows).withColumn("label", positive_label(F.col("click")))
    problems = [Problem(ModelSettings(reg_param=reg, elastic_net=l1), {0, 1, 2} - {p}) for reg, l1 in ((0.01, 0.0), (0.02, 0.5))
                for p in range(3)]
    found = fit_together(encoded, problems, 1e-8)
    assert passes[0] == len(problems) and len(passes) < 300

    data = encoded.select("part", "label", "features").collect()
    x, y, part = np.array([r.features.toArray() for r in data]), np.array([r.label for r in data]), np.array([r.part for r in data])
    for problem, w in zip(problems, found):
        mine = np.isin(part, list(problem.parts))
        a, error = x[mine], 1 / (1 + np.exp(-(x[mine] @ w[:-1] + w[-1]))) - y[mine]
        reg, l1, s = problem.settings.reg_param, problem.settings.elastic_net, a.std(0, ddof=1)
        slope = a.T @ error / len(a) / s + reg * (1 - l1) * s * w[:-1]
        zero = w[:-1] == 0
        assert abs(error.mean()) < 1e-6
        assert abs(slope + reg * l1 * np.sign(w[:-1]))[~zero].max(initial=0) < 1e-6
        assert abs(slope)[zero].max(initial=0) <= reg * l1 + 1e-6


def test_search_for_a_minimum_takes_one_thread():
    """Threads would compete with the tasks of a local session, for vectors that need none."""
    bend, goal = np.geomspace(1e-3, 1, 50_000), np.random.default_rng(1).normal(size=50_000)
    search = fitting.smooth_minimum(np.zeros(50_000), 1e-8)
    at, wall, cpu = next(search), time.perf_counter(), time.process_time()
    with pytest.raises(StopIteration) as end:
        while True:
            at = search.send(((bend * (at - goal) ** 2).sum() / 2, bend * (at - goal)))
    assert time.process_time() - cpu < 1.5 * (time.perf_counter() - wall)
    assert abs(end.value.value - goal).max() < 1e-4
