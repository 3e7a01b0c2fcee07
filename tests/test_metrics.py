"""Metrics against brute-force computations on small made-up scores with ties."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from clickcast.operators.metrics import auc_by_group, auc_confidence, binned_auc, score_ranks


def _data(n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        y = 1 if rnd.random() < 0.3 else 0
        s = round(min(max(rnd.gauss(0.4 + 0.2 * y, 0.2), 0.0), 1.0), 2)  # rounding makes ties
        rows.append((i % 3, s, y))
    return rows


def _brute_auc(rows):
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    tot = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return tot / (len(pos) * len(neg))


def test_exact_auc_by_group(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in auc_by_group(df, "s", F.col("y") == 1, ["g"], bucket_width=0.05).collect()}
    for g in range(3):
        assert got[g] == pytest.approx(_brute_auc([r for r in rows if r[0] == g]), abs=1e-12)


def test_binned_auc_is_close(spark):
    rows = _data(2000, 3)
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = binned_auc(df, "s", F.col("y") == 1).first()["auc"]
    assert abs(got - _brute_auc(rows)) <= 0.002


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0, 0.1, 1), (0, 0.2, 1)], "g int, s double, y int")
    assert auc_by_group(df, "s", F.col("y") == 1).first()["auc"] is None


def test_delong_interval(spark):
    rows = _data(400, 11)
    df = spark.createDataFrame(rows, "g int, s double, y int")
    r = auc_confidence(df, "s", F.col("y") == 1).first()
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]

    def h(p, q):
        return 1.0 if p > q else 0.5 if p == q else 0.0
    v = [sum(h(p, q) for q in neg) / len(neg) for p in pos]
    u = [sum(h(p, q) for p in pos) / len(pos) for q in neg]

    def var(x):
        m = sum(x) / len(x)
        return sum((a - m) ** 2 for a in x) / (len(x) - 1)
    se = math.sqrt(var(v) / len(pos) + var(u) / len(neg))
    assert r["auc"] == pytest.approx(sum(v) / len(v), abs=1e-12)
    assert r["se"] == pytest.approx(se, rel=1e-9)
    assert r["lower"] == pytest.approx(r["auc"] - 1.959964 * se, rel=1e-9)


def test_rank_counts(spark):
    df = spark.createDataFrame([(0.1, 1), (0.1, 0), (0.5, 0), (0.9, 1), (0.9, 1)], "s double, y int")
    got = {r["score"]: (r["pos_below"], r["neg_below"]) for r in score_ranks(df, "s", F.col("y") == 1).collect()}
    assert got == {0.1: (0, 0), 0.5: (1, 1), 0.9: (1, 2)}
