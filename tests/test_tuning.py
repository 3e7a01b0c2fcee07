"""Grid search and held-out scores on made-up impressions whose site decides the click."""

import numpy as np
import pytest
from clickcast.plans import model_reports
from clickcast.schema import default_roles


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("grid"))
    roles = default_roles()

    def row(i, click):
        site = "abc"[i % 3]
        values = {"id": str(i), "click": click, "hour": 26102100 + i % 24, "site_id": site, "device_model": f"m{i % 5}"}
        return [values.get(n, 7 if kind == "int" else "v") for n, kind in roles.columns]

    schema = ", ".join(f"{n} {kind}" for n, kind in roles.columns)
    clicks = [int(i % 3 == 0 and i % 4 > 0) for i in range(900)]
    spark.createDataFrame([row(i, c) for i, c in enumerate(clicks)], schema).write.parquet(f"{path}/ad_impressions.parquet")
    requests = [[*row(5000 + i, None)] for i in range(30)]
    frame = spark.createDataFrame(requests, schema).drop("click")
    frame.replace("c", "new site", "site_id").write.parquet(f"{path}/ad_requests.parquet")
    order = {n: i for i, n in enumerate(roles.features)}
    spark.createDataFrame([(i + 1, n, kind, "key" if n == "id" else "label" if n == "click" else "feature" if n in order else "unused",
                            order.get(n)) for i, (n, kind) in enumerate(roles.columns)],
                          "position long, column_name string, data_type string, role string, block int") \
        .write.parquet(f"{path}/column_roles.parquet")
    # Point 3 has an L1 penalty that leaves no weight, so it ranks rows at random.
    points = [(1, "reference", 0.22, 0.0, 0.001, 100), (2, "wide", 0.22, 0.0, 0.01, 100), (3, "wide", 0.22, 1.0, 50.0, 100),
              (4, "wide", 0.22, 0.0, 0.01, 100)]
    spark.createDataFrame(points, "point_id long, grid string, threshold double, elastic_net double, reg_param double, max_iter int") \
        .write.parquet(f"{path}/search_grid.parquet")
    return path


def test_values_that_no_training_row_holds_are_reported(spark, folder, tmp_path):
    model_reports.run_train_only_job(spark, folder, f"{tmp_path}/scores", f"{tmp_path}/unseen")
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/unseen").collect()] == [("site_id", "new site", 10)]
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert len(scores) == 30 and {(int(r.id) % 3 == 2, r.unseen) for r in scores} == {(True, 1), (False, 0)}


def test_weights_of_all_features_sit_at_the_optimum(spark, small_dir):
    """The gradient over all rows, computed from the listed weights alone, vanishes; scores follow from the same weights."""
    found = model_reports.logistic_fit(spark, small_dir).toPandas()
    penalty = spark.read.parquet(f"{small_dir}/search_grid.parquet").where("grid = 'reference'").first().reg_param
    intercept = found.loc[found.feature == "(intercept)", "weight"].iloc[0]
    slots = found[found.feature != "(intercept)"].sort_values("slot")
    features = default_roles().features
    assert set(slots.feature) == set(features) and list(slots.slot) == list(range(len(slots)))
    slot_of = {key: slot for key, slot in zip(zip(slots.feature, slots.value), slots.slot.astype(int))}

    def active(table):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet").collect()
        x = np.zeros((len(rows), len(slots)))
        for i, r in enumerate(rows):
            for f in features:
                if (f, str(r[f])) in slot_of:
                    x[i, slot_of[f, str(r[f])]] = 1
        return rows, x

    rows, x = active("ad_impressions")
    usable = [r.click in (0, 1) for r in rows]
    x, y = x[usable], np.array([r.click for r in rows if r.click in (0, 1)])
    weight = slots.weight.to_numpy()
    error = 1 / (1 + np.exp(-(x @ weight + intercept))) - y
    assert abs(error.mean()) < 1e-5
    assert abs(x.T @ error / len(y) + penalty * x.var(0, ddof=1) * weight).max() < 1e-5

    rows, x = active("ad_requests")
    want = sorted((r.id, round(m, 4)) for r, m in zip(rows, x @ weight + intercept))
    scores = model_reports.score_batch(spark, small_dir).collect()
    assert all(i == j and abs(a - b) < 2e-3 for (i, a), (j, b) in zip(want, sorted((r.id, r.margin) for r in scores)))
    assert all(abs(r.probability - 1 / (1 + np.exp(-r.margin))) < 1e-9 for r in scores)
    clicks = model_reports.positive_probability(spark, small_dir).collect()
    assert len(clicks) == len(want) and abs(sum(r.click for r in clicks) - sum(r.probability for r in scores)) < 1e-4 * len(want)
