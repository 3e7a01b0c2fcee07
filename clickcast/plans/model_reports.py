"""Reports on the reference model: weights, scores, explanations and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.functions.hashing import fold_of
from clickcast.operators.encoder import fit_encoder
from clickcast.operators.metrics import log_loss_term
from clickcast.operators.model import training_rows, weights_frame
from clickcast.operators.outcomes import distinct_requests
from clickcast.operators.tuning import stage_params
from clickcast.operators.vocabulary import HOT_VALUES_PER_FEATURE, feature_cells, lookup_values, value_counts
from clickcast.plans.common import fit_click_model, reference_model, reference_settings
from clickcast.session import new_work_dir
from clickcast.sources.tables import Tables

# Reference SQL (DuckDB, tables as views under their names) stating the
# expected results of the reports below.
ONE_FEATURE_CLOSED_FORM_SQL = """WITH per AS (
  SELECT site_category AS value, COUNT(*) AS rows, SUM(click) AS clicks FROM ad_impressions
  WHERE click IN (0, 1) AND site_category IS NOT NULL GROUP BY site_category),
ranked AS (SELECT *, row_number() OVER (ORDER BY rows DESC, value) - 1 AS idx, COUNT(*) OVER () AS k,
                  clicks / rows AS p,
                  CASE WHEN clicks > 0 AND clicks < rows THEN ln((clicks / rows) / (1 - clicks / rows)) END AS lo
           FROM per),
base AS (SELECT lo AS b FROM ranked WHERE idx = k - 1)
SELECT value, CAST(rows AS BIGINT) AS rows, CAST(clicks AS BIGINT) AS clicks, p AS probability,
       CASE WHEN idx < k - 1 THEN lo - b END AS weight
FROM ranked CROSS JOIN base"""

SITE_RATE_PREDICTION_SQL = """WITH train AS (SELECT * FROM ad_impressions WHERE click IN (0, 1)),
overall AS (SELECT SUM(click) / COUNT(*) AS o FROM train),
rates AS (SELECT site_category, SUM(click) / COUNT(*) AS rate FROM train
          WHERE site_category IS NOT NULL GROUP BY site_category),
cut AS (SELECT threshold FROM search_grid WHERE grid = 'reference')
SELECT r.id, COALESCE(x.rate, overall.o) AS p,
       CASE WHEN COALESCE(x.rate, overall.o) > cut.threshold THEN 1 ELSE 0 END AS prediction
FROM ad_requests r LEFT JOIN rates x ON r.site_category = x.site_category CROSS JOIN overall CROSS JOIN cut"""

STAGE_PARAMS_SQL = """WITH g AS (SELECT * FROM search_grid WHERE grid = 'reference')
SELECT 1 AS stage_no, 'label_indexer' AS stage, 'input_col' AS param, 'click' AS value
UNION ALL SELECT 1, 'label_indexer', 'output_col', 'label'
UNION ALL SELECT 2, 'logistic_regression', 'threshold', CAST(threshold AS VARCHAR) FROM g
UNION ALL SELECT 2, 'logistic_regression', 'elastic_net', CAST(elastic_net AS VARCHAR) FROM g
UNION ALL SELECT 2, 'logistic_regression', 'reg_param', CAST(reg_param AS VARCHAR) FROM g
UNION ALL SELECT 2, 'logistic_regression', 'max_iter', CAST(max_iter AS VARCHAR) FROM g
UNION ALL SELECT 2, 'logistic_regression', 'fit_intercept', 'true'
UNION ALL SELECT 2, 'logistic_regression', 'standardization', 'true'
UNION ALL SELECT 2, 'logistic_regression', 'tol', '1e-06'
UNION ALL SELECT 2, 'logistic_regression', 'features_col', 'features'
UNION ALL SELECT 2, 'logistic_regression', 'label_col', 'label'"""

HASHED_FOLDS_SQL = """SELECT id, click, CAST(CAST('0x' || substr(md5('fold:' || id), 1, 8) AS BIGINT) % 3 AS INTEGER) AS fold
FROM ad_impressions WHERE click IN (0, 1)"""

FOLD_BALANCE_SQL = f"""WITH f AS ({HASHED_FOLDS_SQL}),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(3))
SELECT folds.fold, CAST(COUNT(f.id) AS BIGINT) AS rows, CAST(COALESCE(SUM(f.click), 0) AS BIGINT) AS clicks,
       CASE WHEN COUNT(f.id) > 0 THEN SUM(f.click) / COUNT(f.id) END AS click_rate
FROM folds LEFT JOIN f ON folds.fold = f.fold GROUP BY folds.fold"""


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weight per slot of the reference model, plus the intercept."""
    t = Tables(spark, tables_dir)
    fitted = reference_model(t)
    return weights_frame(spark, fitted.encoder, fitted.model)


def logistic_fit_one_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalized fit on site_category alone, in closed form.

    With one categorical feature and no penalty, the fitted probability of a
    value is its click rate; the intercept is the log-odds of the dropped
    (rarest) value and each weight the log-odds difference to it. No finite
    optimum exists for a rate of 0 or 1, so such weights are null.
    """
    t = Tables(spark, tables_dir)
    rows = training_rows(t.impressions).where(F.col("site_category").isNotNull())
    per = rows.groupBy(F.col("site_category").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("click")).cast("bigint").alias("clicks"))
    rate = F.col("clicks") / F.col("rows")
    logit = F.when((rate > 0) & (rate < 1), F.log(rate / (1 - rate)))
    per = per.withColumn("logit", logit)
    # The dropped value is last in vocabulary order (fewest rows, then largest
    # text): one global aggregate finds it without sorting all values in one task.
    base = per.agg(F.max_by(F.struct(F.col("value").alias("dropped"), F.col("logit").alias("b")),
                            F.struct(-F.col("rows"), F.col("value"))).alias("d")).select("d.*")
    j = per.withColumn("one", F.lit(1)).join(F.broadcast(base.withColumn("one", F.lit(1))), "one")
    return j.select("value", F.col("rows").cast("bigint"), "clicks", rate.alias("probability"),
                    F.when(F.col("value") != F.col("dropped"), F.col("logit") - F.col("b")).alias("weight"))


def _request_scores(t: Tables, rows: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    fitted = reference_model(t)
    return fitted.score(rows if rows is not None else t.requests, keep or ["id"])


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, margin, probability`` for every request row."""
    return _request_scores(Tables(spark, tables_dir))


def positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, click``: the probability of a click, named as in the result file."""
    return _request_scores(Tables(spark, tables_dir)).select("id", F.col("probability").alias("click"))


def threshold_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class at the reference cut-off of a stand-in probability (site category click rate)."""
    t = Tables(spark, tables_dir)
    cut = reference_settings(t).threshold
    train = training_rows(t.impressions)
    overall = train.agg((F.sum("click") / F.count(F.lit(1))).alias("overall"))
    site = [F.lit("site_category").alias("feature"), F.col("site_category").alias("value")]
    rates = (train.where(F.col("site_category").isNotNull()).groupBy(*site)
             .agg(F.count("*").alias("n"), (F.sum("click") / F.count("*")).alias("rate")))
    frequent = rates.orderBy(F.desc("n"), "value").limit(HOT_VALUES_PER_FEATURE)
    j = (lookup_values(t.requests.select("id", *site), rates.drop("n"), rates.count(), frequent)
         .withColumn("one", F.lit(1)).join(F.broadcast(overall.withColumn("one", F.lit(1))), "one"))
    p = F.coalesce(F.col("rate"), F.col("overall"))
    return j.select("id", p.alias("p"), F.when(p > F.lit(cut), 1).otherwise(0).alias("prediction"))


def model_optimality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objective and largest gradient component of the reference model, recomputed from its weights.

    The gradient of weight j is (1/n) * sum over rows with slot j active of
    (p - y), plus reg_param * s_j^2 * w_j; of the intercept, the mean of (p - y).
    Rows are scored by the model, the residuals are summed per feature value
    (partial aggregation map-side, so a frequent value costs no more than a
    rare one), and only those sums are joined with the slot table.
    """
    t = Tables(spark, tables_dir)
    r = t.roles
    fitted = reference_model(t)
    lam = fitted.settings.reg_param
    train = training_rows(t.impressions).withColumn("_row", F.monotonically_increasing_id())
    scored = fitted.score(train, ["_row", "click", *r.features]).select(
        "_row", "click", *r.features, F.col("probability").alias("p"))
    scored = scored.persist()
    try:
        weights = weights_frame(spark, fitted.encoder, fitted.model)
        slots = weights.where(F.col("slot").isNotNull())
        n_rows = scored.count()
        resid = (F.col("p") - F.col("click")).alias("r")
        cells = feature_cells(scored.select("click", "p", *r.features), r.features, r.types,
                              keep=["click", "p"])
        per_value = (cells.where(F.col("value").isNotNull()).groupBy("feature", "value")
                     .agg(F.sum(F.col("p") - F.col("click")).alias("g"), F.count(F.lit(1)).alias("m")))
        per_slot = per_value.join(slots.select("feature", "value", "slot", "weight"), ["feature", "value"])
        n = float(n_rows)
        s2 = F.col("m") * (n - F.col("m")) / (n * (n - 1))
        grads = per_slot.select((F.col("g") / n + lam * s2 * F.col("weight")).alias("grad"),
                                (s2 * F.col("weight") * F.col("weight")).alias("pen"),
                                (s2 > 0).alias("free"))
        slot_stats = grads.agg(F.max(F.when(F.col("free"), F.abs("grad"))).alias("gmax"),
                               F.sum("pen").alias("pen")).first()
        base = scored.agg(F.avg(log_loss_term(F.col("click").cast("double"), F.col("p"))).alias("ll"),
                          F.avg(resid).alias("g0")).first()
    finally:
        scored.unpersist()
    objective = float(base["ll"]) + lam / 2 * float(slot_stats["pen"] or 0.0)
    gmax = max(abs(float(base["g0"])), float(slot_stats["gmax"] or 0.0))
    return spark.createDataFrame([(objective, gmax, int(fitted.encoder.width), int(n_rows))],
                                 "objective double, max_abs_gradient double, slots bigint, rows bigint")


def feature_importance_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five values with the largest absolute weight in each feature block."""
    w = logistic_fit(spark, tables_dir).where(F.col("slot").isNotNull())
    order = Window.partitionBy("feature").orderBy(F.abs("weight").desc(), F.col("value").asc())
    return (w.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 5)
            .select("feature", F.col("rank").cast("int"), "value", "weight"))


def _distinct_scores(t: Tables, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["id"]
    return _request_scores(t, distinct_requests(t.requests), keep)


def top_scored_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred distinct request ids with the highest click probability."""
    t = Tables(spark, tables_dir)
    s = _distinct_scores(t).select("id", F.col("probability").alias("click"))
    # orderBy + limit plans as a per-partition top-k and a merge of those.
    top = s.orderBy(F.col("click").desc(), F.col("id").asc()).limit(100)
    order = Window.orderBy(F.col("click").desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "id", "click")


def expected_clicks_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected clicks (sum of probabilities) of the distinct requests per site."""
    t = Tables(spark, tables_dir)
    s = _distinct_scores(t, ["id", "site_id"])
    return (s.groupBy("site_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                 F.sum("probability").alias("expected_clicks"), F.max("probability").alias("max_probability"))
            .select("site_id", "requests", "expected_clicks",
                    (F.col("expected_clicks") / F.col("requests")).alias("mean_probability"), "max_probability"))


QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the request click probabilities (one sketch pass)."""
    t = Tables(spark, tables_dir)
    s = _request_scores(t)
    agg = s.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                F.percentile_approx("probability", QUANTILES, 10000).alias("v"))
    qs = spark.createDataFrame([(i, q) for i, q in enumerate(QUANTILES)], "i int, q double")
    return (qs.withColumn("one", F.lit(1)).join(F.broadcast(agg.withColumn("one", F.lit(1))), "one")
            .select("q", "n", F.get(F.col("v"), F.col("i")).alias("value")))


def score_drift_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and highest request click probability per request hour."""
    t = Tables(spark, tables_dir)
    s = _request_scores(t, keep=["id", "hour"])
    return s.groupBy("hour").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                 F.avg("probability").alias("mean_click"),
                                 F.max("probability").alias("max_click"))


def score_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct request: its probability and the feature value that raises it most."""
    t = Tables(spark, tables_dir)
    r = t.roles
    fitted = reference_model(t)
    req = distinct_requests(t.requests)
    scores = fitted.score(req, ["id"]).select("id", F.col("probability").alias("click"))
    enc = fitted.encoder
    weights = weights_frame(spark, enc, fitted.model).where(F.col("slot").isNotNull())
    blocks = spark.createDataFrame([(f, i) for i, f in enumerate(r.features)], "feature string, block int")
    cells = feature_cells(req, r.features, r.types, keep=["id"]).join(F.broadcast(blocks), "feature")
    # Slots within a block follow the vocabulary order, so the first ones hold the most frequent values.
    offsets = enc.offsets()
    hot = spark.createDataFrame([(f, v) for s, f, v in enc.slot_rows() if s - offsets[f] < HOT_VALUES_PER_FEATURE],
                                "feature string, value string")
    contrib = (lookup_values(cells, weights.select("feature", "value", "weight"), enc.width, hot)
               .withColumn("c", F.coalesce(F.col("weight"), F.lit(0.0))))
    best = contrib.groupBy("id").agg(F.max_by(F.struct("feature", "value", "c"),
                                              F.struct(F.col("c"), (-F.col("block")).alias("nb"))).alias("b"))
    return (scores.join(best, "id")
            .select("id", "click", F.col("b.feature").alias("top_feature"), F.col("b.value").alias("top_value"),
                    F.col("b.c").alias("top_weight")))


def best_model_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages of the selected model and their settings."""
    t = Tables(spark, tables_dir)
    return spark.createDataFrame(stage_params(reference_settings(t)),
                                 "stage_no int, stage string, param string, value string")


def kfold_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labeled training row with its hashed fold (0, 1 or 2)."""
    t = Tables(spark, tables_dir)
    return training_rows(t.impressions).select("id", "click", fold_of(F.col("id"), 3).alias("fold"))


def fold_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clicks and click rate per hashed fold."""
    folds = kfold_split(spark, tables_dir)
    agg = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"), F.sum("click").alias("clicks"))
    all_folds = spark.range(3).select(F.col("id").cast("int").alias("fold"))
    return (all_folds.join(agg, "fold", "left")
            .select("fold", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
                    F.when(F.col("rows") > 0, F.col("clicks") / F.col("rows")).alias("click_rate")))


def run_train_only_job(spark: SparkSession, tables_dir: str, result_path: str, unseen_path: str) -> None:
    """Score all requests with a model and vocabulary of training rows only, and report the values it never saw.

    Overwrites ``result_path`` (id, click, unseen) and ``unseen_path`` (feature,
    value, n: request rows that hold the value). Unseen values activate no slot.
    """
    t = Tables(spark, tables_dir)
    r = t.roles
    train = training_rows(t.impressions)
    enc = fit_encoder(train.select(*r.features), r.features, r.types)
    fitted = fit_click_model(enc, train, reference_settings(t))
    known = value_counts(train, r.features, r.types)
    (value_counts(t.requests, r.features, r.types).join(known, ["feature", "value"], "left_anti")
     .write.mode("overwrite").parquet(unseen_path))
    req = enc.with_unseen_count(t.requests.select("id", *r.features))
    (fitted.score(req, ["id", "unseen"]).select("id", F.col("probability").alias("click"), "unseen")
     .write.mode("overwrite").parquet(result_path))


def ctr_job_train_only_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click probability of each request and its number of values that no training row holds."""
    base = new_work_dir(spark, "train-only")
    run_train_only_job(spark, tables_dir, f"{base}/scores", f"{base}/unseen")
    return spark.read.parquet(f"{base}/scores")
