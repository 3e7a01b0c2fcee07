"""Model-quality metrics as distributed aggregations.

ROC AUC is computed exactly (ties count half) without a global sort:
scores are first aggregated to one row per distinct score, then split into
coarse buckets of the score range. A window over the few bucket totals
gives the counts below each bucket, and a window inside each bucket gives
the counts below each score, so no task holds more than one bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the coarse score buckets for probabilities: 2^-16 of [0, 1].
PROBABILITY_BUCKET = 1.0 / 65536

EPS = 1e-15


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))


def log_loss_term(y: Column, p: Column) -> Column:
    """Per-row log-loss with p clipped to [1e-15, 1-1e-15]."""
    pc = clipped(p)
    return -(y * F.log(pc) + (1 - y) * F.log(1 - pc))


def score_ranks(df: DataFrame, score: str, positive: Column, groups: list[str] | None = None,
                bucket_width: float = PROBABILITY_BUCKET) -> DataFrame:
    """One row per (groups, distinct score) with the counts a rank statistic needs.

    Columns: groups..., score, pos, neg (rows at this score), pos_below,
    neg_below (rows with a lower score), P, N (group totals).
    """
    g = list(groups or [])
    s = (df.select(*g, F.col(score).alias("score"), positive.cast("int").alias("y"))
         .where(F.col("score").isNotNull())
         .groupBy(*g, "score")
         .agg(F.sum("y").cast("bigint").alias("pos"),
              F.sum(1 - F.col("y")).cast("bigint").alias("neg"))
         .withColumn("bucket", F.floor(F.col("score") / F.lit(bucket_width))))
    b = s.groupBy(*g, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    before = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    b = b.select(*g, "bucket",
                 F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("pos_before"),
                 F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("neg_before"),
                 F.sum("bpos").over(whole).alias("P"),
                 F.sum("bneg").over(whole).alias("N"))
    inside = Window.partitionBy(*g, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    s = s.select(*g, "bucket", "score", "pos", "neg",
                 F.coalesce(F.sum("pos").over(inside), F.lit(0)).alias("pos_in"),
                 F.coalesce(F.sum("neg").over(inside), F.lit(0)).alias("neg_in"))
    return (s.join(b, [*g, "bucket"])
            .select(*g, "score", "pos", "neg",
                    (F.col("pos_before") + F.col("pos_in")).alias("pos_below"),
                    (F.col("neg_before") + F.col("neg_in")).alias("neg_below"),
                    "P", "N"))


def auc_by_group(df: DataFrame, score: str, positive: Column, groups: list[str] | None = None,
                 bucket_width: float = PROBABILITY_BUCKET) -> DataFrame:
    """``groups..., n, positives, auc``: exact ROC AUC with ties counting half.

    auc is null when a group lacks either class. Groups with no rows do not appear.
    """
    g = list(groups or [])
    r = score_ranks(df, score, positive, g, bucket_width)
    agg = r.groupBy(*g).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("num"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(
        *g, (F.col("P") + F.col("N")).cast("bigint").alias("n"), F.col("P").cast("bigint").alias("positives"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P") * F.col("N")))
        .alias("auc"))


def auc_summary(df: DataFrame, score: str, positive: Column, bucket_width: float = PROBABILITY_BUCKET) -> DataFrame:
    """One row ``n, positives, auc`` over all rows, also when there are none."""
    totals = df.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                    F.coalesce(F.sum(positive.cast("int")), F.lit(0)).cast("bigint").alias("positives"))
    a = auc_by_group(df, score, positive, bucket_width=bucket_width).select(F.lit(1).alias("k"), "auc")
    out = totals.withColumn("k", F.lit(1)).join(a, "k", "left").drop("k")
    return out.select("n", "positives", F.when((F.col("positives") > 0) & (F.col("positives") < F.col("n")),
                                               F.col("auc")).alias("auc"))


def binned_auc(df: DataFrame, score: str, positive: Column, bins: int = 1000) -> DataFrame:
    """``n, positives, auc`` from scores grouped into at most ``bins`` bins of about equally many rows.

    One aggregation to at most ``bins`` rows, then a rank statistic over the
    bins with pairs in the same bin counting half. Bin edges are approximate
    quantiles, so scores crowded near zero are still told apart. Meant for very
    large validation sets, where the exact form's per-score table is large.
    """
    shares = [i / bins for i in range(1, bins)]
    edges = df.agg(F.percentile_approx(score, shares, 10 * bins)).first()[0] or []
    splits = [-float("inf"), *sorted(set(edges)), float("inf")]
    rows = df.select(F.col(score).alias("score"), positive.alias("y")).where(F.col("score").isNotNull())
    if len(splits) > 2:
        binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(rows)
    else:
        binned = rows.withColumn("bin", F.lit(0.0))
    return auc_summary(binned, "bin", F.col("y"), bucket_width=float(bins))


def log_loss_summary(df: DataFrame, label: Column, p: str) -> DataFrame:
    """One row ``n, log_loss`` (log_loss null when there are no rows)."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                  F.avg(log_loss_term(label.cast("double"), F.col(p))).alias("log_loss"))


def auc_confidence(df: DataFrame, score: str, positive: Column, z: float = 1.959964) -> DataFrame:
    """``positives, negatives, auc, se, lower, upper`` (DeLong's variance of the AUC).

    v_i of a positive is the share of negatives it outranks (ties half), u_j
    of a negative the share of positives above it. se = sqrt(var(v)/m + var(u)/k)
    with sample variances.
    """
    r = score_ranks(df, score, positive)
    m, k = F.col("P"), F.col("N")
    v = (F.col("neg_below") + F.col("neg") / 2.0) / k
    u = (m - F.col("pos_below") - F.col("pos") + F.col("pos") / 2.0) / m
    agg = r.agg(F.sum(F.col("pos") * v).alias("sv"), F.sum(F.col("pos") * v * v).alias("svv"),
                F.sum(F.col("neg") * u).alias("su"), F.sum(F.col("neg") * u * u).alias("suu"),
                F.first("P").alias("m"), F.first("N").alias("k"))
    totals = df.agg(F.coalesce(F.sum(positive.cast("int")), F.lit(0)).cast("bigint").alias("positives"),
                    F.count(F.lit(1)).cast("bigint").alias("rows"))
    j = totals.withColumn("one", F.lit(1)).join(F.broadcast(agg.withColumn("one", F.lit(1))), "one")
    m, k = F.col("positives").cast("double"), (F.col("rows") - F.col("positives")).cast("double")
    auc = F.col("sv") / m
    var_v = (F.col("svv") - m * auc * auc) / (m - 1)
    mean_u = F.col("su") / k
    var_u = (F.col("suu") - k * mean_u * mean_u) / (k - 1)
    se = F.sqrt(F.greatest(var_v, F.lit(0.0)) / m + F.greatest(var_u, F.lit(0.0)) / k)
    ok = (m >= 2) & (k >= 2)
    return j.select(F.col("positives"), (F.col("rows") - F.col("positives")).alias("negatives"),
                    F.when(ok, auc).alias("auc"), F.when(ok, se).alias("se"),
                    F.when(ok, auc - z * se).alias("lower"), F.when(ok, auc + z * se).alias("upper"))
