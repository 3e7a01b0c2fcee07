"""Data-quality and profiling reports of the labeled and unlabeled inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.hours import day_of, is_valid_hour
from clickcast.functions.text import value_text
from clickcast.operators.metrics import auc_by_group
from clickcast.operators.model import training_rows
from clickcast.operators.profiling import (column_value_counts, distinct_rows, duplicate_ids,
                                           frequent_values, hourly_ctr, top_value)
from clickcast.plans.sql_text import cells
from clickcast.schema import FEATURES, LABELED_COLUMNS
from clickcast.sources.tables import Tables

# Reference SQL (DuckDB, tables as views under their names) stating the
# expected results of the reports below.
DISTINCT_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM ad_impressions"

REPEATED_IDS_SQL = """WITH t AS (
  SELECT 'impressions' AS source, a.id, a.copies, b.variants
  FROM (SELECT id, COUNT(*) AS copies FROM ad_impressions GROUP BY id) a
  JOIN (SELECT id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM ad_impressions) GROUP BY id) b ON a.id = b.id
  UNION ALL
  SELECT 'requests', a.id, a.copies, b.variants
  FROM (SELECT id, COUNT(*) AS copies FROM ad_requests GROUP BY id) a
  JOIN (SELECT id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM ad_requests) GROUP BY id) b ON a.id = b.id)
SELECT source, id, CAST(copies AS BIGINT) AS copies, variants = 1 AS identical FROM t WHERE copies >= 2"""

HOURLY_CTR_SQL = """WITH d AS (SELECT DISTINCT * FROM ad_impressions)
SELECT hour, CAST(COUNT(*) AS BIGINT) AS impressions, CAST(COUNT(click) AS BIGINT) AS labeled,
       CAST(SUM(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CASE WHEN COUNT(click) > 0 THEN SUM(CASE WHEN click = 1 THEN 1 ELSE 0 END) / COUNT(click) END AS ctr
FROM d GROUP BY hour"""

FEATURE_VALUE_CTR_SQL = f"""WITH d AS (SELECT DISTINCT * FROM ad_impressions WHERE click IN (0, 1)),
c AS ({cells('d', 'click')})
SELECT feature, value, CAST(COUNT(*) AS BIGINT) AS impressions, CAST(SUM(click) AS BIGINT) AS clicks,
       SUM(click) / COUNT(*) AS ctr
FROM c GROUP BY feature, value"""

_PROFILED = [n for n, _ in LABELED_COLUMNS if n != "id"]

COLUMN_PROFILE_SQL = f"""WITH n AS (SELECT COUNT(*) AS rows FROM ad_impressions),
c AS ({cells('ad_impressions', columns=_PROFILED)}),
nulls AS (SELECT feature, SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nulls FROM c GROUP BY feature),
counts AS (SELECT feature, value, COUNT(*) AS k FROM c WHERE value IS NOT NULL GROUP BY feature, value),
top AS (SELECT feature, value, k, row_number() OVER (PARTITION BY feature ORDER BY k DESC, value) AS r FROM counts),
dist AS (SELECT feature, COUNT(*) AS d FROM counts GROUP BY feature)
SELECT x.feature AS column_name, CAST(n.rows AS BIGINT) AS rows, CAST(x.nulls AS BIGINT) AS nulls,
       CAST(COALESCE(dist.d, 0) AS BIGINT) AS "distinct", top.value AS top_value, CAST(top.k AS BIGINT) AS top_rows,
       COALESCE(top.k / n.rows, 0.0) AS top_share
FROM nulls x CROSS JOIN n LEFT JOIN dist ON x.feature = dist.feature
LEFT JOIN top ON x.feature = top.feature AND top.r = 1"""

DAILY_LABEL_BALANCE_SQL = """WITH r AS (SELECT *, CAST(floor(hour / 100) AS INTEGER) AS day FROM ad_impressions),
d AS (SELECT day, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY day),
a AS (SELECT day, COUNT(*) AS rows, SUM(CASE WHEN click = 1 THEN 1 ELSE 0 END) AS clicks,
             SUM(CASE WHEN click = 0 THEN 1 ELSE 0 END) AS non_clicks,
             SUM(CASE WHEN click IS NULL THEN 1 ELSE 0 END) AS lost_labels,
             SUM(CASE WHEN click IS NOT NULL AND click NOT IN (0, 1) THEN 1 ELSE 0 END) AS other_labels
      FROM r GROUP BY day)
SELECT a.day, CAST(a.rows AS BIGINT) AS rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(a.clicks AS BIGINT) AS clicks, CAST(a.non_clicks AS BIGINT) AS non_clicks,
       CAST(a.lost_labels AS BIGINT) AS lost_labels, CAST(a.other_labels AS BIGINT) AS other_labels,
       CASE WHEN a.clicks + a.non_clicks > 0 THEN a.clicks / (a.clicks + a.non_clicks) END AS click_share
FROM a JOIN d ON a.day IS NOT DISTINCT FROM d.day"""


def _checks_sql(table: str, labeled: bool) -> str:
    valid_hour = ("try(make_timestamp(2000 + CAST(floor(hour / 1000000) AS BIGINT), "
                  "CAST(floor(hour / 10000) AS BIGINT) % 100, CAST(floor(hour / 100) AS BIGINT) % 100, "
                  "hour % 100, 0, 0)) IS NOT NULL AND hour >= 0 AND hour % 100 <= 23")
    checks = [("id_null", "id IS NULL"),
              ("id_not_decimal", "id IS NOT NULL AND NOT regexp_full_match(id, '[0-9]{1,20}')"),
              ("hour_null", "hour IS NULL"),
              ("hour_invalid", f"hour IS NOT NULL AND NOT ({valid_hour})")]
    if labeled:
        checks += [("click_null", "click IS NULL"),
                   ("click_not_binary", "click IS NOT NULL AND click NOT IN (0, 1)")]
    parts = [f"SELECT '{table}' AS table_name, '{name}' AS \"check\", "
             f"CAST(SUM(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT) AS failing, "
             f"SUM(CASE WHEN {cond} THEN 1 ELSE 0 END) / COUNT(*) AS share FROM {table}"
             for name, cond in checks]
    parts.append(f"SELECT '{table}', 'id_repeated', CAST(COALESCE(SUM(c), 0) AS BIGINT), "
                 f"COALESCE(SUM(c), 0) / (SELECT COUNT(*) FROM {table}) "
                 f"FROM (SELECT id, COUNT(*) AS c FROM {table} GROUP BY id HAVING COUNT(*) > 1)")
    return "\nUNION ALL\n".join(parts)


INPUT_CHECKS_SQL = _checks_sql("ad_impressions", True) + "\nUNION ALL\n" + _checks_sql("ad_requests", False)

_INT_FEATURES = [f for f in FEATURES if dict(LABELED_COLUMNS)[f] == "int"]

INT_FEATURE_AUC_SQL = "\nUNION ALL\n".join(f"""SELECT feature, CAST(SUM(pos + neg) AS BIGINT) AS n,
  CAST(SUM(pos) AS BIGINT) AS positives,
  CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
       THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
FROM (SELECT '{f}' AS feature, pos, neg,
             COALESCE(SUM(neg) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM (SELECT {f} AS v, SUM(click) AS pos, SUM(1 - click) AS neg FROM ad_impressions
            WHERE click IN (0, 1) AND {f} IS NOT NULL GROUP BY {f})) GROUP BY feature""" for f in _INT_FEATURES)


def dedupe_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each replayed impression row."""
    return distinct_rows(Tables(spark, tables_dir).impressions)


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more rows of impressions or requests, and whether the copies agree."""
    t = Tables(spark, tables_dir)
    return duplicate_ids(t.impressions, "impressions").unionByName(duplicate_ids(t.requests, "requests"))


def ctr_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly impressions, labeled impressions, clicks and click-through rate (distinct rows)."""
    return hourly_ctr(Tables(spark, tables_dir).impressions)


def ctr_by_feature_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate of every value (null included) of every model feature."""
    t = Tables(spark, tables_dir)
    r = t.roles
    rows = distinct_rows(training_rows(t.impressions))
    wide = rows.select("click", *[value_text(f, r.types[f]) for f in r.features])
    cells = wide.unpivot(["click"], r.features, "feature", "value")
    return (cells.groupBy("feature", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("impressions"),
                 F.sum((F.col("click") == 1).cast("bigint")).alias("clicks"))
            .select("feature", "value", "impressions", "clicks",
                    (F.col("clicks") / F.col("impressions")).alias("ctr")))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input column except the id: nulls, distinct values and the most frequent value's share."""
    t = Tables(spark, tables_dir)
    r = t.roles
    cols = [n for n, _ in r.columns if n != r.key]
    imps = t.impressions
    totals = imps.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.sum(F.col(c).isNull().cast("bigint")).alias(c) for c in cols])
    nulls = totals.unpivot(["rows"], cols, "column_name", "nulls")
    counts = column_value_counts(imps, cols, r.types)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    top = top_value(counts, "column_name")
    return (nulls.join(distinct, "column_name", "left").join(top, "column_name", "left")
            .select("column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
                    F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
                    "top_value", F.col("top_rows").cast("bigint"),
                    F.coalesce(F.col("top_rows") / F.col("rows"), F.lit(0.0)).alias("top_share")))


def label_balance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, non-clicks, lost and other labels, and distinct rows."""
    imps = Tables(spark, tables_dir).impressions
    c = F.col("click")
    per_row = (imps.groupBy(*imps.columns).agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("day", day_of(F.col("hour"))))
    agg = per_row.groupBy("day").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(c == 1, F.col("copies")).otherwise(0)).alias("clicks"),
        F.sum(F.when(c == 0, F.col("copies")).otherwise(0)).alias("non_clicks"),
        F.sum(F.when(c.isNull(), F.col("copies")).otherwise(0)).alias("lost_labels"),
        F.sum(F.when(c.isNotNull() & ~c.isin(0, 1), F.col("copies")).otherwise(0)).alias("other_labels"))
    both = F.col("clicks") + F.col("non_clicks")
    return agg.select("day", *[F.col(x).cast("bigint").alias(x) for x in
                               ["rows", "distinct_rows", "clicks", "non_clicks", "lost_labels", "other_labels"]],
                      F.when(both > 0, F.col("clicks") / both).alias("click_share"))


def _checks(df: DataFrame, name: str, labeled: bool) -> DataFrame:
    ids = df.groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    repeated = ids.where(F.col("c") > 1).agg(F.sum("c").alias("id_repeated"))
    idc, hr = F.col("id"), F.col("hour")
    checks = {
        "id_null": idc.isNull(),
        "id_not_decimal": idc.isNotNull() & ~idc.rlike(r"^[0-9]{1,20}$"),
        "hour_null": hr.isNull(),
        "hour_invalid": hr.isNotNull() & ~is_valid_hour(hr),
    }
    if labeled:
        checks["click_null"] = F.col("click").isNull()
        checks["click_not_binary"] = F.col("click").isNotNull() & ~F.col("click").isin(0, 1)
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.sum(cond.cast("bigint")).alias(k) for k, cond in checks.items()])
    wide = (agg.withColumn("one", F.lit(1))
            .join(repeated.withColumn("one", F.lit(1)), "one", "left").drop("one"))
    names = list(checks) + ["id_repeated"]
    return (wide.select("rows", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in names])
            .unpivot(["rows"], names, "check", "failing")
            .select(F.lit(name).alias("table_name"), "check", "failing",
                    F.when(F.col("rows") > 0, F.col("failing") / F.col("rows")).alias("share")))


def input_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing-row counts of the checks the job needs before training."""
    t = Tables(spark, tables_dir)
    return _checks(t.impressions, "ad_impressions", True).unionByName(_checks(t.requests, "ad_requests", False))


def approx_distinct_devices_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions and approximate distinct devices and device networks per site (HyperLogLog++)."""
    imps = Tables(spark, tables_dir).impressions
    return imps.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("impressions"),
        F.approx_count_distinct("device_id", 0.01).cast("bigint").alias("devices"),
        F.approx_count_distinct("device_ip", 0.01).cast("bigint").alias("networks"))


def heavy_hitter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of every feature and unused column on at least 1% of the impressions."""
    t = Tables(spark, tables_dir)
    r = t.roles
    cols = [n for n, _ in r.columns if n in r.features or n in r.unused]
    return frequent_values(t.impressions, cols, r.types)


def feature_auc_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each integer feature's raw value as a click score."""
    t = Tables(spark, tables_dir)
    r = t.roles
    feats = r.int_features()
    rows = training_rows(t.impressions).select("click", *[F.col(f).cast("double") for f in feats])
    cells = rows.unpivot(["click"], feats, "feature", "score").where(F.col("score").isNotNull())
    out = auc_by_group(cells, "score", F.col("click") == 1, ["feature"], bucket_width=1.0)
    names = spark.createDataFrame([(f,) for f in feats], "feature string")
    return (names.join(out, "feature", "left")
            .select("feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), "auc"))
