"""Features from a device's past, and how far feature values drift between training and scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.operators.vocabulary import feature_cells
from clickcast.plans.sql_text import cells
from clickcast.sources.tables import Tables

# Reference SQL (DuckDB, tables as views under their names) stating the
# expected results of the reports below.
DEVICE_HISTORY_SQL = """WITH e AS (
  SELECT DISTINCT 'impressions' AS source, id, device_id, hour, click FROM ad_impressions
  UNION ALL SELECT DISTINCT 'requests', id, device_id, hour, NULL FROM ad_requests)
SELECT source, id,
       CASE WHEN known THEN COUNT(*) OVER past END AS prior_impressions,
       CASE WHEN known THEN COUNT(*) FILTER (click IN (0, 1)) OVER past END AS prior_labeled,
       CASE WHEN known THEN COUNT(*) FILTER (click = 1) OVER past END AS prior_clicks,
       CASE WHEN known THEN MAX(hour) OVER past END AS last_hour
FROM (SELECT *, device_id IS NOT NULL AND hour IS NOT NULL AS known FROM e)
WINDOW past AS (PARTITION BY known, device_id ORDER BY hour RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

FEATURE_DRIFT_SQL = f"""WITH c AS (
  SELECT feature, value, 1 / (SELECT COUNT(*) FROM ad_requests) AS r, 0.0 AS i FROM ({cells('ad_requests')})
  UNION ALL
  SELECT feature, value, 0.0, 1 / (SELECT COUNT(*) FROM ad_impressions) FROM ({cells('ad_impressions')})),
d AS (SELECT feature, value, round(SUM(r) - SUM(i), 12) AS moved FROM c GROUP BY feature, value)
SELECT feature, SUM(abs(moved)) / 2 AS distance,
       arg_max(value, (moved, -place)) FILTER (value IS NOT NULL) AS risen_value,
       MAX(moved) FILTER (value IS NOT NULL) AS rise
FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS place FROM d) GROUP BY feature"""


def device_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exposure's earlier exposures, labels and clicks on the same device, and the last hour before it.

    Exposures are counted per device and hour first, so the running totals
    sort hours, not exposures, however busy a device is. Exposures of the same
    hour don't count; without a device or an hour all four columns are null.
    """
    t = Tables(spark, tables_dir)
    columns = ["source", "id", "device_id", "hour", "click"]
    shown = t.impressions.withColumn("source", F.lit("impressions")).select(*columns).dropDuplicates(["id"])
    asked = (t.requests.withColumn("source", F.lit("requests")).withColumn("click", F.lit(None).cast("int"))
             .select(*columns).dropDuplicates(["id"]))
    exposures = shown.unionByName(asked)
    hourly = (exposures.where("device_id IS NOT NULL AND hour IS NOT NULL").groupBy("device_id", "hour")
              .agg(F.count("*").alias("n"), F.count_if(F.col("click").isin(0, 1)).alias("labeled"),
                   F.count_if(F.col("click") == 1).alias("clicks")))
    device = Window.partitionBy("device_id").orderBy("hour")
    past = device.rowsBetween(Window.unboundedPreceding, -1)
    history = hourly.select("device_id", "hour", *[
        F.coalesce(F.sum(c).over(past), F.lit(0)).alias(name) for c, name in
        (("n", "prior_impressions"), ("labeled", "prior_labeled"), ("clicks", "prior_clicks"))],
        F.lag("hour").over(device).alias("last_hour"))
    return exposures.join(history, ["device_id", "hour"], "left").select(
        "source", "id", "prior_impressions", "prior_labeled", "prior_clicks", "last_hour")


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's mix of values in the requests is from the impressions, and the value that grew most."""
    t = Tables(spark, tables_dir)
    features, types = t.roles.features, t.roles.types
    asked, shown = t.requests.count(), t.impressions.count()
    both = (feature_cells(t.requests, features, types).withColumn("asked", F.lit(1))
            .unionByName(feature_cells(t.impressions, features, types).withColumn("asked", F.lit(0))))
    counts = both.groupBy("feature", "value").agg(F.sum("asked").alias("asked"), F.sum(1 - F.col("asked")).alias("shown"))
    # Differences of shares over a common denominator are whole numbers, so ties are exact.
    whole = "decimal(19,0)"
    moved = (F.col("asked").cast(whole) * F.lit(max(shown, 1)).cast(whole)
             - F.col("shown").cast(whole) * F.lit(max(asked, 1)).cast(whole)).cast("decimal(38,0)")
    steps = (counts.select("feature", "value", moved.alias("moved")).groupBy("feature", "moved")
             .agg(F.min("value").alias("value"), F.sum(F.abs("moved").cast("double")).alias("size")))
    unit = float(max(shown, 1)) * max(asked, 1)
    rise = F.when(F.col("value").isNotNull(), F.col("moved"))
    found = steps.groupBy("feature").agg((F.sum("size") / (2 * unit)).alias("distance"),
                                         F.max_by("value", rise).alias("risen_value"),
                                         (F.max(rise).cast("double") / unit).alias("rise"))
    return (spark.createDataFrame([(f,) for f in features], "feature string").join(found, "feature", "left")
            .select("feature", F.coalesce("distance", F.lit(0.0)).alias("distance"), "risen_value", "rise"))
