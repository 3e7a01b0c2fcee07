"""Jobs that join requests to their late outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.hours import hour_start
from clickcast.operators.metrics import auc_summary, log_loss_term
from clickcast.operators.outcomes import conflicts, distinct_requests, final_outcomes, merge_reports, unlabeled
from clickcast.session import new_work_dir
from clickcast.sources.tables import Tables
from clickcast.plans.common import reference_model
from clickcast.streaming.versioned import BatchVersionedTable

# Reference SQL (DuckDB, tables as views under their names) stating the
# expected results of the reports below.
_FINAL_REPORT_CTE = """final AS (
  SELECT id, click, reported_at, feed FROM (
    SELECT id, click, reported_at, feed,
           row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, click DESC, feed) AS r
    FROM late_outcomes WHERE click IS NOT NULL) WHERE r = 1)"""

LABELED_REQUESTS_SQL = f"""WITH {_FINAL_REPORT_CTE},
req AS (SELECT DISTINCT * FROM ad_requests)
SELECT req.*, f.click, f.reported_at FROM req LEFT JOIN final f ON req.id = f.id"""

OUTCOME_CONFLICTS_SQL = """WITH r AS (SELECT DISTINCT id, click, reported_at, feed FROM late_outcomes WHERE click IS NOT NULL),
a AS (SELECT id, COUNT(*) AS reports, MIN(click) AS lo, MAX(click) AS hi, MAX(reported_at) AS final_at
      FROM r GROUP BY id),
first AS (SELECT id, click FROM (SELECT id, click,
            row_number() OVER (PARTITION BY id ORDER BY reported_at, click) AS k FROM r) WHERE k = 1),
last AS (SELECT r.id, MAX(r.click) AS fin, COUNT(DISTINCT r.click) AS kinds
         FROM r JOIN a ON r.id = a.id AND r.reported_at = a.final_at GROUP BY r.id)
SELECT a.id, CAST(a.reports AS BIGINT) AS reports, first.click AS first_click, last.fin AS final_click,
       a.final_at, last.kinds = 2 AS tie_conflict
FROM a JOIN first ON a.id = first.id JOIN last ON a.id = last.id WHERE a.lo <> a.hi"""

OUTCOME_COVERAGE_SQL = f"""WITH {_FINAL_REPORT_CTE},
req AS (SELECT DISTINCT id, hour FROM ad_requests),
req2 AS (SELECT id, hour, CASE WHEN hour >= 0 AND hour % 100 <= 23 THEN
           try(make_timestamptz(2000 + CAST(floor(hour / 1000000) AS BIGINT), CAST(floor(hour / 10000) AS BIGINT) % 100,
                                CAST(floor(hour / 100) AS BIGINT) % 100, hour % 100, 0, 0, 'UTC')) END AS start
         FROM req),
firsts AS (SELECT id, MIN(reported_at) AS first_at FROM late_outcomes WHERE click IS NOT NULL GROUP BY id)
SELECT q.hour, CAST(COUNT(*) AS BIGINT) AS requests, CAST(COUNT(f.click) AS BIGINT) AS with_outcome,
       CAST(SUM(CASE WHEN x.first_at IS NOT NULL AND q.start IS NOT NULL
                      AND x.first_at <= q.start + INTERVAL 24 HOURS THEN 1 ELSE 0 END) AS BIGINT) AS within_day,
       CAST(SUM(CASE WHEN f.click = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CASE WHEN COUNT(f.click) > 0 THEN SUM(CASE WHEN f.click = 1 THEN 1 ELSE 0 END) / COUNT(f.click) END
         AS realized_ctr
FROM req2 q LEFT JOIN final f ON q.id = f.id LEFT JOIN firsts x ON q.id = x.id GROUP BY q.hour"""


def merge_labeled_requests(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge all reports and new requests into the labeled request table (one row per request id).

    The table is replaced by a new version at each merge and read from the last
    complete one, so a stop midway loses nothing and a rerun repeats nothing.
    """
    t = Tables(spark, tables_dir)
    requests = unlabeled(t.requests)
    table = BatchVersionedTable(spark, table_path, requests.schema)
    last = (table.versions() or [-1])[-1]
    labeled = table.read_latest()
    labeled = labeled.unionByName(requests.join(labeled, "id", "left_anti")) if last >= 0 else requests
    table.write(merge_reports(labeled, t.outcomes), last + 1)
    return table.read_latest()


def outcome_label_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with the click and time of their latest outcome report."""
    return merge_labeled_requests(spark, tables_dir, new_work_dir(spark, "labeled-requests"))


def outcome_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose outcome reports disagree: corrections and same-instant conflicts."""
    return conflicts(Tables(spark, tables_dir).outcomes)


def outcome_coverage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request hour: requests with an outcome, with one within a day, and the realized rate."""
    t = Tables(spark, tables_dir)
    req = distinct_requests(t.requests.select("id", "hour")).withColumn("start", hour_start(F.col("hour")))
    fin = final_outcomes(t.outcomes).select("id", F.col("click").alias("outcome"))
    first = (t.outcomes.where(F.col("click").isNotNull())
             .groupBy("id").agg(F.min("reported_at").alias("first_at")))
    j = req.join(fin, "id", "left").join(first, "id", "left")
    within = (F.col("first_at").isNotNull() & F.col("start").isNotNull()
              & (F.col("first_at") <= F.col("start") + F.expr("INTERVAL 24 HOURS")))
    agg = j.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("outcome").alias("with_outcome"),
        F.sum(within.cast("bigint")).alias("within_day"),
        F.sum((F.col("outcome") == 1).cast("bigint")).alias("clicks"))
    return agg.select("hour", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ["requests", "with_outcome", "within_day", "clicks"]],
                      F.when(F.col("with_outcome") > 0, F.col("clicks") / F.col("with_outcome"))
                      .alias("realized_ctr"))


def outcome_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: report count, approximate delay quantiles (seconds) and the exact maximum."""
    t = Tables(spark, tables_dir)
    req = (distinct_requests(t.requests.select("id", "hour"))
           .select("id", hour_start(F.col("hour")).alias("start")).where(F.col("start").isNotNull()))
    rep = t.outcomes.dropDuplicates().join(req, "id")
    delay = (F.unix_micros("reported_at") - F.unix_micros("start")) / 1e6
    pct = F.percentile_approx(delay, [0.5, 0.9, 0.99], 10000)
    agg = rep.groupBy("feed").agg(F.count(F.lit(1)).cast("bigint").alias("reports"),
                                  pct.alias("q"), F.max(delay).alias("max_delay"))
    return agg.select("feed", "reports", F.col("q")[0].cast("double").alias("p50"),
                      F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"),
                      F.col("max_delay").cast("double"))


def _scored_distinct_requests(t: Tables) -> DataFrame:
    fitted = reference_model(t)
    return fitted.score(distinct_requests(t.requests), ["id"]).select("id", "probability")


def scored_outcome_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored request joined to its final outcome (requests without one are left out)."""
    t = Tables(spark, tables_dir)
    fin = final_outcomes(t.outcomes)
    return (_scored_distinct_requests(t).join(fin, "id")
            .select("id", "probability", F.col("click").alias("outcome"), "reported_at", "feed"))


def ctr_job_holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and log-loss of the request scores against the reported outcomes."""
    t = Tables(spark, tables_dir)
    j = _scored_distinct_requests(t).join(final_outcomes(t.outcomes).select("id", "click"), "id")
    j = j.persist()
    try:
        a = auc_summary(j, "probability", F.col("click") == 1)
        ll = j.agg(F.avg(log_loss_term(F.col("click").cast("double"), F.col("probability"))).alias("log_loss"))
        out = a.withColumn("one", F.lit(1)).join(F.broadcast(ll.withColumn("one", F.lit(1))), "one")
        rows = out.select("n", "positives", "auc", "log_loss").collect()
    finally:
        j.unpersist()
    return spark.createDataFrame(rows, "n bigint, positives bigint, auc double, log_loss double")
