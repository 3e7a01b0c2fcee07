"""Reports on the categorical encoding: vocabulary, indices, slots and layout.

Each function reads a data folder (``ad_impressions``, ``ad_requests`` and
``column_roles``) and returns a DataFrame; the vocabulary is always fitted
on training and scoring rows together, as the job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcast.functions.text import normal_form
from clickcast.operators.encoder import DEFAULT_MAX_VALUES, active_slots
from clickcast.operators.model import training_rows
from clickcast.operators.vocabulary import (VocabularyTooLarge, check_vocabulary_size, feature_cells, hot_values,
                                            joined_slots, layout_frame, lookup_values, number_values, slot_table,
                                            value_counts, vocabulary)
from clickcast.plans.common import feature_corpus, shared_encoder
from clickcast.plans.sql_text import FEATURE_LIST, VOCABULARY_CTE, cells
from clickcast.session import written
from clickcast.sources.tables import Tables

# Reference SQL (DuckDB, tables as views under their names) stating the
# expected results of the reports below.
FEATURE_COLUMNS_SQL = f"SELECT {FEATURE_LIST} FROM ad_impressions"

CORPUS_WITH_SOURCE_SQL = (f"SELECT 'impressions' AS source, {FEATURE_LIST} FROM ad_impressions "
                          f"UNION ALL SELECT 'requests' AS source, {FEATURE_LIST} FROM ad_requests")

VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT feature, value, n, idx FROM vocab"

IMPRESSION_INDEX_SQL = f"""WITH {VOCABULARY_CTE},
imp AS ({cells('ad_impressions', 'id')})
SELECT i.id, i.feature, v.idx FROM imp i LEFT JOIN vocab v ON i.feature = v.feature AND i.value = v.value"""

UNSEEN_REQUEST_VALUES_SQL = f"""WITH req AS ({cells('ad_requests')}),
seen AS (SELECT DISTINCT feature, value FROM ({cells('ad_impressions')}) WHERE value IS NOT NULL)
SELECT r.feature, r.value, COUNT(*) AS n FROM req r
WHERE r.value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.feature = r.feature AND s.value = r.value)
GROUP BY r.feature, r.value"""

ONE_HOT_SLOTS_SQL = f"""WITH {VOCABULARY_CTE},
imp AS ({cells('ad_impressions', 'id')})
SELECT i.id, i.feature, CAST(CASE WHEN v.idx < o.k - 1 THEN v.idx END AS INTEGER) AS slot,
       CAST(o.width AS INTEGER) AS width
FROM imp i JOIN offsets o ON i.feature = o.feature
LEFT JOIN vocab v ON i.feature = v.feature AND i.value = v.value"""

FEATURE_LAYOUT_SQL = f"""WITH {VOCABULARY_CTE},
nulls AS (SELECT feature, CAST(SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls
          FROM cells GROUP BY feature),
dropped AS (SELECT v.feature, v.value FROM vocab v JOIN sizes s ON v.feature = s.feature WHERE v.idx = s.k - 1)
SELECT o.feature, CAST(o.block AS INTEGER) AS block, CAST(o.k AS BIGINT) AS "values",
       CAST(o.width AS BIGINT) AS width, CAST(o.off AS BIGINT) AS "offset", n.nulls,
       d.value AS dropped_value
FROM offsets o JOIN nulls n ON o.feature = n.feature LEFT JOIN dropped d ON o.feature = d.feature"""

CLASS_LABELS_SQL = """WITH rows AS (SELECT id, click FROM ad_impressions WHERE click IS NOT NULL),
classes AS (SELECT click, COUNT(*) AS n FROM rows GROUP BY click),
ranked AS (SELECT click, CAST(row_number() OVER (ORDER BY n DESC, CAST(click AS VARCHAR)) - 1 AS DOUBLE) AS fl
           FROM classes)
SELECT r.id, r.click, k.fl AS freq_label, CASE WHEN r.click = 1 THEN 1.0 ELSE 0.0 END AS label
FROM rows r JOIN ranked k ON r.click = k.click"""

SLOT_SCALES_SQL = f"""WITH {VOCABULARY_CTE},
slots AS (SELECT v.feature, v.value, CAST(o.off + v.idx AS INTEGER) AS slot
          FROM vocab v JOIN offsets o ON v.feature = o.feature WHERE v.idx < o.k - 1),
train AS (SELECT * FROM ad_impressions WHERE click IN (0, 1)),
n AS (SELECT COUNT(*) AS rows FROM train),
act AS (SELECT feature, value, COUNT(*) AS m FROM ({cells('train')}) WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT s.slot, s.feature, s.value, CAST(COALESCE(a.m, 0) AS BIGINT) AS active,
       COALESCE(a.m, 0) / n.rows AS mean,
       sqrt(COALESCE(a.m, 0) * (n.rows - COALESCE(a.m, 0)) / (n.rows * (n.rows - 1.0))) AS std
FROM slots s CROSS JOIN n LEFT JOIN act a ON s.feature = a.feature AND s.value = a.value"""

ASSEMBLED_SLOTS_SQL = f"""WITH {VOCABULARY_CTE},
rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ad_impressions),
active AS (SELECT c.row_no, o.off + v.idx AS slot FROM ({cells('rows', 'row_no')}) c
           JOIN vocab v ON c.feature = v.feature AND c.value = v.value
           JOIN offsets o ON c.feature = o.feature WHERE v.idx < o.k - 1),
lists AS (SELECT row_no, list(CAST(slot AS INTEGER) ORDER BY slot) AS slots FROM active GROUP BY row_no)
SELECT r.id, r.click, COALESCE(l.slots, []) AS slots, CAST((SELECT SUM(width) FROM offsets) AS INTEGER) AS size
FROM rows r LEFT JOIN lists l ON r.row_no = l.row_no"""


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 feature columns of the labeled impressions, in the model's order."""
    t = Tables(spark, tables_dir)
    return t.impressions.select(*t.roles.table_features())


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary corpus: feature columns of impressions then requests, repeats kept."""
    t = Tables(spark, tables_dir)
    f = t.roles.table_features()
    return (t.impressions.select(F.lit("impressions").alias("source"), *f)
            .unionByName(t.requests.select(F.lit("requests").alias("source"), *f)))


def _corpus(t: Tables) -> DataFrame:
    return feature_corpus(t.roles, t.impressions, t.requests)


def vocabulary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feature, value, n, idx`` over training and scoring rows."""
    t = Tables(spark, tables_dir)
    return vocabulary(_corpus(t), t.roles.features, t.roles.types)


def _sized_vocabulary(t: Tables):
    """The numbered vocabulary and its per-feature sizes from one pass over the corpus.

    The value counts are written once, so the size check and the numbering
    read them instead of scanning the corpus twice.
    """
    counts = written(value_counts(_corpus(t), t.roles.features, t.roles.types))
    sizes = check_vocabulary_size(counts, None)
    return number_values(counts), sizes


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, feature, idx`` for every impression row and feature (idx null for a null cell)."""
    t = Tables(spark, tables_dir)
    vocab, sizes = _sized_vocabulary(t)
    cells = feature_cells(t.impressions, t.roles.features, t.roles.types, keep=["id"])
    return (lookup_values(cells, vocab.select("feature", "value", "idx"), sum(sizes.values()), hot_values(vocab))
            .select("id", "feature", "idx"))


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request values absent from the training vocabulary, with request row counts."""
    t = Tables(spark, tables_dir)
    r = t.roles
    seen = value_counts(t.impressions, r.features, r.types).select("feature", "value")
    return (value_counts(t.requests, r.features, r.types)
            .join(seen, ["feature", "value"], "left_anti")
            .select("feature", "value", F.col("n").cast("bigint")))


def unseen_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request hour and feature, the share of requests whose value never occurs in the training rows.

    Cells are counted per value before they meet the vocabulary, so a frequent
    value costs one row per hour. A rising share says that a refit is due.
    """
    t = Tables(spark, tables_dir)
    r = t.roles
    seen = value_counts(t.impressions, r.features, r.types).select("feature", "value", F.lit(True).alias("seen"))
    cells = (feature_cells(t.requests, r.features, r.types, keep=["hour"])
             .groupBy("hour", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    unseen = F.sum(F.when(F.col("value").isNotNull() & F.col("seen").isNull(), F.col("n")).otherwise(0))
    return (cells.join(seen, ["feature", "value"], "left").groupBy("hour", "feature")
            .agg(F.sum("n").alias("requests"), unseen.alias("unseen"))
            .withColumn("share", F.col("unseen") / F.col("requests")))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, feature, slot, width``: slot within the feature's block, null for the last value and null."""
    t = Tables(spark, tables_dir)
    vocab, sizes = _sized_vocabulary(t)
    layout = layout_frame(spark, sizes, t.roles.features)
    cells = feature_cells(t.impressions, t.roles.features, t.roles.types, keep=["id"])
    j = (lookup_values(cells, vocab.select("feature", "value", "idx"), sum(sizes.values()), hot_values(vocab))
         .join(F.broadcast(layout.select("feature", "k", "width")), "feature"))
    return j.select("id", "feature",
                    F.when(F.col("idx") < F.col("k") - 1, F.col("idx")).cast("int").alias("slot"),
                    F.col("width").cast("int").alias("width"))


def encoded_rows(t: Tables, rows: DataFrame, keep: list[str], max_values: int = DEFAULT_MAX_VALUES) -> DataFrame:
    """``keep..., slots, size``: the active slots of ``rows`` in the space that both tables share.

    A vocabulary of up to ``max_values`` for each feature is held by the
    encoder, which needs no shuffle; a larger one stays distributed and is joined.
    """
    r = t.roles
    try:
        encoder = shared_encoder(t, max_values)
    except VocabularyTooLarge:
        vocab, sizes = _sized_vocabulary(t)
        slots, width = joined_slots(rows, keep, vocab, sizes, r.features, r.types), sum(max(k - 1, 0) for k in sizes.values())
    else:
        slots = encoder.transform(rows.select(*keep, *r.features)).select(*keep, active_slots().alias("slots"))
        width = encoder.width
    return slots.withColumn("size", F.lit(width).cast("int"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, click, slots, size``: active slots of each impression's assembled vector."""
    t = Tables(spark, tables_dir)
    return encoded_rows(t, t.impressions, ["id", "click"])


def shared_feature_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and scoring rows encoded by one encoder: ``source, id, click, slots``."""
    t = Tables(spark, tables_dir)
    f = t.roles.features
    rows = (t.impressions.select(F.lit("train").alias("source"), "id", "click", *f)
            .unionByName(t.requests.select(F.lit("score").alias("source"), "id",
                                           F.lit(None).cast("int").alias("click"), *f)))
    return encoded_rows(t, rows, ["source", "id", "click"]).drop("size")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, click, freq_label, label``: frequency-ordered class index next to the explicit label."""
    t = Tables(spark, tables_dir)
    rows = t.impressions.where(F.col("click").isNotNull()).select("id", "click")
    classes = rows.groupBy("click").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct outcome value: a window over this aggregate is tiny.
    order = Window.orderBy(F.col("n").desc(), F.col("click").cast("string").asc())
    classes = classes.select("click", (F.row_number().over(order) - 1).cast("double").alias("freq_label"))
    return (rows.join(F.broadcast(classes), "click")  # a row for each outcome
            .select("id", "click", "freq_label",
                    F.when(F.col("click") == 1, 1.0).otherwise(0.0).alias("label")))


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: K values, block width K-1, offset, null cells and the value without a slot."""
    t = Tables(spark, tables_dir)
    r = t.roles
    vocab, sizes = _sized_vocabulary(t)
    layout = layout_frame(spark, sizes, r.features, r.blocks)
    corpus = _corpus(t)
    nulls = corpus.agg(*[F.sum(F.col(f).isNull().cast("bigint")).alias(f) for f in r.features])
    nulls = nulls.unpivot([], r.features, "feature", "nulls")
    dropped = (vocab.join(layout.select("feature", "k"), "feature")
               .where(F.col("idx") == F.col("k") - 1)
               .select("feature", F.col("value").alias("dropped_value")))
    return (layout.join(nulls, "feature").join(dropped, "feature", "left")
            .select("feature", "block", F.col("k").alias("values"), "width", "offset",
                    F.col("nulls").cast("bigint"), "dropped_value"))


def standardization_scales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per slot: active training rows m, mean m/n and sample std sqrt(m(n-m)/(n(n-1)))."""
    t = Tables(spark, tables_dir)
    r = t.roles
    vocab, sizes = _sized_vocabulary(t)
    slots = slot_table(vocab, layout_frame(spark, sizes, r.features))
    train = training_rows(t.impressions)
    active = value_counts(train, r.features, r.types).withColumnRenamed("n", "active")
    n = train.agg(F.count(F.lit(1)).alias("rows"))
    j = (slots.join(active, ["feature", "value"], "left").withColumn("one", F.lit(1))
         .join(F.broadcast(n.withColumn("one", F.lit(1))), "one")
         .select("slot", "feature", "value",
                 F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"), "rows"))
    m, rows = F.col("active").cast("double"), F.col("rows").cast("double")
    return j.select("slot", "feature", "value", "active",
                    F.when(rows > 0, m / rows).alias("mean"),
                    F.when(rows > 1, F.sqrt(m * (rows - m) / (rows * (rows - 1)))).alias("std"))


def near_duplicate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String category values that differ only in case or surrounding white space."""
    t = Tables(spark, tables_dir)
    r = t.roles
    feats = r.string_features()
    counts = value_counts(feature_corpus(r, t.impressions, t.requests).select(*feats), feats, r.types)
    counts = counts.withColumn("normal", normal_form(F.col("value")))
    best = Window.partitionBy("feature", "normal").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rk", F.row_number().over(best))
    return (ranked.groupBy("feature", "normal")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"),
                 F.min(F.when(F.col("rk") == 1, F.col("value"))).alias("top_variant"))
            .where(F.col("variants") >= 2)
            .select("feature", "normal", F.col("variants").cast("bigint"), F.col("rows").cast("bigint"),
                    "top_variant"))
