"""Profiles of the labeled input: duplicates, click rates, column statistics, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.text import value_text


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each repeated row (all columns compared, nulls equal)."""
    return df.dropDuplicates()


def duplicate_ids(df: DataFrame, source: str, id_col: str = "id") -> DataFrame:
    """``source, id, copies, identical`` for ids on two or more rows.

    The copies agree when the id has a single distinct row. Rows are first
    collapsed to distinct rows with counts (a map-side pre-aggregation, so a
    hot id does not pile up in one task), then counted per id.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    per_id = per_row.groupBy(id_col).agg(F.sum("c").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return (per_id.where(F.col("copies") >= 2)
            .select(F.lit(source).alias("source"), F.col(id_col).alias("id"),
                    F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("identical")))


def hourly_ctr(df: DataFrame) -> DataFrame:
    """``hour, impressions, labeled, clicks, ctr`` over distinct rows."""
    d = distinct_rows(df)
    return (d.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count("click").alias("labeled"),
                 F.sum((F.col("click") == 1).cast("bigint")).alias("clicks"))
            .select("hour", F.col("impressions").cast("bigint"), F.col("labeled").cast("bigint"),
                    F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
                    F.when(F.col("labeled") > 0, F.col("clicks") / F.col("labeled")).alias("ctr")))


def column_value_counts(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    """``column_name, value, n``: rows holding every non-null value of every column."""
    wide = df.select(*[value_text(c, types[c]) for c in columns])
    cells = wide.unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def top_value(counts: DataFrame, group: str) -> DataFrame:
    """``group, top_value, top_rows``: most frequent value, ties to the smallest text.

    Two aggregations and a join instead of a window, so no group's values
    are sorted in one task.
    """
    best = counts.groupBy(group).agg(F.max("n").alias("top_rows"))
    return (counts.join(best, group).where(F.col("n") == F.col("top_rows"))
            .groupBy(group).agg(F.min("value").alias("top_value"), F.first("top_rows").alias("top_rows")))


def frequent_values(df: DataFrame, columns: list[str], types: dict[str, str],
                    min_share: float = 0.01, support: float = 0.009) -> DataFrame:
    """``column_name, value, rows, share`` for values on at least ``min_share`` of the rows.

    Pass 1 finds candidates with ``freqItems`` (one scan; every value above
    ``support`` is kept, and there are at most 1/support per column, so the
    candidate set has a proven bound). Pass 2 counts only the candidates
    exactly, joining against that bounded set.
    """
    spark = df.sparkSession
    wide = df.select(*[value_text(c, types[c]) for c in columns])
    items = wide.freqItems(columns, support).first()
    cand = [(c, v) for c in columns for v in (items[f"{c}_freqItems"] or []) if v is not None]
    cand_df = spark.createDataFrame(cand or [("", "")], "column_name string, value string")
    n_rows = df.agg(F.count(F.lit(1)).alias("N"))
    cells = wide.unpivot([], columns, "column_name", "value").where(F.col("value").isNotNull())
    counted = (cells.join(F.broadcast(cand_df), ["column_name", "value"], "left_semi")
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return (counted.withColumn("one", F.lit(1)).join(F.broadcast(n_rows.withColumn("one", F.lit(1))), "one")
            .where(F.col("rows") >= F.lit(min_share) * F.col("N"))
            .select("column_name", "value", F.col("rows").cast("bigint"),
                    (F.col("rows") / F.col("N")).alias("share")))
