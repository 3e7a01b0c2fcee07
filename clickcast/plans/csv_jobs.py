"""Jobs over raw CSV: positional and strict readers, header checks, sinks and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.schema import labeled_schema, struct_of
from clickcast.session import new_work_dir, stored
from clickcast.sources import csv_text
from clickcast.sources.csv_files import read_csv, write_csv, write_single_csv
from clickcast.sources.tables import Tables

TRAIN_PREFIX = "train/"
TEST_PREFIX = "test/"


def csv_scan_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled CSV files read with the fixed 24-column schema, fields bound by position."""
    t = Tables(spark, tables_dir)
    return csv_text.positional_rows(t.csv_lines, TRAIN_PREFIX, t.roles.columns)


def csv_scan_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabeled CSV files read with the fixed 23-column schema, fields bound by position."""
    t = Tables(spark, tables_dir)
    return csv_text.positional_rows(t.csv_lines, TEST_PREFIX, t.roles.unlabeled())


def strict_labeled(t: Tables) -> DataFrame:
    return csv_text.strict_parse(t.csv_lines, TRAIN_PREFIX, t.roles.columns)


def strict_unlabeled(t: Tables) -> DataFrame:
    return csv_text.strict_parse(t.csv_lines, TEST_PREFIX, t.roles.unlabeled())


def load_validated(spark: SparkSession, tables_dir: str, table_path: str,
                   quarantine_path: str) -> tuple[str, str]:
    """Strictly parse the labeled files; write valid rows and the quarantine as tables.

    The parse is persisted once so that both outputs come from one pass.
    """
    t = Tables(spark, tables_dir)
    parsed = strict_labeled(t).persist()
    try:
        csv_text.valid_rows(parsed, t.roles.columns).write.mode("overwrite").parquet(table_path)
        csv_text.quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    return table_path, quarantine_path


def csv_validated_load_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the labeled CSV files (strict, by header names), with file and line_no."""
    base = new_work_dir(spark, "validated-load")
    table, _ = load_validated(spark, tables_dir, f"{base}/rows", f"{base}/quarantine")
    return spark.read.parquet(table)


def csv_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected data line of all CSV files, with the first reason."""
    t = Tables(spark, tables_dir)
    return csv_text.quarantine(strict_labeled(t)).unionByName(csv_text.quarantine(strict_unlabeled(t)))


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: does the header name the expected columns, and in the expected order?"""
    t = Tables(spark, tables_dir)
    lines = t.csv_lines
    heads = (csv_text.header_positions(lines, TRAIN_PREFIX, t.roles.columns)
             .unionByName(csv_text.header_positions(lines, TEST_PREFIX, t.roles.unlabeled()),
                          allowMissingColumns=True)
             .select("file", "names_ok", "order_ok"))
    other = (lines.where((F.col("line_no") == 1) & ~F.col("file").startswith(TRAIN_PREFIX)
                         & ~F.col("file").startswith(TEST_PREFIX))
             .select("file", F.lit(False).alias("names_ok"), F.lit(False).alias("order_ok")))
    counts = (lines.where(F.col("line_no") > 1)
              .groupBy("file")
              .agg(F.sum((~csv_text.is_blank(csv_text.clean_text(F.col("text")))).cast("bigint"))
                   .alias("data_lines")))
    files = lines.select("file").distinct()
    return (files.join(heads.unionByName(other), "file", "left").join(counts, "file", "left")
            .select("file", F.coalesce("names_ok", F.lit(False)).alias("names_ok"),
                    F.coalesce("order_ok", F.lit(False)).alias("order_ok"),
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines")))


def csv_sink_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write request ids and hours as one headered CSV part, then read the folder back."""
    t = Tables(spark, tables_dir)
    path = new_work_dir(spark, "single-csv")
    write_single_csv(t.requests.select("id", "hour"), path)
    return read_csv(spark, path, struct_of([("id", "string"), ("hour", "int")]))


def csv_roundtrip_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export labeled impressions as headered CSV parts and read them back with the fixed schema."""
    t = Tables(spark, tables_dir)
    path = new_work_dir(spark, "impressions-csv")
    write_csv(t.impressions.select(*[n for n, _ in t.roles.columns]), path)
    return read_csv(spark, path, labeled_schema())


def run_csv_job(spark: SparkSession, lines: DataFrame, roles, settings, result_path: str,
                quarantine_path: str) -> dict:
    """The whole job from CSV lines (``file, line_no, text``) to one headered CSV part.

    Train files (``train/``) and test files (``test/``) are parsed strictly
    once, by header names; rejected lines are written to ``quarantine_path`` with
    their reason. The vocabulary covers all valid train and test rows, the
    reference model is fitted on valid train rows with click 0 or 1, and the
    result folder is replaced by one part ``id,click`` with a row per valid
    test line. Every output is overwritten, so a rerun after a stop rewrites
    the whole result.
    """
    from clickcast.operators.encoder import fit_encoder
    from clickcast.operators.tuning import stage_params
    from clickcast.plans.common import feature_corpus, fit_click_model

    train_p = stored(csv_text.strict_parse(lines, TRAIN_PREFIX, roles.columns), "parsed-train")
    test_p = stored(csv_text.strict_parse(lines, TEST_PREFIX, roles.unlabeled()), "parsed-test")
    csv_text.quarantine(train_p).unionByName(csv_text.quarantine(test_p)) \
        .write.mode("overwrite").parquet(quarantine_path)
    train = csv_text.valid_rows(train_p, roles.columns)
    test = csv_text.valid_rows(test_p, roles.unlabeled())
    enc = fit_encoder(feature_corpus(roles, train, test), roles.features, roles.types)
    fitted = fit_click_model(enc, train, settings)
    scores = fitted.score(test, ["id"]).select("id", F.col("probability").alias("click"))
    write_single_csv(scores, result_path)
    return {"result": result_path, "quarantine": quarantine_path, "stages": stage_params(settings)}


def ctr_job_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job from the raw CSV lines; returns the single result part read back."""
    from clickcast.plans.common import reference_settings
    t = Tables(spark, tables_dir)
    base = new_work_dir(spark, "csv-job")
    report = run_csv_job(spark, t.csv_lines, t.roles, reference_settings(t), f"{base}/result",
                         f"{base}/quarantine")
    return read_csv(spark, report["result"], struct_of([("id", "string"), ("click", "double")]))
