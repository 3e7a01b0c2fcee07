"""CSV files on a file system: the single-part sink and the typed reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcast.session import stored

# Writer options that keep every value as it is: no trimming of leading or
# trailing spaces (Spark trims on write by default), nulls as empty fields.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
    "quoteAll": "false",
}

# The writer leaves a null empty and quotes an empty string. The reader would
# take both for null, unless null has a text of its own that no value holds.
READ_OPTIONS = {
    "nullValue": "\u0000",
    "header": "true",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_single_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with exactly one headered CSV part.

    ``repartition(1)`` moves rows to one writer after the upstream work ran
    in parallel; ``coalesce(1)`` would instead pull the whole upstream plan
    into that single task.
    """
    df.repartition(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headered CSV parts, one per partition."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV with a fixed schema, binding by position as the job's reader does."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_lines(spark: SparkSession, path: str, prefix: str = "") -> DataFrame:
    """``file, line_no, text`` of the text files below ``path``, written once.

    ``file`` is ``prefix`` and the whole path, as folders may hold files of equal
    names. Large files are read in parallel splits; a line's number is its place
    in its split after the lines of the file's earlier splits.
    """
    raw = stored(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text")), "lines")
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("path", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return raw.join(splits, ["path", "split"]).select(
        F.concat(F.lit(prefix), "path").alias("file"), (F.col("at") + F.col("shift") + 1).alias("line_no"), "text")
