"""Shards of nearly equal size by sampled splitters.

A sample of keys, drawn in proportion to the size of their rows, gives quantile
boundaries that cut the keys into many ranges of similar bytes. Ranges that
still come out too large, as when one key repeats over many rows, are divided
by row. The exact sizes of all ranges then place every row on the line of
all bytes, and shards are equal stretches of that line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from clickcast.llm.tables import read_table, stored

SHARDS = 24
RANGE_ROWS = 20_000    # rows of a range, on average; one task sorts a range
SAMPLES_PER_RANGE = 20
ROW_BYTES = 8          # what a row takes besides its text


def equal_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` (key: long, size: long, any others) with ``shard`` and ``slot``, its place there from 0 on.

    Shards differ by less than the largest row. Null keys come first. Rows
    with equal keys may fall into different shards, so no key is too frequent.
    """
    keyed = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "sizes")
    count, total = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(2 * shards, -(-count // RANGE_ROWS))
    draw = F.pmod(F.xxhash64("_row"), F.lit(1 << 40)) / float(1 << 40)
    sample = keyed.where(draw * total < F.col("size") * SAMPLES_PER_RANGE * ranges).select("key").toArrow()["key"]
    keys = np.sort(sample.drop_null().to_numpy())
    splitters = np.unique(keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])

    @F.arrow_udf(IntegerType())
    def range_of(key: pa.Array) -> pa.Array:
        found = np.searchsorted(splitters, key.fill_null(np.iinfo(np.int64).min).to_numpy(), side="right")
        return pa.array(found.astype(np.int32))

    keyed = keyed.withColumn("_range", range_of("key"))
    largest = 2 * total // ranges + 1
    parts = keyed.groupBy("_range").agg(F.ceil(F.sum("size") / largest).cast("int").alias("_parts"))
    keyed = (keyed.join(F.broadcast(parts), "_range")
             .withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")).cast("int")).drop("_parts"))

    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (keyed.groupBy("_range", "_part").agg(F.sum("size").alias("_bytes"))  # as few rows as ranges
              .select("_range", "_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_begin")))
    inside = Window.partitionBy("_range", "_part").orderBy("key", "_row")
    middle = F.col("_begin") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = stored(keyed.join(F.broadcast(begins), ["_range", "_part"])
                    .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
                    .withColumn("_rank", F.row_number().over(inside)).drop("_begin", "_row"), "shards")

    earlier = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (placed.groupBy("shard", "_range", "_part").agg(F.count("*").alias("_n"), F.min("_rank").alias("_first"))
             .select("shard", "_range", "_part",
                     (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.join(F.broadcast(shift), ["shard", "_range", "_part"])
            .withColumn("slot", F.col("_rank") + F.col("_shift")).drop("_range", "_part", "_rank", "_shift"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of nearly equal bytes and its slot there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("key"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return equal_shards(docs, SHARDS).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
