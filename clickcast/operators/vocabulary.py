"""Categorical vocabulary and the slot layout of the one-hot feature vector.

A feature's vocabulary numbers its distinct non-null values 0, 1, ... by row
count descending, ties by value ascending (UTF-8 byte order, which is code
point order). With K values the feature's one-hot block has width K-1: the
last (rarest) value, like a null, activates no slot. Blocks are laid out in
feature order, so value ``i`` of feature ``j`` sits at slot
``offset_j + i`` with ``offset_j = sum of widths of earlier blocks``.

Everything here is a distributed table. Only the per-feature summary
(one row per feature) is small enough to collect.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.text import value_text
from clickcast.operators.ranking import numbered_in_groups
from clickcast.session import stored


class VocabularyTooLarge(ValueError):
    """A feature has more distinct values than the configured limit."""


def feature_cells(df: DataFrame, features: list[str], types: dict[str, str],
                  keep: list[str] | None = None) -> DataFrame:
    """Long form of the feature cells: ``keep..., feature, value`` with value as text.

    Null cells are kept (value null). ``unpivot`` is a narrow operator, so
    this does not shuffle.
    """
    keep = keep or []
    wide = df.select(*keep, *[value_text(f, types[f]) for f in features])
    return wide.unpivot(keep, features, "feature", "value") if keep else \
        wide.unpivot([], features, "feature", "value")


def value_counts(df: DataFrame, features: list[str], types: dict[str, str]) -> DataFrame:
    """``feature, value, n``: rows holding each non-null value.

    Each Arrow batch is counted by itself, so Spark adds up one row for each distinct value of a batch, not for each cell.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feature, column in zip(features, batch.columns):
                values, counts = column.drop_null().value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.array([feature] * len(values), pa.string()), values, counts],
                                                 ["feature", "value", "n"])

    return (df.select(*[value_text(f, types[f]) for f in features])
            .mapInArrow(counted, "feature string, value string, n long")
            .groupBy("feature", "value").agg(F.sum("n").alias("n")))


def number_values(counts: DataFrame) -> DataFrame:
    """Add ``idx``: 0, 1, ... per feature by n descending, then value ascending.

    Values are numbered in ranges, so a feature of any width is spread over many tasks.
    """
    return (numbered_in_groups(counts, "feature", F.col("n").desc(), F.col("value").asc(), name="idx")
            .withColumn("idx", F.col("idx").cast("int")))


def check_vocabulary_size(counts: DataFrame, max_values: int | None) -> dict[str, int]:
    """Number of values per feature (one row per feature); fail naming the feature above the limit."""
    sizes = {r["feature"]: int(r["k"]) for r in
             counts.groupBy("feature").agg(F.count(F.lit(1)).alias("k")).collect()}
    if max_values is not None:
        too_big = sorted(f for f, k in sizes.items() if k > max_values)
        if too_big:
            raise VocabularyTooLarge(
                f"vocabulary of feature {too_big[0]} has {sizes[too_big[0]]} values, "
                f"above the limit of {max_values}")
    return sizes


def vocabulary(corpus: DataFrame, features: list[str], types: dict[str, str]) -> DataFrame:
    """``feature, value, n, idx`` over a corpus (repeats count)."""
    return number_values(value_counts(corpus, features, types)).select(
        "feature", "value", F.col("n").cast("bigint"), "idx")


def layout_rows(sizes: dict[str, int], features: list[str],
                blocks: dict[str, int | None] | None = None) -> list[tuple[str, int, int, int, int]]:
    """``(feature, block, K, width, offset)`` for each feature in vector order.

    ``block`` is the declared block number when given, else the position.
    """
    out, offset = [], 0
    for pos, f in enumerate(features):
        block = blocks.get(f) if blocks is not None else pos
        k = sizes.get(f, 0)
        width = max(k - 1, 0)
        out.append((f, block, k, width, offset))
        offset += width
    return out


def layout_frame(spark, sizes: dict[str, int], features: list[str],
                 blocks: dict[str, int | None] | None = None) -> DataFrame:
    """The layout as a small DataFrame (one row per feature)."""
    return spark.createDataFrame(
        layout_rows(sizes, features, blocks),
        "feature string, block int, k bigint, width bigint, offset bigint")


def slot_table(vocab: DataFrame, layout: DataFrame) -> DataFrame:
    """``feature, value, idx, slot``: the slot of every value that has one."""
    return (vocab.join(layout, "feature")
            .where(F.col("idx") < F.col("k") - 1)
            .select("feature", "value", "idx", (F.col("offset") + F.col("idx")).cast("int").alias("slot")))


# Per-value tables with at most this many rows are broadcast to the cell join.
BROADCAST_MAX_VALUES = 1_000_000
# Beyond that bound, the cells of this many most frequent values of each feature
# are spread over SALT_BUCKETS shuffle keys instead of one.
HOT_VALUES_PER_FEATURE = 64
SALT_BUCKETS = 32


def hot_values(vocab: DataFrame, per_feature: int = HOT_VALUES_PER_FEATURE) -> DataFrame:
    """``feature, value`` of the most frequent values of each feature (at most ``per_feature`` each)."""
    return vocab.where(F.col("idx") < per_feature).select("feature", "value")


def lookup_values(cells: DataFrame, table: DataFrame, n_values: int, hot: DataFrame,
                  how: str = "left", max_broadcast: int = BROADCAST_MAX_VALUES,
                  buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join long-form cells ``..., feature, value`` with a table keyed by (feature, value).

    ``n_values`` is the table's row count, known from the vocabulary sizes, so
    the table is broadcast only below a checked bound. Above it both sides
    shuffle on (feature, value, salt). ``hot`` is a bounded table of frequent
    (feature, value) keys: their cells get a salt from a hash of the input
    partition and the cell row, and their table rows are copied to every salt,
    so one value holding a large share of the rows is split over ``buckets``
    tasks. Every other key has salt 0. Each cell meets exactly the table rows it
    would meet in the plain join, so the result is the same.
    """
    keys = ["feature", "value"]
    if n_values <= max_broadcast:
        return cells.join(F.broadcast(table), keys, how)
    flagged = F.broadcast(hot.select(*keys).distinct().withColumn("_hot", F.lit(True)))
    spread = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in cells.columns]), F.lit(buckets))
    salted_cells = (cells.join(flagged, keys, "left")
                    .withColumn("_salt", F.when(F.col("_hot"), spread).otherwise(F.lit(0)).cast("int"))
                    .drop("_hot"))
    salted_table = (table.join(flagged, keys, "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return salted_cells.join(salted_table, [*keys, "_salt"], how).drop("_salt")


def joined_slots(rows: DataFrame, keep: list[str], vocab: DataFrame, sizes: dict[str, int], features: list[str],
                 types: dict[str, str], max_broadcast: int = BROADCAST_MAX_VALUES) -> DataFrame:
    """``keep..., slots``: each row's ascending active slots, looked up in the distributed vocabulary.

    For vocabularies that no single process should hold. Rows are numbered and
    written, so that their cells can be joined with the slot table and gathered
    again, at most one slot for each feature.
    """
    numbered = stored(rows.select(*keep, *[value_text(f, types[f]).alias(f"_{f}") for f in features],
                                  F.monotonically_increasing_id().alias("_row")), "rows")
    cells = numbered.select("_row", *[F.col(f"_{f}").alias(f) for f in features]).unpivot(
        ["_row"], features, "feature", "value").where("value IS NOT NULL")
    slots = slot_table(vocab, F.broadcast(layout_frame(rows.sparkSession, sizes, features)))
    found = (lookup_values(cells, slots.select("feature", "value", "slot"), sum(sizes.values()), hot_values(vocab),
                           how="inner", max_broadcast=max_broadcast)
             .groupBy("_row").agg(F.sort_array(F.collect_list("slot")).alias("slots")))
    return numbered.join(found, "_row", "left").select(*keep, F.coalesce("slots", F.array().cast("array<int>")).alias("slots"))
