"""The shared one-hot encoder: one vocabulary, applied to training and scoring rows.

It is fitted once on a corpus (normally training and scoring rows together),
then turns any table with the feature columns into a sparse ``features``
vector with the slot layout of :mod:`clickcast.operators.vocabulary`.

Rows are encoded in Arrow batches: the distinct values of a column are looked
up once for each batch in a table that every executor holds. The table has
only the values that own a slot, so the rarest value, values the vocabulary
never saw and nulls activate nothing. A feature with fewer than two values has
a block of width zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.functions.text import value_text
from clickcast.operators.vocabulary import (check_vocabulary_size, number_values,
                                            value_counts)

# Largest vocabulary per feature the encoder accepts. The driver
# and each Python worker hold its values, so this bounds both.
DEFAULT_MAX_VALUES = 2_000_000


def spread(df: DataFrame, share: float = 1.0) -> DataFrame:
    """At least ``share`` partitions per core before heavy per-row work.

    A small table stored as one Parquet row group is read by one task; the
    encoding and the iterative fit would then use one core. Inputs that
    already have enough partitions, as any large input does, are left alone.
    """
    target = max(1, int(df.sparkSession.sparkContext.defaultParallelism * share))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


@dataclass
class FittedEncoder:
    features: list[str]
    types: dict[str, str]
    sizes: dict[str, int]
    labels: dict[str, list[str]]
    dropped: dict[str, str | None] = None
    vector_col: str = "features"

    @property
    def active(self) -> list[str]:
        """Features with a block of width at least one, in block order."""
        return [f for f in self.features if self.sizes.get(f, 0) >= 2]

    @property
    def width(self) -> int:
        return sum(max(self.sizes.get(f, 0) - 1, 0) for f in self.features)

    def offsets(self) -> dict[str, int]:
        out, offset = {}, 0
        for f in self.features:
            out[f] = offset
            offset += max(self.sizes.get(f, 0) - 1, 0)
        return out

    def slot_rows(self) -> list[tuple[int, str, str]]:
        """``(slot, feature, value)`` for every slot, in slot order."""
        rows = []
        offsets = self.offsets()
        for f in self.features:
            for i, v in enumerate(self.labels.get(f, [])):
                rows.append((offsets[f] + i, f, v))
        return rows

    def with_all_slots(self) -> FittedEncoder:
        """An encoder in which the last value of each feature has a slot, too."""
        labels = {f: [*self.labels[f], self.dropped[f]] if self.sizes[f] else [] for f in self.features}
        return FittedEncoder(self.features, self.types, {f: len(v) + 1 for f, v in labels.items()}, labels)

    def slot_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.slot_rows(), "slot int, feature string, value string")

    def _slot_finder(self, spark: SparkSession) -> Callable[[tuple[pa.Array, ...]], np.ndarray]:
        """A function for tasks: from the active features' columns of text, the slot of each cell, -1 if it has none."""
        if "_slots" not in self.__dict__:
            offsets = self.offsets()
            self.__dict__["_slots"] = spark.sparkContext.broadcast(
                [{v: offsets[f] + i for i, v in enumerate(self.labels[f])} for f in self.active])
        tables = self.__dict__["_slots"]

        def slots(columns: tuple[pa.Array, ...]) -> np.ndarray:
            found = np.empty((len(columns[0]), len(columns)), np.int32)
            for k, (column, slot_of) in enumerate(zip(columns, tables.value)):
                cells = column.dictionary_encode()
                # The last place is for nulls.
                slot = np.array([*(slot_of.get(v, -1) for v in cells.dictionary.to_pylist()), -1], np.int32)
                found[:, k] = slot[cells.indices.fill_null(-1).to_numpy(zero_copy_only=False)]
            return found

        return slots

    def transform(self, df: DataFrame, share: float = 1.0) -> DataFrame:
        """``df`` plus the sparse ``features`` vector (a narrow, shuffle-free projection).

        A small input is first spread to ``share`` partitions per core.
        """
        active, width = self.active, self.width
        if not active:
            from pyspark.ml.functions import array_to_vector
            return df.withColumn(self.vector_col, array_to_vector(F.array().cast("array<double>")))
        find = self._slot_finder(df.sparkSession)

        @F.arrow_udf(VectorUDT())
        def one_hot(*columns: pa.Array) -> pa.Array:
            slots = find(columns)
            has_slot = slots >= 0
            ends = np.concatenate([[0], np.cumsum(has_slot.sum(axis=1))]).astype(np.int32)
            places = slots[has_slot]
            return pa.StructArray.from_arrays(
                [pa.array(np.zeros(len(slots), np.int8)), pa.array(np.full(len(slots), width, np.int32)),
                 pa.ListArray.from_arrays(ends, places), pa.ListArray.from_arrays(ends, np.ones(len(places)))],
                ["type", "size", "indices", "values"])

        keep = df.columns
        if not df.isStreaming:
            df = spread(df, share)
        vector = one_hot(*[value_text(f, self.types[f]) for f in active])
        return df.select(*keep, vector.alias(self.vector_col, metadata={"ml_attr": {"num_attrs": width}}))

    def _outside(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """``df`` with helper columns, and for each feature whether a row's non-null value is not in the vocabulary.

        A value is outside when it has no slot and it is not the vocabulary's
        own last (slot-less) value. Runs as a projection, without a shuffle.
        """
        txt = {f: f"__{f}_txt" for f in self.features}
        staged = df.select(*df.columns, *[value_text(f, self.types[f]).alias(txt[f]) for f in self.features])
        if self.active:
            find = self._slot_finder(df.sparkSession)

            @F.arrow_udf("array<int>")
            def cell_slots(*columns: pa.Array) -> pa.Array:
                slots = find(columns)
                return pa.ListArray.from_arrays(np.arange(len(slots) + 1, dtype=np.int32) * len(columns), slots.ravel())

            staged = staged.withColumn("__slots", cell_slots(*[txt[f] for f in self.active]))
        outside = {}
        for f in self.features:
            v, drop = F.col(txt[f]), (self.dropped or {}).get(f)
            outside[f] = v.isNotNull() if drop is None else v.isNotNull() & (v != F.lit(drop))
            if f in self.active:
                outside[f] &= F.col("__slots")[self.active.index(f)] < 0
        return staged, outside

    def with_unseen_count(self, df: DataFrame, name: str = "unseen") -> DataFrame:
        """Add the number of the row's non-null feature values outside the vocabulary."""
        staged, outside = self._outside(df)
        return staged.select(*df.columns, sum((c.cast("int") for c in outside.values()), F.lit(0)).cast("int").alias(name))

    def with_unknown_features(self, df: DataFrame, name: str = "unknown") -> DataFrame:
        """Add the names of the features whose cell is null or outside the vocabulary, in feature order."""
        staged, outside = self._outside(df)
        named = F.array(*[F.when(F.col(f).isNull() | c, F.lit(f)) for f, c in outside.items()])
        return staged.select(*df.columns, F.array_compact(named).alias(name))


def fit_encoder(corpus: DataFrame, features: list[str], types: dict[str, str],
                max_values: int | None = DEFAULT_MAX_VALUES) -> FittedEncoder:
    """Fit the vocabulary on ``corpus`` and return the encoder.

    One aggregation counts every (feature, value) at once; the vocabulary
    size is checked before any value is brought to the driver.
    """
    counts = value_counts(spread(corpus), features, types).persist()
    try:
        sizes = check_vocabulary_size(counts, max_values)
        vocab = number_values(counts)
        labels: dict[str, list[tuple[int, str]]] = {f: [] for f in features}
        dropped: dict[str, str | None] = {f: None for f in features}
        for r in vocab.select("feature", "value", "idx").collect():
            if r["idx"] < sizes[r["feature"]] - 1:
                labels[r["feature"]].append((r["idx"], r["value"]))
            else:
                dropped[r["feature"]] = r["value"]
    finally:
        counts.unpersist()
    ordered = {f: [v for _, v in sorted(vals)] for f, vals in labels.items()}
    return FittedEncoder(features=list(features), types=dict(types),
                         sizes={f: sizes.get(f, 0) for f in features}, labels=ordered,
                         dropped=dropped)


def active_slots(vector: str = "features"):
    """Ascending active slots of a one-hot vector column, as ``array<int>``.

    Sparse vectors carry their indices; of a dense one the non-zero positions
    are listed. Both paths stay in the JVM.
    """
    raw = F.unwrap_udt(F.col(vector))
    dense = F.filter(F.sequence(F.lit(0), F.size(raw["values"]) - 1),
                     lambda i: F.element_at(raw["values"], i + 1) != 0.0)
    return F.when(raw["type"] == 0, raw["indices"]).otherwise(
        F.when(F.size(raw["values"]) > 0, dense).otherwise(F.array().cast("array<int>")))

