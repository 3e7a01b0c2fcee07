"""Row numbers over a whole table or over groups of any size, without sorting a group in one task.

Rows are dealt into ranges of the wanted order and sorted within each range.
A small table with one row for each range then says how many rows lie before
it, and a row's number is that offset plus its place in its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcast.session import stored

_RANGE_BITS = 33  # monotonically_increasing_id() keeps the row's place in the lower 33 bits


def numbered(rows: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """``rows`` with ``name`` (long): 0, 1, ... in the given order.

    Rows that are equal in ``order`` get successive numbers in any order, so
    name enough columns to tell rows apart. The result is a written table.
    """
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_at", _RANGE_BITS)
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
               .select("_part", F.coalesce(before, F.lit(0)).alias("_before")))
    place = F.col("_at").bitwiseAND((1 << _RANGE_BITS) - 1)
    return (ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + place).drop("_at", "_part", "_before"))


def numbered_in_groups(rows: DataFrame, group: str, *order: Column, name: str = "number") -> DataFrame:
    """``rows`` with ``name`` (long): 0, 1, ... in the given order within each value of ``group``.

    Meant for few groups of any size: the table of where each group begins is broadcast.
    """
    whole = numbered(rows, F.col(group), *order, name="_number")
    first = whole.groupBy(group).agg(F.min("_number").alias("_first")).withColumnRenamed(group, "_group")
    return (whole.join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")))
            .withColumn(name, F.col("_number") - F.col("_first")).drop("_number", "_first", "_group"))
