"""Portable hashes used for deterministic fold assignment and label planting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix32(text: Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def fold_of(id_col: Column, k: int = 3) -> Column:
    """Fold of a row: md5_prefix32('fold:' || id) mod k.

    It depends on the id alone, so repeats of an id share a fold and the
    assignment does not change with partitioning or process.
    """
    return (md5_prefix32(F.concat(F.lit("fold:"), id_col)) % F.lit(k)).cast("int")
