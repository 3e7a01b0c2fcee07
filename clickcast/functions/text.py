"""Column expressions that turn cell values into vocabulary text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(name: str, data_type: str) -> Column:
    """A cell as vocabulary text: strings exactly as stored, ints as plain decimals."""
    c = F.col(name)
    return (c.cast("string") if data_type != "string" else c).alias(name)


def normal_form(c: Column) -> Column:
    """Case- and white-space-insensitive form of a category value.

    Leading and trailing Unicode white space is removed, then the value is
    lower-cased with Unicode default case mapping.
    """
    stripped = F.regexp_replace(c, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
    return F.lower(stripped)
