"""Parsing CSV text lines held in a table (``file, line_no, text``).

Two readers:

* positional -- the header is skipped
  and its names ignored, field k binds to schema column k, missing
  trailing fields are null, extra fields are dropped, bad integers are null;
* strict -- the header must name every expected column exactly once (any
  order) and fields bind by those names; a line is valid only with exactly
  the expected number of fields, a non-empty id and well-formed integers.
  Rejected lines go to a quarantine with the first reason.

Both are column expressions over the line text, so they run in the JVM,
per line, with no shuffle except the join of each file's header to its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field in double quotes, where a doubled quote stands for one quote.
QUOTED = r'"(?:[^"]++|"")*+"'
# What stands between commas; only a quote that opens a field protects commas, up to the one that ends it.
FIELD = rf'(?s)(?:^|(?<=,))(?:{QUOTED}(?=,|\z)|[^,]*+)'

INT_PATTERN = r"^-?[0-9]+\z"  # $ would also match before a last line break


BROADCAST_HEADERS = 100_000  # one for each file


def clean_text(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def is_blank(text: Column) -> Column:
    """Empty or only spaces."""
    return text.rlike(r"^ *\z")


def split_fields(text: Column) -> Column:
    """Fields of a CSV line as ``array<string>``; quoted fields lose their quotes.

    A field written as "..." keeps the commas inside it, and a doubled quote
    inside it stands for one quote.
    """
    parts = F.regexp_extract_all(text, F.lit(FIELD), F.lit(0))
    return F.transform(parts, lambda x: F.when(
        x.rlike(rf'^{QUOTED}\z'),
        F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"')).otherwise(x))


def field_value(fields: Column, pos: Column | int) -> Column:
    """Field at 0-based ``pos``; null when missing or empty."""
    p = F.lit(pos) if isinstance(pos, int) else pos
    v = F.get(fields, p)
    return F.when(v != "", v)


def int_field(v: Column) -> Column:
    """An int when the text is an optional minus and digits within 32 bits, else null."""
    return F.when(v.rlike(INT_PATTERN), v.try_cast("int"))


def is_bad_int(v: Column) -> Column:
    """Non-empty text that is not a 32-bit decimal integer."""
    return v.isNotNull() & (~v.rlike(INT_PATTERN) | v.try_cast("int").isNull())


def data_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Data lines (line_no > 1) of files under ``prefix``, cleaned, blank lines removed."""
    return (lines.where(F.col("file").startswith(prefix) & (F.col("line_no") > 1))
            .select("file", "line_no", clean_text(F.col("text")).alias("text"))
            .where(~is_blank(F.col("text"))))


def header_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """``file, header`` (line 1, cleaned, split at commas)."""
    h = lines.where(F.col("line_no") == 1)
    if prefix is not None:
        h = h.where(F.col("file").startswith(prefix))
    return h.select("file", F.split(clean_text(F.col("text")), ",", -1).alias("header"))


def typed(value: Column, data_type: str) -> Column:
    return int_field(value) if data_type == "int" else value


def positional_rows(lines: DataFrame, prefix: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Rows of the files under ``prefix`` with fields bound by position."""
    fields = split_fields(F.col("text"))
    d = data_lines(lines, prefix).select(fields.alias("f"))
    return d.select(*[typed(field_value(F.col("f"), k), t).alias(n) for k, (n, t) in enumerate(columns)])


def header_positions(lines: DataFrame, prefix: str, columns: list[tuple[str, str]]) -> DataFrame:
    """``file, names_ok, order_ok, pos_<column>...``: each expected column's header position.

    names_ok: the header holds every expected name exactly once and nothing
    else; order_ok: names_ok and in the expected order.
    """
    names = [n for n, _ in columns]
    h = header_lines(lines, prefix)
    expected = F.array(*[F.lit(n) for n in names])
    hdr = F.col("header")
    names_ok = ((F.size(hdr) == len(names))
                & (F.size(F.array_distinct(hdr)) == len(names))
                & (F.size(F.array_except(hdr, expected)) == 0))
    order_ok = names_ok & (hdr == expected)
    pos = [(F.array_position(hdr, n) - 1).cast("int").alias(f"pos_{n}") for n in names]
    return h.select("file", names_ok.alias("names_ok"), order_ok.alias("order_ok"), *pos)


def strict_parse(lines: DataFrame, prefix: str, columns: list[tuple[str, str]],
                 key: str = "id") -> DataFrame:
    """Every data line of the files under ``prefix`` with its verdict.

    Columns: file, line_no, reason (null when valid), column (first bad int
    column in header order for 'bad_integer'), then the typed columns.
    """
    names = [n for n, _ in columns]
    types = dict(columns)
    heads = header_positions(lines, prefix, columns)
    d = data_lines(lines, prefix).withColumn("f", split_fields(F.col("text")))
    # Where all headers fit in memory, a file of any size stays spread over its tasks.
    few = heads.limit(BROADCAST_HEADERS + 1).count() <= BROADCAST_HEADERS
    j = d.join(F.broadcast(heads) if few else heads, "file", "left")
    raw = {n: field_value(F.col("f"), F.col(f"pos_{n}")) for n in names}
    # First bad int column in header order: the smallest header position among bad ones.
    int_cols = [n for n in names if types[n] == "int"]
    bad = F.array_sort(F.array_compact(F.array(*[
        F.when(is_bad_int(raw[n]), F.struct(F.col(f"pos_{n}").alias("p"), F.lit(n).alias("c")))
        for n in int_cols])))
    first_bad = F.get(bad, 0)["c"]
    reason = (F.when(~F.coalesce(F.col("names_ok"), F.lit(False)), "bad_header")
              .when(F.size("f") != len(names), "field_count")
              .when(raw[key].isNull(), "empty_id")
              .when(first_bad.isNotNull(), "bad_integer"))
    return j.select("file", "line_no", reason.alias("reason"),
                    F.when(reason == "bad_integer", first_bad).alias("column"),
                    *[typed(raw[n], types[n]).alias(n) for n in names])


def valid_rows(parsed: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", *[n for n, _ in columns])


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "reason", "column")
