"""Pieces of reference SQL shared by the reports' test statements.

Each report module keeps SQL that states its expected result as a
top-level constant; these helpers render the parts that depend on the
column list of the input schema.
"""

from __future__ import annotations

from clickcast.schema import FEATURES, LABELED_COLUMNS

TYPES = dict(LABELED_COLUMNS)
FEATURE_LIST = ", ".join(FEATURES)


def text_of(col: str) -> str:
    return f"CAST({col} AS VARCHAR)" if TYPES[col] != "string" else col


def cells(source: str, keep: str = "", columns: list[str] | None = None) -> str:
    """Long form ``keep..., feature, value`` of ``source`` as a UNION ALL of one SELECT per column."""
    cols = columns or FEATURES
    prefix = f"{keep}, " if keep else ""
    return "\nUNION ALL\n".join(
        f"SELECT {prefix}'{c}' AS feature, {text_of(c)} AS value FROM {source}" for c in cols)


CORPUS = (f"SELECT {FEATURE_LIST} FROM ad_impressions "
          f"UNION ALL SELECT {FEATURE_LIST} FROM ad_requests")

VOCABULARY_CTE = f"""corpus AS ({CORPUS}),
cells AS ({cells('corpus')}),
counts AS (SELECT feature, value, COUNT(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY feature, value),
vocab AS (SELECT feature, value, n,
                 CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
          FROM counts),
sizes AS (SELECT feature, COUNT(*) AS k FROM vocab GROUP BY feature),
roles AS (SELECT column_name AS feature, block, position FROM column_roles WHERE role = 'feature'),
layout AS (SELECT r.feature, r.block, r.position, COALESCE(s.k, 0) AS k,
                  GREATEST(COALESCE(s.k, 0) - 1, 0) AS width
           FROM roles r LEFT JOIN sizes s ON r.feature = s.feature),
offsets AS (SELECT feature, block, k, width,
                   COALESCE(SUM(width) OVER (ORDER BY block NULLS LAST, position
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                   AS off FROM layout)"""
