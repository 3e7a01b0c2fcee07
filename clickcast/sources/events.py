"""Ad impressions derived from a generic ``events`` table, with a planted click signal.

The derivation gives the job a labeled data set with a known signal when no
impression log is at hand: every event becomes one impression whose
attributes are simple functions of the event id, user, day and properties,
and whose click is drawn by a hash with a rate that rises with two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcast.functions.hashing import md5_prefix32

# Reference SQL (DuckDB, ``events`` as a view) stating the same derivation.
EVENT_IMPRESSIONS_SQL = """WITH b AS (
  SELECT event_id AS e, user_id AS u, day(ts) AS d, ts, value,
         TRY_CAST(regexp_extract(props, '([0-9]+)', 1) AS INTEGER) AS k,
         CAST(least(floor(value / 40), 6) AS INTEGER) AS pos FROM events)
SELECT CAST(e AS VARCHAR) AS id,
  CAST(CASE WHEN CAST('0x' || substr(md5('click:' || CAST(e AS VARCHAR)), 1, 8) AS BIGINT) % 1000
            < 20 + 30 * (k % 8) + 60 * pos THEN 1 ELSE 0 END AS INTEGER) AS click,
  CAST(year(ts) % 100 * 1000000 + month(ts) * 10000 + d * 100 + hour(ts) AS INTEGER) AS hour,
  CAST(1001 + u % 7 AS INTEGER) AS C1, pos AS banner_pos,
  's' || CAST(k AS VARCHAR) AS site_id, 'sd' || CAST(k % 40 AS VARCHAR) AS site_domain,
  'sc' || CAST(k % 8 AS VARCHAR) AS site_category, 'a' || CAST(e % 211 AS VARCHAR) AS app_id,
  'ad' || CAST(e % 211 % 23 AS VARCHAR) AS app_domain, 'ac' || CAST(e % 211 % 23 % 6 AS VARCHAR) AS app_category,
  'd' || CAST(u AS VARCHAR) AS device_id, 'ip' || CAST(u AS VARCHAR) || '_' || CAST(d AS VARCHAR) AS device_ip,
  'm' || CAST(u % 60 AS VARCHAR) AS device_model, CAST(u % 4 AS INTEGER) AS device_type,
  CAST(e % 3 AS INTEGER) AS device_conn_type, CAST(15000 + d * 10 + k % 3 AS INTEGER) AS C14,
  CAST(CASE WHEN k % 10 = 0 THEN 300 ELSE 320 END AS INTEGER) AS C15,
  CAST(CASE WHEN k % 10 = 0 THEN 250 ELSE 50 END AS INTEGER) AS C16,
  CAST(1700 + floor(d / 3) AS INTEGER) AS C17, CAST(k % 4 AS INTEGER) AS C18, CAST(5 + e % 13 AS INTEGER) AS C19,
  CAST(CASE WHEN e % 2 = 0 THEN -1 ELSE 100000 + k % 20 END AS INTEGER) AS C20,
  CAST(least(floor(value / 10), 20) AS INTEGER) AS C21
FROM b"""


def impressions_from_events(events: DataFrame) -> DataFrame:
    """The 24-column labeled impression schema, one row per event."""
    e = F.col("event_id")
    u = F.col("user_id")
    d = F.dayofmonth("ts")
    k = F.regexp_extract("props", "([0-9]+)", 1).try_cast("int")
    pos = F.least(F.floor(F.col("value") / 40), F.lit(6)).cast("int")
    h = md5_prefix32(F.concat(F.lit("click:"), e.cast("string")))
    cols = {
        "id": e.cast("string"),
        "click": F.when(h % 1000 < 20 + 30 * (k % 8) + 60 * pos, 1).otherwise(0),
        "hour": (F.year("ts") % 100) * 1000000 + F.month("ts") * 10000 + d * 100 + F.hour("ts"),
        "C1": 1001 + u % 7,
        "banner_pos": pos,
        "site_id": F.concat(F.lit("s"), k.cast("string")),
        "site_domain": F.concat(F.lit("sd"), (k % 40).cast("string")),
        "site_category": F.concat(F.lit("sc"), (k % 8).cast("string")),
        "app_id": F.concat(F.lit("a"), (e % 211).cast("string")),
        "app_domain": F.concat(F.lit("ad"), (e % 211 % 23).cast("string")),
        "app_category": F.concat(F.lit("ac"), (e % 211 % 23 % 6).cast("string")),
        "device_id": F.concat(F.lit("d"), u.cast("string")),
        "device_ip": F.concat(F.lit("ip"), u.cast("string"), F.lit("_"), d.cast("string")),
        "device_model": F.concat(F.lit("m"), (u % 60).cast("string")),
        "device_type": u % 4,
        "device_conn_type": e % 3,
        "C14": 15000 + d * 10 + k % 3,
        "C15": F.when(k % 10 == 0, 300).otherwise(320),
        "C16": F.when(k % 10 == 0, 250).otherwise(50),
        "C17": 1700 + F.floor(d / 3),
        "C18": k % 4,
        "C19": 5 + e % 13,
        "C20": F.when(e % 2 == 0, -1).otherwise(100000 + k % 20),
        "C21": F.least(F.floor(F.col("value") / 10), F.lit(20)),
    }
    types = {"id": "string", "site_id": "string", "site_domain": "string", "site_category": "string",
             "app_id": "string", "app_domain": "string", "app_category": "string",
             "device_id": "string", "device_ip": "string", "device_model": "string"}
    return events.select(*[c.cast(types.get(n, "int")).alias(n) for n, c in cols.items()])
