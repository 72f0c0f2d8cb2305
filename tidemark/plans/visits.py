"""Visits of each user, and the promotion channels that bring purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR, event_time, local_day
from tidemark.operators.asof import with_latest
from tidemark.operators.sessions import with_session_start
from tidemark.plans.behavior import normalized_behavior
from tidemark.sources.tables import read_feed

VISIT_GAP = 1800


def user_visits(behavior: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """One row per visit: a user's events of any kind with no pause longer than ``gap`` seconds."""
    rows = with_session_start(behavior.where(F.col("ts").isNotNull()), ["user_id"], "ts", gap, "started")
    kind = normalized_behavior()
    return rows.groupBy("user_id", event_time("started").alias("started_at")).agg(
        event_time(F.max("ts")).alias("ended_at"), F.count(F.lit(1)).alias("events"), F.count_if(kind == "pv").alias("views"),
        F.count_if(kind == "buy").alias("buys"), F.count_distinct("item_id").alias("items"))


def purchase_channels(behavior: DataFrame, marketing: DataFrame) -> DataFrame:
    """Purchases and buyers per UTC+8 day and channel of the latest promotion that reached the buyer before (null: none)."""
    buys = behavior.where((normalized_behavior() == "buy") & F.col("ts").isNotNull()).select(
        "user_id", "ts", (F.col("ts") * 1000).alias("ts_ms"))
    reached = marketing.where(F.upper(F.trim("behavior")).isin("CLICK", "DOWNLOAD", "INSTALL")).select(
        "user_id", "ts_ms", F.lower(F.trim("channel")).alias("channel")).where("channel <> '' and ts_ms is not null")
    found = with_latest(buys, reached, ["user_id"], "ts_ms", "channel", HOUR * 1000)
    return found.groupBy("channel", local_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("buys"), F.count_distinct("user_id").alias("buyers"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

USER_VISITS_SQL = """
WITH g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause FROM user_behavior WHERE ts IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN pause > 1800 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS started_at, make_timestamp(max(ts) * 1000000) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE lower(trim(behavior)) = 'pv') AS views,
       count(*) FILTER (WHERE lower(trim(behavior)) = 'buy') AS buys, count(DISTINCT item_id) AS items
FROM v GROUP BY user_id, visit
"""

PURCHASE_CHANNELS_SQL = """
WITH b AS (SELECT user_id, ts FROM user_behavior WHERE lower(trim(behavior)) = 'buy' AND ts IS NOT NULL),
p AS (SELECT user_id, ts_ms, min(lower(trim(channel))) AS channel FROM marketing_events
      WHERE upper(trim(behavior)) IN ('CLICK', 'DOWNLOAD', 'INSTALL') AND trim(channel) <> '' AND ts_ms IS NOT NULL
      GROUP BY user_id, ts_ms)
SELECT p.channel, CAST(make_timestamp((b.ts + 28800) * 1000000) AS DATE) AS day, count(*) AS buys,
       count(DISTINCT b.user_id) AS buyers
FROM b ASOF LEFT JOIN p ON b.user_id = p.user_id AND b.ts * 1000 >= p.ts_ms GROUP BY ALL
"""


# --- jobs ---------------------------------------------------------------------

def user_visits_job(spark, base):
    return user_visits(read_feed(spark, base, "user_behavior"))


def purchase_channels_job(spark, base):
    return purchase_channels(read_feed(spark, base, "user_behavior"), read_feed(spark, base, "marketing_events"))
