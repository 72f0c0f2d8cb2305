"""Validation and normalisation of the raw feeds, with a quarantine for bad rows.

Every feed splits into clean events (normalised, with an ``event_time``
timestamp) and rejected rows (original values plus the first failed check as
``reason``); clean plus rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import event_time, event_time_millis
from tidemark.session import run_folder
from tidemark.sources.sinks import write_outputs
from tidemark.sources.tables import read_feed


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def split_checked(raw: DataFrame, checks: Sequence[tuple[Column, str]],
                  clean: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """(clean rows projected by ``clean``, rejected rows with ``reason``).

    ``checks`` are (is_bad, reason) pairs; the first bad check names the reason.
    """
    reason = F.lit(None).cast("string")
    for bad, why in reversed(list(checks)):
        reason = F.when(bad, F.lit(why)).otherwise(reason)
    tagged = raw.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).select(*clean)
    rejected = tagged.where(F.col("reason").isNotNull())
    return good, rejected


def run_ingest(clean_and_rejects: tuple[DataFrame, DataFrame], out: str, table: str) -> dict[str, str]:
    """Write clean events to ``{out}/{table}`` and rejects to ``{out}/{table}_quarantine``."""
    clean, rejects = clean_and_rejects
    return write_outputs({table: clean, f"{table}_quarantine": rejects}, out)


def ingest_user_behavior(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    b = F.lower(F.trim("behavior"))
    return split_checked(raw, [
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("item_id").isNull(), "missing item_id"),
        (F.col("ts").isNull(), "missing ts"),
        (~F.coalesce(b.isin("pv", "buy", "cart", "fav"), F.lit(False)), "unknown behavior"),
    ], ["user_id", "item_id", "category_id", b.alias("behavior"), event_time("ts").alias("event_time")])


def ingest_login_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = F.lower(F.trim("login_state"))
    return split_checked(raw, [
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("ts").isNull(), "missing ts"),
        (~F.coalesce(s.isin("success", "fail"), F.lit(False)), "unknown login_state"),
    ], ["user_id", "ip", s.alias("login_state"), event_time("ts").alias("event_time")])


def ingest_marketing_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    b = F.upper(F.trim("behavior"))
    return split_checked(raw, [
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("ts_ms").isNull(), "missing ts_ms"),
        (~F.coalesce(b.isin("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"), F.lit(False)), "unknown behavior"),
        (_blank(F.col("channel")), "missing channel"),
    ], ["user_id", b.alias("behavior"), F.lower(F.trim("channel")).alias("channel"),
        event_time_millis("ts_ms").alias("event_time")])


def ingest_ad_clicks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_checked(raw, [
        (F.col("user_id").isNull(), "missing user_id"),
        (F.col("ad_id").isNull(), "missing ad_id"),
        (F.col("ts").isNull(), "missing ts"),
        (_blank(F.col("province")), "missing province"),
    ], ["user_id", "ad_id", F.lower(F.trim("province")).alias("province"),
        F.lower(F.trim("city")).alias("city"), event_time("ts").alias("event_time")])


def ingest_order_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    kind = F.lower(F.trim("event_type"))
    tx = F.when(F.trim("tx_id") != "", F.trim("tx_id"))
    return split_checked(raw, [
        (F.col("order_id").isNull(), "missing order_id"),
        (F.col("ts").isNull(), "missing ts"),
        (~F.coalesce(kind.isin("create", "pay"), F.lit(False)), "unknown event_type"),
        ((kind == "pay") & tx.isNull(), "pay without tx_id"),
    ], ["order_id", kind.alias("event_type"), F.when(kind == "pay", tx).alias("tx_id"),
        event_time("ts").alias("event_time")])


def ingest_receipt_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_checked(raw, [
        (_blank(F.col("tx_id")), "missing tx_id"),
        (F.col("ts").isNull(), "missing ts"),
    ], [F.trim("tx_id").alias("tx_id"), F.lower(F.trim("pay_channel")).alias("pay_channel"),
        event_time("ts").alias("event_time")])


INGESTERS = {
    "user_behavior": ingest_user_behavior,
    "login_events": ingest_login_events,
    "marketing_events": ingest_marketing_events,
    "ad_clicks": ingest_ad_clicks,
    "order_events": ingest_order_events,
    "receipt_events": ingest_receipt_events,
}


def ingest_feed(spark: SparkSession, base: str, feed: str) -> tuple[DataFrame, DataFrame]:
    return INGESTERS[feed](read_feed(spark, base, feed))


# --- oracle SQL (DuckDB) -----------------------------------------------------

INGEST_USER_BEHAVIOR_SQL = """
SELECT user_id, item_id, category_id, lower(trim(behavior)) AS behavior, make_timestamp(ts * 1000000) AS event_time
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  AND lower(trim(behavior)) IN ('pv', 'buy', 'cart', 'fav')
"""

INGEST_LOGIN_EVENTS_SQL = """
SELECT user_id, ip, lower(trim(login_state)) AS login_state, make_timestamp(ts * 1000000) AS event_time
FROM login_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(login_state)) IN ('success', 'fail')
"""

INGEST_MARKETING_EVENTS_SQL = """
SELECT user_id, upper(trim(behavior)) AS behavior, lower(trim(channel)) AS channel,
       make_timestamp(ts_ms * 1000) AS event_time
FROM marketing_events
WHERE user_id IS NOT NULL AND ts_ms IS NOT NULL
  AND upper(trim(behavior)) IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
  AND channel IS NOT NULL AND trim(channel) <> ''
"""

INGEST_AD_CLICKS_SQL = """
SELECT user_id, ad_id, lower(trim(province)) AS province, lower(trim(city)) AS city,
       make_timestamp(ts * 1000000) AS event_time
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
  AND province IS NOT NULL AND trim(province) <> ''
"""

INGEST_ORDER_EVENTS_SQL = """
SELECT order_id, lower(trim(event_type)) AS event_type,
       CASE WHEN lower(trim(event_type)) = 'pay' THEN nullif(trim(tx_id), '') END AS tx_id,
       make_timestamp(ts * 1000000) AS event_time
FROM order_events
WHERE order_id IS NOT NULL AND ts IS NOT NULL AND lower(trim(event_type)) IN ('create', 'pay')
  AND NOT (lower(trim(event_type)) = 'pay' AND nullif(trim(tx_id), '') IS NULL)
"""

INGEST_RECEIPT_EVENTS_SQL = """
SELECT trim(tx_id) AS tx_id, lower(trim(pay_channel)) AS pay_channel, make_timestamp(ts * 1000000) AS event_time
FROM receipt_events
WHERE tx_id IS NOT NULL AND trim(tx_id) <> '' AND ts IS NOT NULL
"""


# --- jobs ---------------------------------------------------------------------

def _ingested(spark, base, feed: str) -> DataFrame:
    """Write a feed's clean events and its quarantine to a folder of this run; return the clean events."""
    paths = run_ingest(ingest_feed(spark, base, feed), run_folder(spark, f"ingest_{feed}"), feed)
    return spark.read.parquet(paths[feed])


def ingest_user_behavior_job(spark, base):
    return _ingested(spark, base, "user_behavior")


def ingest_login_events_job(spark, base):
    return _ingested(spark, base, "login_events")


def ingest_marketing_events_job(spark, base):
    return _ingested(spark, base, "marketing_events")


def ingest_ad_clicks_job(spark, base):
    return _ingested(spark, base, "ad_clicks")


def ingest_order_events_job(spark, base):
    return _ingested(spark, base, "order_events")


def ingest_receipt_events_job(spark, base):
    return _ingested(spark, base, "receipt_events")
