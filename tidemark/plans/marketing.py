"""App-marketing analytics: promotion counts per channel over sliding windows,
daily funnels and channel audiences.

Times are epoch milliseconds; windows start at multiples of 5 seconds, so a
row's pane is its whole second floored to 5 s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR, event_time, event_time_millis, local_day, millis_to_seconds
from tidemark.operators.arrival import prior_high_water
from tidemark.operators.sliding import sliding_window_counts
from tidemark.sources.tables import read_feed

FEED = "marketing_events"
SIZE, SLIDE = HOUR, 5
LATENESS = 900
STAGES = ("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL")


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, FEED)


def _seconds(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts_ms").isNotNull()).withColumn("t", millis_to_seconds("ts_ms"))


def marketing_by_channel(events: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Events per channel and behavior (as stored) in every sliding window, without uninstalls."""
    kept = _seconds(events).where(F.col("channel").isNotNull() & F.col("behavior").isNotNull()
                                  & (F.upper("behavior") != "UNINSTALL"))
    counts = sliding_window_counts(kept, ["channel", "behavior"], "t", size, slide)
    return counts.select("channel", "behavior", event_time("window_end").alias("window_end"), "cnt")


def marketing_total(events: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """All events except exact 'UNINSTALL' rows in every sliding window, labelled 'total'."""
    kept = _seconds(events).where(F.col("behavior").isNull() | (F.col("behavior") != "UNINSTALL"))
    counts = sliding_window_counts(kept, [], "t", size, slide)
    return counts.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"),
                         event_time("window_end").alias("window_end"), "cnt")


def _normalized(events: DataFrame) -> DataFrame:
    channel = F.lower(F.trim("channel"))
    return (_seconds(events)
            .withColumn("channel", channel).withColumn("stage", F.upper(F.trim("behavior")))
            .where(F.col("channel").isNotNull() & (F.col("channel") != "")))


def marketing_funnel_daily(events: DataFrame) -> DataFrame:
    rows = _normalized(events).where(F.col("stage").isin(*STAGES))
    stage = F.col("stage")
    return rows.groupBy("channel", local_day("t").alias("day")).agg(
        F.count_if(stage == "CLICK").alias("clicks"), F.count_if(stage == "DOWNLOAD").alias("downloads"),
        F.count_if(stage == "INSTALL").alias("installs"),
        F.count_if(stage == "UNINSTALL").alias("uninstalls"))


def channel_daily_users(events: DataFrame) -> DataFrame:
    rows = _normalized(events).where(F.col("stage").isNotNull() & (F.col("stage") != "UNINSTALL"))
    stage = F.col("stage")
    engaged = F.when(stage.isin("CLICK", "DOWNLOAD", "INSTALL"), F.col("user_id"))
    installer = F.when(stage == "INSTALL", F.col("user_id"))
    return rows.groupBy("channel", local_day("t").alias("day")).agg(
        F.count_distinct(engaged).alias("users"), F.count_distinct(installer).alias("installers"))


def channel_conversion_daily(events: DataFrame) -> DataFrame:
    """Per channel and UTC+8 day: installs per click (null without clicks), to rank channels."""
    funnel = marketing_funnel_daily(events)
    rate = F.when(F.col("clicks") > 0, F.col("installs") / F.col("clicks"))
    return funnel.select("channel", "day", "clicks", "installs", rate.cast("double").alias("install_rate"))


def late_marketing_rows(arrivals: DataFrame, size: int = SIZE, slide: int = SLIDE, lateness: int = LATENESS) -> DataFrame:
    """Counted events that arrive after some of their windows have closed, with the number of those.

    A window closes ``lateness`` seconds after its end, by the largest time of all
    events that arrived before.
    """
    timed = prior_high_water(arrivals.where("seq is not null and ts_ms is not null"), "seq", "ts_ms", "newest")
    kept = timed.where("channel is not null and upper(behavior) <> 'UNINSTALL'")
    first_end = F.col("ts_ms") - F.pmod("ts_ms", F.lit(slide * 1000)) + slide * 1000
    overdue = F.col("newest") - lateness * 1000 - first_end
    missed = F.least(F.floor(overdue / (slide * 1000)) + 1, F.lit(size // slide)).cast("int")
    return kept.where(overdue >= 0).select("seq", "user_id", "behavior", "channel", event_time_millis("ts_ms").alias("ts"),
                                           event_time_millis("newest").alias("newest"), missed.alias("missed_windows"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

_DUCK_SEC = "(ts_ms // 1000)"

MARKETING_BY_CHANNEL_SQL = f"""
SELECT channel, behavior, make_timestamp(e * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT channel, behavior, unnest(range({_DUCK_SEC} - {_DUCK_SEC} % 5 + 5,
                                             {_DUCK_SEC} - {_DUCK_SEC} % 5 + 3601, 5)) AS e
      FROM marketing_events
      WHERE channel IS NOT NULL AND behavior IS NOT NULL AND upper(behavior) <> 'UNINSTALL'
        AND ts_ms IS NOT NULL)
GROUP BY ALL
"""

MARKETING_TOTAL_SQL = f"""
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(e * 1000000) AS window_end,
       count(*) AS cnt
FROM (SELECT unnest(range({_DUCK_SEC} - {_DUCK_SEC} % 5 + 5, {_DUCK_SEC} - {_DUCK_SEC} % 5 + 3601, 5)) AS e
      FROM marketing_events
      WHERE (behavior IS NULL OR behavior <> 'UNINSTALL') AND ts_ms IS NOT NULL)
GROUP BY ALL
"""

_DUCK_NORM = f"""
n AS (SELECT user_id, lower(trim(channel)) AS channel, upper(trim(behavior)) AS stage,
             CAST(make_timestamp(({_DUCK_SEC} + 28800) * 1000000) AS DATE) AS day
      FROM marketing_events
      WHERE ts_ms IS NOT NULL AND channel IS NOT NULL AND trim(channel) <> '')
"""

MARKETING_FUNNEL_DAILY_SQL = f"""
WITH {_DUCK_NORM}
SELECT channel, day, count(*) FILTER (WHERE stage = 'CLICK') AS clicks,
       count(*) FILTER (WHERE stage = 'DOWNLOAD') AS downloads,
       count(*) FILTER (WHERE stage = 'INSTALL') AS installs,
       count(*) FILTER (WHERE stage = 'UNINSTALL') AS uninstalls
FROM n WHERE stage IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL') GROUP BY ALL
"""

CHANNEL_DAILY_USERS_SQL = f"""
WITH {_DUCK_NORM}
SELECT channel, day,
       count(DISTINCT user_id) FILTER (WHERE stage IN ('CLICK', 'DOWNLOAD', 'INSTALL')) AS users,
       count(DISTINCT user_id) FILTER (WHERE stage = 'INSTALL') AS installers
FROM n WHERE stage <> 'UNINSTALL' GROUP BY ALL
"""


CHANNEL_CONVERSION_DAILY_SQL = f"""
WITH {_DUCK_NORM}
SELECT channel, day, count(*) FILTER (WHERE stage = 'CLICK') AS clicks,
       count(*) FILTER (WHERE stage = 'INSTALL') AS installs,
       CASE WHEN clicks > 0 THEN installs / clicks END AS install_rate
FROM n WHERE stage IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL') GROUP BY ALL
"""


LATE_MARKETING_ROWS_SQL = """
WITH m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
           FROM marketing_arrivals),
e AS (SELECT *, unnest(range(ts_ms - ts_ms % 5000 + 5000, ts_ms - ts_ms % 5000 + 3600001, 5000)) AS window_end
      FROM m WHERE channel IS NOT NULL AND upper(behavior) <> 'UNINSTALL')
SELECT seq, user_id, behavior, channel, make_timestamp(ts_ms * 1000) AS ts, make_timestamp(newest * 1000) AS newest,
       CAST(count(*) AS INTEGER) AS missed_windows
FROM e WHERE newest >= window_end + 900000 GROUP BY ALL
"""


# --- jobs ---------------------------------------------------------------------

def marketing_by_channel_job(spark, base):
    return marketing_by_channel(_feed(spark, base))


def marketing_total_job(spark, base):
    return marketing_total(_feed(spark, base))


def marketing_funnel_daily_job(spark, base):
    return marketing_funnel_daily(_feed(spark, base))


def channel_daily_users_job(spark, base):
    return channel_daily_users(_feed(spark, base))


def channel_conversion_daily_job(spark, base):
    return channel_conversion_daily(_feed(spark, base))


def late_marketing_rows_job(spark, base):
    return late_marketing_rows(read_feed(spark, base, "marketing_arrivals"))
