"""Ad-click analytics and click-fraud control.

A user's clicks on one ad are capped per UTC+8 day: the first ``limit`` count,
click ``limit + 1`` raises one blacklist warning, and the rest are dropped.
The cap is a ``row_number() <= limit + 1`` per (user, ad, day), which Spark
plans as a partial per-task limit before the shuffle, so even a bot group
holding a large share of all clicks ships at most limit + 1 rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import click_warning
from tidemark.functions.time import HOUR, event_time, local_day
from tidemark.operators.sliding import sliding_window_counts
from tidemark.operators.topn import top_n
from tidemark.session import run_folder
from tidemark.sources.sinks import write_routed
from tidemark.sources.tables import read_feed

FEED = "ad_clicks"
SIZE, SLIDE = HOUR, 300
CLICK_LIMIT = 100
CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts"]


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, FEED)


def province_counts(clicks: DataFrame, size: int = SIZE, slide: int = SLIDE,
                    seconds: str = "ts") -> DataFrame:
    """Clicks per province (as stored) in every sliding window."""
    kept = clicks.where(F.col(seconds).isNotNull() & F.col("province").isNotNull())
    counts = sliding_window_counts(kept, ["province"], seconds, size, slide)
    return counts.select("province", event_time("window_end").alias("window_end"), "cnt")


def top_ads_by_province(clicks: DataFrame, n: int = 3) -> DataFrame:
    province = F.lower(F.trim("province"))
    rows = (clicks.where(F.col("ts").isNotNull()).withColumn("province", province)
            .where(F.col("province").isNotNull() & (F.col("province") != "")))
    counts = rows.groupBy(local_day("ts").alias("day"), "province", "ad_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    ranked = top_n(counts, ["day", "province"], [F.col("cnt").desc(), F.col("ad_id").asc()], n)
    return ranked.select("day", "province", "rank", "ad_id", "cnt")


def ad_click_counts_daily(clicks: DataFrame) -> DataFrame:
    rows = clicks.where(F.col("ts").isNotNull())
    return rows.groupBy("user_id", "ad_id", local_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("clicks"), event_time(F.min("ts")).alias("first_ts"),
        event_time(F.max("ts")).alias("last_ts"))


def click_positions(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Clicks at positions 1..limit+1 of each (user, ad, UTC+8 day), ordered by
    time, then province, then city (nulls first), with the position in ``pos``."""
    rows = clicks.where(F.col("ts").isNotNull()).withColumn("day", local_day("ts"))
    return top_n(rows, ["user_id", "ad_id", "day"],
                 [F.col("ts").asc(), F.col("province").asc_nulls_first(),
                  F.col("city").asc_nulls_first()], limit + 1, rank_col="pos")


def _capped(positions: DataFrame, limit: int) -> DataFrame:
    return positions.where(F.col("pos") <= limit)


def _warnings(positions: DataFrame, limit: int) -> DataFrame:
    over = positions.where(F.col("pos") == limit + 1)
    return over.select("user_id", "ad_id", "day", event_time("ts").alias("warn_ts"),
                       F.lit(click_warning(limit)).alias("message"))


def _clicks(positions: DataFrame) -> DataFrame:
    return positions.select("user_id", "ad_id", "province", "city", event_time("ts").alias("ts"))


def click_cap(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """The first ``limit`` clicks of every user, ad and day; the rest are dropped."""
    return _clicks(_capped(click_positions(clicks, limit), limit))


def click_blacklist(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """One warning per user, ad and day, raised by click ``limit + 1``."""
    return _warnings(click_positions(clicks, limit), limit)


def capped_province_counts(clicks: DataFrame, limit: int = CLICK_LIMIT) -> DataFrame:
    """Province window counts over the capped clicks; a blacklisted group's first
    ``limit`` clicks still count."""
    return province_counts(_capped(click_positions(clicks, limit), limit))


def run_click_cap(clicks: DataFrame, out: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """Write kept clicks to the main output and the click that raises a warning to the
    ``blacklist`` output; returns both with their position ``pos``. The clicks are ranked once."""
    return write_routed(click_positions(clicks, limit), f"if(pos <= {limit}, 'clicks', 'blacklist')", out)


# --- oracle SQL (DuckDB) -----------------------------------------------------

_DUCK_DAY = "CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)"

AD_CLICKS_BY_PROVINCE_SQL = """
SELECT province, make_timestamp(e * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT province, unnest(range(ts - ts % 300 + 300, ts - ts % 300 + 3601, 300)) AS e
      FROM ad_clicks WHERE ts IS NOT NULL AND province IS NOT NULL)
GROUP BY ALL
"""

TOP_ADS_BY_PROVINCE_SQL = f"""
WITH c AS (
  SELECT {_DUCK_DAY} AS day, lower(trim(province)) AS province, ad_id, count(*) AS cnt
  FROM ad_clicks WHERE ts IS NOT NULL AND province IS NOT NULL AND trim(province) <> ''
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, province ORDER BY cnt DESC, ad_id) AS rank FROM c)
SELECT day, province, CAST(rank AS INTEGER) AS rank, ad_id, cnt FROM r WHERE rank <= 3
"""

AD_CLICK_COUNTS_DAILY_SQL = f"""
SELECT user_id, ad_id, {_DUCK_DAY} AS day, count(*) AS clicks,
       make_timestamp(min(ts) * 1000000) AS first_ts, make_timestamp(max(ts) * 1000000) AS last_ts
FROM ad_clicks WHERE ts IS NOT NULL GROUP BY ALL
"""

_DUCK_POSITIONS = f"""
p AS (SELECT *, {_DUCK_DAY} AS day,
             row_number() OVER (PARTITION BY user_id, ad_id, {_DUCK_DAY}
                                ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS pos
      FROM ad_clicks WHERE ts IS NOT NULL)
"""

CLICK_CAP_SQL = f"""
WITH {_DUCK_POSITIONS}
SELECT user_id, ad_id, province, city, make_timestamp(ts * 1000000) AS ts FROM p WHERE pos <= 100
"""

CLICK_BLACKLIST_SQL = f"""
WITH {_DUCK_POSITIONS}
SELECT user_id, ad_id, day, make_timestamp(ts * 1000000) AS warn_ts, 'click over 100times.' AS message
FROM p WHERE pos = 101
"""

AD_CLICKS_WITH_BLACKLIST_SQL = f"""
WITH {_DUCK_POSITIONS}
SELECT province, make_timestamp(e * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT province, unnest(range(ts - ts % 300 + 300, ts - ts % 300 + 3601, 300)) AS e
      FROM p WHERE pos <= 100 AND province IS NOT NULL)
GROUP BY ALL
"""


# --- jobs ---------------------------------------------------------------------

def ad_clicks_by_province_job(spark, base):
    return province_counts(_feed(spark, base))


def top_ads_by_province_job(spark, base):
    return top_ads_by_province(_feed(spark, base))


def ad_click_counts_daily_job(spark, base):
    return ad_click_counts_daily(_feed(spark, base))


def click_cap_job(spark, base):
    return _clicks(_capped(run_click_cap(_feed(spark, base), run_folder(spark, "click_cap")), CLICK_LIMIT))


def click_blacklist_job(spark, base):
    return click_blacklist(_feed(spark, base))


def ad_clicks_with_blacklist_job(spark, base):
    ranked = run_click_cap(_feed(spark, base), run_folder(spark, "ad_clicks_with_blacklist"))
    return province_counts(_capped(ranked, CLICK_LIMIT))
