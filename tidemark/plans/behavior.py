"""Behaviour-feed analytics: trending items and categories, page views and visitors.

The behaviour feed is the largest feed (user, item, category, behavior, epoch
seconds). One item can hold a tenth of all rows; every aggregate here is
partially aggregated before its shuffle, so a hot item costs one row per map
task and pane, never a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import visitor_slot
from tidemark.functions.text import ranking_board
from tidemark.functions.time import HOUR, event_time, local_day, tumbling_end
from tidemark.operators.sliding import sliding_window_counts, sliding_window_top_n
from tidemark.operators.topn import positions, top_n
from tidemark.session import run_folder
from tidemark.sources.sinks import read_latest, upsert_version
from tidemark.sources.tables import read_feed
from tidemark.sources.text import to_csv_line
from tidemark.sources.topic import write_topic

FEED = "user_behavior"
SIZE, SLIDE = HOUR, 300
BEHAVIORS = ("pv", "buy", "cart", "fav")


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, FEED)


def exact_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behavior is exactly 'pv' (case and spaces matter), with a time."""
    return behavior.where((F.col("behavior") == "pv") & F.col("ts").isNotNull())


def loose_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behavior is 'pv' ignoring case (not trimmed), with a time."""
    return behavior.where((F.lower("behavior") == "pv") & F.col("ts").isNotNull())


def normalized_behavior(c: str = "behavior"):
    return F.lower(F.trim(F.col(c)))


# --- sliding-window rankings -------------------------------------------------

def view_counts(behavior: DataFrame, key: str = "item_id", size: int = SIZE,
                slide: int = SLIDE) -> DataFrame:
    """Views per key in every sliding window holding a view; window_end as epoch seconds."""
    views = exact_views(behavior).where(F.col(key).isNotNull())
    return sliding_window_counts(views, [key], "ts", size, slide)


def item_view_counts(behavior: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    counts = view_counts(behavior, "item_id", size, slide)
    return counts.select("item_id", event_time("window_end").alias("window_end"), "cnt")


def hot_keys(behavior: DataFrame, key: str, n: int = 5, size: int = SIZE,
             slide: int = SLIDE) -> DataFrame:
    """Top n keys by views per window: window_end, rank, key, cnt."""
    views = exact_views(behavior).where(F.col(key).isNotNull())
    ranked = sliding_window_top_n(views, key, "ts", size, slide, n)
    return ranked.select(event_time("window_end").alias("window_end"), "rank", key, "cnt")


def hot_items(behavior: DataFrame, n: int = 5, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    return hot_keys(behavior, "item_id", n, size, slide)


def hot_categories(behavior: DataFrame, n: int = 5, size: int = SIZE,
                   slide: int = SLIDE) -> DataFrame:
    return hot_keys(behavior, "category_id", n, size, slide)


# The ranking as one declarative query over a registered view: views are
# reduced to one count per item and pane before panes are spread to the
# windows that hold them, then ranked per window end. Every window that holds a
# pane has n items with at least the count of the pane's nth item. An item with
# fewer views in all such windows together ranks in none of them, so its pane
# is not spread.
CONTENDERS_SPARK_SQL = """
WITH views AS (
  SELECT item_id, ts - pmod(ts, {slide}) AS pane
  FROM {view} WHERE behavior = 'pv' AND ts IS NOT NULL),
panes AS (
  SELECT item_id, pane, count(*) AS n FROM views GROUP BY item_id, pane),
leaders AS (
  SELECT pane, n, row_number() OVER (PARTITION BY pane ORDER BY n DESC) AS place FROM panes WHERE n > 1),
bars AS (
  SELECT pane, n AS bar FROM leaders WHERE place = {n}),
nearby AS (
  SELECT item_id, pane, n, sum(n) OVER (PARTITION BY item_id ORDER BY pane
                                        RANGE BETWEEN {size} - {slide} PRECEDING AND {size} - {slide} FOLLOWING) AS most
  FROM panes),
contenders AS (
  SELECT item_id, nearby.pane, n FROM nearby LEFT JOIN bars ON nearby.pane = bars.pane WHERE bar IS NULL OR most >= bar)
"""
HOT_ITEMS_SPARK_SQL = CONTENDERS_SPARK_SQL + """,
windows AS (
  SELECT item_id, window_end, sum(n) AS cnt
  FROM contenders LATERAL VIEW explode(sequence(pane + {slide}, pane + {size}, {slide})) e AS window_end
  GROUP BY item_id, window_end),
ranked AS (
  SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank,
         item_id, cnt
  FROM windows)
SELECT timestamp_seconds(window_end) AS window_end, rank, item_id, cnt
FROM ranked WHERE rank <= {n}
"""


def hot_items_sql(spark: SparkSession, behavior: DataFrame, view: str = "user_behavior",
                  n: int = 5, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    behavior.createOrReplaceTempView(view)
    return spark.sql(HOT_ITEMS_SPARK_SQL.format(view=view, n=n, size=size, slide=slide))


def hot_items_leaderboard(behavior: DataFrame, n: int = 5, size: int = SIZE,
                          slide: int = SLIDE) -> DataFrame:
    """One printable board per window; the list per window is at most n long."""
    ranked = hot_items(behavior, n, size, slide)
    entries = F.collect_list(F.struct("rank", F.col("item_id").alias("key"), "cnt"))
    boards = ranked.groupBy("window_end").agg(entries.alias("entries"))
    return boards.select("window_end", ranking_board("window_end", "entries", "item", "views")
                         .alias("leaderboard"))


def hot_items_by_category(behavior: DataFrame, n: int = 3) -> DataFrame:
    """Top n items per category and UTC+8 day."""
    views = exact_views(behavior).where(F.col("category_id").isNotNull())
    counts = (views.groupBy(local_day("ts").alias("day"), "category_id", "item_id")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_n(counts, ["day", "category_id"], [F.col("cnt").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", "category_id", "rank", "item_id", "cnt")


# --- hourly and daily statistics --------------------------------------------

def behavior_counts_hourly(behavior: DataFrame) -> DataFrame:
    b = normalized_behavior()
    kind = F.when(b.isin(*BEHAVIORS), b).otherwise(F.lit("other"))
    rows = behavior.where(F.col("ts").isNotNull())
    return (rows.groupBy(event_time(tumbling_end("ts")).alias("window_end"), kind.alias("behavior"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def item_conversion_daily(behavior: DataFrame) -> DataFrame:
    b = normalized_behavior()
    rows = behavior.where(F.col("ts").isNotNull() & b.isin("pv", "buy"))
    is_view, is_buy = b == "pv", b == "buy"
    out = rows.groupBy("item_id", local_day("ts").alias("day")).agg(
        F.count_if(is_view).alias("views"), F.count_if(is_buy).alias("buys"),
        F.count_distinct(F.when(is_buy, F.col("user_id"))).alias("buyers"))
    conversion = F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
    return out.withColumn("conversion", conversion.cast("double"))


def page_views(behavior: DataFrame) -> DataFrame:
    """Views per UTC hour; partial aggregation keeps the shuffle at one row per hour per task."""
    return (loose_views(behavior).groupBy(event_time(tumbling_end("ts")).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def page_views_salted(behavior: DataFrame, buckets: int = 10) -> DataFrame:
    """Hourly views summed from per-bucket partial counts.

    The bucket is a hash of the whole row, so it is the same on every retry;
    the result equals ``page_views`` for any number of buckets.
    """
    views = loose_views(behavior)
    bucket = F.pmod(F.xxhash64("user_id", "item_id", "category_id", "behavior", "ts"), F.lit(buckets))
    partial = (views.groupBy(tumbling_end("ts").alias("hour_end"), bucket.alias("bucket"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (partial.groupBy(event_time("hour_end").alias("window_end"))
            .agg(F.sum("n").cast("long").alias("cnt")))


def unique_visitors(behavior: DataFrame) -> DataFrame:
    return (loose_views(behavior).groupBy(event_time(tumbling_end("ts")).alias("window_end"))
            .agg(F.count_distinct("user_id").alias("uv")))


def approx_unique_visitors(behavior: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct viewers per hour from a theta sketch of 2^lg_entries entries:
    exact below that many users, about 0.8% relative error above."""
    sketch = F.theta_sketch_agg("user_id", lg_entries)
    return (loose_views(behavior).groupBy(event_time(tumbling_end("ts")).alias("window_end"))
            .agg(F.theta_sketch_estimate(sketch).alias("uv")))


def _hourly_visitors(behavior: DataFrame) -> DataFrame:
    """Distinct (hour, user) pairs among views with the hour's first view time.

    Hashing user ids into slots happens after this reduction, so its cost
    follows the number of visitors per hour, not the number of rows.
    """
    views = loose_views(behavior)
    return views.groupBy(tumbling_end("ts").alias("hour_end"), "user_id").agg(F.min("ts").alias("first_ts"))


def unique_visitors_bitmap(behavior: DataFrame, fixed_memory: bool = False) -> DataFrame:
    """Distinct visitor slots per hour (exact for the slot hash).

    By default slots are counted as a distributed distinct count over the
    (hour, slot) pairs. With ``fixed_memory`` every (hour, chunk of 32,768
    slots) is one bitmap aggregate instead, so no window ever holds more than
    the 2^29-bit bitmap whatever the number of visitors.
    """
    pairs = _hourly_visitors(behavior).select("hour_end", visitor_slot("user_id").alias("slot"))
    if fixed_memory:
        chunks = (pairs.groupBy("hour_end", F.bitmap_bucket_number("slot").alias("chunk"))
                  .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).alias("n")))
        return (chunks.groupBy(event_time("hour_end").alias("window_end"))
                .agg(F.sum("n").cast("long").alias("uv")))
    return (pairs.groupBy(event_time("hour_end").alias("window_end"))
            .agg(F.count_distinct("slot").alias("uv")))


def run_unique_visitors_bitmap(behavior: DataFrame, path: str, version: int = 0) -> DataFrame:
    """Store the latest count per window in a keyed table and return the table.

    Each run is a version; windows that a later run doesn't count keep their row.
    """
    upsert_version(unique_visitors_bitmap(behavior), path, version)
    return read_latest(behavior.sparkSession, path, ["window_end"])


def running_unique_visitors(behavior: DataFrame) -> DataFrame:
    """Per hour, each slot's first view time and its 1-based position among the
    hour's slots ordered by first view time, then slot.

    Positions are numbered per (hour, second) with per-second offsets
    (:func:`positions`), so a busy hour is not one task.
    """
    visitors = _hourly_visitors(behavior).withColumn("slot", visitor_slot("user_id"))
    firsts = visitors.groupBy("hour_end", "slot").agg(F.min("first_ts").alias("first_ts"))
    ranked = positions(firsts, ["hour_end"], "first_ts", [F.col("slot")], "uv")
    return ranked.select(event_time("hour_end").alias("window_end"),
                         event_time("first_ts").alias("ts"), F.col("uv").cast("long").alias("uv"))


def daily_unique_users(behavior: DataFrame) -> DataFrame:
    rows = behavior.where(F.col("ts").isNotNull())
    buyer = F.when(normalized_behavior() == "buy", F.col("user_id"))
    return rows.groupBy(local_day("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count_distinct(buyer).alias("buyers"))


def uv_hash_slots(behavior: DataFrame) -> DataFrame:
    """Every distinct user with its bitmap slot and the number of users sharing it."""
    users = behavior.select("user_id").distinct().withColumn("slot", visitor_slot("user_id"))
    return users.withColumn("sharers", F.count(F.lit(1)).over(Window.partitionBy("slot")))


# --- publishing to a message topic ----------------------------------------------

BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def behavior_messages(behavior: DataFrame) -> DataFrame:
    """One comma-separated ``value`` per row, nulls as empty fields, repeats kept."""
    return behavior.select(to_csv_line(behavior, BEHAVIOR_FIELDS).alias("value"))


def publish_behavior(behavior: DataFrame, servers: str, topic: str) -> None:
    """Write every behaviour row to the topic; consumers read it from the earliest offset."""
    write_topic(behavior_messages(behavior), servers, topic)


# --- oracle SQL (DuckDB, feeds registered as views under their names) -------

_DUCK_VIEWS = "(behavior = 'pv' AND ts IS NOT NULL)"
_DUCK_LOOSE = "(lower(behavior) = 'pv' AND ts IS NOT NULL)"
_DUCK_SLOT = ("list_reduce(str_split(CAST(user_id AS VARCHAR), ''), "
              "lambda h, c: (h * 61 + ascii(c)) % 536870912, CAST(0 AS BIGINT))")

ITEM_VIEW_COUNTS_SQL = f"""
SELECT item_id, make_timestamp(e * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT item_id, unnest(range(ts - ts % 300 + 300, ts - ts % 300 + 3601, 300)) AS e
      FROM user_behavior WHERE {_DUCK_VIEWS})
GROUP BY item_id, e
"""


def _duck_hot(key: str, n: int, extra: str = "") -> str:
    return f"""
WITH c AS (
  SELECT {key}, e, count(*) AS cnt
  FROM (SELECT {key}, unnest(range(ts - ts % 300 + 300, ts - ts % 300 + 3601, 300)) AS e
        FROM user_behavior WHERE {_DUCK_VIEWS} {extra})
  GROUP BY {key}, e),
r AS (SELECT e, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, {key}) AS rank, {key}, cnt FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, {key}, cnt
FROM r WHERE rank <= {n}
"""


HOT_ITEMS_SQL = _duck_hot("item_id", 5)
HOT_CATEGORIES_SQL = _duck_hot("category_id", 5, "AND category_id IS NOT NULL")

HOT_ITEMS_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day, category_id, item_id,
         count(*) AS cnt
  FROM user_behavior WHERE {_DUCK_VIEWS} AND category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY cnt DESC, item_id) AS rank
      FROM c)
SELECT day, category_id, CAST(rank AS INTEGER) AS rank, item_id, cnt FROM r WHERE rank <= 3
"""

BEHAVIOR_COUNTS_HOURLY_SQL = """
SELECT make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       CASE WHEN lower(trim(behavior)) IN ('pv', 'buy', 'cart', 'fav') THEN lower(trim(behavior))
            ELSE 'other' END AS b,
       count(*) AS cnt
FROM user_behavior WHERE ts IS NOT NULL GROUP BY ALL
"""

ITEM_CONVERSION_DAILY_SQL = """
SELECT item_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE lower(trim(behavior)) = 'pv') AS views,
       count(*) FILTER (WHERE lower(trim(behavior)) = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'buy') AS buyers,
       CASE WHEN views > 0 THEN buys / views END AS conversion
FROM user_behavior WHERE ts IS NOT NULL AND lower(trim(behavior)) IN ('pv', 'buy')
GROUP BY ALL
"""

PAGE_VIEWS_SQL = f"""
SELECT make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end, count(*) AS cnt
FROM user_behavior WHERE {_DUCK_LOOSE} GROUP BY ALL
"""

UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM user_behavior WHERE {_DUCK_LOOSE} GROUP BY ALL
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end, count(DISTINCT {_DUCK_SLOT}) AS uv
FROM user_behavior WHERE {_DUCK_LOOSE} GROUP BY ALL
"""

RUNNING_UNIQUE_VISITORS_SQL = f"""
WITH f AS (
  SELECT ts - ts % 3600 + 3600 AS h, {_DUCK_SLOT} AS slot, min(ts) AS first_ts
  FROM user_behavior WHERE {_DUCK_LOOSE} GROUP BY ALL)
SELECT make_timestamp(h * 1000000) AS window_end, make_timestamp(first_ts * 1000000) AS ts,
       row_number() OVER (PARTITION BY h ORDER BY first_ts, slot) AS uv
FROM f
"""

DAILY_UNIQUE_USERS_SQL = """
SELECT CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE lower(trim(behavior)) = 'buy') AS buyers
FROM user_behavior WHERE ts IS NOT NULL GROUP BY ALL
"""

BEHAVIOR_TOPIC_LOADER_SQL = """
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''),
                 coalesce(CAST(ts AS VARCHAR), '')) AS value
FROM user_behavior
"""

UV_HASH_SLOTS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM user_behavior),
s AS (SELECT user_id, {_DUCK_SLOT} AS slot FROM u)
SELECT user_id, slot, count(*) OVER (PARTITION BY slot) AS sharers FROM s
"""


# --- jobs ---------------------------------------------------------------------

def item_view_counts_job(spark, base):
    return item_view_counts(_feed(spark, base))


def hot_items_job(spark, base):
    return hot_items(_feed(spark, base))


def hot_items_sql_job(spark, base):
    return hot_items_sql(spark, _feed(spark, base))


def hot_items_leaderboard_job(spark, base):
    return hot_items_leaderboard(_feed(spark, base))


def hot_categories_job(spark, base):
    return hot_categories(_feed(spark, base))


def hot_items_by_category_job(spark, base):
    return hot_items_by_category(_feed(spark, base))


def behavior_counts_hourly_job(spark, base):
    return behavior_counts_hourly(_feed(spark, base))


def item_conversion_daily_job(spark, base):
    return item_conversion_daily(_feed(spark, base))


def page_views_job(spark, base):
    return page_views(_feed(spark, base))


def page_views_salted_job(spark, base):
    return page_views_salted(_feed(spark, base))


def unique_visitors_job(spark, base):
    return unique_visitors(_feed(spark, base))


def approx_unique_visitors_job(spark, base):
    return approx_unique_visitors(_feed(spark, base))


def unique_visitors_bitmap_job(spark, base):
    return run_unique_visitors_bitmap(_feed(spark, base), run_folder(spark, "unique_visitors_bitmap"))


def running_unique_visitors_job(spark, base):
    return running_unique_visitors(_feed(spark, base))


def daily_unique_users_job(spark, base):
    return daily_unique_users(_feed(spark, base))


def behavior_topic_loader_job(spark, base):
    return behavior_messages(_feed(spark, base))


def uv_hash_slots_job(spark, base):
    return uv_hash_slots(_feed(spark, base))
