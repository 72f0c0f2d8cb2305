"""What is known about each user across all feeds, and the rings of accounts that one attacker reaches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import event_time_millis
from tidemark.operators.components import components
from tidemark.operators.sequence import with_neighbours
from tidemark.plans.behavior import normalized_behavior
from tidemark.plans.logins import ORDER, login_fail_cep
from tidemark.plans.risk import RISK_USER_SUMMARY_SQL, risk_user_summary
from tidemark.sources.sinks import stored
from tidemark.sources.tables import read_feed

COUNTS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}
# Events counted in one task, and the most tasks: Spark writes up to 200 partitions without holding their rows in memory.
PART_ROWS, MOST_PARTS = 250_000, 200
# A user's events in one category are first counted in so many shares at most.
SHARES = 32


def _text(column: str) -> Column:
    """The text trimmed and in lower case; null if nothing is left."""
    text = F.lower(F.trim(column))
    return F.when(text != "", text)


def _activity(behavior: DataFrame) -> DataFrame:
    """Per user of the behaviour feed: counts of what they do, their most frequent category, and their latest time.

    Users seldom come back to a category, so there are nearly as many counts per user and
    category as events. They are made in partitions of a size of their own: a task
    that counted all rows it reads from a file would hold more the larger the file is.
    Events from different parts of the feed are counted apart and summed up
    afterwards, so a busy user is spread over many tasks.
    """
    parts = min(behavior.count() // PART_ROWS + 1, MOST_PARTS)
    events = behavior.select("user_id", "category_id", normalized_behavior().alias("kind"), "ts",
                             (F.spark_partition_id() % SHARES).alias("share"))
    shares = events.repartition(parts, "user_id", "category_id", "share").groupBy("user_id", "category_id", "share").agg(
        *(F.count_if(F.col("kind") == value).alias(name) for name, value in COUNTS.items()), F.max("ts").alias("seen"))
    per_category = shares.repartition(parts, "user_id").groupBy("user_id", "category_id").agg(
        *(F.sum(name).alias(name) for name in COUNTS), F.max("seen").alias("seen"))
    n = reduce(lambda a, b: a + b, map(F.col, COUNTS))
    most = F.when(F.col("category_id").isNotNull() & (n > 0), F.struct((-n).alias("n"), "category_id"))
    return per_category.groupBy("user_id").agg(*(F.sum(name).alias(name) for name in COUNTS), F.min(most).alias("category"),
                                               (F.max("seen") * 1000).alias("seen"))


def user_profiles(behavior: DataFrame, marketing: DataFrame, clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per user of any feed: what they do and like, where they come from, and whether they look risky.

    Every feed is reduced to one row per user before these rows are put together.
    The most frequent category and province are counted per user and value first, so
    a busy user is spread over many tasks.
    """
    done = _activity(behavior)
    installed = F.when((_text("behavior") == "install") & _text("channel").isNotNull(),
                       F.struct((-F.col("ts_ms")).alias("at"), _text("channel").alias("channel")))
    reached = marketing.groupBy("user_id").agg(F.min(installed).alias("channel"), F.max("ts_ms").alias("seen"))
    per_province = clicks.groupBy("user_id", _text("province").alias("province")).agg(
        F.count(F.lit(1)).alias("n"), (F.max("ts") * 1000).alias("seen"))
    usual = F.when(F.col("province").isNotNull(), F.struct((-F.col("n")).alias("n"), "province"))
    clicked = per_province.groupBy("user_id").agg(F.min(usual).alias("province"), F.max("seen").alias("seen"))
    came = logins.groupBy("user_id").agg((F.max("ts") * 1000).alias("seen"))
    risky = risk_user_summary(clicks, logins).select("user_id", F.lit(True).alias("risky"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [done, reached, clicked, came, risky])
    return rows.where("user_id is not null").groupBy("user_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in COUNTS),
        F.min("category")["category_id"].alias("top_category"), F.min("channel")["channel"].alias("channel"),
        F.min("province")["province"].alias("province"), event_time_millis(F.max("seen")).alias("last_seen"),
        F.coalesce(F.max("risky"), F.lit(False)).alias("risky"))


def attack_rings(logins: DataFrame) -> DataFrame:
    """Users tied to each other through the addresses that attack logins, with the size of their ring.

    An attack address is that of any fail behind a warning of three fails in a row.
    Every login from such an address ties its user to it.
    """
    rows = logins.where("user_id is not null and ts is not null")
    near = with_neighbours(rows, ["user_id"], ORDER, "ts", ["ts", "login_state", "ip"], before=2)
    attack = near.where("login_state = 'fail' and prev1_login_state = 'fail' and prev2_login_state = 'fail' and ts - prev2_ts < 5")
    addresses = attack.select(F.explode(F.array("ip", "prev1_ip", "prev2_ip")).alias("ip")).where("ip is not null").distinct()
    ties = stored(logins.where("user_id is not null").join(addresses, "ip").select("user_id", "ip").distinct(), "attack_rings")
    # An address links its users through the smallest of them.
    first = ties.groupBy("ip").agg(F.min("user_id").alias("a"))
    rings = components(ties.join(first, "ip").select("a", F.col("user_id").alias("b")), "attack_rings")
    users = ties.select("user_id").distinct().join(rings.withColumnRenamed("node", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("ring_id"))
    users = stored(users, "attack_rings")
    sizes = users.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_users"))
    spread = (first.join(users.withColumnRenamed("user_id", "a"), "a").groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_ips")))
    attacked = login_fail_cep(logins).select("user_id").distinct().withColumn("attacked", F.lit(True))
    return (users.join(sizes, "ring_id").join(spread, "ring_id").join(attacked, "user_id", "left")
            .select("user_id", "ring_id", F.coalesce("attacked", F.lit(False)).alias("attacked"), "ring_users", "ring_ips"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

USER_PROFILES_SQL = f"""
WITH b AS (SELECT user_id, category_id, lower(trim(behavior)) AS k, ts FROM user_behavior),
c AS (SELECT user_id, category_id, count(*) AS n FROM b WHERE k IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL GROUP BY ALL),
top AS (SELECT user_id, category_id FROM c QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category_id) = 1),
m AS (SELECT user_id, lower(trim(channel)) AS channel FROM marketing_events
      WHERE lower(trim(behavior)) = 'install' AND trim(channel) <> ''
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms DESC, lower(trim(channel))) = 1),
p AS (SELECT user_id, lower(trim(province)) AS province, count(*) AS n FROM ad_clicks WHERE trim(province) <> ''
      GROUP BY user_id, lower(trim(province))
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, lower(trim(province))) = 1),
s AS (SELECT user_id, ts * 1000 AS t FROM user_behavior UNION ALL SELECT user_id, ts_ms FROM marketing_events
      UNION ALL SELECT user_id, ts * 1000 FROM ad_clicks UNION ALL SELECT user_id, ts * 1000 FROM login_events),
u AS (SELECT user_id, max(t) AS t FROM s GROUP BY user_id),
n AS (SELECT user_id, count(*) FILTER (WHERE k = 'pv') AS views, count(*) FILTER (WHERE k = 'cart') AS carts,
             count(*) FILTER (WHERE k = 'fav') AS favs, count(*) FILTER (WHERE k = 'buy') AS buys FROM b GROUP BY user_id)
SELECT u.user_id, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(favs, 0) AS favs, coalesce(buys, 0) AS buys,
       top.category_id AS top_category, m.channel, p.province, make_timestamp(u.t * 1000) AS last_seen,
       u.user_id IN (SELECT user_id FROM ({RISK_USER_SUMMARY_SQL})) AS risky
FROM u LEFT JOIN n USING (user_id) LEFT JOIN top USING (user_id) LEFT JOIN m USING (user_id) LEFT JOIN p USING (user_id)
"""


# --- jobs ---------------------------------------------------------------------

def user_profiles_job(spark, base):
    return user_profiles(*(read_feed(spark, base, feed) for feed in (
        "user_behavior", "marketing_events", "ad_clicks", "login_events")))


def attack_rings_job(spark, base):
    return attack_rings(read_feed(spark, base, "login_events"))
