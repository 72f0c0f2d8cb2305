"""Login attack detection and per-address login statistics.

Each user's logins form one sequence ordered by time, then state, then
address (nulls first). Only a state of exactly 'fail' is a failure. Pattern
rules look at directly neighbouring events, computed by the blocked
neighbour operator so that an account attacked all day is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR, event_time, tumbling_end
from tidemark.operators.sequence import with_neighbours
from tidemark.sources.tables import read_feed

FEED = "login_events"
ORDER = ["ts", "login_state", "ip"]
PAIR_MESSAGE = "login fail 2 times in 2s"
SEQUENCE_MESSAGE = "login fail 2 times"
TRIPLE_MESSAGE = "login fail 3 times"
WARNING_COLUMNS = ["user_id", "first_fail_ts", "last_fail_ts", "message"]


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, FEED)


def _is_fail(c: str) -> F.Column:
    return F.coalesce(F.col(c) == "fail", F.lit(False))


def _previous(logins: DataFrame, n: int, after: int = 0) -> DataFrame:
    rows = logins.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return with_neighbours(rows, ["user_id"], ORDER, "ts", ["ts", "login_state"], before=n, after=after)


def _warnings(matches: DataFrame, first: str, message: str) -> DataFrame:
    return matches.select("user_id", event_time(first).alias("first_fail_ts"),
                          event_time("ts").alias("last_fail_ts"), F.lit(message).alias("message"))


def consecutive_fail_pairs(logins: DataFrame, gap: int = 2, strict: bool = False,
                           message: str = PAIR_MESSAGE) -> DataFrame:
    """Two directly consecutive fails with a time difference <= gap (< gap when strict)."""
    rows = _previous(logins, 1)
    diff = F.col("ts") - F.col("prev1_ts")
    close = diff < gap if strict else diff <= gap
    return _warnings(rows.where(_is_fail("login_state") & _is_fail("prev1_login_state") & close),
                     "prev1_ts", message)


def login_fail_detect(logins: DataFrame, gap: int = 2) -> DataFrame:
    return consecutive_fail_pairs(logins, gap, strict=False, message=PAIR_MESSAGE)


def login_fail_sequence(logins: DataFrame, within: int = 2) -> DataFrame:
    return consecutive_fail_pairs(logins, within, strict=True, message=SEQUENCE_MESSAGE)


def consecutive_failures(logins: DataFrame, times: int = 3, within: int = 5,
                         message: str = TRIPLE_MESSAGE) -> DataFrame:
    """``times`` directly consecutive fails whose last minus first time is under ``within``."""
    rows = _previous(logins, times - 1)
    cond = _is_fail("login_state")
    for i in range(1, times):
        cond = cond & _is_fail(f"prev{i}_login_state")
    first = f"prev{times - 1}_ts"
    return _warnings(rows.where(cond & (F.col("ts") - F.col(first) < within)), first, message)


def login_fail_cep(logins: DataFrame) -> DataFrame:
    return consecutive_failures(logins, 3, 5, TRIPLE_MESSAGE)


def login_fail_bursts(logins: DataFrame, min_fails: int = 2, horizon: int = 2) -> DataFrame:
    """Fail periods: a fail with no open period opens [t, t + horizon]; later fails
    inside join it; a non-fail inside cancels it; a period with at least
    ``min_fails`` fails gives one warning.

    Fails are first grouped into chains (no non-fail between, each within
    ``horizon`` of the previous one): periods never span two chains, and only
    a chain's last period can be cancelled, by the event that ends the chain.
    A chain's id is the time of its first fail, a running max computed per
    (user, block) with the carried max of earlier blocks. Periods are then
    folded hour by hour, for each way in which an hour can begin: with no open
    period, or with one that began up to ``horizon`` seconds before. So the hours
    of a long attack are folded at the same time, and linked by how they end.
    """
    rows = _previous(logins, 1, after=1)
    fails = rows.where(_is_fail("login_state"))
    starts = ~_is_fail("prev1_login_state") | (F.col("ts") - F.col("prev1_ts") > horizon)
    fails = fails.withColumn("_start", F.when(starts, F.col("ts")))
    # The chain start of a fail is the latest start at or before it.
    blk = (F.col("ts") - F.pmod(F.col("ts"), F.lit(HOUR))) / HOUR
    fails = fails.withColumn("_blk", blk.cast("long"))
    local = Window.partitionBy("user_id", "_blk").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    fails = fails.withColumn("_local", F.max("_start").over(local.rowsBetween(Window.unboundedPreceding, 0)))
    block_max = fails.groupBy("user_id", "_blk").agg(F.max("_start").alias("_bmax"))
    carried = block_max.withColumn("_carry", F.max("_bmax").over(
        Window.partitionBy("user_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    fails = (fails.join(carried.select("user_id", "_blk", "_carry"), ["user_id", "_blk"])
             .withColumn("chain", F.greatest("_local", "_carry")))
    # The event right after a chain's last fail cancels its last period when it is
    # a non-fail inside that period. Periods depend only on the distinct seconds of a chain.
    ender = F.when(F.col("next1_ts").isNotNull() & ~_is_fail("next1_login_state"), F.col("next1_ts"))
    seconds = fails.groupBy("user_id", "chain", "_blk", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.max(ender).alias("cancel_ts"))
    blocks = seconds.groupBy("user_id", "chain", "_blk").agg(
        F.array_sort(F.collect_list(F.struct("ts", "n"))).alias("times"), F.max("cancel_ts").alias("cancel_ts"))
    # Entry k > 0: a period that began k seconds before the hour is still open; entry 0: none is.
    piece = "struct<s:bigint,l:bigint,c:bigint>"
    fold = f"""
      transform(sequence(0, {horizon}), k -> aggregate(times,
        named_struct('cur', IF(k = 0, CAST(NULL AS {piece}), named_struct('s', _blk * {HOUR} - k, 'l', 0L, 'c', 0L)),
                     'done', CAST(array() AS array<{piece}>)),
        (acc, x) -> IF(acc.cur IS NULL OR x.ts > acc.cur.s + {horizon},
          named_struct('cur', named_struct('s', x.ts, 'l', x.ts, 'c', x.n),
                       'done', IF(acc.cur IS NULL, acc.done, array_append(acc.done, acc.cur))),
          named_struct('cur', named_struct('s', acc.cur.s, 'l', x.ts, 'c', acc.cur.c + x.n), 'done', acc.done)),
        acc -> array_append(acc.done, acc.cur)))"""
    folded = blocks.withColumn("ways", F.expr(fold))
    left = f"(_blk + 1) * {HOUR} - element_at(way, -1).s"
    exits = folded.withColumn("exits", F.expr(f"transform(ways, way -> IF({left} <= {horizon}, int({left}), 0))"))
    # One short row per hour of a chain tells which entry each of its hours really has.
    chains = exits.groupBy("user_id", "chain").agg(F.array_sort(F.collect_list(F.struct("_blk", "exits"))).alias("hours"))
    entries = chains.withColumn("found", F.expr(
        "aggregate(hours, array(0), (found, hour) -> array_append(found, hour.exits[element_at(found, -1)]))"))
    entries = entries.select("user_id", "chain", F.expr(
        "inline(transform(hours, (hour, k) -> struct(hour._blk AS _blk, found[k] AS entry)))"))
    pieces = (folded.join(entries, ["user_id", "chain", "_blk"])
              .select("user_id", "cancel_ts", F.expr("inline(filter(ways[entry], p -> p.c > 0))")))
    periods = pieces.groupBy("user_id", "s").agg(F.max("l").alias("l"), F.sum("c").alias("c"), F.max("cancel_ts").alias("cancel_ts"))
    periods = periods.where((F.col("c") >= min_fails) & (F.col("cancel_ts").isNull() | (F.col("cancel_ts") > F.col("s") + horizon)))
    return periods.select(
        "user_id", event_time("s").alias("first_fail_ts"), event_time("l").alias("last_fail_ts"), F.col("c").cast("int").alias("fails"),
        F.format_string(f"login fail in {horizon}s for %d times", F.col("c")).alias("message"))


def logins_after_attack(logins: DataFrame, within: int = 5) -> DataFrame:
    """Successful logins right after three fails in a row of which the last came less than ``within`` seconds after the first.

    The password of such an account may have been guessed.
    """
    rows = logins.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    rows = with_neighbours(rows, ["user_id"], ORDER, "ts", ["ts", "login_state", "ip"], before=3)
    attacked = _is_fail("prev1_login_state") & _is_fail("prev2_login_state") & _is_fail("prev3_login_state")
    rows = rows.where((F.col("login_state") == "success") & attacked & (F.col("prev1_ts") - F.col("prev3_ts") < within))
    return rows.select("user_id", event_time("prev3_ts").alias("first_fail_ts"), event_time("prev1_ts").alias("last_fail_ts"),
                       F.col("prev1_ip").alias("fail_ip"), event_time("ts").alias("success_ts"), F.col("ip").alias("success_ip"))


def login_fail_by_ip(logins: DataFrame) -> DataFrame:
    rows = logins.where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    state = F.lower(F.trim("login_state"))
    return rows.groupBy("ip", event_time(tumbling_end("ts", HOUR)).alias("window_end")).agg(
        F.count_if(state == "fail").alias("fails"), F.count_if(state == "success").alias("successes"),
        F.count_distinct("user_id").alias("users"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

_DUCK_SEQ = """
s AS (SELECT *,
        lag(ts, 1) OVER w AS p1_ts, lag(login_state, 1) OVER w AS p1_state,
        lag(ts, 2) OVER w AS p2_ts, lag(login_state, 2) OVER w AS p2_state
      FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_state NULLS FIRST, ip NULLS FIRST))
"""

LOGIN_FAIL_DETECT_SQL = f"""
WITH {_DUCK_SEQ}
SELECT user_id, make_timestamp(p1_ts * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts,
       '{PAIR_MESSAGE}' AS message
FROM s WHERE login_state = 'fail' AND p1_state = 'fail' AND ts - p1_ts <= 2
"""

LOGIN_FAIL_SEQUENCE_SQL = f"""
WITH {_DUCK_SEQ}
SELECT user_id, make_timestamp(p1_ts * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts,
       '{SEQUENCE_MESSAGE}' AS message
FROM s WHERE login_state = 'fail' AND p1_state = 'fail' AND ts - p1_ts < 2
"""

LOGIN_FAIL_CEP_SQL = f"""
WITH {_DUCK_SEQ}
SELECT user_id, make_timestamp(p2_ts * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts,
       '{TRIPLE_MESSAGE}' AS message
FROM s WHERE login_state = 'fail' AND p1_state = 'fail' AND p2_state = 'fail' AND ts - p2_ts < 5
"""

LOGIN_FAIL_BY_IP_SQL = """
SELECT ip, make_timestamp((ts - ts % 3600 + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE lower(trim(login_state)) = 'fail') AS fails,
       count(*) FILTER (WHERE lower(trim(login_state)) = 'success') AS successes,
       count(DISTINCT user_id) AS users
FROM login_events WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


LOGINS_AFTER_ATTACK_SQL = """
WITH s AS (SELECT *, lag(ts, 1) OVER w AS t1, lag(ts, 3) OVER w AS t3, lag(ip, 1) OVER w AS fail_ip,
                  lag(login_state, 1) OVER w AS s1, lag(login_state, 2) OVER w AS s2, lag(login_state, 3) OVER w AS s3
           FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_state NULLS FIRST, ip NULLS FIRST))
SELECT user_id, make_timestamp(t3 * 1000000) AS first_fail_ts, make_timestamp(t1 * 1000000) AS last_fail_ts, fail_ip,
       make_timestamp(ts * 1000000) AS success_ts, ip AS success_ip
FROM s WHERE login_state = 'success' AND s1 = 'fail' AND s2 = 'fail' AND s3 = 'fail' AND t1 - t3 < 5
"""


# --- jobs ---------------------------------------------------------------------

def login_fail_detect_job(spark, base):
    return login_fail_detect(_feed(spark, base))


def login_fail_sequence_job(spark, base):
    return login_fail_sequence(_feed(spark, base))


def login_fail_cep_job(spark, base):
    return login_fail_cep(_feed(spark, base))


def login_fail_bursts_job(spark, base):
    return login_fail_bursts(_feed(spark, base))


def login_fail_by_ip_job(spark, base):
    return login_fail_by_ip(_feed(spark, base))


def logins_after_attack_job(spark, base):
    return logins_after_attack(_feed(spark, base))
