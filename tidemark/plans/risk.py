"""Per-user risk view joining click-fraud and login-attack warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.ads import click_blacklist
from tidemark.plans.logins import login_fail_cep
from tidemark.sources.tables import read_feed


def risk_user_summary(clicks: DataFrame, logins: DataFrame) -> DataFrame:
    """Users with any click-fraud or consecutive login-failure warning, with both counts."""
    clicks_per_user = click_blacklist(clicks).groupBy("user_id").agg(F.count(F.lit(1)).alias("click_warnings"))
    logins_per_user = login_fail_cep(logins).groupBy("user_id").agg(F.count(F.lit(1)).alias("login_warnings"))
    both = clicks_per_user.join(logins_per_user, "user_id", "full_outer")
    return both.select("user_id", F.coalesce("click_warnings", F.lit(0)).cast("long").alias("click_warnings"),
                       F.coalesce("login_warnings", F.lit(0)).cast("long").alias("login_warnings"))


RISK_USER_SUMMARY_SQL = """
WITH pos AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE)
                                     ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS pos
  FROM ad_clicks WHERE ts IS NOT NULL),
cw AS (SELECT user_id, count(*) AS n FROM pos WHERE pos = 101 GROUP BY user_id),
s AS (SELECT user_id, ts, login_state,
             lag(ts, 2) OVER w AS p2_ts, lag(login_state, 1) OVER w AS p1_state, lag(login_state, 2) OVER w AS p2_state
      FROM login_events WHERE user_id IS NOT NULL AND ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_state NULLS FIRST, ip NULLS FIRST)),
lw AS (SELECT user_id, count(*) AS n FROM s
       WHERE login_state = 'fail' AND p1_state = 'fail' AND p2_state = 'fail' AND ts - p2_ts < 5 GROUP BY user_id)
SELECT coalesce(cw.user_id, lw.user_id) AS user_id, coalesce(cw.n, 0) AS click_warnings,
       coalesce(lw.n, 0) AS login_warnings
FROM cw FULL OUTER JOIN lw ON cw.user_id = lw.user_id
"""


def risk_user_summary_job(spark, base):
    return risk_user_summary(read_feed(spark, base, "ad_clicks"), read_feed(spark, base, "login_events"))
