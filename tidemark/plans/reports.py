"""The shop's figures of each day in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import local_day, millis_to_seconds
from tidemark.plans.ads import click_blacklist, click_cap
from tidemark.plans.behavior import loose_views
from tidemark.plans.logins import login_fail_cep
from tidemark.plans.orders import order_pay_status, tx_pay_match
from tidemark.sources.tables import read_feed

FIGURES = ["page_views", "visitors", "promotions", "ad_clicks", "click_warnings", "login_warnings", "orders", "paid",
           "paid_late", "timeouts", "unmatched_pays"]


def daily_shop_report(behavior: DataFrame, marketing: DataFrame, clicks: DataFrame, logins: DataFrame, orders: DataFrame,
                      receipts: DataFrame) -> DataFrame:
    """Traffic, promotion, ad clicks, warnings, orders and payments per UTC+8 day with any of them.

    Each feed is reduced to its counts per day first; the report joins a few rows per day.
    """
    def per_day(rows: DataFrame, day: Column, **figures: Column) -> DataFrame:
        counts = rows.groupBy(day.alias("day")).agg(*(figure.alias(name) for name, figure in figures.items()))
        return counts.select("day", *(F.col(name) if name in figures else F.lit(0).cast("long").alias(name) for name in FIGURES))

    def day_of(timestamp: str) -> Column:
        return local_day(F.unix_seconds(timestamp))

    count, status = F.count(F.lit(1)), F.col("status")
    promotions = marketing.where("ts_ms is not null and (behavior is null or behavior <> 'UNINSTALL')")
    parts = [
        per_day(loose_views(behavior), local_day("ts"), page_views=count, visitors=F.count_distinct("user_id")),
        per_day(promotions, local_day(millis_to_seconds("ts_ms")), promotions=count),
        per_day(click_cap(clicks), day_of("ts"), ad_clicks=count),
        per_day(click_blacklist(clicks), F.col("day"), click_warnings=count),
        per_day(login_fail_cep(logins), day_of("last_fail_ts"), login_warnings=count),
        per_day(order_pay_status(orders).where("created_at is not null"), day_of("created_at"), orders=count,
                paid=F.count_if(status == "paid"), paid_late=F.count_if(status == "paid_late"),
                timeouts=F.count_if(status == "timeout")),
        per_day(tx_pay_match(orders, receipts).where("status = 'unmatched_pay'"), day_of("pay_ts"), unmatched_pays=count)]
    return reduce(DataFrame.unionAll, parts).groupBy("day").agg(*(F.sum(name).alias(name) for name in FIGURES))


def daily_shop_report_job(spark, base):
    return daily_shop_report(*(read_feed(spark, base, feed) for feed in (
        "user_behavior", "marketing_events", "ad_clicks", "login_events", "order_events", "receipt_events")))
