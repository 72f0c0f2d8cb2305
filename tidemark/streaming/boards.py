"""Continuous jobs for people who watch the shop: an hourly traffic board and one feed of all risk alerts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import event_time, tumbling_end
from tidemark.plans import ads, orders
from tidemark.plans.behavior import behavior_messages
from tidemark.session import run_folder
from tidemark.sources.tables import feed_path, read_feed
from tidemark.sources.text import read_lines
from tidemark.streaming import stateful
from tidemark.streaming.partials import SPAN, distinct, latest, replace, results_of, span_of, spans_in, sums
from tidemark.streaming.sinks import start, write_batch
from tidemark.streaming.windows import replay

# --- traffic board --------------------------------------------------------------


def _board(out: str):
    return latest(f"{out}/board", "hour_end long", "views:bigint, visitors:bigint, top_item_id:bigint, top_item_views:bigint")


def split_messages(messages: DataFrame) -> DataFrame:
    """User, item, behaviour and time of each message ``value``, and a ``reason`` if it is bad."""
    rows = messages.withColumn("parts", F.split("value", ",", -1))
    numbers = {name: F.expr(f"if(get(parts, {at}) rlike '^[+-]?[0-9]+$', try_cast(get(parts, {at}) as bigint), null)")
               for name, at in (("user_id", 0), ("item_id", 1), ("ts", 4))}
    reason = F.when(F.size("parts") != 5, "not five fields").when(
        F.expr("user_id is null or item_id is null or ts is null"), "user, item or time is no whole number")
    return rows.withColumns(numbers).select("value", "user_id", "item_id", F.expr("get(parts, 3)").alias("behavior"), "ts",
                                            reason.alias("reason"))


def traffic_board_stream(messages: DataFrame, out: str, available_now: bool = True) -> StreamingQuery:
    """Views, visitors and the most viewed item of each hour, from a stream of text messages ``value``.

    A micro-batch reads the counts of the days it touches and replaces the rows of
    the hours it touches. Bad messages go to the ``rejects`` output with a reason.
    """
    items = sums(f"{out}/items", "hour_end long, item_id long")
    visitors = distinct(f"{out}/visitors", "hour_end long, user_id long")

    def update(batch: DataFrame, batch_id: int) -> None:
        session, rows = batch.sparkSession, split_messages(batch)
        write_batch(rows.where("reason is not null").select("value", "reason"), f"{out}/rejects", batch_id)
        views = rows.where("reason is null and lower(behavior) = 'pv'").select(
            span_of("ts"), tumbling_end("ts").alias("hour_end"), "user_id", "item_id", F.lit(1).cast("long").alias("n"))
        items.add(views.drop("user_id"), batch_id)
        visitors.add(views.drop("item_id", "n"), batch_id)
        touched, spans, hour = views.select(SPAN, "hour_end").distinct(), spans_in(views), [SPAN, "hour_end"]
        # The greatest count, and of equal ones the smallest item.
        top = F.max(F.struct("n", (-F.col("item_id")).alias("back"), "item_id"))
        counted = items.read(session, batch_id, spans).groupBy(*hour).agg(F.sum("n").alias("views"), top.alias("top"))
        met = visitors.read(session, batch_id, spans).groupBy(*hour).agg(F.count(F.lit(1)).alias("visitors"))
        rows = counted.join(met, hour).join(touched, hour, "left_semi").select(
            *hour, "views", "visitors", F.col("top.item_id").alias("top_item_id"), F.col("top.n").alias("top_item_views"))
        replace(_board(out), touched, rows, ["hour_end"], batch_id)

    return start(messages.select("value"), f"{out}/_checkpoint", update, available_now=available_now)


def traffic_board(spark: SparkSession, out: str) -> DataFrame:
    """The board as it stands: one row per hour with a view."""
    return results_of(spark, _board(out)).select(event_time("hour_end").alias("window_end"), "views", "visitors", "top_item_id",
                                                 "top_item_views")


def traffic_board_stream_job(spark, base):
    """Publish the behaviour feed as text files, and keep the board from them."""
    lines = f"{run_folder(spark, 'behavior_messages')}/lines"
    behavior_messages(read_feed(spark, base, "user_behavior")).write.text(lines)
    out = replay(spark, "traffic_board_stream", lambda out: traffic_board_stream(read_lines(spark, lines, streaming=True), out))
    return traffic_board(spark, out)


# --- risk alerts ----------------------------------------------------------------

ALERT_COLUMNS = {"alert_ts": "timestamp", "user_id": "bigint", "ad_id": "bigint", "order_id": "bigint", "tx_id": "string"}


def _after(seconds: str, more: int) -> Column:
    return event_time(F.unix_seconds(seconds) + more)


def _alerts_of(rows: DataFrame, at: Column) -> DataFrame:
    return rows.select(SPAN, "_key", at.alias("alert_ts"), *(
        (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
        for name, kind in ALERT_COLUMNS.items() if name != "alert_ts"))


def _sources() -> dict[str, tuple[stateful.Rule, Callable[[DataFrame], DataFrame]]]:
    """Per kind of event: the rule, and how its results become alerts (``kind`` and the alert's columns)."""
    def one(kind: str, at: str, condition: str = "true") -> Callable[[DataFrame], DataFrame]:
        return lambda rows: _alerts_of(rows.where(condition), F.col(at)).withColumn("kind", F.lit(kind))

    def payments(rows: DataFrame) -> DataFrame:
        pays = _alerts_of(rows.where("status = 'unmatched_pay'"), _after("pay_ts", orders.RECEIPT_AFTER))
        receipts = _alerts_of(rows.where("status = 'unmatched_receipt'"), _after("receipt_ts", -orders.RECEIPT_BEFORE))
        return pays.withColumn("kind", F.lit("unmatched_pay")).unionAll(receipts.withColumn("kind", F.lit("unmatched_receipt")))

    match = stateful.payment_rule(orders.tx_pay_match, stateful.MATCHES, orders.RECEIPT_BEFORE, orders.RECEIPT_AFTER)
    return {"clicks": (stateful.click_rule(ads.CLICK_LIMIT), one("click_fraud", "warn_ts")),
            "logins": (stateful.TRIPLES, one("login_attack", "last_fail_ts")),
            "orders": (stateful.order_rule(orders.order_timeout_cep, orders.PAY_LIMIT),
                       one("order_timeout", "deadline", "status = 'timeout'")),
            "payments": (match, payments)}


def _alerts(out: str):
    return latest(f"{out}/alerts", "source string, _key string",
                  ", ".join(f"{name}:{kind}" for name, kind in ALERT_COLUMNS.items()) + ", kind:string")


def risk_alerts_stream(spark: SparkSession, clicks: str | DataFrame, logins: str | DataFrame, order_rows: str | DataFrame,
                       receipts: str | DataFrame, out: str, delay: str = stateful.CLICK_DELAY,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Click fraud, login attacks, unpaid orders and payments without counterpart, in one table of alerts.

    All feeds run through one query, so that one checkpoint covers them. An alert
    that a late event disproves is withdrawn. Read them with :func:`risk_alerts`.
    """
    files = max_files_per_trigger
    events = {"clicks": stateful.click_events(spark, clicks, files), "logins": stateful.login_events(spark, logins, max_files=files),
              "orders": stateful.order_events(spark, order_rows, files),
              "payments": stateful.payment_events(spark, order_rows, receipts, files)}
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    (rows.withColumn("source", F.lit(source)) for source, rows in events.items()))

    def revise(batch: DataFrame, batch_id: int) -> None:
        all_touched, all_found = [], []
        for source, (rule, alerts) in _sources().items():
            rows = batch.where(F.col("source") == source).select(*events[source].columns)
            key = F.to_json(F.struct(*rule.keys)).alias("_key")
            touched, found = rule.work_out(rows, batch_id, f"{out}/{source}")
            all_touched.append(touched.select(SPAN, F.lit(source).alias("source"), key))
            all_found.append(alerts(found.withColumn("_key", key)).withColumn("source", F.lit(source)))
        replace(_alerts(out), reduce(DataFrame.unionByName, all_touched), reduce(DataFrame.unionByName, all_found),
                ["source", "_key"], batch_id)

    return start(stateful.with_clock(tagged, delay), f"{out}/_checkpoint", revise, available_now=available_now)


def risk_alerts(spark: SparkSession, out: str, now: int | None = None) -> DataFrame:
    """All alerts; with ``now`` (epoch seconds of event time), without those whose time hasn't come."""
    found = results_of(spark, _alerts(out)).select("kind", *ALERT_COLUMNS)
    return found if now is None else found.where(F.col("alert_ts") <= event_time(F.lit(now)))


def risk_alerts_stream_job(spark, base):
    feeds = [feed_path(base, feed) for feed in ("ad_clicks", "login_events", "order_events", "receipt_events")]
    return risk_alerts(spark, replay(spark, "risk_alerts_stream", lambda out: risk_alerts_stream(spark, *feeds, out)))
