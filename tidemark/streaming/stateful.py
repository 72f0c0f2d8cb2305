"""Continuous rules over the events of each key: login attacks, click fraud, order deadlines, payments.

A rule's state is the events that its keys have had, stored by span (days, or ranges
of order ids). Each micro-batch adds its events, works out the keys and spans that it
touches with the function that the batch job uses, and replaces their results. So the
results don't depend on the order of arrival: a late event reopens its key, and a
warning that it disproves is withdrawn. A busy key costs the spans that are touched,
not its whole history, and keys without new events cost nothing.

Deadlines are part of the results. Readers may leave out what is still open at an
event time, which the progress of the query shows as its watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import DAY, UTC8_OFFSET, event_time
from tidemark.plans import ads, logins, orders
from tidemark.sources.tables import feed_path, stream_feed
from tidemark.streaming.partials import SPAN, PartialTable, latest, replace, results_of, span_of, spans_in
from tidemark.streaming.sinks import start
from tidemark.streaming.windows import replay

ORDER_DELAY = "1 minute"
LOGIN_DELAY = "3 minutes"
CLICK_DELAY = "1 hour"
PAY_DELAY = "1 minute"
# Order ids rise with the time of creation, so the orders of an hour lie in few ranges.
ORDER_RANGE = 1 << 20


def with_clock(events: DataFrame, delay: str) -> DataFrame:
    """The events, on whose time the query keeps a watermark that its progress shows."""
    return events.withColumn("_t", F.timestamp_seconds("ts")).withWatermark("_t", delay).drop("_t")


@dataclass(frozen=True)
class Rule:
    """A rule whose results for a key and span follow from the key's events there.

    ``events`` and ``results`` are the columns with their types, ``keys`` the names
    of those that form the key. ``find`` is the batch job's function; ``span`` is the SQL
    expression for the span of a result. With ``reach``, spans are days, and a result may rest on
    events up to so many seconds earlier. ``merge`` may drop events that can't matter
    any more.
    """

    keys: tuple[str, ...]
    events: str
    results: str
    find: Callable[[DataFrame], DataFrame]
    span: str
    reach: int = 0
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def stored_events(self, out: str) -> PartialTable:
        return PartialTable(f"{out}/events", self.events, self.merge)

    def stored_results(self, out: str) -> PartialTable:
        columns = [part.split() for part in self.results.split(", ")]
        keys = ", ".join(f"{name} {kind}" for name, kind in columns if name in self.keys)
        return latest(f"{out}/results", keys, ", ".join(f"{name}:{kind}" for name, kind in columns if name not in self.keys))

    def work_out(self, batch: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, DataFrame]:
        """Add a micro-batch's events; return the keys and spans it touches, and all their results."""
        self.stored_events(out).add(batch, batch_id)
        touched, spans = batch.select(SPAN, *self.keys), spans_in(batch)
        if self.reach:
            touched = touched.unionAll(batch.select(span_of(F.col("ts") + self.reach), *self.keys))
            spans = sorted({span + step for span in spans for step in (-1, 0, 1)})
        touched = touched.distinct()
        known = self.stored_events(out).read(batch.sparkSession, batch_id, spans)
        rows = known.join(touched.select(*self.keys).distinct(), list(self.keys), "left_semi").drop(SPAN)
        found = self.find(rows).withColumn(SPAN, F.expr(self.span).cast("long"))
        return touched, found.join(touched, [SPAN, *self.keys], "left_semi")

    def start(self, events: DataFrame, out: str, delay: str, available_now: bool) -> StreamingQuery:
        """Keep the results right for a stream of events with ``ts`` and ``span``."""

        def revise(batch: DataFrame, batch_id: int) -> None:
            replace(self.stored_results(out), *self.work_out(batch, batch_id, out), self.keys, batch_id)

        return start(with_clock(events, delay), f"{out}/_checkpoint", revise, available_now=available_now)

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """The current results."""
        return results_of(spark, self.stored_results(out)).select(*(part.split()[0] for part in self.results.split(", ")))


# --- login failure patterns -----------------------------------------------------

LOGINS = "user_id long, ip string, login_state string, ts long"
LOGIN_WARNINGS = "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, message string"
BURST_WARNINGS = "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, fails int, message string"
LAST_FAIL_DAY = f"floor(unix_seconds(last_fail_ts) / {DAY})"

TRIPLES = Rule(("user_id",), LOGINS, LOGIN_WARNINGS, logins.login_fail_cep, LAST_FAIL_DAY, reach=5)
PAIRS = Rule(("user_id",), LOGINS, LOGIN_WARNINGS, logins.login_fail_detect, LAST_FAIL_DAY, reach=2)
# A period begins where the one before it has ended, so it may depend on fails of any age: one span for all.
BURSTS = Rule(("user_id",), LOGINS, BURST_WARNINGS, logins.login_fail_bursts, "0")


def login_events(spark: SparkSession, source: str | DataFrame, by_day: bool = True, max_files: int | None = None) -> DataFrame:
    rows = stream_feed(spark, "login_events", source, max_files).where("user_id is not null and ts is not null")
    return rows.withColumn(SPAN, span_of("ts") if by_day else F.lit(0).cast("long"))


def login_rule_stream(spark: SparkSession, source: str | DataFrame, out: str, rule: Rule = TRIPLES, delay: str = LOGIN_DELAY,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Warnings of one login rule: ``TRIPLES``, ``PAIRS`` or ``BURSTS``. Read them with ``rule.read``."""
    return rule.start(login_events(spark, source, rule.reach > 0, max_files_per_trigger), out, delay, available_now)


# --- click cap and blacklist ----------------------------------------------------

def click_rule(limit: int) -> Rule:
    """Of each user, ad and UTC+8 day, the first ``limit + 1`` clicks are kept: more can't matter."""
    def first_clicks(rows: DataFrame) -> DataFrame:
        return ads.click_positions(rows, limit).drop("day", "pos")

    return Rule(("user_id", "ad_id"), "user_id long, ad_id long, province string, city string, ts long",
                "user_id bigint, ad_id bigint, day date, warn_ts timestamp, message string",
                lambda rows: ads.click_blacklist(rows, limit), "unix_date(day)", merge=first_clicks)


def click_events(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    rows = stream_feed(spark, "ad_clicks", source, max_files).where("ts is not null")
    return rows.withColumn(SPAN, span_of(F.col("ts") + UTC8_OFFSET))


def click_blacklist_stream(spark: SparkSession, source: str | DataFrame, out: str, limit: int = ads.CLICK_LIMIT,
                           delay: str = CLICK_DELAY, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Kept clicks to one table, blacklist warnings to another.

    Read them with :func:`kept_clicks` and :func:`blacklist`, and the kept clicks of
    each province with :func:`kept_province_clicks`.
    """
    return click_rule(limit).start(click_events(spark, source, max_files_per_trigger), out, delay, available_now)


def blacklist(spark: SparkSession, out: str, limit: int = ads.CLICK_LIMIT) -> DataFrame:
    return click_rule(limit).read(spark, out)


def kept_clicks(spark: SparkSession, out: str, limit: int = ads.CLICK_LIMIT) -> DataFrame:
    return ads.click_cap(click_rule(limit).stored_events(out).read(spark), limit)


def kept_province_clicks(spark: SparkSession, out: str, limit: int = ads.CLICK_LIMIT) -> DataFrame:
    """Kept clicks per province in every 1-hour window sliding by 5 minutes."""
    return ads.capped_province_counts(click_rule(limit).stored_events(out).read(spark), limit)


# --- order deadlines ------------------------------------------------------------

ORDER_RESULTS = "order_id bigint, status string, created_at timestamp, paid_at timestamp, deadline timestamp"


def order_rule(find: Callable[[DataFrame, int], DataFrame], limit: int) -> Rule:
    return Rule(("order_id",), "order_id long, event_type string, ts long", ORDER_RESULTS, lambda rows: find(rows, limit),
                f"order_id div {ORDER_RANGE}", merge=lambda rows: rows.distinct())


def order_events(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    events = stream_feed(spark, "order_events", source, max_files).where("ts is not null and event_type in ('create', 'pay')")
    return events.select("order_id", "event_type", "ts", F.expr(f"order_id div {ORDER_RANGE}").alias(SPAN))


def order_status_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = ORDER_DELAY,
                        limit: int = orders.PAY_LIMIT, max_files_per_trigger: int | None = None,
                        available_now: bool = True, find: Callable = orders.order_pay_status) -> StreamingQuery:
    """One status per order: paid, paid_late, timeout or missing_create. Read them with :func:`order_statuses`."""
    return order_rule(find, limit).start(order_events(spark, source, max_files_per_trigger), out, delay, available_now)


def order_timeout_cep_stream(spark: SparkSession, source: str | DataFrame, out: str, **settings) -> StreamingQuery:
    """Created orders with their first pay within the limit, or a timeout at the deadline."""
    return order_status_stream(spark, source, out, find=orders.order_timeout_cep, **settings)


def order_statuses(spark: SparkSession, out: str, now: int | None = None) -> DataFrame:
    """The orders' results; with ``now`` (epoch seconds of event time), without timeouts that aren't due yet."""
    found = order_rule(orders.order_pay_status, orders.PAY_LIMIT).read(spark, out)
    return found if now is None else found.where((F.col("status") != "timeout") | (F.col("deadline") <= event_time(F.lit(now))))


# --- pays and receipts ----------------------------------------------------------

PAYMENTS = "tx_id string, side string, order_id long, pay_channel string, ts long"
MATCHES = "tx_id string, order_id bigint, pay_ts timestamp, receipt_ts timestamp, pay_channel string, status string"
PAYMENT_PAIRS = "tx_id string, order_id bigint, pay_ts timestamp, receipt_ts timestamp, pay_channel string"


def payment_rule(find: Callable, results: str, lower: int, upper: int) -> Rule:
    def of_sides(rows: DataFrame) -> DataFrame:
        pays = rows.where("side = 'pay'").select("tx_id", "order_id", "ts")
        receipts = rows.where("side = 'receipt'").select(*(F.col(name).alias(name) for name in ("tx_id", "pay_channel", "ts")))
        return find(pays, receipts, lower, upper)

    return Rule(("tx_id",), PAYMENTS, results, of_sides, "0")


def payment_events(spark: SparkSession, orders_source: str | DataFrame, receipts_source: str | DataFrame,
                   max_files: int | None = None) -> DataFrame:
    """Pays and receipts as one stream."""
    pays = stream_feed(spark, "order_events", orders_source, max_files).where("tx_id <> '' and ts is not null")
    receipts = stream_feed(spark, "receipt_events", receipts_source, max_files).where("tx_id is not null and ts is not null")
    rows = pays.selectExpr("tx_id", "'pay' as side", "order_id", "cast(null as string) as pay_channel", "ts").unionAll(
        receipts.selectExpr("tx_id", "'receipt' as side", "cast(null as bigint) as order_id", "pay_channel", "ts"))
    return rows.withColumn(SPAN, F.lit(0).cast("long"))


def tx_pay_match_stream(spark: SparkSession, orders_source: str | DataFrame, receipts_source: str | DataFrame, out: str,
                        lower: int = orders.RECEIPT_BEFORE, upper: int = orders.RECEIPT_AFTER, delay: str = PAY_DELAY,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pays and receipts reconciled one to one. Read them with :func:`payment_matches`."""
    events = payment_events(spark, orders_source, receipts_source, max_files_per_trigger)
    return payment_rule(orders.tx_pay_match, MATCHES, lower, upper).start(events, out, delay, available_now)


def payment_matches(spark: SparkSession, out: str, status: str | None = None, now: int | None = None) -> DataFrame:
    """Matched pairs, unmatched pays and unmatched receipts, or those of one status.

    With ``now`` (epoch seconds of event time), rows that may still find their counterpart are left out.
    """
    found = payment_rule(orders.tx_pay_match, MATCHES, 0, 0).read(spark, out)
    found = found if status is None else found.where(F.col("status") == status)
    if now is None:
        return found
    closed = F.greatest(F.unix_seconds("pay_ts") + orders.RECEIPT_AFTER, F.unix_seconds("receipt_ts") - orders.RECEIPT_BEFORE)
    return found.where((F.col("status") == "matched") | (closed < now))


def pay_receipt_join_stream(spark: SparkSession, orders_source: str | DataFrame, receipts_source: str | DataFrame, out: str,
                            lower: int = orders.RECEIPT_BEFORE, upper: int = orders.RECEIPT_AFTER, delay: str = PAY_DELAY,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Every pay and receipt of one transaction within the bounds. Read them with :func:`payment_pairs`."""
    events = payment_events(spark, orders_source, receipts_source, max_files_per_trigger)
    return payment_rule(orders.tx_pay_pairs, PAYMENT_PAIRS, lower, upper).start(events, out, delay, available_now)


def payment_pairs(spark: SparkSession, out: str) -> DataFrame:
    return payment_rule(orders.tx_pay_pairs, PAYMENT_PAIRS, 0, 0).read(spark, out)


# --- replays of whole feeds -----------------------------------------------------

def _login_job(spark, base, name: str, rule: Rule) -> DataFrame:
    return rule.read(spark, replay(spark, name, lambda out: login_rule_stream(spark, feed_path(base, "login_events"), out, rule)))


def login_fail_stream_job(spark, base):
    return _login_job(spark, base, "login_fail_stream", TRIPLES)


def login_fail_pairs_stream_job(spark, base):
    return _login_job(spark, base, "login_fail_pairs_stream", PAIRS)


def login_fail_bursts_stream_job(spark, base):
    return _login_job(spark, base, "login_fail_bursts_stream", BURSTS)


def click_blacklist_stream_job(spark, base):
    return blacklist(spark, replay(spark, "click_blacklist_stream", lambda out: click_blacklist_stream(
        spark, feed_path(base, "ad_clicks"), out)))


def ad_clicks_with_blacklist_stream_job(spark, base):
    return kept_province_clicks(spark, replay(spark, "ad_clicks_with_blacklist_stream", lambda out: click_blacklist_stream(
        spark, feed_path(base, "ad_clicks"), out)))


def order_status_stream_job(spark, base):
    return order_statuses(spark, replay(spark, "order_status_stream", lambda out: order_status_stream(
        spark, feed_path(base, "order_events"), out)))


def order_timeout_cep_stream_job(spark, base):
    return order_statuses(spark, replay(spark, "order_timeout_cep_stream", lambda out: order_timeout_cep_stream(
        spark, feed_path(base, "order_events"), out)))


def tx_pay_match_stream_job(spark, base):
    return payment_matches(spark, replay(spark, "tx_pay_match_stream", lambda out: tx_pay_match_stream(
        spark, feed_path(base, "order_events"), feed_path(base, "receipt_events"), out)))


def tx_pay_interval_join_stream_job(spark, base):
    return payment_pairs(spark, replay(spark, "tx_pay_interval_join_stream", lambda out: pay_receipt_join_stream(
        spark, feed_path(base, "order_events"), feed_path(base, "receipt_events"), out)))
