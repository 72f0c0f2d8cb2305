"""Continuous windowed counts: page views, visitors, hot items, provinces, promotion channels.

Each micro-batch adds the counts of its panes, or the visitors of its hours, to a
table of partial results; the reader beside each job merges them into windows. So
results are there while a window is still running, and a row counts in its windows
however late it comes. The watermark drops nothing here: it shows in the progress of
the query how far event time has come, less the delay that a feed is known to have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.hashing import visitor_slot
from tidemark.functions.time import HOUR, event_time, floor_to, millis_to_seconds, tumbling_end
from tidemark.operators.sliding import ranged_window_counts, ranged_window_top_n
from tidemark.operators.topn import positions
from tidemark.plans.behavior import exact_views, loose_views
from tidemark.session import run_folder
from tidemark.sources.tables import feed_path, stream_feed
from tidemark.streaming.partials import (SPAN, PartialTable, distinct, latest, replace, results_of, span_of, spans_in,
                                         sums)
from tidemark.streaming.sinks import drain, start

BEHAVIOR_DELAY = "6 hours"
MARKETING_DELAY = "15 minutes"
CLICK_DELAY = "1 hour"
PANE, FINE_PANE = 300, 5


def timed(rows: DataFrame, seconds: str, delay: str) -> DataFrame:
    """The rows with the ``span`` (day) of their time, on which the query keeps a watermark."""
    clock = rows.withColumn("_t", F.timestamp_seconds(seconds)).withWatermark("_t", delay)
    return clock.withColumn(SPAN, span_of(seconds)).drop("_t")


def _adding(rows: DataFrame, table: PartialTable, out: str, available_now: bool) -> StreamingQuery:
    return start(rows, f"{out}/_checkpoint", table.add, available_now=available_now)


def _windows(panes: DataFrame, keys: list[str], pane: int, size: int = HOUR) -> DataFrame:
    """Counts per key and sliding window from the counts ``n`` of panes, which are as long as the slide."""
    counts = ranged_window_counts(panes, keys, F.col("pane") + pane, F.col("pane") + size, pane, weight="n")
    return counts.select(*keys, event_time("window_end").alias("window_end"), "cnt")


# --- views and visitors per hour ------------------------------------------------

def _hours(out: str) -> PartialTable:
    return sums(f"{out}/hours", "hour_end long")


def page_views_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = BEHAVIOR_DELAY,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    views = timed(loose_views(stream_feed(spark, "user_behavior", source, max_files_per_trigger)), "ts", delay)
    rows = views.select(SPAN, tumbling_end("ts").alias("hour_end"), F.lit(1).cast("long").alias("n"))
    return _adding(rows, _hours(out), out, available_now)


def page_views(spark: SparkSession, out: str) -> DataFrame:
    """Views per hour from all that :func:`page_views_stream` has counted."""
    return _hours(out).read(spark).select(event_time("hour_end").alias("window_end"), F.col("n").alias("cnt"))


def _visitors(out: str) -> PartialTable:
    return distinct(f"{out}/visitors", "hour_end long, user_id long")


def unique_visitors_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = BEHAVIOR_DELAY,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    views = timed(loose_views(stream_feed(spark, "user_behavior", source, max_files_per_trigger)), "ts", delay)
    return _adding(views.select(SPAN, tumbling_end("ts").alias("hour_end"), "user_id"), _visitors(out), out, available_now)


def unique_visitors(spark: SparkSession, out: str) -> DataFrame:
    """Exact distinct viewers per hour from the visitors that :func:`unique_visitors_stream` has met."""
    return (_visitors(out).read(spark).groupBy(event_time("hour_end").alias("window_end"))
            .agg(F.count(F.lit(1)).alias("uv")))


def _first_views(out: str) -> PartialTable:
    return PartialTable(f"{out}/slots", "hour_end long, slot long, first_ts long", lambda rows: rows.groupBy(
        SPAN, "hour_end", "slot").agg(F.min("first_ts").alias("first_ts")))


def running_visitors_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = BEHAVIOR_DELAY,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """The first view time of each visitor slot and hour."""
    views = timed(loose_views(stream_feed(spark, "user_behavior", source, max_files_per_trigger)), "ts", delay)
    rows = views.select(SPAN, tumbling_end("ts").alias("hour_end"), visitor_slot("user_id").alias("slot"),
                        F.col("ts").alias("first_ts"))
    return _adding(rows, _first_views(out), out, available_now)


def running_visitors(spark: SparkSession, out: str) -> DataFrame:
    """Per hour, each visitor slot's first view time and its position among the hour's slots so far."""
    ranked = positions(_first_views(out).read(spark), ["hour_end"], "first_ts", [F.col("slot")], "uv")
    return ranked.select(event_time("hour_end").alias("window_end"), event_time("first_ts").alias("ts"), "uv")


def _bitmaps(out: str) -> PartialTable:
    return PartialTable(f"{out}/chunks", "hour_end long, chunk long, bits binary", lambda rows: rows.groupBy(
        SPAN, "hour_end", "chunk").agg(F.bitmap_or_agg("bits").alias("bits")))


def _hourly_visitors(out: str) -> PartialTable:
    return latest(f"{out}/hours", "hour_end long", "uv:bigint")


def uv_bitmap_upsert_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = BEHAVIOR_DELAY,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Distinct visitor slots per hour in a keyed table whose rows newer counts replace.

    Visitors are kept as bitmap chunks of 32,768 slots. A micro-batch reads the
    chunks of the days it touches, no others, and writes the hours it touches.
    """
    views = timed(loose_views(stream_feed(spark, "user_behavior", source, max_files_per_trigger)), "ts", delay)
    slots = views.select(SPAN, tumbling_end("ts").alias("hour_end"), visitor_slot("user_id").alias("slot"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        chunks = batch.groupBy(SPAN, "hour_end", F.bitmap_bucket_number("slot").alias("chunk")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        _bitmaps(out).add(chunks, batch_id)
        known = _bitmaps(out).read(batch.sparkSession, batch_id, spans_in(batch))
        touched = batch.select(SPAN, "hour_end").distinct()
        hours = (known.join(touched, [SPAN, "hour_end"]).groupBy(SPAN, "hour_end")
                 .agg(F.sum(F.bitmap_count("bits")).cast("long").alias("uv")))
        replace(_hourly_visitors(out), touched, hours, ["hour_end"], batch_id)

    return start(slots, f"{out}/_checkpoint", upsert, available_now=available_now)


def hourly_visitors(spark: SparkSession, out: str) -> DataFrame:
    """The keyed table of :func:`uv_bitmap_upsert_stream`: the latest count of each hour."""
    return results_of(spark, _hourly_visitors(out)).select(event_time("hour_end").alias("window_end"), "uv")


# --- sliding windows ------------------------------------------------------------

def _item_panes(out: str) -> PartialTable:
    return sums(f"{out}/panes", "item_id long, pane long")


def hot_items_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = BEHAVIOR_DELAY,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Views per item and 5-minute pane."""
    views = timed(exact_views(stream_feed(spark, "user_behavior", source, max_files_per_trigger)), "ts", delay)
    rows = views.select(SPAN, "item_id", floor_to("ts", PANE).alias("pane"), F.lit(1).cast("long").alias("n"))
    return _adding(rows, _item_panes(out), out, available_now)


def hot_items(spark: SparkSession, out: str, n: int = 5) -> DataFrame:
    """The ``n`` most viewed items of each 1-hour window sliding by 5 minutes."""
    ranked = ranged_window_top_n(_item_panes(out).read(spark), "item_id", F.col("pane") + PANE, F.col("pane") + HOUR, PANE, n,
                                 weight="n")
    return ranked.select(event_time("window_end").alias("window_end"), "rank", "item_id", "cnt")


def _province_panes(out: str) -> PartialTable:
    return sums(f"{out}/panes", "province string, pane long")


def province_clicks_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = CLICK_DELAY,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Ad clicks per province and 5-minute pane."""
    clicks = stream_feed(spark, "ad_clicks", source, max_files_per_trigger).where("ts is not null and province is not null")
    rows = timed(clicks, "ts", delay).select(SPAN, "province", floor_to("ts", PANE).alias("pane"),
                                             F.lit(1).cast("long").alias("n"))
    return _adding(rows, _province_panes(out), out, available_now)


def province_clicks(spark: SparkSession, out: str) -> DataFrame:
    """Ad clicks per province in each 1-hour window sliding by 5 minutes."""
    return _windows(_province_panes(out).read(spark), ["province"], PANE)


def _channel_panes(out: str) -> PartialTable:
    return sums(f"{out}/panes", "channel string, behavior string, pane long")


def _promotions(events: DataFrame, out: str, delay: str, available_now: bool) -> StreamingQuery:
    seconds = events.withColumn("ts", millis_to_seconds("ts_ms"))
    rows = timed(seconds, "ts", delay).select(SPAN, "channel", "behavior", floor_to("ts", FINE_PANE).alias("pane"),
                                              F.lit(1).cast("long").alias("n"))
    return _adding(rows, _channel_panes(out), out, available_now)


def channel_counts_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = MARKETING_DELAY,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Promotion events per channel, behaviour and 5-second pane, without uninstalls in any case."""
    events = stream_feed(spark, "marketing_events", source, max_files_per_trigger)
    return _promotions(events.where("ts_ms is not null and channel is not null and upper(behavior) <> 'UNINSTALL'"),
                       out, delay, available_now)


def promotion_total_stream(spark: SparkSession, source: str | DataFrame, out: str, delay: str = MARKETING_DELAY,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """All promotion events per 5-second pane, except those that are exactly 'UNINSTALL'."""
    events = stream_feed(spark, "marketing_events", source, max_files_per_trigger)
    kept = events.where("ts_ms is not null and (behavior is null or behavior <> 'UNINSTALL')")
    return _promotions(kept.withColumns({"channel": F.lit("total"), "behavior": F.lit("total")}), out, delay, available_now)


def promotion_counts(spark: SparkSession, out: str) -> DataFrame:
    """Promotion events per channel and behaviour in each 1-hour window sliding by 5 seconds."""
    return _windows(_channel_panes(out).read(spark), ["channel", "behavior"], FINE_PANE)


# --- replays of whole feeds -----------------------------------------------------

def replay(spark: SparkSession, name: str, run) -> str:
    """Run a job over all that its feeds hold, in a new folder under the shared root; return the folder."""
    out = run_folder(spark, name)
    drain(run(out))
    return out


def page_views_stream_job(spark, base):
    return page_views(spark, replay(spark, "page_views_stream", lambda out: page_views_stream(
        spark, feed_path(base, "user_behavior"), out)))


def unique_visitors_stream_job(spark, base):
    return unique_visitors(spark, replay(spark, "unique_visitors_stream", lambda out: unique_visitors_stream(
        spark, feed_path(base, "user_behavior"), out)))


def running_unique_visitors_stream_job(spark, base):
    return running_visitors(spark, replay(spark, "running_unique_visitors_stream", lambda out: running_visitors_stream(
        spark, feed_path(base, "user_behavior"), out)))


def uv_window_upsert_job(spark, base):
    return hourly_visitors(spark, replay(spark, "uv_window_upsert", lambda out: uv_bitmap_upsert_stream(
        spark, feed_path(base, "user_behavior"), out)))


def hot_items_stream_job(spark, base):
    return hot_items(spark, replay(spark, "hot_items_stream", lambda out: hot_items_stream(
        spark, feed_path(base, "user_behavior"), out)))


def ad_clicks_by_province_stream_job(spark, base):
    return province_clicks(spark, replay(spark, "ad_clicks_by_province_stream", lambda out: province_clicks_stream(
        spark, feed_path(base, "ad_clicks"), out)))


def marketing_by_channel_stream_job(spark, base):
    return promotion_counts(spark, replay(spark, "marketing_by_channel_stream", lambda out: channel_counts_stream(
        spark, feed_path(base, "marketing_events"), out)))


def marketing_total_stream_job(spark, base):
    return promotion_counts(spark, replay(spark, "marketing_total_stream", lambda out: promotion_total_stream(
        spark, feed_path(base, "marketing_events"), out)))
