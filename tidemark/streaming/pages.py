"""Hot pages as a continuous job over the access log in arrival (seq) order.

Lateness is decided by arrival order: a row counts in a window only if the
largest time seen before it is under the window end plus disorder and
lateness. Each micro-batch carries in the largest time of all earlier ones, adds
its counts per page and window to those of the hours it touches, and replaces the
ranking of every window it touched. It reads no other hours, so the cost of a
micro-batch doesn't grow with the history. Rows too late for every window and
lines that don't parse go to side outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import HOUR, event_time
from tidemark.operators.topn import top_n
from tidemark.plans.pages import (DISORDER, LATENESS, SIZE, SLIDE, hot_page_counts,
                                  late_page_requests, parse_access_log)
from tidemark.sources.tables import feed_path, stream_feed
from tidemark.streaming.partials import SPAN, PartialTable, latest, replace, results_of, span_of, spans_in
from tidemark.streaming.sinks import start, write_batch
from tidemark.streaming.windows import replay


def _newest_times(out: str) -> PartialTable:
    return PartialTable(f"{out}/newest_times", "t long", lambda rows: rows.groupBy(SPAN).agg(F.max("t").alias("t")))


def _page_counts(out: str) -> PartialTable:
    return PartialTable(f"{out}/counts", "url string, window_end long, cnt long", lambda rows: rows.groupBy(
        SPAN, "url", "window_end").agg(F.sum("cnt").alias("cnt")))


def _rankings(out: str) -> PartialTable:
    return latest(f"{out}/rankings", "window_end long", "rank:int, url:string, cnt:bigint")


def hot_pages_stream(spark: SparkSession, source: str | DataFrame, out: str, n: int = 3, size: int = SIZE,
                     slide: int = SLIDE, disorder: int = DISORDER, lateness: int = LATENESS,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    lines = stream_feed(spark, "access_log", source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        requests, rejects = parse_access_log(batch)
        write_batch(rejects, f"{out}/rejects", batch_id)
        carried = _newest_times(out).read(session, batch_id - 1).agg(F.max("t")).first()[0]
        _newest_times(out).add(requests.select(F.lit(0).cast("long").alias(SPAN), F.unix_seconds("ts").alias("t")), batch_id)
        write_batch(late_page_requests(requests, size, slide, disorder, lateness, carried), f"{out}/late", batch_id)
        new = hot_page_counts(requests, size, slide, disorder, lateness, carried).withColumn(SPAN, span_of("window_end", HOUR))
        _page_counts(out).add(new, batch_id)
        # What has just been written tells which windows are touched, without counting again.
        written = _page_counts(out).written(session, batch_id)
        touched = written.select(SPAN, "window_end").distinct()
        totals = _page_counts(out).read(session, batch_id, spans_in(written)).join(touched, [SPAN, "window_end"], "left_semi")
        ranked = top_n(totals, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
        replace(_rankings(out), touched, ranked, ["window_end"], batch_id)

    return start(lines, f"{out}/_checkpoint", process, available_now=available_now)


def hot_pages(spark: SparkSession, out: str) -> DataFrame:
    """The current ranking of each window."""
    return results_of(spark, _rankings(out)).select(event_time("window_end").alias("window_end"), "rank", "url", "cnt")


def hot_pages_stream_job(spark, base):
    return hot_pages(spark, replay(spark, "hot_pages_stream", lambda out: hot_pages_stream(
        spark, feed_path(base, "access_log"), out)))
