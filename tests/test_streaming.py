"""Continuous jobs equal their batch jobs over the folder of odd rows, cut into
micro-batches in stored order, with a stop and a restart from the checkpoint halfway."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import ads, behavior, logins, marketing, orders, pages
from tidemark.schemas import FEEDS
from tidemark.sources.tables import feed_path, read_feed
from tidemark.sources.text import feed_from_lines, read_lines, to_csv_line
from tidemark.streaming import pages as page_streams
from tidemark.streaming import partials, stateful, windows
from tidemark.streaming.sinks import drain, read_batches

CASES = {
    "hot_items": (["user_behavior"], windows.hot_items_stream, windows.hot_items, behavior.hot_items_job),
    "page_views": (["user_behavior"], windows.page_views_stream, windows.page_views, behavior.page_views_job),
    "unique_visitors": (["user_behavior"], windows.unique_visitors_stream, windows.unique_visitors, behavior.unique_visitors_job),
    "hourly_visitors": (["user_behavior"], windows.uv_bitmap_upsert_stream, windows.hourly_visitors,
                        behavior.unique_visitors_bitmap_job),
    "running_visitors": (["user_behavior"], windows.running_visitors_stream, windows.running_visitors,
                         behavior.running_unique_visitors_job),
    "province_clicks": (["ad_clicks"], windows.province_clicks_stream, windows.province_clicks, ads.ad_clicks_by_province_job),
    "channel_counts": (["marketing_events"], windows.channel_counts_stream, windows.promotion_counts,
                       marketing.marketing_by_channel_job),
    "promotion_total": (["marketing_events"], windows.promotion_total_stream, windows.promotion_counts,
                        marketing.marketing_total_job),
    "blacklist": (["ad_clicks"], stateful.click_blacklist_stream, stateful.blacklist, ads.click_blacklist_job),
    "kept_clicks": (["ad_clicks"], stateful.click_blacklist_stream, stateful.kept_clicks, ads.click_cap_job),
    "kept_province_clicks": (["ad_clicks"], stateful.click_blacklist_stream, stateful.kept_province_clicks,
                             ads.ad_clicks_with_blacklist_job),
    "login_triples": (["login_events"], stateful.login_rule_stream, stateful.TRIPLES.read, logins.login_fail_cep_job),
    "login_pairs": (["login_events"], lambda *a, **k: stateful.login_rule_stream(*a, rule=stateful.PAIRS, **k),
                    stateful.PAIRS.read, logins.login_fail_detect_job),
    "login_bursts": (["login_events"], lambda *a, **k: stateful.login_rule_stream(*a, rule=stateful.BURSTS, **k),
                     stateful.BURSTS.read, logins.login_fail_bursts_job),
    "order_statuses": (["order_events"], stateful.order_status_stream, stateful.order_statuses, orders.order_pay_status_job),
    "order_timeouts": (["order_events"], stateful.order_timeout_cep_stream, stateful.order_statuses, orders.order_timeout_cep_job),
    "payment_matches": (["order_events", "receipt_events"], stateful.tx_pay_match_stream, stateful.payment_matches,
                        orders.tx_pay_match_job),
    "payment_pairs": (["order_events", "receipt_events"], stateful.pay_receipt_join_stream, stateful.payment_pairs,
                      orders.tx_pay_match_by_join_job),
    "hot_pages": (["access_log"], page_streams.hot_pages_stream, page_streams.hot_pages, pages.hot_pages_job),
}


def deliver(feed: str, folder: str, numbers: range, parts: int) -> None:
    """Put some of a feed's ``parts`` files into a folder: rows as they are stored, log lines as they arrived."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(feed_path(data_dir("odd"), feed))
    table = table.sort_by("seq") if "seq" in table.column_names else table
    step = -(-table.num_rows // parts)
    for k in numbers:
        path = f"{folder}/part-{k:03d}.parquet"
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_with_late_rows_and_restart_equals_batch(spark, tmp_path, name):
    feeds, stream, read, batch_job = CASES[name]
    folders = [f"{tmp_path}/{feed}" for feed in feeds]
    for numbers in (range(0, 2), range(2, 4)):
        for feed, folder in zip(feeds, folders):
            deliver(feed, folder, numbers, 4)
        drain(stream(spark, *folders, f"{tmp_path}/out", max_files_per_trigger=1))
    expected = batch_job(spark, data_dir("odd")).collect()
    assert expected
    assert_same_rows(read(spark, f"{tmp_path}/out").collect(), expected)


def test_stream_from_text_lines_equals_batch(spark, tmp_path):
    feed = read_feed(spark, data_dir("odd"), "user_behavior")
    feed.select(to_csv_line(feed, feed.columns).alias("value")).write.text(f"{tmp_path}/lines")
    lines = feed_from_lines(read_lines(spark, f"{tmp_path}/lines", streaming=True), "user_behavior")
    drain(windows.hot_items_stream(spark, lines, f"{tmp_path}/out"))
    assert_same_rows(windows.hot_items(spark, f"{tmp_path}/out").collect(), behavior.hot_items_job(spark, data_dir("odd")).collect())


def test_pages_keep_late_and_bad_lines(spark, tmp_path):
    deliver("access_log", f"{tmp_path}/log", range(0, 4), 4)
    drain(page_streams.hot_pages_stream(spark, f"{tmp_path}/log", f"{tmp_path}/out", max_files_per_trigger=1))
    requests, rejects = pages.parse_access_log(read_feed(spark, data_dir("odd"), "access_log"))
    assert_same_rows(read_batches(spark, f"{tmp_path}/out/late").collect(), pages.late_page_requests(requests).collect())
    assert_same_rows(read_batches(spark, f"{tmp_path}/out/rejects").collect(), rejects.collect())


def test_a_late_event_reopens_its_key(spark, tmp_path):
    """Made-up events: a success that arrives days late withdraws a warning, a late pay a timeout."""
    start = 1_710_000_000
    fails = [(1, "10.0.0.1", "fail", start + k) for k in (0, 1, 3)]
    for rows in (fails, [(2, "10.0.0.2", "fail", start + 200_000)], [(1, "10.0.0.1", "success", start + 2)]):
        spark.createDataFrame(rows, FEEDS["login_events"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/logins")
        drain(stateful.login_rule_stream(spark, f"{tmp_path}/logins", f"{tmp_path}/warnings"))
        found = stateful.TRIPLES.read(spark, f"{tmp_path}/warnings").count()
        assert found == (0 if rows[0][2] == "success" else 1)
    for rows, status in (([(7, "create", "", start)], "timeout"), ([(7, "pay", "a", start + 899)], "paid")):
        spark.createDataFrame(rows, FEEDS["order_events"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/orders")
        drain(stateful.order_status_stream(spark, f"{tmp_path}/orders", f"{tmp_path}/statuses"))
        assert [row["status"] for row in stateful.order_statuses(spark, f"{tmp_path}/statuses").collect()] == [status]
        due = stateful.order_statuses(spark, f"{tmp_path}/statuses", now=start + 100).count()
        assert due == (status == "paid")


def test_partial_results_merge_fold_and_survive_a_replay(spark, tmp_path):
    table = partials.sums(f"{tmp_path}/table", "name string")
    assert table.read(spark).count() == 0
    rows = [spark.range(1).select(F.lit(k % 3).cast("long").alias("span"), F.lit("x").alias("name"), F.lit(k).cast("long").alias("n"))
            for k in range(20)]
    for k in (*range(16), 15, *range(16, 20), 19):
        table.add(rows[k], k)
    assert {row["span"]: row["n"] for row in table.read(spark).collect()} == {s: sum(range(s, 20, 3)) for s in range(3)}
    assert sum(row["n"] for row in table.read(spark, upto=9).collect()) == sum(range(10))
    assert [row["n"] for row in table.read(spark, spans=[2]).collect()] == [sum(range(2, 20, 3))]
    assert partials.folds(20) == [(1, 7), (1, 15), (0, 16), (0, 17), (0, 18), (0, 19)]


def test_a_micro_batch_reads_only_the_days_it_touches(spark, tmp_path, monkeypatch):
    parts, seen = partials.PartialTable._parts, []

    def watched(table, session, chosen, spans):
        found = parts(table, session, chosen, spans)
        if table.path.endswith("chunks"):
            seen.append({row[0] for row in found.select(F.regexp_extract(F.input_file_name(), "span=(\\d+)", 1)).distinct().collect()})
        return found

    for k in range(7):
        views = [(user, 1, 1, "pv", 1_710_000_000 + k * 86_400) for user in range(3)]
        spark.createDataFrame(views, FEEDS["user_behavior"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/views")
    monkeypatch.setattr(partials.PartialTable, "_parts", watched)
    drain(windows.uv_bitmap_upsert_stream(spark, f"{tmp_path}/views", f"{tmp_path}/out", max_files_per_trigger=1))
    assert len(seen) == 7 and all(len(days) == 1 for days in seen)
