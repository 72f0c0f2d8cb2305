"""Laws between jobs on the real feeds: approximate counts stay within their
error bound, revisions end at the final ranking, salted and plain page views
agree, and published messages read back to the feed rows."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, norm_rows
from tidemark.plans import behavior, pages
from tidemark.sources.tables import read_feed
from tidemark.sources.text import feed_from_lines


def _within(estimate: int, exact: int) -> bool:
    return estimate == exact if exact < 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_visitors_within_bound(spark, scale):
    base = data_dir(scale)
    exact = {r.window_end: r.uv for r in behavior.unique_visitors_job(spark, base).collect()}
    approx = {r.window_end: r.uv for r in behavior.approx_unique_visitors_job(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)
    bitmap = {r.window_end: r.uv for r in behavior.unique_visitors_bitmap_job(spark, base).collect()}
    assert all(bitmap[k] <= exact[k] for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_page_ips_within_bound(spark, scale):
    base = data_dir(scale)
    exact = {(r.url, r.window_end): r.ips for r in pages.page_unique_ips_job(spark, base).collect()}
    approx = {(r.url, r.window_end): r.ips for r in pages.approx_page_unique_ips_job(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_last_revision_equals_final_ranking(spark):
    base = data_dir("sf0.01")
    revisions = pages.hot_pages_revisions_job(spark, base).collect()
    assert revisions
    last_seq = {}
    for r in revisions:
        last_seq[r.window_end] = max(last_seq.get(r.window_end, -1), r.seq)
    final = {(r.window_end, r.rank): (r.url, r.cnt) for r in pages.hot_pages_job(spark, base).collect()}
    for r in revisions:
        if r.seq == last_seq[r.window_end]:
            assert final[(r.window_end, r.rank)] == (r.url, r.cnt)
    for window_end in last_seq:
        ranks = [r for r in revisions if r.window_end == window_end and r.seq == last_seq[window_end]]
        assert len(ranks) == sum(1 for k in final if k[0] == window_end)


def test_salted_page_views_equal_plain(spark):
    base = data_dir("sf0.01")
    feed = read_feed(spark, base, "user_behavior")
    plain = norm_rows(behavior.page_views(feed).collect())
    for buckets in (1, 3, 10, 64):
        assert norm_rows(behavior.page_views_salted(feed, buckets).collect()) == plain


def test_messages_read_back_to_rows(spark):
    base = data_dir("odd")
    feed = read_feed(spark, base, "user_behavior")
    back = feed_from_lines(behavior.behavior_messages(feed), "user_behavior")
    rows = feed.selectExpr("user_id", "item_id", "category_id", "coalesce(behavior, '') AS behavior", "ts")
    read = back.selectExpr("user_id", "item_id", "category_id", "coalesce(behavior, '') AS behavior", "ts")
    assert norm_rows(read.collect()) == norm_rows(rows.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixed_memory_bitmap_equals_distinct_slots(spark, scale):
    feed = read_feed(spark, data_dir(scale), "user_behavior")
    assert (norm_rows(behavior.unique_visitors_bitmap(feed, fixed_memory=True).collect())
            == norm_rows(behavior.unique_visitors_bitmap(feed).collect()))


def test_marketing_total_is_sum_of_channels_on_clean_rows(spark):
    from pyspark.sql import functions as F

    from tidemark.plans import marketing
    raw = read_feed(spark, data_dir("sf0.01"), "marketing_events")
    clean = raw.where(F.col("channel").isNotNull()
                      & F.col("behavior").isin("CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"))
    total = {r.window_end: r.cnt for r in marketing.marketing_total(clean).collect()}
    summed = {r.window_end: r.cnt for r in marketing.marketing_by_channel(clean)
              .groupBy("window_end").agg(F.sum("cnt").alias("cnt")).collect()}
    assert total == summed
