"""Boundary cases of the rules on small inputs built here (all rows are made up
for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.hashing import visitor_slot
from tidemark.plans import ads, behavior, logins, marketing, orders, pages
from tidemark.schemas import (ACCESS_LOG, AD_CLICKS, LOGIN_EVENTS, MARKETING_EVENTS, ORDER_EVENTS,
                              RECEIPT_EVENTS, USER_BEHAVIOR)

T0 = 1_710_000_000  # 2024-03-09 16:00:00 UTC, a multiple of 3600


def utc(seconds: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def test_window_end_boundary_and_ties(spark):
    # An event at exactly T0 + 300 starts a new pane: it is in the window ending
    # T0 + 3900 but not in the one ending T0 + 300.
    rows = [(1, 10, 1, "pv", T0 + 299), (2, 20, 1, "pv", T0 + 300), (3, 30, 1, "pv", T0 + 300),
            (4, 10, 1, "PV", T0 + 10), (5, 40, None, " pv", T0 + 10)]
    counts = {(r.item_id, r.window_end): r.cnt
              for r in behavior.item_view_counts(frame(spark, USER_BEHAVIOR, rows)).collect()}
    assert counts[(10, utc(T0 + 300))] == 1
    assert (20, utc(T0 + 300)) not in counts
    assert counts[(20, utc(T0 + 600))] == 1
    assert counts[(10, utc(T0 + 3600))] == 1
    assert (10, utc(T0 + 3900)) not in counts
    assert all(item != 40 for item, _ in counts)
    ranked = behavior.hot_items(frame(spark, USER_BEHAVIOR, rows)).where(
        f"window_end = timestamp_seconds({T0 + 600})").orderBy("rank").collect()
    # Ties (one view each) are broken by item id; fewer than five items give fewer ranks.
    assert [(r.rank, r.item_id) for r in ranked] == [(1, 10), (2, 20), (3, 30)]


def test_empty_input_gives_no_rows(spark):
    empty = frame(spark, USER_BEHAVIOR, [])
    assert behavior.hot_items(empty).count() == 0
    assert behavior.page_views(empty).count() == 0


def test_leaderboard_text(spark):
    rows = [(1, 7, 1, "pv", T0 + 1), (2, 7, 1, "pv", T0 + 2), (3, 8, 1, "pv", T0 + 3)]
    board = behavior.hot_items_leaderboard(frame(spark, USER_BEHAVIOR, rows)).where(
        f"window_end = timestamp_seconds({T0 + 300})").first().leaderboard
    assert board == "window end: 2024-03-09 16:05:00\nNO 1: item 7 views 2\nNO 2: item 8 views 1"


def test_visitor_slot_hash(spark):
    got = spark.range(1).select(visitor_slot(F.lit(123)).alias("s")).first().s
    assert got == (((ord("1") * 61) + ord("2")) * 61 + ord("3")) % (1 << 29)
    big = 987654321987
    expected = 0
    for ch in str(big):
        expected = (expected * 61 + ord(ch)) % (1 << 29)
    assert spark.range(1).select(visitor_slot(F.lit(big)).alias("s")).first().s == expected


def test_access_log_parsing(spark):
    lines = [(1, "192.0.2.1 - - 09/03/2024:16:00:05 +0000 GET /a.css"),
             (2, "192.0.2.1 7 - 10/03/2024:00:00:05 +0800 get /a.css?v=1 HTTP/1.1"),
             (3, "192.0.2.1 - - 09/03"),
             (4, "192.0.2.1 - - 09/13/2024:16:00:05 +0000 GET /x"),
             (5, ""),
             (6, "192.0.2.9 - - 09/03/2024:11:00:05 -0500 GET /a.CSS")]
    good, bad = pages.parse_access_log(frame(spark, ACCESS_LOG, lines))
    parsed = {r.seq: r for r in good.collect()}
    assert sorted(parsed) == [1, 2, 6]
    assert {r.seq for r in bad.collect()} == {3, 4, 5}
    assert parsed[2].ts == utc(T0 + 5) and parsed[2].user_id == "7" and parsed[2].url == "/a.css?v=1"
    assert parsed[6].ts == utc(T0 + 5)
    kept = {r.seq for r in pages.page_requests(good).collect()}
    assert kept == {2, 6}


def test_late_rows_of_one_hour_are_revised_in_several_tasks(spark):
    times = [*range(1000, 1200), *range(1199, 1150, -1)]
    lines = [(seq, f"192.0.2.1 - - 09/03/2024:16:{t // 60:02}:{t % 60:02} +0000 GET /{t % 7}") for seq, t in enumerate(times)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        good, _ = pages.parse_access_log(frame(spark, ACCESS_LOG, lines))
        rows = pages.hot_pages_revisions(good).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({row.window_end.hour for row in rows}) == 1 and len({row.task for row in rows}) > 1


def test_marketing_total_counts_null_and_mixed_case(spark):
    rows = [(1, "UNINSTALL", "weibo", T0 * 1000), (2, "Uninstall", "weibo", T0 * 1000 + 1),
            (3, None, None, T0 * 1000 + 999), (4, "CLICK", "wechat", T0 * 1000 + 4999)]
    total = marketing.marketing_total(frame(spark, MARKETING_EVENTS, rows)).where(
        f"window_end = timestamp_seconds({T0 + 5})").first()
    assert total.cnt == 3 and total.channel == "total"
    by_channel = marketing.marketing_by_channel(frame(spark, MARKETING_EVENTS, rows)).collect()
    assert {r.behavior for r in by_channel} == {"CLICK"}


def test_click_limit_and_midnight_reset(spark):
    midnight = 1_710_000_000 + 8 * 3600 - (1_710_000_000 + 8 * 3600) % 86400 - 8 * 3600 + 86400
    before = [(1, 5, "hubei", "wuhan", midnight - 200 + i) for i in range(101)]
    after = [(1, 5, "hubei", "wuhan", midnight + i) for i in range(100)]
    clicks = frame(spark, AD_CLICKS, before + after)
    warnings = ads.click_blacklist(clicks).collect()
    assert len(warnings) == 1 and warnings[0].warn_ts == utc(midnight - 100)
    assert warnings[0].message == "click over 100times."
    assert ads.click_cap(clicks).count() == 200


def test_login_gap_rules(spark):
    # Gap of exactly 2 s: the pair rule (<= 2 s) warns, the sequence rule (< 2 s) does not.
    rows = [(1, "a", "fail", T0), (1, "a", "fail", T0 + 2),
            (2, "a", "fail", T0), (2, "a", "success", T0 + 1), (2, "a", "fail", T0 + 1),
            (3, "b", "fail", T0), (3, "b", "fail", T0 + 1), (3, "b", "fail", T0 + 2), (3, "b", "fail", T0 + 3)]
    df = frame(spark, LOGIN_EVENTS, rows)
    pairs = logins.login_fail_detect(df).collect()
    assert sum(1 for r in pairs if r.user_id == 1) == 1
    # User 2: 'fail' sorts before 'success' at T0 + 1, so fail, fail, success.
    assert sum(1 for r in pairs if r.user_id == 2) == 1
    assert not [r for r in logins.login_fail_sequence(df).collect() if r.user_id == 1]
    triples = [r for r in logins.login_fail_cep(df).collect() if r.user_id == 3]
    assert len(triples) == 2
    bursts = {(r.user_id, r.fails) for r in logins.login_fail_bursts(df).collect()}
    assert (1, 2) in bursts and (3, 3) in bursts


def test_order_deadline_edges(spark):
    rows = [(1, "create", "", T0), (1, "pay", "t1", T0 + 899),
            (2, "create", "", T0), (2, "pay", "t2", T0 + 900),
            (3, "create", "", T0), (3, "pay", "t3", T0),
            (4, "create", None, T0),
            (5, "pay", "t5", T0)]
    status = {r.order_id: r.status for r in orders.order_pay_status(frame(spark, ORDER_EVENTS, rows)).collect()}
    assert status == {1: "paid", 2: "paid_late", 3: "paid", 4: "timeout", 5: "missing_create"}
    cep = {r.order_id: (r.status, r.paid_at)
           for r in orders.order_timeout_cep(frame(spark, ORDER_EVENTS, rows)).collect()}
    assert cep[1] == ("paid", utc(T0 + 899)) and cep[2] == ("timeout", None) and 5 not in cep


def test_receipt_offsets_and_repeated_tx(spark):
    pays = [(i, "pay", f"tx{i}", T0) for i in range(4)] + [(9, "pay", "dup", T0), (10, "pay", "dup", T0 + 1)]
    offsets = {0: -4, 1: -3, 2: 5, 3: 6}
    receipts = [(f"tx{i}", "wechat", T0 + off) for i, off in offsets.items()] + [("dup", None, T0 + 2)]
    o, r = frame(spark, ORDER_EVENTS, pays), frame(spark, RECEIPT_EVENTS, receipts)
    pairs = {row.tx_id for row in orders.tx_pay_pairs(o, r).collect()}
    assert pairs == {"tx1", "tx2", "dup"}
    result = [(x.tx_id, x.order_id, x.status) for x in orders.tx_pay_match(o, r).collect()]
    assert ("dup", 9, "matched") in result and ("dup", 10, "unmatched_pay") in result
    assert ("tx0", None, "unmatched_receipt") in result and ("tx3", 3, "unmatched_pay") in result


def test_settlement_takes_smallest_tx_at_first_pay(spark):
    rows = [(1, "create", "", T0), (1, "pay", None, T0 + 10), (1, "pay", "b", T0 + 10),
            (1, "pay", "a", T0 + 10), (2, "create", "", T0)]
    receipts = [("a", "wechat", T0 + 12), ("b", "alipay", T0 + 30)]
    got = {r.order_id: (r.status, r.tx_id, r.receipt_matched) for r in orders.order_settlement(
        frame(spark, ORDER_EVENTS, rows), frame(spark, RECEIPT_EVENTS, receipts)).collect()}
    assert got == {1: ("paid", "a", True), 2: ("timeout", None, None)}


def test_only_items_that_may_rank_are_spread_to_windows(spark):
    # Five items have three views each in one pane, item 6 has three in two panes, and 200 items have one.
    often = [(user, item, 1, "pv", T0) for user in range(3) for item in range(1, 6)]
    rare = [(1, 6, 1, "pv", T0 - 300), (1, 6, 1, "pv", T0), (2, 6, 1, "pv", T0)] + [(1, item, 1, "pv", T0) for item in range(100, 300)]
    feed = frame(spark, USER_BEHAVIOR, often + rare)
    ranked = behavior.hot_items_sql(spark, feed, "some_views")
    spread = spark.sql(behavior.CONTENDERS_SPARK_SQL.format(view="some_views", n=5, size=3600, slide=300) + "SELECT * FROM contenders")
    assert {row.item_id for row in spread.collect()} == {1, 2, 3, 4, 5, 6}
    assert sorted(ranked.collect()) == sorted(behavior.hot_items(feed).collect())
