"""Boards, alerts, visits and the daily report against plain code and the jobs they sum up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tests.brute import login_sequences
from tests.conftest import assert_same_rows, data_dir
from tests.test_streaming import deliver
from tidemark.operators.sessions import session_slots, with_session_start
from tidemark.plans import ads, behavior, logins, marketing, orders, profiles, reports, visits
from tidemark.schemas import FEEDS
from tidemark.sources.tables import read_feed
from tidemark.sources.text import read_lines
from tidemark.streaming import boards
from tidemark.streaming.sinks import drain, read_batches


def test_traffic_board_follows_the_messages(spark, tmp_path):
    feed = read_feed(spark, data_dir("odd"), "user_behavior")
    messages = behavior.behavior_messages(feed).repartition(3)
    # Made-up messages that no collector would send.
    bad = spark.createDataFrame([("",), ("1,2,3,pv",), ("1,2,3,pv,4,5",), ("x,2,3,pv,4",), ("1,2,3,pv,4.5",)], "value string")
    for rows in (messages.where("hash(value) % 2 = 0"), messages.where("hash(value) % 2 <> 0").unionAll(bad)):
        rows.write.mode("append").text(f"{tmp_path}/lines")
        drain(boards.traffic_board_stream(read_lines(spark, f"{tmp_path}/lines", streaming=True), f"{tmp_path}/out"))
    board = boards.traffic_board(spark, f"{tmp_path}/out").collect()
    views = behavior.loose_views(feed).collect()
    per_hour = {}
    for view in views:
        per_hour.setdefault(view.ts - view.ts % 3600 + 3600, []).append(view)
    expected = []
    for hour, rows in per_hour.items():
        item, count = min(Counter(row.item_id for row in rows).items(), key=lambda pair: (-pair[1], pair[0]))
        expected.append((hour, len(rows), len({row.user_id for row in rows}), item, count))
    found = [(int(row[0].replace(tzinfo=dt.timezone.utc).timestamp()), *row[1:]) for row in board]
    assert sorted(found) == sorted(expected)
    assert read_batches(spark, f"{tmp_path}/out/rejects").count() == 5 + feed.where("ts is null").count()


def test_alerts_equal_the_batch_warnings(spark, tmp_path):
    feeds = ["ad_clicks", "login_events", "order_events", "receipt_events"]
    folders = [f"{tmp_path}/{feed}" for feed in feeds]
    for numbers in (range(0, 2), range(2, 3)):
        for feed, folder in zip(feeds, folders):
            deliver(feed, folder, numbers, 3)
        drain(boards.risk_alerts_stream(spark, *folders, f"{tmp_path}/out", max_files_per_trigger=1))
    base, none = data_dir("odd"), "cast(null as bigint)"
    timeouts = orders.order_timeout_cep_job(spark, base).where("status = 'timeout'")
    payments = orders.tx_pay_match_job(spark, base)
    expected = [
        ads.click_blacklist_job(spark, base).selectExpr("'click_fraud'", "warn_ts", "user_id", "ad_id", none, "null"),
        logins.login_fail_cep_job(spark, base).selectExpr("'login_attack'", "last_fail_ts", "user_id", none, none, "null"),
        timeouts.selectExpr("'order_timeout'", "deadline", none, none, "order_id", "null"),
        payments.where("status = 'unmatched_pay'").selectExpr(
            "status", "pay_ts + interval 5 seconds", none, none, "order_id", "tx_id"),
        payments.where("status = 'unmatched_receipt'").selectExpr(
            "status", "receipt_ts + interval 3 seconds", none, none, "order_id", "tx_id")]
    assert_same_rows(boards.risk_alerts(spark, f"{tmp_path}/out").collect(), [row for part in expected for row in part.collect()])


def test_a_crawlers_visit_is_cut_into_blocks_and_stays_whole(spark):
    """A made-up user views a page every 20 minutes for four days, then pauses 30 minutes, then one second more."""
    start, step = 1_710_000_000, 1200
    times = [start + k * step for k in range(288)]
    times += [times[-1] + 1800, times[-1] + 1800 + 1801]
    rows = spark.createDataFrame([(1, k, 1, " PV", at) for k, at in enumerate(times)] * 2, FEEDS["user_behavior"])
    found = sorted((row.events, row.views, row.items) for row in visits.user_visits(rows).collect())
    assert found == [(2, 2, 1), (2 * 289, 2 * 289, 289)]
    assert with_session_start(rows, ["user_id"], "ts", 1800).groupBy("session").count().count() == 2


def test_a_busy_users_events_are_reduced_before_gaps_are_sought(spark):
    """A made-up user has an event every second for an hour."""
    rows = spark.range(3600).selectExpr("1L as user_id", "id as ts", "id div 1801 as slot")
    assert sorted(map(tuple, session_slots(rows, ["user_id"], "ts", "slot").collect())) == [(1, 0, 0, 1800), (1, 1, 1801, 3599)]
    assert with_session_start(rows, ["user_id"], "ts", 1800).groupBy("session").count().collect() == [(0, 3600)]


def test_latest_promotion_wins_and_ties_go_to_the_first_channel(spark):
    at = 1_710_000_000
    promotions = [(1, "CLICK", "web", at * 1000 - 10**9), (1, "install", " WeChat", at * 1000), (1, "Click", "weibo", at * 1000),
                  (1, "CLICK", "web", at * 1000 + 1), (2, "UNINSTALL", "web", at * 1000)]
    buys = [(1, 5, 1, "Buy ", at), (1, 5, 1, "buy", at), (1, 5, 1, "buy", at + 1), (2, 5, 1, "buy", at), (1, 5, 1, "pv", at)]
    found = visits.purchase_channels(spark.createDataFrame(buys, FEEDS["user_behavior"]),
                                     spark.createDataFrame(promotions, FEEDS["marketing_events"]))
    assert {row["channel"]: (row["buys"], row["buyers"]) for row in found.collect()} == {"wechat": (2, 1), "web": (1, 1), None: (1, 1)}


def test_daily_report_sums_up_the_other_jobs(spark):
    base = data_dir("odd")
    report = reports.daily_shop_report_job(spark, base)
    rows = report.collect()
    assert len({row["day"] for row in rows}) == len(rows)
    total = {name: sum(row[name] for row in rows) for name in reports.FIGURES}
    statuses = Counter(row["status"] for row in orders.order_pay_status_job(spark, base).where("created_at is not null").collect())
    assert (total["paid"], total["paid_late"], total["timeouts"]) == (statuses["paid"], statuses["paid_late"], statuses["timeout"])
    assert total["orders"] == sum(statuses.values())
    assert total["page_views"] == behavior.page_views_job(spark, base).agg(F.sum("cnt")).first()[0]
    assert total["promotions"] * 720 == marketing.marketing_total_job(spark, base).agg(F.sum("cnt")).first()[0]
    assert total["ad_clicks"] == ads.click_cap_job(spark, base).count()
    assert total["click_warnings"] == ads.click_blacklist_job(spark, base).count()
    assert total["login_warnings"] == logins.login_fail_cep_job(spark, base).count()
    assert total["unmatched_pays"] == orders.tx_pay_match_job(spark, base).where("status = 'unmatched_pay'").count()
    visitors = {row["day"]: row["visitors"] for row in rows}
    plain = behavior.loose_views(read_feed(spark, base, "user_behavior")).groupBy(
        F.to_date(F.timestamp_seconds(F.col("ts") + 28800)).alias("day")).agg(F.countDistinct("user_id").alias("n"))
    assert all(visitors[row["day"]] == row["n"] for row in plain.collect())


def test_rings_join_users_through_attack_addresses(spark):
    base = data_dir("odd")
    rows = [row for row in read_feed(spark, base, "login_events").collect()]
    sequences = login_sequences([(row.user_id, row.ip, row.login_state, row.ts) for row in rows])
    addresses, attacked = set(), set()
    for user, events in sequences.items():
        for three in zip(events, events[1:], events[2:]):
            if all(state == "fail" for _, state, _ in three) and three[2][0] - three[0][0] < 5:
                attacked.add(user)
                addresses |= {ip for _, _, ip in three if ip is not None}
    ring = {row.user_id: {row.user_id} for row in rows if row.ip in addresses}
    for address in addresses:
        joined = set().union(*(ring[row.user_id] for row in rows if row.ip == address))
        for user in joined:
            ring[user] = joined
    ips = Counter(min(ring[next(row.user_id for row in rows if row.ip == address)]) for address in addresses)
    expected = {(user, min(users), user in attacked, len(users), ips[min(users)]) for user, users in ring.items()}
    assert {tuple(row) for row in profiles.attack_rings_job(spark, base).collect()} == expected


def test_profiles_count_categories_apart_from_the_files(spark, monkeypatch):
    monkeypatch.setattr(profiles, "PART_ROWS", 100)
    # Made-up events: user 0 has half of them, some without a category or time.
    rows = [(0 if i % 2 else i % 40, i, None if i % 11 == 0 else i * i % 7, ["pv", " Cart", "fav", "buy", "other"][i % 5],
             None if i % 13 == 0 else 1_710_000_000 + i) for i in range(1000)]
    feeds = [spark.createDataFrame([], FEEDS[feed]) for feed in ("marketing_events", "ad_clicks", "login_events")]
    found = profiles.user_profiles(spark.createDataFrame(rows, FEEDS["user_behavior"]).repartition(3), *feeds)

    expected = []
    for user in {row[0] for row in rows}:
        own = [(category, kind.strip().lower(), ts) for who, _, category, kind, ts in rows if who == user]
        kinds = Counter(kind for _, kind, _ in own)
        liked = Counter(category for category, kind, _ in own if kind != "other" and category is not None)
        top = min(liked, key=lambda category: (-liked[category], category), default=None)
        seen = max((ts for _, _, ts in own if ts is not None), default=None)
        expected.append((user, kinds["pv"], kinds["cart"], kinds["fav"], kinds["buy"], top, None, None,
                         seen and dt.datetime.fromtimestamp(seen, dt.timezone.utc), False))
    assert_same_rows(found.collect(), expected)


def test_profiles_hold_no_counts_while_a_file_is_read(spark):
    base = data_dir("sf0.001")
    plan = profiles.user_profiles_job(spark, base)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(k for k, line in enumerate(plan) if "FileScan" in line and "user_behavior" in line)
    shuffle = max(k for k in range(scan) if "Exchange" in plan[k])
    assert not any("Aggregate" in line for line in plan[shuffle:scan])
