"""Jobs whose rules are sequential folds, checked against plain sequential code."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.brute import fail_bursts, greedy_match
from tests.conftest import data_dir
from tidemark.plans import logins, orders


def _sec(v):
    return None if v is None else int(v.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_login_fail_bursts_matches_sequential_fold(spark, scale):
    base = data_dir(scale)
    raw = [tuple(r) for r in spark.read.parquet(f"{base}/login_events.parquet")
           .select("user_id", "ip", "login_state", "ts").collect()]
    got = sorted((r.user_id, _sec(r.first_fail_ts), _sec(r.last_fail_ts), r.fails)
                 for r in logins.login_fail_bursts_job(spark, base).collect())
    assert got == sorted(fail_bursts(raw))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("bounds", [(-3, 5), (None, None)])
def test_tx_pay_match_matches_greedy_walk(spark, scale, bounds):
    base = data_dir(scale)
    o = spark.read.parquet(f"{base}/order_events.parquet").collect()
    r = spark.read.parquet(f"{base}/receipt_events.parquet").collect()
    pays = [(x.tx_id, x.order_id, x.ts) for x in o if x.tx_id not in (None, "") and x.ts is not None]
    receipts = [(x.tx_id, x.pay_channel, x.ts) for x in r if x.tx_id is not None and x.ts is not None]
    job = orders.tx_pay_match_job if bounds[0] is not None else orders.tx_pay_match_key_only_job
    got = sorted(((x.tx_id, x.order_id, _sec(x.pay_ts), _sec(x.receipt_ts), x.pay_channel, x.status)
                  for x in job(spark, base).collect()), key=repr)
    expected = sorted(greedy_match(pays, receipts, *bounds), key=repr)
    assert got == expected
    matched = sum(1 for x in got if x[5] == "matched")
    assert matched + sum(1 for x in got if x[5] == "unmatched_pay") == len(pays)
    assert matched + sum(1 for x in got if x[5] == "unmatched_receipt") == len(receipts)


def test_unreceipted_pays_follow_the_greedy_walk(spark):
    base = data_dir("odd")
    o = spark.read.parquet(f"{base}/order_events.parquet").collect()
    r = spark.read.parquet(f"{base}/receipt_events.parquet").collect()
    pays = [(x.tx_id, x.order_id, x.ts) for x in o if x.tx_id not in (None, "") and x.ts is not None]
    receipts = [(x.tx_id, x.pay_channel, x.ts) for x in r if x.tx_id is not None and x.ts is not None]
    expected = {}
    for tx, order_id, pay_t, _rt, _ch, status in greedy_match(pays, receipts, -3, 5):
        if pay_t is None:
            continue
        hour = pay_t - pay_t % 3600 + 3600
        total, missing = expected.get(hour, (0, 0))
        expected[hour] = (total + 1, missing + (status == "unmatched_pay"))
    got = {_sec(x.window_end): (x.pays, x.unreceipted)
           for x in orders.unreceipted_pays_hourly_job(spark, base).collect()}
    assert got == expected


def test_two_days_of_attack_without_a_pause(spark):
    """A made-up account fails nearly every second for two days, and once succeeds."""
    import random

    from tidemark.schemas import FEEDS

    rng, start = random.Random(3), 1_710_000_000
    rows = [(1, "10.0.0.1", "fail", start + k) for k in range(2 * 86_400) for _ in range(rng.choice((0, 1, 1, 2)))]
    rows += [(1, "10.0.0.1", "success", start + 90_000), (2, None, "fail", start), (2, None, "fail", start + 2)]
    found = logins.login_fail_bursts(spark.createDataFrame(rows, FEEDS["login_events"]))
    assert sorted((r.user_id, _sec(r.first_fail_ts), _sec(r.last_fail_ts), r.fails) for r in found.collect()) == sorted(fail_bursts(rows))


def test_one_transaction_with_half_of_all_rows(spark):
    """A made-up transaction id that thousands of pays and receipts share is matched in several tasks."""
    import random

    from tidemark.schemas import FEEDS

    rng, start = random.Random(4), 1_710_000_000
    pays = [("hot" if k % 2 else f"t{k}", k, start + rng.randrange(60_000)) for k in range(4000)]
    receipts = [(tx, rng.choice((None, "a", "b")), at + rng.randint(-5, 7)) for tx, _, at in pays if rng.random() < 0.9]
    order_rows = spark.createDataFrame([(order, "pay", tx, at) for tx, order, at in pays], FEEDS["order_events"])
    matched = orders.tx_pay_match(order_rows, spark.createDataFrame(receipts, FEEDS["receipt_events"]))
    got = [(r.tx_id, r.order_id, _sec(r.pay_ts), _sec(r.receipt_ts), r.pay_channel, r.status) for r in matched.collect()]
    assert sorted(got, key=repr) == sorted(greedy_match(pays, receipts), key=repr)
