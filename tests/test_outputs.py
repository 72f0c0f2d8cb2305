"""Main and side outputs of the writing jobs split each result exactly."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import ads, ingest, orders, pages
from tidemark.session import shared_root
from tidemark.sources.tables import read_feed


def _count(spark, path):
    return spark.read.parquet(path).count()


@pytest.mark.parametrize("feed", sorted(ingest.INGESTERS))
def test_clean_plus_quarantine_is_input(spark, feed):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="tidemark-ingest-")
    paths = ingest.run_ingest(ingest.ingest_feed(spark, base, feed), out, feed)
    total = _count(spark, paths[feed]) + _count(spark, paths[f"{feed}_quarantine"])
    assert total == read_feed(spark, base, feed).count()
    rejects = spark.read.parquet(paths[f"{feed}_quarantine"])
    assert rejects.where("reason IS NULL").count() == 0


def test_access_log_good_plus_bad_is_input(spark):
    log = read_feed(spark, data_dir("odd"), "access_log")
    good, bad = pages.parse_access_log(log)
    assert good.count() + bad.count() == log.count()
    assert bad.count() > 0


def newest(spark, job):
    """The output folder that a job's latest run has written."""
    folder = f"{shared_root(spark)}/{job}".removeprefix("file:")
    return max((os.path.join(folder, name) for name in os.listdir(folder)), key=os.path.getmtime)


@pytest.mark.parametrize("job,route", [
    (orders.order_pay_status_job, {"paid": "status = 'paid'", "timeout": "status = 'timeout'",
                                   "anomaly": "status in ('paid_late', 'missing_create')"}),
    (orders.order_timeout_cep_job, {"paid": "status = 'paid'", "timeout": "status = 'timeout'"}),
    (orders.tx_pay_match_job, {name: f"status = '{name}'" for name in ("matched", "unmatched_pay", "unmatched_receipt")})])
def test_registered_jobs_write_every_output(spark, job, route):
    result = job(spark, data_dir("odd"))
    out = newest(spark, job.__name__.removesuffix("_job"))
    for name, condition in route.items():
        expected = result.where(condition).collect()
        assert expected
        assert_same_rows(spark.read.parquet(f"{out}/output={name}").select(*result.columns).collect(), expected)


def test_click_outputs_and_existing_path_is_refused(spark):
    clicks = read_feed(spark, data_dir("odd"), "ad_clicks")
    assert ads.click_cap_job(spark, data_dir("odd")).count() == ads.click_cap(clicks).count()
    out = newest(spark, "click_cap")
    assert _count(spark, f"{out}/output=clicks") == ads.click_cap(clicks).count()
    assert _count(spark, f"{out}/output=blacklist") == ads.click_blacklist(clicks).count() > 0
    with pytest.raises(Exception):
        ads.run_click_cap(clicks, out)


def test_hot_pages_outputs(spark):
    log = read_feed(spark, data_dir("odd"), "access_log")
    requests, rejects = pages.parse_access_log(log)
    ranked, out = pages.hot_pages_job(spark, data_dir("odd")), newest(spark, "hot_pages")
    assert ranked.count() == pages.hot_pages(requests).count()
    assert _count(spark, f"{out}/requests/output=late") == pages.late_page_requests(requests).count() > 0
    assert _count(spark, f"{out}/quarantine") == rejects.count() > 0


def test_hourly_visitors_are_kept_in_a_keyed_table(spark, tmp_path):
    from tidemark.plans import behavior
    from tidemark.schemas import FEEDS

    for version, users in enumerate((3, 5)):
        views = [(user, 1, 1, "pv", 1_710_000_000 + 3600 * version * (user % 2)) for user in range(users)]
        table = behavior.run_unique_visitors_bitmap(spark.createDataFrame(views, FEEDS["user_behavior"]), f"{tmp_path}/hours", version)
    assert sorted(row["uv"] for row in table.collect()) == [2, 3]


def test_results_follow_a_replaced_feed(spark, tmp_path):
    """A job run again in the same session sees the feed's new rows, not those of the first run."""
    from tidemark.plans import behavior, logins
    from tidemark.schemas import FEEDS

    views = [(1, 7, 1, "pv", 1_710_000_000 + k) for k in range(3)]
    fails = [(1, "10.0.0.1", "fail", 1_710_003_599)]
    for more in (0, 1):
        spark.createDataFrame(views * (1 + 2 * more), FEEDS["user_behavior"]).write.mode("overwrite").parquet(
            f"{tmp_path}/user_behavior.parquet")
        spark.createDataFrame(fails + more * [(1, "10.0.0.1", "fail", 1_710_003_600)], FEEDS["login_events"]).write.mode(
            "overwrite").parquet(f"{tmp_path}/login_events.parquet")
        top = behavior.hot_items_job(spark, str(tmp_path)).collect()
        assert {row["cnt"] for row in top} == {9 if more else 3}
        assert logins.login_fail_detect_job(spark, str(tmp_path)).count() == more
