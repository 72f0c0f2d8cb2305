"""Every job with a SQL statement of its result equals DuckDB running that SQL
over the same feeds, on the small folder and on the folder of odd rows
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tidemark.plans import ads, behavior, ingest, logins, marketing, orders, pages, profiles, risk, targeting, visits

CASES = [
    (behavior.hot_items_job, behavior.HOT_ITEMS_SQL),
    (behavior.hot_items_sql_job, behavior.HOT_ITEMS_SQL),
    (behavior.item_view_counts_job, behavior.ITEM_VIEW_COUNTS_SQL),
    (behavior.hot_categories_job, behavior.HOT_CATEGORIES_SQL),
    (behavior.hot_items_by_category_job, behavior.HOT_ITEMS_BY_CATEGORY_SQL),
    (behavior.behavior_counts_hourly_job, behavior.BEHAVIOR_COUNTS_HOURLY_SQL),
    (behavior.item_conversion_daily_job, behavior.ITEM_CONVERSION_DAILY_SQL),
    (behavior.behavior_topic_loader_job, behavior.BEHAVIOR_TOPIC_LOADER_SQL),
    (behavior.page_views_job, behavior.PAGE_VIEWS_SQL),
    (behavior.page_views_salted_job, behavior.PAGE_VIEWS_SQL),
    (behavior.unique_visitors_job, behavior.UNIQUE_VISITORS_SQL),
    (behavior.unique_visitors_bitmap_job, behavior.UNIQUE_VISITORS_BITMAP_SQL),
    (behavior.running_unique_visitors_job, behavior.RUNNING_UNIQUE_VISITORS_SQL),
    (behavior.daily_unique_users_job, behavior.DAILY_UNIQUE_USERS_SQL),
    (behavior.uv_hash_slots_job, behavior.UV_HASH_SLOTS_SQL),
    (visits.user_visits_job, visits.USER_VISITS_SQL),
    (visits.purchase_channels_job, visits.PURCHASE_CHANNELS_SQL),
    (marketing.late_marketing_rows_job, marketing.LATE_MARKETING_ROWS_SQL),
    (logins.logins_after_attack_job, logins.LOGINS_AFTER_ATTACK_SQL),
    (profiles.user_profiles_job, profiles.USER_PROFILES_SQL),
    (targeting.recommended_items_job, targeting.RECOMMENDED_ITEMS_SQL),
    (pages.parse_access_log_job, pages.PARSE_ACCESS_LOG_SQL),
    (pages.page_counts_job, pages.PAGE_COUNTS_SQL),
    (pages.hot_pages_job, pages.HOT_PAGES_SQL),
    (pages.late_access_log_rows_job, pages.LATE_ACCESS_LOG_ROWS_SQL),
    (pages.page_unique_ips_job, pages.PAGE_UNIQUE_IPS_SQL),
    (marketing.marketing_by_channel_job, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_total_job, marketing.MARKETING_TOTAL_SQL),
    (marketing.marketing_funnel_daily_job, marketing.MARKETING_FUNNEL_DAILY_SQL),
    (marketing.channel_daily_users_job, marketing.CHANNEL_DAILY_USERS_SQL),
    (marketing.channel_conversion_daily_job, marketing.CHANNEL_CONVERSION_DAILY_SQL),
    (ads.ad_clicks_by_province_job, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (ads.top_ads_by_province_job, ads.TOP_ADS_BY_PROVINCE_SQL),
    (ads.ad_click_counts_daily_job, ads.AD_CLICK_COUNTS_DAILY_SQL),
    (ads.click_cap_job, ads.CLICK_CAP_SQL),
    (ads.click_blacklist_job, ads.CLICK_BLACKLIST_SQL),
    (ads.ad_clicks_with_blacklist_job, ads.AD_CLICKS_WITH_BLACKLIST_SQL),
    (logins.login_fail_detect_job, logins.LOGIN_FAIL_DETECT_SQL),
    (logins.login_fail_cep_job, logins.LOGIN_FAIL_CEP_SQL),
    (logins.login_fail_sequence_job, logins.LOGIN_FAIL_SEQUENCE_SQL),
    (logins.login_fail_by_ip_job, logins.LOGIN_FAIL_BY_IP_SQL),
    (risk.risk_user_summary_job, risk.RISK_USER_SUMMARY_SQL),
    (orders.order_pay_status_job, orders.ORDER_PAY_STATUS_SQL),
    (orders.order_timeout_cep_job, orders.ORDER_TIMEOUT_CEP_SQL),
    (orders.tx_pay_match_key_only_job, orders.TX_PAY_MATCH_KEY_ONLY_SQL),
    (orders.tx_pay_match_by_join_job, orders.TX_PAY_MATCH_BY_JOIN_SQL),
    (orders.order_settlement_job, orders.ORDER_SETTLEMENT_SQL),
    (orders.pay_receipt_latency_job, orders.PAY_RECEIPT_LATENCY_SQL),
    (orders.order_payment_latency_hourly_job, orders.ORDER_PAYMENT_LATENCY_HOURLY_SQL),
    (ingest.ingest_user_behavior_job, ingest.INGEST_USER_BEHAVIOR_SQL),
    (ingest.ingest_login_events_job, ingest.INGEST_LOGIN_EVENTS_SQL),
    (ingest.ingest_marketing_events_job, ingest.INGEST_MARKETING_EVENTS_SQL),
    (ingest.ingest_ad_clicks_job, ingest.INGEST_AD_CLICKS_SQL),
    (ingest.ingest_order_events_job, ingest.INGEST_ORDER_EVENTS_SQL),
    (ingest.ingest_receipt_events_job, ingest.INGEST_RECEIPT_EVENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_sql(spark, scale, job, sql):
    base = data_dir(scale)
    actual = job(spark, base).collect()
    expected = duck(base, sql)
    if scale == "odd":
        assert expected, "the oracle returned no rows; the case would test nothing"
    assert_same_rows(actual, expected)
