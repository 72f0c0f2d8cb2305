"""Fixed schemas of the shop feeds, as their collectors deliver them.

Times are integer epoch numbers (seconds, or milliseconds for marketing);
jobs turn them into event-time timestamps themselves.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USER_BEHAVIOR = _schema(("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", IntegerType()), ("behavior", StringType()),
                        ("ts", LongType()))
ACCESS_LOG = _schema(("seq", LongType()), ("line", StringType()))
MARKETING_EVENTS = _schema(("user_id", LongType()), ("behavior", StringType()),
                           ("channel", StringType()), ("ts_ms", LongType()))
MARKETING_ARRIVALS = _schema(("seq", LongType()), *((field.name, field.dataType) for field in MARKETING_EVENTS))
AD_CLICKS = _schema(("user_id", LongType()), ("ad_id", LongType()),
                    ("province", StringType()), ("city", StringType()), ("ts", LongType()))
LOGIN_EVENTS = _schema(("user_id", LongType()), ("ip", StringType()),
                       ("login_state", StringType()), ("ts", LongType()))
ORDER_EVENTS = _schema(("order_id", LongType()), ("event_type", StringType()),
                       ("tx_id", StringType()), ("ts", LongType()))
RECEIPT_EVENTS = _schema(("tx_id", StringType()), ("pay_channel", StringType()),
                         ("ts", LongType()))

FEEDS = {
    "user_behavior": USER_BEHAVIOR,
    "access_log": ACCESS_LOG,
    "marketing_events": MARKETING_EVENTS,
    "marketing_arrivals": MARKETING_ARRIVALS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_events": RECEIPT_EVENTS,
}

# Event-time column of each feed and its unit in seconds.
EVENT_TIME = {
    "user_behavior": ("ts", 1),
    "access_log": (None, None),
    "marketing_events": ("ts_ms", 1000),
    "marketing_arrivals": ("ts_ms", 1000),
    "ad_clicks": ("ts", 1),
    "login_events": ("ts", 1),
    "order_events": ("ts", 1),
    "receipt_events": ("ts", 1),
}
