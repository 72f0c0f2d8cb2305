"""Text-line parsing and topic options (lines are made up for the tests)."""

from __future__ import annotations

import os
import tempfile

from tidemark.sources.text import feed_from_lines, read_lines
from tidemark.sources.topic import topic_reader_options


def test_behavior_lines_parse_by_position(spark):
    lines = spark.createDataFrame([("1,20,3,pv,1700000000",), ("x,20,3,buy,1700000001",),
                                   ("7,8",), (",9,,cart,",)], "value string")
    rows = [tuple(r) for r in feed_from_lines(lines, "user_behavior").collect()]
    assert rows[0] == (1, 20, 3, "pv", 1700000000)
    assert rows[1][0] is None and rows[1][3] == "buy"
    assert rows[2] == (7, 8, None, None, None)
    assert rows[3] == (None, 9, None, "cart", None)


def test_order_and_receipt_lines(spark):
    orders = spark.createDataFrame([("5,create,,1700000000",), ("5,pay,tx5,1700000003",)], "value string")
    got = [tuple(r) for r in feed_from_lines(orders, "order_events").collect()]
    assert got == [(5, "create", None, 1700000000), (5, "pay", "tx5", 1700000003)]
    receipts = spark.createDataFrame([("tx5,alipay,1700000003",)], "value string")
    assert [tuple(r) for r in feed_from_lines(receipts, "receipt_events").collect()] == [
        ("tx5", "alipay", 1700000003)]


def test_text_files_as_lines(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-lines-")
    with open(os.path.join(folder, "part-0.txt"), "w") as fh:
        fh.write("1,7,hubei,wuhan,1700000000\n2,7,hubei,,1700000001\n")
    clicks = feed_from_lines(read_lines(spark, folder), "ad_clicks").orderBy("user_id").collect()
    assert [(r.user_id, r.city) for r in clicks] == [(1, "wuhan"), (2, None)]


def test_topic_is_read_from_the_earliest_offset():
    options = topic_reader_options("broker:9092", "behavior")
    assert options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "behavior",
                       "startingOffsets": "earliest"}
