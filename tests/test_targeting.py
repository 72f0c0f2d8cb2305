"""Scores of likely buyers: what they may depend on, and how well they find the buyers of the day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions.time import DAY
from tidemark.plans.targeting import alike_items, liked_together, likely_buyers, recommended_items, with_fans
from tidemark.schemas import FEEDS
from tidemark.sources.tables import read_feed

LAST_DAY = 1710086400  # 2024-03-11 00:00 at UTC+8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_find_more_buyers_than_activity(spark, scale):
    feed = read_feed(spark, data_dir(scale), "user_behavior")
    scores = {row.user_id: row.score for row in likely_buyers(feed).collect()}
    seen = {row.user_id: row["count"] for row in feed.where(F.col("ts") < LAST_DAY).groupBy("user_id").count().collect()}
    assert scores.keys() == seen.keys() and all(0 <= score <= 1 for score in scores.values())
    buyers = {row.user_id for row in feed.where((F.col("ts") >= LAST_DAY) & (F.lower(F.trim("behavior")) == "buy")).collect()}
    tenth = len(seen) // 10
    found = [len(buyers & set(sorted(seen, key=lambda user: (-by[user], user))[:tenth])) for by in (scores, seen)]
    assert found[0] >= 0.8 * found[1] > 0


def test_scores_ignore_the_day_they_foretell(spark):
    feed = read_feed(spark, data_dir("odd"), "user_behavior")
    # Made-up: of the last day, only one purchase by an unknown user is left.
    other = feed.where(F.col("ts") < LAST_DAY).unionAll(
        spark.createDataFrame([(-1, 1, 1, " Buy", LAST_DAY + DAY - 1)], feed.schema))
    assert sorted(likely_buyers(feed).collect()) == sorted(likely_buyers(other).collect())


def test_scores_without_much_to_learn_from(spark):
    def scores(*rows):
        return {row.user_id: row.score for row in likely_buyers(spark.createDataFrame(list(rows), FEEDS["user_behavior"])).collect()}

    assert scores() == {} == scores((1, 1, 1, "pv", LAST_DAY), (2, 1, 1, None, None))
    # Made-up: nobody bought before the last day, user 1 was there more often than user 2.
    visits = [(1, item, 1, "pv", LAST_DAY - item * 3600) for item in range(1, 9)] + [(2, 1, 1, "pv", LAST_DAY - 30000)]
    found = scores(*visits, (3, 1, 1, "buy", LAST_DAY))
    assert found.keys() == {1, 2} and found[1] > found[2]


def test_recommendations_reach_past_a_users_own_likes(spark):
    # Made-up: user 0 likes items 0 to 39; two others like these and items 100 to 119.
    own = [(0, item) for item in range(40)]
    others = [(user, item) for user in (1, 2) for item in [*range(40), *range(100, 120)]]
    feed = spark.createDataFrame([(user, item, 1, "FAV ", None) for user, item in own + others], FEEDS["user_behavior"])
    rows = recommended_items(feed).collect()
    assert sorted(tuple(row) for row in rows) == [(0, rank, 99 + rank, 2 / 3, 0) for rank in range(1, 11)]


def test_a_user_who_likes_everything_costs_few_pairs(spark):
    # Made-up: user 0 likes all 400 items, user 1 the first 3, and every item has a fan of its own.
    likes = [(0, item) for item in range(400)] + [(1, item) for item in range(3)] + [(100 + item, item) for item in range(400)]
    likes = spark.createDataFrame(likes, "user_id long, item_id long")
    assert liked_together(with_fans(likes)).count() == 3
    assert sorted(tuple(row) for row in alike_items(likes).collect()) == [
        (a, b, 2 / 4) for a in range(3) for b in range(3) if a != b]
