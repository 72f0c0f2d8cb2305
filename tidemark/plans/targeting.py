"""Whom to make an offer, and what to recommend to each user."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import DAY, HOUR, UTC8_OFFSET, floor_to
from tidemark.operators.topn import positions, top_n
from tidemark.plans.behavior import normalized_behavior
from tidemark.sources.sinks import stored
from tidemark.sources.tables import read_feed

LIST_LENGTH = 10
LIKES = ("cart", "fav", "buy")
# Neighbours of an item are read in blocks of so many, best first.
BLOCK = 16


def with_fans(likes: DataFrame) -> DataFrame:
    """The likes of items that two or more users like, with ``fans`` (their number) and ``busiest`` (who of them likes most)."""
    sizes = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    fans = (likes.join(sizes, "user_id").groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("fans"), F.max(F.struct("n", "user_id"))["user_id"].alias("busiest")).where("fans > 1"))
    return likes.join(fans, "item_id")


def liked_together(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of items with ``both``, the number of users who like both and are the busiest fan of neither.

    Of all users who like both items, the one with the fewest likes shares each of them
    with a busier user. So every pair that two users like is found without the busiest
    fan of each item, and someone who likes a great many items costs their pairs only
    where busier users like them too.
    """
    rest = shared.where("user_id <> busiest")
    one, other = (rest.select("user_id", F.col("item_id").alias(end), F.col("fans").alias(f"fans_{end}"),
                              F.col("busiest").alias(f"busiest_{end}")) for end in ("a", "b"))
    return (one.join(other, "user_id").where("a < b").groupBy("a", "b", "fans_a", "fans_b", "busiest_a", "busiest_b")
            .agg(F.count(F.lit(1)).alias("both")))


def alike_items(likes: DataFrame) -> DataFrame:
    """``because_item_id``, ``item_id``, ``score``: both directions of each two items that two or more users like.

    ``likes`` has one row per user and item. The score is the number of users who like
    both, divided by the number who like at least one. The busiest fans of both items
    are looked up once the pairs are known.
    """
    shared = stored(with_fans(likes), "alike_items")
    likes_b = shared.select(F.col("user_id").alias("busiest_a"), F.col("item_id").alias("b"), F.lit(1).alias("first"))
    likes_a = shared.select(F.col("user_id").alias("busiest_b"), F.col("item_id").alias("a"), F.lit(1).alias("second"))
    second = F.when(F.col("busiest_a") != F.col("busiest_b"), F.col("second"))
    both = (liked_together(shared).join(likes_b, ["busiest_a", "b"], "left").join(likes_a, ["busiest_b", "a"], "left")
            .withColumn("both", F.col("both") + F.coalesce("first", F.lit(0)) + F.coalesce(second, F.lit(0))).where("both > 1"))
    scored = both.select("a", "b", (F.col("both") / (F.col("fans_a") + F.col("fans_b") - F.col("both"))).alias("score"))
    ends = F.explode(F.array(F.struct(F.col("a").alias("because_item_id"), F.col("b").alias("item_id")),
                             F.struct(F.col("b").alias("because_item_id"), F.col("a").alias("item_id"))))
    return scored.select(ends.alias("ends"), "score").select("ends.*", "score")


def recommended_items(behavior: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """The best items for each user that they don't like yet, each with the liked item it is most alike to.

    An item among a user's best ``length`` is also among the best ``length`` of some liked
    item's neighbours, once the user's own likes are taken out. So a user who likes n
    items needs the first ``length`` + n neighbours of each, however many a popular item has.
    """
    likes = stored(behavior.where(normalized_behavior().isin(*LIKES) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
                   .select("user_id", "item_id").distinct(), "recommended_items")
    ordered = alike_items(likes).withColumn("unlike", -F.col("score"))
    ranked = positions(ordered, ["because_item_id"], "unlike", [F.col("item_id")])
    neighbours = stored(ranked.select("because_item_id", F.expr(f"(pos - 1) div {BLOCK}").alias("block"), "item_id", "score"),
                        "recommended_items")
    ends = neighbours.groupBy(F.col("because_item_id").alias("item_id")).agg(F.max("block").alias("last"))
    wanted = likes.join(likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id").join(ends, "item_id").select(
        "user_id", F.col("item_id").alias("because_item_id"),
        F.explode(F.expr(f"sequence(0L, least((n + {length} - 1) div {BLOCK}, last))")).alias("block"))
    best = (wanted.join(neighbours, ["because_item_id", "block"]).groupBy("user_id", "item_id")
            .agg(F.min(F.struct((-F.col("score")).alias("unlike"), "because_item_id")).alias("best"))
            .join(likes, ["user_id", "item_id"], "left_anti")
            .select("user_id", "item_id", (-F.col("best.unlike")).alias("score"), "best.because_item_id"))
    return top_n(best, ["user_id"], [F.col("score").desc(), F.col("item_id")], length).select(
        "user_id", "rank", "item_id", "score", "because_item_id")


def likely_buyers(behavior: DataFrame) -> DataFrame:
    """``user_id`` and ``score``, the chance that the user buys on the last day with a purchase (UTC+8).

    Every user seen before that day gets a score, and only rows before it count. The rows
    before are cut at their median hour: a logistic regression learns from what users
    did before the cut who buys after it, then scores what they did on all days. If nobody
    buys after the cut, it learns who comes back. Without any purchase there is no such day
    and no row.

    The regression sees one weighted row per combination of whole log2 counts, at most
    some ten thousand whatever the number of users, in a fixed order: equal rows
    give equal scores.
    """
    rows = behavior.where("user_id is not null and ts is not null").select("user_id", "ts", normalized_behavior().alias("kind"))
    last_buy = rows.where("kind = 'buy'").agg(F.max("ts")).first()[0]
    start = 0 if last_buy is None else (last_buy + UTC8_OFFSET) // DAY * DAY - UTC8_OFFSET
    before = rows.where(F.lit(last_buy is not None) & (F.col("ts") < start))

    def activity(counted) -> dict:
        kinds = {"events": F.lit(True), "wishes": F.col("kind").isin("cart", "fav"), "buys": F.col("kind") == "buy"}
        return {name: F.log2(1 + F.count_if(counted & kind)) for name, kind in kinds.items()}

    cut = before.agg(F.percentile(floor_to("ts", HOUR), F.lit(0.5))).first()[0] or 0
    early, late = F.col("ts") < cut, F.col("ts") >= cut
    features = activity(early)
    seen = before.groupBy("user_id").agg(
        *(F.round(value).alias(name) for name, value in features.items()),
        F.count_if(late & (F.col("kind") == "buy")).alias("bought"), F.count_if(late).alias("returned")).where("events > 0")
    bins = stored(seen.groupBy(*features, (F.col("bought") > 0).alias("bought"), (F.col("returned") > 0).alias("returned"))
                  .agg(F.count(F.lit(1)).cast("double").alias("weight")), "likely_buyers")
    label = "returned" if bins.where("bought").isEmpty() else "bought"
    # One user who did nothing and stayed away, and one busy user who bought: there is always something to learn.
    prior = behavior.sparkSession.range(2).select(
        *((F.col("id") * 10.0).alias(name) for name in features), (F.col("id") > 0).alias(label), F.lit(1.0).alias("weight"))
    examples = (bins.select(*features, label, "weight").unionAll(prior).coalesce(1).sortWithinPartitions(*features, label, "weight")
                .select(array_to_vector(F.array(*features)).alias("features"), F.col(label).cast("double").alias("label"), "weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(examples)

    weights = [float(weight) for weight in model.coefficients]
    logit = sum((F.col(name) * weight for name, weight in zip(features, weights)), F.lit(float(model.intercept)))
    users = before.groupBy("user_id").agg(*(value.alias(name) for name, value in activity(F.lit(True)).items()))
    return users.select("user_id", (1 / (1 + F.exp(-logit))).alias("score"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

RECOMMENDED_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE lower(trim(behavior)) IN ('cart', 'fav', 'buy')),
n AS (SELECT item_id, count(*) AS fans FROM l GROUP BY item_id),
p AS (SELECT a.item_id AS a, b.item_id AS b, count(*) AS both_like FROM l a JOIN l b ON a.user_id = b.user_id AND a.item_id <> b.item_id
      GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT a, b, both_like / (na.fans + nb.fans - both_like) AS score FROM p JOIN n na ON na.item_id = a JOIN n nb ON nb.item_id = b),
c AS (SELECT l.user_id, s.b AS item_id, s.score, s.a AS because_item_id FROM l JOIN s ON s.a = l.item_id
      WHERE NOT EXISTS (SELECT 1 FROM l AS own WHERE own.user_id = l.user_id AND own.item_id = s.b)
      QUALIFY row_number() OVER (PARTITION BY l.user_id, s.b ORDER BY s.score DESC, s.a) = 1)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS rank, item_id, score, because_item_id
FROM c QUALIFY rank <= 10
"""


# --- jobs ---------------------------------------------------------------------

def recommended_items_job(spark, base):
    return recommended_items(read_feed(spark, base, "user_behavior"))


def likely_buyers_job(spark, base):
    return likely_buyers(read_feed(spark, base, "user_behavior"))
