"""Matching two event feeds on a key: bounded interval pairs and one-to-one reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sessions import with_session_start
from tidemark.operators.topn import positions


def interval_pairs(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                   lower: int, upper: int) -> DataFrame:
    """Every (left, right) pair with equal key and right_ts in [left_ts + lower,
    left_ts + upper]: an equi-join on the key with a range condition, which
    adaptive execution splits when one key is skewed."""
    cond = ((left[key] == right[key]) & (right[right_ts] >= left[left_ts] + lower)
            & (right[right_ts] <= left[left_ts] + upper))
    return left.join(right, cond)


def _packed(df: DataFrame, key: str, sort: Sequence[Column], name: str) -> DataFrame:
    fields = [c.alias(f"s{i}") for i, c in enumerate(sort)]
    row = F.struct(*[F.col(c) for c in df.columns if c != key]).alias("row")
    return df.select(F.col(key).alias("_k"), F.struct(*fields, row).alias(name))


def _unpack(matched: DataFrame, key: str) -> DataFrame:
    return matched.select(F.col("_k").alias(key), F.col("l.row").alias("l"), F.col("r.row").alias("r"))


def greedy_one_to_one(left: DataFrame, right: DataFrame, key: str, left_sort: Sequence[Column],
                      right_sort: Sequence[Column], lower: int, upper: int) -> DataFrame:
    """One-to-one matching per key within a time range.

    Left rows, in ``left_sort`` order, each take the earliest still unmatched
    right row (``right_sort`` order) whose time lies in [left time + lower,
    left time + upper]; the first sort column of each side is its time.

    Every left row's range has the same width and left rows come in time
    order, so a right row that falls before one left row's range can never be
    matched later: the matching is a single pointer walk over the key's sorted
    right rows, run inside the JVM as an ``aggregate`` over the key's sorted
    arrays. No pair spans a pause longer than its bounds, so a key's events are
    cut at such pauses first, and a busy key becomes many short walks. Returns ``key``, ``l`` and ``r`` (the other columns of each side as
    structs, null on a missing side): one row per pair and per leftover.
    """
    packed_l = _packed(left, key, left_sort, "_l")
    packed_r = _packed(right, key, right_sort, "_r")
    l_type, r_type = packed_l.schema["_l"].dataType, packed_r.schema["_r"].dataType
    tagged = (packed_l.withColumn("_r", F.lit(None).cast(r_type))
              .unionByName(packed_r.withColumn("_l", F.lit(None).cast(l_type))))
    pause = max(abs(lower), abs(upper))
    cut = with_session_start(tagged.withColumn("_at", F.coalesce("_l.s0", "_r.s0")), ["_k"], "_at", pause)
    groups = cut.groupBy("_k", "session").agg(F.array_sort(F.collect_list("_l")).alias("ls"),
                                      F.array_sort(F.collect_list("_r")).alias("rs"))
    # Index of the first right row not before x's range and not already taken.
    nxt = f"greatest(acc.j, size(filter(rs, r -> r.s0 < x.s0 + ({lower}))))"
    fits = f"try_element_at(rs, {nxt} + 1).s0 <= x.s0 + ({upper})"
    walk = f"""
      aggregate(ls, named_struct('j', 0, 'm', CAST(array() AS array<int>)),
        (acc, x) -> IF(coalesce({fits}, false),
          named_struct('j', {nxt} + 1, 'm', array_append(acc.m, {nxt})),
          named_struct('j', {nxt}, 'm', array_append(acc.m, -1)))).m"""
    walked = groups.withColumn("_m", F.expr(walk))
    lefts = (walked.select("_k", "rs", "_m", F.posexplode("ls").alias("_i", "l"))
             .withColumn("r", F.expr("IF(_m[_i] >= 0, rs[_m[_i]], NULL)")))
    rights = (walked.select("_k", F.explode(F.expr("filter(rs, (r, i) -> NOT array_contains(_m, i))"))
                            .alias("r"))
              .withColumn("l", F.lit(None).cast(l_type)))
    return _unpack(lefts.select("_k", "l", "r").unionByName(rights.select("_k", "l", "r")), key)


def ranked_one_to_one(left: DataFrame, right: DataFrame, key: str, left_time: str,
                      left_ties: Sequence[Column], right_time: str,
                      right_ties: Sequence[Column]) -> DataFrame:
    """One-to-one matching per key with no time range: the i-th left row (by
    time, then ``left_ties``) takes the i-th right row. Same output as
    :func:`greedy_one_to_one`, computed as a full outer join on (key, position),
    with positions numbered per (key, second) so a busy key is not one task."""
    rank_l = positions(left, [key], left_time, left_ties, "_rank")
    rank_r = positions(right, [key], right_time, right_ties, "_rank")
    l = rank_l.select(F.col(key).alias("_k"), "_rank",
                      F.struct(*[F.col(c) for c in left.columns if c != key]).alias("l"))
    r = rank_r.select(F.col(key).alias("_k"), "_rank",
                      F.struct(*[F.col(c) for c in right.columns if c != key]).alias("r"))
    joined = l.join(r, ["_k", "_rank"], "full_outer")
    return joined.select(F.col("_k").alias(key), "l", "r")
