"""Distributed building blocks against naive versions on random rows built here."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.arrival import prior_high_water
from tidemark.operators.sequence import with_neighbours
from tidemark.operators.sliding import sliding_window_counts, sliding_window_top_n


def _random_rows(seed: int, n: int, keys: int, span: int):
    rng = random.Random(seed)
    return [(rng.randint(1, keys), rng.randint(0, span)) for _ in range(n)]


def test_neighbours_match_plain_window(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 3), rng.choice([rng.randint(0, 20000), rng.randint(5000, 5060)]),
             rng.choice(["fail", "success", None]), rng.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "user_id long, ts long, login_state string, ip string")
    order = ["ts", "login_state", "ip"]
    got = with_neighbours(df, ["user_id"], order, "ts", ["ts", "login_state"], before=2, after=2,
                          block_seconds=600)
    w = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    expected = df
    for c in ["ts", "login_state"]:
        for i in (1, 2):
            expected = expected.withColumn(f"prev{i}_{c}", F.lag(c, i).over(w))
            expected = expected.withColumn(f"next{i}_{c}", F.lead(c, i).over(w))
    cols = expected.columns
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr)


def _naive_counts(rows, size, slide):
    counts = defaultdict(int)
    for key, t in rows:
        pane = t - t % slide
        for end in range(pane + slide, pane + size + 1, slide):
            counts[(key, end)] += 1
    return counts


def test_sliding_counts_and_top_n_match_naive(spark):
    size, slide = 600, 60
    for seed, n_rows, keys in [(1, 400, 50), (2, 60, 40), (3, 2000, 5)]:
        rows = _random_rows(seed, n_rows, keys, 20_000)
        df = spark.createDataFrame(rows, "k long, t long")
        expected = _naive_counts(rows, size, slide)
        got = {(r.k, r.window_end): r.cnt for r in sliding_window_counts(df, ["k"], "t", size, slide).collect()}
        assert got == expected
        by_end = defaultdict(list)
        for (k, end), c in expected.items():
            by_end[end].append((-c, k))
        top = {(end, rank): (k, -c) for end, items in by_end.items()
               for rank, (c, k) in enumerate(sorted(items)[:3], start=1)}
        got_top = {(r.window_end, r.rank): (r.k, r.cnt)
                   for r in sliding_window_top_n(df, "k", "t", size, slide, 3).collect()}
        assert got_top == top


def test_prior_high_water_matches_running_max(spark):
    rng = random.Random(5)
    rows = [(seq, rng.randint(0, 1000)) for seq in rng.sample(range(1, 100_000), 3000)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r.seq: r.prior_max for r in prior_high_water(df, "seq", "t", block_rows=1024).collect()}
    best, expected = None, {}
    for seq, t in sorted(rows):
        expected[seq] = best
        best = t if best is None else max(best, t)
    assert got == expected


def test_positions_match_row_number(spark):
    from tidemark.operators.topn import positions
    rng = random.Random(11)
    rows = [(rng.randint(1, 4), rng.randint(0, 50), rng.choice(["x", "y", None]), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g long, t long, c string, i long")
    got = {r.i: r.pos for r in positions(df, ["g"], "t", [F.col("c").asc_nulls_first(), F.col("i")]).collect()}
    w = Window.partitionBy("g").orderBy("t", F.col("c").asc_nulls_first(), "i")
    expected = {r.i: r.pos for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert got == expected
