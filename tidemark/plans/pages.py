"""Access-log analytics: parsing, hot pages with late-row revisions, page audiences.

Lines are ``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url [...]`` with a unique
arrival number ``seq``. Page statistics count GET requests (any case) for
URLs that do not end in a static-asset suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import ranking_board
from tidemark.functions.time import HOUR, event_time, tumbling_end, window_end_ranges
from tidemark.operators.arrival import prior_high_water
from tidemark.operators.sliding import (ranged_window_counts, ranged_window_top_n,
                                        sliding_window_counts)
from tidemark.operators.topn import top_n
from tidemark.session import run_folder, ship_code
from tidemark.sources.sinks import write_outputs, write_routed
from tidemark.sources.tables import read_feed

FEED = "access_log"
SIZE, SLIDE = 600, 5
DISORDER = 1
LATENESS = 60
TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss Z"
# URL endings of static assets that page statistics leave out (compared exactly).
ASSET_SUFFIXES = (".css", ".js", ".png", ".ico")
PARSED_COLUMNS = ["seq", "ip", "user_id", "ts", "method", "url"]


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, FEED)


def _field(parts: Column, position: int) -> Column:
    return F.try_element_at(parts, F.lit(position))


def split_log(log: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``reason`` (null for good lines)."""
    parts = F.split(F.col("line"), " ")
    ts = F.try_to_timestamp(F.concat_ws(" ", _field(parts, 4), _field(parts, 5)), F.lit(TIME_PATTERN))
    reason = (F.when(F.size(parts) < 7, F.lit("fewer than 7 fields"))
              .when(ts.isNull(), F.lit("unparseable time")))
    return log.select(
        "seq", "line", _field(parts, 1).alias("ip"), _field(parts, 2).alias("user_id"),
        ts.alias("ts"), _field(parts, 6).alias("method"), _field(parts, 7).alias("url"),
        reason.alias("reason"))


def parse_access_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, rejects): typed requests of good lines; bad lines with a reason."""
    lines = split_log(log)
    good = lines.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)
    bad = lines.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return good, bad


def page_requests(requests: DataFrame) -> DataFrame:
    """GET requests (any case) for pages, not static assets."""
    url = F.col("url")
    asset = F.lit(False)
    for suffix in ASSET_SUFFIXES:
        asset = asset | url.endswith(suffix)
    return requests.where((F.upper("method") == "GET") & ~asset)


def page_counts(requests: DataFrame, size: int = SIZE, slide: int = SLIDE) -> DataFrame:
    """Requests per URL in every sliding window, late rows included."""
    pages = page_requests(requests).withColumn("t", F.unix_seconds("ts"))
    counts = sliding_window_counts(pages, ["url"], "t", size, slide)
    return counts.select("url", event_time("window_end").alias("window_end"), "cnt")


def _with_lateness(requests: DataFrame, size: int, slide: int, disorder: int,
                   lateness: int, carried: int | None = None) -> DataFrame:
    """Page requests with the window ends they still count in once lateness is applied.

    The event-time clock after a line is (largest earlier time - disorder); a
    window [start, end) takes rows until that clock passes end + lateness, so a
    row counts in window end E only when prior_max < E + disorder + lateness.
    """
    timed = prior_high_water(requests.withColumn("t", F.unix_seconds("ts")), "seq", "t")
    if carried is not None:
        timed = timed.withColumn("prior_max", F.greatest("prior_max", F.lit(carried).cast("long")))
    pages = page_requests(timed)
    first, last = window_end_ranges("t", size, slide)
    bound = F.col("prior_max") - (disorder + lateness) + 1
    earliest_open = bound + F.pmod(-bound, F.lit(slide))
    first_counted = F.when(F.col("prior_max").isNull(), first).otherwise(F.greatest(first, earliest_open))
    return pages.withColumn("first_end", first_counted).withColumn("last_end", last)


def hot_page_counts(requests: DataFrame, size: int = SIZE, slide: int = SLIDE,
                    disorder: int = DISORDER, lateness: int = LATENESS,
                    carried: int | None = None) -> DataFrame:
    """Final per-URL window counts after every late revision (epoch-second ends).

    ``carried`` is the largest time of earlier input (a stream's earlier micro-batches).
    """
    rows = _with_lateness(requests, size, slide, disorder, lateness, carried)
    counted = rows.where(F.col("first_end") <= F.col("last_end"))
    return ranged_window_counts(counted, ["url"], "first_end", "last_end", slide,
                                block=max(86400 - 86400 % slide, size))


def hot_pages(requests: DataFrame, n: int = 3, size: int = SIZE, slide: int = SLIDE,
              disorder: int = DISORDER, lateness: int = LATENESS) -> DataFrame:
    rows = _with_lateness(requests, size, slide, disorder, lateness)
    return _ranked(rows.where(F.col("first_end") <= F.col("last_end")), n, size, slide)


def _ranked(counted: DataFrame, n: int, size: int, slide: int) -> DataFrame:
    ranked = ranged_window_top_n(counted, "url", "first_end", "last_end", slide, n,
                                 block=max(86400 - 86400 % slide, size))
    return ranked.select(event_time("window_end").alias("window_end"), "rank", "url", "cnt")


def late_page_requests(requests: DataFrame, size: int = SIZE, slide: int = SLIDE,
                       disorder: int = DISORDER, lateness: int = LATENESS,
                       carried: int | None = None) -> DataFrame:
    """Page requests that arrive after every window holding them has closed."""
    rows = _with_lateness(requests, size, slide, disorder, lateness, carried)
    return rows.where(F.col("first_end") > F.col("last_end")).select(*PARSED_COLUMNS)


REVISION_COLUMNS = ["seq", "window_end", "rank", "url", "cnt"]


def _revise(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """Replay each window's late rows in arrival order over its on-time top n and
    emit the top n after each (urls outside the on-time top n start from their
    on-time count, which cannot beat the tracked ones until they grow).

    Rows come sorted by window, the on-time ones first; a window may span batches.
    """
    end, counts = None, {}
    for pdf in batches:
        out: list = []
        for window_end, kind, seq, url, cnt in zip(*(pdf[c] for c in ("window_end", "kind", "seq", "url", "cnt"))):
            if window_end != end:
                end, counts = window_end, {}
            if kind == "base":
                counts[url] = int(cnt)
                continue
            counts[url] = counts.get(url, int(cnt)) + 1
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n]
            out.extend([int(seq), int(end), rank, u, c] for rank, (u, c) in enumerate(top, start=1))
        yield pd.DataFrame(out, columns=REVISION_COLUMNS)


def hot_pages_revisions(requests: DataFrame, n: int = 3, size: int = SIZE, slide: int = SLIDE,
                        disorder: int = DISORDER, lateness: int = LATENESS) -> DataFrame:
    """The revised top-n each late row triggers, as a live job emits them.

    A window's ranking is first emitted when the event-time clock (largest
    earlier time - disorder) reaches its end; every later row that still
    counts in it (within the allowed lateness) revises it. Revisions are
    replayed per window over the window's late rows only, seeded with its
    on-time top n: at most (disorder + lateness) / slide windows per late row,
    never the whole window's rows. Windows are spread over the tasks one by one,
    and each task reads its windows in a row.
    """
    ship_code(requests.sparkSession)
    rows = _with_lateness(requests, size, slide, disorder, lateness)
    prior = F.col("prior_max") - disorder
    fired_to = prior - F.pmod(prior, F.lit(slide))
    rows = rows.withColumn("fired_to", F.when(F.col("prior_max").isNotNull(), fired_to))
    on_time_first = F.when(F.col("fired_to").isNull(), F.col("first_end")).otherwise(
        F.greatest(F.col("first_end"), F.col("fired_to") + slide))
    on_time = rows.withColumn("on_first", on_time_first).where(F.col("on_first") <= F.col("last_end"))
    base = ranged_window_counts(on_time, ["url"], "on_first", "last_end", slide,
                                block=max(86400 - 86400 % slide, size))
    late_last = F.least(F.col("last_end"), F.col("fired_to"))
    late = (rows.where(F.col("fired_to").isNotNull() & (F.col("first_end") <= late_last))
            .select("seq", "url", F.explode(F.sequence("first_end", late_last, F.lit(slide).cast("long")))
                    .alias("window_end")))
    late = (late.join(base, ["url", "window_end"], "left")
            .select("window_end", F.lit("late").alias("kind"), "url",
                    F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"), "seq"))
    touched = late.select("window_end").distinct()
    seeds = (top_n(base.join(touched, "window_end"), ["window_end"],
                   [F.col("cnt").desc(), F.col("url").asc()], n)
             .select("window_end", F.lit("base").alias("kind"), "url", "cnt",
                     F.lit(None).cast("long").alias("seq")))
    revised = (late.unionByName(seeds).repartition("window_end").sortWithinPartitions("window_end", "kind", "seq")
               .mapInPandas(lambda batches: _revise(batches, n), "seq long, window_end long, rank int, url string, cnt long"))
    return revised.select("seq", event_time("window_end").alias("window_end"), "rank", "url", "cnt")


def hot_pages_board(ranked: DataFrame) -> DataFrame:
    """One printable board per window from a top-N page ranking."""
    entries = F.collect_list(F.struct("rank", F.col("url").alias("key"), "cnt"))
    boards = ranked.groupBy("window_end").agg(entries.alias("entries"))
    return boards.select("window_end", ranking_board("window_end", "entries", "url", "views")
                         .alias("board"))


def run_hot_pages(log: DataFrame, out: str, n: int = 3) -> dict[str, str]:
    """Write the revised rankings, and to side outputs the lines that don't parse and the
    requests that are too late for every window. Lateness is worked out once, for all."""
    requests, rejects = parse_access_log(log)
    paths = write_outputs({"quarantine": rejects}, out)
    rows = write_routed(_with_lateness(requests, SIZE, SLIDE, DISORDER, LATENESS),
                        "if(first_end <= last_end, 'counted', 'late')", f"{out}/requests")
    paths |= write_outputs({"rankings": _ranked(rows.where("output = 'counted'"), n, SIZE, SLIDE)}, out)
    return paths | {"late": f"{out}/requests/output=late"}


def page_unique_ips(requests: DataFrame) -> DataFrame:
    pages = page_requests(requests).withColumn("t", F.unix_seconds("ts"))
    return pages.groupBy("url", event_time(tumbling_end("t", HOUR)).alias("window_end")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("ips"))


def approx_page_unique_ips(requests: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct addresses per URL and hour from a bounded theta sketch (exact when small)."""
    pages = page_requests(requests).withColumn("t", F.unix_seconds("ts"))
    sketch = F.theta_sketch_agg("ip", lg_entries)
    return pages.groupBy("url", event_time(tumbling_end("t", HOUR)).alias("window_end")).agg(
        F.theta_sketch_estimate(sketch).alias("ips"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

_DUCK_PARSED = """
parts AS (SELECT seq, string_split(line, ' ') AS p FROM access_log),
parsed AS (
  SELECT seq, p[1] AS ip, p[2] AS user_id,
         CAST(try_strptime(p[4] || ' ' || p[5], '%d/%m/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts,
         p[6] AS method, p[7] AS url
  FROM parts WHERE len(p) >= 7),
good AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
pages AS (
  SELECT *, CAST(epoch(ts) AS BIGINT) AS t FROM good
  WHERE upper(method) = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
        OR suffix(url, '.png') OR suffix(url, '.ico')))
"""

PARSE_ACCESS_LOG_SQL = f"WITH {_DUCK_PARSED} SELECT seq, ip, user_id, ts, method, url FROM good"

PAGE_COUNTS_SQL = f"""
WITH {_DUCK_PARSED}
SELECT url, make_timestamp(e * 1000000) AS window_end, count(*) AS cnt
FROM (SELECT url, unnest(range(t - t % 5 + 5, t - t % 5 + 601, 5)) AS e FROM pages)
GROUP BY url, e
"""

_DUCK_LATENESS = """
hw AS (
  SELECT g.*, CAST(epoch(ts) AS BIGINT) AS gt,
         max(CAST(epoch(ts) AS BIGINT)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM good g),
kept AS (
  SELECT h.*, gt AS t FROM hw h
  WHERE upper(method) = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
        OR suffix(url, '.png') OR suffix(url, '.ico')))
"""

HOT_PAGES_SQL = f"""
WITH {_DUCK_PARSED}, {_DUCK_LATENESS},
ends AS (SELECT url, m, unnest(range(t - t % 5 + 5, t - t % 5 + 601, 5)) AS e FROM kept),
c AS (SELECT url, e, count(*) AS cnt FROM ends WHERE m IS NULL OR m < e + 61 GROUP BY url, e),
r AS (SELECT e, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rank, url, cnt FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, cnt
FROM r WHERE rank <= 3
"""

LATE_ACCESS_LOG_ROWS_SQL = f"""
WITH {_DUCK_PARSED}, {_DUCK_LATENESS}
SELECT seq, ip, user_id, ts, method, url FROM kept WHERE m >= t - t % 5 + 600 + 61
"""

PAGE_UNIQUE_IPS_SQL = f"""
WITH {_DUCK_PARSED}
SELECT url, make_timestamp((t - t % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS requests, count(DISTINCT ip) AS ips
FROM pages GROUP BY ALL
"""


# --- jobs ---------------------------------------------------------------------

def _requests(spark, base):
    return parse_access_log(_feed(spark, base))[0]


def parse_access_log_job(spark, base):
    """Write parsed requests and the quarantine of bad lines to a folder of this run; return the requests."""
    requests, rejects = parse_access_log(_feed(spark, base))
    paths = write_outputs({"requests": requests, "quarantine": rejects}, run_folder(spark, "parse_access_log"))
    return spark.read.parquet(paths["requests"])


def page_counts_job(spark, base):
    return page_counts(_requests(spark, base))


def hot_pages_job(spark, base):
    return spark.read.parquet(run_hot_pages(_feed(spark, base), run_folder(spark, "hot_pages"))["rankings"])


def late_access_log_rows_job(spark, base):
    return late_page_requests(_requests(spark, base))


def hot_pages_revisions_job(spark, base):
    return hot_pages_revisions(_requests(spark, base))


def hot_pages_board_job(spark, base):
    return hot_pages_board(hot_pages(_requests(spark, base)))


def page_unique_ips_job(spark, base):
    return page_unique_ips(_requests(spark, base))


def approx_page_unique_ips_job(spark, base):
    return approx_page_unique_ips(_requests(spark, base))
