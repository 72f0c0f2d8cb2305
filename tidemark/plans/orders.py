"""Order payment control and payment reconciliation.

Orders are created and paid; a pay later than 15 minutes after its create is
late. Pays (order rows carrying a transaction id) are reconciled with the
payment provider's receipts one to one by transaction id, within 3 s before
to 5 s after the pay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import HOUR, event_time, tumbling_end
from tidemark.operators.matching import greedy_one_to_one, interval_pairs, ranked_one_to_one
from tidemark.session import run_folder
from tidemark.sources.sinks import write_routed
from tidemark.sources.tables import read_feed

PAY_LIMIT = 900
RECEIPT_BEFORE, RECEIPT_AFTER = -3, 5
STATUS_COLUMNS = ["order_id", "status", "created_at", "paid_at", "deadline"]
MATCH_COLUMNS = ["tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel", "status"]


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "order_events")


def _receipts(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "receipt_events")


def _status_frame(firsts: DataFrame, status, paid_at, limit: int) -> DataFrame:
    deadline = F.col("c") + limit
    return firsts.select("order_id", status.alias("status"), event_time("c").alias("created_at"),
                         event_time(paid_at).alias("paid_at"), event_time(deadline).alias("deadline"))


def order_pay_status(orders: DataFrame, limit: int = PAY_LIMIT) -> DataFrame:
    """Every order as paid, paid_late, timeout or missing_create (one aggregation by order)."""
    rows = orders.where(F.col("ts").isNotNull() & F.col("event_type").isin("create", "pay"))
    firsts = rows.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("p"))
    return status_of_times(firsts, limit)


def status_of_times(firsts: DataFrame, limit: int = PAY_LIMIT) -> DataFrame:
    """Status of each order from its first create ``c`` and first pay ``p`` (epoch seconds, null if none)."""
    c, p = F.col("c"), F.col("p")
    status = (F.when(c.isNotNull() & p.isNotNull() & (p < c + limit), "paid")
              .when(c.isNotNull() & p.isNotNull(), "paid_late")
              .when(c.isNotNull(), "timeout")
              .otherwise("missing_create"))
    return _status_frame(firsts, status, p, limit)


def run_order_pay_status(orders: DataFrame, out: str) -> DataFrame:
    """Paid orders to the main output, timeouts and anomalies to side outputs; returns all."""
    route = "if(status in ('paid', 'timeout'), status, 'anomaly')"
    return write_routed(order_pay_status(orders), route, out).select(*STATUS_COLUMNS)


def order_timeout_cep(orders: DataFrame, limit: int = PAY_LIMIT) -> DataFrame:
    """Each created order: paid when its first pay not before the create comes
    within the limit, else a timeout at the deadline.

    The earliest create per order is a partial aggregation; pays are joined to
    it (an equi-join that adaptive execution splits for a skewed order) and
    reduced to the first pay not before the create.
    """
    rows = orders.where(F.col("ts").isNotNull())
    creates = (rows.where(F.col("event_type") == "create").groupBy("order_id")
               .agg(F.min("ts").alias("c")))
    pays = rows.where(F.col("event_type") == "pay").select("order_id", F.col("ts").alias("pay_t"))
    firsts = (pays.join(creates, "order_id").where(F.col("pay_t") >= F.col("c"))
              .groupBy("order_id").agg(F.min("pay_t").alias("p")))
    both = creates.join(firsts, "order_id", "left")
    in_time = F.col("p").isNotNull() & (F.col("p") < F.col("c") + limit)
    return _status_frame(both, F.when(in_time, "paid").otherwise("timeout"), F.when(in_time, F.col("p")), limit)


def run_order_timeout_cep(orders: DataFrame, out: str) -> DataFrame:
    """Orders paid in time to the main output, timeouts to a side output; returns all."""
    return write_routed(order_timeout_cep(orders), "status", out).select(*STATUS_COLUMNS)


def pays_of(orders: DataFrame) -> DataFrame:
    """Order rows carrying a transaction id, whatever their event type."""
    return (orders.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != "") & F.col("ts").isNotNull())
            .select("tx_id", "order_id", F.col("ts").alias("pay_t")))


def receipts_of(receipts: DataFrame) -> DataFrame:
    return (receipts.where(F.col("tx_id").isNotNull() & F.col("ts").isNotNull())
            .select("tx_id", "pay_channel", F.col("ts").alias("receipt_t")))


def tx_pay_pairs(orders: DataFrame, receipts: DataFrame, lower: int = RECEIPT_BEFORE,
                 upper: int = RECEIPT_AFTER) -> DataFrame:
    """All pay/receipt pairs with equal tx id and receipt time in [pay + lower, pay + upper]."""
    p, r = pays_of(orders), receipts_of(receipts)
    pairs = interval_pairs(p, r, "tx_id", "pay_t", "receipt_t", lower, upper)
    return pairs.select(p["tx_id"], "order_id", event_time("pay_t").alias("pay_ts"),
                        event_time("receipt_t").alias("receipt_ts"), "pay_channel")


def _reconciled(matched: DataFrame) -> DataFrame:
    status = (F.when(F.col("l").isNotNull() & F.col("r").isNotNull(), "matched")
              .when(F.col("l").isNotNull(), "unmatched_pay").otherwise("unmatched_receipt"))
    return matched.select("tx_id", F.col("l.order_id").alias("order_id"),
                          event_time("l.pay_t").alias("pay_ts"), event_time("r.receipt_t").alias("receipt_ts"),
                          F.col("r.pay_channel").alias("pay_channel"), status.alias("status"))


def tx_pay_match(orders: DataFrame, receipts: DataFrame, lower: int | None = RECEIPT_BEFORE,
                 upper: int | None = RECEIPT_AFTER) -> DataFrame:
    """Reconcile pays and receipts one to one per tx id; None bounds match on the id alone."""
    p, r = pays_of(orders), receipts_of(receipts)
    p_sort = [F.col("pay_t"), F.col("order_id")]
    r_sort = [F.col("receipt_t"), F.col("pay_channel").isNotNull(), F.col("pay_channel")]
    if lower is None and upper is None:
        matched = ranked_one_to_one(p, r, "tx_id", "pay_t", [F.col("order_id")],
                                    "receipt_t", [F.col("pay_channel").asc_nulls_first()])
    else:
        matched = greedy_one_to_one(p, r, "tx_id", p_sort, r_sort,
                                    -(1 << 40) if lower is None else lower,
                                    1 << 40 if upper is None else upper)
    return _reconciled(matched)


def run_tx_pay_match(orders: DataFrame, receipts: DataFrame, out: str) -> DataFrame:
    """Matched pairs to the main output, unmatched pays and receipts to side outputs; returns all."""
    return write_routed(tx_pay_match(orders, receipts), "status", out).select(*MATCH_COLUMNS)


def order_settlement(orders: DataFrame, receipts: DataFrame, lower: int = RECEIPT_BEFORE,
                     upper: int = RECEIPT_AFTER) -> DataFrame:
    """Payment status per order, with the first pay's tx id and whether a
    receipt for it lies within the reconciliation bounds."""
    status = order_pay_status(orders)
    pay_rows = orders.where((F.col("event_type") == "pay") & F.col("ts").isNotNull())
    # Earliest pay time first, then the smallest non-null tx id at that time.
    first_pay = pay_rows.groupBy("order_id").agg(
        F.min(F.struct("ts", F.col("tx_id").isNull().alias("no_tx"), "tx_id")).alias("fp"))
    first_pay = first_pay.select("order_id", F.col("fp.ts").alias("pay_t"), F.col("fp.tx_id").alias("tx_id"))
    r = receipts_of(receipts)
    hits = (interval_pairs(first_pay, r, "tx_id", "pay_t", "receipt_t", lower, upper)
            .select("order_id").distinct().withColumn("hit", F.lit(True)))
    joined = status.join(first_pay, "order_id", "left").join(hits, "order_id", "left")
    has_pay = F.col("paid_at").isNotNull()
    return joined.select("order_id", "status", F.when(has_pay, F.col("tx_id")).alias("tx_id"),
                         F.when(has_pay, F.coalesce("hit", F.lit(False))).alias("receipt_matched"))


def unreceipted_pays_hourly(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays left without a receipt by the one-to-one reconciliation, per UTC hour
    of the pay, with their share of all pays: the follow-up list for the
    payment provider."""
    result = tx_pay_match(orders, receipts).where(F.col("pay_ts").isNotNull())
    hour = event_time(tumbling_end(F.unix_seconds("pay_ts"), HOUR)).alias("window_end")
    unmatched = F.col("status") == "unmatched_pay"
    out = result.groupBy(hour).agg(F.count(F.lit(1)).alias("pays"), F.count_if(unmatched).alias("unreceipted"))
    return out.withColumn("unreceipted_share", (F.col("unreceipted") / F.col("pays")).cast("double"))


def pay_receipt_latency(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    pairs = tx_pay_pairs(orders, receipts)
    offset = F.unix_seconds("receipt_ts") - F.unix_seconds("pay_ts")
    return pairs.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("pairs"), F.min(offset).alias("min_offset"),
        F.max(offset).alias("max_offset"), F.avg(offset).cast("double").alias("avg_offset"))


def order_payment_latency_hourly(orders: DataFrame) -> DataFrame:
    status = order_pay_status(orders).where(F.col("created_at").isNotNull())
    s = F.col("status")
    wait = F.when(s.isin("paid", "paid_late"),
                  F.unix_seconds("paid_at") - F.unix_seconds("created_at"))
    hour = event_time(tumbling_end(F.unix_seconds("created_at"), HOUR))
    return status.groupBy(hour.alias("window_end")).agg(
        F.count(F.lit(1)).alias("created"), F.count_if(s == "paid").alias("paid"),
        F.count_if(s == "paid_late").alias("paid_late"), F.count_if(s == "timeout").alias("timeout"),
        F.avg(wait).cast("double").alias("avg_pay_seconds"))


# --- oracle SQL (DuckDB) -----------------------------------------------------

_DUCK_FIRSTS = """
f AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
             min(ts) FILTER (WHERE event_type = 'pay') AS p
      FROM order_events WHERE ts IS NOT NULL GROUP BY order_id),
st AS (SELECT order_id,
         CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'paid'
              WHEN c IS NOT NULL AND p IS NOT NULL THEN 'paid_late'
              WHEN c IS NOT NULL THEN 'timeout'
              WHEN p IS NOT NULL THEN 'missing_create' END AS status, c, p
       FROM f)
"""

ORDER_PAY_STATUS_SQL = f"""
WITH {_DUCK_FIRSTS}
SELECT order_id, status, make_timestamp(c * 1000000) AS created_at, make_timestamp(p * 1000000) AS paid_at,
       make_timestamp((c + 900) * 1000000) AS deadline
FROM st WHERE status IS NOT NULL
"""

ORDER_TIMEOUT_CEP_SQL = """
WITH c AS (SELECT order_id, min(ts) AS c FROM order_events
           WHERE event_type = 'create' AND ts IS NOT NULL GROUP BY order_id),
p AS (SELECT c.order_id, min(o.ts) AS p FROM c JOIN order_events o
        ON o.order_id = c.order_id AND o.event_type = 'pay' AND o.ts >= c.c GROUP BY c.order_id)
SELECT c.order_id, CASE WHEN p.p < c.c + 900 THEN 'paid' ELSE 'timeout' END AS status,
       make_timestamp(c.c * 1000000) AS created_at,
       CASE WHEN p.p < c.c + 900 THEN make_timestamp(p.p * 1000000) END AS paid_at,
       make_timestamp((c.c + 900) * 1000000) AS deadline
FROM c LEFT JOIN p USING (order_id)
"""

_DUCK_SIDES = """
pays AS (SELECT tx_id, order_id, ts FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> '' AND ts IS NOT NULL),
rcpt AS (SELECT tx_id, pay_channel, ts FROM receipt_events WHERE tx_id IS NOT NULL AND ts IS NOT NULL)
"""

TX_PAY_MATCH_BY_JOIN_SQL = f"""
WITH {_DUCK_SIDES}
SELECT p.tx_id, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts,
       make_timestamp(r.ts * 1000000) AS receipt_ts, r.pay_channel
FROM pays p JOIN rcpt r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5
"""

TX_PAY_MATCH_KEY_ONLY_SQL = f"""
WITH {_DUCK_SIDES},
rp AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, order_id) AS k FROM pays),
rr AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, pay_channel NULLS FIRST) AS k FROM rcpt)
SELECT coalesce(rp.tx_id, rr.tx_id) AS tx_id, rp.order_id, make_timestamp(rp.ts * 1000000) AS pay_ts,
       make_timestamp(rr.ts * 1000000) AS receipt_ts, rr.pay_channel,
       CASE WHEN rp.tx_id IS NOT NULL AND rr.tx_id IS NOT NULL THEN 'matched'
            WHEN rp.tx_id IS NOT NULL THEN 'unmatched_pay' ELSE 'unmatched_receipt' END AS status
FROM rp FULL OUTER JOIN rr ON rp.tx_id = rr.tx_id AND rp.k = rr.k
"""

PAY_RECEIPT_LATENCY_SQL = f"""
WITH {_DUCK_SIDES}
SELECT r.pay_channel, count(*) AS pairs, min(r.ts - p.ts) AS min_offset, max(r.ts - p.ts) AS max_offset,
       avg(r.ts - p.ts) AS avg_offset
FROM pays p JOIN rcpt r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 3 AND p.ts + 5
GROUP BY r.pay_channel
"""

ORDER_PAYMENT_LATENCY_HOURLY_SQL = f"""
WITH {_DUCK_FIRSTS}
SELECT make_timestamp((c - c % 3600 + 3600) * 1000000) AS window_end, count(*) AS created,
       count(*) FILTER (WHERE status = 'paid') AS paid, count(*) FILTER (WHERE status = 'paid_late') AS paid_late,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       avg(p - c) FILTER (WHERE status IN ('paid', 'paid_late')) AS avg_pay_seconds
FROM st WHERE c IS NOT NULL GROUP BY ALL
"""

ORDER_SETTLEMENT_SQL = f"""
WITH {_DUCK_FIRSTS},
fp AS (SELECT order_id, ts, min(tx_id) AS tx_id FROM order_events o
       WHERE event_type = 'pay' AND ts = (SELECT min(ts) FROM order_events o2
                                          WHERE o2.order_id = o.order_id AND o2.event_type = 'pay')
       GROUP BY order_id, ts),
hit AS (SELECT DISTINCT fp.order_id FROM fp JOIN receipt_events r
        ON r.tx_id = fp.tx_id AND r.ts BETWEEN fp.ts - 3 AND fp.ts + 5)
SELECT st.order_id, st.status, CASE WHEN st.p IS NOT NULL THEN fp.tx_id END AS tx_id,
       CASE WHEN st.p IS NOT NULL THEN hit.order_id IS NOT NULL END AS receipt_matched
FROM st LEFT JOIN fp USING (order_id) LEFT JOIN hit USING (order_id)
WHERE st.status IS NOT NULL
"""


# --- jobs ---------------------------------------------------------------------

def order_pay_status_job(spark, base):
    return run_order_pay_status(_orders(spark, base), run_folder(spark, "order_pay_status"))


def order_timeout_cep_job(spark, base):
    return run_order_timeout_cep(_orders(spark, base), run_folder(spark, "order_timeout_cep"))


def tx_pay_match_job(spark, base):
    return run_tx_pay_match(_orders(spark, base), _receipts(spark, base), run_folder(spark, "tx_pay_match"))


def tx_pay_match_key_only_job(spark, base):
    return tx_pay_match(_orders(spark, base), _receipts(spark, base), None, None)


def tx_pay_match_by_join_job(spark, base):
    return tx_pay_pairs(_orders(spark, base), _receipts(spark, base))


def order_settlement_job(spark, base):
    return order_settlement(_orders(spark, base), _receipts(spark, base))


def pay_receipt_latency_job(spark, base):
    return pay_receipt_latency(_orders(spark, base), _receipts(spark, base))


def order_payment_latency_hourly_job(spark, base):
    return order_payment_latency_hourly(_orders(spark, base))


def unreceipted_pays_hourly_job(spark, base):
    return unreceipted_pays_hourly(_orders(spark, base), _receipts(spark, base))
