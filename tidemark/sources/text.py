"""Raw text inputs: headerless comma-separated feed lines and web-server log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.schemas import (AD_CLICKS, LOGIN_EVENTS, MARKETING_EVENTS, ORDER_EVENTS,
                              RECEIPT_EVENTS, USER_BEHAVIOR)

# Column order of each headerless comma-separated feed.
LINE_SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "marketing_events": MARKETING_EVENTS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_events": RECEIPT_EVENTS,
}


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files as one ``value`` row per line (table or stream)."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def parse_csv_lines(lines: DataFrame, schema: StructType, column: str = "value") -> DataFrame:
    """Headerless comma-separated lines to typed records by position.

    Empty fields become null; a field that is not a number becomes null too
    (permissive mode) so one bad line never fails a whole job.
    """
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv(F.col(column), ddl, {"mode": "PERMISSIVE"})
    return lines.select(parsed.alias("r")).select("r.*")


def feed_from_lines(lines: DataFrame, feed: str, column: str = "value") -> DataFrame:
    return parse_csv_lines(lines, LINE_SCHEMAS[feed], column)


def to_csv_line(df: DataFrame, columns: list[str]) -> Column:
    """Join columns with commas, numbers in plain decimal, nulls as empty text."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
