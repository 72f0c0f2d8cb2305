"""Message-topic connector (Kafka protocol) for publishing and consuming feed lines.

The connector jar is not bundled; these helpers only set the options, so they
run wherever ``spark-sql-kafka`` is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def topic_reader_options(servers: str, topic: str) -> dict[str, str]:
    """Consume a topic from its earliest offset."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": "earliest"}


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Topic messages as a ``value`` string column (stream by default)."""
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("kafka").options(**topic_reader_options(servers, topic)).load()
    return raw.selectExpr("CAST(value AS STRING) AS value")


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish a ``value`` column as one message per row."""
    (messages.selectExpr("CAST(value AS STRING) AS value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
