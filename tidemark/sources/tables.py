"""Read the shop feeds with their fixed schemas, as tables or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import FEEDS


def feed_path(base: str, name: str) -> str:
    """Location of a feed under a data folder: ``{base}/{name}.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one feed with its fixed schema; no inference, columns pruned by the planner."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base, name))


def stream_path(path: str) -> str:
    """File streams watch folders; a single file is watched through a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return path[:-1] + "[t]"
    return path


def stream_feed(spark: SparkSession, name: str, source: str | DataFrame,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed (one file or a folder the collectors write into) as a stream of
    its files, oldest first, with its fixed schema. A streaming DataFrame with
    the feed's columns, from a topic or from text lines, is taken as it is."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(source))
