"""Tables that the text operators read and write."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.sinks import stored
from tidemark.sources.tables import feed_path

__all__ = ["read_table", "stored", "text_only"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a data folder, with the columns that its files have."""
    return spark.read.parquet(feed_path(folder, name))


def text_only(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function from documents to documents see ``doc_id`` and ``text`` alone.

    All other columns travel in one struct and come back unchanged and in their
    places, so none of their names can clash with a helper column of the function.
    """
    @wraps(stage)
    def whole(docs: DataFrame, *args, **settings) -> DataFrame:
        others = {name: f"c{k}" for k, name in enumerate(docs.columns) if name not in ("doc_id", "text")}
        aside = [F.struct(*(F.col("`" + name.replace("`", "``") + "`").alias(short) for name, short in others.items()))
                 .alias("others")] if others else []
        found = stage(docs.select("doc_id", "text", *aside), *args, **settings)
        return found.select(*(F.col("others")[others[name]].alias(name) if name in others else F.col(name)
                              for name in docs.columns))
    return whole
