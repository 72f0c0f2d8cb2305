"""Idempotent micro-batch outputs and query running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.partials import NO_ROWS_YET

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as their own partition; a replay rewrites it."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by :func:`write_batch` (empty with ``schema`` when none yet)."""
    try:
        return spark.read.parquet(path).drop(BATCH)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in NO_ROWS_YET:
            raise
        return spark.createDataFrame([], schema)


def printer(rows: int = 20) -> Callable[[DataFrame, int], None]:
    """Console sink: print each micro-batch (for watching a job by hand)."""
    def show(df: DataFrame, batch_id: int) -> None:
        print(f"--- batch {batch_id}")
        df.show(rows, truncate=False)
    return show


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a query writing each micro-batch through ``sink``; ``available_now``
    processes what is there and stops (a replay), else it runs until stopped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # A sink may write several outputs; the cache keeps it from reading the input for each.
        batch = batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (df.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for a replay to finish; errors of the query are raised here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
