"""Tables to which micro-batches add partial results, merged whenever they are read.

Sums, earliest times, distinct sets and newest rows can be merged in any order. A
job that writes only such partial results needs no open windows in its state and has
no row that comes too late: a late row is one more partial result.

Rows are stored by span of event time and by micro-batch, so a reader of some spans
reads no others, and a micro-batch that runs again replaces what it wrote before.
Every eighth micro-batch also writes the merged rows of the last eight, every 64th
those of the last 64, and so on. Readers take the widest of these, so a long-running
job reads a few files per span instead of one per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import DAY, floor_to

FOLD = 8
SPAN = "span"
# Reading fails this way if nothing has been written, or only micro-batches without rows.
NO_ROWS_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def span_of(seconds: str | Column, width: int = DAY) -> Column:
    """Number of the span of event time that holds the second."""
    return (floor_to(seconds, width) / width).cast("long").alias(SPAN)


def spans_in(rows: DataFrame) -> list[int]:
    """The spans of a micro-batch's rows: one number for each day (or other width) of event time."""
    return [row[0] for row in rows.select(SPAN).distinct().collect()]


def folds(batches: int) -> list[tuple[int, int]]:
    """The fewest stored parts that hold the first so many micro-batches, as (level, last micro-batch)."""
    parts, done, level = [], 0, 0
    while FOLD ** (level + 1) <= batches:
        level += 1
    for step in range(level, -1, -1):
        while done + FOLD ** step <= batches:
            done += FOLD ** step
            parts.append((step, done - 1))
    return parts


@dataclass(frozen=True)
class PartialTable:
    """Partial results under ``path`` with the columns ``schema`` and ``span``.

    ``merge`` turns rows of several micro-batches into fewer rows that mean the same.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def _write(self, rows: DataFrame, level: int, batch_id: int) -> None:
        (rows.withColumns({"_level": F.lit(level), "_batch": F.lit(batch_id).cast("long")}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_level", SPAN, "_batch").parquet(self.path))

    def _parts(self, spark: SparkSession, parts: Iterable[tuple[int, int]], spans: Sequence[int] | None) -> DataFrame:
        columns = f"{self.schema}, {SPAN} long"
        try:
            stored = spark.read.schema(f"{columns}, _level int, _batch long").parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() not in NO_ROWS_YET:
                raise
            return spark.createDataFrame([], columns)
        levels: dict[int, list[int]] = {}
        for level, batch_id in parts:
            levels.setdefault(level, []).append(batch_id)
        chosen = F.lit(False)
        for level, last in levels.items():
            chosen = chosen | (F.col("_level") == level) & F.col("_batch").isin(last)
        rows = stored.where(chosen).drop("_level", "_batch")
        return rows if spans is None else rows.where(F.col(SPAN).isin(list(spans)))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the partial results of a micro-batch, merged with each other first."""
        spark, level = rows.sparkSession, 1
        self._write(self.merge(rows), 0, batch_id)
        while (batch_id + 1) % FOLD ** level == 0:
            width = FOLD ** (level - 1)
            parts = [(level - 1, batch_id - k * width) for k in range(FOLD)]
            self._write(self.merge(self._parts(spark, parts, None)), level, batch_id)
            level += 1

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one micro-batch has added."""
        return self._parts(spark, [(0, batch_id)], None)

    def read(self, spark: SparkSession, upto: int | None = None, spans: Sequence[int] | None = None) -> DataFrame:
        """The merged rows of all micro-batches (up to number ``upto``), of the given spans or all."""
        if upto is None:
            try:
                written = spark.read.parquet(self.path).where("_level = 0").agg(F.max("_batch")).first()[0]
            except AnalysisException as error:
                if error.getCondition() not in NO_ROWS_YET:
                    raise
                written = None
            upto = -1 if written is None else written
        return self.merge(self._parts(spark, folds(upto + 1), spans))


def sums(path: str, keys: str) -> PartialTable:
    """A table of counts ``n`` per ``keys`` (columns with types)."""
    names = [part.split()[0] for part in keys.split(", ")]
    return PartialTable(path, f"{keys}, n long", lambda rows: rows.groupBy(SPAN, *names).agg(F.sum("n").alias("n")))


def distinct(path: str, keys: str) -> PartialTable:
    """A table of the different ``keys`` seen."""
    return PartialTable(path, keys, lambda rows: rows.distinct())


def latest(path: str, keys: str, rows: str) -> PartialTable:
    """A table of results that are replaced as a whole: per ``keys``, the newest ``version`` and its array of ``rows``."""
    names = [part.split()[0] for part in keys.split(", ")]
    return PartialTable(path, f"{keys}, newest struct<version:bigint,rows:array<struct<{rows}>>>", lambda found: found.groupBy(
        SPAN, *names).agg(F.max_by("newest", "newest.version").alias("newest")))


def replace(table: PartialTable, touched: DataFrame, results: DataFrame, keys: Sequence[str], batch_id: int) -> None:
    """Give every touched key its results of this micro-batch; one without results has none from now on.

    Both frames have ``span`` and the keys, which are never null.
    """
    on = [SPAN, *keys]
    rows = F.struct(*(name for name in results.columns if name not in on))
    packed = results.groupBy(*on).agg(F.collect_list(rows).alias("rows"))
    newest = F.struct(F.lit(batch_id).cast("long").alias("version"),
                      F.coalesce("rows", F.array().cast(packed.schema["rows"].dataType)).alias("rows"))
    table.add(touched.select(*on).distinct().join(packed, on, "left").select(*on, newest.alias("newest")), batch_id)


def results_of(spark: SparkSession, table: PartialTable) -> DataFrame:
    """The current results of a table of :func:`latest`, one row each."""
    rows = table.read(spark)
    keys = [name for name in rows.columns if name not in ("newest", SPAN)]
    return rows.select(*keys, F.explode("newest.rows").alias("row")).select(*keys, "row.*")
