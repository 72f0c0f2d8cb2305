"""Output tables: plain appends, main/side outputs, and keyed tables with upserts.

A keyed table is kept as versions: every write adds rows tagged with a
version number, and readers take the row of the newest version per key. Writing
the same version again replaces it, so a replayed micro-batch leaves the same
content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder

VERSION = "_version"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table; by default an existing path is an error, never replaced."""
    df.write.mode(mode).parquet(path)


def write_outputs(outputs: dict[str, DataFrame], base: str) -> dict[str, str]:
    """Write named outputs (main output and side outputs) to ``{base}/{name}``."""
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{base.rstrip('/')}/{name}"
        write_table(df, paths[name])
    return paths


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows written once to the shared folder and read back.

    This cuts the lineage: what follows survives lost executors without
    repeating the work before it, and sees the same rows on every reading.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


OUTPUT = "output"


def write_routed(df: DataFrame, output: str | Column, path: str) -> DataFrame:
    """Write each row to the main or side output that ``output`` names, all in one pass.

    An output is the folder ``{path}/output={name}``. Returns the rows of all outputs
    as they were written; an existing path is an error.
    """
    name = F.expr(output) if isinstance(output, str) else output
    df.withColumn(OUTPUT, name).write.partitionBy(OUTPUT).parquet(path)
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema.fields)
    return df.sparkSession.read.schema(f"{schema}, {OUTPUT} string").parquet(path)


def upsert_version(df: DataFrame, path: str, version: int) -> None:
    """Write rows as one version of a keyed table. Only that version's own
    partition is replaced when it is written again (a replayed micro-batch)."""
    (df.withColumn(VERSION, F.lit(version).cast("long")).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).parquet(path))


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current content of a keyed table: the newest version's row per key."""
    versions = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(VERSION).desc())
    return (versions.withColumn("_newest", F.row_number().over(w))
            .where("_newest = 1").drop("_newest", VERSION))
