"""Delete passages of whole lines that occur earlier in the corpus, by winnowing.

A passage starts at a line and runs on until it has ``words`` words; a line that
long is a passage of its own. Of the passages that begin within such a stretch,
the one with the smallest hash becomes a fingerprint, so texts that share a
stretch of twice that length (plus a line) are sure to share a fingerprint. Each
fingerprint is joined with its first occurrence in the corpus only, never with
all others. The match is then extended line by line both ways, and the matching
lines of the later occurrence are deleted.

Every deleted line equals a line at an earlier place, so the first copy of each
line always stays. Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored, text_only

PASSAGE_WORDS = 10
WORD = r"[^\x20\x09-\x0D]+"


def _fingerprints(base: DataFrame, words: int) -> DataFrame:
    """Chosen passages: their hash, place, lines, and the short lines around them."""
    lines = (base.select("__row", "__id", F.posexplode("__lines").alias("at", "line"))
             .select("__row", "__id", "at", F.xxhash64(F.trim("line")).alias("hash"),
                     F.regexp_count("line", F.lit(WORD)).cast("long").alias("size"))
             .where("size > 0"))
    in_text = Window.partitionBy("__row").orderBy("at")
    by_word = Window.partitionBy("__row").orderBy("begin")
    line = F.struct("hash", "at")
    ahead = by_word.rangeBetween(0, words - 1)
    lines = (lines.withColumn("begin", F.sum("size").over(in_text) - F.col("size"))
             .withColumn("body", F.collect_list(line).over(ahead))
             .withColumn("end", F.max(F.col("begin") + F.col("size")).over(ahead))
             .withColumn("before", F.collect_list(line).over(by_word.rangeBetween(-words, -1)))
             .withColumn("next", F.collect_list(F.struct("hash", "at", "begin")).over(by_word.rowsBetween(1, 2 * words)))
             .withColumn("passage", F.when(F.col("end") - F.col("begin") >= words, F.xxhash64("body.hash"))))
    # The smallest hash of each window, the last one of equals; a passage is chosen if any window picks it.
    pick = F.min(F.when(F.col("passage").isNotNull(), F.struct("passage", (-F.col("begin")).alias("place")))).over(ahead)
    lines = lines.withColumn("pick", -pick["place"])
    picks = F.collect_list("pick").over(by_word.rangeBetween(1 - words, 0))
    chosen = lines.withColumn("picks", picks).where(F.array_contains("picks", F.col("begin")) & F.col("passage").isNotNull())
    after = F.filter("next", lambda x: (x.begin >= F.col("end")) & (x.begin < F.col("end") + words))
    return chosen.select("passage", "__row", "__id", "at", F.col("body.at").alias("body"),
                         F.reverse("before").alias("before"),
                         F.transform(after, lambda x: F.struct(x.hash.alias("hash"), x["at"].alias("at"))).alias("after"))


def _same(own: str, first: str) -> Column:
    """Places of the lines at the start of ``own`` that equal those of ``first``."""
    equal = F.zip_with(F.col(f"{own}.hash"), F.col(first), lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(F.concat(equal, F.array(F.lit(False))), False)
    return F.slice(F.col(f"{own}.at"), F.lit(1), (differs - 1).cast("int"))


def repeated_lines(base: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """For each ``__row`` with repeated passages, the sorted places of the lines to delete."""
    prints = stored(_fingerprints(base, words), "line_dedup")
    place = F.struct(F.col("__id").isNull().alias("unknown"), "__id", "__row", "at",
                     F.col("before.hash").alias("before"), F.col("after.hash").alias("after"))
    first = stored(prints.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("passage", F.col("first.__row").alias("first_row"), F.col("first.at").alias("first_at"),
                                          F.col("first.before").alias("first_before"), F.col("first.after").alias("first_after")),
                   "line_dedup")
    later = prints.join(first, "passage").where("__row <> first_row or at <> first_at")
    gone = later.select("__row", F.concat("body", _same("before", "first_before"), _same("after", "first_after")).alias("gone"))
    return gone.groupBy("__row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("gone")))).alias("__gone"))


def without_repeated_lines(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with repeated passages deleted, and ``n_lines`` and ``n_removed``.

    "Earlier" is by doc_id (null last), then row, then line. Empty lines and
    passages under ``words`` words always stay. A text made of earlier passages
    only becomes empty; null stays null. All columns keep their places.
    """
    base = stored(docs.select("*", F.monotonically_increasing_id().alias("__row")), "line_dedup")
    lines = base.withColumn("__lines", F.split("text", "\n", -1))
    gone = repeated_lines(lines.select("__row", F.col("doc_id").alias("__id"), "__lines"), words)
    joined = lines.drop("text").join(gone, "__row", "left")
    cuts = F.coalesce("__gone", F.array().cast("array<int>"))
    begins = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda at: at + 1))
    ends = F.concat(cuts, F.array(F.size("__lines")))
    kept = F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")),
                       lambda x: F.slice("__lines", x["a"] + 1, x["b"] - x["a"]))
    text = F.when(F.col("__gone").isNull(), F.array_join("__lines", "\n")).otherwise(F.array_join(F.flatten(kept), "\n"))
    return joined.select(*[text.alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns],
                         F.when(F.col("__lines").isNull(), 0).otherwise(F.size("__lines")).cast("long").alias("n_lines"),
                         F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone")).cast("long").alias("n_removed"))


@text_only
def with_text_left(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with repeated passages deleted, without those of which no word is left."""
    return without_repeated_lines(docs, words).where(r"n_removed = 0 or text rlike '[^\x20\x09-\x0D]'")


def without_repeated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that occur earlier in the table."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
