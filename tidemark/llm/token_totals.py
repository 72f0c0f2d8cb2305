"""Token totals by source, language and tokenizer version, maintained from signed changes.

Changes arrive in named batches: an ``insert`` adds a document, a ``delete``
removes one, and a ``revise`` replaces its text or labels. Each becomes signed
rows (+1 for what now holds, -1 for what held before), which are summed per
(source, language, version) and written as one small delta table per batch.
Totals are the sum of all deltas, so no batch reads the documents of another.

A batch's delta lies in a folder named for the batch. Spark marks a folder
complete only when all its files are written: a replayed batch finds the mark
and changes nothing, and what a broken-off run left is written anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.llm.blocks import text_blocks
from tidemark.llm.bpe import read_ranks, vocabulary
from tidemark.llm.pretokens import PieceCache
from tidemark.llm.tables import read_table
from tidemark.llm.tokens import piece_encoder
from tidemark.session import run_folder, ship_code

ARRIVALS = 3
KEYS = ["source", "lang", "tokenizer_version"]
DELTAS = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, batch_id string"


@lru_cache(maxsize=2)
def rank_encoder(path: str) -> PieceCache:
    """Encoder of a rank file; each piece of the split pattern is encoded as it is."""
    import tiktoken

    coder = tiktoken.Encoding(path, pat_str="(?s:.+)", mergeable_ranks=read_ranks(path), special_tokens={})
    return PieceCache(lambda pieces: [coder.encode_ordinary(piece.decode()) for piece in pieces])


def count_tokens(rows: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """The rows with the number of token ids of a text in place of the text (null: 0)."""
    ship_code(rows.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != text)

    encoder = rank_encoder if tokenizer.endswith(".tiktoken") else piece_encoder

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            _, bounds = encoder(tokenizer)(block.column(text))
            rest = [name for name in block.schema.names if name != text]
            yield pa.record_batch([block.column(name) for name in rest] + [pa.array(np.diff(bounds))],
                                  names=[*rest, into])

    return rows.mapInArrow(count, f"{fields}, `{into}` long")


def signed_changes(changes: DataFrame) -> DataFrame:
    """One row per side of a change: ``sign`` +1 for the new text, -1 for the old one.

    ``changes`` has ``op`` (insert, delete or revise), ``source``, ``lang`` and
    ``text``, and the same three with the prefix ``old_`` for what a delete or a
    revision takes back.
    """
    new = F.when(F.col("op").isin("insert", "revise"),
                 F.struct(F.lit(1).alias("sign"), "source", "lang", "text"))
    old = F.when(F.col("op").isin("delete", "revise"),
                 F.struct(F.lit(-1).alias("sign"), F.col("old_source").alias("source"),
                          F.col("old_lang").alias("lang"), F.col("old_text").alias("text")))
    return changes.select(F.inline(F.array_compact(F.array(new, old))))


class TokenLedger:
    """The deltas of all committed batches, in one folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def commit(self, batch_id: str, signed: DataFrame, tokenizer: str, version: str) -> bool:
        """Add a batch of signed rows (sign, source, lang, text); False if it is in already."""
        folder = f"{self.path}/batch_id={batch_id}"
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        if files.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
            return False
        counted = count_tokens(signed.select("sign", "source", "lang", "text"), tokenizer)
        (counted.groupBy("source", "lang", F.lit(version).alias("tokenizer_version"))
         .agg(F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
         .write.mode("overwrite").parquet(folder))
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and version; groups that came to nothing are left out."""
        try:
            deltas = self.spark.read.schema(DELTAS).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            deltas = self.spark.createDataFrame([], DELTAS)
        return (deltas.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_docs <> 0 or n_tokens <> 0"))


def change_batches(docs: DataFrame) -> list[tuple[str, DataFrame]]:
    """A history of changes that ends with exactly the given documents.

    Documents arrive in ``ARRIVALS`` batches, one in 50 as a draft: the first half
    of its text without a language. A last batch revises the drafts, and deletes
    and inserts again another one in 50.
    """
    docs = docs.select("source", "lang", "text", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(50 * ARRIVALS)), F.lit(0)).alias("draw"))
    draft, moved = F.col("draw") < ARRIVALS, F.col("draw").between(ARRIVALS, 2 * ARRIVALS - 1)
    half = F.expr("substring(text, 1, cast(length(text) / 2 as int))")
    text, lang = F.when(draft, half).otherwise(F.col("text")), F.when(~draft, F.col("lang"))
    arrivals = [(f"arrival-{k}", docs.where(F.col("draw") % ARRIVALS == k).select(
        F.lit("insert").alias("op"), "source", lang.alias("lang"), text.alias("text"),
        *(F.lit(None).cast("string").alias(f"old_{name}") for name in ("source", "lang", "text")))) for k in range(ARRIVALS)]
    ops = F.when(draft, F.array(F.lit("revise"))).otherwise(F.array(F.lit("delete"), F.lit("insert")))
    corrections = docs.where(draft | moved).select(
        F.explode(ops).alias("op"), "source", "lang", "text", F.col("source").alias("old_source"), lang.alias("old_lang"),
        text.alias("old_text"))
    return [*arrivals, ("corrections", corrections)]


def token_totals(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Totals of a new ledger after all changes that led to the documents, for each version of ``tokenizers``.

    The first batch is delivered twice and counts once. Null sources and
    languages form groups of their own, null texts count as empty, and repeated
    rows count each time.
    """
    ledger = TokenLedger(docs.sparkSession, run_folder(docs.sparkSession, "token_totals"))
    batches = change_batches(docs)
    for version, tokenizer in tokenizers.items():
        for batch, changes in [*batches, batches[0]]:
            ledger.commit(f"{version}-{batch}", signed_changes(changes), tokenizer, version)
    return ledger.totals()


def token_totals_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token totals of all documents by source, language and tokenizer version."""
    return token_totals(read_table(spark, sf_dir, "documents"), {
        "byte_bpe_50k": vocabulary("byte_bpe_50k.json"), "byte_bpe_multi_50k": vocabulary("byte_bpe_multi_50k.tiktoken")})
