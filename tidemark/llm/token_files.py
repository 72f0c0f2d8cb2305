"""Token ids of a corpus in ORC files, in the order of the document ids.

Documents are dealt to tasks by ranges of their ids and sorted there, so the files
follow each other without overlap. ORC stores the ids as run-length encoded
integers in stripes, which Spark reads in parallel. Each stripe keeps the least and
greatest document id of every thousand rows and a Bloom filter on them: a reader
looking for some documents skips all other files, stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks
from tidemark.llm.bpe import vocabulary
from tidemark.llm.tables import read_table
from tidemark.llm.tokens import piece_encoder
from tidemark.session import run_folder, ship_code

END_OF_DOCUMENT = 2
# ``part`` numbers the files' ranges in order; ``until`` counts the range's ids up to the end of the document.
COLUMNS = "doc_id long, part int, until long, ids array<int>"
ORC_OPTIONS = {"compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}


def with_ends(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts with an end id after each text, and where each text begins."""
    sizes = np.diff(bounds)
    joined = np.full(len(ids) + len(sizes), end, dtype=np.int32)
    joined[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
    return joined, bounds + np.arange(len(bounds))


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode all documents and write their ids, each document closed by ``end``.

    Null and empty texts are the end id alone. A null doc_id comes first; rows with
    the same doc_id follow a hash of their texts. An empty table gives files without
    rows. An existing path is an error.
    """
    ship_code(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        until = 0
        for block in text_blocks(batches):
            ids, bounds = with_ends(*piece_encoder(tokenizer)(block.column("text")), end)
            yield pa.record_batch([block.column("doc_id"), block.column("part"), pa.array(until + bounds[1:]),
                                   pa.ListArray.from_arrays(pa.array(bounds, type=pa.int32()), pa.array(ids))],
                                  names=["doc_id", "part", "until", "ids"])
            until += int(bounds[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order)
    (rows.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
     .mapInArrow(encode, COLUMNS).write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of all documents, or of the given ones."""
    rows = spark.read.schema(COLUMNS).orc(path)
    # One short row per range, so as many as the writing job had tasks; it reads two columns, not the ids.
    parts = rows.groupBy("part").agg(F.max("until").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    wanted = rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))
    return (wanted.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("until") - F.size("ids")).alias("start"), "ids"))


def id_digests(rows: DataFrame) -> DataFrame:
    """Number and CRC-32 (of little-endian unsigned 32-bit integers) of each row's ids, in place of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds = np.asarray(lists.offsets, dtype=np.int64)
            ids = np.asarray(lists.values).astype("<u4", copy=False)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds)),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], type=pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "ids").mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to files of this run, and describe what the files hold."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return id_digests(read_token_files(spark, path))
