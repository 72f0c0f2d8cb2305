"""Pack documents into fixed-length training sequences by hierarchical best fit.

Each document becomes one piece, or several if it is longer than a sequence.
Every task packs its own pieces by best fit and closes the bins that are
nearly full. Underfull bins travel on as items: groups of tasks merge them and
pack them again, in fewer groups each round, until one group is left or the
groups have reached their full size. A group never gets more than ``GROUP``
items, so no task grows with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import text_blocks
from tidemark.llm.bpe import vocabulary
from tidemark.llm.tables import read_table, stored
from tidemark.llm.tokens import piece_encoder
from tidemark.session import ship_code

SEQUENCE = 2048
END_OF_TEXT = 0
NEARLY_FULL = 0.995
GROUP = 100_000
FAN_IN = 8

PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"
PIECE_TYPE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """The pieces of each document: where they start, their length, and a CRC-32 of their ids.

    A document is its token ids and an end-of-text id (null and empty texts are
    the end alone). Only documents over ``length`` ids are cut; their first
    piece is the shorter one. Ids are hashed as little-endian 32-bit integers.
    """
    ship_code(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids, bounds = piece_encoder(tokenizer)(block.column("text"))
            rows = []
            for doc_id, begin, end in zip(block.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[begin:end], END_OF_TEXT).astype("<u4").tobytes()
                size = len(own) // 4
                cuts = [0, *range(size % length or length, size + 1, length)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(own[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = zip(*rows)
            yield pa.record_batch([pa.array(list(values), type=field.type)
                                   for values, field in zip(columns, PIECE_TYPE)], names=PIECE_TYPE.names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item goes where it leaves the least room, largest items first.

    Bins are kept by their free room; a bit mask of the rooms in use finds the
    tightest one in constant time.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, []
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            home = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[home].append(item)
        else:
            room, home = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(home)
            rooms |= 1 << (room - size)
    return bins


def _pack_round(bins: DataFrame, length: int, last: bool) -> DataFrame:
    """One round of best fit within each partition.

    Items are put in a fixed order first, so a repeated task makes the same bins.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        members = table.column("members").combine_chunks()
        bounds = np.asarray(members.offsets, dtype=np.int64)
        flat = members.values
        first = flat.take(pa.array(bounds[:-1]))
        keys = [np.asarray(first.field(name).fill_null(-1)) for name in ("start", "ids_crc32", "doc_id")]
        sizes = np.asarray(table.column("size"), dtype=np.int64)
        order = np.lexsort((*keys, -sizes))
        ordered = sizes[order].tolist()
        packed = best_fit(ordered, length)
        full = [sum(ordered[item] for item in items) for items in packed]
        chosen = [order[item] for items in packed for item in items]
        taken = np.concatenate([np.arange(bounds[k], bounds[k + 1]) for k in chosen])
        counts = np.cumsum([0, *(sum(bounds[order[i] + 1] - bounds[order[i]] for i in items) for items in packed)])
        joined = pa.ListArray.from_arrays(pa.array(counts, type=pa.int32()), flat.take(pa.array(taken)))
        closed = np.asarray(full) >= (0 if last else NEARLY_FULL * length)
        yield from pa.table({"members": joined, "size": pa.array(full, type=pa.int64()),
                             "closed": pa.array(closed)}).to_batches(max_chunksize=10_000)

    return bins.mapInArrow(pack, f"members array<{PIECE}>, size long, closed boolean")


def pack(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """Each piece with its ``sequence_id`` and its ``offset`` there (gapless from 0).

    No piece is longer than a sequence. Pieces of equal documents are packed one
    by one; an empty table gives no sequences.
    """
    piece = F.struct("doc_id", "piece", "start", "length", "ids_crc32").cast(PIECE)
    items = pieces.select(F.array(piece).alias("members"), F.col("length").alias("size"))
    open_bins, done, groups, before = items, [], None, None
    while True:
        last = groups == 1 or before is not None and groups == before
        packed = stored(_pack_round(open_bins, length, last), "packing")
        done.append(packed.where("closed").select("members"))
        if last:
            break
        rest = packed.where("not closed").select("members", "size")
        left = rest.count()
        if not left:
            break
        before, least = groups, -(-left // GROUP)
        groups = max(least, (groups or packed.rdd.getNumPartitions()) // FAN_IN, 1)
        open_bins = rest.repartition(groups, F.xxhash64(F.col("members")[0]))
    bins = done[0]
    for more in done[1:]:
        bins = bins.unionAll(more)
    # Numbered before the bins are taken apart, so that all members share the number.
    numbered = bins.withColumn("sequence_id", F.monotonically_increasing_id())
    placed = numbered.select("sequence_id", F.posexplode("members").alias("at", "p"), "members")
    before_it = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"), lambda sum_, m: sum_ + m.length)
    return placed.select("p.*", "sequence_id", before_it.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """Tokenize the documents and place all their pieces in sequences of ``length`` ids."""
    return pack(token_pieces(docs, tokenizer, length), length)


def pack_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 ids."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"))
