"""Near-duplicate documents by weighted MinHash signatures from thrown darts.

A document is a weighted set: its five-word shingles, each as heavy as it is
frequent there. Every unit of weight is a region into which darts are thrown at
random times, both drawn from hashes of the shingle, so equal regions of two
documents get equal darts. Each dart hits one coordinate, and a coordinate keeps
its earliest dart: two documents agree in it with the probability of their
weighted Jaccard similarity. Only darts up to a time that suits the document's
weight are thrown, so a signature costs one hash per shingle and a few hundred
darts, however long the text is.

Documents that agree in a whole band of coordinates are candidates. Texts with
equal words are one candidate, and within a bucket all texts are compared with one
of them first. Only groups that this leaves apart are searched for further links, by
rare shingles that similar texts must share. Every link is confirmed on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import SPACES, flat_bytes, hash_spans, mix, owner_of, rolling, spans_of, text_blocks
from tidemark.llm.tables import read_table, stored, text_only
from tidemark.operators.components import components
from tidemark.session import ship_code

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 26, 5
# Texts whose numbers of units differ by less than this factor are looked up together.
SIZE_STEP = 1.02
# A signature takes several hundred darts, however short its text is; small blocks bound a worker's memory.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 18, 512

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight units of all texts (hash and owner of each), and a hash of each text's words.

    The third of five equal shingles is a unit of its own, which makes the
    overlap of two unit sets their weighted overlap. A text of one to four words
    is a single shingle; one without words has no unit and the hash 0.
    """
    data, bounds = flat_bytes(texts)
    count = len(bounds) - 1
    starts, ends = spans_of(~SPACES[data], bounds)
    words = hash_spans(_LOWER[data], starts, ends)
    owners = owner_of(starts, bounds)
    first = np.searchsorted(owners, np.arange(count + 1))
    places = mix(np.arange(len(words), dtype=np.uint64) - first[owners].astype(np.uint64), 3) | np.uint64(1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * places)])
    content = mix(total[first[1:]] - total[first[:-1]], 5)
    sizes = np.diff(first)
    content[sizes == 0] = 0

    shingles = rolling(words, WORDS)
    whole = np.flatnonzero(owners[:len(shingles)] == owners[WORDS - 1:]) if len(shingles) else np.zeros(0, dtype=int)
    short = np.flatnonzero((sizes > 0) & (sizes < WORDS))
    units = np.concatenate([shingles[whole], content[short]])
    unit_owners = np.concatenate([owners[whole], short])
    keys = units ^ mix(unit_owners.astype(np.uint64), 11)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    begins = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(ranked)]
    at = np.arange(len(ranked))
    repeat = at - np.maximum.accumulate(np.where(begins, at, 0))
    units = units[order]
    again = repeat > 0
    units[again] = mix(units[again] + repeat[again].astype(np.uint64), 13)
    return units, unit_owners[order], content


def signatures(units: np.ndarray, owners: np.ndarray, count: int, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for each text (0: a text without units)."""
    found = np.zeros((count, size), dtype=np.uint64)
    weights = np.bincount(owners, minlength=count)
    limit = size * (np.log(size) + 1) / np.maximum(weights, 1)
    missing = weights > 0
    while missing.any():
        chosen = missing[owners]
        region, owner = units[chosen], owners[chosen]
        time = np.zeros(len(region))
        thrown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        turn = 0
        while len(region):
            dart = mix(region, 17 + turn)
            time = time - np.log1p(-((dart >> np.uint64(11)).astype(np.float64) * 2.0 ** -53))
            flying = time <= limit[owner]
            region, owner, time, dart = region[flying], owner[flying], time[flying], dart[flying]
            dart = mix(dart, 1)
            thrown.append((owner * size + (dart % np.uint64(size)).astype(np.int64), time, dart | np.uint64(1)))
            turn += 1
        places, times, darts = (np.concatenate(parts) for parts in zip(*thrown))
        latest_first = np.argsort(-times, kind="stable")
        found[missing] = 0
        found.reshape(-1)[places[latest_first]] = darts[latest_first]
        missing &= (found == 0).any(axis=1)
        limit[missing] *= 2
    return found


def with_bands(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with ``__content`` (hash of the words; null without any) and ``__bands`` (band hashes)."""
    ship_code(docs.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text, BLOCK_BYTES, BLOCK_TEXTS):
            units, owners, content = weighted_shingles(block.column(text))
            darts = signatures(units, owners, len(content), BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = mix(np.arange(BANDS, dtype=np.uint64), 19)[None, :].repeat(len(content), axis=0)
            for row in range(ROWS):
                bands = mix(bands ^ darts[:, :, row], 23)
            wordless = pa.array(content == 0)
            bounds = pa.array(np.arange(len(content) + 1, dtype=np.int32) * BANDS)
            yield pa.record_batch(
                [*block.columns, pa.array(content.view(np.int64), mask=np.asarray(content == 0)),
                 pa.ListArray.from_arrays(bounds, pa.array(bands.reshape(-1).view(np.int64)), mask=wordless)],
                names=[*block.schema.names, "__content", "__bands"])

    return docs.mapInArrow(sign, f"{fields}, __content long, __bands array<long>")


def with_units(texts: DataFrame) -> DataFrame:
    """``__content`` and ``units`` (hashes of the weight units, all different) of rows with ``text``."""

    def units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            units, owners, content = weighted_shingles(block.column("text"))
            units = units[np.argsort(owners, kind="stable")]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(content)))]).astype(np.int32)
            yield pa.record_batch([block.column("__content"),
                                   pa.ListArray.from_arrays(pa.array(bounds), pa.array(units.view(np.int64)))],
                                  names=["__content", "units"])

    return texts.select("__content", "text").mapInArrow(units_of, "__content long, units array<long>")


def _picked(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows whose ``__row`` is among the chosen ones.

    Every worker gets one bit per row, so the texts needn't be shuffled to be picked.
    """
    marks = chosen.groupBy(F.bitmap_bucket_number("__row").alias("__chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("__row")).alias("__bits"))
    place = "bitmap_bit_position(__row)"
    marked = f"getbit(int(conv(hex(substring(__bits, int({place} div 8) + 1, 1)), 16, 10)), int({place} % 8)) = 1"
    return (rows.join(F.broadcast(marks), F.bitmap_bucket_number("__row") == F.col("__chunk")).where(marked)
            .select(*rows.columns))


def _measured(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """The pairs with ``similarity``, the weighted Jaccard similarity of their whole texts."""
    both = F.size(F.array_intersect("units_a", "units_b"))
    return (pairs.join(bodies.toDF("a", "units_a"), "a").join(bodies.toDF("b", "units_b"), "b")
            .withColumn("similarity", both / (F.size("units_a") + F.size("units_b") - both)).drop("units_a", "units_b"))


def _links(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole texts are similar enough."""
    measured = _measured(stored(pairs, "near_dedup"), bodies)
    return stored(measured.where(F.col("similarity") >= similarity).select("a", "b"), "near_dedup")


def _led(members: DataFrame) -> DataFrame:
    """Each bucket's texts (``a``, ``band``) beside the one (``b``) that shares the most bands with others.

    In a group of edited copies that is the least edited one, which resembles nearly all.
    """
    leaders = members.groupBy("band").agg(F.max(F.struct("crowd", "a"))["a"].alias("b"))
    return stored(members.join(leaders, "band").where("a <> b").select("a", "b", "band"), "near_dedup")


def _unsettled(led: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts (``a``, ``group``) of buckets where those beside the leader are not all in one group."""
    grouped = stored(led.join(groups.toDF("a", "group"), "a", "left")
                     .select("a", "band", F.coalesce("group", "a").alias("group")), "near_dedup")
    mixed = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return grouped.join(mixed, "band", "left_semi").select("a", "group").distinct()


def _sharing_rare_units(texts: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts of different groups, with all that are similar enough among them.

    Each text's units are put in one common order: first those that a single group
    holds, then the others, rarest first. Two similar texts differ in few units, so the
    first unit they share stands near the front of both; how near depends on
    their sizes. Only units in such places are joined, each with the range of sizes
    of the shorter text for which its place is near enough. Much-edited copies have so
    many units of their own in front that the ones they all share are not joined.
    """
    share = similarity / (1 + similarity)
    held = texts.join(bodies.toDF("a", "units"), "a").select(
        "a", "group", F.size("units").alias("size"), F.explode("units").alias("unit"))
    holders, text = Window.partitionBy("unit"), Window.partitionBy("a")
    common = held.select("*", F.count("*").over(holders).alias("texts"), F.min("group").over(holders).alias("low"),
                         F.max("group").over(holders).alias("high")).where("low < high")
    before = F.col("size") - F.count("*").over(text) + F.row_number().over(text.orderBy("texts", "unit")) - 1
    # The margins cover rounding; a pair too many costs one comparison.
    least = F.col("size") * similarity - 1e-6
    most = F.least(F.col("size"), (F.col("size") - F.col("before")) / share - F.col("size")) + 1e-6
    placed = stored(common.select("a", "group", "size", "unit", before.alias("before")).where(least <= most), "near_dedup")

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / F.log(F.lit(SIZE_STEP)))

    longer = placed.select("a", "group", "size", "unit", (F.col("size") - F.col("before")).alias("rest"),
                           F.explode(F.sequence(step(least), step(most))).alias("step"), F.lit(True).alias("longer"))
    shorter = placed.where(F.col("before") <= F.col("size") * (1 - 2 * share) + 1e-6).select(
        "a", "group", "size", "unit", (F.col("size") - F.col("before")).alias("rest"),
        step(F.col("size")).alias("step"), F.lit(False).alias("longer"))
    place = Window.partitionBy("unit", "step")
    keys = longer.unionAll(shorter).select("*", F.min("group").over(place).alias("low"), F.max("group").over(place).alias("high"))
    keys = stored(keys.where("low < high").drop("low", "high"), "near_dedup")
    one = keys.where("longer").select("unit", "step", "a", "group", "size", "rest")
    other = keys.where("not longer").toDF("b", "group_b", "size_b", "unit", "rest_b", "step", "longer")
    enough = F.least("rest", "rest_b") + 1e-6 >= share * (F.col("size") + F.col("size_b"))
    return (one.join(other, ["unit", "step"]).where((F.col("group") != F.col("group_b")) & (F.col("size_b") <= F.col("size")) & enough)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def similar_contents(base: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of similar contents: ``node`` (a content with a similar one) and ``component``.

    First each text is compared with the leaders of its buckets. Where the other texts
    of a bucket are then in several groups, links between these are sought by the rare units that
    similar texts must share, which leaves no link between two texts of a bucket unseen.
    """
    texts = (base.where("__content is not null").groupBy("__content")
             .agg(F.min(F.struct("__row", "__bands")).alias("one")).select("__content", "one.*"))
    texts = stored(texts, "near_dedup")
    banded = texts.select(F.col("__content").alias("a"), F.explode("__bands").alias("band"))
    shared = stored(banded.groupBy("band").count().where("count > 1"), "near_dedup")
    sized = stored(banded.join(shared, "band"), "near_dedup")
    members = stored(sized.drop("count").join(sized.groupBy("a").agg(F.sum("count").alias("crowd")), "a"), "near_dedup")
    needed = texts.join(members.select(F.col("a").alias("__content")), "__content", "left_semi").select("__row")
    bodies = stored(with_units(_picked(base.select("__row", "__content", "text"), needed)), "near_dedup")
    led = _led(members)
    links = _links(led.select("a", "b").distinct(), bodies, similarity)
    groups = components(links, "near_dedup")
    late = _links(_sharing_rare_units(_unsettled(led, groups), bodies, similarity), bodies, similarity)
    return groups if late.isEmpty() else components(links.unionAll(late), "near_dedup")


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows, stored with ``__row``, and the group of each row."""
    base = stored(with_bands(docs).withColumn("__row", F.monotonically_increasing_id()), "near_dedup")
    joined = similar_contents(base).toDF("__content", "component")
    rows = base.select("doc_id", "__row", "__content").join(joined, "__content", "left").select(
        "doc_id", "__row", F.coalesce("component", "__content").alias("group"))
    rows = stored(rows, "near_dedup")
    firsts = stored(rows.where("group is not null").groupBy("group")
                    .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__row")).alias("first"),
                         F.count("*").alias("size")).where("size > 1"), "near_dedup")
    return base, rows.join(firsts, "group", "left").select(
        "doc_id", "__row", F.coalesce("first.doc_id", "doc_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.__row") == F.col("__row"), F.lit(True)).alias("kept"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``group_id`` (the smallest doc_id of its group), ``group_size`` and ``kept``.

    Exactly one row of each group is kept. A document without words (null or
    empty text) is a group of its own, and so is one that resembles no other.
    Repeated rows and rows that share a doc_id are separate members.
    """
    return _grouped(docs.select("doc_id", "text"))[1].drop("__row")


@text_only
def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group left, all columns unchanged."""
    base, groups = _grouped(docs)
    kept = groups.where("kept").select("__row")
    return base.join(kept, "__row", "left_semi").select(*docs.columns)


def near_duplicate_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
