"""Near-duplicate embeddings by rotated binary codes with correction factors.

Vectors are scaled to length one and turned by a fixed random rotation. The
signs of the turned coordinates are a binary code, and a stored factor says how
well the code stands for its vector. From a code and its factor, the cosine with
any other vector follows without bias and within known bounds: only pairs whose
upper bound reaches the threshold are recomputed exactly in double precision.

Pairs are looked for among vectors of one label that agree in a band of sign
bits, in several bands. A bucket is compared in blocks, so a bucket of any size
is spread over many tasks; what leaves a task is one count and one link per
vector, never its pairs. A pair that meets in several bands counts in the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored
from tidemark.operators.components import components
from tidemark.session import ship_code

COSINE = 0.93
BANDS, BITS = 16, 8
BLOCK = 512
# Half-width of the bounds in standard deviations of the estimate: about one pair in 30,000 lies outside.
CONFIDENCE = 4.0


def rotation(size: int, turn: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every call."""
    normal = np.random.default_rng([size, turn]).normal(size=(size, size))
    turned, upper = np.linalg.qr(normal)
    return turned * np.sign(np.diag(upper))


def band_codes(unit: np.ndarray) -> np.ndarray:
    """Sign bits of the vectors for each band, from as many rotations as that takes."""
    size = unit.shape[1]
    turns = -(-BANDS * BITS // size)
    signs = np.concatenate([unit @ rotation(size, 1 + turn) > 0 for turn in range(turns)], axis=1)
    bits = signs[:, :BANDS * BITS].reshape(len(unit), BANDS, BITS)
    return (bits @ (1 << np.arange(BITS))).astype(np.int32)


def sign_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed signs of turned unit vectors, and the cosine of each vector with its code."""
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def linked_pairs(left: np.ndarray, right: np.ndarray, signs: np.ndarray, factor: np.ndarray,
                 cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of left, row of right) of turned unit vectors whose exact cosine reaches the threshold.

    ``signs`` and ``factor`` are the codes of the left ones.
    """
    size = left.shape[1]
    codes = (2.0 * np.unpackbits(signs, axis=1, count=size) - 1) / np.sqrt(size)
    estimate = (codes @ right.T) / factor[:, None]
    spread = CONFIDENCE * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / np.sqrt(max(size - 1, 1))
    a, b = np.nonzero(estimate + spread[:, None] >= cosine)
    exact = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", left[a[k:k + 16384]], right[b[k:k + 16384]])
                                           for k in range(0, len(a), 16384))])
    return a[exact >= cosine], b[exact >= cosine]


def _roots(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector of a block reaches by the pairs."""
    roots = ids.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        if (before == roots).all():
            return roots


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, apart by the number of components of their vectors."""
    sizes = np.asarray(pc.list_value_length(batch.column("embedding")))
    for size in np.unique(sizes):
        yield batch.take(pa.array(np.flatnonzero(sizes == size)))


def _with_codes(vectors: DataFrame) -> DataFrame:
    """Usable vectors scaled to length one and turned, with their sign codes, factors and band codes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in _by_size(batch)):
            values = np.asarray(batch.column("embedding").flatten(), dtype=np.float64).reshape(batch.num_rows, -1)
            values = values / np.abs(values).max(axis=1, keepdims=True)
            unit = values / np.linalg.norm(values, axis=1, keepdims=True)
            codes = band_codes(unit)
            rows, size = unit.shape
            turned = unit @ rotation(size, 0)
            signs, factor = sign_codes(turned)
            yield pa.record_batch({
                "__row": batch.column("__row"), "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "size": np.full(rows, size, dtype=np.int32), "turned": [row.tobytes() for row in turned],
                "signs": [row.tobytes() for row in signs], "factor": factor,
                "codes": pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * BANDS),
                                                  pa.array(codes.reshape(-1)))})

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("__row", "vec_id", "label", "embedding").mapInArrow(
        encode, f"__row long, vec_id long, label {label}, size int, turned binary, signs binary, "
                f"factor double, codes array<int>")


def _compare(cosine: float):
    """Links among the vectors of a bucket's block, or between two blocks of it."""

    def compare(group: pa.Table) -> pa.Table:
        band, one, two = (group.column(name)[0].as_py() for name in ("band", "one", "two"))
        rows, ids = np.asarray(group.column("__row")), np.asarray(group.column("vec_id"))
        turned = np.frombuffer(b"".join(group.column("turned").to_pylist())).reshape(len(rows), -1)
        signs = np.frombuffer(b"".join(group.column("signs").to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
        factor = np.asarray(group.column("factor"))
        codes = np.asarray(group.column("codes").combine_chunks().flatten()).reshape(len(rows), -1)
        block = np.asarray(group.column("block"))
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        a, b = linked_pairs(turned[left], turned[right], signs[left], factor[left], cosine)
        a, b = left[a], right[b]
        new = a < b if one == two else np.ones(len(a), dtype=bool)
        a, b = a[new], b[new]
        if band:
            first = np.concatenate([np.zeros(0, dtype=bool), *(
                ~(codes[a[k:k + 65536], :band] == codes[b[k:k + 65536], :band]).any(axis=1)
                for k in range(0, len(a), 65536))])
            a, b = a[first], b[first]
        counts = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        some = counts > 0
        return pa.table({"__row": rows[some], "vec_id": ids[some], "links": counts[some],
                         "root": _roots(a, b, ids)[some]})

    return compare


def linked_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` (smallest vec_id it reaches) and ``kept``.

    Vectors are compared if they have equally many components and their labels are
    equal and not null. A vector that is null, empty, zero, or holds a null or
    non-finite number has no links. Repeated rows are vectors of their own and
    link with each other.
    """
    ship_code(vectors.sparkSession)
    base = stored(vectors.select("vec_id", "embedding", "label", F.monotonically_increasing_id().alias("__row")),
                  "embedding_dedup")
    usable = base.where(
        "vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    coded = stored(_with_codes(usable), "embedding_dedup")
    key = ["size", "label", "band", "code"]
    blocks = (coded.select("size", "label", F.posexplode("codes").alias("band", "code")).groupBy(*key).count().where("count > 1")
              .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    rows = (coded.select("*", F.posexplode("codes").alias("band", "code")).join(stored(blocks, "embedding_dedup"), key)
            .withColumn("block", F.pmod(F.xxhash64("__row"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")))
    found = stored(rows.groupBy(*key, "one", "two").applyInArrow(
        _compare(cosine), "__row long, vec_id long, links long, root long"), "embedding_dedup")
    counts = found.groupBy("__row").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), "embedding_dedup")
    result = (base.select("vec_id", "__row").join(counts, "__row", "left")
              .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left"))
    component = F.coalesce("component", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def linked_embeddings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links among all embeddings of equal label."""
    return linked_embeddings(read_table(spark, sf_dir, "embeddings"))
