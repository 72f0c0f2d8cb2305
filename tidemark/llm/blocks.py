"""Texts of Arrow batches as flat byte arrays, with words found and hashed in numpy.

The functions here run inside Spark tasks. A batch is cut into blocks of a few
megabytes so that the working arrays stay small whatever the batch holds; one
text is never split, so the largest text alone sets the upper bound (about 40
bytes of working memory per byte of text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 4096
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240310).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits (a bijection for each seed)."""
    h = values.astype(np.uint64) + np.uint64((0x632BE59BD9B4E019 * (seed + 1)) % (1 << 64))
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + (1 << 16)), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 8 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES, texts: int = BLOCK_TEXTS) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most so many texts, which hold about ``block_bytes`` together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        total = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            limit = block_bytes + (total[start - 1] if start else 0)
            end = min(max(start + 1, int(np.searchsorted(total, limit, side="right"))), start + texts)
            yield batch.slice(start, end - start)
            start = end


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def spans_of(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; a run never reaches over a text's bound."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from one running polynomial over the block."""
    powers = _power_table(_BASE, len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply(_BYTE_CODES[data], powers[:len(data)], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def owner_of(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the text in which each byte position lies."""
    return np.searchsorted(bounds, positions, side="right") - 1


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all windows of ``n`` neighbours (one per possible start)."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for k in range(1, n):
        out = out * _BASE + hashes[k:size + k]
    return mix(out, n)


def segment_sums(values: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """Sum of the values of each owner, exact for whole numbers up to 2^53."""
    return np.bincount(owners, weights=values, minlength=count).astype(np.int64)
