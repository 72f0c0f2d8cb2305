"""Quality rules from repetition coverage: how much of a text lies in repeated passages.

For several n-gram lengths, rolling hashes of word windows mark every window
that occurs twice or more in its text; the rule compares the share of the
text's characters inside such windows with a limit per length. Longer windows
have stricter limits. Repeated lines and a high share of markup signs count too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.blocks import (SPACES, flat_bytes, hash_spans, mix, owner_of, rolling, segment_sums, spans_of,
                                 text_blocks)
from tidemark.llm.tables import read_table, text_only
from tidemark.session import ship_code

# Largest share of word characters inside repeated windows, per window length in words.
COVERAGE_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
DUPLICATE_LINE_LIMIT = 0.30
# Largest share of words that repeat the word before them.
STUTTER_LIMIT = 0.30
SYMBOLS_PER_WORD_LIMIT = 0.10
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeat_coverage double, dup_line_coverage double, base_failed boolean, kept boolean")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[back] > 1


def _covered(hashes: np.ndarray, owners: np.ndarray, salts: np.ndarray, n: int, among: np.ndarray) -> np.ndarray:
    """Words that lie in an n-word window found twice or more in their text.

    ``among`` marks words inside repeated shorter windows: a window can recur
    only if all its words are marked, so other windows needn't be compared.
    """
    windows = rolling(hashes, n)
    inside = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(windows):
        marked = np.concatenate([[0], np.cumsum(among)])
        at = np.flatnonzero((owners[:len(windows)] == owners[n - 1:]) & (marked[n:] - marked[:-n] == n))
        at = at[_repeated(windows[at] ^ salts[owners[at]])]
        np.add.at(inside, at, 1)
        np.add.at(inside, at + n, -1)
    return np.cumsum(inside[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measures and the verdict for each text of a block (null counts as empty)."""
    data, bounds = flat_bytes(texts)
    count = len(bounds) - 1
    salts = mix(np.arange(count, dtype=np.uint64), 7)
    inside = ~SPACES[data]
    starts, ends = spans_of(inside, bounds)
    owners = owner_of(starts, bounds)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[ends] - points[starts]
    n_words = np.bincount(owners, minlength=count)
    word_chars = segment_sums(chars, owners, count)
    per_text = np.maximum(word_chars, 1)

    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    n_symbols = symbols[bounds[1:]] - symbols[bounds[:-1]]

    line_starts, line_ends = spans_of(data != 0x0A, bounds)
    words_before = np.concatenate([[0], np.cumsum(inside)])
    filled = words_before[line_ends] > words_before[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owners = owner_of(line_starts, bounds)
    _, first = np.unique(hash_spans(data, line_starts, line_ends) ^ salts[line_owners], return_index=True)
    later = np.ones(len(line_starts), dtype=bool)
    later[first] = False
    n_dup_lines = np.bincount(line_owners[later], minlength=count)
    dup_line_chars = segment_sums((points[line_ends] - points[line_starts])[later], line_owners[later], count)

    hashes = hash_spans(data, starts, ends)
    among = np.ones(len(hashes), dtype=bool)
    failed = np.zeros(count, dtype=bool)
    coverage = n_repeat = None
    for n, limit in sorted(COVERAGE_LIMITS.items()):
        among = _covered(hashes, owners, salts, n, among)
        share = segment_sums(chars[among], owners[among], count) / per_text
        failed |= share > limit
        if n_repeat is None:
            n_repeat, coverage = np.bincount(owners[among], minlength=count), share
    base_failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    dup_share = dup_line_chars / per_text
    stutter = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    failed |= np.bincount(owners[1:][stutter], minlength=count) > STUTTER_LIMIT * n_words
    failed |= (dup_share > DUPLICATE_LINE_LIMIT) | (n_symbols > SYMBOLS_PER_WORD_LIMIT * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines,
            "n_repeat_words": n_repeat, "repeat_coverage": coverage, "dup_line_coverage": dup_share,
            "base_failed": base_failed, "kept": ~base_failed & ~failed}


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "__text"):
        found = measure(block.column("__text"))
        rest = [name for name in block.schema.names if name != "__text"]
        yield pa.record_batch([block.column(name) for name in rest] + [pa.array(v) for v in found.values()],
                              names=rest + list(found))


def repetition_report(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Measures and verdict of each row's text, with the columns named in ``keep``.

    Words are runs of non-white-space signs. Null and empty texts have no words
    and fail. Repeated rows are measured separately. Nothing is shuffled.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(*keep, docs[text].alias("__text"))
    kept_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_measure_batches, f"{kept_fields}, {SCHEMA}" if keep else SCHEMA)


@text_only
def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns unchanged."""
    ship_code(docs.sparkSession)
    return docs.mapInArrow(_passing, docs.schema)


def _passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        yield block.filter(pa.array(measure(block.column("text"))["kept"]))


def repetition_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return repetition_report(read_table(spark, sf_dir, "documents"), ["doc_id"])
