"""Byte-level BPE text splitting and a per-worker cache of encoded pieces.

Byte-level BPE encodes each piece of a fixed split pattern separately:
contractions, letters, numbers or other signs with one leading space, and runs
of white space. ``split_pieces`` finds the same pieces for a whole block of
texts with array operations. Most pieces recur, so ``PieceCache`` hands only
pieces it hasn't met to the encoder and copies the ids of all others.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from tidemark.llm.blocks import flat_bytes, hash_spans

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Sign class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        dtype=np.uint8, count=0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to."""
    table = _classes()
    found = table[:256][data]
    high = np.flatnonzero(data >= 0x80)
    if not len(high):
        return found
    leads = high[data[high] >= 0xC0]
    padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
    lead = padded[leads].astype(np.int64)
    rest = [padded[leads + k].astype(np.int64) & 0x3F for k in (1, 2, 3)]
    two, three = lead < 0xE0, (lead >= 0xE0) & (lead < 0xF0)
    points = np.where(two, (lead & 0x1F) << 6 | rest[0],
                      np.where(three, (lead & 0x0F) << 12 | rest[0] << 6 | rest[1],
                               (lead & 0x07) << 18 | rest[0] << 12 | rest[1] << 6 | rest[2]))
    found[leads] = table[np.minimum(points, 0x10FFFF)]
    for k, of_length in ((1, slice(None)), (2, ~two), (3, lead >= 0xF0)):
        at = leads[of_length]
        found[at + k] = found[at]
    return found


def split_pieces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of all texts begin."""
    size = len(data)
    if not size:
        return np.zeros(0, dtype=np.int64)
    kind = byte_classes(data)
    first = np.zeros(size + 1, dtype=bool)
    first[bounds] = True
    first = first[:size]
    starts = first.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # White space before a sign: its last character stands alone, or joins the sign if it is a blank.
    after = np.flatnonzero(starts & (kind != SPACE) & ~first)
    after = after[kind[after - 1] == SPACE]
    joined = data[after - 1] == 0x20
    starts[after[joined]] = False
    last = after - 1
    for _ in range(3):
        last = np.where((data[last] & 0xC0) == 0x80, last - 1, last)
    starts[last] = True
    # Contractions: an apostrophe that begins a piece, followed by one of the endings.
    quote = np.flatnonzero(starts & (data == 0x27))
    if len(quote):
        padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)])
        breaks = np.concatenate([first, np.ones(3, dtype=bool)])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, np.frombuffer(b"stmd", dtype=np.uint8)) & ~breaks[quote + 1]
        long = (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        long &= ~breaks[quote + 1] & ~breaks[quote + 2]
        starts[quote[short | long] + 1] = False
        ends = np.concatenate([quote[short] + 2, quote[long] + 3])
        starts[ends[ends < size]] = True
        # A blank right after a contraction still joins the sign behind it; nothing else changes.
    return np.flatnonzero(starts)


class PieceCache:
    """Encodes blocks of texts, calling ``encode`` once per distinct piece.

    ``encode`` maps a list of pieces (bytes) to their id lists. The cache is
    emptied when it holds ``limit`` pieces, and new pieces are encoded in short
    lists; both bound a worker's memory and change no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # of the known pieces, sorted
        self.slots = np.zeros(0, dtype=np.int64)  # where the ids of each begin and end in ``ends``
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _add(self, pieces: list[bytes]) -> None:
        coded = self.encode(pieces)
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, coded), dtype=np.int64, count=len(coded)))
        used, need = int(self.ends[-1]), int(ends[-1])
        while len(self.ids) < need:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[used:need] = np.fromiter(chain.from_iterable(coded), dtype=np.uint32, count=need - used)
        self.ends = np.concatenate([self.ends, ends])

    def _slots_of(self, distinct: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Slot of each distinct piece (sorted by hash), after encoding those not met before."""
        if len(self.hashes) + len(distinct) > self.limit:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        slots = np.empty(len(distinct), dtype=np.int64)
        slots[known] = self.slots[at[known]]
        new = np.flatnonzero(~known)
        slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
        text = data.tobytes()
        for part in range(0, len(new), 5_000):
            chosen = new[part:part + 5_000]
            self._add([text[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        self.slots = np.insert(self.slots, at[new], slots[new])
        return slots

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        data, bounds = flat_bytes(texts)
        starts = split_pieces(data, bounds)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        ends = np.append(starts[1:], len(data))
        distinct, where, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        slot = self._slots_of(distinct, data, starts[where], ends[where])[back]
        begin, size = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        return ids, total[np.searchsorted(starts, bounds)]
