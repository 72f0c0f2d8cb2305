"""Byte-level BPE as a finite-state transducer, and decoding with a UTF-8 state machine.

Encoding. The BPE of a text is the only token sequence in which every two
neighbours stay apart when their joined bytes are merged by rank. So the last
token of each prefix follows from the tokens before it, and reading one byte
more settles it. A state of the transducer holds the last token emitted and
the bytes read since. As soon as all tokens that may still come share their
predecessors, these are emitted: the lookahead is bounded by the longest
token. States and transitions are worked out when a text first needs them and
then kept, so most bytes cost one table lookup.

Decoding. Ids become bytes, and ``Utf8Stream`` turns chunks of bytes into text
while it carries an unfinished character over to the next chunk.
"""

from __future__ import annotations

import base64
import gc
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.blocks import text_blocks
from tidemark.llm.pretokens import PieceCache
from tidemark.llm.tables import read_table
from tidemark.session import ship_code

END = -1
# States kept by a worker. Common ones are met early; the rest are worked out again when needed.
STATE_LIMIT = 60_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_by_rank(data: bytes, ranks: dict[bytes, int], stop: int = 1) -> list[bytes]:
    """Plain BPE of a short byte string: merge the neighbours of lowest rank until ``stop`` parts are left."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > stop:
        options = [ranks.get(parts[i] + parts[i + 1], 1 << 60) for i in range(len(parts) - 1)]
        best = min(options)
        if best == 1 << 60:
            break
        at = options.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer:
    """Encodes byte strings; a state maps the next byte to (next state, ids emitted)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.edges: tuple[dict[bytes, list | None], dict[bytes, list | None]] = {}, {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.states: dict[tuple[bytes, bytes], dict] = {}
        self.root = self._state(b"", b"", [(0, b"", (0,))])

    def _state(self, last: bytes, pending: bytes, live: list[tuple[int, bytes, tuple[int, ...]]]) -> dict:
        """The state after token ``last`` and more bytes.

        ``live`` has the places where the next token may begin, each with the
        token before it and the token bounds up to it.
        """
        state = self.states.get((last, pending))
        if state is None:
            state = {"last": last, "pending": pending, "live": live, "kept": len(self.states) < STATE_LIMIT}
            if state["kept"]:
                self.states[last, pending] = state
        return state

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]] | None:
        """The parts that stand at a token's last (side 1) or first (side 0) byte while it is merged.

        Each part comes with the rank at which it is merged into the next larger
        one. None: merging never makes this token.
        """
        edge = self.edges[side].get(token, ())
        if edge == ():
            parts = merge_by_rank(token, self.ranks, stop=2)
            if len(token) == 1:
                edge = []
            elif len(parts) != 2 or merge_by_rank(token, self.ranks) != [token]:
                edge = None
            else:
                edge = [(parts[side], self.ranks[token]), *self._edge(parts[side], side)]
            self.edges[side][token] = edge
        return edge

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the joined bytes of two tokens gives back the two tokens.

        They join if parts that meet at the bound would merge before either is
        merged into its own token. Of equal ranks, the leftmost goes first.
        """
        found = self.apart.get((left, right))
        if found is None:
            if len(self.apart) > 10 * STATE_LIMIT:
                self.apart.clear()
            before, after = self._edge(left, 1) if left else [], self._edge(right, 0)
            found = before is not None and after is not None
            if found and left:
                never = 1 << 60
                found = not any(self.ranks.get(a + b, never) < min(until_a, until_b + 1, never)
                                for a, until_a in [(left, never), *before]
                                for b, until_b in [(right, never), *after])
            self.apart[left, right] = found
        return found

    def _build(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        """The transition for a byte, or for the end of the text."""
        live, pending = state["live"], state["pending"]
        if byte == END:
            shared = live[-1][2]
        else:
            pending += bytes([byte])
            still, new = [], None
            for entry in live:
                part = pending[entry[0]:]
                if new is None and part in self.ranks and self._stay_apart(entry[1], part):
                    new = len(pending), part, (*entry[2], len(pending))
                if part in self.beginnings:
                    still.append(entry)
            still.append(new)
            live, shared = still, still[0][2]
            for entry in still[1:]:
                same = 0
                for one, other in zip(shared, entry[2]):
                    if one != other:
                        break
                    same += 1
                shared = shared[:same]
        done = tuple([self.ranks[pending[a:b]] for a, b in zip(shared, shared[1:])])
        if byte == END:
            following = self.root
        else:
            at, skip = shared[-1], len(shared) - 1
            if at:
                live = [(end - at, token, tuple([bound - at for bound in path[skip:]])) for end, token, path in live]
            # The token before matters only while the next one can still begin right behind it.
            last = next((token for end, token, _ in live if not end), b"")
            following = self._state(last, pending[at:], live)
        step = following, done
        if following["kept"]:
            state[byte] = step
        return step

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split pattern (a piece that is a token stands for itself)."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        out: list[int] = []
        state = self.root
        for byte in piece:
            step = state.get(byte) or self._build(state, byte)
            if step[1]:
                out += step[1]
            state = step[0]
        return out + list((state.get(END) or self._build(state, END))[1])


class Utf8Stream:
    """Turns chunks of bytes into text; an unfinished character waits for the next chunk.

    The state is the up to three bytes of that character. Bytes that can't be
    UTF-8 become U+FFFD, also when the stream ends within a character.
    """

    def __init__(self) -> None:
        self.waiting = b""

    def push(self, chunk: bytes, final: bool = False) -> str:
        data = self.waiting + chunk
        cut = len(data)
        if not final:
            for back in range(1, min(3, len(data)) + 1):
                byte = data[-back]
                if byte >= 0xC0:
                    size = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                    cut -= back if size > back else 0
                    break
                if byte < 0x80:
                    break
        self.waiting = data[cut:]
        return data[:cut].decode("utf-8", errors="replace")


class Codec:
    """Encoder and decoder of one rank file, with the pieces a worker has met."""

    def __init__(self, path: str):
        gc.set_threshold(200_000, 20, 20)  # the many small parts of the transducer are never garbage
        ranks = read_ranks(path)
        transducer = Transducer(ranks)
        self.encode = PieceCache(lambda pieces: [transducer.encode(piece) for piece in pieces])
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=size)
        self.begins = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of ids stands for."""
        size = self.sizes[ids]
        total = np.cumsum(size)
        if not len(ids):
            return b""
        return self.bytes[np.arange(total[-1]) + np.repeat(self.begins[ids] - total + size, size)].tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file, built once per worker."""
    return Codec(path)


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(df: DataFrame, ranks: str, text: str = "text", into: str = "ids") -> DataFrame:
    """The table with the token ids of each text in a new array column (null: no ids)."""
    ship_code(df.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != into)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text):
            ids, bounds = codec(ranks).encode(block.column(text))
            rest = [name for name in block.schema.names if name != into]
            coded = pa.ListArray.from_arrays(pa.array(bounds, type=pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([block.column(name) for name in rest] + [coded], names=[*rest, into])

    return df.mapInArrow(encode, f"{fields}, `{into}` array<int>")


def decoded_parts(ids: np.ndarray, ranks: str, chunk: int) -> Iterator[str]:
    """The text of a sequence of ids, part by part as chunks of ids come in."""
    stream = Utf8Stream()
    for at in range(0, len(ids), chunk):
        yield stream.push(codec(ranks).decode(ids[at:at + chunk]))
    yield stream.push(b"", final=True)


def decode_texts(df: DataFrame, ranks: str, ids: str = "ids", into: str = "text", chunk: int = 4096) -> DataFrame:
    """The table with the text of each id array, decoded in chunks of ids (null: empty)."""
    ship_code(df.sparkSession)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != into)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [name for name in batch.schema.names if name != into]
            texts = ["".join(decoded_parts(np.asarray(row.values if row.is_valid else [], dtype=np.int64), ranks, chunk))
                     for row in batch.column(ids)]
            yield pa.record_batch([batch.column(name) for name in rest] + [pa.array(texts, type=pa.string())],
                                  names=[*rest, into])

    return df.mapInArrow(decode, f"{fields}, `{into}` string")


def round_trip_digests(docs: DataFrame, ranks: str, chunk: int = 4096) -> DataFrame:
    """Per document: number of ids, and SHA-256 of the ids and of the text decoded from them in chunks.

    Ids are hashed as little-endian unsigned 32-bit integers, texts as UTF-8. A
    null text counts as empty; repeated rows are digested separately.
    """
    ship_code(docs.sparkSession)

    def text_digest(ids: np.ndarray) -> str:
        digest = hashlib.sha256()
        for part in decoded_parts(ids, ranks, chunk):
            digest.update(part.encode())
        return digest.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            ids, bounds = codec(ranks).encode(block.column("text"))
            rows = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({
                "doc_id": block.column("doc_id"),
                "n_tokens": pa.array(np.diff(bounds)),
                "ids_sha256": [hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows],
                "decoded_sha256": [text_digest(row) for row in rows]})

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary, decode it again, and return the digests."""
    return round_trip_digests(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
