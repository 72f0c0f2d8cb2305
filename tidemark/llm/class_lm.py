"""Class-based bigram language model: words in learned classes, classes predicting classes.

The probability of a word is that of its class after the previous word's class,
times that of the word within its class. Every word that occurs at least
``OWN_CLASS`` times has a class of its own choice. Rarer and unknown words have
too few neighbours for that and take the class of their ending.

Classes come from exchange clustering in two steps. The most frequent words and
the endings move first, one after the other, each to the class where it raises
the likelihood of the corpus most; this works on a table of fixed size. Then all
words choose at once, in rounds: Spark tasks count which classes stand beside
each word, and find the class that explains them best. Rounds end when the
likelihood no longer grows, or after ``CHOICE_ROUNDS``.

Texts are stored once as numbers of words, from which all counts and the scores
are taken. Each task holds some 20 bytes per word with a class of its own. The
counts of rarer words come by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import SPACES, flat_bytes, hash_spans, owner_of, spans_of, text_blocks
from tidemark.llm.tables import read_table, stored
from tidemark.session import ship_code

OWN_CLASS = 5
# Words that move one after the other before all words choose together.
FIRST_WORDS = 1200
ENDINGS = 300
CLASSES = 48
EXCHANGE_ROUNDS = 12
CHOICE_ROUNDS = 4
# Words whose class one task chooses, and tokens whose neighbours are counted at a time.
SPAN = 4096
CHUNK = 1 << 21

END = np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def token_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end token after each text, their ending groups, and each text's first token."""
    data, bounds = flat_bytes(texts)
    data = _LOWER[data]
    starts, ends = spans_of(~SPACES[data], bounds)
    owners = owner_of(starts, bounds)
    count = len(bounds) - 1
    first = np.searchsorted(owners, np.arange(count + 1)) + np.arange(count + 1)
    tokens = np.full(len(starts) + count, END, dtype=np.uint64)
    endings = np.zeros(len(tokens), dtype=np.int64)
    places = np.arange(len(starts)) + owners
    tokens[places] = hash_spans(data, starts, ends)
    endings[places] = hash_spans(data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    return tokens, endings, first


@dataclass
class Lexicon:
    """Numbers the words with a class of their own (and the end token), then the endings."""

    words: np.ndarray  # sorted hashes
    endings: np.ndarray  # of these words
    counts: np.ndarray  # of these words, then of the rarer words of each ending together
    ending_types: np.ndarray  # how many rarer words each ending has

    def __len__(self) -> int:
        return len(self.words) + ENDINGS

    @property
    def end(self) -> int:
        return int(np.searchsorted(self.words, END))

    def of(self, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
        different, back = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, different), len(self.words) - 1)
        at = np.where(self.words[at] == different, at, -1)[back]
        return np.where(at >= 0, at, len(self.words) + endings)

    @classmethod
    def read(cls, words: DataFrame) -> Lexicon:
        own = (F.col("n") >= OWN_CLASS) | (F.col("word") == int(END))
        rows = words.where(own).select("word", "ending", "n").toArrow()
        hashes, endings, counts = (np.asarray(rows[name]).astype(np.int64) for name in ("word", "ending", "n"))
        hashes = hashes.view(np.uint64)
        if END not in hashes:
            hashes, endings, counts = np.append(hashes, END), np.append(endings, 0), np.append(counts, 0)
        order = np.argsort(hashes)
        rarer = words.where(~own).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toArrow()
        tokens, types = np.zeros(ENDINGS, dtype=np.int64), np.zeros(ENDINGS, dtype=np.int64)
        tokens[np.asarray(rarer["ending"])] = np.asarray(rarer["n"])
        types[np.asarray(rarer["ending"])] = np.asarray(rarer["types"])
        return cls(hashes[order], endings[order], np.concatenate([counts[order], tokens]), types)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` for every distinct token of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens, endings, _ = token_sequence(block.column("text"))
            words, at, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "ending": endings[at], "n": n})

    counted = texts.select("text").mapInArrow(count, "word long, ending long, n long")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def number_words(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The documents with the numbers of their tokens (32 bits each), and the hashes of those without a class of their own."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            tokens, endings, first = token_sequence(block.column("text"))
            numbers = shared.value.of(tokens, endings)
            rare = numbers >= len(shared.value.words)
            data = numbers.astype(np.int32).tobytes()
            bounds = np.concatenate([[0], np.cumsum(rare)])[first]
            yield pa.record_batch({
                "doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
                "numbers": pa.array([data[4 * a:4 * b] for a, b in zip(first[:-1], first[1:])], type=pa.binary()),
                "rare": pa.ListArray.from_arrays(pa.array(bounds, type=pa.int32()), pa.array(tokens[rare].view(np.int64)))})

    return docs.mapInArrow(number, "doc_id long, held_out boolean, numbers binary, rare array<long>")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Token numbers of whole texts in a row, about ``CHUNK`` at a time."""
    parts, size = [], 0
    for batch in batches:
        for text in batch.column("numbers"):
            parts.append(text.as_py())
            size += len(parts[-1]) // 4
            if size >= CHUNK:
                yield np.frombuffer(b"".join(parts), dtype=np.int32)
                parts, size = [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), dtype=np.int32)


def count_neighbours(numbered: DataFrame, kinds: np.ndarray, size: int, end: int) -> np.ndarray:
    """How often each kind of word follows each other one; texts begin after an end token."""
    shared = numbered.sparkSession.sparkContext.broadcast(kinds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in _chunks(batches):
            kind = shared.value[np.append(end, numbers)].astype(np.int64)
            n = np.bincount(kind[:-1] * size + kind[1:], minlength=size * size)
            pairs = np.flatnonzero(n)
            yield pa.record_batch({"pair": pairs, "n": n[pairs]})

    rows = numbered.select("numbers").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[np.asarray(rows["pair"])] = np.asarray(rows["n"])
    return counts.reshape(size, size)


def exchange_classes(counts: np.ndarray, classes: int = CLASSES, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """The class of each unit, by moving one unit after the other to its best class.

    The likelihood depends on the class counts alone, as sums of n log n; a move
    changes one row and one column of them.
    """
    size = len(counts)
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    member = np.empty(size, dtype=np.int64)
    member[order] = np.arange(size) % classes

    def gain(old: np.ndarray, more: np.ndarray) -> np.ndarray:
        new = old + more
        return new * np.log(np.maximum(new, 1)) - old * np.log(np.maximum(old, 1))

    table = np.zeros((classes, classes))
    np.add.at(table, (member[:, None], member[None, :]), counts)
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for unit in order:
            own = counts[unit, unit]
            follows = np.bincount(member, weights=counts[unit], minlength=classes)
            leads = np.bincount(member, weights=counts[:, unit], minlength=classes)
            home = member[unit]
            follows[home] -= own
            leads[home] -= own
            table[home] -= follows
            table[:, home] -= leads
            table[home, home] -= own
            rows, columns = gain(table, follows[None, :]), gain(table, leads[:, None])
            change = rows.sum(axis=1) - rows[diagonal, diagonal] + columns.sum(axis=0) - columns[diagonal, diagonal]
            change += gain(table[diagonal, diagonal], follows + leads + own)
            change -= gain(table.sum(axis=1), np.full(classes, follows.sum() + own))
            change -= gain(table.sum(axis=0), np.full(classes, leads.sum() + own))
            best = int(np.argmax(change))
            if change[best] <= change[home] + 1e-9:
                best = home
            moved += best != home
            member[unit] = best
            table[best] += follows
            table[:, best] += leads
            table[best, best] += own
        if not moved:
            break
    return member


def follow_logs(table: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each class after each other one."""
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    return np.log((table + CLASSES * share[None, :]) / (table.sum(axis=1, keepdims=True) + CLASSES))


def likelihood(table: np.ndarray) -> float:
    """The part of the corpus' log likelihood that depends on the classes."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum())
               for sign, x in ((1, table), (-1, table.sum(axis=0)), (-1, table.sum(axis=1))))


def _packed(values: np.ndarray) -> bytes:
    """Small numbers byte by byte, so that the many zero bytes stand together and compress well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<i4").reshape(-1)


def choose_classes(numbered: DataFrame, member: np.ndarray, table: np.ndarray, end: int) -> np.ndarray:
    """The class of each word that explains the classes beside it best, all others staying as they are."""
    shared = numbered.sparkSession.sparkContext.broadcast(member)
    follow, size = follow_logs(table), np.log(table.sum(axis=0) + 1)
    width = 2 * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers in _chunks(batches):
            numbers = np.append(end, numbers)
            kinds, words = shared.value[numbers].astype(np.int64), numbers * width
            keys, n = np.unique(np.concatenate([words[:-1] + kinds[1:], words[1:] + CLASSES + kinds[:-1]]), return_counts=True)
            spans = np.arange(keys[0] // (SPAN * width), keys[-1] // (SPAN * width) + 1)
            cuts = np.searchsorted(keys, np.append(spans, spans[-1] + 1) * SPAN * width)
            parts = [(span, a, b) for span, a, b in zip(spans, cuts[:-1], cuts[1:]) if a < b]
            yield pa.record_batch({
                "span": pa.array([span for span, _, _ in parts], type=pa.int64()),
                "keys": [_packed(np.diff(keys[a:b], prepend=span * SPAN * width)) for span, a, b in parts],
                "n": [_packed(n[a:b]) for _, a, b in parts]})

    def choose(group: pa.Table) -> pa.Table:
        beside = np.zeros(SPAN * width)
        for keys, n in zip(group.column("keys"), group.column("n")):
            beside[np.cumsum(_unpacked(keys.as_py()))] += _unpacked(n.as_py())
        after, before = np.split(beside.reshape(SPAN, width), 2, axis=1)
        fit = after @ follow.T + before @ follow - before.sum(axis=1, keepdims=True) * size
        best = np.where(before.any(axis=1), fit.argmax(axis=1), 255).astype(np.uint8)
        return pa.table({"span": group.column("span")[:1], "best": [best.tobytes()]})

    rows = (numbered.select("numbers").mapInArrow(count, "span long, keys binary, n binary")
            .groupBy("span").applyInArrow(choose, "span long, best binary").toArrow())
    chosen = np.full(-(-len(member) // SPAN) * SPAN, 255, dtype=np.uint8)
    for span, best in zip(rows["span"].to_pylist(), rows["best"].to_pylist()):
        chosen[span * SPAN:(span + 1) * SPAN] = np.frombuffer(best, dtype=np.uint8)
    chosen = chosen[:len(member)]
    return np.where(chosen < 255, chosen, member)


def learn_classes(numbered: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word and ending, and how often the classes follow each other."""
    known = len(lexicon.words)
    first = np.argsort(-lexicon.counts[:known], kind="stable")[:FIRST_WORDS]
    first = np.union1d(first, [lexicon.end])
    units = np.concatenate([lexicon.endings, np.arange(ENDINGS)]) + len(first)
    units[first] = np.arange(len(first))
    start = exchange_classes(count_neighbours(numbered, units.astype(np.int16), len(first) + ENDINGS, lexicon.end))
    member = start[units].astype(np.uint8)
    table = count_neighbours(numbered, member, CLASSES, lexicon.end)
    for _ in range(CHOICE_ROUNDS):
        chosen = choose_classes(numbered, member, table, lexicon.end)
        counts = count_neighbours(numbered, chosen, CLASSES, lexicon.end)
        if likelihood(counts) <= likelihood(table):
            break
        member, table = chosen, counts
    return member, table


@dataclass
class ClassModel:
    """Log10 probabilities of classes and words."""

    member: np.ndarray
    follow: np.ndarray  # class after class
    emit: np.ndarray  # word within its class; for endings, the share of one count of a word
    logs: np.ndarray  # log10(count + 1) of words with a class of their own, 0 for endings
    known: int  # how many numbers stand for words
    end: int
    base: float  # log10 of all counts in the base score

    @classmethod
    def build(cls, lexicon: Lexicon, member: np.ndarray, table: np.ndarray) -> ClassModel:
        known, counts = len(lexicon.words), lexicon.counts
        seen = counts + 0.5
        emit = np.log10(seen / np.bincount(member, weights=seen, minlength=CLASSES)[member])
        # Within an ending, a word has one more than its count, and one type stands for all unknown words.
        emit[known:] -= np.log10(counts[known:] + lexicon.ending_types + 1)
        logs = np.concatenate([np.log10(counts[:known] + 1.0), np.zeros(ENDINGS)])
        types = int((counts[:known] > 0).sum() + lexicon.ending_types.sum())
        return cls(member, follow_logs(table) / np.log(10), emit, logs, known, lexicon.end,
                   float(np.log10(counts.sum() + types + 1)))

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Sums for each text of token numbers, still without the counts of words that share a class by ending."""
        parts = texts.to_pylist()
        sizes = np.array([len(part) // 4 for part in parts])
        numbers = np.frombuffer(b"".join(parts), dtype=np.int32)
        owners = np.repeat(np.arange(len(parts)), sizes)
        kinds = self.member[numbers]
        model = self.follow[np.append(self.member[self.end], kinds[:-1]), kinds] + self.emit[numbers]
        found = (numbers < self.known) & (self.logs[numbers] > 0)
        return {"n_tokens": sizes, "n_known": np.bincount(owners[found], minlength=len(parts)),
                "base_score": np.bincount(owners, weights=self.logs[numbers] - self.base, minlength=len(parts)),
                "score": np.bincount(owners, weights=model, minlength=len(parts))}


def class_scores(docs: DataFrame, held_out: str) -> DataFrame:
    """Score all documents with a model of those for which the SQL condition ``held_out`` isn't true.

    Words are lower-cased runs of signs other than white space, and each text
    ends with an end token; null and empty texts are that token alone. The base
    score is that of single words with one added count. Unknown words share one
    type per ending in the model, and one in the base score. Without training
    texts all words are unknown. Repeated rows are scored (and counted) each time.
    """
    session = docs.sparkSession
    ship_code(session)
    marked = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    words = stored(count_words(marked.where("not held_out")), "class_lm")
    lexicon = Lexicon.read(words)
    numbered = stored(number_words(marked, lexicon).withColumn("row", F.monotonically_increasing_id()), "class_lm")
    model = ClassModel.build(lexicon, *learn_classes(numbered.where("not held_out"), lexicon))
    shared = session.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                block = batch.slice(at, 500)
                yield pa.record_batch({**{name: block.column(name) for name in ("row", "doc_id", "held_out")},
                                       **shared.value.score(block.column("numbers"))})

    scored = numbered.select("row", "doc_id", "held_out", "numbers").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    rare = (numbered.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < OWN_CLASS), "word")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(lexicon.counts.sum())).cast("long").alias("train_tokens"), (F.col("base_score") + logs).alias("base_score"),
        (F.col("score") + logs).alias("score"))


def class_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; one in seven is held out of the training, by a checksum of its id."""
    return class_scores(read_table(spark, sf_dir, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")
