"""Language of each word and text by a linear-chain conditional random field.

Every word gets scores for all languages from its beginning, its ending, letter
groups inside it, and itself as an entry of a hashed lexicon. Learned transition
scores say how likely the language changes between two words. Forward-backward
turns both into the probability of each language for each word, so a foreign
passage in a text is labelled as such. A text's language is the one with the
highest mean probability over its words with letters.

The field is fitted on a bounded sample: up to ``SAMPLE_TEXTS`` labelled texts
per language and ``SAMPLE_WORDS`` neighbouring words of each, put one after the
other so that languages change in the training sequences too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import BLOCK_BYTES, SPACES, flat_bytes, hash_spans, owner_of, spans_of, text_blocks
from tidemark.llm.pretokens import LETTER, byte_classes
from tidemark.llm.tables import read_table
from tidemark.session import ship_code

SAMPLE_TEXTS = 300
SAMPLE_WORDS = 100
BUCKETS = 1 << 15
SEQUENCE = 100
SEGMENT = 64
# Scores of words and languages that the fit works on at a time.
FIT_SCORES = 1 << 21
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words (one row each), the first word of each text, and which words have a letter."""
    raw, bounds = flat_bytes(texts)
    starts, ends = spans_of(~SPACES[raw], bounds)
    data = _LOWER[raw]
    spans = [(starts, ends)]
    spans += [(starts, np.minimum(ends, starts + k)) for k in (2, 3)]
    spans += [(np.maximum(starts, ends - k), ends) for k in (2, 3, 4)]
    spans += [(np.minimum(starts + k, ends), np.minimum(starts + k + 3, ends)) for k in (1, 2, 3)]
    features = np.stack([(hash_spans(data, a, b) + np.uint64(7919 * kind)) % np.uint64(BUCKETS)
                         for kind, (a, b) in enumerate(spans)], axis=1).astype(np.int32)
    letters = np.concatenate([[0], np.cumsum(byte_classes(raw) == LETTER)])
    first = np.searchsorted(owner_of(starts, bounds), np.arange(len(bounds)))
    return features, first, letters[ends] > letters[starts]


def _scaled(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


@dataclass
class LanguageField:
    """Weights of a fitted field."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray

    def _likelihoods(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(axis=1)
        return np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12

    def probabilities(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each language for each word, exact for texts of any length.

        Texts are cut into segments that all advance together. What a segment
        does to the messages that pass through it is one small matrix, so the
        messages at all segment bounds come first, and then those inside.
        """
        count, size = len(features), len(self.languages)
        word = self._likelihoods(features)
        step = np.exp(self.change - self.change.max())
        pieces = -(-np.diff(first) // SEGMENT)
        begin = np.concatenate([[0], np.cumsum(pieces)])
        number = np.arange(begin[-1]) - np.repeat(begin[:-1], pieces)
        place = np.repeat(first[:-1], pieces) + number * SEGMENT
        length = np.minimum(np.repeat(first[1:], pieces) - place, SEGMENT)
        at = np.minimum(place[:, None] + np.arange(SEGMENT), max(count - 1, 0))
        live = np.arange(SEGMENT) < length[:, None]
        through = np.broadcast_to(np.eye(size), (len(place), size, size)).copy()
        for k in range(SEGMENT):
            new = (through @ step) * word[at[:, k]][:, None, :]
            new /= new.sum(axis=(1, 2), keepdims=True)
            through = np.where(live[:, k, None, None], new, through)
        before, after = np.full((len(place), size), 1 / size), np.full((len(place), size), 1 / size)
        by_number = np.argsort(number, kind="stable")
        edges = np.searchsorted(number[by_number], np.arange((number.max() if len(number) else 0) + 2))
        groups = [by_number[a:b] for a, b in zip(edges[:-1], edges[1:])]
        for group in groups[1:]:
            before[group] = _scaled(np.einsum("si,sij->sj", before[group - 1], through[group - 1]))
        for group in groups[:0:-1]:
            after[group - 1] = _scaled(np.einsum("sij,sj->si", through[group], after[group]))
        forward = np.empty((len(place), SEGMENT, size))
        message = before
        for k in range(SEGMENT):
            message = np.where(live[:, k, None], _scaled((message @ step) * word[at[:, k]]), message)
            forward[:, k] = message
        message, found = after, np.empty((count, size))
        for k in range(SEGMENT - 1, -1, -1):
            here = live[:, k]
            found[at[here, k]] = _scaled(forward[here, k] * message[here])
            message = np.where(here[:, None], _scaled((message * word[at[:, k]]) @ step.T), message)
        return found


def fit(languages: list[str], features: np.ndarray, labels: np.ndarray, rounds: int = 60) -> LanguageField:
    """Maximum likelihood with a small penalty, by Adam steps over all training sequences."""
    size, count = len(languages), len(features) // SEQUENCE * SEQUENCE or len(features)
    shape = (max(count // SEQUENCE, 1), min(count, SEQUENCE))
    features, labels = features[:count], labels[:count].reshape(shape)
    seen = np.zeros((size, size))
    np.add.at(seen, (labels[:, :-1], labels[:, 1:]), 1)
    field = LanguageField(languages, np.zeros((BUCKETS, size)), np.zeros((size, size)))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (field.weights, field.change)]

    def slopes_of(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What some of the sequences add to the slopes of weights and changes."""
        shape = labels.shape
        word = field._likelihoods(features).reshape(*shape, size)
        step = np.exp(field.change - field.change.max())
        forward, backward = np.empty_like(word), np.full_like(word, 1 / size)
        forward[:, 0] = _scaled(word[:, 0])
        for k in range(1, shape[1]):
            forward[:, k] = _scaled((forward[:, k - 1] @ step) * word[:, k])
        for k in range(shape[1] - 2, -1, -1):
            backward[:, k] = _scaled((backward[:, k + 1] * word[:, k + 1]) @ step.T)
        error = _scaled(forward * backward).reshape(-1, size)
        error[np.arange(len(error)), labels.reshape(-1)] -= 1
        left, right = forward[:, :-1].reshape(-1, size), (word * backward)[:, 1:].reshape(-1, size)
        left = left / ((left @ step) * right).sum(axis=1, keepdims=True)
        flat = features.reshape(-1)
        return (np.stack([np.bincount(flat, weights=np.repeat(error[:, k], features.shape[1]), minlength=BUCKETS)
                          for k in range(size)], axis=1), step * (left.T @ right))

    some = max(FIT_SCORES // (shape[1] * size), 1) if count else 1
    for turn in range(1, rounds + 1):
        slopes = [0.1 * field.weights, 0.1 * field.change - seen]
        for at in range(0, shape[0], some):
            for slope, more in zip(slopes, slopes_of(features[at * shape[1]:(at + some) * shape[1]], labels[at:at + some])):
                slope += more
        for values, slope, (mean, square) in zip((field.weights, field.change), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            values -= 0.1 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return field


def train(docs: DataFrame) -> LanguageField | None:
    """A field for the languages of the labelled texts (None: there are no words to learn from)."""
    ship_code(docs.sparkSession)
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("draw"))
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    languages = sorted(row["lang"] for row in sizes)
    # A hash draws about twice the texts needed, and the lowest hashes of these are taken.
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, 2 * SAMPLE_TEXTS / row["count"]))])
    drawn = labelled.where(F.pmod("draw", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = drawn.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            features, first, _ = word_features(block.column("text"))
            runs = []
            for begin, end, draw in zip(first[:-1], first[1:], np.asarray(block.column("draw"))):
                begin += draw % max(end - begin - SAMPLE_WORDS + 1, 1)
                runs.append(features[begin:min(end, begin + SAMPLE_WORDS)].astype(np.int32).tobytes())
            yield pa.record_batch({"lang": block.column("lang"), "draw": block.column("draw"), "features": runs})

    rows = sample.select("lang", "draw", "text").mapInArrow(words, "lang string, draw long, features binary").collect()
    rows.sort(key=lambda row: (row["draw"] * 0x9E3779B97F4A7C15 % 2 ** 64, row["lang"]))
    runs = [np.frombuffer(row["features"], dtype=np.int32).reshape(-1, 9) for row in rows]
    labels = [np.full(len(run), languages.index(row["lang"])) for run, row in zip(runs, rows)]
    features = np.concatenate(runs)
    return fit(languages, features, np.concatenate(labels)) if len(features) else None


def predict_languages(docs: DataFrame, held_out: str) -> DataFrame:
    """The language of every text, learned from those for which the SQL condition ``held_out`` isn't true.

    ``score`` is the mean probability of the language over the words with
    letters. A text that is null, empty or without letters is ``und`` with score
    0, as are all texts if there is nothing to learn from. Only texts are used to
    predict; repeated rows get equal results.
    """
    session = docs.sparkSession
    marked = docs.select("doc_id", "text", "lang", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    shared = session.sparkContext.broadcast(train(marked.where("not held_out")))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = np.array([*(field.languages if field else []), UNKNOWN], dtype=object)
        # Each word has a score per language, so blocks are smaller when there are many.
        for block in text_blocks(batches, block_bytes=BLOCK_BYTES * 16 // max(len(names), 16)):
            best, score = np.full(block.num_rows, -1), np.zeros(block.num_rows)
            if field:
                features, first, lettered = word_features(block.column("text"))
                chances = field.probabilities(features, first) * lettered[:, None]
                sums = np.concatenate([np.zeros((1, len(names) - 1)), np.cumsum(chances, axis=0)])
                number = np.concatenate([[0], np.cumsum(lettered)])
                words = number[first[1:]] - number[first[:-1]]
                means = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(words, 1)[:, None]
                best = np.where(words > 0, means.argmax(axis=1), -1)
                score = np.where(words > 0, np.clip(means.max(axis=1), 0, 1), 0)
            yield pa.record_batch({"doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
                                   "lang_pred": pa.array(names[best], type=pa.string()), "score": score})

    return marked.select("doc_id", "text", "held_out").mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")


def label_words(field: LanguageField, text: str) -> list[str]:
    """The most likely language of each word of one text."""
    features, first, _ = word_features(pa.array([text]))
    return [field.languages[k] for k in field.probabilities(features, first).argmax(axis=1)]


def predict_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents; one in four is held out of the training, by a checksum of its id."""
    return predict_languages(read_table(spark, sf_dir, "documents"), "crc32(cast(doc_id as string)) % 4 = 2")
