"""Identify the language of texts with a small convolutional network over bytes.

Filters of several widths run over fixed-length windows of bytes, each filter's maximum in
the window is kept, and a softmax layer weighs the maxima. A filter's response is the sum of
one number for each byte that it spans, looked up for two bytes at once. The network is
trained here with numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.columns import id_and_text
from skyblotter.llm.hashing import text_bytes, text_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_TEXTS = 800  # about so many of each language
SAMPLE_CHARS = 1024
EPOCHS = 4
BATCH = 64
RATE = 0.01
MIN_SCORE = 0.5

LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

# Bytes are told apart as far as 64 classes allow: white space, digits, marks, a-z (with A-Z),
# 32 pairs of continuation bytes, and three kinds of lead bytes.
CLASSES = 64
BYTE_CLASS = np.full(256, 2, np.uint8)
BYTE_CLASS[:33], BYTE_CLASS[48:58] = 0, 1
BYTE_CLASS[97:123] = BYTE_CLASS[65:91] = np.arange(3, 29)
BYTE_CLASS[128:192] = 29 + np.arange(64) % 32
BYTE_CLASS[192:] = 63
BYTE_CLASS[[0xC2, 0xC3]] = 61, 62

# Which bytes of the widest filter each filter spans.
SPAN = (np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)[:, None]


@dataclass
class ByteNetwork:
    languages: list[str]
    taps: np.ndarray  # (widest filter, CLASSES, all filters)
    weights: np.ndarray
    bias: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """Both bytes' part in the responses, for the first and the second pair of bytes."""
        return [(a[:, None] + b).reshape(CLASSES * CLASSES, -1) for a, b in (self.taps[:2], self.taps[2:])]

    @staticmethod
    def responses(windows: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """All filters' responses at all places of all windows."""
        pairs = windows[:, :-1].astype(np.intp) * CLASSES + windows[:, 1:]
        total = tables[0].take(pairs[:, :-2], 0)
        total += tables[1].take(pairs[:, 2:], 0)
        return total

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.weights + self.bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        tables = self.pair_tables()
        parts = [self.responses(windows[i : i + 16], tables).max(1) for i in range(0, len(windows), 16)]
        return self.probabilities(np.concatenate(parts))


def cut_windows(data: np.ndarray, text_at: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of all windows of all texts, with spaces after the end; the text of each window."""
    counts = -(-np.diff(text_at) // size)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    start = text_at[text] + (np.arange(len(text)) - first) * size
    place = start[:, None] + np.arange(size)
    windows = np.zeros(place.shape, np.uint8)
    inside = place < text_at[text + 1][:, None]
    windows[inside] = BYTE_CLASS[data[place[inside]]]
    return windows, text


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS) -> ByteNetwork:
    """Fit the network to labelled texts with Adam; the same texts give the same network."""
    rng, languages = np.random.default_rng(7), sorted(set(labels))
    windows, text = cut_windows(*text_bytes(pa.array(texts, pa.string())))
    target = np.searchsorted(languages, labels)[text]
    filters = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages, (rng.normal(0, 0.1, (max(WIDTHS), CLASSES, filters)) * SPAN).astype(np.float32),
        rng.normal(0, 0.1, (filters, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    parameters = [net.taps, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            batch, step = windows[rows], step + 1
            responses = net.responses(batch, net.pair_tables())
            place = responses.argmax(1)
            pooled = np.take_along_axis(responses, place[:, None], 1)[:, 0]
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (pooled > 0)
            slope = np.zeros_like(net.taps)
            for k in range(max(WIDTHS)):  # only the bytes under the maxima learn
                np.add.at(slope[k], (np.take_along_axis(batch, place + k, 1), np.arange(filters)), back)
            slopes = [slope * SPAN, np.maximum(pooled, 0).T @ error, error.sum(0)]
            for p, (mean, square), own in zip(parameters, moments, slopes):
                mean += 0.1 * (own - mean)
                square += 0.001 * (own * own - square)
                p -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(docs: DataFrame, allowed: Column | bool = True) -> ByteNetwork | None:
    """Train on a sample of the rows of ``docs`` that are ``allowed`` and have ``doc_id``, ``text`` and ``lang``.

    About ``SAMPLE_TEXTS`` texts of each language are taken by the hash of ``doc_id``, and
    ``SAMPLE_CHARS`` characters from anywhere in each. None if there is nothing to learn from.
    """
    known = docs.where(F.lit(True) & allowed & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not counts:
        return None
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col("lang") == row["lang"], min(1.0, SAMPLE_TEXTS / row["n"])).otherwise(share)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    rows = known.where(chance < share).select(
        "doc_id", "lang", F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).collect()
    rows = sorted((r for r in rows if r["text"].strip()), key=lambda r: r["doc_id"])
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document, from all of its text.

    The score is the mean probability over the text's windows. A text that is null or has no
    letters is ``und`` with score 0, and so is every text if there is no network.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, text_at = text_bytes(batch.column("text"))
            letters = np.diff(np.concatenate([[0], np.cumsum(LETTER[data])])[text_at]) > 0
            for i in np.flatnonzero(~letters).tolist():
                letters[i] = any(c.isalpha() for c in data[text_at[i] : text_at[i + 1]].tobytes().decode())
            languages, score = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            if net and len(data):
                windows, text = cut_windows(data, text_at)
                each = net.predict(windows)
                sums = np.stack([np.bincount(text, p, batch.num_rows) for p in each.T], 1)
                sums /= np.maximum(np.bincount(text, minlength=batch.num_rows), 1)[:, None]
                languages[letters] = np.array(net.languages, object)[sums.argmax(1)][letters]
                score[letters] = np.minimum(sums.max(1)[letters], 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
