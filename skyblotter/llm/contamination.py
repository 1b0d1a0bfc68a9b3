"""Find benchmark items in documents, allowing for a few edits.

A stretch of text within ``k`` edits of an item of ``m`` bytes shares at least
``m - q + 1 - k * q`` of the item's q-grams with it, all on neighbouring diagonals (place in
the document minus place in the item). So shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach this number are aligned with the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.columns import id_and_text
from skyblotter.llm.hashing import text_bytes, text_slices

Q = 12
EDIT_SHARE = 0.06
BLOCK_BYTES = 4 << 20
PLACES = 1 << 20  # pairs of equal q-grams that are looked at together
MATCH = "doc_id long, item_id long, first_byte long, last_byte long, edits int"

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FILTER_BITS = 20


def edit_budget(size: int) -> int:
    """Edits allowed for an item of ``size`` bytes: a share of it, and few enough to leave a common q-gram."""
    return max(0, min(int(size * EDIT_SHARE), (size - Q) // Q))


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all q-grams, each read as two overlapping 8-byte numbers."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    eights = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    n = len(data) - Q + 1
    first = eights[:n] * np.uint64(0x9E3779B97F4A7C15)
    first ^= eights[Q - 8 :][:n] * np.uint64(0xD6E8FEB86659FD93)
    first *= np.uint64(0xFF51AFD7ED558CCD)
    return first


def banded_alignment(item: np.ndarray, text: np.ndarray, low: int, high: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text``, and where the stretch ends.

    Only diagonals from ``low`` to ``high`` are followed. The stretch may start on any of
    them, or at the text's first byte only if ``anchored``.
    """
    diagonal = np.arange(low, high + 1)
    steps, far = np.arange(len(diagonal)), len(item) + len(text) + 1
    cost = np.where((diagonal >= 0) & (diagonal <= len(text)), diagonal if anchored else 0, far)
    padded = np.concatenate([np.full(max(0, -low), -1, np.int16), text, np.full(len(item) + high + 1, -1, np.int16)])
    shift = max(0, -low) + low
    for i, letter in enumerate(item.tolist()):
        same = cost + (padded[shift + i : shift + i + len(diagonal)] != letter)
        same[:-1] = np.minimum(same[:-1], cost[1:] + 1)
        column = diagonal + i + 1
        same[(column < 0) | (column > len(text))] = far
        cost = np.minimum.accumulate(same - steps) + steps
        cost[(column < 0) | (column > len(text))] = far
    best = int(cost.argmin())
    return int(cost[best]), int(diagonal[best]) + len(item)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``keys`` with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.lexsort(keys.T)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
    return keys[new], np.add.reduceat(counts[order], new)


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        items = [(i, LOWER[np.frombuffer(t.encode(), np.uint8)]) for i, t in zip(ids, texts)]
        self.ids, self.items = [i for i, _ in items], [t for _, t in items]
        self.sizes = np.array([len(t) for t in self.items])
        self.edits = np.array([edit_budget(n) for n in self.sizes.tolist()])
        self.needed = self.sizes - Q + 1 - self.edits * Q
        grams = [_grams(t) for t in self.items]
        item, place = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], item[order], place[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[grams >> np.uint64(64 - FILTER_BITS)] = True

    def _counted(self, at: np.ndarray, first: np.ndarray, n: np.ndarray, text_at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """How many q-grams text, item and band share, given places in the texts and their ``n`` entries from ``first`` on.

        Any edits + 1 neighbouring diagonals lie within one of the overlapping bands of the two rows.
        """
        entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, item = np.repeat(at, n), self.item[entry]
        text = np.searchsorted(text_at, at, "right") - 1
        inside = at + Q <= text_at[text + 1]
        at, item, text, entry = at[inside], item[inside], text[inside], entry[inside]
        diagonal = at - self.place[entry] + int(self.sizes.max())
        width = self.edits[item] + 1
        for half in (0, 1):
            keys = np.stack([text, item, (diagonal + half * width) // (2 * width)], 1)
            yield _summed(keys, np.ones(len(keys), np.int64))

    def matches(self, data: np.ndarray, text_at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first and last byte in the text, and edits, for each item in each text."""
        data = LOWER[data]
        hashes = _grams(data)
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        first, last = (np.searchsorted(self.grams, hashes[at], side) for side in ("left", "right"))
        found = last > first
        at, first, n = at[found], first[found], (last - first)[found]
        shared = ([], [])  # regions and their shared q-grams, for each of two rows of bands
        parts = np.cumsum(n) // PLACES
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(parts)) + 1):  # a repetitive text has very many
            for found, counted in zip(shared, self._counted(at[part], first[part], n[part], text_at)):
                found.append(counted)
        regions = set()
        for half, found in enumerate(shared):
            keys, counts = _summed(*(np.concatenate(x) for x in zip(*found)))
            for t, i, b in keys[counts >= self.needed[keys[:, 1]]].tolist():
                regions.add((t, i, (2 * b - half) * int(self.edits[i] + 1) - int(self.sizes.max())))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, low in sorted(regions):
            item, edits = self.items[i], int(self.edits[i])
            if (t, i) in best and not best[t, i][0]:
                continue
            start = max(int(text_at[t]), low - edits)
            stretch = data[start : min(int(text_at[t + 1]), low + 3 * edits + 2 + len(item))]
            if (same := stretch.tobytes().find(item.tobytes())) >= 0:  # no need to align
                begin = start + same - int(text_at[t])
                best[t, i] = 0, begin, begin + len(item)
                continue
            cost, end = banded_alignment(item, stretch, low - start - edits, low - start + 3 * edits + 1)
            if cost <= edits:
                _, size = banded_alignment(item[::-1], stretch[:end][::-1], -edits, edits, anchored=True)
                begin = start + end - size - int(text_at[t])
                best[t, i] = min(best.get((t, i), (edits + 1, 0, 0)), (cost, begin, begin + size))
        for (t, i), (cost, begin, end) in best.items():
            yield t, i, begin, end, cost


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain a benchmark item (``item_id``, ``text``).

    Returns a row for each document and item: where the closest stretch of the document lies,
    in bytes of its UTF-8 text, and its edits. A-Z and a-z count as equal. Items of fewer than
    ``Q`` bytes, and null ones, identify nothing and are left out. The benchmark goes to the
    tasks in blocks of about ``BLOCK_BYTES``, with one pass over the documents for each.
    """
    items = benchmark.where(F.octet_length("text") >= Q).select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = docs.sparkSession.createDataFrame([], MATCH)
    for k in range(blocks):
        rows = items.where(block == k).distinct().collect()
        if rows:
            found = found.union(_block_matches(docs, ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])))
    return found


def _block_matches(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[t], shared.value.ids[i], *rest) for t, i, *rest in shared.value.matches(*text_bytes(batch.column("text")))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "item_id", "first_byte", "last_byte", "edits"])

    return id_and_text(docs).mapInArrow(match, MATCH)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items and the fewest edits."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_matches(docs, benchmark).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.min("edits").alias("fewest_edits"))
