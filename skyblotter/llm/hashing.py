"""Vectorised hashing of words and word windows over Arrow text columns.

All hashes are polynomials modulo 2**64 followed by a mixing step. They depend on the bytes
alone, so every executor and every rerun gets the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
PIECE_BYTES = 1 << 18
SLICE_BYTES = 1 << 21

# Words are what stands between these six ASCII characters: space and \t \n \v \f \r.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# With ``split_marks``, words also end between a letter or digit (1) and one of these marks (2).
MARK_SIDE = np.zeros(256, np.uint8)
MARK_SIDE[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
MARK_SIDE[list(b".,;:!?*#$%&")] = 2


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < size; base is odd, so the inverse exists."""
    up, down = _powers.get(base, (np.empty(0, np.uint64),) * 2)
    if len(up) < size:
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            factors = np.full(max(size, PIECE_BYTES + 1), b, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        up, down = _powers[base] = (tables[0], tables[1])
    return up[:size], down[:size]


@dataclass
class Words:
    """Words of a slice of texts: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray  # the bytes of all texts
    text_at: np.ndarray  # byte offsets of the texts, one more than there are texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(texts) else np.empty(0, np.uint8)
    return raw, (offsets - offsets[0] if len(texts) else np.zeros(1, np.int64))


def hash_words(texts: pa.Array, fold_case: bool = False, split_marks: bool = False) -> Words:
    """Find and hash the words of every text; ``fold_case`` reads A-Z as a-z."""
    data, text_at = text_bytes(texts)
    gap = np.ones(len(data) + 2, bool)  # one more gap before and after
    gap[1:-1] = IS_SPACE[data]
    begins = ~gap[1:-1] & gap[:-2]
    inner = text_at[1:-1][text_at[1:-1] < len(data)]
    begins[inner] = ~gap[1:-1][inner]  # a text's first letter starts a word, whatever stands before it
    finishes = ~gap[1:-1] & gap[2:]
    inner = text_at[1:-1][text_at[1:-1] > 0] - 1
    finishes[inner] = ~gap[1:-1][inner]
    if split_marks and len(data):
        side = MARK_SIDE[data]
        cut = np.flatnonzero((side[:-1] | side[1:]) == 3)
        begins[cut + 1] = finishes[cut] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    hashes, values = np.empty(len(starts), np.uint64), _byte_values(fold_case)
    done = 0
    while done < len(starts):  # pieces keep the power tables small
        at = starts[done]
        until = max(done + 1, int(np.searchsorted(ends, at + PIECE_BYTES, "right")))
        size = int(ends[until - 1] - at)
        up, down = _power_tables(BYTE_BASE, size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[at : at + size]] * up[:size], out=sums[1:])
        a, b = starts[done:until] - at, ends[done:until] - at
        hashes[done:until] = (sums[b] - sums[a]) * down[a]
        done = until
    return Words(data, text_at, starts, ends, mix(hashes), np.searchsorted(starts, text_at))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (as word numbers) and hashes of all windows of ``size`` words inside one text."""
    n = len(words.hashes)
    if n < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    out = np.empty(n - size + 1, np.uint64)
    up, down = _power_tables(WORD_BASE, min(n, PIECE_BYTES) + 1)
    step = PIECE_BYTES - size
    for at in range(0, len(out), step):
        part = words.hashes[at : at + step + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        k = len(part) - size + 1
        out[at : at + k] = (sums[size:] - sums[:k]) * down[:k]
    inside = np.zeros(n + 1, np.int64)  # +1 where a text's windows begin, -1 where they end
    full = words.counts >= size
    np.add.at(inside, words.first[:-1][full], 1)
    np.add.at(inside, words.first[1:][full] - size + 1, -1)
    at = np.flatnonzero(np.cumsum(inside)[: len(out)])
    return at, mix(out[at])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``SLICE_BYTES`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            until = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, until - at)
            at = until
