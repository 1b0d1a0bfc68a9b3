"""Token ids of whole texts from a public tokenizer file, with each distinct word encoded once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from skyblotter.llm.hashing import hash_words

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 1_500_000  # about 30 bytes each


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word-level BPE vocabulary; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordEncoder:
    """Encodes texts for tokenizers that never join characters across white space.

    Such a tokenizer gives a text the concatenated ids of its words, so each distinct word
    is encoded once and its ids are copied to every place. The cache is emptied when it
    holds ``CACHED_WORDS`` words, which bounds a worker's memory.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # A word of a-z needs no normalizing and no splitting, which take most of the time.
        self.letters = Tokenizer(self.tokenizer.model)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.clear()

    def clear(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes of the known words in ascending order,
        self.at = np.empty(0, np.int32)  # where each word's ids start in ids,
        self.sizes = np.empty(0, np.int32)  # and how many they are
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded: list[list[int]] = [[]] * len(words)
        simple = np.fromiter((w.isascii() and w.isalpha() for w in words), bool, len(words))
        for tokenizer, rows in ((self.letters, np.flatnonzero(simple)), (self.tokenizer, np.flatnonzero(~simple))):
            for at in range(0, len(rows), 4096):
                part = rows[at : at + 4096].tolist()
                given = [words[i].lower() if self.lowers and tokenizer is self.letters else words[i] for i in part]
                for i, e in zip(part, tokenizer.encode_batch_fast(given, add_special_tokens=False)):
                    encoded[i] = e.ids
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        place = np.searchsorted(self.known, hashes)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row of every word of the texts among the known words, and where each text's words start."""
        words = hash_words(texts, split_marks=True)
        distinct, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > CACHED_WORDS:
            self.clear()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            raw = words.data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        return np.searchsorted(self.known, distinct)[place], words.first

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        row, first = self._look_up(texts)
        return np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(self.sizes[row], dtype=np.int64)])[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids start in it."""
        row, first = self._look_up(texts)
        sizes = self.sizes[row]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])
        source = np.repeat(self.at[row] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[source], ends[first]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    return WordEncoder(path)
