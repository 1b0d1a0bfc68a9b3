"""Rearrange documents so that a model learns to fill in a missing middle.

A document becomes pieces: parts of buffers that never change, one with its text and one with
the markers. Cutting splits a piece, and an arrangement is a permutation of pieces. So no text
is copied until the result is written, and digests read the pieces one after another. The
inverse permutation gives the document back.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyblotter.llm.columns import id_and_text
from skyblotter.llm.hashing import IS_SPACE, text_bytes, text_slices

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SEED = 42
PERCENT = 50  # of documents that are rearranged,
SUFFIX_FIRST = 80  # and of these, the share whose suffix comes first

PLAIN = "plain"
# Order of prefix, middle, suffix (0 to 2) and their markers (3 to 5, as in MARKERS).
ARRANGEMENTS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """Parts before, between and after places of the buffer; some may be empty."""
        return [Piece(self.buffer, a, b) for a, b in pairwise((self.start, *places, self.end))]


def digest(pieces: Sequence[Piece]) -> str:
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.buffer[piece.start : piece.end])
    return found.hexdigest()


def joined(pieces: Sequence[Piece]) -> str:
    return b"".join(p.buffer[p.start : p.end] for p in pieces).decode()


def marker_pieces(markers: Sequence[str]) -> list[Piece]:
    sizes = np.cumsum([len(m.encode()) for m in markers]).tolist()
    return Piece(memoryview("".join(markers).encode()), 0, sizes[-1]).cut(*sizes[:-1])


def unit_ends(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of each text end in ``data``, and which are the text's own (``first[i]:first[i + 1]``).

    A unit is a word with the white space before it; white space after the last word is one more.
    """
    end = np.zeros(len(data) + 1, bool)
    word = ~IS_SPACE[data]
    end[1:-1] = word[:-1] & ~word[1:]
    filled = np.diff(text_at) > 0
    end[text_at[1:][filled]] = True
    ends = np.flatnonzero(end)
    # An end at the border of two texts belongs to the first.
    return ends, np.searchsorted(ends, text_at, "right")


def rearranged(docs: DataFrame, seed: int = SEED, percent: int = PERCENT, suffix_first: int = SUFFIX_FIRST,
               markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Cut every document in prefix, middle and suffix, and put the middle last.

    Cuts fall between words, at places that ``seed`` and ``doc_id`` decide, as they decide which
    documents are rearranged and how. Needs ``doc_id`` and ``text``. Returns ``doc_id``,
    ``n_units``, ``form`` (``plain``, ``psm`` or ``spm``, after the order of the parts),
    ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` and ``output_sha256``. Empty
    texts, null ones and those that contain a marker stay plain. Rows with equal ids are treated
    alike.
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = marker_pieces(markers)
        for batch in text_slices(batches):
            data, text_at = text_bytes(batch.column("text"))
            ends, first = unit_ends(data, text_at)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            buffer, rows = memoryview(data.tobytes()), []
            for i, doc in enumerate(batch.column("doc_id").to_pylist()):
                start, end, n = int(text_at[i]), int(text_at[i + 1]), int(first[i + 1] - first[i])
                one, other, chosen, order = struct.unpack(">4I", hashlib.sha256(b"%d:%d" % (seed, doc)).digest()[:16])
                whole = Piece(buffer, start, end)
                text = bytes(buffer[start:end])
                if not text or chosen % 100 >= percent or any(m.encode() in text for m in markers):
                    rows.append((doc, n, PLAIN, None, None, text.decode(), digest([whole])))
                    continue
                a, b = (int(ends[first[i] + k - 1]) if k else start for k in sorted((one % (n + 1), other % (n + 1))))
                form = "spm" if order % 100 < suffix_first else "psm"
                parts = [*whole.cut(a, b), *signs]
                output = [parts[k] for k in ARRANGEMENTS[form]]
                rows.append((doc, n, form, int(letters[a] - letters[start]), int(letters[b] - letters[a]), joined(output), digest(output)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    return id_and_text(docs).mapInArrow(arrange, (
        "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"))


def restored(outputs: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """The documents behind rearranged ones, from ``output`` and ``form`` alone.

    Keeps all columns and adds ``restored_text`` and ``restored_sha256``.
    """
    names = outputs.columns

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "output"):
            texts, digests = [], []
            for output, form in zip(batch.column("output").to_pylist(), batch.column("form").to_pylist()):
                data = output.encode()
                parts = [Piece(memoryview(data), 0, len(data))]
                if form != PLAIN:
                    order = ARRANGEMENTS[form]
                    signs = [markers[k - 3].encode() for k in order[::2]]
                    begins = [data.index(s) for s in signs]
                    borders = [x for a, s in zip(begins, signs) for x in (a, a + len(s))]
                    arranged = parts[0].cut(*borders[1:])
                    parts = [arranged[order.index(k)] for k in range(3)]
                texts.append(joined(parts))
                digests.append(digest(parts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array(digests, pa.string())],
                                             names=[*names, "restored_text", "restored_sha256"])

    schema = StructType(list(outputs.schema)).add("restored_text", "string").add("restored_sha256", "string")
    return outputs.mapInArrow(restore, schema)


def documents_with_missing_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Which form each document gets, with digests of the result and of the text restored from it."""
    return restored(rearranged(spark.read.parquet(f"{folder}/documents.parquet"))).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
