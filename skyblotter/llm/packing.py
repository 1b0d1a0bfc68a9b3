"""Pack tokenized documents into as few fixed-length sequences as possible.

The packing is planned on the histogram of piece lengths, which has at most ``capacity``
entries however large the corpus is. Pieces are then numbered within their length, and a
piece's number tells its sequence and its offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyblotter.llm.columns import id_and_text
from skyblotter.llm.hashing import text_slices
from skyblotter.llm.tokens import tokenizer_file, word_encoder
from skyblotter.session import checkpointed

CAPACITY = 2048
SALTS = 256
PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
PLAN = "length int, from_number long, until_number long, copies int, sequence long, place int"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` and cut what is longer than ``capacity``.

    Every document ends with ``end_id``; a null or empty text consists of it alone. Returns
    each piece's number, start and length in tokens and the CRC-32 of its ids as
    little-endian 32-bit numbers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches):
            ids, first = encoder.encode(batch.column("text"))
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return id_and_text(docs).mapInArrow(pieces, PIECES)


def _exact_filling(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three available lengths that sum to ``gap``, long ones first."""
    if gap and left[gap]:
        return (gap,)
    there = left > 0

    def pair(total: int) -> tuple[int, int] | None:
        small = np.arange(1, total // 2 + 1)
        found = small[there[small] & there[total - small]]
        if len(found) and 2 * found[-1] == total and left[found[-1]] < 2:
            found = found[:-1]
        return (int(total - found[0]), int(found[0])) if len(found) else None

    if two := pair(gap):
        return two
    sums = np.convolve(there[: gap + 1], there[: gap + 1])[: gap + 1] > 0  # the index of pair sums
    for third in np.flatnonzero(there[:gap] & sums[gap:0:-1])[::-1].tolist():
        left[third] -= 1
        two = pair(gap - third)
        left[third] += 1
        if two and (two[0] != third != two[1] or left[third] > 1 + (two == (third, third))):
            return (third, *two)
    return None


def plan_packing(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for so many pieces of each length.

    First the longest pieces are completed with one, two or three others that exactly fill
    the gap, as often as the counts allow. What is left goes, longest first, where it leaves
    the smallest gap. A row (length, a, b, copies, sequence, place) puts pieces number a to
    b - 1 of that length into consecutive sequences, ``copies`` in each, from ``place`` on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        left[length] = n
    total, rows, sequences = left.copy(), [], 0

    def put(length: int, n: int, copies: int, sequence: int, place: int) -> None:
        number = int(total[length] - left[length])
        rows.append((length, number, number + n * copies, copies, sequence, place))
        left[length] -= n * copies

    if left[capacity]:
        n = int(left[capacity])
        put(capacity, n, 1, 0, 0)
        sequences = n
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            filling = _exact_filling(left, capacity - length)
            left[length] += 1
            if filling is None:
                break
            parts = (length, *filling)
            n = min(int(left[x]) // parts.count(x) for x in parts)
            place = 0
            for x in parts:
                put(x, n, 1, sequences, place)
                place += x
            sequences += n
    open_by_gap: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, how many)
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                gap, first, there = capacity, sequences, -(-int(left[length]) // (capacity // length))
                sequences += there
            else:
                first, there = open_by_gap[gap].pop()
                if not open_by_gap[gap]:
                    del open_by_gap[gap]
            copies = min(gap // length, int(left[length]))
            n = min(there, int(left[length]) // copies)
            put(length, n, copies, first, capacity - gap)
            if gap > copies * length:
                open_by_gap.setdefault(gap - copies * length, []).append((first, n))
            if there > n:
                if gap == capacity and first + there == sequences:
                    sequences -= there - n  # not begun yet
                else:
                    open_by_gap.setdefault(gap, []).append((first + n, there - n))
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``, ...).

    Pieces of one length are numbered in ``SALTS`` groups, so that a length shared by a large
    part of all documents is not numbered by a single task. An empty input gives no rows.
    """
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int"))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(plan_packing(histogram, capacity), PLAN)
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    numbered = (
        salted.withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(bases), ["length", "salt"])  # capacity * SALTS rows at most
        .withColumn("number", F.col("number") + F.col("base"))
    )
    nth = F.col("number") - F.col("from_number")
    return (
        numbered.join(F.broadcast(plan), "length")  # a few rows for each length
        .where((F.col("number") >= F.col("from_number")) & (F.col("number") < F.col("until_number")))
        .withColumn("sequence_id", F.expr("sequence + (number - from_number) div copies"))
        .withColumn("offset", F.col("place") + nth % F.col("copies") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequence and offset of every piece of every document, in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = checkpointed(token_pieces(docs, tokenizer_file()))
    return pack(pieces).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id",
        F.col("offset").cast("long").alias("offset"),
    )
