"""Write token sequences to disk in a random but reproducible training order.

Sequences are numbered without gaps, and a keyed permutation of these numbers gives each its
slot in the global order. Slots are written to shard files with a fixed stride, so a reader
finds slot ``s`` at byte ``s % SHARD * stride`` of file ``s // SHARD``, reads on sequentially
and resumes anywhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.columns import id_and_text, spread
from skyblotter.llm.hashing import mix, text_slices
from skyblotter.llm.tokens import tokenizer_file, word_encoder
from skyblotter.session import checkpointed, storage_root

LENGTH = 512
SHARD = 16_384
KEY = 20240601
ROUNDS = 6
COUNT = pa.schema([("part", pa.int32()), ("pieces", pa.int64())])
PLACE = "doc_id long, piece int, length int, slot long, shard long, path string"


def shuffled_slots(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """A keyed permutation of 0 to ``total`` - 1, applied to some of these numbers.

    A Feistel network permutes the next larger even power of two. Results outside the range
    go through it again until they fall inside, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for k in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key << 8) + k)) & mask)
        out[outside] = (left << half) | right
        outside = out >= np.uint64(total)
    return out.astype(np.int64)


def _trimmed(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each row of 16-bit ids without its filling."""
    ends = np.concatenate([[0], np.cumsum(2 * sizes)]).astype(np.int32)
    own = ids[np.arange(ids.shape[1]) < sizes[:, None]]
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(own)])


def _filled(rows: pa.Array, length: int, end_id: int) -> bytes:
    """The rows one after another, each filled up to the full length."""
    ends = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1]
    own = np.frombuffer(rows.buffers()[2], np.uint8)[ends[0] : ends[-1]].view("<u2")
    ids = np.full((len(rows), length), end_id, "<u2")
    ids[np.arange(length) < np.diff(ends)[:, None] // 2] = own
    return ids.tobytes()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return store, root


def write_training_order(docs: DataFrame, tokenizer: str, folder: str, length: int = LENGTH, shard: int = SHARD,
                         key: int = KEY, end_id: int = 0) -> DataFrame:
    """Tokenize ``doc_id``, ``text``, cut into sequences and write them in training order.

    Every document ends with ``end_id``; a null or empty text consists of it alone. A
    document's last sequence is filled up with ``end_id``. Ids are little-endian 16-bit
    numbers. Returns ``doc_id``, ``piece``, ``length`` (without filling), ``slot``, ``shard`` and
    ``path``.

    A vocabulary with ids beyond 16 bits is refused. The documents are read twice, first to
    count their sequences. So ``docs`` has to be a stored table, whose parts stay the same; if
    one has changed, the job fails. Each task writes a range of neighbouring shards;
    ``spark.sql.shuffle.partitions`` bounds the number of tasks.
    """
    docs = id_and_text(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        pieces = sum(int((encoder.count(b.column("text")) // length + 1).sum()) for b in text_slices(batches))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "pieces": [pieces]}, COUNT)

    numbers, total = {}, 0  # the first sequence and the one after the last, for each part of the table
    for row in sorted(docs.mapInArrow(count, "part int, pieces long").collect()):
        numbers[row["part"]] = total, total + row["pieces"]
        total += row["pieces"]

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        number, until = numbers.get(TaskContext.get().partitionId(), (0, 0))
        for batch in text_slices(batches):
            tokens, text_at = encoder.encode(batch.column("text"))
            if len(tokens) and tokens.max() > 0xFFFF:
                raise ValueError("The vocabulary has ids that don't fit in 16 bits")
            sizes = np.diff(text_at)
            pieces = sizes // length + 1
            n, begin = int(pieces.sum()), np.cumsum(pieces) - pieces
            ids = np.full(n * length, end_id, "<u2")
            ids[np.repeat(begin * length - text_at[:-1], sizes) + np.arange(len(tokens))] = tokens
            piece = np.arange(n) - np.repeat(begin, pieces)
            slots = shuffled_slots(number + np.arange(n), total, key)
            number += n
            given = np.minimum(length, np.repeat(sizes + 1, pieces) - piece * length)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column("doc_id").to_numpy(), pieces)), pa.array(piece.astype(np.int32)),
                pa.array(given.astype(np.int32)), pa.array(slots), pa.array(slots // shard), _trimmed(ids.reshape(n, length), given),
            ], names=["doc_id", "piece", "length", "slot", "shard", "ids"])
        if number != until:
            raise ValueError("The documents changed while they were read")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        out, path, now = None, "", -1
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if shards[a] != now:
                    if out:
                        out.close()
                    now = int(shards[a])  # a repeated attempt writes a file of its own
                    path = f"{root}/shard-{now:08d}-{TaskContext.get().taskAttemptId()}.bin"
                    out = store.open_output_stream(path)
                rows = batch.slice(a, b - a)
                out.write(_filled(rows.column("ids"), length, end_id))
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in ("doc_id", "piece", "length", "slot", "shard")], pa.array([path] * (b - a))],
                    names=["doc_id", "piece", "length", "slot", "shard", "path"])
        if out:
            out.close()

    dealt = docs.mapInArrow(sequences, "doc_id long, piece int, length int, slot long, shard long, ids binary")
    shards = max(1, -(-total // shard))
    tasks = min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = dealt.repartitionById(tasks, F.expr(f"int(shard * {tasks} div {shards})"))
    return checkpointed(ranges.sortWithinPartitions("shard", "slot").mapInArrow(write, PLACE))


def read_slots(files: DataFrame, folder: str, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """``slot`` and ``ids`` of all sequences in shard files (``shard``, ``path``), read sequentially."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                slot = row["shard"] * shard
                with store.open_input_stream(row["path"]) as file:
                    while data := file.read(1024 * 2 * length):
                        rows = [data[i : i + 2 * length] for i in range(0, len(data), 2 * length)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(range(slot, slot + len(rows)), pa.int64()), pa.array(rows, pa.binary())], names=["slot", "ids"])
                        slot += len(rows)

    return spread(files.select("shard", "path")).mapInArrow(read, "slot long, ids binary")


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in training order, read the files back, and tell what each slot holds."""
    target = f"{storage_root(spark)}/training-order-{uuid.uuid4().hex}"
    if "://" not in target:
        target = "file://" + target.removeprefix("file:")
    places = write_training_order(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(), target)
    slots = read_slots(places.select("shard", "path").distinct(), target)
    return places.drop("path").join(slots.select("slot", F.crc32("ids").alias("ids_crc32")), "slot").select(
        "doc_id", "piece", "length", "slot", "shard", "ids_crc32")
