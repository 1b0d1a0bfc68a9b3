"""Deal documents into tiles: groups of bounded size that a task holds as a whole.

Operators that look up hashes across the corpus let each tile send every distinct hash once.
So what the owner of a hash receives is bounded by the number of tiles, even if a third of
all documents share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyblotter.llm.columns import id_and_text

TILE_BYTES = 1 << 22


@dataclass
class Tiles:
    rows: DataFrame  # doc_id, text, tile
    count: int

    def of(self, ids: DataFrame) -> DataFrame:
        """``ids``, a list of ``doc_id`` for each tile that has some."""
        return ids.groupBy(tile_number(self.count).alias("tile")).agg(F.collect_list("doc_id").alias("ids"))


def tile_number(count: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")


def tiled(docs: DataFrame, tile_bytes: int = TILE_BYTES) -> Tiles:
    """``doc_id`` and ``text`` with the number of each document's tile."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // tile_bytes + 1
    return Tiles(id_and_text(docs).withColumn("tile", tile_number(count)), count)


def in_order(table: pa.Table) -> pa.Table:
    """A tile's documents by ``doc_id``."""
    return table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending")])).combine_chunks()


def owner_number(hashes: np.ndarray, owners: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(owners)


def by_owner(hashes: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """Which of the hashes (by position) each of so many owners keeps."""
    owner = owner_number(hashes, owners).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(owners + 1))
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        yield k, order[cuts[k] : cuts[k + 1]]


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list for each array."""
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    if not len(column):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    column = pa.concat_arrays(column.chunks)
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), sizes)
