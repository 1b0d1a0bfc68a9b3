"""The prefix tree of conversations: which beginnings they share, and what sharing saves.

Conversations are sorted by their turns and dealt into shards of neighbours. In a shard, each
pair of position and turn has a bitset of the conversations with that turn there. From the
root down, a node's bitset is intersected with those of the next position, which gives its
children. Bits count members, and a second kind of bitsets tells which of them end there.

As neighbours are together, a node can go on in another shard only if it lies on the path of
the shard's first or last conversation. Such nodes stay open. They are added up over groups of
neighbouring shards, then over groups of groups, until all are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyblotter.llm.columns import BATCH_ROWS
from skyblotter.session import checkpointed

SHARD_TURNS = 1 << 14
GROUP = 256  # shards or groups that are added up at once
ROOT = 0

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


@dataclass(slots=True)
class Node:
    """A beginning of conversations, with what is known of it so far."""

    node: int
    parent: int | None
    depth: int
    conv_id: int  # smallest member
    n_convs: int
    size: int  # characters of its last turn
    first: bool  # on the path of the shard's first conversation,
    last: bool  # or of its last one
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    parent_conv_id: int | None = None
    complete: bool = False


NODE = ("node long, parent long, depth long, conv_id long, n_convs long, size long, first boolean, last boolean, "
        "n_children long, n_leaves long, saved long, parent_conv_id long, complete boolean")


def _close(nodes: dict[int, Node], everything: bool = False) -> None:
    """Complete all nodes that can't go on in another shard, and add them to their parents."""
    for n in sorted(nodes.values(), key=lambda n: -n.depth):
        if everything or not (n.first or n.last):
            n.complete = True
            n.n_leaves = n.n_leaves or 1
            n.saved += (n.n_convs - 1) * n.size
            if above := nodes.get(n.parent):
                above.n_children += 1
                above.n_leaves += n.n_leaves
                above.saved += n.saved
    for n in nodes.values():
        if n.complete and n.parent in nodes and nodes[n.parent].complete:
            n.parent_conv_id = nodes[n.parent].conv_id


def _table(nodes: dict[int, Node]) -> dict[str, list]:
    return {f.name: [getattr(n, f.name) for n in nodes.values()] for f in fields(Node)}


def _below(node: int, turn: int) -> int:
    """Key of the child that a turn leads to, as a signed 64-bit number."""
    return int.from_bytes(hashlib.blake2b(b"%d %d" % (node, turn), digest_size=8).digest(), "little", signed=True)


def _members(bits: int, ids: list[int]) -> list[int]:
    there = np.unpackbits(np.frombuffer(bits.to_bytes(len(ids) // 8 + 1, "little"), np.uint8), bitorder="little")
    return [ids[i] for i in np.flatnonzero(there).tolist()]


def shard_tree(ids: list[int], paths: list[list[int]], sizes: list[list[int]]) -> tuple[dict[int, Node], dict[int, list[int]]]:
    """All nodes of some conversations, given by ascending id, and which conversations end at each."""
    at: dict[tuple[int, int], int] = {}
    ended: dict[int, int] = {}
    for i, path in enumerate(paths):
        for place in enumerate(path):
            at[place] = at.get(place, 0) | 1 << i
        ended[len(path)] = ended.get(len(path), 0) | 1 << i
    low, high = (paths.index(end(paths)) for end in (min, max))
    nodes, ends = {}, {}
    waiting = [(ROOT, None, 0, (1 << len(ids)) - 1)]
    while waiting:
        node, parent, depth, members = waiting.pop()
        one = (members & -members).bit_length() - 1
        nodes[node] = Node(node, parent, depth, ids[one], members.bit_count(), sizes[one][depth - 1] if depth else 0,
                           bool(members >> low & 1), bool(members >> high & 1))
        if here := members & ended.get(depth, 0):
            ends[node] = _members(here, ids)
        rest = members ^ here
        while rest:
            turn = paths[(rest & -rest).bit_length() - 1][depth]
            child = rest & at[depth, turn]
            waiting.append((_below(node, turn), node, depth + 1, child))
            rest ^= child
    return nodes, ends


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tree of one shard. Where an open node's conversations end is told as a list, else as a digest."""
    table = list(batches)
    if not table:
        return
    table = pa.Table.from_batches(table).sort_by("conv_id")
    nodes, ends = shard_tree(*(table.column(c).to_pylist() for c in ("conv_id", "path", "sizes")))
    _close(nodes)
    there = [ends.get(k) for k in nodes]
    out = pa.table(_table(nodes) | {
        "shard": [TaskContext.get().partitionId()] * len(nodes),
        "ends": pa.array([e if e and not n.complete else None for e, n in zip(there, nodes.values())], pa.list_(pa.int64())),
        "ends_sha256": pa.array([_digest(e) if e and n.complete else None for e, n in zip(there, nodes.values())], pa.string()),
    }, schema=pa.schema([(f.name, pa.bool_() if "bool" in str(f.type) else pa.int64()) for f in fields(Node)] + [
        ("shard", pa.int64()), ("ends", pa.list_(pa.int64())), ("ends_sha256", pa.string())]))
    yield from out.to_batches(BATCH_ROWS)


def _added_up(everything: bool) -> Callable[[pa.Table], pa.Table]:
    """Takes the open nodes of neighbouring shards for those of one shard."""
    names = [f.name for f in fields(Node)]

    def added(table: pa.Table) -> pa.Table:
        shards = table.column("shard").to_pylist()
        low, high = min(shards), max(shards)
        nodes: dict[int, Node] = {}
        for shard, *row in zip(shards, *(table.column(c).to_pylist() for c in names)):
            part = Node(*row)
            part.first &= shard == low
            part.last &= shard == high
            if whole := nodes.get(part.node):
                whole.conv_id = min(whole.conv_id, part.conv_id)
                whole.first |= part.first
                whole.last |= part.last
                for name in ("n_convs", "n_children", "n_leaves", "saved"):
                    setattr(whole, name, getattr(whole, name) + getattr(part, name))
            else:
                nodes[part.node] = part
        _close(nodes, everything)
        return pa.table(_table(nodes) | {"shard": [low // GROUP] * len(nodes)}, schema=table.select([*names, "shard"]).schema)

    return added


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its lists, which come in order. Only one list is held at a time."""
    def out(node: int, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int64()), "digest": [digest.hexdigest()]})

    now, digest = None, None
    for batch in batches:
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ends")):
            text = ",".join(map(str, ids.as_py())).encode()
            if node == now:
                digest.update(b"," + text)
                continue
            if digest:
                yield out(now, digest)
            now, digest = node, hashlib.sha256(text)
    if digest:
        yield out(now, digest)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct beginnings of conversations, from the root, which has no turn, to whole ones.

    ``turns`` has ``conv_id``, ``turn`` (its order, null first), ``role`` and ``text``; null roles and
    texts count as empty, and turns with one number are put in an order of their own, always the
    same. ``conversations`` may name more ``conv_id`` that have no turns. Rows without ``conv_id``
    are left out, and without conversations there is no root.

    Returns for each node ``conv_id``, its smallest member, which with ``depth`` names it;
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that are stored once instead of for every member, in the node
    and below) and ``ends_sha256``, a digest of the ids of those that end here, in order. Turns are
    compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("key"), F.length(text).alias("size")).alias("turn"))
    if conversations is not None:
        told = told.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    own = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = checkpointed(own.select("conv_id", F.col("turns.key").alias("path"), F.col("turns.size").alias("sizes")))
    shards = (paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // SHARD_TURNS + 1

    rows = checkpointed(paths.repartitionByRange(shards, "path", "conv_id").mapInArrow(
        _shards, f"{NODE}, shard long, ends array<long>, ends_sha256 string"))
    complete = rows.where("complete").drop("shard", "ends")
    ends = rows.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions(
        "node", "shard").mapInArrow(_digests, "node long, digest string")

    started, late = rows.where("not complete").drop("ends", "ends_sha256"), None
    count = (rows.agg(F.max("shard")).first()[0] or 0) + 1
    while not late or count > 1:
        count = (count - 1) // GROUP + 1
        added = checkpointed(started.groupBy(F.expr(f"shard div {GROUP}")).applyInArrow(_added_up(count == 1), f"{NODE}, shard long"))
        found = added.where("complete").drop("shard")
        late, started = late.union(found) if late else found, added.where("not complete")
    late = checkpointed(late.join(ends, "node", "left").withColumnRenamed("digest", "ends_sha256"))
    every = complete.unionByName(late)
    above = late.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    known = "parent is null or parent_conv_id is not null"
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
               F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")]
    return every.where(known).select(*columns).union(
        every.where(f"not ({known})").join(above, "parent").withColumn("parent_conv_id", F.col("above")).select(*columns))
