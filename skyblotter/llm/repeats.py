"""Remove long passages that an earlier document has too.

Documents are cut into blocks of 25 words, and every window of 25 words in the corpus is
looked up among them. Two documents that share 50 words in a row always meet at such a
block, whatever the offset. From these anchors the match is extended to whole 50-word
windows, and adjoining windows make up the maximal repeat.

Hashes travel between tiles and owners: a tile sends each distinct hash once, and its owner
tells which of them other tiles have. No pairs of documents are formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.hashing import Words, hash_words, window_hashes
from skyblotter.llm.tiles import by_owner, flat, in_order, lists, tiled

WINDOW = 50


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and hash of all windows of ``size`` words, and which of them are blocks."""
    at, hashes = window_hashes(words, size)
    text = np.searchsorted(words.first, at, "right") - 1
    return at, hashes, (at - words.first[text]) % size == 0


def _low(hashes: np.ndarray) -> np.ndarray:
    """32 bits suffice for anchors: a chance match costs a lookup and changes no result."""
    return hashes.astype(np.uint32).view(np.int32)


def shared_passages_removed(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a ``window`` of words that also starts in a document before.

    Needs ``doc_id`` (unique) and ``text``; "before" means a smaller ``doc_id``. Words are
    parted by ASCII white space and compared unchanged, and windows are compared on the input,
    not on what is left. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    text without the removed words and the white space after them. A null text has no words
    and stays null; texts shorter than the window stay as they are.
    """
    block = window // 2
    tiles = tiled(docs)
    owners = tiles.count

    def ask_anchors(table: pa.Table) -> pa.Table:
        tile = table.column("tile")[0].as_py()
        _, hashes, is_block = _blocks(hash_words(in_order(table).column("text").combine_chunks()), block)
        every, own = np.unique(hashes), np.unique(hashes[is_block])
        asked = dict(by_owner(own, owners))
        rows = [(k, every[i], own[asked[k]] if k in asked else own[:0]) for k, i in by_owner(every, owners)]
        return pa.table({
            "owner": pa.array([r[0] for r in rows], pa.int32()), "tile": pa.array([tile] * len(rows), pa.int32()),
            "windows": lists([_low(r[1]) for r in rows], pa.int32()), "blocks": lists([_low(r[2]) for r in rows], pa.int32()),
        })

    def answer_anchors(table: pa.Table) -> pa.Table:
        windows, _ = flat(table.column("windows"))
        windows = np.sort(windows)
        shared = np.unique(windows[1:][windows[1:] == windows[:-1]])  # tiles send a hash once: another has it too
        blocks, row = flat(table.column("blocks"))
        known = np.isin(blocks, shared)
        cuts = np.searchsorted(row[known], np.arange(1, table.num_rows))
        return pa.table({"tile": table.column("tile"), "blocks": lists(np.split(blocks[known], cuts), pa.int32())})

    def ask_windows(table: pa.Table, anchors: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({"owner": pa.array([], pa.int32()), "tile": pa.array([], pa.int32()),
                             "windows": lists([], pa.int64()), "docs": lists([], pa.int64())})
        tile, table = table.column("tile")[0].as_py(), in_order(table)
        words = hash_words(table.column("text").combine_chunks())
        at, hashes, is_block = _blocks(words, block)
        elsewhere = np.isin(_low(hashes[is_block]), flat(anchors.column("blocks"))[0])
        anchored = np.zeros(len(words.hashes) + block, bool)
        anchored[at[is_block][elsewhere]] = True
        start, hashes = window_hashes(words, window)
        text = np.searchsorted(words.first, start, "right") - 1
        inner = start + (words.first[text] - start) % block  # the first block inside each window
        start, hashes, text = (x[anchored[inner]] for x in (start, hashes, text))
        distinct, first = np.unique(hashes, return_index=True)
        doc = table.column("doc_id").to_numpy()[text[first]]
        rows = list(by_owner(distinct, owners))
        return pa.table({
            "owner": pa.array([k for k, _ in rows], pa.int32()), "tile": pa.array([tile] * len(rows), pa.int32()),
            "windows": lists([distinct[i].view(np.int64) for _, i in rows], pa.int64()),
            "docs": lists([doc[i] for _, i in rows], pa.int64()),
        })

    def answer_windows(table: pa.Table) -> pa.Table:
        windows, row = flat(table.column("windows"))
        docs, _ = flat(table.column("docs"))
        order = np.lexsort((docs, windows))
        begins = np.concatenate([[True], windows[order][1:] != windows[order][:-1]]) if len(order) else np.zeros(0, bool)
        earliest = np.empty_like(docs)
        earliest[order] = docs[order][begins][np.cumsum(begins) - 1]
        later = earliest < docs
        cuts = np.searchsorted(row[later], np.arange(1, table.num_rows))
        return pa.table({"tile": table.column("tile"), "windows": lists(np.split(windows[later], cuts), pa.int64())})

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        table = in_order(table) if table.num_rows else table.combine_chunks()
        texts = table.column("text").combine_chunks()
        words = hash_words(texts)
        start, hashes = window_hashes(words, window)
        text = np.searchsorted(words.first, start, "right") - 1
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        ids = table.column("doc_id").to_numpy()[text]
        gone = (ids[first][place] < ids) | np.isin(hashes.view(np.int64), flat(earlier.column("windows"))[0])
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, start[gone], 1)
        np.add.at(edge, start[gone] + window, -1)
        covered = np.cumsum(edge)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
        kept = texts.to_pylist()
        for i in np.flatnonzero(removed).tolist():
            a, b = words.first[i], words.first[i + 1]
            stay = ~covered[a:b]
            until = np.append(words.starts[a + 1 : b], words.text_at[i + 1])  # with the white space after a word
            turns = np.flatnonzero(np.diff(np.concatenate([[False], stay, [False]])))
            parts = [words.data[words.starts[a + x] : until[y - 1]] for x, y in zip(turns[::2], turns[1::2])]
            kept[i] = b"".join(p.tobytes() for p in parts).decode()
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})

    own = tiles.rows.groupBy("tile")
    anchors = (
        own.applyInArrow(ask_anchors, "owner int, tile int, windows array<int>, blocks array<int>")
        .groupBy("owner").applyInArrow(answer_anchors, "tile int, blocks array<int>")
    )
    earlier = (
        own.cogroup(anchors.groupBy("tile"))
        .applyInArrow(ask_windows, "owner int, tile int, windows array<long>, docs array<long>")
        .groupBy("owner").applyInArrow(answer_windows, "tile int, windows array<long>")
    )
    return own.cogroup(earlier.groupBy("tile")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses, and a digest of the words it keeps."""
    kept = shared_passages_removed(spark.read.parquet(f"{folder}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
