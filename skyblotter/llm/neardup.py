"""Group documents whose sets of word shingles are nearly equal.

Each permutation of the shingle hashes gives two signature values, its minimum and its
maximum, so half as many permutations are computed as there are values. Documents that agree
in all values of a band are candidates, but so are many that are only somewhat alike.

So candidates must also share a rare shingle. If each one's shingles are sorted by how many
candidates have them, two similar documents have one in common among the first fifth. These
meet in families, and whole shingle sets are compared within a family. A family too large for
one task is cut into chunks. Each chunk is compared in itself, together with a few documents
that most others meet, so that a large group becomes one. Then chunks are compared in pairs,
and only those of their documents that share a rare shingle with another group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyblotter.llm.columns import id_and_text
from skyblotter.llm.components import connected_components
from skyblotter.llm.hashing import WORD_BASE, hash_words, mix, text_slices, window_hashes
from skyblotter.llm.tiles import by_owner, flat, lists, owner_number, tiled
from skyblotter.session import checkpointed

SHINGLE_WORDS = 5
PERCENT = 80
# Two documents of similarity 0.8 miss all 36 bands of 5 values with a chance below 1e-6.
BANDS, BAND_VALUES = 36, 5
CHUNK_SHINGLES = 500_000
GUESTS = 8  # documents of a large family that are compared in all of its chunks

_values = np.random.default_rng(20240601).integers(0, 1 << 32, (2, BANDS * BAND_VALUES // 2, 1), dtype=np.uint64)
FACTORS, SHIFTS = (_values[0] | np.uint64(1)).astype(np.uint32), _values[1].astype(np.uint32)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, with A-Z read as a-z.

    A text with fewer words than a shingle has one, its whole sequence; without words, none.
    """
    words = hash_words(texts, fold_case=True)
    at, hashes = window_hashes(words, size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for i, n in enumerate(words.counts.tolist()):
        own = hashes[cuts[i] : cuts[i + 1]]
        if 0 < n < size:
            whole = np.uint64(n)
            for h in words.hashes[words.first[i] : words.first[i + 1]].tolist():
                whole = np.uint64((int(whole) * WORD_BASE + h) % (1 << 64))
            own = mix(np.array([whole], np.uint64))
        sets.append(np.unique(own))
    return sets


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of the min-max signature."""
    permuted = FACTORS * (shingles >> np.uint64(32)).astype(np.uint32) + SHIFTS
    values = np.concatenate([permuted.min(1), permuted.max(1)]).astype(np.uint64).reshape(BANDS, BAND_VALUES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.T:
        keys = mix(keys * np.uint64(WORD_BASE) + column)
    return keys.view(np.int64)


def _linked(sets: list[np.ndarray], percent: int, group: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links between these sets to connect all that are connected.

    ``group`` numbers the groups that are connected already. A set is compared with all others
    at once, until every set outside the largest group has been. So no link between two groups
    can be missed.
    """
    sizes = np.array([len(s) for s in sets])
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    group, compared, links = group.copy(), np.zeros(len(sets), bool), []
    while True:
        largest = np.bincount(group).argmax()
        waiting = np.flatnonzero((group != largest) & ~compared)
        if not len(waiting):
            return links
        one = waiting[0]
        compared[one] = True
        has = np.zeros(members.max() + 1, bool)
        has[members[ends[one] : ends[one + 1]]] = True
        common = np.diff(np.concatenate([[0], np.cumsum(has[members])])[ends])
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[one] - common)) & (group != group[one]))
        for other in np.unique(group[near], return_index=True)[1].tolist():
            links.append((int(one), int(near[other])))
            group[group == group[near[other]]] = group[one]


def _rare_shingles(docs: DataFrame, ids: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``text`` and ``rare`` of those documents (``ids``) that share a rare shingle.

    Rare are a document's first shingles by the number of documents that have them, as many as
    a similar one can lack, plus one.
    """
    tiles = tiled(docs)
    chosen, owners = tiles.of(ids), tiles.count

    def names(hashes: np.ndarray) -> np.ndarray:
        """The owner and half of a hash. Owners are given the half alone."""
        return (owner_number(hashes, owners) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))

    def own_sets(table: pa.Table, given: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        table = table.filter(pa.array(np.isin(table.column("doc_id").to_numpy(), flat(given.column("ids"))[0]))).combine_chunks()
        return table, shingle_sets(table.column("text").combine_chunks(), size) if table.num_rows else []

    def ask(table: pa.Table, given: pa.Table) -> pa.Table:
        _, sets = own_sets(table, given)
        hashes, counts = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_counts=True)
        rows = list(by_owner(hashes, owners))
        return pa.table({
            "owner": pa.array([k for k, _ in rows], pa.int32()),
            "tile": pa.array(given.column("tile").to_pylist()[:1] * len(rows), pa.int32()),
            "shingles": lists([hashes[i].astype(np.uint32).view(np.int32) for _, i in rows], pa.int32()),
            "counts": lists([counts[i] for _, i in rows], pa.int32()),
        })

    def answer(table: pa.Table) -> pa.Table:
        shingles, row = flat(table.column("shingles"))
        _, place = np.unique(shingles, return_inverse=True)
        total = np.bincount(place, flat(table.column("counts"))[0])[place].astype(np.int32)
        shared, cuts = total > 1, np.arange(1, table.num_rows)
        cuts = np.searchsorted(row[shared], cuts)
        return pa.table({"tile": table.column("tile"), "owner": table.column("owner"),
                         "shingles": lists(np.split(shingles[shared], cuts), pa.int32()),
                         "counts": lists(np.split(total[shared], cuts), pa.int32())})

    def choose(table: pa.Table, given: pa.Table) -> pa.Table:
        table, sets = own_sets(table, given)
        shingles, row = flat(given.column("shingles"))
        known = (given.column("owner").to_numpy()[row].astype(np.uint64) << np.uint64(32)) | shingles.view(np.uint32)
        order = np.argsort(known)
        known, counts, rare = known[order], flat(given.column("counts"))[0][order], []
        for own in sets:
            name = names(own)
            place = np.minimum(np.searchsorted(known, name), max(len(known) - 1, 0))
            shared = known[place] == name if len(known) else np.zeros(len(name), bool)
            first = np.lexsort((name, np.where(shared, counts[place] if len(known) else 0, 1)))
            first = first[: len(own) + 1 - -(-percent * len(own) // 100)]
            rare.append(name[first[shared[first]]].view(np.int64))
        found = pa.table({"doc_id": table.column("doc_id"), "text": table.column("text"), "rare": lists(rare, pa.int64())})
        return found.filter(pa.array([len(r) > 0 for r in rare], pa.bool_()))

    own = tiles.rows.groupBy("tile")
    answers = (
        own.cogroup(chosen.groupBy("tile")).applyInArrow(ask, "owner int, tile int, shingles array<int>, counts array<int>")
        .groupBy("owner").applyInArrow(answer, "tile int, owner int, shingles array<int>, counts array<int>")
    )
    nothing = F.array().cast("array<int>")
    given = answers.withColumn("ids", F.array().cast("array<bigint>")).unionByName(chosen.select(
        "tile", F.lit(0).alias("owner"), nothing.alias("shingles"), nothing.alias("counts"), "ids"))
    return own.cogroup(given.groupBy("tile")).applyInArrow(choose, "doc_id long, text string, rare array<long>")


def _links(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact links (``a``, ``b``) within each family's chunks.

    ``members`` has ``doc_id``, ``family``, ``chunk``, ``n_shingles`` and ``component``, the same
    for documents that are known to be connected.
    """
    bins = (members.agg(F.sum("n_shingles")).first()[0] or 0) // CHUNK_SHINGLES + 1

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("chunk", "ascending"), ("doc_id", "ascending")])
        ids, family, chunk, known = (table.column(c).to_numpy() for c in ("doc_id", "family", "chunk", "component"))
        new = np.flatnonzero((np.diff(family) != 0) | (np.diff(chunk) != 0)) + 1
        sets, links = shingle_sets(table.column("text").combine_chunks(), size), []
        for a, b in zip([0, *new.tolist()], [*new.tolist(), len(ids)]):
            links += [(ids[a + x], ids[a + y]) for x, y in _linked(sets[a:b], percent, np.unique(known[a:b], return_inverse=True)[1])]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    dealt = members.withColumn("bin", F.pmod(F.xxhash64("family", "chunk"), F.lit(bins)))
    return dealt.drop("n_shingles", "chunks").join(docs, "doc_id").groupBy("bin").applyInArrow(compare, "a long, b long")


def _guests(heads: DataFrame, large: DataFrame) -> DataFrame:
    """The documents of each family that most others meet, once for every chunk but their own."""
    order = Window.partitionBy("family").orderBy(F.desc("met"), "doc_id")
    met = heads.groupBy(F.col("head").alias("doc_id")).agg(F.sum("n").alias("met"))
    most = large.join(met, "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= GUESTS)
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), F.col("chunk"))
    return most.withColumn("chunk", F.explode(others)).select(large.columns)


def _across(large: DataFrame, links: DataFrame, sharing: DataFrame) -> DataFrame:
    """Members for comparing chunks in pairs: those that share a rare shingle with another group in the other chunk."""
    found = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = large.drop("component").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    keys = checkpointed(placed.join(sharing, "doc_id"))
    groups = keys.groupBy("shingle", "chunk").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = groups.groupBy("shingle").agg(
        F.collect_list(F.struct("chunk", "low", "high")).alias("there"), F.min("low").alias("low"), F.max("high").alias("high")
    ).where("low < high").select("shingle", "there")
    apart = F.filter("there", lambda c: (c.chunk != F.col("chunk")) & (
        (c.low != F.col("component")) | (c.high != F.col("component"))))
    pair = F.transform(apart, lambda c: F.least(c.chunk, "chunk") * F.col("chunks") + F.greatest(c.chunk, "chunk"))
    return keys.join(mixed, "shingle").withColumn("chunk", F.explode(pair)).select(large.columns).distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Component of every document under "similarity of at least ``percent`` / 100".

    Needs ``doc_id`` (unique) and ``text``. Similarity is the share of common shingles of
    ``size`` words in all shingles of both texts. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to. A document without words
    has no shingles and stays alone.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            sums = [(int(s.sum()), int(mix(s).sum())) if len(s) else (0, 0) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                *[pa.array(np.array([x[i] for x in sums], np.uint64).view(np.int64)) for i in (0, 1)],
                pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    docs = id_and_text(docs)
    sketches = checkpointed(docs.mapInArrow(sketch, SKETCH))
    one = F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one")  # of equal sets, the first stands for all
    distinct = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(one).select("set_a", "set_b", "one.*")

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = banded.join(met, "band").select("doc_id").distinct()
    rare = checkpointed(_rare_shingles(docs, candidates, size, percent))
    sharing = rare.select("doc_id", F.explode("rare").alias("shingle"))
    heads = sharing.groupBy("shingle").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    meetings = sharing.join(heads.drop("n"), "shingle").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    families = (
        connected_components(meetings).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
        .join(distinct.select("doc_id", "n_shingles"), "doc_id")
    )
    chunks = families.groupBy("family").agg(F.expr(f"sum(n_shingles) div {CHUNK_SHINGLES} + 1").alias("chunks"))
    families = checkpointed(families.join(chunks, "family").select(
        "doc_id", "family", "n_shingles", "chunks", F.pmod(F.xxhash64("doc_id"), "chunks").alias("chunk"),
        F.col("doc_id").alias("component")))
    texts, large = rare.select("doc_id", "text"), families.where("chunks > 1")
    links = checkpointed(_links(families.union(_guests(heads, large)), texts, size, percent))
    if not large.isEmpty():  # else every family was compared as a whole
        links = links.union(_links(checkpointed(_across(large, links, sharing)), texts, size, percent))
    components = connected_components(links).select(F.col("node").alias("first"), "component")
    firsts = distinct.select("set_a", "set_b", F.col("doc_id").alias("first")).join(components, "first", "left")
    return sketches.drop("bands").join(firsts, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the first of each is kept."""
    groups = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
