"""Corpus operators against brute force, on small texts that are made up here."""

import collections
import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest

from skyblotter.llm import (contamination, language, licenses, neardup, packing, quality, repeats, sharding, tiles,
                            training_order, warc)
from skyblotter.llm.components import connected_components
from skyblotter.llm.tokens import tokenizer_file

RNG = random.Random(11)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "So") for b in ("n", "r", "st", "l", "é", "x.")]
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(n):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def variant(text, changes):
    words = text.split()
    for _ in range(changes):
        words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Exact and near copies, shared passages, and odd texts."""
    base, passage = [random_text(80) for _ in range(4)], random_text(60)
    rows = [variant(base[i % 4], RNG.randrange(6)) for i in range(60)] + [base[0]] * 5
    rows += [f"{random_text(RNG.randrange(40))}\n{passage}\t{random_text(9)}" for _ in range(20)]
    rows += [None, "", "  \n ", "a", "A b", "a  B", "one two three four", "!!! ???", "123", "x" * 40_000, "ab " * 5000,
             "Licensed under CC BY-NC 4.0.", "all rights. Reserved all rights reserved", "GNU General\nPublic License",
             "same line\nsame line\n\nother\nsame line", "a b c \x1c d", "K cc İ by"]
    return {i * 7 % 1009: t for i, t in enumerate(rows)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns that operators use names like, and one row without an id."""
    rows = [(i, t, "en", 1, 1, "x") for i, t in texts.items()] + [(None, "no id", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, tile int, size int, words string").repartition(3)


@pytest.fixture
def folder(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def expected_groups(texts):
    """Number of four-word shingles and smallest connected document of each text, from all pairs."""
    sets = {}
    for i, t in texts.items():
        w = words_of((t or "").translate(FOLD))
        sets[i] = {tuple(w[a : a + 4]) for a in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(docs, texts, monkeypatch):
    expected = expected_groups(texts)
    for chunk in (500_000, 700):  # the second cuts families into chunks
        monkeypatch.setattr(neardup, "CHUNK_SHINGLES", chunk)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, 4).collect()}
        assert got == expected


def test_large_family_of_small_groups_is_compared_in_bounded_parts(spark, monkeypatch):
    base = random_text(200)
    loose = [variant(base, 6) for _ in range(40)]  # alike enough to share bands, not to be linked
    texts = dict(enumerate(loose + [variant(t, 1) for t in loose]))
    expected, sizes, links = expected_groups(texts), [], neardup._links

    def measured(members, *rest):
        sizes.append(members.groupBy("family", "chunk").agg({"n_shingles": "sum"}).toPandas().iloc[:, 2].max())
        return links(members, *rest)

    monkeypatch.setattr(neardup, "CHUNK_SHINGLES", 2000)
    monkeypatch.setattr(neardup, "_links", measured)
    rows = neardup.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert len({g for _, g in expected.values()}) > 20 and len(sizes) == 2 and max(sizes) < 4 * 2000


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_shared_passages(docs, texts, monkeypatch):
    monkeypatch.setattr(tiles.tiled, "__defaults__", (5_000,))
    first, expected = {}, {}
    for i in sorted(texts):
        w = words_of(texts[i])
        for a in range(len(w) - 49):
            first.setdefault(tuple(w[a : a + 50]), i)
    for i, t in texts.items():
        w = words_of(t)
        gone = {a + k for a in range(len(w) - 49) if first[tuple(w[a : a + 50])] < i for k in range(50)}
        expected[i] = len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]
    rows = repeats.shared_passages_removed(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.kept_text)) for r in rows} == expected
    assert all(r.kept_text == texts[r.doc_id] for r in rows if not r.n_removed)


def token_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids + [0]


def test_packing(spark, folder, texts):
    rows = packing.packed_documents(spark, folder).collect()
    expected = {}
    for i, t in texts.items():
        ids = token_ids(t)
        for k, a in enumerate(range(0, len(ids), 2048)):
            part = ids[a : a + 2048]
            expected[i, k] = a, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        assert [a for a, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048


@pytest.mark.parametrize("capacity, n", [(10, 40), (64, 500), (2048, 2000), (5, 0)])
def test_packing_plan_is_close_to_the_bound(capacity, n):
    lengths = collections.Counter(min(capacity, 1 + int(RNG.expovariate(3 / capacity))) for _ in range(n))
    used, placed = collections.Counter(), collections.Counter()
    for length, a, b, copies, sequence, _ in packing.plan_packing(lengths, capacity):
        used[length] += b - a
        for k in range(b - a):
            placed[sequence + k // copies] += length
    assert used == lengths and max(placed.values(), default=0) <= capacity
    assert len(placed) <= -(-sum(k * v for k, v in lengths.items()) // capacity) + 1


def test_training_order_round_trip(spark, folder, texts, monkeypatch):
    rows = training_order.documents_in_training_order(spark, folder).collect()
    expected = {}
    for i, t in texts.items():
        ids = token_ids(t)
        for k, a in enumerate(range(0, len(ids), 512)):
            part = ids[a : a + 512]
            expected[i, k] = len(part), zlib.crc32(struct.pack("<512H", *part, *[0] * (512 - len(part))))
    assert {(r.doc_id, r.piece): (r.length, r.ids_crc32) for r in rows} == expected
    assert sorted(r.slot for r in rows) == list(range(len(rows)))


@pytest.mark.parametrize("total", [1, 2, 3, 17, 4096, 5000])
def test_slots_are_a_permutation(total):
    assert sorted(training_order.shuffled_slots(np.arange(total), total).tolist()) == list(range(total))


def test_quality_counts(spark, folder, texts):
    for r in quality.document_quality(spark, folder).collect():
        t = texts[r.doc_id] or ""
        w = words_of(t)
        windows = collections.Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        twice = {i + k for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [x for x in t.split("\n") if words_of(x)]
        assert tuple(r)[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(w) < 20 or 100 * len(twice) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_rule_order_does_not_change_verdicts(docs):
    names = list(quality.RULES)
    words = docs.withColumn("words", quality.spaced_words(quality.given_text()))
    found = [sorted(map(tuple, words.select("doc_id", quality.passes_rules(o)).where("doc_id is not null").collect()))
             for o in (names, names[::-1])]
    assert found[0] == found[1]


def test_license_phrases(spark, folder, texts):
    for r in licenses.document_licenses(spark, folder).collect():
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").translate(FOLD))
        at = {(i, label) for label, p in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()}
        starts, labels = [i for i, _ in at], sorted({x for _, x in at})
        assert tuple(r)[1:6] == (len(w), len(at), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(r.labels.split(",")) | {""}


def test_license_statements_in_any_wording(spark):
    """Every block of a text is compared with every template; the texts are made up."""
    rows = [(1, "We note that this is licensed by Foo Inc under the Apache License, Version 2.0 and " + random_text(20)),
            (2, "Version 2.0 of the Apache License: licensed under it"), (3, "MIT license, released under the terms"),
            (4, "licensed a b c d e f g under the apache license version 2 0"), (5, None)]
    statements = {label: t.split() for label, t in licenses.STATEMENTS.items()}
    for i in range(6, 300):
        words = list(RNG.choice(list(statements.values())))
        for _ in range(RNG.randrange(5)):
            words.insert(RNG.randrange(len(words)), RNG.choice(["foo", "the", "license"]))
        if i % 3 == 0:
            RNG.shuffle(words)
        rows.append((i, " ".join(["start"] * RNG.randrange(30) + words + ["end"] * RNG.randrange(30))))
    expected = set()
    for i, t in rows:
        w = re.findall("[a-z0-9]+", (t or "").lower())
        for label, template in statements.items():
            size, distinct = len(template) + 2 * licenses.ROOM, set(template)
            most = max(len(distinct & set(w[a : a + size])) for a in range(len(w) + 1))
            if most >= licenses.CONTAINMENT * len(distinct):
                expected.add((i, label, most / len(distinct)))
    matches = licenses.license_matches(spark.createDataFrame(rows, "doc_id long, text string"))
    best = matches.where("not phrase").groupBy("doc_id", "label").agg({"share": "max"}).collect()
    assert {tuple(r) for r in best} == expected and (1, "apache-2.0", 1.0) in expected


def test_shards(spark, folder, texts):
    rows = sharding.document_shards(spark, folder).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("tolerance", [0.0, 0.05])
def test_shards_are_balanced_and_keep_copies_together(spark, tolerance):
    rng = random.Random(8)
    texts = [None, "", *["x" * rng.randrange(400) for _ in range(900)], *["often " * 20] * 300, *["some " * 4] * 20, "long" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.balanced_shards(docs, 5, tolerance).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, places = collections.Counter(), collections.defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        places[texts[r.doc_id] or ""].add(r.shard)
    equal = sum(sizes.values()) / 5
    assert set(sizes) == set(range(5))
    assert all(abs(s - equal) <= tolerance * equal + 2001 for s in sizes.values())
    divided = [t for t, shards in places.items() if len(shards) > 1]
    assert len(divided) <= 4
    copies = collections.Counter(t or "" for t in texts)
    assert all(copies[t] * (len(t) + 1) > tolerance * equal for t in divided)


def test_benchmark_items_with_edits(spark, texts):
    item = random_text(40)
    edited = item.replace(" ", "_", 3).translate({low: high for high, low in FOLD.items()})
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    rows = [(1, f"before {item} after"), (2, f"é {edited}"), (3, item[: len(item) // 2]), (4, None), (5, "")]
    found = contamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 1, 0), (2, 1, 3)}
    exact = next(r for r in found if r.doc_id == 1)
    assert rows[0][1].encode()[exact.first_byte : exact.last_byte].decode() == item


def test_languages_on_held_out_texts(spark):
    letters = {"aa": "abcde ", "bb": "vwxyz ", "cc": "éèàçù "}
    rows = [(i, "".join(RNG.choice(letters[lang]) for _ in range(300)), lang) for i in range(240) for lang in [sorted(letters)[i % 3]]]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 !!", None)], "doc_id long, text string, lang string")
    net = language.fit_languages(docs, docs.doc_id % 2 == 0)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, net).collect()}
    assert all(got[i][0] == lang for i, _, lang in rows if i % 2)
    assert got[900] == got[901] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())


def test_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 700)
    long, noise = "<p>é</p>" * 300, "".join(chr(RNG.randrange(32, 9000)) for _ in range(3000))
    pages = {1: long, 2: long, 5: long, 3: "short", 4: "short", 6: None, 7: "", 8: noise}
    df = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\n x", h) for i, h in pages.items()], "page_id long, url string, html string")
    target = f"file://{tmp_path}/archives"
    for size in (97, 10**6):
        rows = warc.read_archives(warc.write_archives(df, target), target, size).collect()
        assert {r.page_id: r.refers_to for r in rows} == {i: 5 if i in (1, 2) else None for i in pages} and len(rows) == len(pages)
        for r in rows:
            payload = (pages[r.page_id] or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert r.payload is None if r.refers_to else bytes(r.payload) == payload


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for job in (warc.archived_pages, language.document_languages, licenses.document_licenses, repeats.documents_without_repeats,
                neardup.documents_near_duplicates, contamination.contaminated_documents, packing.packed_documents,
                quality.document_quality, training_order.documents_in_training_order, sharding.document_shards):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    packed = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.8 * docs.count() < len(kept) < docs.count()


def test_pipeline_keeps_unlabelled_documents(spark):
    import corpus_pipeline

    rows = [(1, "plain words", None), (2, "123 !!", None), (3, None, None), (4, "", "en"), (5, "слово", None), (6, "語 7", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 5, 6]
