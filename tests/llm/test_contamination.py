"""Benchmark items in texts against a full alignment of every pair. All texts are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pytest

from skyblotter.llm import contamination
from skyblotter.llm.contamination import ItemIndex, edit_budget


def fewest_edits(item, text):
    """Edits between an item and the stretch of the text that is closest to it."""
    before = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        now = [i]
        for j, b in enumerate(text, 1):
            now.append(min(before[j - 1] + (a != b), before[j] + 1, now[-1] + 1))
        before = now
    return min(before)


@pytest.mark.parametrize("places", [1 << 20, 50])
def test_matches_against_full_alignment(spark, monkeypatch, places):
    monkeypatch.setattr(contamination, "PLACES", places)
    rng = random.Random(9)

    def letters(n, alphabet="abcdefgh "):
        return "".join(rng.choice(alphabet) for _ in range(n))

    def edited(text, n):
        for _ in range(n):
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", "yz"]) + text[at + rng.randrange(2):]
        return text

    items = [letters(rng.randrange(12, 150)) for _ in range(12)] + ["ab" * 30, "-" * 60]
    texts = [letters(40) + edited(rng.choice(items), rng.randrange(9)) + letters(rng.randrange(40)) for _ in range(60)]
    texts += ["ab" * 100, "-" * 59, "-" * 200, "", letters(200)]
    expected = {(t, i): n for t, text in enumerate(texts) for i, item in enumerate(items)
                if (n := fewest_edits(item, text)) <= edit_budget(len(item))}
    found = contamination.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.edits for r in found.collect()} == expected
    assert len(expected) > 20


def test_repetitive_texts_take_bounded_memory():
    index, text = ItemIndex([1], ["-" * 200]), np.frombuffer(b"-" * 200_000, np.uint8)
    tracemalloc.start()
    found = list(index.matches(text, np.array([0, len(text)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(t, i, edits) for t, i, _, _, edits in found] == [(0, 0, 0)]
    assert peak < 400 << 20
