"""Rearranged documents against a direct construction. All texts are made up for the tests."""

import hashlib
import random
import re

from skyblotter.llm import infilling

RNG = random.Random(8)
SPACES, WORDS = [" ", "\n", " \t", "\x0b", "\x1c", " "], ["a", "Wörter", "𝒳y", "<", "P>", "<S", "...", "long" * 30]
TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "has <P> in it", "has <M>", "< S>", "x" * 70_000] + [
    "".join(RNG.choice([*SPACES, *WORDS]) for _ in range(RNG.randrange(60))) for _ in range(400)]


def expected(doc, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    found = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    h = [int(found[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_round_trip(spark):
    docs = spark.createDataFrame([(i * 7 - 50, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "", 0)],
                                 "doc_id long, text string, output string, form int")
    rows = infilling.restored(infilling.rearranged(docs)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[(r.doc_id + 50) // 7]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, text)
        assert r.restored_text == (text or "")
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_other_markers_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two <P> three"), (2, "four")], "doc_id long, text string")
    markers = ("[pre]", "[suf]", "[mid]")
    rows = infilling.restored(infilling.rearranged(docs, percent=100, suffix_first=0, markers=markers), markers).collect()
    assert [r.restored_text for r in rows] == ["one two <P> three", "four"]
    assert all(re.fullmatch(r"\[pre\].*\[suf\].*\[mid\].*", r.output) for r in rows)
    assert infilling.rearranged(spark.createDataFrame([], "doc_id long, text string")).collect() == []
