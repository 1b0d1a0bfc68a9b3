"""Secret scans against plain Python. All passwords, keys and tokens here are made up for the tests."""

import hashlib
import math
import random
import re
import string
from collections import Counter

from skyblotter.llm import credentials

RNG = random.Random(5)
FORMS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def random_string(letters, n):
    return "".join(RNG.choice(letters) for _ in range(n))


BASE64, HEX = string.ascii_letters + string.digits + "+/", "0123456789abcdef"
TEXTS = [
    None, "", " ", "nothing here", "é password: hunter2hunter2\n𝒳 token='abc' Secret = \"zzzzzzzzzzzz.z\"",
    "token=secret:abcdefghijklmnop", "API_KEY:AKIA" + "Q7" * 9, "AKIAAKIA", "0123456789abcdef0", "0123456789abcde",
    "id 123e4567-e89b-12d3-a456-426614174000 end", "call_the_function_number_2_of_this_long_name_again",
    "12345678901234567890123456789012", f"key {random_string(BASE64, 40)} and {random_string(BASE64, 40)}!",
    " ".join(f"password={random_string(HEX, 12 + i % 9)}" for i in range(1500)),
    "a1" * 400 + random_string(BASE64, 700) + "b2" * 500 + random_string(BASE64, 30), "Ä" * 3000 + random_string(HEX.upper(), 64),
]


def expected_base(text):
    found = [(m.start(), k, m.end()) for kind, (pattern, ok) in enumerate(FORMS.values())
             for m in re.finditer(pattern, text or "") if ok(m) for k in [kind]]
    return [(s, list(FORMS)[k], e) for s, k, e in sorted(found)]


def expected_random(text, base):
    """Parts of long strings covered by windows of high entropy, each counted from scratch."""
    spans, size = [], credentials.WINDOW
    for run in re.finditer(r"[A-Za-z0-9+/_-]{20,}", text or ""):
        own = run[0]
        if not re.search("[0-9]", own) or not re.search("[A-Za-z]", own) or any(re.search(p, own) for p in credentials.ALLOWED.values()):
            continue
        least = next(bits for pattern, bits in credentials.CLASSES.values() if re.search(pattern, own))
        stretches = []
        for i in range(len(own) - size + 1):
            counts = Counter(own[i : i + size]).values()
            if -sum(n / size * math.log2(n / size) for n in counts) >= least - 1e-12:
                if stretches and i <= stretches[-1][1]:
                    stretches[-1][1] = i + size
                else:
                    stretches.append([i, i + size])
        spans += [(run.start() + a, "entropy", run.start() + b) for a, b in stretches]
    return [s for s in spans if not any(a <= s[0] and b >= s[2] for a, _, b in base)]


def test_spans_against_python(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "token=abcdefghijklmn", "", 0)],
                                 "doc_id long, text string, spans string, fixed int")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in credentials.secret_spans(docs).collect()}
    order = [*FORMS, "entropy"]
    for i, text in enumerate(TEXTS):
        base = expected_base(text)
        assert got[i] == sorted(base + expected_random(text, base), key=lambda s: (s[0], order.index(s[1]))), i
    assert len(got) == len(TEXTS) and len(got[14]) >= 1500
    assert [k for _, k, _ in got[15]].count("entropy") == 2 and not got[10] and not got[11]


def test_reported_digest_and_odd_tables(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in credentials.document_secrets(spark, str(tmp_path)).collect():
        base = expected_base(TEXTS[r.doc_id])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in base) for kind in FORMS)
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, k, b in base).encode()).hexdigest()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert credentials.secret_spans(empty).collect() == []


def test_random_strings_are_told_from_names(spark):
    """Most random keys are found, names with a number in them are not."""
    syllables = ["get", "user", "name", "list", "of", "open", "Order", "_", "-", "/", "Item", "price", "2", "total", "View", "data"]
    keys = [random_string(BASE64, 40) for _ in range(200)]
    names = ["v1" + "".join(RNG.choice(syllables) for _ in range(9)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(keys + names)), "doc_id long, text string")
    found = {r.doc_id for r in credentials.secret_spans(docs).where("size(spans) > 0").collect()}
    assert sum(i in found for i in range(200)) > 190
    assert sum(i in found for i in range(200, 400)) < 20
