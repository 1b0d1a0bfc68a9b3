"""Find passwords, keys and tokens in texts.

Three kinds of secrets have a form of their own: assignments to names such as ``password``,
access keys with a fixed beginning, and long hexadecimal strings. Others show only in being
random. So a window slides over every long string of letters and digits, and where the
entropy of its characters is too high for words or names, the string is reported too.

The counts behind the entropy change by one character at each end as the window moves.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyblotter.llm.columns import let

# Patterns of Spark's regular expressions, each with the least length of its last group.
FORMS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
ENTROPY = "entropy"

# A whole run of these characters that has a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
# Characters of a candidate, and from how many bits a character on a window of it is no word
# or name. The first class that fits counts. A candidate without letters is a number.
CLASSES = {
    "hexadecimal": (r"^[0-9A-Fa-f]+$", 3.0),
    "letters and digits": (r"^[0-9A-Za-z]+$", 3.8),
    "base64": (r"^[0-9A-Za-z+/_-]+$", 3.9),
}
# Candidates that only look random.
ALLOWED = {
    "uuid": r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "alphabet": r"(?i)abcdefghij|0123456789",
    "placeholder": r"(?i)example|placeholder|xxxxxxxx",
}

BLOCK = 512
SPAN = "array<struct<start:bigint,kind:string,end:bigint>>"


def running_totals(sizes: Column) -> Column:
    """Each number of an array plus all before it.

    Adding to an array copies it, so sums are built in blocks to keep long arrays affordable.
    """
    def summed(numbers: Column) -> Column:
        return F.aggregate(numbers, F.array().cast("array<bigint>"), lambda sums, x: F.concat(
            sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + x)))

    blocks = let(sizes, lambda s: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(s), F.lit(BLOCK)), lambda b: b < F.size(s)),
        lambda b: summed(F.slice(s, b + 1, BLOCK))))
    return let(blocks, lambda parts: let(
        summed(F.transform(parts, lambda p: F.element_at(p, -1))), lambda ends: F.flatten(F.transform(parts, lambda p, b: let(
            F.coalesce(F.get(ends, b - 1), F.lit(0)), lambda start: F.transform(p, lambda x: start + x))))))


def places(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``found`` of all matches from left to right, counted in characters."""
    def placed(found: Column) -> Column:
        sizes = let(F.split(text, pattern), lambda gaps: F.transform(
            found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long")))
        return let(running_totals(sizes), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("found"))))

    # A text without a match isn't split.
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,found:string>>")))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def random_windows(text: Column, least_bits: Column, window: int = WINDOW) -> Column:
    """Starts of the windows of a short ASCII text whose characters have that entropy or more.

    With ``n`` of each character, the entropy is log2(window) - sum(n * log2(n)) / window. The
    counts are kept in a string with a place for each character from ``+`` to ``z``.
    """
    # The character before the window leaves it, then the next one enters.
    moves = F.flatten(F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(i > window, F.array(
        F.struct((i - window).alias("at"), F.lit(-1).alias("by")), F.struct(i.alias("at"), F.lit(1).alias("by"))
    )).otherwise(F.array(F.struct(i.alias("at"), F.lit(1).alias("by"))))))

    def moved(state: Column, move: Column) -> Column:
        place = F.ascii(F.substring(text, move.at, F.lit(1))) - ord("+") + 1
        return let(place, lambda p: let(F.ascii(F.substring(state.counts, p, F.lit(1))) - ord("0"), lambda n: let(
            state["sum"] + _weight(n + move.by) - _weight(n), lambda total: F.struct(
                F.overlay(state.counts, F.char(n + move.by + ord("0")), p, F.lit(1)).alias("counts"),
                total.alias("sum"),
                F.when((move.by > 0) & (move.at >= window) & (log2(window) - total / window >= least_bits), F.concat(
                    state.found, F.array(move.at - window))).otherwise(state.found).alias("found")))))

    start = F.struct(F.lit("0" * (ord("z") - ord("+") + 1)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.array().cast("array<int>").alias("found"))
    return F.aggregate(moves, start, moved, lambda state: state.found)


def random_stretches(text: Column, window: int = WINDOW) -> Column:
    """``start`` and ``end`` of the parts of a candidate that its random windows cover."""
    least = reduce(lambda case, c: case.when(text.rlike(c[0]), c[1]), CLASSES.values(), F.when(F.lit(False), 0.0))
    # Blocks overlap, so that each window lies in one of them.
    starts = F.flatten(F.transform(F.sequence(F.lit(0), F.length(text) - window, F.lit(BLOCK)), lambda b: F.transform(
        random_windows(F.substring(text, b + 1, F.lit(BLOCK + window - 1)), least, window), lambda i: b + i)))
    return let(starts, lambda s: let(
        F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1) > x + window, F.lit(True))),
        lambda lasts: F.transform(
            F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1) < x - window, F.lit(True))),
            lambda x, i: F.struct(x.alias("start"), (F.get(lasts, i) + window).alias("end")))))


def secret_spans(docs: DataFrame, allowed: dict[str, str] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``kind``, ``end``) of the secrets in every text, by their start.

    Places are counted in characters, and ``end`` is the first one after the secret. Matches of
    one kind never overlap; a random string that lies within another secret isn't told again.
    ``allowed`` are patterns of strings that are no secrets however random they look; they
    don't apply to the three fixed forms. A null or empty text has no secrets.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.where("doc_id is not null").select("doc_id", text.alias("text"))

    def formed(kind: str) -> Column:
        pattern, least = FORMS[kind]
        long_enough = F.filter(places(F.col("text"), pattern), lambda p: F.length(F.regexp_extract(p.found, pattern, 1)) >= least)
        return F.transform(long_enough, lambda p: F.struct(p.start.alias("start"), F.lit(kind).alias("kind"), p.end.alias("end")))

    def suspicious(p: Column) -> Column:
        return reduce(lambda ok, known: ok & ~p.found.rlike(known), allowed.values(), p.found.rlike("[A-Za-z]"))

    found = docs.select("doc_id", *[formed(k).cast(SPAN).alias(k) for k in FORMS],
                        F.filter(places(F.col("text"), CANDIDATE), suspicious).alias("candidates"))
    fixed = found.select("doc_id", "candidates", F.concat(*FORMS).alias("fixed"))
    stretches = F.flatten(F.transform("candidates", lambda p: F.transform(random_stretches(p.found), lambda r: F.struct(
        (p.start + r.start).alias("start"), F.lit(ENTROPY).alias("kind"), (p.start + r.end).alias("end")))))
    new = F.filter(stretches.cast(SPAN), lambda r: ~F.exists("fixed", lambda s: (s.start <= r.start) & (s.end >= r.end)))
    rank = F.create_map(*[F.lit(x) for i, k in enumerate([*FORMS, ENTROPY]) for x in (k, i)])
    ordered = F.sort_array(F.transform(F.concat("fixed", new), lambda s: F.struct(
        s.start.alias("start"), rank[s.kind].alias("rank"), s.kind.alias("kind"), s.end.alias("end"))))
    return fixed.select("doc_id", F.transform(ordered, lambda s: F.struct(s.start, s.kind, s.end)).cast(SPAN).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each fixed form every document has, and where all secrets stand."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(told(F.filter("spans", lambda s: s.kind != ENTROPY)), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
