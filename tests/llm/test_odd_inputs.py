"""Inputs that other programs or careless jobs leave behind. All pages and texts are made up for the tests."""

import base64
import gzip
import hashlib

import pytest

from skyblotter.llm import language, warc


def test_archives_of_other_programs(spark, tmp_path):
    """UUIDs as record ids, types without a page, header names in other case, and a response without a length."""
    def record(kind, body, *fields):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"content-length: {len(body)}"]
        return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")

    page = b"<p>hello</p>"
    digest = base64.b32encode(hashlib.sha1(page).digest()).decode()
    name = "WARC-Record-ID: <urn:uuid:5d0f6a5e-0000-4000-8000-00000000000a>"
    data = (record("warcinfo", b"software: x\r\n", name) + record("request", b"GET / HTTP/1.1\r\n\r\n", name)
            + record("response", b"HTTP/1.1 200 OK\r\n\r\n" + page, name, "WARC-Target-URI: http://a.example/x:y")
            + record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 12\r\n\r\n", "warc-record-id: <urn:page:7>",
                     f"WARC-Payload-Digest: sha1:{digest}", "WARC-Refers-To: <urn:page:3>"))
    (tmp_path / "a.warc.gz").write_bytes(data)
    files = spark.createDataFrame([(f"{tmp_path}/a.warc.gz", len(data))], "path string, bytes long")
    for size in (40, 1 << 20):
        rows = sorted(warc.read_archives(files, f"file://{tmp_path}", size).collect(), key=lambda r: r.record_type)
        assert [(r.page_id, r.uri, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows] == [
            (None, "http://a.example/x:y", "response", None, 12, hashlib.sha1(page).hexdigest()),
            (7, None, "revisit", 3, 12, hashlib.sha1(page).hexdigest())]
        assert bytes(rows[0].payload) == page


def test_labelled_rows_without_an_id_are_not_learned_from(spark):
    docs = spark.createDataFrame([(None, "some words", "en"), (None, "other words", "en")], "doc_id long, text string, lang string")
    assert language.fit_languages(docs) is None


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, "", "en", "b"), (3, "one two", "en", "c"), (3, "one two", "en", "c")]])
def test_pipeline_stages_take_odd_tables(spark, tmp_path, rows):
    import corpus_pipeline

    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept_text string")
    spark.createDataFrame([(1, "a benchmark question")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "kept_text"]
    assert {(r.text, r.kept_text) for r in docs.collect()} == {("one two", "c") for _ in rows[:1]}
