"""Round trips through archives on disk, by frame, by record and with a plain decompressor."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from cadenza.llm import warc

PAGES = "page_id long, url string, html string, digest string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2000)
    htmls = ["same é", None, "", "x" * 50_000, "a\r\n\r\nWARC/1.1\r\n\r\n"] + [f"<p>{i}</p>" * 9 for i in range(60)] + ["same é"] * 30
    rows = [(i, f"http://e.example/ä b\n{i}" if i % 9 else None, h, "d") for i, h in enumerate(htmls)]
    index = warc.write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "new"))
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    last = {h or "": i for i, h in enumerate(htmls)}
    assert len(got) == len(rows)
    for i, url, html, _ in rows:
        first = last[html or ""]
        assert got[i].url == (url or "about:blank")
        assert (got[i].payload_bytes, got[i].payload_digest) == (len((html or "").encode()), digest(html))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == first else ("revisit", first))
        assert got[i].payload == ((html or "").encode() if i == first else None)
    some = index.where("page_id in (3, 4, 70)")
    assert {r.page_id: r for r in warc.read_records(some).collect()} == {i: got[i] for i in (3, 4, 70)}
    for path in (tmp_path / "new").iterdir():
        with path.open("rb") as file:
            assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_repeated_and_missing_ids(spark):
    rows = [(1, "u", "t", None), (1, "u", "t", None), (None, "u", "t", None), (None, None, "other", None)]
    got = warc.read_archives(warc.write_archives(spark.createDataFrame(rows, PAGES))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [(0, "response", 0), (0, "revisit", 1), (1, "response", 0), (1, "response", 0)]
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES))).count() == 0


def test_addresses_come_back_as_they_were(spark):
    urls = ["http://e.example/a%20b", "http://e.example/a b%zz", "http://e.example/é%C3%A9?q=1&r=%", "\r\nWARC-Type: revisit", "http://e.example/plain"]
    pages = spark.createDataFrame([(k, url, "t", None) for k, url in enumerate(urls)], PAGES)
    assert {r.page_id: r.url for r in warc.read_archives(warc.write_archives(pages)).collect()} == dict(enumerate(urls))


def test_bundles_are_read_by_a_task_each(spark):
    rows = [(k, None, f"text {k}", None) for k in range(64)]
    index = warc.write_archives(spark.createDataFrame(rows, PAGES))
    bundles = index.select("bundle").distinct().count()
    assert warc.read_archives(index).rdd.getNumPartitions() == bundles
