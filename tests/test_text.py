"""Text normalization, keys and years on small built rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.functions import keys, text


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


UNICODE_CASES = [
    ("BEYONCE", "beyonce"),
    ("Beyoncé", "beyonce"),
    ("Crazy in Love!!!", "crazy in love"),
    ("Crazy   in    Love", "crazy in love"),
    ("  Hello  ", "hello"),
    ("", ""),
    (None, ""),
    ("Jay-Z", "jay z"),
    ("a_b", "a_b"),
    ("!!!", ""),
    ("ﬁn²", "fin2"),
    ("Łódź", "łodz"),
    ("Straße", "straße"),
    ("東京", "東京"),
    ("Mirabé", "mirabe"),
    ("MIRABE", "mirabe"),
    ("Ka-Vo", "ka vo"),
    ("tab\tand nbsp", "tab and nbsp"),
]


@pytest.mark.parametrize("raw,expected", UNICODE_CASES)
def test_normalize_unicode(spark, raw, expected):
    assert _one(spark, text.normalize_unicode, [raw]) == [expected]


def test_normalize_unicode_spellings_converge(spark):
    a, b = _one(spark, text.normalize_unicode, ["Beyoncé — Crazy In Love", "BEYONCE Crazy in Love"])
    assert a == b


def test_normalize_unicode_matches_python_helper_and_is_idempotent(spark, data_dir):
    names = spark.read.parquet(f"{data_dir}/odd/dump_recordings.parquet").select(F.col("recording_name").alias("v"))
    rows = names.select("v", text.normalize_unicode("v").alias("u")).distinct().collect()
    for r in rows:
        assert r.u == text.fold_text(r.v)
        assert text.fold_text(r.u) == r.u


def test_normalize_unicode_array_keeps_order(spark):
    df = spark.createDataFrame([(["Zoé", "", None, "B"],), ([],)], "v array<string>")
    got = [r[0] for r in df.select(text.normalize_unicode_array("v")).collect()]
    assert got == [["zoe", "", "", "b"], []]


ASCII_CASES = [("Beyoncé", "beyonc"), ("Straße", "stra e"), ("東京", ""), (None, None), ("Rosé Lune", "ros lune"), ("A__b--C", "a__b c")]


@pytest.mark.parametrize("raw,expected", ASCII_CASES)
def test_normalize_ascii(spark, raw, expected):
    assert _one(spark, text.normalize_ascii, [raw]) == [expected]


def test_strip_whitespace_is_python_strip(spark):
    values = ["  a  ", " b　", "\x1cc\x1f", "\td\n", "e", ""]
    assert _one(spark, text.strip_whitespace, values) == [v.strip() for v in values]


YEAR_CASES = [("1999", 1999), ("0", 0), (" 1999", None), ("1999 ", None), ("-5", None), ("1999.0", None), ("n/a", None), ("", None), (None, None), ("99999999999", None), ("1999\n", None)]


@pytest.mark.parametrize("raw,expected", YEAR_CASES)
def test_year_from_text(spark, raw, expected):
    assert _one(spark, text.year_from_text, [raw]) == [expected]


def test_work_key(spark):
    rows = [
        ("T-123", "x", [("A", "a")]),
        (None, "crazy in love", [("Beyoncé", "beyonce")]),
        ("", "t", []),
        (" T-1", "t", []),
        (None, "", []),
    ]
    df = spark.createDataFrame(rows, "iswc string, tn string, artists array<struct<raw:string,norm:string>>")
    got = [r[0] for r in df.select(keys.work_key("iswc", "tn", "artists")).collect()]
    assert got == ["iswc:T-123", "tn:crazy in love|ar:beyonce", "tn:t|ar:", "iswc: T-1", "tn:|ar:"]


def test_recording_key_null_when_part_missing(spark):
    df = spark.createDataFrame([("t", "a"), ("t", None), (None, "a"), ("", "a")], "t string, a string")
    assert [r[0] for r in df.select(keys.recording_key("t", "a")).collect()] == ["tn:t|ar:a", None, None, "tn:|ar:a"]


def test_stable_uuid_form_and_stability(spark):
    df = spark.createDataFrame([("p", "v", 0), ("p", "v", 1), ("p", "v", 0)], "p string, v string, o long")
    ids = [r[0] for r in df.select(keys.stable_uuid("p", "v", "o")).collect()]
    assert ids[0] == ids[2] and ids[0] != ids[1]
    import re

    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)


def test_file_keys(spark):
    df = spark.createDataFrame([("uploads/a/x.CSV",), ("uploads/b/x.csv.gz",), ("uploads/noext",)], "path string")
    cols = keys.file_keys("path")
    got = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [tuple(r) for r in got] == [
        ("csv", "x.CSV", "uploads/a/x.CSV", "silver/x.CSV.json"),
        ("gz", "x.csv.gz", "uploads/b/x.csv.gz", "silver/x.csv.gz.json"),
        ("uploads/noext", "noext", "uploads/noext", "silver/noext.json"),
    ]
