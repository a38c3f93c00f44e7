"""Upload readers on made-up files covering the odd cases of each format.

Every file here is invented for the test, including the deliberately broken ones
(invalid UTF-8, truncated XML, fake gzip bytes, malformed JSON).
"""

from __future__ import annotations

import datetime as dt

import pytest

from cadenza.sources import uploads

LISTING = "path string, version_id string, modification_time timestamp, length long, content binary"


def _scan(spark, files):
    when = dt.datetime(2026, 1, 5)
    rows = [(p, "v1", when, len(c), c) for p, c in files]
    found = uploads.read_files(spark.createDataFrame(rows + rows[:1], LISTING))  # the first file is listed twice
    works, rejects = uploads.works(found), uploads.rejects(found)
    by_file = {}
    for r in works.collect():
        by_file.setdefault(r.path, []).append(r)
    for v in by_file.values():
        v.sort(key=lambda r: r.row_ordinal)
    return by_file, {r.path: r.reason for r in rejects.collect()}


def test_csv_cases(spark):
    files = [
        ("a.csv", b"title,artist,iswc,year\r\nHarbour,Mila Torv,,1964\r\n"),
        ("b.CSV", b"year,iswc,artist,title\n1999,T-1,A,Song\n"),
        ("c.csv", b"Title,artist\nX,Y\n"),
        ("d.csv", "﻿title,artist\nBom,Z\n".encode()),
        ("e.csv", b'title,artist,year\n"Multi\r\nLine, quoted ""x""",A, 1999\nShort\n\n  Padded  ,B,-5\n'),
        ("f.csv", b"title,artist\n"),
        ("g.csv", b""),
        # Made up for the test: bytes that are not valid UTF-8.
        ("h.csv", b"title,artist\n\xff\xfe,bad\n"),
        ("i.txt", b"notes"),
        ("j.csv.gz", b"\x1f\x8b"),
    ]
    works, rejects = _scan(spark, files)
    a = works["a.csv"][0]
    assert (a.title_raw, a.title_normalized, a.iswc, a.first_release_year) == ("Harbour", "harbour", None, 1964)
    assert [(x.name_raw, x.name_normalized) for x in a.artists] == [("Mila Torv", "mila torv")]
    b = works["b.CSV"][0]
    assert (b.title_raw, b.iswc, b.first_release_year, b.source_format) == ("Song", "T-1", 1999, "csv")
    assert works["c.csv"][0].title_raw == ""
    assert works["d.csv"][0].title_raw == "Bom"
    e = works["e.csv"]
    assert [r.title_raw for r in e] == ['Multi\nLine, quoted "x"', "Short", "Padded"]
    assert [r.first_release_year for r in e] == [None, None, None]
    assert e[1].artists == []
    assert "f.csv" not in works and "g.csv" not in works and "f.csv" not in rejects and "g.csv" not in rejects
    assert set(rejects) == {"h.csv", "i.txt", "j.csv.gz"}


def test_json_cases(spark):
    files = [
        ("a.json", b'[{"title": " T ", "artists": ["A", "B"], "iswc": "T-1", "id": 5, "isrcs": ["X"], "first-release-year": 1999.7}]'),
        ("b.json", b'{"works": [{}]}'),
        ("c.json", b"{}"),
        ("d.json", b'{"title": "x"}'),
        ("e.Json", b'[{"artists": [], "artist": "A", "year": 0}, {"artists": ["", "B"], "year": "0"}, {"artist": "S", "year": " 1999", "id": 0}]'),
        ("f.json", b'[{"title": "x", "year": "n/a"}]'),
        ("g.json", b'[{"title": "x", "title": "y"}]'),
        ("h.json", b"[1]"),
        ("i.json", b"not json"),
        ("j.json", b"[]"),
    ]
    works, rejects = _scan(spark, files)
    a = works["a.json"][0]
    assert (a.title_raw, a.iswc, a.first_release_year, a.isrcs, a.identifiers) == ("T", "T-1", 1999, ["X"], {"musicbrainz": "5"})
    assert [x.name_raw for x in a.artists] == ["A", "B"]
    b = works["b.json"]
    assert len(b) == 1 and b[0].title_raw == "" and b[0].artists == [] and b[0].identifiers == {}
    assert "c.json" not in works and "c.json" not in rejects and "j.json" not in rejects
    e = works["e.Json"]
    assert [[x.name_raw for x in r.artists] for r in e] == [["A"], ["B"], ["S"]]
    assert [r.first_release_year for r in e] == [None, 0, 1999]
    assert e[2].identifiers == {}
    assert set(rejects) == {"d.json", "f.json", "g.json", "h.json", "i.json"}


def test_xml_cases(spark):
    files = [
        ("a.xml", b'<?xml version="1.0"?><catalog><work><title> Paper Lanterns </title><artist>Odyss\xc3\xa9</artist><artist>Tam-O</artist><iswc>T-1</iswc><year>1987</year></work><work><title>Harbour</title><year> 1964</year></work><group><work><title>deep</title></work></group></catalog>'),
        ("b.XML", b'<feed xmlns="http://example.com/ns"><work><title>ns</title></work></feed>'),
        ("c.xml", b"<feed><work><title>cut</title>"),
        ("d.xml", b"<feed></feed>"),
        ("e.xml", b"<list><work><iswc> </iswc><title>A &amp; B</title></work></list>"),
    ]
    works, rejects = _scan(spark, files)
    a = works["a.xml"]
    assert [r.title_raw for r in a] == ["Paper Lanterns", "Harbour"]
    assert [[x.name_raw for x in r.artists] for r in a] == [["Odyssé"], []]
    assert a[0].title_normalized == "paper lanterns" and a[0].iswc == "T-1" and a[0].first_release_year == 1987
    assert a[1].first_release_year is None and a[1].iswc is None
    assert "b.XML" not in works and "b.XML" not in rejects and "d.xml" not in works
    e = works["e.xml"][0]
    assert (e.title_raw, e.iswc) == ("A & B", " ")
    assert set(rejects) == {"c.xml"}


@pytest.mark.parametrize("fmt", ["csv", "json", "xml"])
def test_same_works_in_three_formats_agree(spark, fmt):
    docs = {
        "csv": "title,artist,iswc,year\nÉté,Zoé,,1999\nNuit,Léa,T-9,2001\n".encode(),
        "json": '[{"title": "Été", "artist": "Zoé", "year": 1999}, {"title": "Nuit", "artists": ["Léa"], "iswc": "T-9", "year": "2001"}]'.encode(),
        "xml": "<r><work><title>Été</title><artist>Zoé</artist><year>1999</year></work><work><title>Nuit</title><artist>Léa</artist><iswc>T-9</iswc><year>2001</year></work></r>".encode(),
    }
    works, _ = _scan(spark, [(f"w.{fmt}", docs[fmt])])
    got = [(r.title_raw, r.title_normalized, [tuple(x) for x in r.artists], r.iswc, r.first_release_year) for r in works[f"w.{fmt}"]]
    assert got == [("Été", "ete", [("Zoé", "zoe")], None, 1999), ("Nuit", "nuit", [("Léa", "lea")], "T-9", 2001)]


def test_files_are_read_whole_or_not_at_all(spark):
    cell = "x" * 200_000
    files = [
        ("long.csv", f"title,artist\n{cell},A\n".encode()),
        ("tail.json", b'[{"title": "a"}] rest'),
        ("lines.json", b'{"works": [{"title": "a"}]}\n{"works": [{"title": "b"}]}'),
        ("two.json", b'[{"title": "a"}], []'),
        ("good.json", b' [{"title": "a"}]\n'),
    ]
    works, rejects = _scan(spark, files)
    assert {path: [r.title_raw for r in rows] for path, rows in works.items() if rows} == {"long.csv": [cell], "good.json": ["a"]}
    assert set(rejects) == {"tail.json", "lines.json", "two.json"}


def test_xml_fields_and_documents(spark):
    # Made up for the test, broken documents included.
    files = [
        ("tail.xml", b"<r><work><title>a</title></work></r> rest"),
        ("roots.xml", b"<r><work><title>a</title></work></r><r/>"),
        ("space.xml", b'<r><work xmlns="u"><title>a</title></work><work><title>b</title></work></r>'),
        ("child.xml", b"<r><work><title>A<b>x</b>z</title></work></r>"),
        ("latin.xml", '<?xml version="1.0" encoding="ISO-8859-1"?><r><work><title>Été</title></work></r>'.encode("latin-1")),
        ("empty.xml", b""),
    ]
    works, rejects = _scan(spark, files)
    assert {path: [r.title_raw for r in rows] for path, rows in works.items()} == {"space.xml": ["b"], "child.xml": ["A"], "latin.xml": ["Été"]}
    assert set(rejects) == {"tail.xml", "roots.xml", "empty.xml"}


def test_json_ids_keep_all_digits(spark):
    works, _ = _scan(spark, [("ids.json", b'[{"id": 18446744073709551615}, {"id": 12345678.5}, {"id": "x1"}, {"id": 0}, {"id": -7}]')])
    assert [r.identifiers.get("musicbrainz") for r in works["ids.json"]] == ["18446744073709551615", "12345678.5", "x1", None, "-7"]


def test_numbers_beyond_a_float(spark):
    long = "9" * 42
    texts = [long, "0.00001", "5.0", "1e3", f"{long}.50", "1e400", "1e999999999", "0e5"]
    items = ", ".join(f'{{"id": {text}, "n": 1e400, "m": {"7" * 5000}}}' for text in texts)
    works, rejects = _scan(spark, [("n.json", f"[{items}]".encode()), ("y.json", b'[{"year": 1e400}, {"year": 12345678901234567890}]')])
    assert not rejects
    ids = [r.identifiers.get("musicbrainz") for r in works["n.json"]]
    assert ids == [long, "0.00001", "5", "1000", f"{long}.5", "1E+400", "1E+999999999", None]
    assert [r.first_release_year for r in works["y.json"]] == [None, None]


def test_other_formats_by_their_own_reader(spark):
    readers = {**uploads.READERS, "lst": lambda content: [[line, None, None, None] for line in content.decode().splitlines()]}
    files = spark.createDataFrame([("a.lst", "v1", dt.datetime(2026, 1, 5), 3, b"x\ny")], LISTING)
    assert sorted(r.title_raw for r in uploads.works(uploads.read_files(files, readers)).collect()) == ["x", "y"]


def test_plan_names_each_json_field_a_few_times(spark):
    """A field that is named anew for each of its uses makes every small load wait for its plan."""
    files = uploads.read_files(spark.createDataFrame([("a.json", "v1", dt.datetime(2026, 1, 5), 2, b"[]")], LISTING))
    plan = files._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.count("try_variant_get") < 200
