"""Readers of uploaded work lists (CSV, JSON, XML) held as file versions in a listing or raw table.

The input is a DataFrame of file versions, ``path, version_id,
modification_time, length, content`` (a ``binaryFile`` listing or the raw
table has this shape). Files are spread over tasks; each file is read once and
whole, or it fails as a whole with a reason. The format is the lower-cased text
after the path's last dot and picks the reader. A version listed twice is the
same file twice and counts once; copies are dropped by the place of their
records, so no file's bytes are shuffled.

* CSV: cells by exact header name (the last column of a repeated name wins),
  standard quoting, fully empty lines skipped, a byte-order mark ignored.
* JSON: a top-level array or ``{"works": [...]}``; fields fall back when they are
  empty; invalid JSON, a repeated key, a non-object item or a year that cannot
  become an integer fails the file. Items are read as VARIANT.
* XML: the root's direct ``<work>`` children without namespace, the first of each
  field, and of a field the text before its first child element.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Callable, Mapping
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import normalize_unicode, normalize_unicode_array, strip_whitespace, year_from_text
from cadenza.schemas import PARSED_ARTISTS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORK_COLUMNS = [
    "path",
    "version_id",
    "row_ordinal",
    "title_raw",
    "title_normalized",
    "artists",
    "iswc",
    "first_release_year",
]
MIXED_COLUMNS = [*WORK_COLUMNS, "source_format", "isrcs", "identifiers"]
FILE_KEY = ["path", "version_id"]
#: The cells of a record, in the order in which readers give them.
CELLS = ("title", "artist", "iswc", "year")
#: Whole numbers of fewer digits are exact in a VARIANT.
VARIANT_DIGITS = 38


def file_format(path: Column | str = "path") -> Column:
    """The lower-cased text after the last dot (the whole path when there is none)."""
    return F.lower(F.substring_index(F.col(path) if isinstance(path, str) else path, ".", -1))


# ---------------------------------------------------------------- from bytes to records


def csv_records(content: bytes) -> list[list[str | None]]:
    """The ``CELLS`` of every record after the header; line breaks inside quoted cells come back as ``\\n``."""
    csv.field_size_limit(sys.maxsize)
    text = content.decode("utf-8-sig").replace("\r\n", "\n").replace("\r", "\n")
    records = csv.reader(io.StringIO(text))
    place = {name: at for at, name in enumerate(next(records, []))}
    wanted = [place.get(name, sys.maxsize) for name in CELLS]
    return [[cells[at] if at < len(cells) else None for at in wanted] for cells in records if cells]


def xml_records(content: bytes) -> list[list[str | None]]:
    """The ``CELLS`` of every work below the root, in any encoding that the document declares."""
    return [[work.findtext(name) for name in CELLS] for work in ElementTree.fromstring(content).iterfind("work")]


class _Number(float):
    """A number beyond a float's digits or range: the nearest float, with ``exact`` as it was written."""

    def __new__(cls, text: str) -> _Number:
        number = super().__new__(cls, max(-sys.float_info.max, min(sys.float_info.max, float(text))))
        number.exact = Decimal(text)
        return number


def _digits(number: int | _Number) -> str:
    """A number in its shortest decimal text; powers of ten beyond a float's range stay powers."""
    exact = getattr(number, "exact", Decimal(number)) if isinstance(number, _Number) else Decimal(number)
    sign, figures, power = exact.as_tuple()
    while power < 0 and figures[-1] == 0:
        figures, power = figures[:-1], power + 1
    exact = Decimal((sign, figures, power))
    return format(exact, "f" if abs(exact.adjusted()) <= sys.float_info.max_10_exp else "")


def _object(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("an object repeats a key")
    if type(found.get("id")) in (int, _Number) and found["id"]:
        found["id"] = _digits(found["id"])  # as text, since a VARIANT would round it
    return found


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_records(content: bytes) -> list[list[str]]:
    """The JSON text of every item, so that a file may be larger than one VARIANT."""
    document = json.loads(
        content.decode("utf-8-sig"),
        object_pairs_hook=_object,
        parse_constant=_no_constant,
        parse_float=_Number,
        parse_int=lambda text: int(text) if len(text) < VARIANT_DIGITS else _Number(text),
    )
    if isinstance(document, dict) and document:
        if "works" not in document:
            raise ValueError("object without works")
        document = document["works"]
    if not isinstance(document, list) and document != {}:
        raise ValueError("not a list of works")
    return [[json.dumps(item)] for item in document]


Reader = Callable[[bytes], list[list[str | None]]]

#: What reads a file of each format. A reader returns the ``CELLS`` of each record, and raises ``ValueError`` for a bad file.
READERS: Mapping[str, Reader] = {"csv": csv_records, "json": json_records, "xml": xml_records}


def _split_with(readers: Mapping[str, Reader]):
    """A function of format and content that gives a file's records or the reason why it can't be read."""

    def split_one(fmt: str, content: bytes | None) -> tuple[list, str | None]:
        if fmt not in readers:
            return [], f"unsupported format: {fmt}"
        if content is None:
            return [], "no content"
        try:
            return readers[fmt](content), None
        except (ValueError, LookupError, RecursionError, csv.Error, ElementTree.ParseError) as err:
            return [], f"malformed {fmt}: {err}"

    @F.pandas_udf("records array<array<string>>, error string")
    def split(formats: pd.Series, contents: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([split_one(*file) for file in zip(formats, contents)], columns=["records", "error"])

    return split


def split_files(listing: DataFrame, readers: Mapping[str, Reader] = READERS) -> DataFrame:
    """``(path, version_id, modification_time, source_format, reason, row_ordinal, cells)``: the records of all files.

    A file that can't be read gives one row with a ``reason``, and a file without
    records one row without; both have no ``row_ordinal``.
    """
    file = [*FILE_KEY, "modification_time", "source_format"]
    files = listing.withColumn("source_format", file_format())
    content = F.when(F.col("source_format").isin(*readers), F.col("content"))
    files = files.select(*file, _split_with(readers)("source_format", content).alias("split")).select(*file, "split.*")
    items = F.when(F.col("source_format") == "json", F.transform("records", lambda cells: F.try_parse_json(cells[0])))
    item_error = F.get(F.filter(F.transform(items, _item_error), lambda error: error.isNotNull()), 0)
    files = files.withColumn("reason", F.coalesce("error", item_error))
    records = F.posexplode_outer(F.when(F.col("reason").isNull(), F.col("records")))
    return files.select(*file, "reason", records.alias("row_ordinal", "cells")).dropDuplicates([*FILE_KEY, "row_ordinal"])


def text_cells(listing: DataFrame) -> DataFrame:
    """The ``CELLS`` of every CSV and XML record as they are in the file."""
    rows = split_files(listing.where(file_format().isin("csv", "xml"))).where("row_ordinal is not null")
    return rows.select(*FILE_KEY, F.col("row_ordinal").cast("bigint"), *[F.get("cells", F.lit(k)).alias(n) for k, n in enumerate(CELLS)])


# ---------------------------------------------------------------- fields of JSON items


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that stands in the plan once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(item: Column, name: str) -> Column:
    return F.try_variant_get(item, f"$['{name}']", "variant")


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value: not null, false, 0, '', [] or {}; missing is falsy."""
    return _let(v, _truthy)


def _truthy(v: Column) -> Column:
    k = _kind(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(k == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(_is_number(k), F.try_variant_get(v, "$", "double") != 0)
        .when(k.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(k.startswith("OBJECT"), k != "OBJECT<>")
        .otherwise(F.lit(True))
    )


def _first_truthy(a: Column, b: Column) -> Column:
    return F.coalesce(_if_truthy(a), _if_truthy(b))


def _if_truthy(v: Column, use: Callable[[Column], Column] = lambda v: v) -> Column:
    """``use`` of a JSON value, null for a falsy one."""
    return _let(v, lambda v: F.when(_truthy(v), use(v)))


def _as_text(v: Column) -> Column:
    """A JSON value as text; numbers in their shortest decimal form, with all digits."""
    value = F.try_variant_get(v, "$", "string")
    return F.when(_kind(v) == "BOOLEAN", F.initcap(value)).otherwise(value)


def _texts(v: Column) -> Column:
    """A list of texts, or any other JSON value as the only text of one."""
    return F.when(_kind(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>")).otherwise(F.array(_as_text(v)))


_INT_TEXT = r"(?U)\A[\s\x{1c}-\x{1f}]*[+-]?[0-9]+[\s\x{1c}-\x{1f}]*\z"


def _year(value: Column) -> Column:
    """The chosen year value, following Python's ``int()``."""
    k = _kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull(), F.lit(None))
        .when(k == "STRING", F.when(text.rlike(_INT_TEXT), strip_whitespace(text).try_cast("int")))
        .when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("int"))
        .when(_is_number(k), F.try_variant_get(value, "$", "double").try_cast("int"))
    ).cast("int")


def _year_error(value: Column) -> Column:
    """Why ``_year`` has no integer for a value, or null."""
    k = _kind(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when((k == "STRING") & ~text.rlike(_INT_TEXT), F.concat(F.lit("year is not an integer: "), text))
        .when(~((k == "STRING") | (k == "BOOLEAN") | _is_number(k)), F.lit("year is not a number or text"))
    )


def _year_value(item: Column) -> Column:
    return _first_truthy(_field(item, "first-release-year"), _field(item, "year"))


def _artists_value(item: Column) -> Column:
    return _first_truthy(_field(item, "artists"), _field(item, "artist"))


def _kept(src: Column) -> Column:
    return F.filter(F.try_variant_get(src, "$", "array<variant>"), _truthy)


def _artist_names(src: Column) -> Column:
    """The names in the chosen artists value: a string made a list, empty ones dropped."""
    k = _kind(src)
    return (
        F.when(src.isNull(), F.array().cast("array<string>"))
        .when(k == "STRING", F.array(F.try_variant_get(src, "$", "string")))
        .when(k.startswith("ARRAY"), F.transform(_kept(src), lambda e: F.try_variant_get(e, "$", "string")))
    )


def _artists_error(src: Column) -> Column:
    """Why the chosen artists value has no names, or null."""
    k = _kind(src)
    bad_element = F.exists(_kept(src), lambda e: _kind(e) != "STRING")
    return (
        F.when(src.isNull(), F.lit(None).cast("string"))
        .when(k == "STRING", F.lit(None))
        .when(k.startswith("ARRAY"), F.when(bad_element, F.lit("an artist is not text")))
        .otherwise(F.lit("artists are not text or a list"))
    )


def _item_error(item: Column) -> Column:
    """Why an item fails its file, or null."""
    return F.coalesce(
        F.when(item.isNull(), F.lit("an item is too large")),
        F.when(~_kind(item).startswith("OBJECT"), F.lit("an item is not an object")),
        _if_truthy(_field(item, "title"), lambda title: F.when(_kind(title) != "STRING", F.lit("title is not text"))),
        _let(_year_value(item), _year_error),
        _let(_artists_value(item), _artists_error),
    )


# ---------------------------------------------------------------- canonical works


def read_files(listing: DataFrame, readers: Mapping[str, Reader] = READERS) -> DataFrame:
    """The canonical works of all files, with ``modification_time`` and ``reason``.

    As in ``split_files``, files that failed and files without records have one row
    each, without ``row_ordinal``. ``works`` and ``rejects`` tell the rows apart;
    jobs that need both write this frame first, so that files are read once.
    """
    is_json, item = F.col("source_format") == "json", F.col("item")
    title, artist, iswc, year = (F.get("cells", F.lit(k)) for k in range(len(CELLS)))
    artist = strip_whitespace(F.coalesce(artist, F.lit("")))
    json_title, json_iswc, isrcs, ident = (_field(item, name) for name in ("title", "iswc", "isrcs", "id"))
    json_year, json_names = _let(_year_value(item), _year), _let(_artists_value(item), _artist_names)
    no_texts, no_ids = F.array().cast("array<string>"), F.create_map().cast("map<string,string>")

    rows = split_files(listing, readers).withColumn("item", F.when(is_json, F.try_parse_json(F.get("cells", F.lit(0)))))
    rows = rows.select(
        *FILE_KEY,
        "modification_time",
        "source_format",
        "reason",
        F.col("row_ordinal").cast("bigint"),
        strip_whitespace(F.coalesce(F.when(is_json, _if_truthy(json_title, _as_text)).otherwise(title), F.lit(""))).alias("title_raw"),
        F.when(is_json, json_names).when(F.length(artist) > 0, F.array(artist)).otherwise(no_texts).alias("names"),
        F.when(is_json, _if_truthy(json_iswc, _as_text)).when(F.length(iswc) > 0, iswc).alias("iswc"),
        F.when(is_json, json_year).otherwise(year_from_text(year)).alias("first_release_year"),
        _let(isrcs, lambda v: F.when(_truthy(v), _texts(v)).otherwise(no_texts)).alias("isrcs"),
        _let(ident, lambda v: F.when(_truthy(v), F.create_map(F.lit("musicbrainz"), _as_text(v))).otherwise(no_ids)).alias("identifiers"),
    )
    artists = F.arrays_zip(F.col("names").alias("name_raw"), normalize_unicode_array("names").alias("name_normalized"))
    return rows.withColumns({"title_normalized": normalize_unicode("title_raw"), "artists": artists.cast(PARSED_ARTISTS)}).drop("names")


def works(files: DataFrame) -> DataFrame:
    """The works among the rows of ``read_files``."""
    return files.where("row_ordinal is not null").drop("reason")


def rejects(files: DataFrame) -> DataFrame:
    """``(path, version_id, source_format, reason)`` of the files that ``read_files`` could not read."""
    return files.where("reason is not null").select(*FILE_KEY, "source_format", "reason")
