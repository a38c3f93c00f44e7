"""Text normalization of titles and artist names.

Two forms exist, one per write path:

* the ascii form of the bulk path lower-cases a value and turns every run of
  characters outside ``a-z``, ``0-9`` and ``_`` into one space, so accented and
  non-Latin letters are lost;
* the Unicode form of the upload path folds accents (NFKD, then characters
  with a non-zero combining class are dropped), lower-cases, turns anything
  that is neither a word character nor whitespace into a space and collapses
  whitespace. Letters of every script survive.

Both forms agree on ASCII input, so the Unicode form runs natively for ASCII
values and sends only the rest through one Arrow-batched Python function:
Spark has no Unicode normalization built in.
"""

from __future__ import annotations

import re
import unicodedata

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's helpers with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Python's notion of whitespace (str.isspace) in Java regex terms: the Unicode
# White_Space property plus the four information separators U+001C..U+001F.
_WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WHITESPACE = rf"(?U)\A{_WHITESPACE_CLASS}+|{_WHITESPACE_CLASS}+\z"

# Characters that are neither word characters nor whitespace, in Python terms.
_NOT_WORD_OR_SPACE = re.compile(r"[^\w\s]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ascii(value: Column | str) -> Column:
    """The bulk path's ascii form; null stays null."""
    return F.trim(F.regexp_replace(F.lower(_col(value)), r"[^a-z0-9_]+", " "))


def fold_text(value: str | None) -> str:
    """Unicode form of one value (the per-value helper behind ``normalize_unicode``)."""
    if not value:
        return ""
    decomposed = unicodedata.normalize("NFKD", value)
    without_marks = "".join(ch for ch in decomposed if unicodedata.combining(ch) == 0)
    return " ".join(_NOT_WORD_OR_SPACE.sub(" ", without_marks.lower()).split())


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else fold_text(v))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _fold_arrays(values: pd.Series) -> pd.Series:
    return values.map(lambda names: None if names is None else [fold_text(n) for n in names])


def _is_ascii(c: Column) -> Column:
    return F.length(c) == F.octet_length(c)


def normalize_unicode(value: Column | str) -> Column:
    """The upload path's Unicode form; null and empty give ``""``."""
    c = _col(value)
    native = F.when(_is_ascii(c), normalize_ascii(c))
    folded = _fold_series(F.when(~_is_ascii(c), c))
    return F.coalesce(native, folded, F.lit(""))


def normalize_unicode_array(values: Column | str) -> Column:
    """Unicode form of every element of an array of names, order kept."""
    c = _col(values)
    needs_python = F.exists(c, lambda v: ~_is_ascii(v))
    native = F.transform(c, lambda v: F.coalesce(normalize_ascii(v), F.lit("")))
    return F.when(needs_python, _fold_arrays(F.when(needs_python, c))).otherwise(native)


def strip_whitespace(value: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (as Python's ``str.strip``)."""
    return F.regexp_replace(_col(value), _EDGE_WHITESPACE, "")


def year_from_text(value: Column | str) -> Column:
    """An integer year when the text is only ASCII digits and fits 32 bits, else null."""
    c = _col(value)
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))

