"""Business keys, identifiers and object keys derived from records and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def primary_artist(artists: Column | str, field: str = "norm") -> Column:
    """The first artist's normalized name, or ``""`` when there is no artist."""
    return F.coalesce(F.get(_col(artists), 0)[field], F.lit(""))


def work_key(iswc: Column | str, title_normalized: Column | str, artists: Column | str, field: str = "norm") -> Column:
    """The upload path's key: ``iswc:<code>`` when there is a code, else ``tn:<title>|ar:<first artist>``.

    The code is taken exactly as parsed, so ``" T-1"`` and ``"T-1"`` differ.
    """
    code = _col(iswc)
    title_artist = F.concat(
        F.lit("tn:"), F.coalesce(_col(title_normalized), F.lit("")), F.lit("|ar:"), primary_artist(artists, field)
    )
    return F.when(code.isNotNull() & (F.length(code) > 0), F.concat(F.lit("iswc:"), code)).otherwise(title_artist)


def recording_key(title_normalized: Column | str, artist_primary: Column | str) -> Column:
    """The bulk path's key ``tn:<title>|ar:<artist credit>``; null when either part is null."""
    return F.concat(F.lit("tn:"), _col(title_normalized), F.lit("|ar:"), _col(artist_primary))


def stable_uuid(*parts: Column | str) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) that depends only on ``parts``.

    The parts are hashed through their JSON form, so no separator can make two
    different inputs collide by concatenation.
    """
    digest = F.sha2(F.to_json(F.struct(*[_col(p) for p in parts])), 256)
    pieces = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat_ws("-", *[F.substring(digest, start, size) for start, size in pieces])


def file_keys(path: Column | str) -> dict[str, Column]:
    """Extension, base name and the bronze and silver object keys of an upload path."""
    p = _col(path)
    base_name = F.substring_index(p, "/", -1)
    return {
        "extension": F.lower(F.substring_index(p, ".", -1)),
        "base_name": base_name,
        "bronze_key": p,
        "silver_key": F.concat(F.lit("silver/"), base_name, F.lit(".json")),
    }
