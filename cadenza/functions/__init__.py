"""Column functions: text normalization, keys, years and identifiers."""

from cadenza.functions.keys import file_keys, primary_artist, recording_key, stable_uuid, work_key
from cadenza.functions.text import (
    normalize_ascii,
    normalize_unicode,
    normalize_unicode_array,
    strip_whitespace,
    year_from_text,
)

__all__ = [
    "file_keys",
    "normalize_ascii",
    "normalize_unicode",
    "normalize_unicode_array",
    "primary_artist",
    "recording_key",
    "stable_uuid",
    "strip_whitespace",
    "work_key",
    "year_from_text",
]
