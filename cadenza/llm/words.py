"""Words and word shingles of whole texts as 63-bit hashes, computed on byte arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
#: Texts are worked on in groups of about this many bytes, so that memory follows the longest text, not the batch.
GROUP_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Successive texts of a string column as UTF-8 (null: empty), with the row each group starts at."""
    rows, start, size = [], 0, 0
    for at, text in enumerate(column.cast(pa.binary()).to_pylist()):
        if rows and size + len(text or b"") > limit:
            yield start, rows
            rows, start, size = [], at, 0
        rows.append(text or b"")
        size += len(rows[-1])
    if rows:
        yield start, rows


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the bounds of each text's words within that array."""
    joined = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum(_LOWER[joined] * _power(_BASE, len(joined)))
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * _power(pow(_BASE, -1, 1 << 64), len(joined))[starts])
    offsets = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes >> np.uint64(1), np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted; a shorter text is one shingle, an empty one none."""
    hashes, bounds = word_hashes(texts)
    weights = mix(np.arange(1, words + 1, dtype=np.uint64))
    count = max(len(hashes) - words + 1, 0)
    runs = np.zeros(count, np.uint64)
    for k in range(words):
        runs += hashes[k : k + count] * weights[k]
    runs = mix(runs) >> np.uint64(1)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        elif end > start:
            whole = np.sum(hashes[start:end] * weights[: end - start], keepdims=True) + np.uint64(end - start)
            yield mix(whole) >> np.uint64(1)
        else:
            yield runs[:0]


def packed(keys: np.ndarray, values: np.ndarray, parts: int, end: int = (1 << 63) - 1) -> pa.Table:
    """Sorted keys below ``end`` with their values, packed into one row for each of ``parts`` ranges of keys."""
    bounds = np.searchsorted(keys, [end // parts * k for k in range(parts)] + [end])
    slices = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    columns = [pa.array([column[s].tobytes() for _, s in slices], pa.binary()) for column in (keys, values)]
    return pa.table([pa.array([k for k, _ in slices], pa.int32()), *columns], ["part", "keys", "values"])


def unpacked(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of one range, sorted, with their values."""
    keys, values = (np.frombuffer(b"".join(part[c].to_pylist()), np.int64) for c in ("keys", "values"))
    order = np.argsort(keys)
    return keys[order], values[order]
