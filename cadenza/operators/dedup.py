"""One row per key: best by score, first seen, or last written.

All three keep the ``row_number() == 1`` window shape. Catalyst plans it with
a partial ``WindowGroupLimit`` before the shuffle, so every map task forwards
at most one row per key: a key holding a third of all rows still costs its
reducer only one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"

# Arrival order of silver records: the file's write time, the file, the record's position in it.
SILVER_ARRIVAL = ("arrived_at", "source_file", "row_ordinal")

# Tie-breaks after the score in the bulk path: ascending, nulls last.
BULK_TIE_BREAKS = ("recording_mbid", "release_mbid", "release_name", "recording_name", "artist_credit_name")


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Keep, for every distinct value of ``keys``, the first row under ``order``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def numeric_score(score: Column | str) -> Column:
    """A score's numeric value when its trimmed text is a decimal number, else null.

    Accepts an optional sign, a fraction and an exponent (``87``, `` 87``,
    ``87.5``, ``-1``, ``1e2``); words such as ``n/a`` or ``NaN`` give null.
    """
    c = F.trim(F.col(score) if isinstance(score, str) else score)
    return F.when(c.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))


def bulk_order(score_order: str = "text") -> list[Column]:
    """Survivor order of the bulk path: highest score first, null scores last, then the tie-breaks.

    ``score_order="text"`` compares scores as text in binary order, so ``"9"``
    beats ``"100"``; ``"numeric"`` compares their numeric values.
    """
    if score_order == "text":
        score = F.col("score").desc_nulls_last()
    elif score_order == "numeric":
        score = numeric_score("score").desc_nulls_last()
    else:
        raise ValueError(f"unknown score order {score_order!r}")
    return [score, *[F.col(c).asc_nulls_last() for c in BULK_TIE_BREAKS]]


def best_score_per_key(df: DataFrame, key: str = "business_key", score_order: str = "text") -> DataFrame:
    """The bulk path's survivor per key."""
    return first_per_key(df, key, bulk_order(score_order))


def first_seen_per_key(df: DataFrame, key: str = "business_key", arrival: Sequence[str] = SILVER_ARRIVAL) -> DataFrame:
    """The earliest row per key in arrival order; later rows add nothing."""
    return first_per_key(df, key, [F.col(c).asc_nulls_last() for c in arrival])


def last_written_per_key(df: DataFrame, key: str = "business_key", arrival: Sequence[str] = SILVER_ARRIVAL) -> DataFrame:
    """The latest row per key in arrival order."""
    return first_per_key(df, key, [F.col(c).desc_nulls_first() for c in arrival])
