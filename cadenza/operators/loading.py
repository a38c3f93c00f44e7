"""Loading records into the catalog: first-seen deduplication against the key index and the catalog.

A record is *loaded* when its key is not in the index and no earlier record
had it, and *inserted* when, in addition, the catalog does not hold the key.
Insert-if-absent never updates a row. Upserts (latest write wins) produce a
new catalog snapshot instead of changing the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.dedup import SILVER_ARRIVAL, first_seen_per_key, last_written_per_key
from cadenza.schemas import CATALOG, CATALOG_COLUMNS


def unknown_to(records: DataFrame, known: DataFrame, key: str = "business_key") -> DataFrame:
    """Records whose key is absent from ``known`` (an anti join on the key alone)."""
    return records.join(known.select(key).distinct(), key, "left_anti")


def flag_known(records: DataFrame, known: DataFrame, key: str = "business_key", flag: str = "seen") -> DataFrame:
    """Add a boolean ``flag``: whether ``known`` holds the record's key exactly."""
    hits = known.select(key).distinct().withColumn(flag, F.lit(True))
    return records.join(hits, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def loaded_records(
    records: DataFrame, index: DataFrame, arrival: Sequence[str] = SILVER_ARRIVAL, key: str = "business_key"
) -> DataFrame:
    """First record per key among records whose key the index does not know.

    The first record is chosen before the join, so a key with many records joins as one.
    """
    return unknown_to(first_seen_per_key(records, key, arrival), index, key)


def as_catalog_rows(records: DataFrame) -> DataFrame:
    """Records in the catalog's eight-column shape, confidence 1.0."""
    return records.select(
        *[F.col(c) for c in CATALOG_COLUMNS if c != "confidence_score"], F.lit(1.0).alias("confidence_score")
    ).select(*[F.col(f.name).cast(f.dataType) for f in CATALOG.fields])


def insert_if_absent(candidates: DataFrame, catalog: DataFrame, key: str = "business_key") -> DataFrame:
    """The catalog rows to append: candidates whose key the catalog does not hold."""
    return as_catalog_rows(unknown_to(candidates, catalog, key))


def upsert_latest(catalog: DataFrame, writes: DataFrame, arrival: Sequence[str] = SILVER_ARRIVAL) -> DataFrame:
    """A new snapshot: per key the last write in arrival order, else the existing catalog row.

    Catalog rows rank before every write; one shuffle on the key, with a
    partial top-1 before it.
    """
    old = catalog.select(*CATALOG_COLUMNS, F.lit(0).alias("_src"), *[F.lit(None).alias(c) for c in arrival])
    fresh = writes.select(
        *[F.col(c) for c in CATALOG_COLUMNS if c != "confidence_score"],
        F.lit(1.0).alias("confidence_score"),
        F.lit(1).alias("_src"),
        *arrival,
    )
    both = old.unionByName(fresh.select(*old.columns))
    order_cols = ["_src", *arrival]
    latest = last_written_per_key(both, "business_key", order_cols)
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in CATALOG.fields])
