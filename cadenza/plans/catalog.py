"""Jobs over the catalog, its key index and the silver records awaiting load."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.keys import primary_artist as primary_artist_of
from cadenza.operators import catalog as cat
from cadenza.operators import gate, loading
from cadenza.operators.dedup import SILVER_ARRIVAL, first_seen_per_key
from cadenza.operators.linking import link_works
from cadenza.session import work_dir
from cadenza.sources.catalog import read_catalog
from cadenza.tables import read_table


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(spark, f"{tables_dir.rstrip('/')}/catalog_works.parquet")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_works")


def _index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seen_keys")


def scan_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row with the fixed eight-column schema."""
    return _catalog(spark, tables_dir)


def project_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog in the six-field public entity view."""
    return cat.project_entities(_catalog(spark, tables_dir))


def list_entities(spark: SparkSession, tables_dir: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of the entity view in normalized-title order."""
    return cat.list_entities(_catalog(spark, tables_dir), limit, offset)


def page_by_title(spark: SparkSession, tables_dir: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of full catalog rows in normalized-title order."""
    return cat.page_by_title(_catalog(spark, tables_dir), limit, offset)


def lookup_by_key(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Catalog works for a list of keys; by default every key the silver records carry."""
    catalog = _catalog(spark, tables_dir)
    if keys is not None:
        return cat.lookup_keys(spark, catalog, keys)
    return cat.lookup_by_key(catalog, _silver(spark, tables_dir))


def rebuild_seen_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key index rebuilt from the catalog, the source of truth."""
    return cat.seen_index(_catalog(spark, tables_dir))


def index_catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the key index and the catalog disagree."""
    return cat.index_drift(_catalog(spark, tables_dir), _index(spark, tables_dir))


def split_works_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs held under more than one business key."""
    return cat.split_works(_catalog(spark, tables_dir))


def link_split_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of works linked by song identity or cleaned code, transitively."""
    return link_works(_catalog(spark, tables_dir))


def artists_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist lists as the JSON text a relational column stores, with a round-trip check."""
    return cat.artists_json(_catalog(spark, tables_dir))


def catalog_upsert_latest(spark: SparkSession, tables_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Write a new catalog snapshot where the latest silver write per key replaces the row, and return it read back."""
    snapshot = loading.upsert_latest(_catalog(spark, tables_dir), _silver(spark, tables_dir))
    snapshot_path = snapshot_path or work_dir(spark, "catalog-snapshot")
    snapshot.write.parquet(snapshot_path)  # fails if anything is there already
    return read_catalog(spark, snapshot_path)


def page_by_arrival(spark: SparkSession, tables_dir: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """Keys in order of their first write, each with its latest write's values."""
    arrival = F.struct(*SILVER_ARRIVAL)
    per_key = _silver(spark, tables_dir).groupBy("business_key").agg(
        F.min(arrival).alias("first_write"),
        F.max_by(F.struct("work_id", "title_raw"), arrival).alias("latest"),
    )
    rows = cat.page(per_key, [F.col("first_write").asc()], limit, offset)
    return rows.select("position", "business_key", "latest.work_id", "latest.title_raw")


def file_valid_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver file: records, invalid records, valid ratio and the 95% gate result."""
    return gate.file_ratios(_silver(spark, tables_dir))


def gate_on_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every file that passes the ratio gate."""
    return gate.admit(_silver(spark, tables_dir)).select("work_id", "source_file", "title_normalized")


def select_invalid_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver records without a normalized title."""
    silver = _silver(spark, tables_dir)
    return silver.where(gate.is_invalid()).select("work_id", "source_file", "row_ordinal", "title_raw")


def dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first silver record per key in arrival order."""
    first = first_seen_per_key(_silver(spark, tables_dir))
    return first.select("business_key", "work_id", "source_file", "row_ordinal", "title_raw", "first_release_year")


def flag_seen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver record with whether the key index knows its key."""
    flagged = loading.flag_known(_silver(spark, tables_dir), _index(spark, tables_dir))
    return flagged.select("work_id", "business_key", "seen")


def drop_seen_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver records whose key the index does not know (``use_index``), and those whose key the catalog does not hold (not ``use_index``)."""
    silver = _silver(spark, tables_dir).select("work_id", "business_key")
    by_index, by_catalog = (loading.unknown_to(silver, known) for known in (_index(spark, tables_dir), _catalog(spark, tables_dir)))
    both = by_index.withColumn("use_index", F.lit(True)).union(by_catalog.withColumn("use_index", F.lit(False)))
    return both.select("work_id", "business_key", "use_index")


def primary_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver record's primary artist."""
    return _silver(spark, tables_dir).select("work_id", primary_artist_of("artists").alias("primary_artist"))


def restore_canonical(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """Silver records back to full canonical works, every missing field at its default."""
    stamp = F.lit(run_time or datetime.now(timezone.utc)).cast("timestamp")
    silver = _silver(spark, tables_dir)
    return silver.select(
        "work_id",
        "title_raw",
        "title_normalized",
        "iswc",
        "first_release_year",
        cat.to_canonical_artists("artists").alias("artists"),
        F.create_map().cast("map<string,string>").alias("identifiers"),
        F.array().cast("array<string>").alias("isrcs"),
        F.lit(None).cast("string").alias("language"),
        F.array().cast("array<string>").alias("genres"),
        F.array().cast("array<string>").alias("source_records"),
        F.lit(1.0).alias("confidence_score"),
        stamp.alias("created_at"),
        stamp.alias("updated_at"),
    )


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.loaded_records(gate.admit(_silver(spark, tables_dir)), _index(spark, tables_dir))


def file_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver file: records, gate result and records newly loaded."""
    silver = _silver(spark, tables_dir)
    ratios = gate.file_ratios(silver).select("source_file", F.col("total").alias("count"), "valid")
    loaded = _loaded(spark, tables_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    joined = ratios.join(loaded, "source_file", "left")
    return joined.select(
        "source_file",
        "count",
        "valid",
        F.when(F.col("valid"), F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("loaded"),
    )


# DuckDB SQL stating the result of the deterministic catalog and silver queries, over the tables by name.
_GATED_FILES_SQL = """
WITH files AS (
    SELECT source_file, count(*) AS total,
           count(*) FILTER (WHERE coalesce(title_normalized, '') = '') AS invalid
    FROM silver_works GROUP BY source_file
), passing AS (
    SELECT source_file FROM files WHERE total > 0 AND invalid * 20 <= total
), loaded AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (PARTITION BY business_key ORDER BY arrived_at, source_file, row_ordinal) AS rn
        FROM silver_works s
        WHERE source_file IN (SELECT source_file FROM passing)
          AND business_key NOT IN (SELECT business_key FROM seen_keys)
    ) WHERE rn = 1
)
"""

SEEN_INDEX_SQL = "SELECT business_key, work_id FROM catalog_works"

INDEX_DRIFT_SQL = """
SELECT coalesce(i.business_key, c.business_key) AS business_key,
       CASE WHEN c.work_id IS NULL THEN 'index_only' WHEN i.work_id IS NULL THEN 'catalog_only' ELSE 'mismatch' END AS drift,
       i.work_id AS index_work_id, c.work_id AS catalog_work_id
FROM seen_keys i FULL OUTER JOIN catalog_works c ON i.business_key = c.business_key
WHERE i.work_id IS NULL OR c.work_id IS NULL OR i.work_id <> c.work_id
"""

FILE_VALID_RATIO_SQL = """
SELECT source_file, CAST(total AS BIGINT) AS total, CAST(invalid AS BIGINT) AS invalid,
       CASE WHEN total > 0 THEN 1.0 - invalid / total ELSE 0.0 END AS valid_ratio,
       total > 0 AND invalid * 20 <= total AS valid
FROM (SELECT source_file, count(*) AS total,
             count(*) FILTER (WHERE coalesce(title_normalized, '') = '') AS invalid
      FROM silver_works GROUP BY source_file)
"""

ADMITTED_RECORDS_SQL = _GATED_FILES_SQL + """
SELECT work_id, source_file, title_normalized FROM silver_works WHERE source_file IN (SELECT source_file FROM passing)
"""

INVALID_RECORDS_SQL = """
SELECT work_id, source_file, row_ordinal, title_raw FROM silver_works WHERE coalesce(title_normalized, '') = ''
"""

FIRST_SEEN_PER_KEY_SQL = """
SELECT business_key, work_id, source_file, row_ordinal, title_raw, first_release_year FROM (
    SELECT *, row_number() OVER (PARTITION BY business_key ORDER BY arrived_at, source_file, row_ordinal) AS rn
    FROM silver_works) WHERE rn = 1
"""

SEEN_FLAGS_SQL = """
SELECT work_id, business_key, business_key IN (SELECT business_key FROM seen_keys) AS seen FROM silver_works
"""

UNSEEN_RECORDS_SQL = """
SELECT work_id, business_key, true AS use_index FROM silver_works
WHERE business_key NOT IN (SELECT business_key FROM seen_keys)
UNION ALL
SELECT work_id, business_key, false AS use_index FROM silver_works
WHERE business_key NOT IN (SELECT business_key FROM catalog_works)
"""

PRIMARY_ARTIST_SQL = """
SELECT work_id, coalesce(artists[1].norm, '') AS primary_artist FROM silver_works
"""

FILE_LOAD_COUNTS_SQL = _GATED_FILES_SQL + """
SELECT f.source_file, CAST(f.total AS BIGINT) AS count, f.total > 0 AND f.invalid * 20 <= f.total AS valid,
       CAST(CASE WHEN f.total > 0 AND f.invalid * 20 <= f.total
                 THEN (SELECT count(*) FROM loaded l WHERE l.source_file = f.source_file) END AS BIGINT) AS loaded
FROM files f
"""

INDEX_AFTER_LOAD_SQL = _GATED_FILES_SQL + """
SELECT business_key, work_id FROM seen_keys
UNION ALL
SELECT business_key, work_id FROM loaded
"""

ARRIVAL_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY first_write) AS BIGINT) AS position, business_key, work_id, title_raw FROM (
    SELECT business_key,
           min((arrived_at, source_file, row_ordinal)) AS first_write,
           arg_max(work_id, (arrived_at, source_file, row_ordinal)) AS work_id,
           arg_max(title_raw, (arrived_at, source_file, row_ordinal)) AS title_raw
    FROM silver_works GROUP BY business_key)
ORDER BY first_write LIMIT 50
"""

KEY_LOOKUP_SQL = """
SELECT k.business_key, c.work_id IS NOT NULL AS found, c.work_id, c.title_raw, c.title_normalized, c.iswc,
       c.first_release_year
FROM (SELECT DISTINCT business_key FROM silver_works) k LEFT JOIN catalog_works c ON k.business_key = c.business_key
"""
