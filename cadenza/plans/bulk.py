"""Jobs of the bulk path over the ``dump_recordings`` export.

The export is read as text columns only. The refinement normalizes titles
and artist credits, keys every row by title and whole artist credit, drops
blank titles, keeps the best-scoring row per key, checks seven rules and
only then replaces the silver dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.keys import stable_uuid
from cadenza.functions.text import normalize_ascii, normalize_unicode, strip_whitespace
from cadenza.operators import quality
from cadenza.operators.changes import changes
from cadenza.operators.dedup import best_score_per_key
from cadenza.operators.recordings import candidates, funnel, normalize_recordings, read_runs, read_silver, refine, survivors
from cadenza.plans.ingest import add_unknown
from cadenza.schemas import STORED_ARTISTS
from cadenza.session import work_dir
from cadenza.sources import versions
from cadenza.sources.bulk import scan_bulk_csv
from cadenza.tables import read_table

EXPORT = "dump_recordings"


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXPORT)


def refine_export(spark: SparkSession, recordings: DataFrame, silver_path: str | None = None, **options) -> DataFrame:
    """Refine ``recordings`` into the silver dataset at ``silver_path`` and return its new version as read back."""
    silver_path = silver_path or work_dir(spark, "bulk-silver")
    return read_silver(spark, silver_path, refine(recordings, silver_path, **options).version)


def refine_dump(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Best recording per title-artist key, gated by the rule set, written as the silver dataset."""
    return refine_export(spark, _export(spark, tables_dir), silver_path)


def refine_dump_unicode(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """The refinement with the accent-folding Unicode form of titles and artists."""
    return refine_export(spark, _export(spark, tables_dir), silver_path, text="unicode")


def refine_dump_folder(spark: SparkSession, bronze_path: str, silver_path: str, multi_line: bool = False, **options) -> DataFrame:
    """The production entry point: refine a folder of export CSV files into ``silver_path``."""
    return refine_export(spark, scan_bulk_csv(spark, bronze_path, multi_line), silver_path, **options)


def _outcome_rows(spark: SparkSession, outcomes) -> DataFrame:
    return quality.outcomes_frame(spark, outcomes).select("rule", "outcome", "failure_reason")


def _outcomes_without_dedup(spark: SparkSession, tables_dir: str, silver_path: str) -> list[quality.Outcome]:
    try:
        return refine(_export(spark, tables_dir), silver_path, dedup=False).outcomes
    except quality.DataQualityGateFailed as failure:
        return failure.outcomes


def refine_dump_without_dedup(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Run the refinement with deduplication off; the gate stops it when keys repeat. Returns the outcomes."""
    return _outcome_rows(spark, _outcomes_without_dedup(spark, tables_dir, silver_path or work_dir(spark, "bulk-silver")))


def gate_on_rules(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """The rules that fail on undeduplicated rows; the gated write raises and publishes nothing."""
    outcomes = _outcomes_without_dedup(spark, tables_dir, silver_path or work_dir(spark, "bulk-silver"))
    return quality.outcomes_frame(spark, [o for o in outcomes if not o.passed]).select("rule", "failure_reason")


def write_silver_parquet(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """Write the survivors as the nine-column silver dataset, replacing it whole; returns it read back."""
    return refine_export(spark, _export(spark, tables_dir), silver_path)


def refine_run_history(spark: SparkSession, tables_dir: str, silver_path: str | None = None) -> DataFrame:
    """The recorded figures of two refinements into one silver dataset: with deduplication, then without, which repeated keys stop."""
    silver_path = silver_path or work_dir(spark, "bulk-silver")
    for dedup in (True, False):
        try:
            refine(_export(spark, tables_dir), silver_path, dedup=dedup)
        except quality.DataQualityGateFailed:
            pass  # recorded all the same
    failed = F.transform(F.filter("outcomes", lambda o: o["outcome"] != quality.PASSED), lambda o: o["rule"])
    return read_runs(spark, silver_path).select(
        "run", "dedup", "rows_in", "discarded", "duplicates", "rows_out",
        F.array_sort(failed).alias("failed_rules"), F.col("version").isNotNull().alias("written"), "silver_rows",
    )


def refined_changes(spark: SparkSession, exports: list[DataFrame], silver_path: str) -> DataFrame:
    """Refine successive exports into versions of one silver dataset and compare the last two states of it.

    An export that fails a rule makes no version, so its state is what was current before.
    """
    states = [0]
    for export in exports:
        try:
            refine(export, silver_path)
        except quality.DataQualityGateFailed:
            pass
        states.append(versions.current(spark, silver_path))
    before, after = (read_silver(spark, silver_path, state) for state in states[-2:])
    return changes(before, after, "business_key", "recording_mbid")


def load_refined(spark: SparkSession, recordings: DataFrame, catalog: str, index: str, silver_path: str | None = None) -> DataFrame:
    """Refine an export and add the works that neither ``catalog`` nor ``index`` knows; returns the catalog rows added.

    Nothing is added when the refinement fails a rule. A credit stays one artist.
    """
    credit = strip_whitespace("artist_credit_name")
    artist = F.struct(credit.alias("raw"), F.col("artist_primary").alias("norm"))
    works = refine_export(spark, recordings, silver_path, text="unicode").select(
        stable_uuid(F.lit("bulk"), "business_key").alias("work_id"),
        "business_key",
        "title_normalized",
        strip_whitespace("recording_name").alias("title_raw"),
        F.lit(None).cast("string").alias("iswc"),
        F.when(F.length(credit) > 0, F.array(artist)).otherwise(F.array().cast(STORED_ARTISTS)).alias("artists"),
        F.lit(None).cast("int").alias("first_release_year"),
    )
    return add_unknown(spark, works, catalog, index)


def _distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = _export(spark, tables_dir)
    names = export.select(F.col("recording_name").alias("raw")).union(export.select(F.col("artist_credit_name").alias("raw")))
    return names.where(F.col("raw").isNotNull()).distinct()


def normalize_ascii_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ascii form of every distinct recording title and artist credit."""
    return _distinct_names(spark, tables_dir).select("raw", normalize_ascii("raw").alias("ascii"))


def normalize_unicode_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Unicode form of every distinct recording title and artist credit."""
    return _distinct_names(spark, tables_dir).select("raw", normalize_unicode("raw").alias("unicode"))


def recording_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title-artist key of every export row."""
    return normalize_recordings(_export(spark, tables_dir)).select(
        "recording_mbid", "title_normalized", "artist_primary", "business_key"
    )


def filter_blank_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose ascii title is non-empty."""
    return candidates(_export(spark, tables_dir)).select("recording_mbid", "recording_name", "release_mbid", "title_normalized")


def dedup_best_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best row per key, scores compared as text."""
    return survivors(_export(spark, tables_dir)).select("business_key", "recording_mbid", "release_mbid", "score")


def dedup_best_score_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best row per key, scores compared as numbers."""
    return survivors(_export(spark, tables_dir), score_order="numeric").select(
        "business_key", "recording_mbid", "release_mbid", "score"
    )


def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, discarded, duplicates and rows out of the refinement."""
    return funnel(_export(spark, tables_dir))


def evaluate_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven rules on the deduplicated rows, one outcome per rule."""
    return _outcome_rows(spark, quality.evaluate(survivors(_export(spark, tables_dir))))


def rule_column_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the key and normalized-title columns exist in the candidate rows."""
    rows = candidates(_export(spark, tables_dir))
    rules = [quality.ColumnExists("business_key"), quality.ColumnExists("title_normalized")]
    return quality.outcomes_frame(spark, quality.evaluate(rows.limit(0), rules)).select("rule", "outcome")


def rule_is_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of normalized title and artist over all normalized export rows."""
    rows = normalize_recordings(_export(spark, tables_dir))
    rules = [quality.IsComplete("title_normalized"), quality.IsComplete("artist_primary")]
    frame = quality.outcomes_frame(spark, quality.evaluate(rows, rules))
    return frame.select("rule", F.col("metric").alias("completeness"), "outcome")


def rule_column_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of normalized titles longer than zero characters over all export rows."""
    rows = normalize_recordings(_export(spark, tables_dir))
    frame = quality.outcomes_frame(spark, quality.evaluate(rows, [quality.ColumnLength("title_normalized", 0)]))
    return frame.select("rule", F.col("metric").alias("compliance"), "outcome")


def rule_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of the key over blank-filtered rows before deduplication."""
    rows = candidates(_export(spark, tables_dir))
    frame = quality.outcomes_frame(spark, quality.evaluate(rows, [quality.Uniqueness("business_key", 1.0)]))
    return frame.select("rule", F.col("metric").alias("uniqueness"), "outcome")


def rule_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the deduplicated dataset is non-empty, with its row count."""
    rows = survivors(_export(spark, tables_dir))
    frame = quality.outcomes_frame(spark, quality.evaluate(rows, [quality.RowCount(0)]))
    return frame.select("rule", F.col("metric").cast("bigint").alias("row_count"), "outcome")


def dump_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding two or more rows, with row, recording and release counts and the chosen recording."""
    rows = candidates(_export(spark, tables_dir))
    sizes = (
        rows.groupBy("business_key")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("recording_mbid").alias("recording_count"),
            F.count_distinct("release_mbid").alias("release_count"),
        )
        .where(F.col("row_count") >= 2)
    )
    best = best_score_per_key(rows).select("business_key", F.col("recording_mbid").alias("best_recording_mbid"))
    joined = sizes.join(best, sizes["business_key"].eqNullSafe(best["business_key"]), "left")
    return joined.select(
        sizes["business_key"],
        F.col("row_count").cast("bigint"),
        F.col("recording_count").cast("bigint"),
        F.col("release_count").cast("bigint"),
        "best_recording_mbid",
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct keys among kept rows and of distinct artist credits."""
    rows = normalize_recordings(_export(spark, tables_dir))
    kept_key = F.when(F.length("title_normalized") > 0, F.col("business_key"))
    return rows.agg(
        F.approx_count_distinct(kept_key, relative_error).cast("double").alias("approx_keys"),
        F.approx_count_distinct("artist_credit_name", relative_error).cast("double").alias("approx_credits"),
    )


def cross_path_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog title-artist keys that the bulk export also yields, with its distinct recordings per key."""
    catalog = read_table(spark, tables_dir, "catalog_works").where(F.col("business_key").startswith("tn:"))
    bulk = (
        candidates(_export(spark, tables_dir))
        .groupBy("business_key")
        .agg(F.count_distinct("recording_mbid").alias("recordings"))
    )
    return catalog.join(bulk, "business_key").select(
        "business_key", "work_id", F.col("recordings").cast("bigint").alias("recordings")
    )


# DuckDB SQL stating the result of the deterministic bulk queries, over the export registered as `dump_recordings`.
_KEYED_EXPORT_SQL = """
WITH normalized AS (
    SELECT *,
           trim(regexp_replace(lower(recording_name), '[^a-z0-9_]+', ' ', 'g')) AS title_normalized,
           trim(regexp_replace(lower(artist_credit_name), '[^a-z0-9_]+', ' ', 'g')) AS artist_primary
    FROM dump_recordings
), keyed AS (
    SELECT *, 'tn:' || title_normalized || '|ar:' || artist_primary AS business_key FROM normalized
), kept AS (
    SELECT * FROM keyed WHERE length(title_normalized) > 0
)
"""

_TIE_BREAKS_SQL = (
    "recording_mbid ASC NULLS LAST, release_mbid ASC NULLS LAST, release_name ASC NULLS LAST, "
    "recording_name ASC NULLS LAST, artist_credit_name ASC NULLS LAST"
)

NORMALIZE_ASCII_SQL = """
SELECT raw, trim(regexp_replace(lower(raw), '[^a-z0-9_]+', ' ', 'g')) AS ascii
FROM (SELECT recording_name AS raw FROM dump_recordings UNION SELECT artist_credit_name FROM dump_recordings)
WHERE raw IS NOT NULL
"""

RECORDING_KEY_SQL = _KEYED_EXPORT_SQL + """
SELECT recording_mbid, title_normalized, artist_primary, business_key FROM keyed
"""

FILTER_BLANK_TITLES_SQL = _KEYED_EXPORT_SQL + """
SELECT recording_mbid, recording_name, release_mbid, title_normalized FROM kept
"""

BEST_SCORE_PER_KEY_SQL = _KEYED_EXPORT_SQL + f"""
SELECT business_key, recording_mbid, release_mbid, score FROM (
    SELECT *, row_number() OVER (PARTITION BY business_key ORDER BY score DESC NULLS LAST, {_TIE_BREAKS_SQL}) AS rn
    FROM kept) WHERE rn = 1
"""

BEST_NUMERIC_SCORE_PER_KEY_SQL = _KEYED_EXPORT_SQL + f"""
SELECT business_key, recording_mbid, release_mbid, score FROM (
    SELECT *, row_number() OVER (
        PARTITION BY business_key
        ORDER BY CASE WHEN regexp_full_match(trim(score), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trim(score) AS DOUBLE) END DESC NULLS LAST, {_TIE_BREAKS_SQL}) AS rn
    FROM kept) WHERE rn = 1
"""

FUNNEL_COUNTS_SQL = _KEYED_EXPORT_SQL + """
SELECT CAST((SELECT count(*) FROM keyed) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM keyed) - (SELECT count(*) FROM kept) AS BIGINT) AS discarded,
       CAST((SELECT count(*) FROM kept) - (SELECT count(*) FROM (SELECT DISTINCT business_key FROM kept)) AS BIGINT) AS duplicates,
       CAST((SELECT count(*) FROM (SELECT DISTINCT business_key FROM kept)) AS BIGINT) AS rows_out
"""

REFINED_EXPORT_SQL = _KEYED_EXPORT_SQL + f"""
SELECT business_key, title_normalized, recording_name, artist_primary, artist_credit_name, release_name,
       recording_mbid, release_mbid, score
FROM (SELECT *, row_number() OVER (PARTITION BY business_key ORDER BY score DESC NULLS LAST, {_TIE_BREAKS_SQL}) AS rn
      FROM kept) WHERE rn = 1
"""

KEY_UNIQUENESS_SQL = _KEYED_EXPORT_SQL + """
SELECT 'Uniqueness "business_key" = 1.0' AS rule,
       CASE WHEN sum(n) = 0 THEN 1.0 ELSE coalesce(sum(CASE WHEN n = 1 THEN n END), 0) / sum(n) END AS uniqueness,
       CASE WHEN coalesce(sum(CASE WHEN n = 1 THEN n END), 0) = coalesce(sum(n), 0) THEN 'Passed' ELSE 'Failed' END AS outcome
FROM (SELECT business_key, count(*) AS n FROM kept GROUP BY business_key)
"""

SURVIVOR_COUNT_SQL = _KEYED_EXPORT_SQL + """
SELECT 'RowCount > 0' AS rule, CAST(count(DISTINCT coalesce(business_key, chr(0))) AS BIGINT) AS row_count,
       CASE WHEN count(*) > 0 THEN 'Passed' ELSE 'Failed' END AS outcome
FROM kept
"""

DUPLICATE_GROUPS_SQL = _KEYED_EXPORT_SQL + f"""
, best AS (
    SELECT business_key, recording_mbid AS best_recording_mbid FROM (
        SELECT *, row_number() OVER (PARTITION BY business_key ORDER BY score DESC NULLS LAST, {_TIE_BREAKS_SQL}) AS rn
        FROM kept) WHERE rn = 1
), sizes AS (
    SELECT business_key, count(*) AS row_count, count(DISTINCT recording_mbid) AS recording_count,
           count(DISTINCT release_mbid) AS release_count
    FROM kept GROUP BY business_key HAVING count(*) >= 2
)
SELECT s.business_key, CAST(row_count AS BIGINT) AS row_count, CAST(recording_count AS BIGINT) AS recording_count,
       CAST(release_count AS BIGINT) AS release_count, best_recording_mbid
FROM sizes s LEFT JOIN best b ON s.business_key IS NOT DISTINCT FROM b.business_key
"""

CROSS_PATH_OVERLAP_SQL = _KEYED_EXPORT_SQL + """
SELECT c.business_key, c.work_id, CAST(b.recordings AS BIGINT) AS recordings
FROM catalog_works c
JOIN (SELECT business_key, count(DISTINCT recording_mbid) AS recordings FROM kept GROUP BY business_key) b
  ON c.business_key = b.business_key
WHERE c.business_key LIKE 'tn:%'
"""
