"""The bulk path: normalize, key, filter, deduplicate, check and write the recordings export."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.keys import recording_key
from cadenza.functions.text import normalize_ascii, normalize_unicode
from cadenza.operators import quality
from cadenza.operators.dedup import best_score_per_key
from cadenza.schemas import BULK_SILVER, BULK_SILVER_COLUMNS
from cadenza.sources import versions
from cadenza.sources.catalog import read_or_empty

#: One row per refinement run; ``version`` is null for a run that was stopped.
RUNS = (
    "run int, recorded_at timestamp, text string, dedup boolean, rows_in long, discarded long, duplicates long, rows_out long, "
    "outcomes array<struct<rule: string, outcome: string, failure_reason: string, metric: double>>, version int, silver_rows long"
)

TEXT_FORMS = {"ascii": normalize_ascii, "unicode": normalize_unicode}


def normalize_recordings(df: DataFrame, text: str = "ascii") -> DataFrame:
    """Add ``title_normalized``, ``artist_primary`` (the whole credit) and ``business_key``."""
    fold = TEXT_FORMS[text]
    return (
        df.withColumn("title_normalized", fold(F.col("recording_name")))
        .withColumn("artist_primary", fold(F.col("artist_credit_name")))
        .withColumn("business_key", recording_key("title_normalized", "artist_primary"))
    )


def has_title(title_normalized: str = "title_normalized"):
    """True for rows whose normalized title is non-null and non-empty."""
    return F.coalesce(F.length(title_normalized) > 0, F.lit(False))


def drop_blank_titles(df: DataFrame) -> DataFrame:
    """Drop rows whose normalized title is null or empty."""
    return df.where(has_title())


def candidates(recordings: DataFrame, text: str = "ascii") -> DataFrame:
    """Normalized, keyed, blank-filtered rows: the input of deduplication."""
    return drop_blank_titles(normalize_recordings(recordings, text))


def survivors(recordings: DataFrame, text: str = "ascii", score_order: str = "text") -> DataFrame:
    """One best row per key, with the silver columns."""
    return best_score_per_key(candidates(recordings, text), score_order=score_order).select(*BULK_SILVER_COLUMNS)


def funnel(recordings: DataFrame, text: str = "ascii") -> DataFrame:
    """Rows in, discarded for blank titles, duplicates and rows out, as one row.

    Rows out is the number of distinct keys among kept rows, a null key
    counting as one. One grouped aggregation with map-side combine.
    """
    rows = normalize_recordings(recordings, text).select(has_title().alias("kept"), "business_key")
    per_key = rows.groupBy("kept", "business_key").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("kept"), F.col("n"))), F.lit(0)).alias("cleaned"),
        F.count_if(F.col("kept")).alias("rows_out"),
    )
    return totals.select(
        F.col("rows_in").cast("bigint").alias("rows_in"),
        (F.col("rows_in") - F.col("cleaned")).cast("bigint").alias("discarded"),
        (F.col("cleaned") - F.col("rows_out")).cast("bigint").alias("duplicates"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
    )


@dataclass
class RefineResult:
    """What one refinement run did: its funnel counts, rule outcomes and, if it passed, its version of the silver dataset."""

    rows_in: int
    cleaned: int
    rows_out: int
    outcomes: list[quality.Outcome]
    version: int | None = None

    @property
    def discarded(self) -> int:
        return self.rows_in - self.cleaned

    @property
    def duplicates(self) -> int:
        return self.cleaned - self.rows_out


def read_silver(spark: SparkSession, silver_path: str, version: int | None = None) -> DataFrame:
    """A version of the silver dataset, by default the current one; empty before the first."""
    return versions.read_version(spark, silver_path, BULK_SILVER, version)


def read_runs(spark: SparkSession, silver_path: str) -> DataFrame:
    """Every refinement run into the silver dataset, stopped ones included, with the outcome of each rule."""
    return read_or_empty(spark, f"{silver_path}/runs", RUNS)


def _record(spark: SparkSession, silver_path: str, result: RefineResult, text: str, dedup: bool) -> None:
    run = read_runs(spark, silver_path).count() + 1
    silver_rows = result.rows_out if result.version else read_silver(spark, silver_path).count()
    counts = (result.rows_in, result.discarded, result.duplicates, result.rows_out)
    outcomes = [(o.rule, o.outcome, o.failure_reason, o.metric) for o in result.outcomes]
    row = (run, datetime.now(timezone.utc), text, dedup, *counts, outcomes, result.version, silver_rows)
    spark.createDataFrame([row], RUNS).coalesce(1).write.mode("append").parquet(f"{silver_path}/runs")


def refine(
    recordings: DataFrame,
    silver_path: str,
    text: str = "ascii",
    dedup: bool = True,
    score_order: str = "text",
    rules=quality.BULK_RULES,
) -> RefineResult:
    """Refine the export into the next version of the silver dataset, or raise ``DataQualityGateFailed`` and publish nothing.

    The rows are written once, into the folder of the coming version. Funnel counts
    are observed on the way and the rules run on the written rows. Only when
    every rule passes does the version become the current one. Each run is recorded
    with its counts and outcomes before a failure is raised.
    """
    spark = recordings.sparkSession
    seen_in, seen_kept = Observation("rows_in"), Observation("cleaned")
    observed = recordings.observe(seen_in, F.count(F.lit(1)).alias("n"))
    kept = drop_blank_titles(normalize_recordings(observed, text)).observe(seen_kept, F.count(F.lit(1)).alias("n"))
    rows = best_score_per_key(kept, score_order=score_order) if dedup else kept
    folder = versions.new_folder(silver_path)
    rows.select(*BULK_SILVER_COLUMNS).write.parquet(folder)
    written = spark.read.schema(BULK_SILVER).parquet(folder)
    result = RefineResult(seen_in.get["n"], seen_kept.get["n"], written.count(), quality.evaluate(written, rules))
    if all(o.passed for o in result.outcomes):
        result.version = versions.publish(spark, silver_path, folder)
    _record(spark, silver_path, result, text, dedup)
    quality.enforce(result.outcomes)
    return result
