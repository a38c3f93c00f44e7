"""Each query with DuckDB SQL equals DuckDB's answer over the same tables, as a multiset of rows."""

from __future__ import annotations

import pytest

from cadenza.plans import bulk, catalog
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (bulk.normalize_ascii_names, bulk.NORMALIZE_ASCII_SQL),
    (bulk.recording_keys, bulk.RECORDING_KEY_SQL),
    (bulk.filter_blank_titles, bulk.FILTER_BLANK_TITLES_SQL),
    (bulk.dedup_best_score, bulk.BEST_SCORE_PER_KEY_SQL),
    (bulk.dedup_best_score_numeric, bulk.BEST_NUMERIC_SCORE_PER_KEY_SQL),
    (bulk.funnel_counts, bulk.FUNNEL_COUNTS_SQL),
    (bulk.refine_dump, bulk.REFINED_EXPORT_SQL),
    (bulk.write_silver_parquet, bulk.REFINED_EXPORT_SQL),
    (bulk.rule_uniqueness, bulk.KEY_UNIQUENESS_SQL),
    (bulk.rule_row_count, bulk.SURVIVOR_COUNT_SQL),
    (bulk.dump_duplicate_groups, bulk.DUPLICATE_GROUPS_SQL),
    (bulk.cross_path_overlap, bulk.CROSS_PATH_OVERLAP_SQL),
    (catalog.rebuild_seen_index, catalog.SEEN_INDEX_SQL),
    (catalog.index_catalog_drift, catalog.INDEX_DRIFT_SQL),
    (catalog.file_valid_ratio, catalog.FILE_VALID_RATIO_SQL),
    (catalog.gate_on_ratio, catalog.ADMITTED_RECORDS_SQL),
    (catalog.select_invalid_works, catalog.INVALID_RECORDS_SQL),
    (catalog.dedup_first_seen, catalog.FIRST_SEEN_PER_KEY_SQL),
    (catalog.flag_seen_keys, catalog.SEEN_FLAGS_SQL),
    (catalog.drop_seen_works, catalog.UNSEEN_RECORDS_SQL),
    (catalog.primary_artist, catalog.PRIMARY_ARTIST_SQL),
    (catalog.file_load_counts, catalog.FILE_LOAD_COUNTS_SQL),
    (catalog.page_by_arrival, catalog.ARRIVAL_PAGE_SQL),
    (catalog.lookup_by_key, catalog.KEY_LOOKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_duckdb_sql(spark, data_dir, scale, query, sql):
    tables = f"{data_dir}/{scale}"
    assert_same_rows(rows_of_spark(query(spark, tables)), rows_of_duck(duck(tables), sql))
