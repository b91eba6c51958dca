"""Analytical jobs against their plain-SQL statements, run in DuckDB over the same tables."""

import pytest

from tessera.plans import analytics as A
from tessera.plans import feeds
from tests.compare import assert_same

CASES = [
    ("item_current", A.ITEM_CURRENT_SQL),
    ("item_history", A.ITEM_HISTORY_SQL),
    ("item_status_changes", A.ITEM_STATUS_CHANGES_SQL),
    ("late_item_records", A.LATE_ITEM_RECORDS_SQL),
    ("suspended_share_by_class", A.SUSPENDED_SHARE_BY_CLASS_SQL),
    ("top_pdms_per_class", A.TOP_PDMS_PER_CLASS_SQL),
    ("characteristic_catalog", A.CHARACTERISTIC_CATALOG_SQL),
    ("characteristic_value_counts", A.CHARACTERISTIC_VALUE_COUNTS_SQL),
    ("characteristic_fill_rate", A.CHARACTERISTIC_FILL_RATE_SQL),
    ("items_without_characteristics", A.ITEMS_WITHOUT_CHARACTERISTICS_SQL),
    ("numeric_characteristic_stats", A.NUMERIC_CHARACTERISTIC_STATS_SQL),
    ("unit_inconsistency", A.UNIT_INCONSISTENCY_SQL),
    ("duplicate_item_specs", A.DUPLICATE_ITEM_SPECS_SQL),
    ("fetch_retry_stats", A.FETCH_RETRY_STATS_SQL),
    ("fetch_error_summary", A.FETCH_ERROR_SUMMARY_SQL),
    ("daily_item_arrivals", A.DAILY_ITEM_ARRIVALS_SQL),
    ("repeated_item_records", A.REPEATED_ITEM_RECORDS_SQL),
    ("pdm_name_variants", A.PDM_NAME_VARIANTS_SQL),
    ("group_status_counts", A.GROUP_STATUS_COUNTS_SQL),
    ("item_orphans", A.ITEM_ORPHANS_SQL),
    ("pdm_orphans", A.PDM_ORPHANS_SQL),
    ("class_code_conflicts", A.CLASS_CODE_CONFLICTS_SQL),
    ("pdm_code_conflicts", A.PDM_CODE_CONFLICTS_SQL),
    ("group_label_conflicts", A.GROUP_LABEL_CONFLICTS_SQL),
    ("catalogue_tree", A.CATALOGUE_TREE_SQL),
    ("class_mismatch", A.CLASS_MISMATCH_SQL),
    ("pdm_label_mismatch", A.PDM_LABEL_MISMATCH_SQL),
    ("item_description_text", A.ITEM_DESCRIPTION_TEXT_SQL),
    ("pdm_label_duplicates", A.PDM_LABEL_DUPLICATES_SQL),
    ("pdm_near_duplicate_groups", A.PDM_NEAR_DUPLICATE_GROUPS_SQL),
    ("frequent_characteristic_values", A.FREQUENT_CHARACTERISTIC_VALUES_SQL),
]

FEED_CASES = [
    ("item_bronze", feeds.ITEM_BRONZE_SQL),
    ("item_landing_check", feeds.ITEM_LANDING_CHECK_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder_name, name, sql):
    folder = f"{data_dir}/{folder_name}"
    assert_same(getattr(A, name)(spark, folder), sql, folder)


@pytest.mark.parametrize("name,sql", FEED_CASES, ids=[c[0] for c in FEED_CASES])
def test_feed_jobs_match_sql(spark, data_dir, name, sql):
    folder = f"{data_dir}/sf0.001"
    assert_same(getattr(feeds, name)(spark, folder), sql, folder)
