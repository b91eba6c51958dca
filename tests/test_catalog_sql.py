"""Feed, silver and gold jobs against their plain-SQL statements, run in DuckDB."""

import pytest

from tessera.plans import curation, exports, feeds, refresh
from tests.compare import assert_same

CASES = [
    (feeds.class_landing, feeds.CLASS_LANDING_SQL),
    (feeds.pdm_landing, feeds.PDM_LANDING_SQL),
    (feeds.page_scan_end, feeds.PAGE_SCAN_END_SQL),
    (feeds.class_landing_check, feeds.CLASS_LANDING_CHECK_SQL),
    (feeds.pdm_landing_check, feeds.PDM_LANDING_CHECK_SQL),
    (feeds.landing_quality_report, feeds.LANDING_QUALITY_REPORT_SQL),
    (feeds.class_bronze, feeds.CLASS_BRONZE_SQL),
    (feeds.pdm_bronze, feeds.PDM_BRONZE_SQL),
    (curation.class_silver, curation.CLASS_SILVER_SQL),
    (curation.pdm_dedupe, curation.PDM_DEDUPE_SQL),
    (curation.pdm_silver, curation.PDM_SILVER_SQL),
    (curation.pdm_fetch_keys, curation.PDM_FETCH_KEYS_SQL),
    (curation.item_keyed_ingest, curation.ITEM_KEYED_INGEST_SQL),
    (curation.item_fetch_status, curation.ITEM_FETCH_STATUS_SQL),
    (curation.item_pending_keys, curation.ITEM_PENDING_KEYS_SQL),
    (curation.item_silver, curation.ITEM_SILVER_SQL),
    (curation.material_agg, curation.MATERIAL_AGG_ORACLE_SQL),
    (curation.material_char_detail, curation.MATERIAL_CHAR_DETAIL_SQL),
    (curation.layer_sql_views, curation.LAYER_SQL_VIEWS_SQL),
    (exports.csv_landing_round_trip, exports.CSV_LANDING_ROUND_TRIP_SQL),
    (refresh.full_refresh, refresh.FULL_REFRESH_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    assert_same(job(spark, folder), sql, folder)
