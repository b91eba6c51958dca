"""A whole refresh that fetches its feeds through a file-backed transport (no network)."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.plans import catalog, curation
from tessera.plans.refresh import LiveSources, refresh
from tests.file_transport import FileTransport
from tessera.sources.feeds import read_feed


def _site(folder: str) -> str:
    """Serve the saved feeds of ``folder``: chosen page bodies and one JSON array per PDM."""
    root = tempfile.mkdtemp(prefix="site-")
    for feed, table in (("classes", "class_pages"), ("pdms", "pdm_pages")):
        pages = pd.read_parquet(f"{folder}/{table}.parquet")
        ok = pages[pages.http_status == 200].sort_values(["page_offset", "fetched_at", "attempt"])
        for off, body in ok.groupby("page_offset").tail(1)[["page_offset", "body"]].itertuples(index=False):
            with open(f"{root}/{feed}-{off}", "w", encoding="utf-8", newline="") as fh:
                fh.write(body)
    by_pdm = {}
    for rec in pq.read_table(f"{folder}/item_records.parquet").to_pylist():
        rec.pop("request_id")
        by_pdm.setdefault(rec["codigoPdm"], []).append(rec)
    for pdm, recs in by_pdm.items():
        with open(f"{root}/item-{pdm}", "w", encoding="utf-8") as fh:
            json.dump(recs, fh, default=lambda v: v.isoformat() if isinstance(v, dt.datetime) else str(v))
    return root


def test_live_refresh_equals_the_aggregate_of_the_fetched_items(spark, sf001):
    root = _site(sf001)
    live = LiveSources(
        transport=FileTransport(root),
        class_url=lambda off: f"https://feeds.example/classes-{off}",
        pdm_url=lambda off: f"https://feeds.example/pdms-{off}",
        item_url=lambda key: f"https://feeds.example/item-{str(key).strip(' ').lstrip('0') or '0'}",
        concurrency=4,
        backoff=0,
    )
    target = tempfile.mkdtemp(prefix="live-")
    got = refresh(spark, "unused", target, live=live)
    keys = curation.keys_to_fetch(spark, sf001).select(F.col("codigoPdm").try_cast("bigint").alias("codigoPdm"))
    records = read_feed(spark, sf001, "item_records").join(keys, "codigoPdm", "left_semi")
    want = catalog.material_agg(catalog.item_silver(records, curation.silver_classes(spark, sf001)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert os.path.isdir(f"{target}/raw/item_responses")
