"""What the catalogue jobs shuffle and store: long texts travel once, or as digests."""

import datetime as dt
import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import consistency, versions
from tessera.plans import analytics
from tessera.schemas import ITEM_FETCH, ITEM_RECORD
from tessera.sources.landing import write_parquet_landing
from tessera.sources.layers import write_layer


def _items(spark, n=40):
    """Made-up records: items with two sizes and a colour, every fourth one sent twice."""
    size, colour = ("SIZE", "{}", "CM"), ("COLOUR", "BLUE", None)
    rows = []
    for i in range(n):
        listed = [(1, size[0], size[1].format(i % 5), size[2]), (2, *colour), None, (3, "SIZE", "9", None)]
        rows += [(i % 3, i, i % 4, "TUBE", 6515, None, False, None, True, listed, None)] * (1 + (i % 4 == 0))
    return spark.createDataFrame(rows, ITEM_RECORD)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _fetches(spark):
    return spark.createDataFrame([], ITEM_FETCH)


def test_records_are_spread_unsorted_and_once(spark):
    plan = _plan(versions.current_items(_items(spark), _fetches(spark)))
    before_shuffle = plan.rsplit("Exchange hashpartitioning(codigoItem", 1)[1]
    assert "Aggregate" not in before_shuffle and "Sort" not in before_shuffle
    assert plan.count("Exchange hashpartitioning") == 1


def test_items_with_one_record_are_not_spread(spark):
    current = versions.current_items(_items(spark), _fetches(spark))
    alone = _plan(current).split("SortAggregate")[0]
    assert "LeftAnti" in alone and "Exchange hashpartitioning" not in alone
    assert sorted(r.codigoItem for r in current.collect()) == list(range(40))


def test_rows_are_split_by_items_without_a_shuffle(spark):
    rows = _items(spark)
    others, wanted = versions.split_by_marks(rows, rows.where("codigoItem < 8"))
    assert "hashpartitioning" not in _plan(others) + _plan(wanted)
    assert {r.codigoItem for r in wanted.collect()} >= set(range(8)) and others.count() + wanted.count() == rows.count()
    assert others.count() > 0


def test_layers_and_landings_are_stored_small(spark, tmp_path):
    write_layer(_items(spark), f"{tmp_path}/layer")
    write_parquet_landing(_items(spark), f"{tmp_path}/landing")
    files = workspace.list_files(spark, f"{tmp_path}/layer") + workspace.list_files(spark, f"{tmp_path}/landing")
    assert all(f.endswith(".zstd.parquet") for f in files if f.endswith(".parquet"))


def test_versions_share_one_shuffle(spark):
    history = versions.item_history(_items(spark), _fetches(spark))
    assert _plan(history).count("Exchange hashpartitioning") == 1
    assert history.count() == 40


def test_copies_are_compared_by_digest(spark):
    repeated = consistency.repeated_records(_items(spark))
    grouping = [line for line in _plan(repeated).splitlines() if "Aggregate(keys" in line]
    assert grouping and not any("buscaItemCaracteristica" in line for line in grouping)
    assert {r.codigoItem for r in repeated.collect()} == set(range(0, 40, 4))


def test_status_changes_spread_only_items_with_several_records(spark, tmp_path):
    old = _items(spark).distinct()
    newer = old.where("codigoItem < 4").withColumn("statusItem", F.lit(False)).withColumn("request_id", F.lit(9).cast("long"))
    old.unionByName(newer).write.parquet(f"{tmp_path}/item_records.parquet")
    requests = [(i, 1, 1, dt.datetime(2026, 1, 1 + i), 200, None) for i in (0, 1, 2, 9)]
    spark.createDataFrame(requests, ITEM_FETCH).write.parquet(f"{tmp_path}/item_fetches.parquet")
    changes = analytics.item_status_changes(spark, str(tmp_path))
    assert "LeftSemi" in _plan(changes).split("Exchange hashpartitioning(codigoItem")[1]
    assert sorted(tuple(r)[:4] for r in changes.collect()) == [(i, 2, True, False) for i in range(4)]


def _shuffled_rows(spark, monkeypatch, write):
    """Runs ``write`` and returns the plans of the tables that it stored in parts."""
    plans = []
    parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, path, *a, **k: plans.append(_plan(w._df)) or parquet(w, path, *a, **k))
    write()
    return [p for p in plans if "_part" in p]
