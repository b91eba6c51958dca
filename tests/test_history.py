"""Changes over time: months, feed runs, and tables that are kept up to date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalog, history, incremental
from tessera.sources.layers import read_layer
from tests.compare import assert_same

CLASSES = "codigoClasse string, descricaoClasse string, codigoGrupo string, descricaoGrupo string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_trend_matches_sql(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    assert_same(history.class_status_trend(spark, source), history.CLASS_STATUS_TREND_SQL, source)


def test_status_trend_without_dated_records(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/item_records.parquet").limit(0).write.parquet(f"{tmp_path}/item_records.parquet")
    spark.read.parquet(f"{sf001}/item_fetches.parquet").write.parquet(f"{tmp_path}/item_fetches.parquet")
    assert history.class_status_trend(spark, str(tmp_path)).count() == 0


def _runs(spark, folder, runs):
    """Page logs made up for the test: run id, start hour, and the status and body of each page."""
    rows = [
        (run, "pdm", i * 500, 1, dt.datetime(2026, 1, 1, hour, i), status, body)
        for run, hour, pages in runs for i, (status, body) in enumerate(pages)
    ]
    schema = "run_id long, feed string, page_offset long, attempt int, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/feed_run_pages.parquet")
    return str(folder)


def test_changes_between_complete_runs(spark, tmp_path):
    full = "".join(f"x{i},A,6505: A\n" for i in range(500))
    head = "Código,Descrição,Classe\n"
    source = _runs(spark, tmp_path, [
        (9, 1, [(200, head + "1,LUVA,6505: A\n2,B,6508\n3,C,1\n,D,1\n5,,7\n5,E,8 :x\n")]),
        (4, 2, [(200, head + full), (500, "error")]),
        (7, 3, [(200, "Classe,Novo,Descrição,Código\n6505 : Z,n, luva ,1\n6509,n,B,2\n1,n,F,4\n7,n,E,5\n8,n,,5\n")]),
        (2, 4, [(200, head + "1,LUVA,\n4,F,1\n")]),
    ])
    found = {(r.run_id, r.codigoPdm): tuple(r)[1:2] + tuple(r)[3:] for r in history.pdm_class_changes(spark, source).collect()}
    assert found == {
        (7, "2"): (9, True, False, ["6508"], ["6509"], ["B"], ["B"]),
        (2, "1"): (7, True, False, ["6505"], [None], ["Luva"], ["Luva"]),
    }


def test_incremental_tables_equal_a_rebuild(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/item_records.parquet")
    codes = [str(r[0]) for r in records.groupBy("codigoClasse").count().where("codigoClasse is not null").orderBy(F.desc("count")).limit(6).collect()]
    classes = [(c, f"Class {c}", "65", "Group") for c in codes]
    first = spark.createDataFrame(classes[:5], CLASSES)
    # one class gets another label, one vanishes, one appears
    second = spark.createDataFrame([(codes[0], "New", "65", "Group"), *classes[2:]], CLASSES)
    late = F.col("codigoClasse").eqNullSafe(int(codes[2])) & (F.col("codigoItem") % 2 == 0)
    root = f"{tmp_path}/catalogue"

    def same(gold, rows, known):
        want = catalog.material_agg(catalog.item_silver(rows, known))
        assert gold.exceptAll(want).count() == 0 and want.exceptAll(gold).count() == 0

    early = records.where(~F.coalesce(late, F.lit(False)))
    same(incremental.update(root, "a", early, first), early, first)
    before = set(read_layer(spark, f"{root}/gold/material_agg").inputFiles())
    gold = incremental.update(root, "b", records.where(late), second)
    same(gold, records, second)
    after = set(gold.inputFiles())
    kept = {f.rsplit("_part=", 1)[1].split("/")[0] for f in before & after if "_part=" in f}
    assert kept == set(codes[3:5]), "classes that nothing changes keep their files"
    assert set(incremental.update(root, "b", records.where(late), second).inputFiles()) == after


@pytest.mark.parametrize("table", ["bronze/items", "silver/items", "gold/material_agg", "silver/classes"])
def test_an_update_that_stopped_goes_on(spark, sf001, tmp_path, monkeypatch, table):
    records = spark.read.parquet(f"{sf001}/item_records.parquet").limit(500).checkpoint()
    code = str(records.where("codigoClasse is not null").first()["codigoClasse"])
    classes = spark.createDataFrame([(code, "A", "65", "B")], CLASSES)

    def stopping(write):
        def go(df, path, *args, **kwargs):
            if path.endswith(table):
                raise KeyboardInterrupt
            return write(df, path, *args, **kwargs)
        return go

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        for name in ("write_parts", "write_layer"):
            m.setattr(incremental, name, stopping(getattr(incremental, name)))
        incremental.update(str(tmp_path), "a", records, classes)
    gold = incremental.update(str(tmp_path), "a", records, classes)
    want = catalog.material_agg(catalog.item_silver(records, classes))
    assert gold.exceptAll(want).count() == 0 and want.exceptAll(gold).count() == 0
