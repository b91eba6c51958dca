"""The catalogue stages against plain-Python versions of their rules."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import catalog, curation, feeds
from tessera.schemas import LISTED_CLASSES
from tests import brute


def _pages(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_class_landing_records_follow_the_feed_rules(spark, folder):
    want = Counter(brute.records(_pages(folder, "class_pages")))
    got = Counter(tuple(r) for r in feeds.class_landing(spark, folder).collect())
    assert got == want


def test_pdm_landing_records_follow_the_feed_rules(spark, folder):
    want = Counter(brute.records(_pages(folder, "pdm_pages")))
    got = Counter(tuple(r) for r in feeds.pdm_landing(spark, folder).collect())
    assert got == want


def test_class_silver(spark, folder):
    want = brute.class_silver(brute.records(_pages(folder, "class_pages")))
    got = Counter(tuple(r) for r in curation.class_silver(spark, folder).collect())
    assert got == want


def test_pdm_silver_and_fetch_keys(spark, folder):
    classes = brute.records(_pages(folder, "class_pages"))
    pdms = brute.records(_pages(folder, "pdm_pages"))
    want = brute.pdm_silver(pdms, classes)
    got = Counter(tuple(r) for r in curation.pdm_silver(spark, folder).collect())
    assert got == want
    keys = {r[1] for r in want if r[0] in LISTED_CLASSES and r[1] is not None}
    assert {r[0] for r in curation.pdm_fetch_keys(spark, folder).collect()} == keys


def test_pdm_dedupe_keeps_one_whole_record_per_code(spark, folder):
    pdms = brute.records(_pages(folder, "pdm_pages"))
    got = [tuple(r) for r in curation.pdm_dedupe(spark, folder).collect()]
    assert len(got) == len({r[2] for r in pdms})
    landed = {tuple(r[2:]) for r in pdms}
    assert all(r in landed for r in got)


def test_item_silver_and_gold_laws(spark, folder):
    items = pd.read_parquet(f"{folder}/item_records.parquet")
    classes = brute.class_silver(brute.records(_pages(folder, "class_pages")))
    per_code = Counter()
    for row, n in classes.items():
        code = brute.as_int(row[0])
        if code is not None:
            per_code[code] += n
    want_rows = sum(per_code.get(c, 0) for c in items.codigoClasse.dropna().astype("int64"))
    silver = curation.item_silver(spark, folder)
    assert silver.count() == want_rows
    agg = curation.material_agg(spark, folder)
    tot = agg.agg(
        F.sum("qtd_total"), F.sum(F.col("qtd_item_ativo") + F.col("qtd_item_inativo")),
        F.count_if(F.col("qtd_item_ativo") + F.col("qtd_item_inativo") > F.col("qtd_total")),
    ).first()
    assert tot[0] == want_rows
    assert tot[2] == 0
    detail = curation.material_char_detail(spark, folder).count()
    sizes = silver.select(F.coalesce(F.size("buscaItemCaracteristica"), F.lit(0)).alias("n"))
    expected = sizes.select(F.sum(F.greatest("n", F.lit(0)))).first()[0]
    assert detail == expected


def test_sql_view_answer_equals_the_aggregate(spark, folder):
    a = curation.material_agg(spark, folder)
    b = curation.layer_sql_views(spark, folder)
    assert a.schema.simpleString() == b.schema.simpleString()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_item_orphans_and_silver_partition_the_records(spark, folder):
    from tessera.functions.text import code_as_int
    from tessera.plans import analytics

    records = spark.read.parquet(f"{folder}/item_records.parquet")
    known = curation.silver_classes(spark, folder).select(code_as_int("codigoClasse").alias("codigoClasse"))
    matched = records.join(known.distinct(), "codigoClasse", "left_semi").count()
    orphans = analytics.item_orphans(spark, folder)
    assert orphans.count() + matched == records.count()
    reasons = {r[0] for r in orphans.select("reason").distinct().collect()}
    assert reasons <= {"null_class", "unknown_class"}
