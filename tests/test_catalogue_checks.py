"""Reconciled layers, common units and how well classes are suggested."""

import re
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F
from tessera.plans import analytics, reconciliation
from tessera.sources.layers import read_layer, write_layer
from tests.test_own_columns import _pages


def _balance(report):
    return {r.step: (r.n_in, r.n_lost, r.n_added, r.n_out, r.balanced) for r in report.collect()}


def test_a_deleted_file_unbalances_its_step(spark, sf001, tmp_path):
    root = str(tmp_path)
    reconciliation.store_layers(spark, sf001, root)
    write_layer(read_layer(spark, f"{root}/item_silver").repartition(3), f"{root}/item_silver")
    sound = _balance(reconciliation.reconcile(spark, root))
    assert all(row[4] for row in sound.values())
    silver = read_layer(spark, f"{root}/item_silver")
    classes = {r[0] for r in read_layer(spark, f"{root}/class_silver").select("codigoClasse").collect() if r[0]}
    known = {int(c) for c in classes if re.fullmatch(r" *[0-9]+ *", c)}
    lost = [r for r in read_layer(spark, f"{root}/item_bronze").select("codigoClasse").collect() if r[0] not in known]
    assert sound["item_silver"][1] == len(lost)
    file = unquote(urlparse(silver.inputFiles()[0]).path)
    assert file.startswith(root)
    (tmp_path / file).unlink()
    after = _balance(reconciliation.reconcile(spark, root))
    assert not after["item_silver"][4] and after["class_silver"] == sound["class_silver"]


def test_suggestions_are_learned_from_other_pdms_only(spark, tmp_path):
    """Feeds made up for the test: held-out codes end in 0 or 5."""
    classes = "Código,Descricao,Grupo\n 1 ,A,65: S\n2,B,65: S\n3,C,65: S\n"
    learned = "".join(f"{i}1,LUVA {i},1: A\n{i}2,MESA {i},2 : B\n" for i in range(10, 20)) + "11,LUVA,1: A\n"
    held = "105,LUVA AZUL,1: A\n110,MESA,2: B\n115,SERINGA,3: C\n120,LUVA,2\n125,X,9: ?\n,LUVA,1\n"
    _pages(spark, tmp_path, "class_pages", [classes])
    _pages(spark, tmp_path, "pdm_pages", ["Código,Descrição,Classe\n" + learned + held])
    found = {r.codigoClasse: (r.n_held_out, r.n_correct) for r in analytics.pdm_class_suggestion_eval(spark, str(tmp_path)).collect()}
    assert found == {"1": (1, 1), "2": (2, 1), "3": (1, 0), None: (4, 2)}


def test_suggestion_evaluation_beats_the_commonest_class(spark, sf001):
    whole = analytics.pdm_class_suggestion_eval(spark, sf001).where("codigoClasse is null").first()
    known = analytics._labelled_pdms(spark, sf001).where("known is not null")
    learned = known.where("coalesce(try_cast(codigoPdm as bigint) % 5 != 0, true)")
    common = learned.groupBy("known").count().orderBy(F.desc("count")).first()["known"]
    share = known.where(F.expr("try_cast(codigoPdm as bigint) % 5 = 0") & (F.col("known") == common)).select("codigoPdm").distinct()
    assert whole.n_correct >= share.count()
