"""Golden tests: hand-written edge cases and their expected rows through every stage.

All rows below are made up for the tests: they cover padding, a second colon, no colon, a space
before the colon, a NULL code, an empty label, exact and conflicting duplicates, quotes inside
quotes, a quote before a comma, orphans, NULL flags, NULL and empty arrays and NULL elements.
"""

import datetime as dt

import pytest
from tessera.plans import catalog
from tessera.schemas import CLASS_HEADER, PAGE_ATTEMPT, PDM_HEADER
from tessera.sources.pages import kept_pages, parse_pages

CLASS_PAGE = (
    "Código,Descricao,Grupo\n"
    '6505,"  DROGAS E MEDICAMENTOS ",65: USO MÉDICO\n'
    "6515,RAIO-X (USO MÉDICO),65: USO MÉDICO: EXTRA\n"
    "6520,ODONTOLOGIA,65\n"
    "7510,PAPELARIA,75 : ESCRITÓRIO\n"
    ",SEM CÓDIGO,99:\n"
)

PDM_PAGE = (
    "Código,Descrição,Classe\n"
    "1,ÁGUA DESTILADA,6505: DROGAS\n"
    "1,ÁGUA DESTILADA,6505: DROGAS\n"
    '2,""" LUVA """,6515: INSTRUMENTOS\n'
    '3,"TUBO 1/2"", RETO",6520\n'
    "4,PAPEL A4,7510: PAPELARIA\n"
    "4,PAPEL,7510: PAPELARIA\n"
    "5,SONDA,6555: SEM PAI\n"
    "6,GAZE,6505 : DROGAS\n"
)

ITEM_SCHEMA = (
    "codigoItem bigint, codigoPdm bigint, nomePdm string, codigoClasse bigint, "
    "itemExclusivoUasgCentral boolean, itemSuspenso boolean, itemSustentavel boolean, statusItem boolean, "
    "buscaItemCaracteristica array<struct<ordem:int, nome:string, valor:string>>"
)

ITEMS = [
    (101, 1, "ÁGUA DESTILADA", 6505, False, False, True, True, [(1, "VOLUME", "10 ML"), (2, "TIPO", "AMPOLA")]),
    (102, 1, "ÁGUA DESTILADA", 6505, False, True, True, False, []),
    (103, 1, "ÁGUA DESTILADA", 6505, None, None, None, None, None),
    (201, 2, "LUVA", 6515, True, False, False, True, [(1, "TAMANHO", "M"), None]),
    (501, 5, "SONDA", 6555, False, False, False, True, [(1, "CALIBRE", "12")]),
]


def _records(spark, body, header):
    log = spark.createDataFrame([(0, 1, dt.datetime(2026, 2, 2), 200, body)], PAGE_ATTEMPT)
    return parse_pages(kept_pages(log), header).drop("page_offset", "record_no")


@pytest.fixture(scope="module")
def stages(spark):
    classes = catalog.class_silver(_records(spark, CLASS_PAGE, CLASS_HEADER))
    pdms = catalog.pdm_silver(_records(spark, PDM_PAGE, PDM_HEADER), classes)
    items = catalog.item_silver(spark.createDataFrame(ITEMS, ITEM_SCHEMA), classes)
    return classes, pdms, items


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_class_silver(stages):
    assert _rows(stages[0]) == sorted([
        ("6505", "Drogas E Medicamentos", "65", "Uso Médico"),
        ("6515", "Raio-x (uso Médico)", "65", "Uso Médico"),
        ("6520", "Odontologia", "65", None),
        ("7510", "Papelaria", "75 ", "Escritório"),
        (None, "Sem Código", "99", ""),
    ], key=repr)


def test_pdm_silver(stages):
    assert _rows(stages[1]) == sorted([
        ("6505", "1", "Água Destilada", "Drogas", "65", "Uso Médico"),
        ("6515", "2", " Luva ", "Instrumentos", "65", "Uso Médico"),
        ("6520", "3", "Tubo 1/2, Reto", None, "65", None),
        ("7510", "4", "Papel", "Papelaria", "75 ", "Escritório"),
        ("6555", "5", "Sonda", "Sem Pai", None, None),
        ("6505 ", "6", "Gaze", "Drogas", None, None),
    ], key=repr)


def test_fetch_keys_and_item_silver(stages):
    assert sorted(r[0] for r in catalog.fetch_keys(stages[1]).collect()) == ["1", "2", "3", "5"]
    assert sorted(r["codigoItem"] for r in stages[2].collect()) == [101, 102, 103, 201]


def test_gold_aggregate(stages):
    assert _rows(catalog.material_agg(stages[2])) == sorted([
        (1, "ÁGUA DESTILADA", 6505, "Drogas E Medicamentos", "65", "Uso Médico", 1, 2, 1, 1, 3),
        (2, "LUVA", 6515, "Raio-x (uso Médico)", "65", "Uso Médico", 0, 0, 1, 0, 1),
    ], key=repr)


def test_gold_detail(stages):
    assert _rows(catalog.material_char_detail(stages[2])) == sorted([
        (101, 1, "ÁGUA DESTILADA", 6505, "Drogas E Medicamentos", False, True, True, 1, "VOLUME", "10 ML"),
        (101, 1, "ÁGUA DESTILADA", 6505, "Drogas E Medicamentos", False, True, True, 2, "TIPO", "AMPOLA"),
        (201, 2, "LUVA", 6515, "Raio-x (uso Médico)", False, False, True, 1, "TAMANHO", "M"),
        (201, 2, "LUVA", 6515, "Raio-x (uso Médico)", False, False, True, None, None, None),
    ], key=repr)
