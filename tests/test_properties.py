"""Laws of the gold tables on random item batches (made up for the tests)."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.plans import catalog

flags = st.one_of(st.none(), st.booleans())
element = st.one_of(
    st.none(),
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["COR", "TIPO", None]), st.sampled_from(["A", "B", None]), st.none()),
)
item = st.tuples(
    st.integers(1, 30),                                   # codigoItem (repeats allowed)
    st.integers(1, 4),                                    # codigoPdm
    st.sampled_from(["LUVA", "luva", "LUVA ", None]),     # nomePdm
    st.one_of(st.none(), st.sampled_from([6505, 6515, 9999])),  # codigoClasse
    flags, flags, flags, flags,
    st.one_of(st.none(), st.lists(element, max_size=4)),
)

SCHEMA = (
    "codigoItem bigint, codigoPdm bigint, nomePdm string, codigoClasse bigint, "
    "itemExclusivoUasgCentral boolean, itemSuspenso boolean, itemSustentavel boolean, statusItem boolean, "
    "buscaItemCaracteristica array<struct<ordem:int, caracteristica:string, valor:string, unidade:string>>"
)


@settings(max_examples=8, deadline=None)
@given(st.lists(item, min_size=0, max_size=40))
def test_gold_laws(spark, rows):
    items = spark.createDataFrame(rows, SCHEMA)
    classes = spark.createDataFrame(
        [("6505", "Drogas", "65", "Uso"), ("6515", "Instr", "65", "Uso"), ("6515", "Dup", "65", "Uso")],
        "codigoClasse string, descricaoClasse string, codigoGrupo string, descricaoGrupo string",
    )
    silver = catalog.item_silver(items, classes)
    n_silver = silver.count()
    expected = sum({6505: 1, 6515: 2}.get(r[3], 0) for r in rows)
    assert n_silver == expected
    agg = catalog.material_agg(silver)
    row = agg.agg(
        F.coalesce(F.sum("qtd_total"), F.lit(0)),
        F.count_if(F.col("qtd_item_ativo") + F.col("qtd_item_inativo") > F.col("qtd_total")),
    ).first()
    assert row[0] == n_silver and row[1] == 0
    detail = catalog.material_char_detail(silver).count()
    sizes = silver.select(F.coalesce(F.size("buscaItemCaracteristica"), F.lit(0)).alias("n"))
    assert detail == sizes.agg(F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0))).first()[0]
