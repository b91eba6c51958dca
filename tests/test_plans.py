"""Physical plans of the gold stages, and properties that must hold whatever the partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.plans import catalog, curation
from tessera.sources.feeds import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _silver_from_tables(spark, folder):
    items = read_feed(spark, folder, "item_records")
    classes = catalog.class_silver(
        spark.createDataFrame(
            [(r[0], r[1], r[2]) for r in curation.silver_classes(spark, folder)
             .select(F.col("codigoClasse"), F.lit("X"), F.concat(F.col("codigoGrupo"), F.lit(": G"))).collect()],
            "`Código` string, Descricao string, Grupo string",
        )
    )
    return items, classes


def test_item_join_is_a_broadcast_and_the_aggregate_prunes_the_array(spark, sf001):
    items, classes = _silver_from_tables(spark, sf001)
    agg = catalog.material_agg(catalog.item_silver(items, classes))
    plan = _plan(agg)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "item_records" in line]
    assert scan and all("buscaItemCaracteristica" not in line for line in scan)
    assert "PartialAggregate" in plan or "partial_count" in plan


def test_curation_from_bronze_runs_no_python(spark, sf001):
    items, classes = _silver_from_tables(spark, sf001)
    for df in (classes, catalog.item_silver(items, classes), catalog.material_char_detail(catalog.item_silver(items, classes))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


@settings(max_examples=4, deadline=None)
@given(st.integers(min_value=1, max_value=17))
def test_aggregate_does_not_depend_on_partitioning(spark, sf001, n):
    items, classes = _silver_from_tables(spark, sf001)
    base = catalog.material_agg(catalog.item_silver(items, classes))
    other = catalog.material_agg(catalog.item_silver(items.repartition(n), classes))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_second_run_of_a_stage_gives_the_same_table(spark, sf001):
    a = curation.material_agg(spark, sf001)
    b = curation.material_agg(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
