"""Item feeds whose columns differ from the usual ones, and values that end in a line break."""

from pyspark.sql import functions as F

from tessera.functions.text import code_as_int
from tessera.plans import analytics, curation, feeds, refresh
from tessera.sources.layers import read_layer


def _saved(spark, sf001, folder, change):
    change(spark.read.parquet(f"{sf001}/item_records.parquet")).write.parquet(f"{folder}/item_records.parquet")
    return str(folder)


def test_missing_column_fails_its_check(spark, sf001, tmp_path):
    folder = _saved(spark, sf001, tmp_path, lambda items: items.drop("nomePdm", "statusItem"))
    failed = feeds.item_landing_check(spark, folder).where("not passed").collect()
    assert {r.column_name for r in failed} == {"nomePdm", "statusItem"}


def test_new_columns_reach_bronze(spark, sf001, tmp_path):
    folder = _saved(spark, sf001, tmp_path, lambda items: items.withColumn("origem", F.lit("x")))
    assert feeds.item_bronze(spark, folder).select("origem").distinct().collect() == [("x",)]


def test_code_with_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("7\n", "7")], "a string, b string").select(code_as_int("a"), code_as_int("b")).first()
    assert tuple(row) == (None, 7)


def test_class_counts_do_not_read_characteristics(spark, sf001):
    plan = analytics.suspended_share_by_class(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    scan = [line for line in plan.splitlines() if "Relation" in line]
    assert scan and "buscaItemCaracteristica" not in "".join(line for line in plan.splitlines() if "Project" in line)


def _pages(spark, folder, name, bodies, encoding="UTF-8"):
    """Saved page logs made up for the test."""
    rows = [(i * 500, 1, None, 200, b.encode(encoding)) for i, b in enumerate(bodies)]
    schema = "page_offset long, attempt int, fetched_at timestamp, http_status int, body binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_class_feed_with_other_columns(spark, tmp_path):
    """Another order, a new column, and one that is missing."""
    _pages(spark, tmp_path, "class_pages", ["Situação,Grupo,Código\nativa,65: SAÚDE,6505\n,,6508\n"])
    assert sorted(map(tuple, feeds.class_landing(spark, str(tmp_path)).collect())) == [
        (0, 1, "6505", None, "65: SAÚDE"), (0, 2, "6508", None, None)
    ]
    verdicts = {(r.rule, r.column_name): (r.passed, r.n_failed) for r in feeds.class_landing_check(spark, str(tmp_path)).collect()}
    assert verdicts == {
        ("column_exists", "Código"): (True, 0), ("column_exists", "Descricao"): (False, 1),
        ("column_exists", "Grupo"): (True, 0), ("not_null", "Código"): (True, 0),
    }
    silver = curation.silver_classes(spark, str(tmp_path)).orderBy("codigoClasse").first()
    assert silver.asDict() == {
        "codigoClasse": "6505", "descricaoClasse": None, "codigoGrupo": "65", "descricaoGrupo": "Saúde", "Situação": "ativa"
    }


def test_feed_of_a_header_only(spark, tmp_path):
    _pages(spark, tmp_path, "class_pages", ["Código,Descricao,Grupo\n"])
    feeds.land_feed(spark, str(tmp_path), "class", f"{tmp_path}/landing")
    assert [p.read_text("utf-8") for p in tmp_path.glob("landing/page_offset=0/*.csv")] == ["Código,Descricao,Grupo\n"]
    assert feeds.class_landing(spark, str(tmp_path)).count() == 0
    assert feeds.class_landing_check(spark, str(tmp_path)).where("not passed").count() == 0


def test_last_page_of_a_header_only_is_a_file(spark, tmp_path):
    full = "Código,Descricao,Grupo\n" + "".join(f"{i},A,B\n" for i in range(500))
    _pages(spark, tmp_path, "class_pages", [full, "Código,Descricao,Grupo\n"])
    feeds.land_feed(spark, str(tmp_path), "class", f"{tmp_path}/landing")
    assert {p.parent.name for p in tmp_path.glob("landing/*/*.csv")} == {"page_offset=0", "page_offset=500"}
    assert feeds.class_landing(spark, str(tmp_path)).count() == 500


def test_refresh_with_own_columns_and_encoding(spark, sf001, tmp_path):
    """Other headers are reported without stopping the run, and bronze holds what was sent."""
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    _pages(spark, source, "class_pages", ["Nota,Código,Grupo\né,6505,65: SAÚDE\n"], "ISO-8859-1")
    pdms = "".join(f"{r[0]},x,6505: É\n" for r in spark.read.parquet(f"{sf001}/item_fetches.parquet").select("codigo_pdm").distinct().limit(20).collect())
    _pages(spark, source, "pdm_pages", ["Código,Situação,Classe\n" + pdms], "ISO-8859-1")
    for name in ("item_fetches", "item_records"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "item_records":
            table = table.withColumn("origem", F.lit("web")).drop("itemExclusivoUasgCentral")
        table.write.parquet(f"{source}/{name}.parquet")
    gold = refresh.refresh(spark, source, target, encoding="ISO-8859-1")
    assert {r.descricaoGrupo for r in gold.collect()} <= {"Saúde"}
    failed = read_layer(spark, f"{target}/checks/landing_quality_report").where("not passed").collect()
    assert {(r.dataset, r.column_name) for r in failed} == {
        ("classes", "Descricao"), ("pdms", "Descrição"), ("items", "itemExclusivoUasgCentral")
    }
    assert read_layer(spark, f"{target}/bronze/classes").columns == ["Nota", "Código", "Grupo"]
    assert read_layer(spark, f"{target}/silver/classes").first()["Nota"] == "é"
    assert "Situação" in read_layer(spark, f"{target}/silver/pdms").columns
    assert "origem" in read_layer(spark, f"{target}/bronze/items").columns
    landed = next((tmp_path / "target/landing/classes").glob("*/*.csv")).read_bytes()
    assert landed.decode("ISO-8859-1").startswith("Nota,Código,Grupo\né,")


def test_refresh_of_items_saved_apart_from_the_pages(spark, sf001, tmp_path):
    for name in ("class_pages", "pdm_pages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/pages/{name}.parquet")
    apart = refresh.refresh(spark, f"{tmp_path}/pages", f"{tmp_path}/target", item_source=sf001, until="gold_aggregate")
    whole = refresh.full_refresh(spark, sf001)
    assert apart.count() == whole.count() > 0 and apart.exceptAll(whole).count() == 0
