"""Operators on small inputs built here, against brute-force versions."""

import itertools
import math
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import norm_label, norm_name
from tessera.operators import approx
from tessera.operators.sample import stratified_sample
from tessera.operators.components import connected_components
from tessera.operators.similarity import similar_sets
from tessera.operators.union import union_batches
from tessera.operators.versions import current_items, merge_current
from tessera.plans import analytics
from tessera.schemas import ITEM_RECORD


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("y", 2, 3.0)], "b string, a int, c double")
    out = union_batches([a, b])
    assert out.columns == ["a", "b", "c"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "x", None), (2, "y", 3.0)], key=repr)


def test_normalisations(spark):
    df = spark.createDataFrame([("  \"Luva  cirúrgica\" ",), ("LUVA CIRÚRGICA",)], "s string")
    out = df.select(norm_name("s").alias("n"), norm_label("s").alias("l")).collect()
    assert out[0]["n"] == "LUVA CIRÚRGICA" and out[1]["n"] == unicodedata.normalize("NFC", "LUVA CIRÚRGICA")
    assert out[0]["l"] == out[1]["l"] == "LUVA CIRURGICA"


def _records(spark, rows):
    base = {c: None for c in ITEM_RECORD.fieldNames()}
    return spark.createDataFrame([{**base, **r} for r in rows], ITEM_RECORD)


def test_merge_equals_rebuild_and_is_idempotent(spark, sf001):
    records = spark.read.parquet(f"{sf001}/item_records.parquet")
    fetches = spark.read.parquet(f"{sf001}/item_fetches.parquet")
    whole = current_items(records, fetches)
    first, rest = records.randomSplit([0.5, 0.5], seed=3)
    merged = merge_current(current_items(first, fetches), rest, fetches).checkpoint()
    again = merge_current(merged, rest, fetches)
    for got in (merged, again):
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_sample_is_reproducible_and_never_empty(spark):
    items = spark.range(0, 20000).select(
        F.col("id").alias("codigoItem"), (F.col("id") % 7).alias("codigoClasse"), F.lit(1).alias("codigoPdm")
    ).unionByName(spark.createDataFrame([(999999, None, 1)], "codigoItem long, codigoClasse long, codigoPdm int"))
    s1 = stratified_sample(items, "codigoItem", "codigoClasse", 0.01, seed=1)
    s2 = stratified_sample(items, "codigoItem", "codigoClasse", 0.01, seed=1)
    assert sorted(s1.collect()) == sorted(s2.collect())
    per = {r[0]: r[1] for r in s1.groupBy("codigoClasse").count().collect()}
    assert set(per) == set(range(7)) | {None}
    for cls, k in per.items():
        n = 1 if cls is None else len([i for i in range(20000) if i % 7 == cls])
        assert k >= 1 and abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_approx_distinct_bounds(spark):
    rows = [("small", str(i % 57)) for i in range(3000)] + [("big", str(i)) for i in range(20000)]
    df = spark.createDataFrame(rows, "k string, v string")
    est = dict(map(tuple, approx.approx_distinct(df, "k", "v").collect()))
    assert est["small"] == 57
    assert abs(est["big"] - 20000) <= 0.05 * 20000


def test_frequent_values_threshold(spark):
    rows = [("c", "a")] * 500 + [("c", "b")] * 9 + [("c", str(i)) for i in range(491)]
    got = {r[1]: r[2] for r in approx.frequent_values(spark.createDataFrame(rows, "k string, v string"), "k", "v").collect()}
    assert got == {"a": 500.0}


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_similar_sets_match_brute_force(spark):
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(12)]
    sets = set()
    for _ in range(150):
        sets.add(("b" + str(rng.randint(0, 2)), tuple(sorted(rng.sample(vocab, rng.randint(1, 6))))))
    df = spark.createDataFrame([(b, list(t)) for b, t in sets], "block string, tokens array<string>")
    got = {(r["block"], r["a"], r["b"]) for r in similar_sets(df, "block", "tokens").collect()}
    want = set()
    for (b1, t1), (b2, t2) in itertools.combinations(sets, 2):
        if b1 == b2 and _jaccard(set(t1), set(t2)) >= 0.8:
            a, b = sorted([" ".join(t1), " ".join(t2)])
            want.add((b1, a, b))
    assert got == want


def test_connected_components(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "g"), ("h", "g")], "src string, dst string"
    )
    comp = dict(map(tuple, connected_components(edges).collect()))
    assert comp == {"a": "a", "b": "a", "c": "a", "g": "a", "h": "a", "d": "d", "e": "d", "f": "f"}


def test_near_duplicate_groups_on_the_feed(spark, sf001):
    groups = analytics.pdm_near_duplicate_groups(spark, sf001).collect()
    assert groups and all(r["group_size"] >= 2 and r["group_id"] <= r["codigoPdm"] for r in groups)


def test_frequent_values_keep_a_value_at_exactly_the_support(spark):
    rows = [("c", "a")] * 3 + [("c", str(i)) for i in range(297)]
    got = {r[1] for r in approx.frequent_values(spark.createDataFrame(rows, "k string, v string"), "k", "v").collect()}
    assert got == {"a"}


def test_files_damaged_in_the_middle_are_reported(spark, tmp_path):
    from tessera.sources.landing import read_parquet_landing, skipped_files

    folder = f"{tmp_path}/t"
    rows = spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition(3).write.option("parquet.block.size", 300_000).parquet(folder)
    spark.range(0).select("id", F.lit("").alias("text")).coalesce(1).write.mode("append").parquet(folder)
    damaged = max(tmp_path.glob("t/*.parquet"), key=lambda f: f.stat().st_size)
    data = bytearray(damaged.read_bytes())
    # made-up damage for this test
    data[len(data) // 2 : len(data) // 2 + 100_000] = b"\xff" * 100_000
    damaged.write_bytes(data)
    for sums in tmp_path.glob("t/.*.crc"):
        sums.unlink()
    scanned = read_parquet_landing(spark, folder, skip_corrupt=True)
    assert [r[0].rsplit("/", 1)[1] for r in skipped_files(spark, folder, scanned).collect()] == [damaged.name]


def test_long_chains_and_hubs_form_one_component_each(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    hub = [(5000 + i, 5000) for i in range(1, 200)]
    edges = spark.createDataFrame(chain[::-1] + hub + [(7, 7), (8, None)], "src long, dst long")
    comp = dict(map(tuple, connected_components(edges).collect()))
    assert comp == {n: 1000 for n in range(1000, 1301)} | {n: 5000 for n in range(5000, 5200)} | {7: 7, 8: 8}
