"""Consistency checks across the feeds: repeated codes, orphans and disagreeing labels.

Every check is a grouping or a join on codes; dimension-sized sides are broadcast behind a
size check, and fact-sized sides are aggregated before they are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import code_as_int, code_before_colon, norm_name
from tessera.operators.joins import small_side
from tessera.schemas import ITEM_COLUMNS


def code_conflicts(records: DataFrame, code: str, label: str, other: str) -> DataFrame:
    """Codes (exact text, NULLs as one key) held by more than one record, with the number of
    distinct (label, other) versions among them, NULL equal to NULL."""
    variant = F.struct(F.col(label), F.col(other))
    return (
        records.groupBy(code)
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            # count_distinct ignores NULL, so wrap the pair in a never-NULL struct
            F.count_distinct(variant).alias("n_variants"),
        )
        .where(F.col("n_records") > 1)
        .select(F.col(code).alias("codigo"), "n_records", "n_variants")
    )


def pdm_orphans(pdm_records: DataFrame, classes: DataFrame, code: str, class_text: str) -> DataFrame:
    """(PDM code, class code) pairs whose class code is NULL or not a curated class (exact text)."""
    pairs = (
        pdm_records.where(F.col(code).isNotNull())
        .select(F.col(code).alias("codigoPdm"), code_before_colon(class_text).alias("codigoClasse"))
        .groupBy("codigoPdm", "codigoClasse")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    known = classes.select("codigoClasse").where(F.col("codigoClasse").isNotNull()).distinct()
    return pairs.join(small_side(known), "codigoClasse", "left_anti").select(
        "codigoPdm", "codigoClasse",
        F.when(F.col("codigoClasse").isNull(), "no_class").otherwise("unknown_class").alias("reason"),
        "n_records",
    )


def item_orphans(items: DataFrame, classes: DataFrame) -> DataFrame:
    """Item records curation drops: NULL class code, or one no curated class text reads as."""
    known = (
        classes.select(code_as_int("codigoClasse").alias("codigoClasse"))
        .where(F.col("codigoClasse").isNotNull())
        .distinct()
    )
    return items.join(small_side(known), "codigoClasse", "left_anti").select(
        "request_id", "codigoItem", "codigoPdm", "codigoClasse",
        F.when(F.col("codigoClasse").isNull(), "null_class").otherwise("unknown_class").alias("reason"),
    )


def name_variants(items: DataFrame) -> DataFrame:
    """PDMs whose items spell the name in more than one way (exact), with normalised variants.

    Names are first reduced to distinct (PDM, name) pairs with their counts, so the
    normalisation runs once per distinct name, not once per record.
    """
    per_name = items.groupBy("codigoPdm", "nomePdm").agg(F.count(F.lit(1)).alias("_n"))
    named = per_name.withColumn("_norm", norm_name("nomePdm"))
    out = named.groupBy("codigoPdm").agg(
        F.count_distinct("nomePdm").alias("n_variants"),
        F.count_distinct("_norm").alias("n_norm_variants"),
        F.sum("_n").cast("bigint").alias("n_records"),
    )
    return out.where(F.col("n_variants") > 1)


def label_mismatch(items: DataFrame, pdm_records: DataFrame, code: str, label: str) -> DataFrame:
    """Item-side names whose normal form matches none of the feed labels of their PDM code."""
    feed = (
        pdm_records.select(code_as_int(code).alias("codigoPdm"), F.col(label).alias("_label"))
        .where(F.col("codigoPdm").isNotNull() & F.col("_label").isNotNull())
        .distinct()
        .select("codigoPdm", norm_name("_label").alias("_norm"))
        .distinct()
    )
    pairs = (
        items.where(F.col("nomePdm").isNotNull())
        .groupBy("codigoPdm", "nomePdm")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .withColumn("_norm", norm_name("nomePdm"))
    )
    has_feed = feed.select("codigoPdm").distinct()
    return (
        pairs.join(has_feed, "codigoPdm", "left_semi")
        .join(feed, ["codigoPdm", "_norm"], "left_anti")
        .select("codigoPdm", "nomePdm", "n_records")
    )


def class_mismatch(items: DataFrame, pdm_records: DataFrame, code: str, class_text: str) -> DataFrame:
    """(PDM, class) pairs of items whose class is none of the classes the feed gives the PDM."""
    feed = (
        pdm_records.select(
            code_as_int(code).alias("codigoPdm"),
            code_as_int(code_before_colon(class_text)).alias("codigoClasse"),
        )
        .where(F.col("codigoPdm").isNotNull() & F.col("codigoClasse").isNotNull())
        .distinct()
    )
    pairs = (
        items.where(F.col("codigoClasse").isNotNull())
        .groupBy("codigoPdm", "codigoClasse")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    return (
        pairs.join(feed.select("codigoPdm").distinct(), "codigoPdm", "left_semi")
        .join(feed, ["codigoPdm", "codigoClasse"], "left_anti")
        .select("codigoPdm", "codigoClasse", "n_records")
    )


def repeated_records(items: DataFrame) -> DataFrame:
    """Records equal in every column (arrays element by element, NULL equal to NULL) that occur
    more than once, with their number of copies. The columns that are not returned are compared
    by their digest, as the characteristics are long."""
    shown = ("request_id", "codigoItem", "codigoPdm", "dataHoraAtualizacao")
    others = F.to_json(F.struct(*[c for c in ITEM_COLUMNS if c not in shown]))
    return (
        items.groupBy(*shown, F.unhex(F.sha2(others, 256)).alias("_others"))
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select(*shown, "n_copies")
    )


def group_label_conflicts(classes: DataFrame) -> DataFrame:
    """Group codes (exact text) labelled in more than one way after curation."""
    c = classes.where(F.col("codigoGrupo").isNotNull())
    return (
        c.groupBy("codigoGrupo")
        .agg(
            F.array_sort(F.collect_set("descricaoGrupo")).alias("labels"),
            F.count_distinct("codigoClasse").alias("n_classes"),
        )
        .withColumn("n_labels", F.size("labels").cast("bigint"))
        .where(F.col("n_labels") > 1)
        .select("codigoGrupo", "n_labels", "labels", "n_classes")
    )
