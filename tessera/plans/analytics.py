"""Analytical jobs over the catalogue: current items, history, characteristics, consistency
checks, request-log health, estimates and samples.

Every job takes the session and the folder holding the saved feeds and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import workspace
from tessera.functions.text import code_as_int, code_before_colon, norm_label
from tessera.operators import approx, characteristics as chars, consistency, fetch_log, versions
from tessera.operators.counts import hierarchy_status_counts
from tessera.operators.sample import stratified_sample
from tessera.operators.search import best_matches
from tessera.operators.components import connected_components
from tessera.operators.similarity import similar_sets
from tessera.operators.suggest import predict, train
from tessera.plans.curation import CATALOG_CTES, silver_classes, silver_items
from tessera.plans.curation import sql_code_as_int as _as_int_sql
from tessera.plans.feeds import feed_records
from tessera.schemas import CLASS_HEADER, PDM_HEADER
from tessera.sources.feeds import read_feed
from tessera.sources.layers import read_layer, write_layer

CODE, CLASS_LABEL, GROUP = CLASS_HEADER
_, PDM_LABEL, CLASS_TEXT = PDM_HEADER


def current(spark: SparkSession, source: str, columns=versions.ITEM_COLUMNS) -> DataFrame:
    """Current items (not written): the given columns of the newest version of every item."""
    return versions.current_items(
        read_feed(spark, source, "item_records"), read_feed(spark, source, "item_fetches"), columns
    )


def current_codes(spark: SparkSession, source: str) -> DataFrame:
    """Item, PDM and class code of every current item."""
    return current(spark, source, ("codigoItem", "codigoPdm", "codigoClasse"))


# ---- versions -------------------------------------------------------------------------------

def item_current(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the current-items table: the newest version of every item."""
    path = f"{workspace.new_run_dir(spark, 'item_current')}/item_current"
    write_layer(current(spark, source), path)
    return read_layer(spark, path)


def item_history(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct version of each item with its validity interval in source time."""
    return versions.item_history(
        read_feed(spark, source, "item_records"), read_feed(spark, source, "item_fetches")
    )


def item_status_changes(spark: SparkSession, source: str) -> DataFrame:
    """Changes of an item's active status between consecutive versions.

    An item with one record has one version and no change, so only the history of the others is built.
    """
    _, several = versions.split_by_count(read_feed(spark, source, "item_records"))
    return versions.status_changes(versions.item_history(several, read_feed(spark, source, "item_fetches")))


def late_item_records(spark: SparkSession, source: str) -> DataFrame:
    """Records that arrive after a newer version of their item was already received."""
    return versions.late_records(
        read_feed(spark, source, "item_records"), read_feed(spark, source, "item_fetches")
    )


# ---- roll-ups and rankings --------------------------------------------------------------------

def group_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Silver item status counts per group, class, PDM and overall, in one result."""
    return hierarchy_status_counts(silver_items(spark, source))


def suspended_share_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Per class code: current items, items with a known flag, suspended ones and their share."""
    out = current(spark, source, ("codigoClasse", "itemSuspenso")).groupBy("codigoClasse").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("itemSuspenso").alias("n_known"),
        F.count_if(F.col("itemSuspenso")).alias("n_suspended"),
    )
    return out.withColumn(
        "share_suspended",
        F.when(F.col("n_known") > 0, F.col("n_suspended") / F.col("n_known")),
    )


def top_pdms_per_class(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """The ten PDMs with most current items in each class, ties at the tenth place included.

    Items are counted per (class, PDM) first; the ranking window then sees one row per PDM.
    """
    counts = (
        current_codes(spark, source).where(F.col("codigoClasse").isNotNull())
        .groupBy("codigoClasse", "codigoPdm")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    w = Window.partitionBy("codigoClasse").orderBy(F.col("n_items").desc())
    return counts.withColumn("pdm_rank", F.rank().over(w).cast("int")).where(
        F.col("pdm_rank") <= top
    )


def catalogue_tree(spark: SparkSession, source: str) -> DataFrame:
    """Per curated class code: class records, PDMs and current items below it."""
    classes = silver_classes(spark, source).where(F.col("codigoClasse").isNotNull())
    per_class = classes.groupBy("codigoClasse").agg(F.count(F.lit(1)).alias("n_class_records"))
    pdms = (
        feed_records(spark, source, "pdm")
        .where(F.col(CODE).isNotNull())
        .select(code_before_colon(CLASS_TEXT).alias("codigoClasse"), F.col(CODE).alias("_pdm"))
        .groupBy("codigoClasse")
        .agg(F.count_distinct("_pdm").alias("n_pdms"))
    )
    items = (
        current_codes(spark, source).where(F.col("codigoClasse").isNotNull())
        .groupBy(F.col("codigoClasse").alias("_class_code"))
        .agg(F.count_distinct("codigoItem").alias("n_items"))
    )
    keyed = per_class.withColumn("_class_code", code_as_int("codigoClasse"))
    return (
        keyed.join(pdms, "codigoClasse", "left")
        .join(items, "_class_code", "left")
        .select(
            "codigoClasse", "n_class_records",
            F.coalesce("n_pdms", F.lit(0)).alias("n_pdms"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
        )
    )


# ---- characteristics --------------------------------------------------------------------------

def characteristic_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Per PDM and characteristic: elements, items using it and distinct values."""
    return chars.catalog_per_pdm(current(spark, source))


def characteristic_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """How often each (characteristic, value, unit) occurs across current items."""
    return chars.value_counts(current(spark, source))


def characteristic_fill_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per PDM and characteristic: share of the PDM's items giving it a value."""
    return chars.fill_rate(current(spark, source))


def items_without_characteristics(spark: SparkSession, source: str) -> DataFrame:
    """Current items with no characteristics (NULL, empty or all-NULL arrays)."""
    return chars.without_characteristics(current(spark, source))


def duplicate_item_specs(spark: SparkSession, source: str) -> DataFrame:
    """Current items of one PDM sharing exactly the same characteristic values."""
    return chars.duplicate_specs(current(spark, source))


def item_variant_families(spark: SparkSession, source: str) -> DataFrame:
    """Current items of one PDM that differ in a single characteristic, such as size."""
    return chars.variant_families(current(spark, source))


def numeric_characteristic_stats(spark: SparkSession, source: str) -> DataFrame:
    """Numeric characteristic values per PDM, name and unit: count, min, max and mean."""
    return chars.numeric_stats(current(spark, source))


def characteristic_unit_normalisation(spark: SparkSession, source: str) -> DataFrame:
    """Numeric characteristic values in one unit per kind of measure."""
    return chars.in_common_units(current(spark, source, ("codigoItem", "codigoPdm", chars.ARRAY)))


def unit_inconsistency(spark: SparkSession, source: str) -> DataFrame:
    """Characteristics one PDM's current items express in more than one unit."""
    return chars.unit_inconsistency(current(spark, source))


def item_description_text(spark: SparkSession, source: str) -> DataFrame:
    """Each current item's one-line description."""
    return chars.description_text(current(spark, source))


def item_text_search(spark: SparkSession, source: str) -> DataFrame:
    """The ten current items that best fit each label of the PDM feed, searched by all its words."""
    texts = feed_records(spark, source, "pdm").select(F.col(PDM_LABEL).alias("search_text"))
    return best_matches(texts, item_description_text(spark, source))


def item_char_pivot(spark: SparkSession, source: str) -> DataFrame:
    """One wide row per current item, one column per characteristic name.

    The column list is the distinct names, a small control value; names are sorted so the
    layout is stable from run to run.
    """
    items = current(spark, source)
    names = [
        r["caracteristica"]
        for r in chars.elements(items)
        .where(F.col("caracteristica").isNotNull())
        .select("caracteristica")
        .distinct()
        .orderBy("caracteristica")
        .collect()
    ]
    return chars.pivot_values(items, names)


# ---- consistency checks -----------------------------------------------------------------------

def class_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Class codes listed more than once, with their number of distinct versions."""
    return consistency.code_conflicts(feed_records(spark, source, "class"), CODE, CLASS_LABEL, GROUP)


def pdm_code_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """PDM codes listed more than once, with their number of distinct versions."""
    return consistency.code_conflicts(feed_records(spark, source, "pdm"), CODE, PDM_LABEL, CLASS_TEXT)


def pdm_orphans(spark: SparkSession, source: str) -> DataFrame:
    """PDM codes whose class code matches no curated class."""
    return consistency.pdm_orphans(
        feed_records(spark, source, "pdm"), silver_classes(spark, source), CODE, CLASS_TEXT
    )


def item_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Item records curation drops for a NULL or unknown class, with the reason."""
    return consistency.item_orphans(read_feed(spark, source, "item_records"), silver_classes(spark, source))


def pdm_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """PDMs whose items spell the PDM name in more than one way."""
    return consistency.name_variants(read_feed(spark, source, "item_records"))


def pdm_label_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Item-side PDM names matching none of the feed's labels for the code."""
    return consistency.label_mismatch(
        read_feed(spark, source, "item_records"), feed_records(spark, source, "pdm"), CODE, PDM_LABEL
    )


def class_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Items whose class disagrees with every class the PDM feed gives their PDM."""
    return consistency.class_mismatch(
        read_feed(spark, source, "item_records"), feed_records(spark, source, "pdm"), CODE, CLASS_TEXT
    )


def repeated_item_records(spark: SparkSession, source: str) -> DataFrame:
    """Exact repeats among the landed item records."""
    return consistency.repeated_records(read_feed(spark, source, "item_records"))


def group_label_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Group codes labelled in more than one way after curation."""
    return consistency.group_label_conflicts(silver_classes(spark, source))


def pdm_label_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Distinct PDM codes whose labels agree once case, accents, spacing and quotes go."""
    pairs = (
        feed_records(spark, source, "pdm")
        .where(F.col(CODE).isNotNull() & F.col(PDM_LABEL).isNotNull())
        .select(F.col(CODE).alias("codigoPdm"), F.col(PDM_LABEL).alias("_label"))
        .distinct()
        .select("codigoPdm", norm_label("_label").alias("norm_label"))
        .distinct()
    )
    shared = (
        pairs.groupBy("norm_label").agg(F.count(F.lit(1)).alias("n_codes")).where(F.col("n_codes") >= 2)
    )
    return pairs.join(shared, "norm_label", "inner").select("norm_label", "codigoPdm", "n_codes")


def pdm_near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """PDM codes of one class with near-copy labels (token Jaccard >= 0.8), grouped transitively."""
    recs = (
        feed_records(spark, source, "pdm")
        .where(F.col(CODE).isNotNull() & F.col(PDM_LABEL).isNotNull() & F.col(CLASS_TEXT).isNotNull())
        .select(
            F.col(CODE).alias("code"),
            code_before_colon(CLASS_TEXT).alias("block"),
            F.col(PDM_LABEL).alias("_label"),
        )
        .distinct()
        .withColumn("_norm", norm_label("_label"))
        .select(
            "code", "block",
            F.array_sort(F.array_distinct(F.filter(F.split("_norm", " "), lambda t: t != ""))).alias("tokens"),
        )
        .where(F.size("tokens") > 0)
        .distinct()
    )
    # Nodes: codes ("0" + code) and token sets per block ("1" + block + NUL + tokens). Code ids
    # sort before set ids, so a component's smallest id is its smallest code.
    set_id = lambda blk, toks: F.concat(F.lit("1"), blk, F.lit("\u0000"), toks)
    member_edges = recs.select(
        F.concat(F.lit("0"), "code").alias("src"),
        set_id(F.col("block"), F.array_join("tokens", " ")).alias("dst"),
    )
    sim = similar_sets(recs.select("block", "tokens"), "block", "tokens")
    sim_edges = sim.select(
        set_id(F.col("block"), F.col("a")).alias("src"), set_id(F.col("block"), F.col("b")).alias("dst")
    )
    comp = connected_components(member_edges.unionByName(sim_edges))
    codes = comp.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("codigoPdm"),
        F.expr("substring(component, 2)").alias("group_id"),
    )
    sizes = codes.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return codes.join(sizes, "group_id").where(F.col("group_size") >= 2).select(
        "codigoPdm", "group_id", "group_size"
    )


def _label_tokens(label):
    return F.array_distinct(F.filter(F.split(norm_label(label), " "), lambda t: t != ""))


def _known_codes(spark: SparkSession, source: str) -> DataFrame:
    """The curated class codes without surrounding spaces: ``known``."""
    codes = silver_classes(spark, source).select(F.trim("codigoClasse").alias("known"))
    return codes.where(F.col("known").isNotNull()).distinct()


def _labelled_pdms(spark: SparkSession, source: str) -> DataFrame:
    """``codigoPdm, descricaoPdm, codigoClasse`` as the feed gives them, and the curated class as ``known``."""
    recs = feed_records(spark, source, "pdm").where(F.col(CODE).isNotNull() & F.col(PDM_LABEL).isNotNull()).select(
        F.col(CODE).alias("codigoPdm"), F.col(PDM_LABEL).alias("descricaoPdm"),
        code_before_colon(CLASS_TEXT).alias("codigoClasse"),
    ).distinct()
    codes = _known_codes(spark, source)
    return recs.join(codes, F.trim("codigoClasse") == F.col("known"), "left")


def pdm_class_suggestion(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a class for PDMs whose class is missing or unknown.

    Columns: ``codigoPdm, descricaoPdm, codigoClasse`` (as the feed gives it), ``suggested_class, score,
    shared_tokens``. A class code that is only written differently, with spaces around it, is suggested as
    such, with score 0. Others are learned from the labels of the PDMs with known classes.
    """
    listed = _labelled_pdms(spark, source).withColumn("_tokens", _label_tokens("descricaoPdm"))
    exact = silver_classes(spark, source).select("codigoClasse").where("codigoClasse is not null").distinct()
    unknown = listed.join(exact, "codigoClasse", "left_anti")
    model = train(listed.where("known is not null"), "known", "_tokens")
    unknown = unknown.withColumn("_doc", F.concat_ws("\u0000", "codigoPdm", "descricaoPdm", F.coalesce("codigoClasse", F.lit(""))))
    pred = predict(unknown.select("_doc", "_tokens"), "_doc", "_tokens", model)
    return unknown.join(pred, "_doc").select(
        "codigoPdm", "descricaoPdm", "codigoClasse", F.coalesce("known", "suggested_class").alias("suggested_class"),
        F.when(F.col("known").isNull(), F.col("score")).otherwise(0.0).alias("score"), "shared_tokens",
    )


def pdm_class_suggestion_eval(spark: SparkSession, source: str) -> DataFrame:
    """How often the learned suggestion is right, per class and (null class) overall.

    PDMs whose code is an integer divisible by 5 are held out: none of their records is learned from,
    and their class is suggested from their labels alone. A PDM with several known classes counts for
    each of them, and overall as right with any.
    """
    pdms = _labelled_pdms(spark, source).where("known is not null")
    pdms = pdms.withColumn("held_out", F.coalesce(code_as_int("codigoPdm") % 5 == 0, F.lit(False))).checkpoint()
    model = train(pdms.where("not held_out").withColumn("_tokens", _label_tokens("descricaoPdm")), "known", "_tokens")
    held = pdms.where("held_out").groupBy("codigoPdm").agg(
        F.concat_ws(" ", F.array_sort(F.collect_set("descricaoPdm"))).alias("_labels"), F.collect_set("known").alias("classes")
    ).withColumn("_tokens", _label_tokens("_labels"))
    found = held.join(predict(held, "codigoPdm", "_tokens", model), "codigoPdm").select("classes", "suggested_class").checkpoint()
    right = F.count_if(F.col("codigoClasse") == F.col("suggested_class"))
    each = found.withColumn("codigoClasse", F.explode("classes")).groupBy("codigoClasse").agg(
        F.count(F.lit(1)).alias("n_held_out"), right.alias("n_correct")
    )
    whole = found.agg(
        F.count(F.lit(1)).alias("n_held_out"), F.count_if(F.array_contains("classes", F.col("suggested_class"))).alias("n_correct")
    ).select(F.lit(None).cast("string").alias("codigoClasse"), "*")
    return each.unionByName(whole).withColumn("accuracy", F.try_divide("n_correct", "n_held_out"))


# ---- request log ------------------------------------------------------------------------------

def fetch_retry_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per requested PDM code: requests, failures, greatest attempt, first request and success."""
    return fetch_log.retry_stats(read_feed(spark, source, "item_fetches"))


def fetch_error_summary(spark: SparkSession, source: str) -> DataFrame:
    """Item requests per UTC day and response status."""
    return fetch_log.error_summary(read_feed(spark, source, "item_fetches"))


def daily_item_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Per day of fetching: successful requests, records received and new items."""
    return fetch_log.daily_arrivals(
        read_feed(spark, source, "item_fetches"), read_feed(spark, source, "item_records")
    )


# ---- estimates and samples --------------------------------------------------------------------

def approx_distinct_values(spark: SparkSession, source: str) -> DataFrame:
    """Per characteristic name: estimated distinct values (5% bound, exact under 100)."""
    e = chars.elements(current(spark, source)).where(F.col("caracteristica").isNotNull())
    return approx.approx_distinct(e, "caracteristica", "valor")


def approx_items_per_pdm_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per class: exact PDM count and approximate p50/p90/p99 of current items per PDM."""
    counts = (
        current_codes(spark, source).where(F.col("codigoClasse").isNotNull())
        .groupBy("codigoClasse", "codigoPdm")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    q = approx.group_quantiles(counts, "codigoClasse", "c")
    return q.select(
        "codigoClasse", F.col("n").alias("n_pdms"),
        F.col("p50").cast("bigint"), F.col("p90").cast("bigint"), F.col("p99").cast("bigint"),
    )


def frequent_characteristic_values(spark: SparkSession, source: str) -> DataFrame:
    """Per characteristic name: values used by at least 1% of its elements, with counts."""
    e = chars.elements(current(spark, source)).where(
        F.col("caracteristica").isNotNull() & F.col("valor").isNotNull()
    )
    return approx.frequent_values(e, "caracteristica", "valor")


def item_review_sample(spark: SparkSession, source: str, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``rate`` of each class's current items, never none, reproducible by seed."""
    return stratified_sample(
        current_codes(spark, source), "codigoItem", "codigoClasse", rate, seed,
        columns=["codigoItem", "codigoClasse", "codigoPdm"],
    )


# ---- the same questions in plain SQL over the saved tables ------------------------------------
# Each statement states, in SQL over the tables item_records and item_fetches, what the job of
# the same name returns; tests run them in DuckDB and compare.

_CURRENT_SQL = """
SELECT request_id, codigoItem, codigoPdm, nomePdm, codigoClasse, itemExclusivoUasgCentral,
       itemSuspenso, itemSustentavel, statusItem, buscaItemCaracteristica, dataHoraAtualizacao
FROM (
  SELECT r.*, row_number() OVER (
           PARTITION BY r.codigoItem
           ORDER BY r.dataHoraAtualizacao DESC NULLS LAST, f.requested_at DESC NULLS LAST,
                    r.request_id DESC, r.codigoClasse DESC NULLS LAST, r.codigoPdm DESC NULLS LAST,
                    r.nomePdm DESC NULLS LAST, r.statusItem DESC NULLS LAST,
                    r.itemSuspenso DESC NULLS LAST, r.itemSustentavel DESC NULLS LAST,
                    r.itemExclusivoUasgCentral DESC NULLS LAST,
                    r.buscaItemCaracteristica DESC NULLS LAST) AS rn
  FROM item_records r LEFT JOIN item_fetches f ON f.request_id = r.request_id
  WHERE r.codigoItem IS NOT NULL
) WHERE rn = 1
"""

ITEM_CURRENT_SQL = _CURRENT_SQL

_HISTORY_SQL = """
WITH v AS (
  SELECT r.codigoItem, r.codigoPdm, r.nomePdm, r.codigoClasse, r.itemExclusivoUasgCentral,
         r.itemSuspenso, r.itemSustentavel, r.statusItem, r.buscaItemCaracteristica,
         r.dataHoraAtualizacao, min(f.requested_at) AS first_req, min(r.request_id) AS first_id
  FROM item_records r LEFT JOIN item_fetches f ON f.request_id = r.request_id
  WHERE r.codigoItem IS NOT NULL
  GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER w AS version,
         lead(dataHoraAtualizacao) OVER w AS valid_to,
         lead(1) OVER w IS NULL AS is_current
  FROM v
  WINDOW w AS (PARTITION BY codigoItem
               ORDER BY dataHoraAtualizacao NULLS FIRST, first_req NULLS FIRST, first_id NULLS FIRST,
                        codigoClasse NULLS FIRST, codigoPdm NULLS FIRST, nomePdm NULLS FIRST,
                        statusItem NULLS FIRST, itemSuspenso NULLS FIRST,
                        itemSustentavel NULLS FIRST, itemExclusivoUasgCentral NULLS FIRST,
                        buscaItemCaracteristica NULLS FIRST)
)
SELECT codigoItem, CAST(version AS INTEGER) AS version, dataHoraAtualizacao AS valid_from,
       valid_to, statusItem, itemSuspenso, is_current
FROM n
"""

ITEM_HISTORY_SQL = _HISTORY_SQL

ITEM_STATUS_CHANGES_SQL = f"""
WITH h AS ({_HISTORY_SQL}),
l AS (SELECT *, lag(statusItem) OVER (PARTITION BY codigoItem ORDER BY version) AS from_status FROM h)
SELECT codigoItem, version, from_status, statusItem AS to_status, valid_from AS changed_at
FROM l WHERE version > 1 AND from_status IS DISTINCT FROM statusItem
"""

LATE_ITEM_RECORDS_SQL = """
WITH k AS (
  SELECT r.request_id, r.codigoItem, r.dataHoraAtualizacao, f.requested_at
  FROM item_records r JOIN item_fetches f ON f.request_id = r.request_id
  WHERE r.codigoItem IS NOT NULL
), p AS (
  SELECT codigoItem, request_id, requested_at, max(dataHoraAtualizacao) AS m FROM k GROUP BY ALL
), s AS (
  SELECT codigoItem, request_id,
         max(m) OVER (PARTITION BY codigoItem ORDER BY requested_at, request_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM p
)
SELECT k.request_id, k.codigoItem, k.dataHoraAtualizacao, s.newest_seen
FROM k JOIN s ON k.codigoItem = s.codigoItem AND k.request_id = s.request_id
WHERE k.dataHoraAtualizacao < s.newest_seen
"""

SUSPENDED_SHARE_BY_CLASS_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT codigoClasse, count(*) AS n_items, count(itemSuspenso) AS n_known,
       count(*) FILTER (WHERE itemSuspenso) AS n_suspended,
       CASE WHEN count(itemSuspenso) > 0
            THEN (count(*) FILTER (WHERE itemSuspenso))::DOUBLE / count(itemSuspenso) END
         AS share_suspended
FROM c GROUP BY codigoClasse
"""

TOP_PDMS_PER_CLASS_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
n AS (SELECT codigoClasse, codigoPdm, count(*) AS n_items FROM c
      WHERE codigoClasse IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY codigoClasse ORDER BY n_items DESC) AS INTEGER) AS pdm_rank
  FROM n
) WHERE pdm_rank <= 10
"""

_ELEMENTS_SQL = f"""
c AS ({_CURRENT_SQL}),
e AS (SELECT codigoPdm, codigoItem, unnest(buscaItemCaracteristica) AS x FROM c),
el AS (SELECT codigoPdm, codigoItem, x.caracteristica AS caracteristica, x.valor AS valor,
              x.unidade AS unidade FROM e WHERE x IS NOT NULL)
"""

CHARACTERISTIC_CATALOG_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT codigoPdm, caracteristica, count(*) AS n_elements, count(DISTINCT codigoItem) AS n_items,
       count(DISTINCT valor) AS n_values
FROM el WHERE caracteristica IS NOT NULL GROUP BY codigoPdm, caracteristica
"""

CHARACTERISTIC_VALUE_COUNTS_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT caracteristica, valor, unidade, count(*) AS n_elements,
       count(DISTINCT codigoItem) AS n_items, count(DISTINCT codigoPdm) AS n_pdms
FROM el GROUP BY caracteristica, valor, unidade
"""

CHARACTERISTIC_FILL_RATE_SQL = f"""
WITH {_ELEMENTS_SQL},
p AS (SELECT codigoPdm, count(*) AS n_pdm_items FROM c GROUP BY codigoPdm),
f AS (SELECT codigoPdm, caracteristica,
             count(DISTINCT CASE WHEN valor IS NOT NULL THEN codigoItem END) AS n_filled
      FROM el GROUP BY codigoPdm, caracteristica)
SELECT f.codigoPdm, f.caracteristica, f.n_filled, p.n_pdm_items,
       f.n_filled::DOUBLE / p.n_pdm_items AS fill_rate
FROM f JOIN p ON f.codigoPdm = p.codigoPdm
"""

ITEMS_WITHOUT_CHARACTERISTICS_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
s AS (
  SELECT codigoItem, codigoPdm,
         CASE WHEN buscaItemCaracteristica IS NULL THEN 'null'
              WHEN len(buscaItemCaracteristica) = 0 THEN 'empty'
              WHEN len(list_filter(buscaItemCaracteristica, lambda x: x IS NOT NULL)) = 0 THEN 'all_null'
         END AS array_state
  FROM c)
SELECT * FROM s WHERE array_state IS NOT NULL
"""

NUMERIC_CHARACTERISTIC_STATS_SQL = f"""
WITH {_ELEMENTS_SQL},
n AS (SELECT *, regexp_full_match(valor, '[0-9]+(,[0-9]+)?') AS isnum FROM el)
SELECT codigoPdm, caracteristica, unidade,
       count(*) FILTER (WHERE isnum) AS n_numeric,
       count(*) FILTER (WHERE valor IS NOT NULL AND NOT isnum) AS n_other,
       min(CASE WHEN isnum THEN replace(valor, ',', '.')::DOUBLE END) AS min_value,
       max(CASE WHEN isnum THEN replace(valor, ',', '.')::DOUBLE END) AS max_value,
       avg(CASE WHEN isnum THEN replace(valor, ',', '.')::DOUBLE END) AS avg_value
FROM n GROUP BY codigoPdm, caracteristica, unidade
HAVING count(*) FILTER (WHERE isnum) > 0
"""

UNIT_INCONSISTENCY_SQL = f"""
WITH {_ELEMENTS_SQL}
SELECT codigoPdm, caracteristica, count(DISTINCT unidade) AS n_units,
       list_sort(list(DISTINCT unidade)) AS units
FROM el WHERE caracteristica IS NOT NULL AND unidade IS NOT NULL
GROUP BY codigoPdm, caracteristica HAVING count(DISTINCT unidade) > 1
"""

DUPLICATE_ITEM_SPECS_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
s AS (
  SELECT codigoPdm, codigoItem,
         list_sort(list_transform(list_filter(buscaItemCaracteristica, lambda x: x IS NOT NULL),
                   lambda x: {{'c': x.caracteristica, 'v': x.valor, 'u': x.unidade}})) AS spec
  FROM c),
g AS (SELECT codigoPdm, spec, min(codigoItem) AS group_id, count(*) AS group_size
      FROM s WHERE len(spec) > 0 GROUP BY codigoPdm, spec HAVING count(*) >= 2)
SELECT s.codigoPdm, s.codigoItem, g.group_id, g.group_size
FROM s JOIN g ON s.codigoPdm = g.codigoPdm AND s.spec = g.spec
"""

FETCH_RETRY_STATS_SQL = """
SELECT codigo_pdm, count(*) AS n_requests, count(*) FILTER (WHERE http_status <> 200) AS n_failed,
       max(attempt) AS max_attempt, min(requested_at) AS first_requested_at,
       min(requested_at) FILTER (WHERE http_status = 200) AS first_success_at
FROM item_fetches GROUP BY codigo_pdm
"""

FETCH_ERROR_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, http_status,
       count(*) AS n_requests, count(DISTINCT codigo_pdm) AS n_codes
FROM item_fetches GROUP BY ALL
"""

DAILY_ITEM_ARRIVALS_SQL = """
WITH ok AS (
  SELECT request_id, requested_at, CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM item_fetches WHERE http_status = 200
), rc AS (
  SELECT request_id, count(*) AS n FROM item_records GROUP BY request_id
), d AS (
  SELECT ok.day, count(*) AS n_requests, CAST(coalesce(sum(rc.n), 0) AS BIGINT) AS n_records
  FROM ok LEFT JOIN rc ON rc.request_id = ok.request_id GROUP BY ok.day
), fs AS (
  SELECT r.codigoItem, min(ok.requested_at) AS first_at
  FROM item_records r JOIN ok ON ok.request_id = r.request_id
  WHERE r.codigoItem IS NOT NULL GROUP BY r.codigoItem
), nd AS (
  SELECT CAST(timezone('UTC', first_at) AS DATE) AS day, count(*) AS n_new_items FROM fs GROUP BY 1
)
SELECT d.day, d.n_requests, d.n_records, coalesce(nd.n_new_items, 0) AS n_new_items
FROM d LEFT JOIN nd ON nd.day = d.day
"""

REPEATED_ITEM_RECORDS_SQL = """
SELECT request_id, codigoItem, codigoPdm, dataHoraAtualizacao, count(*) AS n_copies
FROM item_records
GROUP BY request_id, codigoItem, codigoPdm, nomePdm, codigoClasse, itemExclusivoUasgCentral,
         itemSuspenso, itemSustentavel, statusItem, buscaItemCaracteristica, dataHoraAtualizacao
HAVING count(*) > 1
"""

# Python's white space (str.isspace) in RE2 terms.
_WS_RE2 = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+"

PDM_NAME_VARIANTS_SQL = f"""
WITH n AS (
  SELECT codigoPdm, nomePdm,
         upper(replace(trim(regexp_replace(nfc_normalize(nomePdm), '{_WS_RE2}', ' ', 'g'), ' '), '"', ''))
           AS norm
  FROM item_records
)
SELECT codigoPdm, count(DISTINCT nomePdm) AS n_variants, count(DISTINCT norm) AS n_norm_variants,
       count(*) AS n_records
FROM n GROUP BY codigoPdm HAVING count(DISTINCT nomePdm) > 1
"""

_SILVER_ITEMS_SQL = """
  SELECT i.codigoItem, i.codigoPdm, i.nomePdm, i.codigoClasse, c.descricaoClasse, c.codigoGrupo,
         c.descricaoGrupo, i.itemSuspenso, i.itemSustentavel, i.statusItem
  FROM item_records i JOIN class_dim c ON c.class_code = i.codigoClasse"""

GROUP_STATUS_COUNTS_SQL = f"""
WITH {CATALOG_CTES}, s AS ({_SILVER_ITEMS_SQL})
SELECT CASE grouping(codigoGrupo, codigoClasse, codigoPdm)
         WHEN 7 THEN 'all' WHEN 3 THEN 'group' WHEN 1 THEN 'class' ELSE 'pdm' END AS level,
       codigoGrupo, codigoClasse, codigoPdm,
       count(*) FILTER (WHERE itemSuspenso) AS n_suspended,
       count(*) FILTER (WHERE itemSustentavel) AS n_sustainable,
       count(*) FILTER (WHERE statusItem) AS n_active,
       count(*) FILTER (WHERE NOT statusItem) AS n_inactive,
       count(*) AS n_rows, count(DISTINCT codigoItem) AS n_items
FROM s GROUP BY ROLLUP (codigoGrupo, codigoClasse, codigoPdm)
"""

ITEM_ORPHANS_SQL = f"""
WITH {CATALOG_CTES}
SELECT request_id, codigoItem, codigoPdm, codigoClasse,
       CASE WHEN codigoClasse IS NULL THEN 'null_class' ELSE 'unknown_class' END AS reason
FROM item_records
WHERE codigoClasse IS NULL
   OR codigoClasse NOT IN (SELECT class_code FROM class_dim WHERE class_code IS NOT NULL)
"""

PDM_ORPHANS_SQL = f"""
WITH {CATALOG_CTES}
SELECT f[1] AS codigoPdm, split_part(f[3], ':', 1) AS codigoClasse,
       CASE WHEN f[3] IS NULL THEN 'no_class' ELSE 'unknown_class' END AS reason, count(*) AS n_records
FROM pdm_pages_records
WHERE f[1] IS NOT NULL
  AND (f[3] IS NULL OR split_part(f[3], ':', 1) NOT IN
       (SELECT codigoClasse FROM class_silver WHERE codigoClasse IS NOT NULL))
GROUP BY 1, 2, 3
"""


def _conflicts_sql(table: str) -> str:
    return f"""
WITH {CATALOG_CTES}
SELECT f[1] AS codigo, count(*) AS n_records, count(DISTINCT (f[2], f[3])) AS n_variants
FROM {table}_records GROUP BY f[1] HAVING count(*) > 1
"""


CLASS_CODE_CONFLICTS_SQL = _conflicts_sql("class_pages")

PDM_CODE_CONFLICTS_SQL = _conflicts_sql("pdm_pages")

GROUP_LABEL_CONFLICTS_SQL = f"""
WITH {CATALOG_CTES}
SELECT codigoGrupo, count(DISTINCT descricaoGrupo) AS n_labels,
       list_sort(list(DISTINCT descricaoGrupo) FILTER (WHERE descricaoGrupo IS NOT NULL)) AS labels,
       count(DISTINCT codigoClasse) AS n_classes
FROM class_silver WHERE codigoGrupo IS NOT NULL
GROUP BY codigoGrupo HAVING count(DISTINCT descricaoGrupo) > 1
"""

CATALOGUE_TREE_SQL = f"""
WITH {CATALOG_CTES}, cur AS ({_CURRENT_SQL}),
classes AS (SELECT codigoClasse, count(*) AS n_class_records FROM class_silver
            WHERE codigoClasse IS NOT NULL GROUP BY codigoClasse),
pdms AS (SELECT split_part(f[3], ':', 1) AS codigoClasse, count(DISTINCT f[1]) AS n_pdms
         FROM pdm_pages_records WHERE f[1] IS NOT NULL GROUP BY 1),
items AS (SELECT codigoClasse AS class_code, count(DISTINCT codigoItem) AS n_items FROM cur GROUP BY 1)
SELECT c.codigoClasse, c.n_class_records, coalesce(p.n_pdms, 0) AS n_pdms, coalesce(i.n_items, 0) AS n_items
FROM classes c
LEFT JOIN pdms p ON p.codigoClasse = c.codigoClasse
LEFT JOIN items i ON i.class_code = {_as_int_sql("c.codigoClasse")}
"""

CLASS_MISMATCH_SQL = f"""
WITH {CATALOG_CTES},
feed AS (SELECT DISTINCT {_as_int_sql("f[1]")} AS codigoPdm,
                {_as_int_sql("split_part(f[3], ':', 1)")} AS codigoClasse
         FROM pdm_pages_records),
feed_ok AS (SELECT * FROM feed WHERE codigoPdm IS NOT NULL AND codigoClasse IS NOT NULL),
pairs AS (SELECT codigoPdm, codigoClasse, count(*) AS n_records FROM item_records
          WHERE codigoClasse IS NOT NULL GROUP BY 1, 2)
SELECT p.codigoPdm, p.codigoClasse, p.n_records FROM pairs p
WHERE p.codigoPdm IN (SELECT codigoPdm FROM feed_ok)
  AND NOT EXISTS (SELECT 1 FROM feed_ok f WHERE f.codigoPdm = p.codigoPdm AND f.codigoClasse = p.codigoClasse)
"""


def _norm_name_sql(x: str) -> str:
    return f"upper(replace(trim(regexp_replace(nfc_normalize({x}), '{_WS_RE2}', ' ', 'g'), ' '), '\"', ''))"


PDM_LABEL_MISMATCH_SQL = f"""
WITH {CATALOG_CTES},
feed AS (SELECT DISTINCT {_as_int_sql("f[1]")} AS codigoPdm, {_norm_name_sql("f[2]")} AS norm
         FROM pdm_pages_records WHERE f[2] IS NOT NULL),
feed_ok AS (SELECT * FROM feed WHERE codigoPdm IS NOT NULL),
pairs AS (SELECT codigoPdm, nomePdm, count(*) AS n_records FROM item_records
          WHERE nomePdm IS NOT NULL GROUP BY 1, 2)
SELECT p.codigoPdm, p.nomePdm, p.n_records FROM pairs p
WHERE p.codigoPdm IN (SELECT codigoPdm FROM feed_ok)
  AND NOT EXISTS (SELECT 1 FROM feed_ok f WHERE f.codigoPdm = p.codigoPdm AND f.norm = {_norm_name_sql("p.nomePdm")})
"""

ITEM_DESCRIPTION_TEXT_SQL = f"""
WITH c AS ({_CURRENT_SQL})
SELECT codigoItem, codigoPdm,
       coalesce(trim(nomePdm, ' '), '') || coalesce(array_to_string(list_transform(list_sort(list_filter(
         list_transform(buscaItemCaracteristica, lambda x, i: {{
           'k0': x.ordem IS NULL, 'k1': x.ordem, 'k2': i,
           't': CASE WHEN x IS NOT NULL AND x.caracteristica IS NOT NULL AND x.valor IS NOT NULL
                     THEN ', ' || x.caracteristica || ': ' || x.valor
                          || coalesce(' ' || x.unidade, '') END}}),
         lambda s: s.t IS NOT NULL)), lambda s: s.t), ''), '') AS description
FROM c
"""


def _norm_label_sql(x: str) -> str:
    # accent-free normal form: marks stripped from the decomposed text, then as in _norm_name_sql
    return (
        f"upper(replace(trim(regexp_replace(strip_accents(nfc_normalize({x})), '{_WS_RE2}', ' ', 'g'),"
        f" ' '), '\"', ''))"
    )


PDM_LABEL_DUPLICATES_SQL = f"""
WITH {CATALOG_CTES},
pairs AS (SELECT DISTINCT {_norm_label_sql("f[2]")} AS norm_label, f[1] AS codigoPdm
          FROM pdm_pages_records WHERE f[1] IS NOT NULL AND f[2] IS NOT NULL),
shared AS (SELECT norm_label, count(*) AS n_codes FROM pairs GROUP BY norm_label HAVING count(*) >= 2)
SELECT p.norm_label, p.codigoPdm, s.n_codes FROM pairs p JOIN shared s ON s.norm_label = p.norm_label
"""

PDM_NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {CATALOG_CTES},
r AS (
  SELECT DISTINCT f[1] AS code, split_part(f[3], ':', 1) AS block,
         list_sort(list_distinct(list_filter(string_split({_norm_label_sql("f[2]")}, ' '),
                                             lambda t: t <> ''))) AS tokens
  FROM pdm_pages_records WHERE f[1] IS NOT NULL AND f[2] IS NOT NULL AND f[3] IS NOT NULL
),
links AS (
  SELECT DISTINCT a.code AS src, b.code AS dst
  FROM r a JOIN r b ON a.block = b.block AND a.code <> b.code
  WHERE len(a.tokens) > 0 AND len(b.tokens) > 0
    AND len(list_intersect(a.tokens, b.tokens)) * 5
        >= len(list_distinct(list_concat(a.tokens, b.tokens))) * 4
),
cc(node, comp) AS (
  SELECT src, src FROM links
  UNION
  SELECT l.dst, cc.comp FROM cc JOIN links l ON l.src = cc.node
),
g AS (SELECT node, min(comp) AS group_id FROM cc GROUP BY node)
SELECT node AS codigoPdm, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

# The counts the job reports are exact, so the values at or above 1% of their name's elements
# are stated exactly here.
FREQUENT_CHARACTERISTIC_VALUES_SQL = f"""
WITH {_ELEMENTS_SQL},
v AS (SELECT caracteristica, valor, count(*) AS n FROM el
      WHERE caracteristica IS NOT NULL AND valor IS NOT NULL GROUP BY caracteristica, valor),
t AS (SELECT caracteristica, sum(n) AS total FROM v GROUP BY caracteristica)
SELECT v.caracteristica, v.valor, CAST(v.n AS DOUBLE) AS est_count
FROM v JOIN t ON t.caracteristica = v.caracteristica WHERE v.n * 100 >= t.total
"""
