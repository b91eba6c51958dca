"""Jobs of the silver and gold layers: curated classes, PDMs and items, and the gold tables.

Each job reads the saved feeds from ``source``, runs the catalogue stages and writes the layer
table it names below a fresh folder of the shared working root, returning it read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.plans import catalog
from tessera.plans.feeds import feed_records, feed_records_sql
from tessera.schemas import AGG_KEYS, LISTED_CLASSES, PDM_FIELDS, PDM_HEADER
from tessera.sources.feeds import read_feed
from tessera.sources.items import fetch_status, keyed_records, pending_keys
from tessera.sources.landing import read_parquet_landing, write_parquet_landing
from tessera.sources.layers import read_layer, write_layer


def _written(df: DataFrame, name: str, replace_schema: bool = False) -> DataFrame:
    spark = df.sparkSession
    path = f"{workspace.new_run_dir(spark, name)}/{name}"
    write_layer(df, path, replace_schema=replace_schema)
    return read_layer(spark, path)


def silver_classes(spark: SparkSession, source: str) -> DataFrame:
    """Silver classes computed from the class feed (not written)."""
    return catalog.class_silver(feed_records(spark, source, "class"))


def silver_pdms(spark: SparkSession, source: str) -> DataFrame:
    """Silver PDMs computed from both paged feeds (not written)."""
    return catalog.pdm_silver(feed_records(spark, source, "pdm"), silver_classes(spark, source))


def keys_to_fetch(spark: SparkSession, source: str) -> DataFrame:
    """The fetch keys: silver PDM codes of the listed classes (not written)."""
    return catalog.fetch_keys(silver_pdms(spark, source))


def silver_items(spark: SparkSession, source: str) -> DataFrame:
    """Silver items computed from all landed item records (not written)."""
    return catalog.item_silver(read_feed(spark, source, "item_records"), silver_classes(spark, source))


def class_silver(spark: SparkSession, source: str) -> DataFrame:
    """Curate the class records and write the silver class table."""
    return _written(silver_classes(spark, source), "class_silver")


def pdm_dedupe(spark: SparkSession, source: str) -> DataFrame:
    """One landed PDM record per raw code, as the PDM curation keeps it."""
    deduped = catalog.pdm_dedupe(feed_records(spark, source, "pdm"))
    return deduped.select(*[F.col(h).alias(f) for h, f in zip(PDM_HEADER, PDM_FIELDS)])


def pdm_silver(spark: SparkSession, source: str) -> DataFrame:
    """Curate the PDMs and write the silver PDM table, replacing its schema."""
    return _written(silver_pdms(spark, source), "pdm_silver", replace_schema=True)


def pdm_fetch_keys(spark: SparkSession, source: str) -> DataFrame:
    """The PDM codes whose items must be fetched."""
    return keys_to_fetch(spark, source)


def item_keyed_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Land the records of every successful response to a fetch key as one Parquet dataset.

    The per-key status table is written alongside the landing.
    """
    keys = keys_to_fetch(spark, source)
    fetches = read_feed(spark, source, "item_fetches")
    records = read_feed(spark, source, "item_records")
    run = workspace.new_run_dir(spark, "item_ingest")
    # two independent writes, run as concurrent jobs
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(write_parquet_landing, keyed_records(keys, fetches, records), f"{run}/landing"),
            pool.submit(write_layer, fetch_status(keys, fetches, records), f"{run}/fetch_status"),
        ]
        for f in done:
            f.result()
    return read_parquet_landing(spark, f"{run}/landing")


def item_fetch_status(spark: SparkSession, source: str) -> DataFrame:
    """Ingestion outcome per fetch key, written as a table: ok, empty, error or missing, with counts."""
    keys = keys_to_fetch(spark, source)
    status = fetch_status(keys, read_feed(spark, source, "item_fetches"), read_feed(spark, source, "item_records"))
    return _written(status, "item_fetch_status")


def item_pending_keys(spark: SparkSession, source: str) -> DataFrame:
    """Fetch keys still lacking a successful response."""
    return pending_keys(keys_to_fetch(spark, source), read_feed(spark, source, "item_fetches"))


def item_silver(spark: SparkSession, source: str) -> DataFrame:
    """Curate the items and write the silver item table."""
    return _written(silver_items(spark, source), "item_silver")


def material_agg(spark: SparkSession, source: str) -> DataFrame:
    """The flagship gold aggregate: status counts per PDM as labelled in the silver items."""
    return _written(catalog.material_agg(silver_items(spark, source)), "material_agg")


def material_char_detail(spark: SparkSession, source: str) -> DataFrame:
    """The gold detail: one row per silver item and characteristic."""
    return _written(catalog.material_char_detail(silver_items(spark, source)), "material_char_detail")


# The gold aggregate asked in SQL over the silver item view.
MATERIAL_AGG_SQL = """
SELECT codigoPdm, nomePdm, codigoClasse, descricaoClasse, codigoGrupo, descricaoGrupo,
       count_if(itemSuspenso = true)    AS qtd_item_suspenso,
       count_if(itemSustentavel = true) AS qtd_item_sustentavel,
       count_if(statusItem = true)      AS qtd_item_ativo,
       count_if(statusItem = false)     AS qtd_item_inativo,
       count(*)                         AS qtd_total
FROM material_silver
GROUP BY codigoPdm, nomePdm, codigoClasse, descricaoClasse, codigoGrupo, descricaoGrupo
"""


def register_layer_views(spark: SparkSession, layers: dict[str, DataFrame]) -> None:
    """Expose layer tables as session-scoped SQL views under the given names."""
    for name, df in layers.items():
        df.createOrReplaceTempView(name)


def layer_sql_views(spark: SparkSession, source: str) -> DataFrame:
    """Register the silver items as view ``material_silver`` and answer the aggregate in SQL."""
    silver = _written(silver_items(spark, source), "item_silver")
    register_layer_views(spark, {"material_silver": silver})
    return spark.sql(MATERIAL_AGG_SQL).select(*AGG_KEYS, *[
        "qtd_item_suspenso", "qtd_item_sustentavel", "qtd_item_ativo", "qtd_item_inativo", "qtd_total"
    ])


# ---- the same questions in plain SQL over the saved tables ------------------------------------

def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '),"
        f" lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ')"
    )


def _label(x: str) -> str:
    return f"CASE WHEN strpos({x}, ':') > 0 THEN string_split({x}, ':')[2] END"


def sql_code_as_int(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+')"
        f" THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END"
    )


_LISTED = ", ".join(f"'{c}'" for c in LISTED_CLASSES)

CATALOG_CTES = f"""
{feed_records_sql("class_pages")},
{feed_records_sql("pdm_pages")},
class_silver AS (
  SELECT f[1] AS codigoClasse, {_title("trim(f[2], ' ')")} AS descricaoClasse,
         split_part(f[3], ':', 1) AS codigoGrupo, {_title(f"trim({_label('f[3]')}, ' ')")} AS descricaoGrupo
  FROM class_pages_records
),
pdm_dedupe AS (
  SELECT codigo, descricao, classe FROM (
    SELECT f[1] AS codigo, f[2] AS descricao, f[3] AS classe,
           row_number() OVER (PARTITION BY f[1] ORDER BY f[2] NULLS LAST, f[3] NULLS LAST) AS rn
    FROM pdm_pages_records) WHERE rn = 1
),
pdm_silver AS (
  SELECT p.codigoClasse, p.codigoPdm, p.descricaoPdm, p.descricaoClasse, c.codigoGrupo, c.descricaoGrupo
  FROM (SELECT split_part(classe, ':', 1) AS codigoClasse, codigo AS codigoPdm,
               {_title("replace(trim(descricao, ' '), '\"', '')")} AS descricaoPdm,
               {_title(f"trim({_label('classe')}, ' ')")} AS descricaoClasse
        FROM pdm_dedupe) p
  LEFT JOIN class_silver c ON c.codigoClasse = p.codigoClasse
),
fetch_keys AS (
  SELECT DISTINCT codigoPdm FROM pdm_silver
  WHERE codigoClasse IN ({_LISTED}) AND codigoPdm IS NOT NULL
),
key_requests AS (
  SELECT k.codigoPdm, f.request_id, f.requested_at, f.http_status
  FROM fetch_keys k JOIN item_fetches f ON f.codigo_pdm = {sql_code_as_int("k.codigoPdm")}
),
keyed_items AS (
  SELECT * FROM item_records
  WHERE request_id IN (SELECT request_id FROM key_requests WHERE http_status = 200)
),
class_dim AS (
  SELECT {sql_code_as_int("codigoClasse")} AS class_code, descricaoClasse, codigoGrupo, descricaoGrupo
  FROM class_silver
)"""


def _silver_items(source: str) -> str:
    return f"""
  SELECT i.codigoItem, i.codigoPdm, i.nomePdm, i.codigoClasse, c.descricaoClasse, c.codigoGrupo,
         c.descricaoGrupo, i.itemSuspenso, i.itemSustentavel, i.statusItem, i.buscaItemCaracteristica
  FROM {source} i JOIN class_dim c ON c.class_code = i.codigoClasse"""


def _agg(source: str) -> str:
    return f"""
SELECT codigoPdm, nomePdm, codigoClasse, descricaoClasse, codigoGrupo, descricaoGrupo,
       count(*) FILTER (WHERE itemSuspenso) AS qtd_item_suspenso,
       count(*) FILTER (WHERE itemSustentavel) AS qtd_item_sustentavel,
       count(*) FILTER (WHERE statusItem) AS qtd_item_ativo,
       count(*) FILTER (WHERE NOT statusItem) AS qtd_item_inativo,
       count(*) AS qtd_total
FROM ({_silver_items(source)}) s
GROUP BY codigoPdm, nomePdm, codigoClasse, descricaoClasse, codigoGrupo, descricaoGrupo"""


CLASS_SILVER_SQL = f"WITH {CATALOG_CTES} SELECT * FROM class_silver"

PDM_DEDUPE_SQL = f"WITH {CATALOG_CTES} SELECT * FROM pdm_dedupe"

PDM_SILVER_SQL = f"WITH {CATALOG_CTES} SELECT * FROM pdm_silver"

PDM_FETCH_KEYS_SQL = f"WITH {CATALOG_CTES} SELECT * FROM fetch_keys"

ITEM_KEYED_INGEST_SQL = f"WITH {CATALOG_CTES} SELECT * FROM keyed_items"

ITEM_FETCH_STATUS_SQL = f"""
WITH {CATALOG_CTES},
per_request AS (SELECT request_id, count(*) AS n FROM item_records GROUP BY request_id),
per_key AS (
  SELECT k.codigoPdm, count(*) AS n_requests,
         CAST(coalesce(sum(CASE WHEN k.http_status = 200 THEN p.n END), 0) AS BIGINT) AS n_records,
         bool_or(k.http_status = 200) AS any_ok, max(k.requested_at) AS last_requested_at
  FROM key_requests k LEFT JOIN per_request p ON p.request_id = k.request_id
  GROUP BY k.codigoPdm
)
SELECT f.codigoPdm,
       CASE WHEN k.n_records > 0 THEN 'ok' WHEN k.any_ok THEN 'empty'
            WHEN k.n_requests > 0 THEN 'error' ELSE 'missing' END AS status,
       coalesce(k.n_requests, 0) AS n_requests, coalesce(k.n_records, 0) AS n_records,
       k.last_requested_at
FROM fetch_keys f LEFT JOIN per_key k ON k.codigoPdm = f.codigoPdm
"""

ITEM_PENDING_KEYS_SQL = f"""
WITH {CATALOG_CTES},
per_key AS (SELECT codigoPdm, bool_or(http_status = 200) AS any_ok FROM key_requests GROUP BY codigoPdm)
SELECT f.codigoPdm, CASE WHEN k.any_ok IS NULL THEN 'missing' ELSE 'error' END AS status
FROM fetch_keys f LEFT JOIN per_key k ON k.codigoPdm = f.codigoPdm
WHERE NOT coalesce(k.any_ok, false)
"""

ITEM_SILVER_SQL = f"WITH {CATALOG_CTES} {_silver_items('item_records')}"

MATERIAL_AGG_ORACLE_SQL = f"WITH {CATALOG_CTES} {_agg('item_records')}"

LAYER_SQL_VIEWS_SQL = MATERIAL_AGG_ORACLE_SQL

FULL_REFRESH_SQL = f"WITH {CATALOG_CTES} {_agg('keyed_items')}"

MATERIAL_CHAR_DETAIL_SQL = f"""
WITH {CATALOG_CTES},
s AS ({_silver_items('item_records')}),
e AS (SELECT codigoItem, codigoPdm, nomePdm, codigoClasse, descricaoClasse, itemSuspenso,
             itemSustentavel, statusItem, unnest(buscaItemCaracteristica) AS x FROM s)
SELECT codigoItem, codigoPdm, nomePdm, codigoClasse, descricaoClasse, itemSuspenso, itemSustentavel,
       statusItem, x.ordem AS ordem, x.caracteristica AS caracteristica, x.valor AS valor,
       x.unidade AS unidade
FROM e
"""
