"""Declared schemas and fixed values of the catalogue feeds.

Every source is read under an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header names the two paged CSV feeds send, in feed order. The class feed spells the
# label header without an accent, the PDM feed with one.
CLASS_HEADER = ("Código", "Descricao", "Grupo")
PDM_HEADER = ("Código", "Descrição", "Classe")

# Plain column names the landed records get once parsed.
CLASS_FIELDS = ("codigo", "descricao", "grupo")
PDM_FIELDS = ("codigo", "descricao", "classe")

# Rows per page of the paged feeds; a shorter page is the last one.
PAGE_SIZE = 500

# The class codes whose PDMs have their items fetched (a default parameter).
LISTED_CLASSES = (
    "6505", "6508", "6509", "6510", "6515", "6520",
    "6525", "6530", "6532", "6540", "6545", "6555",
)

# The nine columns an item response must carry.
ITEM_REQUIRED_COLUMNS = (
    "codigoClasse", "codigoItem", "codigoPdm", "itemExclusivoUasgCentral", "itemSuspenso",
    "itemSustentavel", "nomePdm", "statusItem", "buscaItemCaracteristica",
)

# Data rows that fit one spreadsheet sheet next to its header line.
SHEET_DATA_ROWS = 1_048_575

CHARACTERISTIC = T.StructType([
    T.StructField("ordem", T.IntegerType()),
    T.StructField("caracteristica", T.StringType()),
    T.StructField("valor", T.StringType()),
    T.StructField("unidade", T.StringType()),
])

# One item record as the keyed source returns it, with the request it came from.
ITEM_RECORD = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("codigoItem", T.LongType()),
    T.StructField("codigoPdm", T.LongType()),
    T.StructField("nomePdm", T.StringType()),
    T.StructField("codigoClasse", T.LongType()),
    T.StructField("itemExclusivoUasgCentral", T.BooleanType()),
    T.StructField("itemSuspenso", T.BooleanType()),
    T.StructField("itemSustentavel", T.BooleanType()),
    T.StructField("statusItem", T.BooleanType()),
    T.StructField("buscaItemCaracteristica", T.ArrayType(CHARACTERISTIC)),
    T.StructField("dataHoraAtualizacao", T.TimestampType()),
])

ITEM_COLUMNS = tuple(f.name for f in ITEM_RECORD.fields)

# One page fetch attempt of a paged feed.
PAGE_ATTEMPT = T.StructType([
    T.StructField("page_offset", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# One keyed request of the item source.
ITEM_FETCH = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("codigo_pdm", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error_body", T.StringType()),
])

SILVER_CLASS_COLUMNS = ("codigoClasse", "descricaoClasse", "codigoGrupo", "descricaoGrupo")
SILVER_PDM_COLUMNS = (
    "codigoClasse", "codigoPdm", "descricaoPdm", "descricaoClasse", "codigoGrupo", "descricaoGrupo",
)
SILVER_ITEM_COLUMNS = (
    "codigoItem", "codigoPdm", "nomePdm", "codigoClasse", "descricaoClasse", "codigoGrupo",
    "descricaoGrupo", "itemSuspenso", "itemSustentavel", "statusItem", "buscaItemCaracteristica",
)
AGG_KEYS = ("codigoPdm", "nomePdm", "codigoClasse", "descricaoClasse", "codigoGrupo", "descricaoGrupo")
DETAIL_PARENTS = (
    "codigoItem", "codigoPdm", "nomePdm", "codigoClasse", "descricaoClasse", "itemSuspenso",
    "itemSustentavel", "statusItem",
)
