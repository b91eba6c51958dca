"""The catalogue stages, as pure DataFrame -> DataFrame functions.

Classes and PDMs come from paged CSV feeds, items from the keyed JSON source::

    class pages -> records -> bronze -> class silver ------------------+
    PDM pages   -> records -> bronze -> PDM silver (+ class silver)    | broadcast,
                                          | listed classes             | size-checked
                                          v                            |
    item source -> fetch keys -> records -> bronze -> item silver <----+
                                                        |-> gold aggregate
                                                        '-> gold detail

Bronze tables keep the feed's own header names (``Código``, ``Descricao``/``Descrição``,
``Grupo``/``Classe``). The jobs in ``tessera.plans.jobs`` wire these stages to the feeds and to
the layer tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    clean_label,
    code_as_int,
    code_before_colon,
    label_after_colon,
)
from tessera.operators.counts import status_counts
from tessera.operators.dedupe import dedupe_by_key
from tessera.operators.flatten import flatten_array
from tessera.operators.joins import small_side
from tessera.operators.union import with_columns
from tessera.schemas import (
    AGG_KEYS,
    CLASS_HEADER,
    DETAIL_PARENTS,
    ITEM_RECORD,
    ITEM_REQUIRED_COLUMNS,
    LISTED_CLASSES,
    PDM_HEADER,
    SILVER_CLASS_COLUMNS,
    SILVER_ITEM_COLUMNS,
    SILVER_PDM_COLUMNS,
)

CODE, CLASS_LABEL, GROUP = CLASS_HEADER
_, PDM_LABEL, CLASS_TEXT = PDM_HEADER


def _own(df: DataFrame, required: Sequence[str], silver: Sequence[str]) -> list[str]:
    """Columns that a feed has of its own; one named like a silver column gives way to it."""
    taken = {*required, "page_offset", "record_no", *silver}
    return [c for c in df.columns if c not in taken]


def class_silver(bronze: DataFrame) -> DataFrame:
    """Curate class records: one output row per record, repeats kept.

    ``codigoClasse`` is the code unchanged; ``descricaoClasse`` the cleaned label. The group
    text is split at its colons into ``codigoGrupo`` (before the first, untrimmed) and
    ``descricaoGrupo`` (between the first and second, cleaned). A missing column counts as NULL, and
    the feed's own columns follow unchanged. One projection, no shuffle.
    """
    return with_columns(bronze, CLASS_HEADER).select(
        F.col(CODE).alias("codigoClasse"),
        clean_label(CLASS_LABEL).alias("descricaoClasse"),
        code_before_colon(GROUP).alias("codigoGrupo"),
        clean_label(label_after_colon(GROUP)).alias("descricaoGrupo"),
        *_own(bronze, CLASS_HEADER, SILVER_CLASS_COLUMNS),
    )


def pdm_dedupe(bronze: DataFrame) -> DataFrame:
    """One whole PDM record per raw code, compared exactly as text; NULL codes form one key.

    The survivor is the smallest (label, class text), NULLs last, then by the feed's own columns, so
    runs are repeatable.
    """
    own = _own(bronze, PDM_HEADER, SILVER_PDM_COLUMNS)
    rows = with_columns(bronze, PDM_HEADER).select(*PDM_HEADER, *own)
    return dedupe_by_key(rows, [CODE], [PDM_LABEL, CLASS_TEXT, *own])


def curate_pdms(deduped: DataFrame) -> DataFrame:
    """Split the class text and clean the PDM label (trim -> remove quotes -> title case)."""
    return deduped.select(
        code_before_colon(CLASS_TEXT).alias("codigoClasse"),
        F.col(CODE).alias("codigoPdm"),
        clean_label(PDM_LABEL, strip_quotes=True).alias("descricaoPdm"),
        clean_label(label_after_colon(CLASS_TEXT)).alias("descricaoClasse"),
        *_own(deduped, PDM_HEADER, SILVER_PDM_COLUMNS),
    )


def pdm_silver(bronze: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicated, curated PDMs with their group from the silver classes.

    A left join on the class code as text: orphans keep NULL group columns, and a class code
    listed twice gives two rows. The class table is broadcast behind a size check.
    """
    groups = classes.select("codigoClasse", "codigoGrupo", "descricaoGrupo")
    return (
        curate_pdms(pdm_dedupe(bronze))
        .join(small_side(groups), "codigoClasse", "left")
        .select(*SILVER_PDM_COLUMNS, *_own(bronze, PDM_HEADER, SILVER_PDM_COLUMNS))
    )


def fetch_keys(pdms: DataFrame, classes: Sequence[str] = LISTED_CLASSES) -> DataFrame:
    """The PDM codes whose items are fetched: silver PDMs of the listed classes (exact text)."""
    return (
        pdms.where(F.col("codigoClasse").isin(list(classes)) & F.col("codigoPdm").isNotNull())
        .select("codigoPdm")
        .distinct()
    )


def item_silver(items: DataFrame, classes: DataFrame) -> DataFrame:
    """Items with their class and group labels; items without a known class are dropped.

    The class text, trimmed and read as an integer, must equal the item's class code. One row
    per matching (item, class row) pair. The class table is broadcast behind a size check, so a
    hot class does not concentrate its items on one reducer. A missing column counts as NULL.
    """
    items = with_columns(items, ITEM_REQUIRED_COLUMNS, ITEM_RECORD)
    dim = classes.select(
        code_as_int("codigoClasse").alias("_class_code"),
        "descricaoClasse", "codigoGrupo", "descricaoGrupo",
    ).where(F.col("_class_code").isNotNull())
    return (
        items.join(small_side(dim), items["codigoClasse"] == dim["_class_code"], "inner")
        .select(*SILVER_ITEM_COLUMNS)
    )


def material_agg(silver_items: DataFrame) -> DataFrame:
    """The gold aggregate: status counts per PDM as labelled in the silver items."""
    return status_counts(silver_items, AGG_KEYS)


def material_char_detail(silver_items: DataFrame) -> DataFrame:
    """The gold detail: one row per item and characteristic, fields as columns."""
    return flatten_array(silver_items, DETAIL_PARENTS, "buscaItemCaracteristica")
