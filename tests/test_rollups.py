"""Roll-ups, descriptions and the catalogue tree against plain-Python versions."""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from tessera.plans import analytics, curation
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_item_description_text(spark, folder):
    want = Counter()
    for r in analytics.current(spark, folder).collect():
        head = (r["nomePdm"] or "").strip(" ") if r["nomePdm"] is not None else ""
        elems = [
            (e["ordem"] is None, e["ordem"] or 0, i, e)
            for i, e in enumerate(r["buscaItemCaracteristica"] or [])
            if e is not None and e["caracteristica"] is not None and e["valor"] is not None
        ]
        text = head + "".join(
            f", {e['caracteristica']}: {e['valor']}" + (f" {e['unidade']}" if e["unidade"] is not None else "")
            for *_, e in sorted(elems, key=lambda t: t[:3])
        )
        want[(r["codigoItem"], r["codigoPdm"], text)] += 1
    assert _rows(analytics.item_description_text(spark, folder)) == want


def test_group_label_conflicts(spark, folder):
    labels, classes = defaultdict(set), defaultdict(set)
    for row in brute.class_silver(brute.records(pd.read_parquet(f"{folder}/class_pages.parquet"))):
        code, _, group, label = row
        if group is None:
            continue
        if label is not None:
            labels[group].add(label)
        if code is not None:
            classes[group].add(code)
    want = Counter(
        (g, len(ls), tuple(sorted(ls)), len(classes[g])) for g, ls in labels.items() if len(ls) > 1
    )
    got = Counter(
        (r[0], r[1], tuple(r[2]), r[3]) for r in analytics.group_label_conflicts(spark, folder).collect()
    )
    assert got == want


def test_catalogue_tree(spark, folder):
    silver = brute.class_silver(brute.records(pd.read_parquet(f"{folder}/class_pages.parquet")))
    n_class = Counter()
    for row, n in silver.items():
        if row[0] is not None:
            n_class[row[0]] += n
    pdms = defaultdict(set)
    for r in brute.records(pd.read_parquet(f"{folder}/pdm_pages.parquet")):
        if r[2] is not None:
            pdms[brute.before_colon(r[4])].add(r[2])
    items = defaultdict(set)
    for r in analytics.current(spark, folder).select("codigoClasse", "codigoItem").collect():
        items[r[0]].add(r[1])
    want = Counter(
        (c, n, len(pdms.get(c, ())), len(items.get(brute.as_int(c), ())) if brute.as_int(c) is not None else 0)
        for c, n in n_class.items()
    )
    assert _rows(analytics.catalogue_tree(spark, folder)) == want


def test_group_status_counts(spark, folder):
    silver = curation.silver_items(spark, folder).select(
        "codigoGrupo", "codigoClasse", "codigoPdm", "codigoItem", "itemSuspenso", "itemSustentavel", "statusItem"
    ).collect()
    levels = {
        "all": lambda r: (None, None, None),
        "group": lambda r: (r[0], None, None),
        "class": lambda r: (r[0], r[1], None),
        "pdm": lambda r: (r[0], r[1], r[2]),
    }
    want = Counter()
    for level, key in levels.items():
        acc = defaultdict(lambda: [0, 0, 0, 0, 0, set()])
        for r in silver:
            a = acc[key(r)]
            a[0] += r[4] is True
            a[1] += r[5] is True
            a[2] += r[6] is True
            a[3] += r[6] is False
            a[4] += 1
            if r[3] is not None:
                a[5].add(r[3])
        for k, a in acc.items():
            want[(level, *k, *a[:5], len(a[5]))] += 1
    assert _rows(analytics.group_status_counts(spark, folder)) == want
