"""Feed consistency checks and label clustering against plain-Python versions."""

import re
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tessera.plans import analytics
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _recs(folder, name):
    return brute.records(pd.read_parquet(f"{folder}/{name}.parquet"))


def _items(folder):
    return pd.read_parquet(f"{folder}/item_records.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def norm_name(x):
    x = re.sub(r"\s+", " ", unicodedata.normalize("NFC", x)).strip(" ")
    return x.replace('"', "").upper()


def norm_label(x):
    x = "".join(c for c in unicodedata.normalize("NFKD", x) if not unicodedata.combining(c))
    return re.sub(r"\s+", " ", x).strip(" ").replace('"', "").upper()


def test_code_conflicts(spark, folder):
    for feed, job in (("class_pages", analytics.class_code_conflicts), ("pdm_pages", analytics.pdm_code_conflicts)):
        groups = defaultdict(list)
        for r in _recs(folder, feed):
            groups[r[2]].append((r[3], r[4]))
        want = Counter((c, len(v), len(set(v))) for c, v in groups.items() if len(v) > 1)
        assert _rows(job(spark, folder)) == want


def test_pdm_orphans(spark, folder):
    known = {r[0] for r in brute.class_silver(_recs(folder, "class_pages")) if r[0] is not None}
    pairs = Counter((r[2], brute.before_colon(r[4])) for r in _recs(folder, "pdm_pages") if r[2] is not None)
    want = Counter(
        (p, c, "no_class" if c is None else "unknown_class", n) for (p, c), n in pairs.items() if c not in known
    )
    assert _rows(analytics.pdm_orphans(spark, folder)) == want


def test_pdm_name_variants(spark, folder):
    items = _items(folder)
    want = Counter()
    for pdm, g in items.groupby("codigoPdm"):
        names = set(g.nomePdm.dropna())
        if len(names) > 1:
            want[(pdm, len(names), len({norm_name(n) for n in names}), len(g))] += 1
    assert _rows(analytics.pdm_name_variants(spark, folder)) == want


def test_pdm_label_mismatch_and_class_mismatch(spark, folder):
    items = _items(folder)
    labels, classes = defaultdict(set), defaultdict(set)
    for r in _recs(folder, "pdm_pages"):
        code = brute.as_int(r[2])
        if code is None:
            continue
        if r[3] is not None:
            labels[code].add(norm_name(r[3]))
        cls = brute.as_int(brute.before_colon(r[4]))
        if cls is not None:
            classes[code].add(cls)
    named = items.dropna(subset=["nomePdm"]).groupby(["codigoPdm", "nomePdm"]).size()
    want = Counter(
        (p, n, c) for (p, n), c in named.items() if p in labels and norm_name(n) not in labels[p]
    )
    assert _rows(analytics.pdm_label_mismatch(spark, folder)) == want
    by_class = items.dropna(subset=["codigoClasse"]).groupby(["codigoPdm", "codigoClasse"]).size()
    want = Counter((p, int(c), n) for (p, c), n in by_class.items() if p in classes and int(c) not in classes[p])
    assert _rows(analytics.class_mismatch(spark, folder)) == want


def test_pdm_label_duplicates(spark, folder):
    codes = defaultdict(set)
    for r in _recs(folder, "pdm_pages"):
        if r[2] is not None and r[3] is not None:
            codes[norm_label(r[3])].add(r[2])
    want = Counter((lbl, c, len(cs)) for lbl, cs in codes.items() if len(cs) > 1 for c in cs)
    assert _rows(analytics.pdm_label_duplicates(spark, folder)) == want


def test_pdm_near_duplicate_groups(spark, folder):
    nodes = defaultdict(set)  # (block, tokens) -> codes
    for r in _recs(folder, "pdm_pages"):
        if r[2] is None or r[3] is None or r[4] is None:
            continue
        toks = frozenset(t for t in norm_label(r[3]).split(" ") if t)
        if toks:
            nodes[(brute.before_colon(r[4]), toks)].add(r[2])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    by_block = defaultdict(list)
    for (blk, toks), cs in nodes.items():
        by_block[blk].append(toks)
        cs = sorted(cs)
        for c in cs[1:]:
            union(cs[0], c)
    for blk, sets in by_block.items():
        for i, a in enumerate(sets):
            for b in sets[i + 1:]:
                if len(a & b) * 5 >= len(a | b) * 4:
                    union(min(nodes[(blk, a)]), min(nodes[(blk, b)]))
    comps = defaultdict(set)
    for (blk, toks), cs in nodes.items():
        for c in cs:
            comps[find(c)].add(c)
    want = Counter((c, min(g), len(g)) for g in comps.values() if len(g) > 1 for c in g)
    assert _rows(analytics.pdm_near_duplicate_groups(spark, folder)) == want
