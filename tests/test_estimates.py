"""The estimating jobs against exact answers computed from the same current items."""

import math
from collections import Counter, defaultdict

import pytest

from tessera.plans import analytics


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _elements(spark, folder):
    out = []
    for r in analytics.current(spark, folder).collect():
        for e in r["buscaItemCaracteristica"] or []:
            if e is not None and e["caracteristica"] is not None:
                out.append((r["codigoPdm"], r["codigoItem"], e["caracteristica"], e["valor"]))
    return out


def test_distinct_value_estimates(spark, folder):
    exact = defaultdict(set)
    names = set()
    for _, _, name, value in _elements(spark, folder):
        names.add(name)
        if value is not None:
            exact[name].add(value)
    got = {r[0]: r[1] for r in analytics.approx_distinct_values(spark, folder).collect()}
    assert set(got) == names
    for name in names:
        n = len(exact[name])
        if n < 100:
            assert got[name] == n
        else:
            assert abs(got[name] - n) <= 0.05 * n


def test_items_per_pdm_quantiles_rank_error(spark, folder):
    counts = defaultdict(Counter)
    for r in analytics.current(spark, folder).select("codigoClasse", "codigoPdm").collect():
        if r[0] is not None:
            counts[r[0]][r[1]] += 1
    rows = {r["codigoClasse"]: r for r in analytics.approx_items_per_pdm_quantiles(spark, folder).collect()}
    assert set(rows) == set(counts)
    for cls, per_pdm in counts.items():
        values = sorted(per_pdm.values())
        n = len(values)
        assert rows[cls]["n_pdms"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(values) if v == rows[cls][col]]
            assert any(abs(pos - target) <= 0.01 * n + 1 for pos in ok), (cls, col)


def test_frequent_values_bounds(spark, folder):
    per_name = defaultdict(Counter)
    for _, _, name, value in _elements(spark, folder):
        if value is not None:
            per_name[name][value] += 1
    got = {(r[0], r[1]): r[2] for r in analytics.frequent_characteristic_values(spark, folder).collect()}
    for name, values in per_name.items():
        total = sum(values.values())
        for v, c in values.items():
            if c >= 0.01 * total:
                assert (name, v) in got
            if c < 0.009 * total:
                assert (name, v) not in got
            if (name, v) in got:
                assert abs(got[(name, v)] - c) <= 0.001 * total


def test_review_sample_sizes(spark, folder):
    per_class = Counter(r[0] for r in analytics.current(spark, folder).select("codigoClasse").collect())
    sample = analytics.item_review_sample(spark, folder).collect()
    got = Counter(r["codigoClasse"] for r in sample)
    assert set(got) == set(per_class)
    for cls, n in per_class.items():
        k = got[cls]
        assert k >= 1 and abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert len({r["codigoItem"] for r in sample}) == len(sample)
