"""Item runs: the synced landing, its changes, the refresh per run, and the audit of feed runs."""

import csv
import datetime as dt
import io
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tessera.plans import catalog, history, item_runs
from tessera.schemas import ITEM_COLUMNS
from tessera.sources.item_runs import fault, sync
from tessera.sources.layers import read_layer
from tests.compare import _norm

LOG = "request_id long, run_started_at timestamp, codigo_pdm long, requested_at timestamp, http_status int, body string"
FOLDERS = ["sf0.001", "odd"]


def _time(text):
    return None if text is None else dt.datetime.fromisoformat(text.replace("Z", "")).replace(tzinfo=None)


def _record(request, pdm, found):
    """A landed record, read from its JSON object in plain Python."""
    out = {c: found.get(c) for c in ITEM_COLUMNS} | {"request_id": request, "codigoPdm": pdm}
    for code in ("codigoItem", "codigoClasse"):
        out[code] = None if out[code] is None else int(out[code])
    out["dataHoraAtualizacao"] = _time(out["dataHoraAtualizacao"])
    if out["buscaItemCaracteristica"] is not None:
        fields = ("ordem", "caracteristica", "valor", "unidade")
        out["buscaItemCaracteristica"] = tuple(e and tuple(e.get(f) for f in fields) for e in out["buscaItemCaracteristica"])
    return tuple(out[c] for c in ITEM_COLUMNS)


def _good(row):
    try:
        found = json.loads(row.body)
    except ValueError:
        return None
    return found if row.http_status == 200 and isinstance(found, list) and all(isinstance(x, dict) for x in found) else None


def _landings(spark, source):
    """After each run, the records of every PDM."""
    rows = spark.read.parquet(f"{source}/item_run_responses.parquet").collect()
    newest, states = {}, {}
    for run in sorted({r.run_started_at for r in rows}):
        for r in rows:
            if r.run_started_at == run and (found := _good(r)) is not None:
                known = newest.get(r.codigo_pdm)
                if known is None or known[:2] < (r.requested_at, r.request_id):
                    records = [_record(r.request_id, r.codigo_pdm, x) for x in found]
                    newest[r.codigo_pdm] = (r.requested_at, r.request_id, records)
        states[run] = [x for _, _, records in newest.values() for x in records]
    return states


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_holds_the_newest_good_responses(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    want = list(_landings(spark, source).values())[-1]
    got = item_runs.item_run_sync(spark, source)
    assert got.columns == list(ITEM_COLUMNS)
    assert Counter(_norm(r) for r in got.collect()) == Counter(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_changes_equal_those_between_landings(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    want, before = {}, {}
    for run, records in _landings(spark, source).items():
        now = defaultdict(set)
        for r in records:
            if r[1] is not None:
                now[r[2], r[1]].add(r[3:])
        for key in now.keys() | before.keys():
            new, old = now.get(key), before.get(key)
            if new != old:
                change = "added" if old is None else "withdrawn" if new is None else "changed"
                names = [c for i, c in enumerate(ITEM_COLUMNS[3:]) if change == "changed" and {x[i] for x in new} != {x[i] for x in old}]
                want[(run, *key)] = (change, names if change == "changed" else None)
        before = dict(now)
    got = item_runs.catalogue_changes(spark, source).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


@pytest.mark.parametrize("body, good", [
    ("[]", True), (' [{"codigoItem":"7"}, {"x":[1]}]\n', True), ("[{}", False), ("[{}] x", False), ("[{}]]", False),
    ("[1]", False), ("[{},null]", False), ('{"error":1}', False), ("", False), (None, False), ("<html>", False),
])
def test_only_complete_arrays_of_objects_are_good(spark, body, good):
    row = spark.createDataFrame([(200, body)], "http_status int, body string").select(fault()).first()
    assert (row[0] is None) == good


def test_sync_in_any_order_and_again(spark, tmp_path):
    hour = lambda h: dt.datetime(2026, 1, 1, h)
    # responses made up for the test: PDM 1 loses its items, PDM 2 fails, PDM 3 comes twice at one time
    rows = [
        (1, hour(1), 1, hour(1), 200, '[{"codigoItem":1},{"codigoItem":1}]'), (2, hour(1), 2, hour(1), 200, '[{"codigoItem":2}]'),
        (3, hour(5), 1, hour(5), 200, "[]"), (4, hour(5), 2, hour(5), 500, "error"), (5, hour(5), 2, hour(6), 200, '[{"codigo'),
        (6, hour(5), 3, hour(5), 200, '[{"codigoItem":3}]'), (7, hour(5), 3, hour(5), 200, '[{"codigoItem":4}]'),
    ]
    log = spark.createDataFrame(rows, LOG)
    old, new = log.where("request_id < 3"), log.where("request_id >= 3")
    for name, steps in {"once": [log], "order": [old, new], "back": [new, old], "again": [old, new, old, new]}.items():
        root = f"{tmp_path}/{name}"
        for step in steps:
            out = sync(spark, root, step)
        assert sorted((r.request_id, r.codigoItem) for r in out.collect()) == [(2, 2), (7, 4)]
        errors = {r.request_id: r.reason for r in read_layer(spark, f"{root}/errors").collect()}
        assert errors == {4: "status 500", 5: "not a complete array of objects"}
    files = set(out.inputFiles())
    assert set(sync(spark, root, log).inputFiles()) == files, "a repeated run writes nothing"
    assert sync(spark, f"{tmp_path}/none", log.limit(0)).count() == 0


def test_refresh_of_each_run_uses_what_was_known_then(spark, sf001, tmp_path):
    responses = spark.read.parquet(f"{sf001}/item_run_responses.parquet")
    log = spark.read.parquet(f"{sf001}/feed_run_pages.parquet").where("feed = 'class'")
    states = _landings(spark, sf001)
    runs = defaultdict(list)
    for r in log.collect():
        runs[r.run_id].append(r)
    got = item_runs.refresh_runs(spark, str(tmp_path), responses, log)
    filled = 0
    for run, records in states.items():
        known = [
            (min(p.fetched_at for p in pages), i) for i, pages in runs.items() if max(p.fetched_at for p in pages) < run
        ]
        part = got.where(F.col("run_started_at") == F.lit(run)).drop("run_started_at")
        if not known:
            assert part.count() == 0
            continue
        pages = {p.page_offset: p.body for p in sorted(runs[max(known)[1]], key=lambda p: (p.fetched_at, p.attempt)) if p.http_status == 200}
        listed = [
            tuple(v or None for v in rec) for body in pages.values() for rec in list(csv.reader(io.StringIO(body, newline="")))[1:]
        ]
        classes = catalog.class_silver(spark.createDataFrame(listed, "`Código` string, Descricao string, Grupo string"))
        items = spark.createDataFrame(records, item_runs.response_records(responses).schema)
        want = catalog.material_agg(catalog.item_silver(items, classes))
        assert Counter(map(tuple, part.collect())) == Counter(map(tuple, want.collect()))
        filled += part.count() > 0
    assert filled
    files = set(got.inputFiles())
    assert set(item_runs.refresh_runs(spark, str(tmp_path), responses, log).inputFiles()) == files


def test_audit_of_feed_runs(spark, tmp_path):
    head, full = "Código,Descrição,Classe\n", "".join(f"x{i},A,1\n" for i in range(500))
    # page logs made up for the test
    runs = [
        (9, "pdm", 1, [(200, head + "1,A,1\n1,B,1\n,C,1\n2,D,1\n")]), (4, "pdm", 2, [(200, head + full), (500, "error")]),
        (7, "pdm", 3, [(200, "Classe,Novo,Código\n1,n,2\n1,n,02\n1,n,\n")]), (5, "pdm", 4, [(200, head)]),
        (9, "class", 1, [(200, "Código,Descricao,Grupo\n1,A,1\n")]),
    ]
    rows = [
        (run, feed, i * 500, 1, dt.datetime(2026, 1, 1, hour, i), status, body)
        for run, feed, hour, pages in runs for i, (status, body) in enumerate(pages)
    ]
    schema = "run_id long, feed string, page_offset long, attempt int, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/feed_run_pages.parquet")
    names = ["Código", "Descrição", "Classe"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in history.feed_run_audit(spark, str(tmp_path)).collect()} == {
        (9, "pdm"): (1, 0, True, names, 4, 1, 2, None, None, None),
        (4, "pdm"): (2, 1, False, *[None] * 7),
        (7, "pdm"): (1, 0, True, ["Classe", "Novo", "Código"], 3, 1, 2, 9, 1, 1),
        (5, "pdm"): (1, 0, True, names, 0, 0, 0, 7, 0, 2),
        (9, "class"): (1, 0, True, ["Código", "Descricao", "Grupo"], 1, 0, 1, None, None, None),
    }
