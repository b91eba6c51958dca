"""Feeds, landing folders, layer tables and exports on small inputs built here."""

import datetime as dt
import tempfile

import pytest

from tessera.schemas import PAGE_ATTEMPT, PDM_HEADER
from tessera.sources import landing, layers, pages

T0 = dt.datetime(2026, 2, 2, 3, 0, 0)


def _body(n, start=0):
    rows = "".join(f"{start + i},LABEL {start + i},65: G\n" for i in range(n))
    return "Código,Descricao,Grupo\n" + rows


def _attempts(spark, rows):
    return spark.createDataFrame(
        [(off, att, T0 + dt.timedelta(minutes=m), st, body) for off, att, m, st, body in rows], PAGE_ATTEMPT
    )


def _records(spark, rows, size=500):
    kept = pages.kept_pages(_attempts(spark, rows), size)
    return pages.parse_pages(kept, ("Código", "Descricao", "Grupo"))


def test_pages_500_500_200(spark):
    rows = [(0, 1, 1, 200, _body(500)), (500, 1, 2, 200, _body(500, 500)), (1000, 1, 3, 200, _body(200, 1000))]
    assert _records(spark, rows).count() == 1200


def test_header_only_page_ends_the_feed(spark):
    rows = [(0, 1, 1, 200, _body(500)), (500, 1, 2, 200, _body(500, 500)), (1000, 1, 3, 200, _body(0))]
    assert _records(spark, rows).count() == 1000


def test_pages_after_a_short_page_are_discarded(spark):
    rows = [(0, 1, 1, 200, _body(500)), (500, 1, 2, 200, _body(10, 500)), (1000, 1, 3, 200, _body(500, 1000))]
    assert _records(spark, rows).count() == 510


def test_latest_successful_attempt_is_chosen(spark):
    rows = [
        (0, 1, 1, 503, "<html>busy</html>"),
        (0, 2, 2, 200, _body(3)),
        (0, 3, 5, 200, _body(2)),
        (0, 4, 4, 200, _body(1)),
    ]
    recs = _records(spark, rows)
    assert recs.count() == 2
    scan = pages.page_scan(_attempts(spark, rows)).first()
    assert (scan["attempts"], scan["succeeded"], scan["n_records"], scan["kept"]) == (4, True, 2, True)


def test_a_page_before_the_end_that_never_succeeds_fails(spark):
    rows = [(0, 1, 1, 200, _body(500)), (500, 1, 2, 500, "{\"error\":1}"), (1000, 1, 3, 200, _body(3, 1000))]
    with pytest.raises(pages.PageScanError):
        _records(spark, rows).count()


def test_quoted_fields_and_nulls(spark):
    # made-up page with quotes, a comma inside quotes, a quoted line break and empty fields
    body = 'Código,Descricao,Grupo\n1,"A ""B"", C",65: X\n,"LINE\nBREAK",\n2,"",65\n'
    recs = _records(spark, [(0, 1, 1, 200, body)]).orderBy("record_no").collect()
    assert [tuple(r)[2:] for r in recs] == [
        ("1", 'A "B", C', "65: X"), (None, "LINE\nBREAK", None), ("2", "", "65"),
    ]


ODD = [
    ("0007", '" LUVA "', "6505 : X"),
    ("NA", 'TUBO 1/2", RETO', None),
    (" 12 ", "\tTAB NBSP ", "65:"),
    (None, "LINHA\nQUEBRADA", "65: A: B"),
    ("5", "ÁGUA", ""),
    ("6", "", "6505"),
]


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_csv_landing_round_trip_keeps_every_value(spark, encoding):
    rows = ODD if encoding == "UTF-8" else [r for r in ODD if "́" not in (r[1] or "")]
    df = spark.createDataFrame(
        [(0, i + 1, *r) for i, r in enumerate(rows)],
        "page_offset bigint, record_no int, `Código` string, `Descrição` string, Classe string",
    )
    path = tempfile.mkdtemp(prefix="csv-") + "/landing"
    landing.write_csv_landing(df, path, PDM_HEADER, encoding=encoding)
    back = landing.read_csv_landing(spark, path, PDM_HEADER, encoding=encoding).select(*PDM_HEADER)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_landing_with_reordered_header_fails(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/landing"
    spark.createDataFrame([("a", "1", "b")], "`Descrição` string, `Código` string, Classe string").write.option(
        "header", "true"
    ).csv(path)
    with pytest.raises(Exception):
        landing.read_csv_landing(spark, path, PDM_HEADER).collect()


def test_layer_refuses_a_schema_change_and_keeps_the_previous_version(spark):
    path = tempfile.mkdtemp(prefix="layer-") + "/t"
    layers.write_layer(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    with pytest.raises(layers.SchemaChangeRefused):
        layers.write_layer(spark.createDataFrame([(1, "a", 2)], "k int, v string, x int"), path)
    assert layers.read_layer(spark, path).collect() == [(1, "a")]
    layers.write_layer(spark.createDataFrame([(1, "a", 2)], "k int, v string, x int"), path, replace_schema=True)
    # a job may read the table while writing its next version
    layers.write_layer(layers.read_layer(spark, path).where("k = 1"), path)
    assert layers.read_layer(spark, path).columns == ["k", "v", "x"]


def test_a_second_writer_of_the_same_version_is_refused(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="layer-") + "/t"
    layers.write_layer(spark.createDataFrame([(1,)], "k int"), path)
    first = layers._committed(spark, path)
    # another writer commits version 2 between our listing and our commit
    monkeypatch.setattr(layers, "_committed", lambda s, p: first)
    from tessera import workspace

    workspace.write_text_file(spark, f"{path}/_commits/{2:020d}", "v-other")
    with pytest.raises(RuntimeError):
        layers.write_layer(spark.createDataFrame([(2,)], "k int"), path)
