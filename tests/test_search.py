"""Items found by the words of a text, against a search in plain Python."""

import re
import unicodedata

import pytest
from tessera.plans import analytics
from tessera.plans.feeds import feed_records


def _words(text):
    plain = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.category(c).startswith("M"))
    return set(re.findall(r"[^\W_]+", plain.upper()))


def _search(texts, items):
    described = [(len(w), i, p, w) for i, p, d in items for w in [_words(d)]]
    out = []
    for text in {t for t in texts if t is not None}:
        wanted = _words(text)
        found = sorted(x[:3] for x in described if wanted and wanted <= x[3])
        out += [(text, rank, i, p, len(found)) for rank, (_, i, p) in enumerate(found[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_label_finds_its_items(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    texts = [r[0] for r in feed_records(spark, source, "pdm").select("`Descrição`").collect()]
    want = _search(texts, [tuple(r) for r in analytics.item_description_text(spark, source).collect()])
    assert want
    assert sorted(map(tuple, analytics.item_text_search(spark, source).collect())) == want
