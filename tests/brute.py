"""Plain-Python versions of the catalogue rules, used as brute-force checks in tests."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pandas as pd


def title(s):
    if s is None:
        return None
    low = s.lower()
    out = []
    for i, ch in enumerate(low):
        out.append(ch.upper() if i == 0 or low[i - 1] == " " else ch)
    return "".join(out)


def trim(s):
    return None if s is None else s.strip(" ")


def before_colon(s):
    return None if s is None else s.split(":")[0]


def after_colon(s):
    if s is None:
        return None
    parts = s.split(":")
    return parts[1] if len(parts) > 1 else None


def records(pages: pd.DataFrame, page_size: int = 500) -> list[tuple]:
    """(page_offset, record_no, fields...) of the kept pages, by the feed rules."""
    ok = pages[pages.http_status == 200].sort_values(["page_offset", "fetched_at", "attempt"])
    chosen = ok.groupby("page_offset").tail(1).set_index("page_offset")["body"].to_dict()
    out, off = [], 0
    while True:
        body = chosen[off]
        rows = list(csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL))[1:]
        out += [(off, i + 1, *r) for i, r in enumerate(rows)]
        if len(rows) < page_size:
            return out
        off += page_size


def class_silver(recs) -> Counter:
    return Counter(
        (code, title(trim(label)), before_colon(group), title(trim(after_colon(group))))
        for _, _, code, label, group in recs
    )


def pdm_dedupe(recs) -> dict:
    best = {}
    for _, _, code, label, cls in recs:
        key = (label is None, label or "", cls is None, cls or "")
        if code not in best or key < best[code][0]:
            best[code] = (key, (code, label, cls))
    return {k: v[1] for k, v in best.items()}


def pdm_silver(pdm_recs, class_recs) -> Counter:
    groups = {}
    for row in class_silver(class_recs).elements():
        groups.setdefault(row[0], []).append((row[2], row[3]))
    out = Counter()
    for code, label, cls in pdm_dedupe(pdm_recs).values():
        c = before_colon(cls)
        desc = title((trim(label) or "").replace('"', "")) if label is not None else None
        dcls = title(trim(after_colon(cls)))
        for g in groups.get(c, [(None, None)]) if c is not None else [(None, None)]:
            out[(c, code, desc, dcls, g[0], g[1])] += 1
    return out


def as_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    return int(t) if body.isdigit() and body.isascii() and body else None
