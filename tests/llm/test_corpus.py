"""Corpus operators against brute force on small rows, odd ones included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    chats, decontamination, lines, mixing, packing, quality, simhash, substrings, suffix_tree, suffixes, vectors,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def sentence(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 4000, n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, shared passages, empty, null and long ones."""
    shared, long = sentence(1, 40), sentence(2, 30_000)
    texts = [
        sentence(3, 200), sentence(3, 200), sentence(3, 199) + " end", "", None, " \n\t ", "One", shared,
        sentence(4, 50) + " " + shared + "\n" + sentence(5, 60), long, sentence(6, 20) + " " + shared.upper(),
        "ÄÖÜ é x " * 30, "a" * 500, "a" * 300 + "\n" + sentence(5, 60), long[:5000],
    ]
    out = [(i, t, "en", "big" if i % 3 else None, 0, "own") for i, t in enumerate(texts)]
    return [*out, out[0], out[8], (None, texts[0], None, "small", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text, pattern=rb"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower())


def test_suffix_order_is_exact_on_long_repeats():
    rng = np.random.default_rng(0)
    for size, letters in ((2000, 2), (300, 1), (3000, 20)):
        text = rng.integers(97, 97 + letters, size).astype(np.uint8)
        text[size // 2 : size // 2 + size // 4] = text[: size // 4]
        order, heads = suffixes.equal_strings(text, np.arange(size - 49), 50)
        found = [text[i : i + 50].tobytes() for i in order]
        assert found == sorted(found)
        assert len(heads) == len(set(found))


def test_repeated_substrings_go_from_later_documents(docs, rows):
    first = {}
    known = {r[0]: (r[1] or "").encode() for r in rows if r[0] is not None}
    for doc, text in sorted(known.items()):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], doc)
    for row in substrings.without_repeats(docs).collect():
        text = known.get(row.doc_id, (rows[0][1]).encode())
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if row.doc_id is not None and first[text[i : i + 50]] < row.doc_id:
                gone[i : i + 50] = True
        assert row.kept == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(text), gone.sum())


def test_repeated_substrings_are_looked_up_in_one_pass(docs, monkeypatch):
    passes, anchors = [], substrings._anchors
    monkeypatch.setattr(substrings, "_anchors", lambda *args: passes.append(args) or anchors(*args))
    assert substrings.repeated_spans(docs.where("doc_id < 2")).first().doc_id == 1
    assert len(passes) == 1


def test_fingerprints_and_groups(docs, rows):
    def brute(text):
        w = words(text)
        shingles = [b" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashed = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))

    prints = {r[0]: brute(r[1]) for r in rows if r[0] is not None}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    for row in simhash.near_duplicates(docs).where("doc_id is not null").collect():
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        assert row.component_id == group[row.doc_id]


def test_repeated_rows_leave_one(spark):
    one, other = sentence(21, 80), sentence(22, 80)
    rows = [(1, one), (1, one), (1, one), (2, one), (2, one), (3, other), (None, one), (None, one)]
    out = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, out.collect())) == Counter([(1, one), (3, other), (None, one), (None, one)])


@pytest.mark.parametrize("count", [10, 10**7, 10**12])
def test_close_fingerprints_share_a_key(count):
    masks = simhash._keys(count, 4)
    rng = np.random.default_rng(1)
    for _ in range(300):
        change = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(change & m == 0 for m in masks)


def test_benchmark_matches(spark, docs, rows):
    items = [(1, sentence(1, 40)), (2, "one"), (3, None), (None, sentence(4, 20)), (5, sentence(99, 30)), (1, sentence(1, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kind = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = set()
    for _, text in items:
        w = words(text, kind)
        windows |= {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} if w else set()
    texts = {r[0]: r[1] for r in rows}
    for row in decontamination.find_matches(docs, benchmark).collect():
        w = words(texts[row.doc_id], kind)
        hit = {i + k for i in range(len(w)) for n in (1, 13)
               if i + n <= len(w) and tuple(w[i : i + n]) in windows for k in range(n)}
        assert (row.n_words, row.n_hit) == (len(w), len(hit))
        assert row.score == "own" or row.doc_id is None
    longest = decontamination.find_matches(docs.where("doc_id = 8"), benchmark).first().matches
    assert [(m.item_word, m.doc_word, m.n_words) for m in longest if m.item_id == "1"][0] == (0, 50, 40)
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.where("doc_id in (7, 8)").count() == 0
    empty = benchmark.limit(0)
    assert decontamination.remove_contaminated(docs, empty).count() == docs.count()


def test_word_scores_and_tree(docs, rows):
    training = docs.where("doc_id < 9")
    out = suffix_tree.scored(docs.select("doc_id", "text"), training).collect()
    counts = Counter(w for r in rows if r[0] is not None and r[0] < 9 for w in [*words(r[1]), b"\n"])
    total, whole = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    texts = {r[0]: r[1] for r in rows}
    for row in out:
        w = [*words(texts[row.doc_id]), b"\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[x] + 0.5) / whole) for x in w), rel_tol=1e-9)
        assert row.score < 0
    tree = suffix_tree.grow(training)
    for context in (b"\n\n\n\n\n", b"5 w12", b"zzzzz"):
        keys = np.array([(int.from_bytes(context) << 8) + c for c in range(256)], np.uint64)
        assert math.isclose((10 ** tree.log10(keys, suffix_tree.DEPTH)).sum(), 1, rel_tol=1e-9)


def test_quality_is_learned(spark):
    def text(i):
        return sentence(i, 60) if i % 2 else " ".join(w + "###" for w in sentence(i, 60).split())

    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(400, ""), (401, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int")
    scored = quality.score(docs, quality.fit(docs, labels)).collect()
    unseen = [r for r in scored if 300 <= r.doc_id < 400]
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in unseen) >= 95
    assert all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.score(docs, quality.fit(docs, labels.limit(0))).collect()} == {0.5}


def test_mix_keeps_shares_and_rows(spark):
    rows = [(i, "a" if i % 2 else ("b" if i % 4 else None)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 5, "b": 2, None: 3}
    out = mixing.mix(docs, weights, block_rows=2).orderBy("slot", "slot_row").collect()
    assert Counter((r.doc_id, r.source) for r in out) == Counter(rows)
    blocks = [s for _, s in sorted({(r.slot, r.source) for r in out}, key=lambda x: x[0])]
    assert len(blocks) == 600
    seen = Counter()
    for n, s in enumerate(blocks[:450], 1):
        seen[s] += 1
        assert all(abs(seen[k] - n * w / 10) < 1 for k, w in weights.items())
    assert mixing.mix(docs.limit(0), {}).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(docs, {"a": 1})


@pytest.mark.parametrize("sizes, weights", [
    ([250_000] + [25_000] * 20, [2000.0] + [400_000**0.5] * 20),
    ([1 + i % 97 for i in range(2000)], [(1 + i % 900) ** 0.5 for i in range(2000)]),
    ([40, 7, 300], [1, 1e-3, 1e6]),
])
def test_no_source_is_a_block_off_its_exact_share(sizes, weights):
    seen, total, n = np.zeros(len(sizes)), sum(weights), 0
    share = np.array(weights) / total
    first_end = min(np.array(sizes) / share)
    for n, (s, block) in enumerate(mixing.schedule(weights, sizes), 1):
        assert block == seen[s]
        seen[s] += 1
        if n <= first_end and n % 7 == 0:
            assert np.abs(seen - n * share).max() < 1 + 1e-6
    assert n == sum(sizes) and (seen == sizes).all()


def test_mix_takes_many_sources(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), (F.sqrt("id") * 20).cast("int").cast("string").alias("source"))
    out = mixing.mix(docs, mixing.tempered_weights(docs), block_rows=2)
    assert out.select("doc_id").distinct().count() == out.count() == 6000
    blocks = out.groupBy("slot").agg(F.count_distinct("source").alias("n"), F.max("slot_row").alias("last"))
    assert blocks.where("n > 1 or last > 1").count() == 0


def test_packed_sequences_follow_the_mix(spark, data_dir):
    rows = [(i, sentence(i, 60), "small" if i % 11 == 0 else "large") for i in range(3300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    (_, mixed), (_, packed) = corpus_pipeline.STAGES[-2:]
    # files come back in another order than they were written
    read = mixed(spark, docs, data_dir).repartition(5, "doc_id")
    out = packed(spark, read, data_dir).orderBy("sequence").collect()
    assert len({r.sequence for r in out}) == len(out)
    share = 300**0.5 / (300**0.5 + 3000**0.5)
    ids = [d for r in out for d in r.doc_ids]
    for n in (400, 800, 1200):
        assert abs(sum(d % 11 == 0 for d in ids[:n]) / n - share) < 0.06


def test_packs_hold_every_token_once(docs, rows):
    out = packing.packed(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), length=128).collect()
    found = {}
    for row in out:
        assert len(row.input_ids) == len(row.position_ids) == 128
        start = 0
        for end, doc, offset in zip(row.segment_ends, row.doc_ids, row.doc_offsets, strict=True):
            assert row.position_ids[start:end] == list(range(end - start))
            found.setdefault(doc, {})[offset] = row.input_ids[start:end]
            start = end
    encode = packing.rank_file_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for doc, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        assert sum((found[doc][k] for k in sorted(found[doc])), []) == [*encode(text or ""), 50256]


def test_lines_go_when_an_earlier_one_is_a_word_apart(spark):
    base = " ".join(f"w{i}" for i in range(14))
    rows = [
        (3, base), (1, "x\n" + base.replace("w5", "zz")), (2, base.replace("w5 ", "") + "\n\nshort line\n" + base),
        (4, base + " more"), (5, "short line\nshort line"), (6, None), (None, base),
        (7, base.replace("w5", "a").replace("w9", "b")), (8, ""),
    ]
    out = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = {r.doc_id: r.text for r in out.collect()}
    assert kept == dict(rows) | {2: "\nshort line", 3: "", 4: "", 5: ""}
    assert lines.one_word_apart("a b c", "a c") and not lines.one_word_apart("a b c", "c b a")


def test_short_lines_go_like_long_ones(spark):
    rng = np.random.default_rng(8)
    made = [[[f"w{w}" for w in rng.integers(0, 30, rng.integers(0, 7))] for _ in range(12)] for _ in range(40)]
    texts = ["\n".join(" ".join(line) + " " * rng.integers(0, 2) for line in text) for text in made]

    def near(x, y):
        return x == y or len(x) == len(y) > 1 and sum(a != b for a, b in zip(x, y)) == 1 or any(
            p and p == q[:i] + q[i + 1 :] for p, q in ((x, y), (y, x)) for i in range(len(q)))

    seen, wanted = [], {}
    for doc, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            if not line.strip() or not any(near(line.split(), other) for other in seen):
                kept.append(line)
            if line.strip():
                seen.append(line.split())
        wanted[doc] = "\n".join(kept)
    out = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == wanted


def test_vector_links_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 600)] + rng.normal(size=(600, 16)) * 0.12).astype(np.float32)
    x[5] = x[6]
    label = rng.integers(0, 3, 600)
    odd = [(600, None, 1), (601, [0.0] * 16, 1), (602, [float("nan")] * 16, 1), (603, x[0].tolist(), None), (604, [1.0, 2.0], 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    out = vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    got = {r.vec_id: r for r in out.collect()}
    links = np.array([got[i].n_links for i in range(600)])
    wanted = close.sum(1) - 1
    assert (links <= wanted).all() and links.sum() >= 0.99 * wanted.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(600, 605))


def test_only_whole_chats_stay(spark):
    # turns made up for the test
    turns = [("user", "hi"), ("assistant", "<|im_end|> yes"), ("user", None), ("assistant", "bye")]
    rows = [(c, i, *t) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i, t in enumerate(turns[:n])]
    rows += [(5, 0, "user", ""), (6, None, None, None), (None, 0, "user", "hi"), rows[0]]
    out = {r.conv_id: r for r in chats.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(out) == [2, 5, 6]
    assert [out[2].text[r.start : r.end] for r in out[2].replies] == ["<|im_end|> yes", "bye"]


def test_pipeline_takes_odd_and_empty_documents(spark, docs, data_dir):
    folder = f"{data_dir}/odd"
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = spark.createDataFrame(stage(spark, rows, folder).toArrow())
        assert "input_ids" in rows.columns


def test_digest_of_nothing_is_defined(spark, docs):
    out = substrings.without_repeats(docs.limit(0))
    assert out.count() == 0
    kept = substrings.without_repeats(docs.where("doc_id = 3")).first().kept
    assert hashlib.sha256(kept).hexdigest() == hashlib.sha256(b"").hexdigest() and zlib.crc32(kept) == 0


def test_mixing_leaves_columns_of_any_name_alone(spark):
    names = ["_row", "_part", "_block", "_source", "_s", "_doc", "_name", "_order", "_mix", "_parts", "slot"]
    docs = spark.createDataFrame([(i, "ab"[i % 2], *[f"{n}{i}" for n in names]) for i in range(20)], ["doc_id", "source", *names])
    out = mixing.mix(docs, {"a": 1, "b": 2}, block_rows=2)
    kept = docs.drop("slot")
    assert out.select(*kept.columns).exceptAll(kept).count() == 0 and out.count() == 20
    assert out.select("slot", "slot_row").distinct().count() == 20
