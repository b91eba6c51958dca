"""Byte-level tokens against another implementation, and back to the same bytes."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import byte_tokens
from tessera.llm.packing import rank_file_encoder

# Made up for the test: white space of every kind, contractions, split characters, long runs.
TEXTS = [
    "", None, "Hello, world's  best\n\n  tab\tend ", "naïve 中文字符 😀😀 é", "  　x  \x1c y\x85z", "'S 're'll",
    "it's1st,2nd…«a»", " " * 70_000, "x" + "\n" * 70_000 + "y", "a" * 50_000, "<|endoftext|>", "\x00\x01", "word " * 30_000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", i) for i, t in enumerate([*TEXTS, TEXTS[2]])]
    return spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, bytes string, ids long").repartition(3)


def test_ids_equal_those_of_another_tokenizer(docs, path):
    encode = rank_file_encoder(path)
    rows = byte_tokens.encoded(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = TEXTS[row.doc_id] if row.doc_id < len(TEXTS) else TEXTS[2]
        assert row.ids == encode(text or ""), row.doc_id
        assert row.bytes == "own"


def test_random_texts(path):
    import pyarrow as pa

    letters = list("ab Zz  \t\n\r.,'1é中…  　́½\x1f_") + ["'s", "'ll", "😀"]
    rng = np.random.default_rng(5)
    made = ["".join(rng.choice(letters, n)) for n in rng.integers(0, 30, 5000)]
    encode, (tokenizer, _) = rank_file_encoder(path), byte_tokens.load(path)
    for start, end, data, offsets in byte_tokens.texts.blocks(pa.array(made), 10_000):
        ids, firsts = byte_tokens.encode_block(tokenizer, data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:])] == [encode(t) for t in made[start:end]]


def test_decoding_gives_the_same_bytes(docs):
    for row in byte_tokens.decoded(byte_tokens.encoded(docs)).collect():
        text = TEXTS[row.doc_id] if row.doc_id < len(TEXTS) else TEXTS[2]
        assert row.bytes == (text or "").encode()


def test_places_of_tokens(spark, docs, path):
    _, tokens = byte_tokens.load(path)
    for row in byte_tokens.encoded(docs, places=True).where("doc_id < 7").collect():
        data = (TEXTS[row.doc_id] or "").encode()
        for token, at, char in zip(row.ids, row.byte_starts, row.char_starts, strict=True):
            value = tokens[token].as_py()
            assert data[at : at + len(value)] == value
            # a token inside a character has the place of that character
            begun = at + 1 if at < len(data) and data[at] & 0xC0 != 0x80 else at
            assert char == len([b for b in data[:begun] if b & 0xC0 != 0x80]) - 1


def test_part_of_a_character_decodes(spark):
    ids = spark.createDataFrame([(TEXTS[3],)], "text string")
    cut = byte_tokens.encoded(ids).select(F.explode("ids").alias("id")).select(F.array("id").alias("ids"))
    out = byte_tokens.decoded(cut).selectExpr("bytes", "make_valid_utf8(cast(bytes as string)) as text").collect()
    assert b"".join(r.bytes for r in out) == TEXTS[3].encode()
    assert any("�" in r.text for r in out)


def test_null_and_empty_lists(spark):
    rows = spark.createDataFrame([(None,), ([],), ([0, 1],)], "ids array<int>").coalesce(1)
    assert [bytes(r.bytes) for r in byte_tokens.decoded(rows).collect()] == [b"", b"", b'!"']
    assert byte_tokens.decoded(rows.limit(0)).count() == 0
    assert byte_tokens.encoded(spark.createDataFrame([], "text string")).count() == 0
