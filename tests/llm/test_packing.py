"""Tokenising for packing: long white space, and best fit against a linear search."""

import os

import numpy as np
import pytest

from tessera.llm import packing


@pytest.fixture(scope="module")
def encode():
    return packing.rank_file_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n", "　"])
@pytest.mark.parametrize("before,after", [("", ""), ("one", "two"), ("one ", ""), ("", "!"), ("x", "1\n")])
def test_long_white_space_is_split_like_short(encode, monkeypatch, space, before, after):
    text = before + space * 15_000 + after + space * 3 + "end" + space * 12_000
    found = encode(text)
    monkeypatch.setattr(packing, "LONG_SPACE", packing.re.compile("(?!)"))
    assert found == encode(text)


@pytest.mark.parametrize("space", [" ", "\n", "\t"])
def test_a_million_spaces(encode, space):
    assert encode("a" + space * 1_000_000 + "b")[-1] == encode("b")[0] or space == " "


def test_best_fit_equals_a_linear_search():
    rng = np.random.default_rng(6)
    for _ in range(50):
        sizes = rng.integers(1, 60, 80)
        docs = [packing.Piece(i, 0, np.arange(n), i) for i, n in enumerate(sizes)]
        rooms = []
        for size in sorted((n % 25 for n in sizes), reverse=True):
            if size:
                fits = [r for r in rooms if r >= size]
                if fits:
                    rooms.remove(min(fits))
                rooms.append((min(fits) if fits else 25) - size)
        found = [25 - sum(len(p.ids) for p in pack) for pack in packing.pack(docs, 25)]
        assert sorted(found) == sorted(rooms + [0] * int((sizes // 25).sum()))
