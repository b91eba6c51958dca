"""Byte-level BPE: texts to token ids with their places, and back to the exact bytes.

A byte-level vocabulary writes each of the 256 bytes as one printable character, so that a BPE
model over characters works on bytes. The vocabulary comes as a rank file; the merges that its
ranks imply are worked out once per Python process. Texts are cut at places that no token crosses,
before white space and between letters and punctuation, and each distinct piece of a block is
encoded once.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import texts

BLOCK_BYTES = 8 << 20
# Pieces encoded at a time: each comes back as an object many times its size.
PIECES = 10_000

# Bytes that stand for themselves; the others are written as the characters from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes that end no white-space character. Left out are separators (1C to 1F) and the last
# bytes of the white space outside ASCII.
_TEXT_END = ~_SPACE
_TEXT_END[[*range(0x1C, 0x20), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
# 1 for ASCII letters, 2 for ASCII punctuation but the apostrophe, which may begin a token with letters.
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 2
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1


def byte_characters() -> list[str]:
    """The character that stands for each byte value."""
    own = set(PRINTABLE)
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def implied_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The last two parts of a token when its bytes are joined in the order of the ranks."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = joined.index(min(joined))
        if joined[at] >= ranks[token]:
            raise ValueError(f"no merges lead to the token {token!r}")
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@cache
def load(path: str):
    """A tokenizer from a rank file (a base64 token and its id on each line), and its tokens' bytes by id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer, models, pre_tokenizers

    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    characters = byte_characters()

    def written(token: bytes) -> str:
        return "".join([characters[b] for b in token])

    ordered = sorted(ranks, key=ranks.get)
    merges = [tuple(map(written, implied_merge(t, ranks))) for t in ordered if len(t) > 1]
    model = models.BPE(vocab={written(t): i for t, i in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    value = {c: b for b, c in enumerate(characters)}
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, number in tokenizer.get_vocab().items():
        by_id[number] = bytes([value[c] for c in token])
    return tokenizer, pa.array(by_id, pa.large_binary())


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_block(tokenizer, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a block, and where each text's ids begin (and the last ones end)."""
    cut = np.zeros(len(data) + 1, bool)
    kind = _KIND[data]
    cut[1:-1] = (_SPACE[data[1:]] & _TEXT_END[data[:-1]]) | (kind[1:] + kind[:-1] == 3)
    cut[offsets] = True
    borders = np.flatnonzero(cut)
    if len(borders) < 2:
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(borders) - 1, [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    counts, found = array("q"), array("i")
    for start in range(0, len(pieces.dictionary), PIECES):
        some = pieces.dictionary.slice(start, PIECES).to_pylist()
        for piece in tokenizer.encode_batch_fast(some, add_special_tokens=False):
            ids = piece.ids
            counts.append(len(ids))
            found.extend(ids)
    sizes, flat = np.frombuffer(counts, np.int64), np.frombuffer(found, np.int32)
    which = pieces.indices.to_numpy()
    ends = np.cumsum(sizes[which])
    # the place in flat of every id: the start of its piece's ids, then one by one
    at = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - sizes[which]), sizes[which])
    return flat[at], np.r_[0, ends][np.searchsorted(borders, offsets)]


def encoded(docs: DataFrame, vocabulary: str | None = None, text: str = "text", places: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text, in place of the text column.

    ``vocabulary`` is the path of a rank file on every machine, by default the multilingual one in
    the folder that TOKENIZER_DIR names there. Special tokens are ordinary text. With ``places``,
    ``byte_starts`` and ``char_starts`` say where each token starts in the text; a token that starts
    inside a character has that character's place. Null and empty texts have no ids. Repeated rows
    stay, and an input column with the name of a result column gives way to it.
    """
    schema = "ids array<int>" + (", byte_starts array<long>, char_starts array<long>" if places else "")
    new = T._parse_datatype_string(schema)
    kept = [f for f in docs.schema if f.name != text and f.name not in new.names]
    names = [f.name for f in kept]

    def run(batches):
        tokenizer, tokens = load(_vocabulary(vocabulary))
        lengths = pa.compute.binary_length(tokens).to_numpy()
        for batch in batches:
            for start, end, data, offsets in texts.blocks(batch.column(len(names)), BLOCK_BYTES):
                ids, firsts = encode_block(tokenizer, data, offsets)
                columns = [ids]
                if places:
                    own = np.repeat(offsets[:-1], np.diff(firsts))
                    at = np.cumsum(lengths[ids]) - lengths[ids]
                    begun = np.cumsum((data & 0xC0) != 0x80)
                    columns += [at - own, begun[at] - begun[own]]
                borders = pa.array(firsts, pa.int32())
                lists = [pa.ListArray.from_arrays(borders, pa.array(c)) for c in columns]
                rows = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(names)], *lists], names=names + new.names)

    return docs.select(*names, text).mapInArrow(run, T.StructType(kept + new.fields))


def decoded(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``rows`` with ``bytes``, what the tokens of ``ids`` stand for, joined.

    A character split over several tokens is whole again once they are joined. ``make_valid_utf8``
    of the bytes as a string gives a text also where ``ids`` begins or ends inside a character. Null
    and empty lists give no bytes; a null id within a list or one outside the vocabulary is an error.
    """
    kept = [f for f in rows.schema if f.name != "bytes"]
    names = [f.name for f in kept]

    def run(batches):
        _, tokens = load(_vocabulary(vocabulary))
        for batch in batches:
            ids = batch.column(names.index("ids"))
            joined = tokens.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1]
            firsts = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy())]
            values = pa.Array.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(ends[firsts].copy()), joined.buffers()[2]]
            )
            yield pa.RecordBatch.from_arrays([*batch.columns, values.cast(pa.binary())], names=[*names, "bytes"])

    return rows.select(*names).mapInArrow(run, T.StructType([*kept, T.StructField("bytes", T.BinaryType())]))


def token_report(spark, folder: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the text decoded from them."""
    ids = encoded(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return decoded(ids).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
