"""Byte-level BPE encoding and decoding of whole texts with a given rank file.

A text is cut by the tokenizer's split pattern.  Within a piece, a segment tree
over the byte positions keeps the leftmost pair of lowest rank at its root; a
merge updates the two or three leaves around it, so a piece of n bytes takes
O(n log n) steps however long it is.  Short pieces, nearly all of them, need no tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

RANKS = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 250_000  # encoded pieces that a worker remembers; it starts anew when they are full
SHORT = 48  # bytes of a piece up to which a plain search for the next merge is faster than the tree


def shared_ranks(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """The rank file, a local file of some hundred KB, for all executors."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(2)
def load_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(1)
def character_classes() -> list[np.ndarray]:
    """Letters, numbers and white space as the tokenizer's own library finds them.

    Engines know letters and numbers of different Unicode versions.
    """
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)

    def members(kind: str) -> np.ndarray:
        library = tiktoken.Encoding(kind, pat_str=kind, special_tokens={}, mergeable_ranks={bytes([i]): i for i in range(256)})
        return np.array([ord(c) for c in bytes(library.encode_ordinary(every)).decode()])

    return [members(kind) for kind in (r"\p{L}", r"\p{N}", r"\s")]


@lru_cache(3)
def split_pattern(end: int = 0x110000) -> re.Pattern:
    """The tokenizer's split pattern for texts of characters below ``end``, its classes spelled out as ranges."""
    def ranges(found: np.ndarray) -> str:
        cuts = np.flatnonzero(np.diff(found) > 1)
        return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(found[np.append(0, cuts + 1)], found[np.append(cuts, -1)]))

    letter, number, space = (ranges(found[found < end]) for found in character_classes())
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


def split(text: str) -> list[str]:
    """The pieces of a text, each of which is encoded on its own.

    Python looks 16-bit characters up in a table but goes through the ranges above
    them one by one at the end of every word, so only texts that hold such characters
    are split with them.
    """
    if text.isascii():
        end = 0x80
    else:
        end = 0x10000 if len(text.encode("utf-16-le")) == 2 * len(text) else 0x110000
    return split_pattern(end).findall(text)


def merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`merge_piece`, looking through all pairs at each merge: faster while they are few."""
    none, get = len(ranks), ranks.get
    tokens = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [get(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = get(tokens[i] + tokens[i + 1], none)
        if i:
            pairs[i - 1] = get(tokens[i - 1] + tokens[i], none)
    return [ranks[token] for token in tokens]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the pair of lowest rank, leftmost first, is merged until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    if n <= SHORT:
        return merge_short(piece, ranks)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * 2 * size
    after = list(range(1, n + 1))  # where the token that starts here ends
    before = list(range(-1, n))  # where the token before it starts
    tree = [none] * (2 * size)  # rank * size + position, so that the smallest is also the leftmost
    for i in range(n - 1):
        rank = ranks.get(piece[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right

    get = ranks.get
    while tree[1] < none:
        i = tree[1] & (size - 1)
        gone = after[i]
        after[i] = end = after[gone]
        changed = [(gone, none)]
        rank = None
        if end < n:
            before[end] = i
            rank = get(piece[i:after[end]])
        changed.append((i, none if rank is None else rank * size + i))
        left = before[i]
        if left >= 0:
            rank = get(piece[left:end])
            changed.append((left, none if rank is None else rank * size + left))
        for leaf, value in changed:
            leaf += size
            tree[leaf] = value
            while leaf > 1:
                other = tree[leaf ^ 1]
                if other < value:
                    value = other
                leaf >>= 1
                if tree[leaf] == value:
                    break
                tree[leaf] = value
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


class PieceIds(dict):
    """Little-endian 32-bit ids of pieces, worked out at their first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = np.array(merge_piece(piece.encode(), self.ranks), "<u4").tobytes()
        return ids


@lru_cache(1)
def piece_ids(content: bytes) -> PieceIds:
    return PieceIds(load_ranks(content))


def small(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of Arrow batches, a few hundred at a time, so that long texts don't pile up in memory."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield batch.slice(start, 256).to_pylist()


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col``: the text's token ids as packed little-endian unsigned 32-bit integers.

    Four bytes an id is also how token files for training are stored.  A NULL or
    empty text has no ids (an empty value).  No special tokens are used: their
    strings are ordinary text.  A column already named ``ids_col`` is replaced.
    """
    ranks = shared_ranks(docs.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = piece_ids(ranks.value)
        for part in small(texts):
            yield pa.array([b"".join(map(known.__getitem__, split(text))) if text else b"" for text in part], pa.binary())

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with ``bytes_col``: the bytes that the ids of ``ids_col`` stand for; NULL ids read as none.

    Bytes, not text: a cut sequence of ids need not end with a whole character.
    """
    ranks = shared_ranks(tokens.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def texts(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: piece for piece, rank in load_ranks(ranks.value).items()}
        for part in small(packed):
            yield pa.array([b"".join(map(token.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in part],
                           pa.binary())

    return tokens.withColumn(bytes_col, texts(F.col(ids_col)))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, path), path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
