"""Encoding compared with the tokenizer's own library, and round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from aerograph.llm.byte_bpe import RANKS, SHORT, decode, encode, load_ranks, merge_piece, piece_ids, split, split_pattern

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


@pytest.fixture(scope="module")
def library(path):
    with open(path, "rb") as file:
        return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=load_ranks(file.read()), special_tokens={})


def test_random_texts_have_the_library_ids(path, library):
    with open(path, "rb") as file:
        known = piece_ids(file.read())
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(9, 14), *range(28, 127), 0x85, 0xA0, 0xE9, 0x558, 0xC5C, 0x3B1, 0x3000, 0x4E2D, 0x1F600]]
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.choice([0, 1, 4, 30])))
        ids = np.frombuffer(b"".join(map(known.__getitem__, split_pattern().findall(text))), "<u4").tolist()
        assert ids == library.encode_ordinary(text), text


def test_texts_are_split_alike_without_the_ranges_they_do_not_need(path, library):
    with open(path, "rb") as file:
        known = piece_ids(file.read())
    for text in ("it's  12 o'clock\n\n now", "caf\u00e9\u00a0 \u4e2d\u6587 \u0663\u0664 x", "a\U0001f600 \U00020000\U00020001 \U0001d7ce1 b",
                 "\uffff \U00010000", "\x1c \x85 \u3000z"):
        assert split(text) == split_pattern().findall(text)
        assert np.frombuffer(b"".join(map(known.__getitem__, split(text))), "<u4").tolist() == library.encode_ordinary(text)
    assert len(split_pattern(0x80).pattern) < len(split_pattern(0x10000).pattern) < len(split_pattern().pattern)


def test_pieces_around_the_short_limit_merge_as_in_the_library(path, library):
    with open(path, "rb") as file:
        ranks = load_ranks(file.read())
    rng = random.Random(5)
    for n in (2, 3, 12, SHORT - 1, SHORT, SHORT + 1, 2 * SHORT):
        for _ in range(50):
            piece = "".join(rng.choices("etaoinshr", k=n))
            assert merge_piece(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_long_pieces_merge_as_in_the_library(path, library):
    with open(path, "rb") as file:
        ranks = load_ranks(file.read())
    for piece in ("ab" * 4000, "z" * 5000, " " * 3001):
        assert merge_piece(piece.encode(), ranks) == library.encode_ordinary(piece)


def test_round_trip_of_a_table(spark, path):
    rows = [(1, "Hello, wörld!\n", "x"), (1, "Hello, wörld!\n", "x"), (2, None, None), (None, "", "y"),
            (3, "<|endoftext|> " * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = decode(encode(docs, path), path).collect()
    assert sorted(bytes(r.decoded) for r in back) == sorted((t or "").encode() for _, t, _ in rows)
    assert all((len(r.ids) == 0) == (not r.text) for r in back)
    assert decode(encode(docs.limit(0), path), path).count() == 0
