"""Token counts under a vocabulary of merged pieces, without building the ids.

A word starts as single characters.  Of all neighbours that together spell a
piece of the vocabulary, those whose piece has the best score are merged first,
the leftmost of equal ones, until none is left, as in the tokenizer.  A
character that no piece covers counts one token for each of its bytes.  The
vocabulary must take texts as they are, without a normalisation of its own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from aerograph.llm.byte_bpe import small

PIECES = "piece_bpe_32k.model"
SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS = 250_000


class WordCounts(dict):
    """Tokens of each word, worked out at its first use."""

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in range(library.get_piece_size())
                       if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        # A text may be cut before a space, and around line breaks, unless a piece reaches across.
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.scores):
            self.words = lambda text: [text] if text else []
        else:
            self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n").findall

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        n = self[word] = self.count(word)
        return n

    def count(self, word: str) -> int:
        """Tokens that are left of ``word`` when nothing more can be merged."""
        size, score = len(word), self.scores.get
        after = list(range(1, size + 1))  # where the token that starts here ends; 0 if none starts here
        before = list(range(-1, size))  # where the token before it starts
        pairs = []  # neighbours that spell a piece: score, start and end, the next to merge on top

        def pair(start: int, end: int) -> None:
            own = score(word[start:end])
            if own is not None:
                heappush(pairs, (-own, start, end))

        for start in range(size - 1):
            pair(start, start + 2)
        while pairs:
            _, start, end = heappop(pairs)
            middle = after[start]
            if not middle or middle >= end or after[middle] != end:
                continue  # one of the two has been merged with another token
            after[start], after[middle] = end, 0
            before[end] = start
            if end < size:
                pair(start, after[end])
            if start:
                pair(before[start], end)
        return sum(1 if end - start > 1 or word[start] in self.scores else len(word[start].encode())
                   for start, end in enumerate(after) if end)

    def text(self, text: str | None) -> int:
        """Tokens of a whole text, which is read as if a space stood before it."""
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE)))) if text else 0


@lru_cache(1)
def word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with ``count_col``: tokens of the text under the pieces and merge order of a vocabulary file.

    NULL and empty texts have none.  A column already named ``count_col`` is replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("long")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_counts(model.value)
        for part in small(texts):
            yield pa.array([known.text(text) for text in part], pa.int64())

    return docs.withColumn(count_col, counted(F.col(text_col)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, path).select("doc_id", "n_tokens")
