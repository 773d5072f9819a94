"""Arrow text columns as numpy byte arrays, and 64-bit hashing of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_rng = np.random.default_rng(7)
_BYTE_HASH = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_HASH[65:91] = _BYTE_HASH[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Breaks between words of letters: every ASCII byte that is no letter.
NO_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offsets; NULL reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``chunk_bytes`` of text, one row at least."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + chunk_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks_at: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and its row, in text order; A-Z count as a-z.

    Words are what lies between the bytes of ``breaks_at``, by default ASCII white space.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.concatenate([[False], ~breaks_at[data], [False]])
    breaks = np.zeros(n + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts])
    return hashes, np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each row as sorted 64-bit hashes, and the rows' bounds in them.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    words, row = word_hashes(data, offsets)
    per_row = np.bincount(row, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(per_row)])
    factor = [np.uint64(pow(_BASE, 2 * j + 3, 1 << 64)) for j in range(width)]
    full = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for j in range(width):
        full += words[j:j + len(full)] * factor[j]
    full = mix(full)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(full[a:b - width + 1]))
        elif b > a:
            whole = sum((words[a + j:a + j + 1] * factor[j] for j in range(b - a)), np.full(1, b - a, np.uint64))
            sets.append(mix(whole))
        else:
            sets.append(words[:0])
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate([words[:0], *sets]), bounds
