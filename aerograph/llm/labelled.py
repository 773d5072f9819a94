"""Samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SAMPLE_ROWS = 12_000


def bounded_sample(rows: DataFrame, key: str, size: int = SAMPLE_ROWS) -> DataFrame:
    """About ``size`` rows at most, the same at every run: those whose key has a low hash.  All of a smaller table."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row, from the checksum of its key as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), F.lit(folds))
