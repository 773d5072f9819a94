"""Keyed "latest wins" reduction.

``max_by`` over an ordering struct is a declarative aggregate, so Spark
combines it map-side before the shuffle: a hot key (one city holding a large
share of all messages) is reduced inside each task and never lands whole in
one task.  ``row_number`` over a window would sort every row of a key in a
single task instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[str | Column]) -> DataFrame:
    """One row per key; value columns from the row with the greatest ``order``."""
    winner = F.max_by(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_winner.{v}").alias(v) for v in values])
