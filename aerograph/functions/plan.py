"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Keep ``df``'s columns as computed values for the operators above.

    Catalyst pushes a filter below the projection that computes the columns
    it tests, substituting the column by its defining expression; for an
    expensive expression (JSON parsing, a quote-aware split) every pushed
    predicate would evaluate it again.  A one-element generator is opaque to
    that rewrite, so each expression runs once per row.
    """
    return df.select(F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_row")).select("_row.*")
