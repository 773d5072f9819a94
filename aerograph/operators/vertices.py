"""Keyed node tables (distinct by key).

A repeated key is resolved by ``mode``:

* ``upsert`` (default): the latest message wins - greatest ``arrival_ts``,
  then ``seq``, then array position for readings;
* ``append``: every row is its own node (how repeated keys multiply links);
* ``error``: keys seen twice are reported by :func:`key_conflicts` instead.

Rows with a NULL key part identify nothing and never become nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerograph.functions.latest import latest_per_key


@dataclass(frozen=True)
class NodeSpec:
    """A node label: its key columns, property columns, ordering and output columns."""

    label: str
    keys: tuple[str, ...]
    values: tuple[str, ...]
    order: tuple[str, ...]
    columns: tuple[str, ...]


# Keys as the graph store declares them: same-named cities of different
# countries collide, and stations of one city share measurement keys.
AQ_CITY = NodeSpec("AQCityInfo", ("city",), ("country", "location"),
                   ("arrival_ts", "seq"), ("city", "country", "location"))
MEASUREMENT = NodeSpec("Measurement", ("parameter", "city", "lastUpdated"), ("value", "unit"),
                       ("arrival_ts", "seq", "pos"), ("city", "lastUpdated", "parameter", "value", "unit"))
CITY = NodeSpec("City", ("city",), ("country", "population", "latitude", "longitude", "iso2"),
                ("arrival_ts", "seq"), ("city", "country", "population", "latitude", "longitude", "iso2"))

# Qualified keys keep same-named cities and co-located stations apart.
QUALIFIED_AQ_CITY = NodeSpec("AQCityInfo", ("country", "city"), ("location",),
                             ("arrival_ts", "seq"), ("country", "city", "location"))
QUALIFIED_MEASUREMENT = NodeSpec(
    "Measurement", ("country", "city", "location", "parameter", "lastUpdated"), ("value", "unit"),
    ("arrival_ts", "seq", "pos"),
    ("country", "city", "location", "parameter", "lastUpdated", "value", "unit"))
QUALIFIED_CITY = NodeSpec("City", ("iso2", "city"), ("country", "population", "latitude", "longitude"),
                          ("arrival_ts", "seq"), ("iso2", "city", "country", "population", "latitude", "longitude"))


def with_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key parts are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rows.where(cond)


def vertices(rows: DataFrame, spec: NodeSpec, mode: str = "upsert") -> DataFrame:
    """Node table of ``rows`` under ``spec``'s keys."""
    keyed = with_keys(rows, spec.keys)
    if mode == "append":
        return keyed.select(*spec.columns)
    if mode == "upsert":
        return latest_per_key(keyed, spec.keys, spec.values, spec.order).select(*spec.columns)
    if mode == "error":
        if not key_conflicts(rows, spec).isEmpty():
            raise ValueError(f"{spec.label}: some keys arrive more than once; see key_conflicts()")
        return keyed.select(*spec.columns)
    raise ValueError(f"unknown node write mode: {mode}")


def key_conflicts(rows: DataFrame, spec: NodeSpec) -> DataFrame:
    """Keys that arrive more than once: row count and distinct property sets.

    This is what an error-on-repeat write refuses.  ``n_variants`` counts
    distinct non-key property tuples (NULL equal to NULL), so a pure
    redelivery gives 1.  Distinct counting is planned as a two-step
    aggregation (per key and variant first), so a hot key does not gather in
    one task.
    """
    keyed = with_keys(rows, spec.keys)
    per_variant = keyed.groupBy(*spec.keys, *spec.values).agg(F.count(F.lit(1)).alias("_n"))
    return (per_variant.groupBy(*spec.keys)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(spec.label).alias("label"),
                    F.to_json(F.array(*[F.col(k).cast("string") for k in spec.keys])).alias("key_text"),
                    "n_rows", "n_variants"))
