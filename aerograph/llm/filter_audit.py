"""How the filters of a corpus interact: what each one removes under every order of applying them.

Which filters a document fails settles what happens to it under all orders.  So
each such mask maps to one wide integer, in which every (order, step) has a
64-bit field holding 1 where that step removes the document.  Adding these
integers up counts all outcomes at once; a field would need 2**64 documents to
overflow into the next one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import Window

SUMS = "part string, everyone binary, good binary, toxic binary"
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


@lru_cache(4)
def packed_outcomes(filters: int) -> list[int]:
    """For each mask of failed filters, the integer of its outcomes; the field after the last step counts documents."""
    orders = list(permutations(range(filters)))
    packed = []
    for mask in range(1 << filters):
        fields = np.zeros(len(orders) * filters + 1, "<u8")
        fields[-1] = 1
        for i, order in enumerate(orders):
            failed = [step for step, f in enumerate(order) if mask >> f & 1]
            if failed:
                fields[i * filters + failed[0]] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def unpacked(total: int, filters: int) -> tuple[np.ndarray, int]:
    """Removed documents by order and step, and the number of all documents."""
    orders = factorial(filters)
    fields = np.frombuffer(total.to_bytes(8 * (orders * filters + 1), "little"), "<u8").astype(np.int64)
    return fields[:-1].reshape(orders, filters), int(fields[-1])


def audit_filters(rows: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every filter removes in every order of ``filters``, per part of a corpus.

    ``rows`` holds groups of like documents: ``part`` (NULL counts as an empty
    string), ``failed`` (bit i is set if they fail filter i), ``good`` and ``toxic``
    (NULL: not so labelled) and their number ``n``.  One row per part, order and
    step, zeros included; without rows there is no part and no result.

    ``kept`` and ``removed`` tell what happens at the step, ``redundant`` what
    fails its filter but was removed before, ``unique_fails`` what fails no other
    filter, ``good_lost`` and ``toxic_lost`` how many of the removed have that
    label, and ``shapley`` the filter's removals summed over all orders.
    """
    filters, k = list(filters), len(filters)
    orders = list(permutations(range(k)))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcome, sums = packed_outcomes(k), {}
        for batch in batches:
            for part, failed, good, toxic, n in zip(*(batch[c].to_pylist() for c in ("part", "failed", "good", "toxic", "n"))):
                total = sums.setdefault(part, [0, 0, 0])
                counted = n * outcome[failed]
                total[0] += counted
                if good:
                    total[1] += counted
                if toxic:
                    total[2] += counted
            if len(sums) >= 1000:
                yield packed(sums)
                sums = {}
        yield packed(sums)

    def packed(sums: dict[str, list[int]]) -> pa.RecordBatch:
        size = 8 * (len(orders) * k + 1)
        columns = [[total[i].to_bytes(size, "little") for total in sums.values()] for i in range(3)]
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *[pa.array(c, pa.binary()) for c in columns]],
                                          ["part", "everyone", "good", "toxic"])

    def steps(part: str, totals: list[int]) -> pa.RecordBatch:
        (removed, documents), (good, _), (toxic, _) = (unpacked(total, k) for total in totals)
        order = np.array(orders)
        fails, unique, shapley = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64)
        fails[order[:, 0]], unique[order[:, -1]] = removed[:, 0], removed[:, -1]
        np.add.at(shapley, order, removed)
        columns = [documents - removed.cumsum(axis=1), removed, fails[order] - removed, unique[order], good, toxic, shapley[order]]
        names = ["".join(filters[f] for f in one) for one in orders]
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * removed.size), pa.array(np.repeat(names, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))),
             *[pa.array(c.ravel()) for c in columns]], [field.split()[0] for field in AUDIT.split(", ")])

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals = None, [0, 0, 0]
        for batch in batches:
            for part, *sums in zip(*(column.to_pylist() for column in batch.columns)):
                if part != now:
                    if now is not None:
                        yield steps(now, totals)
                    now, totals = part, [0, 0, 0]
                totals = [total + int.from_bytes(s, "little") for total, s in zip(totals, sums)]
        if now is not None:
            yield steps(now, totals)

    rows = rows.select(F.coalesce("part", F.lit("")).alias("part"), "failed", "good", "toxic", "n")
    return (rows.mapInArrow(summed, SUMS).repartition("part").sortWithinPartitions("part").mapInArrow(audited, AUDIT))


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repetitive, loud or holds symbols (filters A to D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [F.size(words) < 100, 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            100 * capitals > 10 * F.length(text), text.rlike(r"[#$%&*|]")]


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Groups of like documents for ``audit_filters``: the filters A to D, and E for copies of another text.

    The copy with the smallest ``doc_id`` passes E; where rows repeat that id too,
    one of them passes, and a row without an id counts as the last.  A NULL text is
    an empty one.  Equal texts are counted before they meet in one task, so a text
    of very many copies is no burden.  An id with several labels has each of them.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(text))), F.lit(0))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"),
                         F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
             .join(marks, "doc_id", "left").groupBy("digest", "part", "failed", "good", "toxic")
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("first")))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part")) == 1
    originals = first.cast("long")
    split = F.explode(F.array(F.struct(F.col("failed").alias("failed"), F.col("originals").alias("n")),
                              F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - F.col("originals")).alias("n"))))
    return (alike.withColumn("originals", originals).select("part", "good", "toxic", split.alias("group"))
            .select("part", "group.failed", "good", "toxic", "group.n").filter("n > 0"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interaction of five filters on all documents, per language."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(filter_failures(docs, labels), "ABCDE")
