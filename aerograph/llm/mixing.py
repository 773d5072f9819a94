"""Mixing sources to target weights by a budget that runs down a tree.

The tree has domains, their languages, and the sources of each language.  A
node's token budget goes to its children by weight; what a child cannot fill
goes to its siblings first and leaves the node only when all of them are full.
Each source then gives whole shuffled epochs and a prefix of one more, up to its
budget.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

LEVELS = ["domain", "lang", "source"]
SLICES = 4096  # parts of a shuffled epoch whose sums locate its prefix


@dataclass(frozen=True)
class Targets:
    """Relative weights by level; what is not named weighs 1.

    ``domains`` files each source under a domain; others are under ``other``.
    """
    domains: dict[str, str] = field(default_factory=dict)
    domain: dict[str, float] = field(default_factory=dict)
    lang: dict[str, float] = field(default_factory=dict)
    source: dict[str, float] = field(default_factory=dict)


def share_budget(budget: float, room: dict[str, float], weight: dict[str, float]) -> dict[str, float]:
    """Split ``budget`` by weight; what exceeds a child's room goes to those that have some left."""
    given, left = dict.fromkeys(room, 0.0), min(budget, sum(room.values()))
    open_to = {name for name in room if weight.get(name, 1.0) > 0 and room[name] > 0}
    while left > 1e-6 and open_to:
        total, rest = sum(weight.get(name, 1.0) for name in sorted(open_to)), 0.0
        for name in sorted(open_to):
            given[name] += left * weight.get(name, 1.0) / total
            rest += max(given[name] - room[name], 0.0)
            given[name] = min(given[name], room[name])
        open_to = {name for name in open_to if given[name] < room[name] * (1 - 1e-12)}
        left = rest
    return given


def leaf_budgets(tokens: dict[tuple[str, str, str], int], targets: Targets, budget: float,
                 epochs: int) -> dict[tuple[str, str, str], float]:
    """Token budget of each (domain, language, source) from the tokens it has."""
    weights = [targets.domain, targets.lang, targets.source]

    rooms: dict[tuple, dict[str, float]] = defaultdict(dict)  # what each child of a node can give
    for leaf, n in tokens.items():
        for depth in (2, 1, 0):
            if weights[depth].get(leaf[depth], 1.0) <= 0:  # a weight of 0 leaves no room here nor above
                break
            rooms[leaf[:depth]][leaf[depth]] = rooms[leaf[:depth]].get(leaf[depth], 0.0) + n * epochs

    def spread(prefix: tuple, amount: float) -> dict:
        depth = len(prefix)
        if depth == 3:
            return {prefix: amount}
        shared = share_budget(amount, rooms[prefix], weights[depth])
        return {leaf: n for name, own in shared.items() for leaf, n in spread((*prefix, name), own).items()}

    return spread((), budget)


def mix_sources(docs: DataFrame, targets: Targets, budget_share: float = 1.0, epochs: int = 4, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", tokens: Column | None = None) -> DataFrame:
    """Rows of ``docs`` chosen to meet the targets, with ``mix_epoch`` (from 0) for each time a row is taken.

    The budget is ``budget_share`` of all tokens, at most ``epochs`` times what is
    there.  ``tokens`` counts a row's tokens, by default its words.  A NULL
    language or source is one of its own, named ``(none)``.  Rows without
    tokens cost nothing and come with the part of the epoch they fall into.  An
    epoch's prefix ends with the row that fills the budget.  A row's place in it
    follows from its id, or from its text if it has none; rows alike in that are
    taken together.
    """
    if tokens is None:
        # Words are where white space, or the start, meets something else.
        tokens = F.size(F.filter(F.split(F.coalesce(text_col, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    source = F.coalesce(F.col("source").cast("string"), F.lit("(none)"))
    known = F.create_map(*(F.lit(x) for pair in targets.domains.items() for x in pair)) if targets.domains else None
    domain = F.lit("other") if known is None else F.coalesce(F.try_element_at(known, source), F.lit("other"))
    leaf = F.struct(domain.alias("domain"), F.coalesce(F.col("lang").cast("string"), F.lit("(none)")).alias("lang"),
                    source.alias("source"))
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.sha2(F.coalesce(text_col, F.lit("")), 256)))
    light = docs.select(leaf.alias("leaf"), tokens.cast("long").alias("n"), key.alias("key"))
    sums = light.groupBy("leaf").agg(F.sum("n").alias("n")).collect()  # one row for each source and language
    available = {tuple(r["leaf"]): r["n"] for r in sums}
    budgets = leaf_budgets(available, targets, budget_share * sum(available.values()), epochs)

    # A leaf's last, partial epoch: whole slices of the shuffled order, then a prefix of one slice.
    plan = [(*name, math.floor(budgets.get(name, 0.0) / n + 1e-9) if n else int(name in budgets),
             float(budgets.get(name, 0.0)), n) for name, n in available.items()]
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, "domain string, lang string, source string, whole int, budget double, total long").select(
        F.struct(*LEVELS).alias("leaf"), "whole", (F.col("budget") - F.col("whole") * F.col("total")).alias("rest"))
    order = lambda k: F.xxhash64(k, F.lit(seed))
    part = lambda k: F.pmod(F.shiftrightunsigned(order(k), 40), F.lit(SLICES))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = (light.groupBy("leaf", part(F.col("key")).alias("slice")).agg(F.sum("n").alias("n"))
              .withColumn("before", F.coalesce(before, F.lit(0))).join(F.broadcast(plan), "leaf"))
    last = slices.filter((F.col("before") < F.col("rest") - 1e-6) & (F.col("before") + F.col("n") >= F.col("rest") - 1e-6)).select(
        "leaf", "slice", "before", "rest")
    running = F.sum("n").over(Window.partitionBy("leaf").orderBy(order(F.col("key")), "key").rowsBetween(Window.unboundedPreceding, -1))
    edge = (light.withColumn("slice", part(F.col("key"))).join(F.broadcast(last), ["leaf", "slice"])
            .withColumn("upto", F.col("before") + F.coalesce(running, F.lit(0))).filter(F.col("upto") < F.col("rest") - 1e-6)
            .groupBy("leaf").agg(F.max("slice").alias("last_slice"), F.max(F.struct(order(F.col("key")), "key")).alias("last_row")))
    ends = F.broadcast(plan.join(edge, "leaf", "left"))

    taken = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), key.alias("key"))
    here = F.struct(order(F.col("key")), F.col("key"))
    partial = (part(F.col("key")) < F.col("last_slice")) | ((part(F.col("key")) == F.col("last_slice")) & (here <= F.col("last_row")))
    times = F.col("whole") + F.coalesce(partial, F.lit(False)).cast("int")
    return (taken.join(ends, "leaf").withColumn("times", times).filter("times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
            .select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "mix_epoch"), F.col("epoch").alias("mix_epoch")))


#: Production targets: half of all tokens from the web, more English than other languages.
CORPUS_TARGETS = Targets(
    domains={f"src{i}": ("web" if i < 10 else "books" if i < 15 else "forums") for i in range(20)},
    domain={"web": 5, "books": 3, "forums": 2, "other": 1}, lang={"en": 5, "de": 2, "fr": 2, "es": 1})


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the training mix with their source, language and epoch."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs, CORPUS_TARGETS).select("doc_id", "source", "lang", "mix_epoch")
