"""Fill-in-the-middle samples: a text cut in three, its middle moved to the end.

Cuts fall between whole units (characters or words) of the UTF-8 text.  The byte
offsets at which units end are kept as a set of containers, one per 65,536 bytes,
each in its smallest form: a sorted array, a bitmap or runs.  With the number of
offsets up to each container, the end of the k-th unit is found by a search among
the containers and a selection within one.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from aerograph.llm.arrays import text_of

CONTAINER = 1 << 16
MARKS = ("<P>", "<S>", "<M>")  # open the prefix, the suffix and the middle
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Runs:
    """Offsets as runs of neighbours."""

    def __init__(self, edges: np.ndarray):
        self.starts = edges[::2]
        self.upto = np.cumsum(edges[1::2] - self.starts)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.upto, k, "right"))
        return int(self.starts[run]) + k - (int(self.upto[run - 1]) if run else 0)


class SortedArray:
    """Offsets as sorted 16-bit numbers."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bitmap:
    """Offsets as one bit each, with the number of bits up to each 64-bit word."""

    def __init__(self, flags: np.ndarray):
        self.words = np.packbits(np.pad(flags, (0, -len(flags) % 64)), bitorder="little").view("<u8")
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.upto, k, "right"))
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - (int(self.upto[word - 1]) if word else 0)])


def container(flags: np.ndarray) -> Runs | SortedArray | Bitmap:
    """The set bits of ``flags`` in the form that takes the fewest bytes."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    size = int(np.count_nonzero(flags))
    if 2 * len(edges) <= min(2 * size, CONTAINER // 8):
        return Runs(edges)
    return SortedArray(np.flatnonzero(flags)) if 2 * size <= CONTAINER // 8 else Bitmap(flags)


class BoundarySet:
    """Where the units of a text end, as byte offsets."""

    def __init__(self, last_bytes: np.ndarray):
        """``last_bytes`` tells of every byte whether a unit ends with it."""
        parts = [last_bytes[i:i + CONTAINER] for i in range(0, len(last_bytes), CONTAINER)]
        self.containers = [container(part) for part in parts]
        self.upto = np.cumsum([np.count_nonzero(part) for part in parts], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def end_of(self, k: int) -> int:
        """Number of bytes up to the end of the first ``k`` units."""
        if not k:
            return 0
        i = int(np.searchsorted(self.upto, k, "left"))
        return i * CONTAINER + self.containers[i].select(k - 1 - (int(self.upto[i - 1]) if i else 0)) + 1


def unit_ends(data: np.ndarray, unit: str) -> np.ndarray:
    """Whether a unit ends with each byte of one UTF-8 text."""
    if unit == "character":
        last = (data & 0xC0) != 0x80  # where one starts, the one before has ended
    elif unit == "word":
        last = _SPACE[data]
    else:
        raise ValueError(f"unit must be 'character' or 'word', not {unit!r}")
    ends = np.append(last[1:], True)
    return ends if unit == "character" else ends & ~last


def cut_offsets(texts: Column, first: Column, second: Column, unit: str) -> Column:
    """Struct of ``n`` units and the byte offsets of the cuts after ``first`` and ``second`` modulo ``n + 1`` units."""
    @F.arrow_udf("n long, low long, high long")
    def cuts(text: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        data, offsets = text_of(text)
        found = np.zeros((3, len(text)), np.int64)
        draws = zip(a.to_pylist(), b.to_pylist())
        for i, (start, end, draw) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), draws)):
            if start < end:
                units = BoundarySet(unit_ends(data[start:end], unit))
                n = len(units)
                low, high = sorted(x % (n + 1) for x in draw)
                found[:, i] = n, units.end_of(low), units.end_of(high)
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "low", "high"])

    return cuts(texts, first, second)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "character",
                   seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with each text rearranged so that a model learns to fill in its middle.

    Adds ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``;
    columns already so named are replaced.  ``psm`` puts prefix, suffix, middle in this
    order, ``spm`` suffix, prefix, middle, each opened by its mark.  ``plain``
    leaves the text as it is and has NULL lengths: chosen for ``plain_percent`` of
    all texts, for empty ones and for those that hold a mark already.

    All choices follow from ``seed`` and the row's id, so a repeated run and
    repeated rows get the same cuts.  A NULL id counts as an empty one, a NULL
    text as an empty one.
    """
    added = ["n_units", "form", "prefix_chars", "middle_chars", "output"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"), digest.alias("digest"))
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = rows.withColumn("cut", cut_offsets(F.col("text"), draw[0], draw[1], unit))

    def piece(start: Column, end: Column) -> Column:
        return F.substring(F.col("text").cast("binary"), start + 1, end - start).cast("string")

    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    marked = F.col("text").rlike("|".join(map(re.escape, marks)))
    form = (F.when((F.col("text") == "") | marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = rows.select("row", "text", F.col("cut.n").alias("n_units"), form.alias("form"),
                       piece(F.lit(0), low).alias("prefix"), piece(low, high).alias("middle"),
                       piece(high, F.octet_length("text")).alias("suffix"))
    prefix, suffix, middle = (F.concat(F.lit(mark), name) for mark, name in zip(marks, ("prefix", "suffix", "middle")))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle)))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in added]
    return rows.select(*kept, "n_units", "form", *[F.when(F.col("form") != "plain", F.length(name)).cast("long").alias(
        f"{name}_chars") for name in ("prefix", "middle")], output.alias("output"))


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its output and form."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))


def rearranged_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cut lengths and digests of every document's fill-in-the-middle sample and of the text restored from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    samples = fill_in_middle(docs)
    return samples.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
