"""File sources: JSON-lines folders with an inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _distinct_names(dtype: T.DataType) -> T.DataType:
    """Rename struct fields whose names differ from a sibling's only by case.

    JSON member names are case-sensitive, but Spark column names are not by
    default.  The lower-case spelling keeps its name; others get a number, as
    in ``City_2``.  Nested structs and arrays are treated too.
    """
    if isinstance(dtype, T.StructType):
        names, taken = {}, {f.name.lower() for f in dtype.fields}
        seen: set[str] = set()
        for name in sorted((f.name for f in dtype.fields), reverse=True):
            new, n = name, 2
            while new.lower() in seen or (new != name and new.lower() in taken):
                new, n = f"{name}_{n}", n + 1
            names[name] = new
            seen.add(new.lower())
        return T.StructType([T.StructField(names[f.name], _distinct_names(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_distinct_names(dtype.elementType), dtype.containsNull)
    return dtype


def json_scan(spark: SparkSession, path: str, cache: bool = False, sampling_ratio: float = 1.0) -> DataFrame:
    """Read JSON-lines files with a schema inferred from the data.

    Every member is kept: of two that differ only in case, such as ``city`` and
    ``City``, the second becomes ``City_2``.  A line that holds an array gives
    one row for each element, and blank lines give none.  On large folders pass
    ``sampling_ratio`` below 1 to infer the schema from a sample.
    """
    key = "spark.sql.caseSensitive"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        exact = spark.read.option("samplingRatio", str(sampling_ratio)).json(path).schema
    finally:
        spark.conf.set(key, previous)
    named = _distinct_names(exact)
    if named == exact:
        df = spark.read.schema(exact).json(path)
    else:
        # Members are matched by exact name, then renamed by position.
        one = F.array(F.from_json("value", exact))
        elements = F.when(F.ltrim("value").startswith("["), F.from_json("value", T.ArrayType(exact)))
        rows = F.coalesce(elements, one).cast(T.ArrayType(named))
        lines = spark.read.text(path).where(F.trim("value") != "")
        df = lines.select(F.explode(rows).alias("row")).select("row.*")
    return df.cache() if cache else df


def number_by_position(df: DataFrame, column: str = "line_no") -> DataFrame:
    """Add a 1-based position in read order to a freshly scanned single file.

    The scan's tasks read consecutive byte ranges of the file in partition
    order, so the position is the partition's offset (from per-partition
    counts, one small row per partition) plus the row's index inside its
    partition.  No global sort and no single-task window over the rows.
    """
    tagged = df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(column, F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1)
            .drop("_pid", "_mid", "_first", "_offset"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file (UTF-8) as (line_no, line), lines numbered from 1 in file order."""
    text = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return number_by_position(text, "line_no").select("line_no", "line")


def read_coordinate_csv(spark: SparkSession, path: str) -> DataFrame:
    """A user's comma-separated coordinate table with a header, types inferred.

    Returns the file's columns plus ``file_path`` and ``row_index`` (the
    0-based row position), the layout the geocoding jobs number rows from.
    """
    csv = spark.read.csv(path, header=True, inferSchema=True)
    numbered = number_by_position(csv, "_pos")
    return numbered.select(*csv.columns, F.lit(path).alias("file_path"), (F.col("_pos") - 1).alias("row_index"))
