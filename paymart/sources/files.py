"""Raw lines of CSV files, with file name and 1-based line number.

Staging binds fields by position and keeps the raw text of every rejected line, so
files are read as text, not through a CSV reader that would already have guessed,
trimmed or dropped. :func:`scan_lines` tells where each line stands in its part of a
file. Once the lines of every part are counted, :func:`number_lines` turns that place into
a line number, so a large file is never funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.specs import TableSpec


def line_place() -> Column:
    """Where a line of a text file stands: its file, the start of the part read at once, its row there."""
    return F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def scan_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``(file_name, place, row_id, line)`` for every line of the text files under ``path``.

    The staging jobs take such lines as they are and read each file once.
    """
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        line_place().alias("place"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of the text files under ``path``.

    The files are read twice, for the lines of each part and for the lines themselves; both
    reads plan the same parts.
    """
    raw = scan_lines(spark, path, glob)
    return number_lines(raw, first_lines(raw)).select("file_name", "line_no", "line")


def first_lines(places: DataFrame, name: str = "file_name") -> DataFrame:
    """For each part of a file, the file's name, the part's first row and the number of its first line."""
    parts = places.groupBy("place", F.col(name).alias("part_of")).agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row"))
    earlier = Window.partitionBy("place.path").orderBy("place.block_start").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("first_line", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.lit(1))


def number_lines(raw: DataFrame, parts: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines with a place, given :func:`first_lines` of all of them."""
    number = F.col("first_line") + F.col("row_id") - F.col("first_row")
    return raw.join(parts.drop("n", "part_of"), "place").withColumn("line_no", number.cast("bigint"))


def load_csv(spark: SparkSession, path: str, spec: TableSpec, glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Headered CSV files bound to ``spec`` by position: (good rows, rejects).

    Fields are read as text and converted once with the spec's strict rules, so
    leading zeros, literal ``NA`` and quoted commas survive, and every line is either
    loaded or quarantined with its reason.
    """
    from paymart.operators.validate import split_rejects

    return split_rejects(read_lines(spark, path, glob), spec)


def read_batches(spark: SparkSession, path: str, glob: str = "transactions_batch_*.csv") -> DataFrame:
    """Lines of the numbered batch files under ``path``, in one multi-file scan.

    :func:`paymart.operators.merge.loadable_files` reports missing numbers.
    """
    from paymart.jobs import batch_lines

    return batch_lines(read_lines(spark, path, glob))
