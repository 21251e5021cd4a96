"""Repeatable previews of input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows; ordered when ``order_by`` is given, so reruns agree."""
    if order_by:
        df = df.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return df.limit(n)


def preview_lines(lines: DataFrame, n: int = 5, header_lines: int = 1) -> DataFrame:
    """First ``n`` data lines of every file, by line number.

    ``row_number() <= n`` over a per-file window is planned with a partial group
    limit before the shuffle, so each map task sends at most ``n`` lines per file and
    a large file never travels whole to one task.
    """
    data = lines.where(F.col("line_no") > header_lines)
    w = Window.partitionBy("file_name").orderBy("line_no")
    ranked = data.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= n).select("file_name", "line_no", "line")
