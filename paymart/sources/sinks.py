"""CSV sinks: cleaned rows back to text, and one mart file per business day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.sources.moves import data_files, move
from paymart.specs import METRICS

# Text written exactly as held: no trimming of leading or trailing blanks.
_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    # A quote inside a value is doubled.
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Headered CSV, no index column, values written exactly (quotes where needed)."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV read back with an explicit schema, fields by position."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def daily_file_name(day) -> F.Column:
    return F.concat(F.lit("global_metrics_"), F.date_format(day, "yyyy-MM-dd"), F.lit(".csv"))


def export_daily(metrics: DataFrame, path: str) -> str:
    """One headered CSV per business day, replacing only the days written.

    The mart's six columns are written in table order to files named
    ``global_metrics_<yyyy-MM-dd>.csv``. Each day's rows are gathered into one task (a day
    holds one row per currency, a small bounded set) and the finished file is renamed into
    place, so a reader sees a day's old file or its new one.
    """
    spark = metrics.sparkSession
    scratch = f"{path.rstrip('/')}/_export-{uuid.uuid4().hex}"
    out = metrics.select(*METRICS.columns).withColumn("file_name", daily_file_name(F.col("date_update")))
    out.repartition("file_name").write.options(**_WRITE_OPTIONS).partitionBy("file_name").csv(scratch)
    for below, name in data_files(spark, scratch):
        move(spark, f"{scratch}/{below}/{name}", f"{path.rstrip('/')}/{below.removeprefix('file_name=')}")
    return path


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    """All exported mart rows with the name of the file they came from."""
    reader = spark.read.schema(METRICS.schema).options(**_WRITE_OPTIONS).option("mode", "FAILFAST")
    days = reader.option("pathGlobFilter", "global_metrics_*.csv").csv(path)
    return days.select(F.col("_metadata.file_name").alias("file_name"), *METRICS.columns)
