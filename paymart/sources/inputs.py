"""Typed readers for the input tables of one data folder.

Every table is read with an explicit schema, never inferred, so a column that is
missing or of another type fails at the scan instead of later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paymart.specs import LINES_SCHEMA, METRICS, RATES, TRANSACTIONS

INPUT_SCHEMAS = {
    "payments": TRANSACTIONS.schema,
    "payment_files": LINES_SCHEMA,
    "rate_history": RATES.schema,
    "rate_lines": LINES_SCHEMA,
    "daily_metrics": METRICS.schema,
}


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder``, stored as ``<folder>/<name>.parquet``."""
    schema = _nullable(INPUT_SCHEMAS[name])
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "payments")


def payment_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "payment_files")


def rate_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rate_history")


def rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rate_lines")


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "daily_metrics")
