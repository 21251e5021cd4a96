"""Stored tables: typed reads, partitioned and clustered writes, empty clones.

A table lives at ``<root>/<spec.name>`` as Parquet. Transactions are partitioned by
the calendar day of ``transaction_dt`` and the mart by ``date_update``, so day
filters prune directories instead of scanning every file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from paymart.functions import business_date
from paymart.specs import TableSpec

# Replacing single partitions leaves no success marker; replacing the whole folder does.
WHOLE_FOLDER = {"partitionOverwriteMode": "static"}


def table_path(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}"


def read_table(spark: SparkSession, root: str, spec: TableSpec, days=None) -> DataFrame:
    """A stored table with its declared schema; empty if it was never written.

    ``days`` is an optional (first, last) pair filtering the partition column, which
    prunes the scan to those directories. The schema is given, so nothing is inferred
    from file footers.
    """
    schema = spec.stored_schema
    try:
        df = spark.read.schema(schema).parquet(table_path(root, spec))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    if days is not None and spec.partition_by is not None:
        first, last = days
        df = df.where(F.col(spec.partition_by).between(F.lit(first), F.lit(last)))
    # Partition columns come back last; return the table's own column order.
    return df.select(*schema.fieldNames())


def staged_rows(spark: SparkSession, root: str, spec: TableSpec, prior: DataFrame | None = None) -> DataFrame:
    """The table under ``root`` plus rows staged earlier elsewhere.

    ``prior`` is a read-only frame of rows that already count as staged (for example
    an existing warehouse table in another layout). Jobs read through it but only
    ever write under ``root``, so an existing fact table is never copied.
    """
    table = read_table(spark, root, spec)
    if prior is None:
        return table
    earlier = with_partition_column(prior.select(*spec.columns), spec)
    return table.unionByName(earlier.select(*spec.stored_schema.fieldNames()))


def with_partition_column(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the derived partition column (the transaction day) when missing."""
    if spec.partition_by is None or spec.partition_by in df.columns:
        return df
    return df.withColumn(spec.partition_by, business_date(F.col("transaction_dt")))


def write_table(df: DataFrame, root: str, spec: TableSpec, mode: str = "append") -> str:
    """Write rows in table order, partitioned as the spec says.

    Rows are rebalanced by partition value before the write, so each day is written
    by few tasks into few files; adaptive execution splits a busy day over several
    tasks and merges quiet ones, so a hot day never lands in a single task.
    """
    return write_rows(df, table_path(root, spec), spec, mode)


def write_rows(df: DataFrame, path: str, spec: TableSpec, mode: str, laid_out: bool = False, **options: str) -> str:
    """:func:`write_table` to any folder. Rows ``laid_out`` by partition value already are not shuffled."""
    df = with_partition_column(df, spec).select(*spec.stored_schema.fieldNames())
    if spec.partition_by is not None and not laid_out:
        df = df.hint("rebalance", spec.partition_by)
    writer = df.write.mode(mode).options(**options)
    if spec.partition_by is not None:
        writer = writer.partitionBy(spec.partition_by)
    writer.parquet(path)
    return path


def write_clustered(
    df: DataFrame,
    path: str,
    by,
    sort_by,
    buckets: int,
    mode: str = "overwrite",
) -> str:
    """Hash-distribute rows into ``buckets`` folders by ``by``, in the order of ``sort_by``.

    All rows of one key value (NULL included) land in the folder ``bucket=<n>`` of one
    bucket. Tasks take ranges of (bucket, ``sort_by``), so the files of a bucket follow
    each other in order and a key with very many rows spans several tasks and files. A
    path-based layout: for a catalog table use ``bucketBy(...).sortBy(...).saveAsTable``.
    """
    by = [by] if isinstance(by, str) else list(by)
    order = ["bucket", *sort_by]
    laid_out = df.withColumn("bucket", F.pmod(F.hash(*by), F.lit(buckets))).repartitionByRange(*order)
    laid_out.sortWithinPartitions(*order).write.mode(mode).partitionBy("bucket").parquet(path)
    return path


def save_bucketed_table(
    df: DataFrame, table: str, by, sort_by, buckets: int, path: str | None = None
) -> str:
    """Catalog table bucketed by ``by`` and sorted within buckets by ``sort_by``.

    Spark knows that all rows of a key lie in one bucket, so grouping or joining by ``by``,
    alone or with other columns, needs no shuffle. Tasks write ranges of (bucket,
    ``sort_by``): a key with very many rows is written by several of them, into several
    files of its bucket. It is read by one task; with ``spark.sql.sources.bucketing.enabled``
    off, the table is read like any other.
    """
    by = [by] if isinstance(by, str) else list(by)
    order = [F.pmod(F.hash(*by), F.lit(buckets)), *sort_by]  # the bucket that Spark gives a key
    writer = df.repartitionByRange(*order).write.mode("overwrite").bucketBy(buckets, *by).sortBy(*sort_by).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return table


def create_table(spark: SparkSession, name: str, spec: TableSpec, location: str) -> str:
    """Declare a typed catalog table over ``location`` if it does not exist yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.stored_schema.fields)
    partition = f" PARTITIONED BY (`{spec.partition_by}`)" if spec.partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{partition} LOCATION '{location}'")
    return name


def empty_like(spark: SparkSession, source: str, name: str, location: str | None = None) -> str:
    """Drop ``name`` and recreate it empty with the schema and layout of ``source``.

    With ``location`` the table gets a new folder below it, so files that an earlier
    table left there don't show.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    where = f" LOCATION '{location.rstrip("/")}/{uuid.uuid4().hex}'" if location else ""
    spark.sql(f"CREATE TABLE {name} LIKE {source}{where}")
    return name
