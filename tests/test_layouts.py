"""Stored layouts: day partitions, sender buckets and empty clones."""

import os

from pyspark.sql import functions as F

from conftest import folder
from paymart import queries
from paymart.session import new_workspace
from paymart.sources import inputs, tables
from paymart.specs import TRANSACTIONS


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_clone_empty_table_keeps_columns_and_partition_last(spark):
    rows = queries.clone_empty_table(spark, folder("odd")).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in rows] == [
        (f.name, f.dataType.simpleString()) for f in TRANSACTIONS.stored_schema.fields
    ]
    assert rows[-1].column_name == "transaction_date"
    assert {r.n_rows for r in rows} == {0}


def test_day_partitions_one_directory_per_day(spark):
    where = folder("odd")
    root = new_workspace(spark, "layout-days")
    path = tables.write_table(inputs.payments(spark, where), root, TRANSACTIONS)
    days = {d for d in os.listdir(_local(path)) if d.startswith("transaction_date=")}
    expected = {r[0] for r in inputs.payments(spark, where).select(F.col("transaction_dt").cast("date")).distinct().collect()}
    assert len(days) == len(expected)
    one = tables.read_table(spark, root, TRANSACTIONS, days=("2022-10-12", "2022-10-12"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_date" in plan
    assert one.count() == inputs.payments(spark, where).where(F.col("transaction_dt").cast("date") == "2022-10-12").count()


def test_sender_buckets_hold_whole_accounts_sorted(spark):
    where = folder("odd")
    path = new_workspace(spark, "layout-buckets")
    tables.write_clustered(inputs.payments(spark, where), path, TRANSACTIONS.cluster_by, TRANSACTIONS.sort_by, 16)
    rows = spark.read.parquet(path).select("bucket", "account_number_from", F.col("_metadata.file_path").alias("file"))
    per_account = rows.groupBy("account_number_from").agg(F.count_distinct("bucket").alias("n"))
    assert per_account.where("n > 1").count() == 0
    assert rows.select("bucket").distinct().count() <= 16
    files = {}
    for r in rows.groupBy("bucket", "file").agg(F.min("account_number_from").alias("a"), F.max("account_number_from").alias("b")).collect():
        files.setdefault(r.bucket, []).append((r.file, r.a or 0, r.b or 0))
    for parts in files.values():
        parts.sort()
        assert all(x[2] <= y[1] for x, y in zip(parts, parts[1:], strict=False))
    back = queries.clustered_write(spark, where)
    assert back.count() == inputs.payments(spark, where).count()
