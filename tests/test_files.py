"""Text-file source, CSV sinks and the per-day export."""

import datetime as dt
import os

from pyspark.sql import functions as F

from paymart.operators.metrics import global_metrics
from paymart.session import new_workspace
from paymart.sources import inputs, sinks
from paymart.sources.files import read_lines
from paymart.specs import RATES
from conftest import folder


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_line_numbers_across_file_splits(spark):
    where = _local(new_workspace(spark, "lines"))
    os.makedirs(where)
    expected = {}
    for name, n in (("transactions_batch_1.csv", 5000), ("transactions_batch_2.csv", 1), ("transactions_batch_10.csv", 37)):
        text = [f"{name}-line-{i}" for i in range(1, n + 1)]
        with open(os.path.join(where, name), "w") as fh:
            fh.write("\n".join(text) + "\n")
        expected.update({(name, i): line for i, line in enumerate(text, start=1)})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_lines(spark, where).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_rate_csv_round_trip(spark):
    rows = [(" 036", "430", dt.date(2022, 10, 1), 0.1 + 0.2), ("4,1", "430", dt.date(2022, 10, 2), -1.5e-7)]
    df = spark.createDataFrame(rows, RATES.file_schema)
    path = new_workspace(spark, "csv")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, RATES.file_schema).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
    header = [line for f in os.listdir(_local(path)) if f.endswith(".csv") for line in open(os.path.join(_local(path), f))][0]
    assert header.strip() == "currency_code,currency_code_with,date_update,currency_with_div"


def test_daily_export_replaces_only_written_days(spark):
    where = folder("sf0.001")
    mart = global_metrics(inputs.payments(spark, where), inputs.rate_history(spark, where))
    path = new_workspace(spark, "export")
    sinks.export_daily(mart, path)
    day = mart.agg(F.min("date_update")).first()[0]
    one_day = mart.where(F.col("date_update") == day).limit(1)
    sinks.export_daily(one_day, path)
    back = sinks.read_daily(spark, path)
    assert back.where(F.col("date_update") == day).count() == 1
    assert back.where(F.col("date_update") != day).count() == mart.where(F.col("date_update") != day).count()
    names = {f for f in os.listdir(_local(path)) if f.endswith(".csv")}
    assert names == {f"global_metrics_{r[0]}.csv" for r in mart.select("date_update").distinct().collect()}
