"""Physical plans: pruned day partitions, a broadcast rate lookup, no Python in the hot path."""

from paymart import jobs
from paymart.operators.metrics import global_metrics
from paymart.operators.preview import preview_lines
from paymart.session import new_workspace
from paymart.sources import inputs
from paymart.sources.tables import read_table
from paymart.specs import RATES, TRANSACTIONS
from conftest import folder


def plan_of(df):
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_mart_for_a_day_prunes_partitions_and_broadcasts_rates(spark):
    where = folder("sf0.001")
    root = new_workspace(spark, "plans")
    jobs.seed(spark, root, TRANSACTIONS, inputs.payments(spark, where))
    jobs.seed(spark, root, RATES, inputs.rate_history(spark, where))
    tx = read_table(spark, root, TRANSACTIONS)
    mart = global_metrics(tx, read_table(spark, root, RATES), "2022-10-10", "2022-10-10", day_column="transaction_date")
    mart.collect()
    plan = plan_of(mart)
    assert "PartitionFilters: [isnotnull(transaction_date" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_fact_scan_pushes_filters_and_prunes_columns(spark):
    where = folder("sf0.001")
    mart = global_metrics(inputs.payments(spark, where), inputs.rate_history(spark, where))
    plan = plan_of(mart)
    assert "PushedFilters: [IsNotNull(status), IsNotNull(account_number_from)" in plan
    assert "EqualTo(status,done)" in plan and "GreaterThan(account_number_from,0)" in plan


def test_preview_limits_before_the_shuffle(spark):
    lines = inputs.payment_files(spark, folder("sf0.001"))
    plan = plan_of(preview_lines(lines, 5))
    assert "WindowGroupLimit" in plan


def test_prior_rows_are_read_with_a_pushed_time_range(spark):
    from paymart.sources.tables import staged_rows

    where = folder("sf0.001")
    root = new_workspace(spark, "plans-prior")
    tx = staged_rows(spark, root, TRANSACTIONS, inputs.payments(spark, where))
    mart = global_metrics(tx, inputs.rate_history(spark, where), "2022-10-24", "2022-10-24", day_column="transaction_date")
    plan = plan_of(mart)
    assert "GreaterThanOrEqual(transaction_dt,2022-10-24T00:00)" in plan
    assert "LessThan(transaction_dt,2022-10-25T00:00)" in plan
