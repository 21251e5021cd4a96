"""Rates staged after their payments reach the live mart."""

import datetime as dt

from pyspark.sql import functions as F

from paymart import jobs
from paymart.session import new_workspace
from paymart.sources.tables import write_table
from paymart.specs import RATES, TRANSACTIONS
from paymart.streaming import staging

HEADER = ",".join(TRANSACTIONS.file_order)
PAYMENT = {"operation_id": "a", "account_number_from": "1", "account_number_to": "2", "currency_code": "410", "country": "x",
           "status": "done", "transaction_type": "t", "amount": "5", "transaction_dt": "2022-10-01 10:00:00"}


def rate(spark, value):
    row = spark.createDataFrame([("410", "430", value, dt.date(2022, 10, 1))], "a string, b string, c double, d date")
    return row.select(F.col("a").alias("currency_code"), F.col("b").alias("currency_code_with"),
                      F.col("c").alias("currency_with_div"), F.col("d").alias("date_update"))


def test_rate_after_its_payments(spark):
    root = new_workspace(spark, "late-rate")
    landing = f"{root}/landing"
    text = spark.createDataFrame([(HEADER,), (",".join(PAYMENT[c] for c in TRANSACTIONS.file_order),)], "line string")
    text.coalesce(1).write.text(f"{root}/made")
    from paymart.sources.moves import data_files, move

    [(_, name)] = data_files(spark, f"{root}/made")
    move(spark, f"{root}/made/{name}", f"{landing}/transactions_batch_3.csv")
    staging.stage_incremental(spark, landing, root, f"{root}/checkpoint").awaitTermination()
    assert staging.live_mart(spark, root).count() == 0
    assert staging.file_progress(spark, root).first().inserted_rows == 1
    write_table(rate(spark, 2.0), root, RATES)
    staging.follow_rates(spark, root)
    staging.follow_rates(spark, root)
    assert [(r.date_update, r.amount_total) for r in staging.live_mart(spark, root).collect()] == [(dt.date(2022, 10, 1), 10.0)]
    assert [r.amount_total for r in staging.account_totals(spark, root).collect()] == [10.0]
    assert jobs.read_rejects(spark, root, TRANSACTIONS).count() == 0
