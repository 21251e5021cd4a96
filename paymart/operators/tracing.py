"""Following money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import business_date
from paymart.operators.filters import completed, valid_senders
from paymart.specs import TRANSACTION_COLUMNS

RETURNED = "chargeback"


def traceable(tx: DataFrame) -> DataFrame:
    """Distinct completed payments of a positive amount between two accounts, at a known time."""
    known = "account_number_to > 0 AND amount > 0 AND transaction_dt IS NOT NULL"
    return valid_senders(completed(tx)).where(known).select(*TRANSACTION_COLUMNS).distinct()


def with_chargebacks(payments: DataFrame, tx: DataFrame) -> DataFrame:
    """Add ``charged_back``: the operation has a chargeback in ``tx`` later than the payment.

    Payments without an operation id are kept out of the join, where they would all meet
    in one task.
    """
    returns = tx.where((F.col("status") == RETURNED) & F.col("operation_id").isNotNull())
    returns = returns.groupBy("operation_id").agg(F.max("transaction_dt").alias("returned"))
    named = payments.where("operation_id IS NOT NULL").join(returns, "operation_id", "left")
    named = named.withColumn("charged_back", F.coalesce(F.col("returned") > F.col("transaction_dt"), F.lit(False)))
    unnamed = payments.where("operation_id IS NULL").withColumn("charged_back", F.lit(False))
    return named.select(*payments.columns, "charged_back").unionByName(unnamed)


def passed_on(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Rows of ``sent`` that leave an account at most 24 hours after money of ``received`` came in.

    Both have ``account`` and ``at``; money never leaves at the instant it comes in. Only the
    last receipt before a payment matters, so each account's rows are put in order once and
    no pairs are built. Accounts are cut into days, a receipt counting for its own and the
    next one, which leaves one task at most a day of a busy account.
    """
    day = business_date(F.col("at"))
    receipts = received.select("account", "at").distinct()
    receipts = receipts.select("account", "at", F.explode(F.array(day, F.date_add(day, 1))).alias("day"))
    near = sent.withColumn("day", day).join(receipts.select("account", "day").distinct(), ["account", "day"], "left_semi")
    both = near.withColumn("receipt", F.lit(None).cast("timestamp_ntz")).unionByName(
        receipts.withColumn("receipt", F.col("at")), allowMissingColumns=True
    )
    # Payments stand before receipts of the same instant.
    order = Window.partitionBy("account", "day").orderBy("at", F.col("receipt").isNotNull())
    last = F.last("receipt", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    recent = F.col("at") <= F.col("last_receipt") + F.expr("INTERVAL 24 HOURS")
    return both.withColumn("last_receipt", last).where(F.col("receipt").isNull() & recent).select(*sent.columns)


def trace_chargebacks(tx: DataFrame, work: str) -> DataFrame:
    """Charged-back payments and all that passed their money on, with the steps between.

    A payment passes another one on if its sender received the other at most 24 hours
    earlier, whatever the currency and amount. ``hops`` is 0 for charged-back payments and
    else the smallest number of such steps. Payments of one account at one instant are
    reached together, so the search runs over distinct (sender, receiver, time) and takes
    one pass for each hop. ``work`` is a new folder for the tables between the passes.
    """
    spark = tx.sparkSession
    with_chargebacks(traceable(tx), tx).write.parquet(f"{work}/payments")
    payments = spark.read.parquet(f"{work}/payments")
    legs = payments.select(F.col("account_number_from").alias("account"), F.col("transaction_dt").alias("at"), F.col("account_number_to").alias("receiver"))
    legs.distinct().write.parquet(f"{work}/legs")
    legs = spark.read.parquet(f"{work}/legs")

    money = payments.where("charged_back").select(F.col("account_number_to").alias("account"), F.col("transaction_dt").alias("at"))
    schema = "account bigint, at timestamp_ntz, receiver bigint, hops bigint"
    reached, hops = spark.createDataFrame([], schema), 0
    while not money.isEmpty():
        hops += 1
        left = legs.join(reached.select("account", "at"), ["account", "at"], "left_anti")
        passed_on(left, money).write.parquet(f"{work}/reached/hops={hops}")
        reached = spark.read.schema(schema).parquet(f"{work}/reached")
        money = reached.where(F.col("hops") == hops).select(F.col("receiver").alias("account"), "at")
    first = reached.select(F.col("account").alias("account_number_from"), F.col("at").alias("transaction_dt"), "hops").distinct()
    later = payments.where("NOT charged_back").join(first, ["account_number_from", "transaction_dt"])
    start = payments.where("charged_back").withColumn("hops", F.lit(0).cast("bigint"))
    columns = [*TRANSACTION_COLUMNS, "hops"]
    return start.select(*columns).unionByName(later.select(*columns))
