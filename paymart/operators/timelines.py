"""Accounts and operations over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import business_date
from paymart.operators.filters import completed
from paymart.specs import TRANSACTION_COLUMNS


def account_ledger(tx: DataFrame) -> DataFrame:
    """Per account, currency and day: money sent, received and the balance so far.

    Counts distinct completed payments with a currency, an amount and a time, each in its
    own currency. Numbers that are null, 0 or negative are no accounts; the other side of
    the payment still gets its entry. Days without one give no row.
    """
    known = F.col("currency_code").isNotNull() & F.col("amount").isNotNull() & F.col("transaction_dt").isNotNull()
    amount, none = F.col("amount").cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")
    sides = F.array(
        F.struct(F.col("account_number_from").alias("account_number"), amount.alias("sent"), none.alias("received")),
        F.struct(F.col("account_number_to").alias("account_number"), none.alias("sent"), amount.alias("received")),
    )
    paid = completed(tx).where(known).select(*TRANSACTION_COLUMNS).distinct()
    entries = paid.select("currency_code", business_date(F.col("transaction_dt")).alias("transaction_date"), F.inline(sides))
    keys = ["account_number", "currency_code", "transaction_date"]
    days = entries.where("account_number > 0").groupBy(*keys).agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    # An account has one row a day here, so its window stays small.
    so_far = Window.partitionBy("account_number", "currency_code").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("received") - F.col("sent")).over(so_far)
    return days.select(*keys, *[c.cast("decimal(38,0)").alias(name) for name, c in (("sent", F.col("sent")), ("received", F.col("received")), ("balance", balance))])


def operation_history(tx: DataFrame) -> DataFrame:
    """Each status of each operation with the time it began and the next one began.

    Statuses that begin at the same instant end together, so an operation can have several
    current ones. Rows without an operation id, status or time take no part.
    """
    known = tx.where("operation_id IS NOT NULL AND status IS NOT NULL AND transaction_dt IS NOT NULL")
    instants = known.groupBy("operation_id", "transaction_dt").agg(F.collect_set("status").alias("statuses"))
    later = F.lead("transaction_dt").over(Window.partitionBy("operation_id").orderBy("transaction_dt"))
    return instants.withColumn("valid_to", later).select(
        "operation_id",
        F.explode("statuses").alias("status"),
        F.col("transaction_dt").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
