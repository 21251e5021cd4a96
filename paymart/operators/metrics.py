"""The daily per-currency mart and its building blocks.

The plan is two levels of partial + final hash aggregation over the converted rows:
per (currency, day, sender) first, then per (currency, day). Partial aggregation
runs before each shuffle, so a sender holding a large share of the rows contributes
one partial row per map task, not all its rows to one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import converted_amount
from paymart.operators.currency import to_base_currency
from paymart.specs import BASE_CURRENCY, METRICS

METRIC_COLUMNS = METRICS.columns


def account_daily(converted: DataFrame) -> DataFrame:
    """Per currency, day and sender: converted sum and count of operation ids."""
    return converted.groupBy("currency_code", "transaction_date", "account_number_from").agg(
        F.sum(converted_amount(F.col("amount"), F.col("rate"))).alias("amount_total"),
        F.count("operation_id").alias("cnt_transactions"),
    )


def currency_daily(accounts: DataFrame) -> DataFrame:
    """Per currency and day: total, summed count, mean count per sender, senders."""
    out = accounts.groupBy("transaction_date", "currency_code").agg(
        F.sum("amount_total").alias("amount_total"),
        F.sum("cnt_transactions").alias("cnt_transactions"),
        F.avg("cnt_transactions").alias("avg_transactions_per_account"),
        # One group per sender, so counting groups counts distinct senders exactly.
        F.count(F.lit(1)).alias("cnt_accounts_make_transactions"),
    )
    return out.select(
        F.col("transaction_date").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        "amount_total",
        "cnt_transactions",
        "avg_transactions_per_account",
        "cnt_accounts_make_transactions",
    )


def global_metrics(
    tx: DataFrame,
    rates: DataFrame,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
    base: str = BASE_CURRENCY,
    day_column: str | None = None,
) -> DataFrame:
    """The mart: one row per business day and currency with surviving payments.

    ``day_column`` names a stored day partition column of ``tx``; filtering on it
    prunes partitions instead of scanning every day.
    """
    converted = to_base_currency(tx, rates, base, first, last, day_column)
    return currency_daily(account_daily(converted))


def range_metrics(
    tx: DataFrame,
    rates: DataFrame,
    first: str | _dt.date,
    last: str | _dt.date,
    base: str = BASE_CURRENCY,
    day_column: str | None = None,
) -> DataFrame:
    """Per currency over a date range; senders are counted once across the range."""
    converted = to_base_currency(tx, rates, base, first, last, day_column)
    per_sender = converted.groupBy("currency_code", "account_number_from").agg(
        F.sum(converted_amount(F.col("amount"), F.col("rate"))).alias("s"),
        F.count("operation_id").alias("c"),
    )
    return per_sender.groupBy("currency_code").agg(
        F.sum("s").alias("amount_total"),
        F.sum("c").alias("cnt_transactions"),
        F.avg("c").alias("avg_transactions_per_account"),
        F.count(F.lit(1)).alias("cnt_accounts"),
    ).withColumnRenamed("currency_code", "currency_from")


def turnover_breakdown(tx: DataFrame, rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Turnover of each day by country and transaction type, with subtotals.

    ``level`` says what a row is split by: ``day``, ``country``, ``type`` or
    ``country_type``. Columns it isn't split by are NULL; where it is, NULL is a group.
    Payments are summed up by sender first, so the levels are made from few rows.
    """
    split = ["transaction_date", "country", "transaction_type"]
    per_sender = to_base_currency(tx, rates, base).groupBy(*split, "account_number_from").agg(
        F.sum(converted_amount(F.col("amount"), F.col("rate"))).alias("s"), F.count("operation_id").alias("c")
    )
    day, country, kind = map(F.col, split)
    levels = per_sender.groupingSets([[day], [day, country], [day, kind], [day, country, kind]], day, country, kind).agg(
        F.grouping("country").alias("all_countries"),
        F.grouping("transaction_type").alias("all_types"),
        F.sum("s").alias("amount_total"),
        F.sum("c").alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts"),
    )
    by_country, by_type = F.col("all_countries") == 0, F.col("all_types") == 0
    level = F.when(by_country & by_type, "country_type").when(by_country, "country").when(by_type, "type").otherwise("day")
    return levels.select(
        day.alias("date_update"), level.alias("level"), "country", "transaction_type", "amount_total", "cnt_transactions", "cnt_accounts"
    )
