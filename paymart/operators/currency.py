"""Rate joins and conversion into the base currency."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import effective_rate
from paymart.operators.filters import eligible, on_days, with_business_date
from paymart.specs import BASE_CURRENCY, TRANSACTION_COLUMNS


def join_rates(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Inner equi-join of payments to every rate quoted from their currency that day.

    One output row per matching pair; repeated rows on either side repeat. This is an
    exact-day join, not an as-of join. NULL currency or time matches nothing.
    """
    quotes = rates.select(
        F.col("currency_code").alias("_rate_code"),
        F.col("date_update").alias("_rate_day"),
        "currency_code_with",
        "currency_with_div",
    )
    tx = with_business_date(tx, "_tx_day")
    joined = tx.join(
        quotes,
        (tx["currency_code"] == quotes["_rate_code"]) & (tx["_tx_day"] == quotes["_rate_day"]),
        "inner",
    )
    return joined.select(*TRANSACTION_COLUMNS, "currency_code_with", "currency_with_div")


def base_rate_lookup(
    rates: DataFrame,
    base: str = BASE_CURRENCY,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
) -> DataFrame:
    """(currency_code, transaction_date, rate) triples into the base currency.

    Other currencies take each distinct direct same-day quote into the base; the base
    itself takes rate 1 on days when it quotes anything. No inverse, cross or
    carried-forward rate exists.
    """
    if first is not None or last is not None:
        day = F.col("date_update")
        if first is not None:
            rates = rates.where(day >= F.lit(first))
        if last is not None:
            rates = rates.where(day <= F.lit(last))
    usable = rates.where((F.col("currency_code_with") == F.lit(base)) | (F.col("currency_code") == F.lit(base)))
    return usable.select(
        "currency_code",
        F.col("date_update").alias("transaction_date"),
        effective_rate(F.col("currency_code"), F.col("currency_with_div"), base).alias("rate"),
    ).distinct()


def distinct_eligible(
    tx: DataFrame,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
    day_column: str | None = None,
) -> DataFrame:
    """Distinct completed payments from valid senders with their business day."""
    rows = eligible(tx, first, last, day_column=day_column)
    rows = with_business_date(rows.select(*TRANSACTION_COLUMNS, *([day_column] if day_column else [])))
    return rows.where(F.col("transaction_date").isNotNull()).distinct()


def to_base_currency(
    tx: DataFrame,
    rates: DataFrame,
    base: str = BASE_CURRENCY,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
    day_column: str | None = None,
) -> DataFrame:
    """Each eligible distinct payment with each of its rates into the base currency.

    Payments without a same-day rate are dropped. Two rates for one pair and day give
    two rows, as the warehouse query does.
    """
    lookup = base_rate_lookup(rates, base, first, last)
    rows = distinct_eligible(tx, first, last, day_column)
    return rows.join(lookup, ["currency_code", "transaction_date"], "inner").select(
        *TRANSACTION_COLUMNS, "transaction_date", "rate"
    )


def rows_without_rate(
    tx: DataFrame,
    rates: DataFrame,
    base: str = BASE_CURRENCY,
    day_column: str | None = None,
) -> DataFrame:
    """Eligible distinct payments the conversion drops for lack of a same-day rate."""
    lookup = base_rate_lookup(rates, base).select("currency_code", "transaction_date").distinct()
    rows = distinct_eligible(tx, day_column=day_column)
    return rows.join(
        lookup,
        (rows["currency_code"] == lookup["currency_code"]) & (rows["transaction_date"] == lookup["transaction_date"]),
        "left_anti",
    )


__all__ = [
    "base_rate_lookup",
    "business_date",
    "distinct_eligible",
    "join_rates",
    "on_days",
    "rows_without_rate",
    "to_base_currency",
]
