"""Row filters of the daily mart: valid senders, completed status, business days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import as_date, business_date
from paymart.specs import BASE_CURRENCY, DONE


def valid_senders(tx: DataFrame) -> DataFrame:
    """Senders above 0; 0, negatives and NULL go. The receiver is not checked."""
    return tx.where(F.col("account_number_from") > 0)


def completed(tx: DataFrame, status: str = DONE) -> DataFrame:
    """Status exactly ``status``: case and trailing blanks count."""
    return tx.where(F.col("status") == F.lit(status))


def on_days(
    tx: DataFrame,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
    day_column: str | None = None,
) -> DataFrame:
    """Rows whose business day lies in [first, last].

    With ``day_column`` set to a partition column the filter prunes partitions;
    otherwise it is a range on the timestamp, which Parquet row-group statistics skip.
    """
    if first is None and last is None:
        return tx
    first = as_date(first) if first is not None else None
    last = as_date(last) if last is not None else first
    if day_column is not None:
        # The partition filter prunes directories; the timestamp range below is kept
        # as well so that parts of the input without the partition column still skip
        # row groups by their statistics.
        day = F.col(day_column)
        cond = day.isNotNull()
        if first is not None:
            cond = cond & (day >= F.lit(first))
        if last is not None:
            cond = cond & (day <= F.lit(last))
        tx = tx.where(cond)
    ts = F.col("transaction_dt")
    cond = ts.isNotNull()
    # Zone-less literals from text, so no session or process time zone applies.
    if first is not None:
        cond = cond & (ts >= F.lit(f"{first.isoformat()} 00:00:00").cast("timestamp_ntz"))
    if last is not None and last < _dt.date.max:
        upper = last + _dt.timedelta(days=1)
        cond = cond & (ts < F.lit(f"{upper.isoformat()} 00:00:00").cast("timestamp_ntz"))
    return tx.where(cond)


def eligible(
    tx: DataFrame,
    first: str | _dt.date | None = None,
    last: str | _dt.date | None = None,
    status: str = DONE,
    day_column: str | None = None,
) -> DataFrame:
    """Completed payments from valid senders, optionally limited to business days."""
    return on_days(valid_senders(completed(tx, status)), first, last, day_column)


def base_quotes(rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Rates whose source or target currency is exactly the base code."""
    return rates.where((F.col("currency_code") == F.lit(base)) | (F.col("currency_code_with") == F.lit(base)))


def with_business_date(tx: DataFrame, name: str = "transaction_date") -> DataFrame:
    """Add the calendar day of ``transaction_dt`` unless it is already stored."""
    if name in tx.columns:
        return tx
    return tx.withColumn(name, business_date(F.col("transaction_dt")))
