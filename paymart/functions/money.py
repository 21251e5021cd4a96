"""Currency conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_rate(code: Column, rate: Column, base: str) -> Column:
    """1 for the base currency itself, otherwise the quoted rate."""
    return F.when(code == F.lit(base), F.lit(1.0)).otherwise(rate)


def converted_amount(amount: Column, rate: Column) -> Column:
    """Signed, unscaled amount times rate; NULL stays NULL."""
    return amount.cast("double") * rate
