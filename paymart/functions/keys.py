"""Merge keys with explicit NULL rules.

Staging keys are nullable. Two policies are offered:

* ``"row"`` (default): key columns compare NULL-safely, and a key holding a NULL also
  includes the amount, so incomplete keys only match identical rows. Replays then add
  nothing.
* ``"sql"``: plain SQL equality. A key holding a NULL matches nothing, so such rows are
  inserted again on every load, as a warehouse ``MERGE`` with ``=`` does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_AMOUNT = "_key_amount"


def has_null_key(key: list[str] | tuple[str, ...], prefix: str = "") -> Column:
    return reduce(lambda a, b: a | b, [F.col(prefix + c).isNull() for c in key])


def with_key_amount(df: DataFrame, key, amount: str = "amount") -> DataFrame:
    """Add the amount as the last key part for rows whose key holds a NULL."""
    return df.withColumn(KEY_AMOUNT, F.when(has_null_key(key), F.col(amount)))


def key_match(left: DataFrame, right: DataFrame, columns) -> Column:
    """NULL-safe equality of the given columns between two frames."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def sql_key_match(left: DataFrame, right: DataFrame, columns) -> Column:
    """Plain SQL equality: a NULL on either side never matches."""
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in columns])
