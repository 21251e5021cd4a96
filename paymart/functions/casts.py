"""Strict text-to-type conversions.

Spark's casts are lenient in ways a loader must not be: they trim blanks, accept a
leading '+', read '2022' as a date and 'NaN' as a double. Each function here first
checks the exact written form with a regular expression, then casts, so the result
is NULL exactly when the text is not a value of the declared type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Written forms accepted for each declared type.
INTEGER_FORM = r"^-?[0-9]+\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_FORM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NON_FINITE_FORM = r"^(NaN|[+-]?Infinity)\z"


def strict_long(text: Column) -> Column:
    """64-bit integer written as an optional '-' and digits."""
    return F.when(text.rlike(INTEGER_FORM), text.try_cast(T.LongType()))


def strict_timestamp(text: Column) -> Column:
    """Zone-less timestamp written as a real 'yyyy-MM-dd HH:mm:ss'."""
    return F.when(text.rlike(TIMESTAMP_FORM), text.try_cast(T.TimestampNTZType()))


def strict_date(text: Column) -> Column:
    """Calendar date written as a real 'yyyy-MM-dd'."""
    return F.when(text.rlike(DATE_FORM), text.try_cast(T.DateType()))


def strict_double(text: Column, finite_only: bool = True) -> Column:
    """Decimal number; decimal commas are refused, and NaN and infinities unless asked for."""
    value = text.try_cast(T.DoubleType())
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    number = F.when(text.rlike(DECIMAL_FORM) & finite, value)
    return number if finite_only else number.when(text.rlike(NON_FINITE_FORM), value)


def strict_cast(text: Column, data_type: T.DataType, finite_only: bool = True) -> Column:
    """Convert text to ``data_type``; NULL when it is not a valid written value."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.LongType):
        return strict_long(text)
    if isinstance(data_type, T.TimestampNTZType):
        return strict_timestamp(text)
    if isinstance(data_type, T.DateType):
        return strict_date(text)
    if isinstance(data_type, T.DoubleType):
        return strict_double(text, finite_only)
    raise TypeError(f"no strict conversion for {data_type.simpleString()}")
