"""Projection to a table's declared shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.specs import TableSpec


def conform(df: DataFrame, spec: TableSpec, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename columns, then select the spec's columns in table order with their types.

    ``renames`` maps existing names to table names, for example
    ``{"currency_code": "currency_from", "transaction_date": "date_update"}``.
    """
    for old, new in (renames or {}).items():
        df = df.withColumnRenamed(old, new)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
