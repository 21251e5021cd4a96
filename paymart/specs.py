"""Declarative table specifications.

A :class:`TableSpec` carries everything the loaders, validators and merges need to
know about a table: its typed schema in table order, the order of fields in its
input files, the merge key, the required columns, byte limits of text columns and
the storage layout. The operators are written against specs, not against one
table, so any table with the same shape can reuse them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    file_order: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_bytes: dict = field(default_factory=dict)
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    # Whether doubles in input files must be finite.
    finite: bool = True

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    @property
    def file_schema(self) -> T.StructType:
        return T.StructType([self.schema[c] for c in self.file_order])

    @property
    def stored_schema(self) -> T.StructType:
        """Schema as stored, with the derived partition column last."""
        if self.partition_by is None or self.partition_by in self.columns:
            return self.schema
        return T.StructType(self.schema.fields + [T.StructField(self.partition_by, T.DateType(), True)])


TRANSACTION_COLUMNS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
)

TRANSACTIONS = TableSpec(
    name="transactions",
    schema=T.StructType(
        [
            T.StructField("operation_id", T.StringType(), True),
            T.StructField("account_number_from", T.LongType(), True),
            T.StructField("account_number_to", T.LongType(), True),
            T.StructField("currency_code", T.StringType(), True),
            T.StructField("country", T.StringType(), True),
            T.StructField("status", T.StringType(), True),
            T.StructField("transaction_type", T.StringType(), True),
            T.StructField("amount", T.LongType(), True),
            T.StructField("transaction_dt", T.TimestampNTZType(), True),
        ]
    ),
    file_order=TRANSACTION_COLUMNS,
    # Every column except the amount: a corrected amount for a staged key is ignored.
    key=tuple(c for c in TRANSACTION_COLUMNS if c != "amount"),
    required=(),
    # Declared varchar limits, counted in UTF-8 bytes.
    max_bytes={
        "operation_id": 60,
        "currency_code": 200,
        "country": 30,
        "status": 30,
        "transaction_type": 30,
    },
    partition_by="transaction_date",
    cluster_by=("account_number_from",),
    sort_by=("account_number_from", "transaction_dt"),
)

RATES = TableSpec(
    name="currencies_history",
    schema=T.StructType(
        [
            T.StructField("currency_code", T.StringType(), False),
            T.StructField("currency_code_with", T.StringType(), False),
            T.StructField("currency_with_div", T.DoubleType(), False),
            T.StructField("date_update", T.DateType(), False),
        ]
    ),
    # The rate file carries the date before the rate, unlike the table.
    file_order=("currency_code", "currency_code_with", "date_update", "currency_with_div"),
    key=("currency_code", "currency_code_with", "date_update"),
    required=("currency_code", "currency_code_with", "currency_with_div", "date_update"),
    max_bytes={"currency_code": 200, "currency_code_with": 200},
    cluster_by=("currency_code",),
    sort_by=("currency_code", "date_update"),
)

METRICS = TableSpec(
    name="global_metrics",
    schema=T.StructType(
        [
            T.StructField("date_update", T.DateType(), False),
            T.StructField("currency_from", T.StringType(), False),
            T.StructField("amount_total", T.DoubleType(), True),
            T.StructField("cnt_transactions", T.LongType(), True),
            T.StructField("avg_transactions_per_account", T.DoubleType(), True),
            T.StructField("cnt_accounts_make_transactions", T.LongType(), True),
        ]
    ),
    file_order=(
        "date_update",
        "currency_from",
        "amount_total",
        "cnt_transactions",
        "avg_transactions_per_account",
        "cnt_accounts_make_transactions",
    ),
    key=("date_update", "currency_from"),
    required=("date_update", "currency_from"),
    max_bytes={"currency_from": 200},
    partition_by="date_update",
    cluster_by=("currency_from",),
    sort_by=("currency_from", "date_update"),
    finite=False,
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("raw_record", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Reject reasons, in the order checks run; the first failure wins.
REASONS = ("field_count", "bad_cast", "null_violation", "too_long")

BASE_CURRENCY = "430"
DONE = "done"
