"""Column expressions: CSV splitting, strict casts, calendar, money and keys."""

from paymart.functions.calendar import as_date, business_date, previous_day, previous_day_of
from paymart.functions.casts import strict_cast, strict_date, strict_double, strict_long, strict_timestamp
from paymart.functions.csvline import field_at, parse_fields, split_fields, unquote
from paymart.functions.money import converted_amount, effective_rate

__all__ = [
    "as_date",
    "business_date",
    "converted_amount",
    "effective_rate",
    "field_at",
    "parse_fields",
    "previous_day",
    "previous_day_of",
    "split_fields",
    "strict_cast",
    "strict_date",
    "strict_double",
    "strict_long",
    "strict_timestamp",
    "unquote",
]
