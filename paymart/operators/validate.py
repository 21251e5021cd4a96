"""Line parsing, typed coercion and quarantine of unloadable lines.

Input is a frame of raw lines ``(file_name, line_no, line)`` where line 1 of each file
is its header. Fields bind to columns by position in the spec's file order. Checks
run in a fixed order and the first failure wins:

``field_count``  the line does not have one field per column;
``bad_cast``     a non-empty field is not a value of its declared type;
``null_violation`` a required column is empty;
``too_long``     a text field is over its byte limit.

Within a reason, ``column_name`` is the first failing column in file order. Every
data line is either good or rejected, never both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions import field_at, parse_fields, strict_cast
from paymart.specs import TableSpec


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)


def _first(flags: list[tuple[str, Column]]) -> Column:
    if not flags:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(flag, F.lit(name)) for name, flag in flags])


def raw_fields(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Data lines with their fields split and unquoted: ``_fields`` and ``n_fields``."""
    data = lines.where(F.col("line_no") > header_lines)
    return data.select(
        F.col("file_name").alias("source_file"),
        "line_no",
        F.col("line").alias("raw_record"),
        parse_fields(F.col("line")).alias("_fields"),
    ).withColumn("n_fields", F.size("_fields"))


def _raw(name: str) -> str:
    return f"_raw_{name}"


def parse_places(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """:func:`parse_lines` for lines that have a place and no number yet, headers included."""
    placed = lines.withColumn("line_no", F.struct("place", "row_id"))
    split = placed.select(
        F.col("file_name").alias("source_file"), "line_no", F.col("line").alias("raw_record"), parse_fields(F.col("line")).alias("_fields")
    )
    parsed = parse_fields_of(split.withColumn("n_fields", F.size("_fields")), spec)
    return parsed.select("source_file", "line_no.*", *parsed.columns[2:])


def parse_lines(lines: DataFrame, spec: TableSpec, header_lines: int = 1) -> DataFrame:
    """Every data line with typed values, its reject reason and failing column.

    Output: ``source_file, line_no, raw_record, n_fields``, the spec's columns in table
    order (NULL where a field does not convert), ``bad_columns`` (non-empty fields
    that failed to convert, file order), ``reason`` and ``column_name`` (both NULL
    for a good line).
    """
    return parse_fields_of(raw_fields(lines, header_lines), spec)


def parse_fields_of(split: DataFrame, spec: TableSpec) -> DataFrame:
    """:func:`parse_lines` for lines already split by :func:`raw_fields`."""
    order = list(spec.file_order)
    with_raw = split.select(
        "source_file",
        "line_no",
        "raw_record",
        "n_fields",
        *[field_at(F.col("_fields"), i).alias(_raw(c)) for i, c in enumerate(order)],
    )
    typed = with_raw.select(
        "*", *[strict_cast(F.col(_raw(c)), spec.type_of(c), spec.finite).alias(c) for c in order]
    )
    bad = [
        (c, F.col(_raw(c)).isNotNull() & F.col(c).isNull())
        for c in order
        if not isinstance(spec.type_of(c), T.StringType)
    ]
    nulls = [(c, F.col(_raw(c)).isNull()) for c in order if c in spec.required]
    long = [
        (c, F.octet_length(F.col(_raw(c))) > F.lit(spec.max_bytes[c]))
        for c in order
        if c in spec.max_bytes
    ]
    count_ok = F.col("n_fields") == F.lit(len(order))
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(_any([f for _, f in bad]), F.lit("bad_cast"))
        .when(_any([f for _, f in nulls]), F.lit("null_violation"))
        .when(_any([f for _, f in long]), F.lit("too_long"))
    )
    column_name = (
        F.when(~count_ok, F.lit(None).cast("string"))
        .when(_any([f for _, f in bad]), _first(bad))
        .when(_any([f for _, f in nulls]), _first(nulls))
        .when(_any([f for _, f in long]), _first(long))
    )
    none = F.array().cast("array<string>")
    named = F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in bad]), lambda x: x.isNotNull()) if bad else none
    bad_columns = F.when(_any([f for _, f in bad]), named).otherwise(none)
    return typed.select(
        "source_file",
        "line_no",
        "raw_record",
        "n_fields",
        *spec.columns,
        bad_columns.alias("bad_columns"),
        reason.alias("reason"),
        column_name.alias("column_name"),
    )


def good_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines that load: origin and typed values in table order."""
    return parsed.where(F.col("reason").isNull()).select("source_file", "line_no", *spec.columns)


def rejects(parsed: DataFrame) -> DataFrame:
    """Lines that do not load, with the first failure reason and column."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "raw_record", "reason", "column_name"
    )


def split_rejects(lines: DataFrame, spec: TableSpec, header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejects) of a frame of raw lines."""
    parsed = parse_lines(lines, spec, header_lines)
    return good_rows(parsed, spec), rejects(parsed)


def coerce(lines: DataFrame, spec: TableSpec, header_lines: int = 1) -> DataFrame:
    """Lines with the right field count, typed, naming each field that failed to convert."""
    parsed = parse_lines(lines, spec, header_lines)
    return parsed.where(F.col("n_fields") == F.lit(len(spec.file_order))).select(
        "source_file", "line_no", *spec.columns, "bad_columns"
    )


def check_columns(lines: DataFrame, spec: TableSpec, header_lines: int = 1) -> DataFrame:
    """One row per (line, text column) whose value exceeds its byte limit."""
    split = raw_fields(lines, header_lines).where(F.col("n_fields") == F.lit(len(spec.file_order)))
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.octet_length(field_at(F.col("_fields"), i)).alias("byte_length"))
        for i, c in enumerate(spec.file_order)
        if c in spec.max_bytes
    ]
    limits = F.create_map(*[x for c in spec.file_order if c in spec.max_bytes for x in (F.lit(c), F.lit(spec.max_bytes[c]))])
    exploded = split.select("source_file", "line_no", F.explode(F.array(*checks)).alias("v"))
    return exploded.select("source_file", "line_no", "v.column_name", F.col("v.byte_length").cast("int").alias("byte_length")).where(
        F.col("byte_length") > F.element_at(limits, F.col("column_name"))
    )


def key_violations(df: DataFrame, keys, value: str | None = "currency_with_div") -> DataFrame:
    """Keys that hold more than one row, with how many rows and distinct values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if value is not None:
        aggs += [
            F.count_distinct(F.col(value)).alias("n_rates"),
            F.min(value).alias("min_rate"),
            F.max(value).alias("max_rate"),
        ]
    return df.groupBy(*keys).agg(*aggs).where(F.col("n_rows") > 1)


def file_field_scan(lines: DataFrame, n_columns: int, header_lines: int = 1) -> DataFrame:
    """Data lines as text fields by position, no type guessing: field_1..field_n, n_fields."""
    split = raw_fields(lines, header_lines)
    return split.select(
        "line_no",
        *[field_at(F.col("_fields"), i).alias(f"field_{i + 1}") for i in range(n_columns)],
        F.col("n_fields").cast("int").alias("n_fields"),
    )
