"""CSV field splitting as JVM-side column expressions.

A field separator is a comma outside double quotes. Whether a comma is outside
quotes depends on the parity of the quotes *before* it, so the line is reversed,
split where the rest of the reversed line (the original prefix) holds an even number
of quotes, and the pieces are reversed back. Everything stays in whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed (in the reversed line) by an even number of double quotes.
_EVEN_QUOTES_AHEAD = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line, quotes still in place; trailing empty fields kept.

    Lines without a quote, the common case, take a plain split on commas; only quoted
    lines pay for the quote-parity split.
    """
    pieces = F.split(F.reverse(line), _EVEN_QUOTES_AHEAD, -1)
    quoted = F.transform(F.reverse(pieces), lambda p: F.reverse(p))
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def unquote(field: Column) -> Column:
    """Drop CSV quoting from one raw field.

    A field wrapped in quotes loses the outer pair and has each doubled quote turned
    into one. Any other quote character is dropped, keeping the second of a doubled
    pair, which is what a quote-toggling reader produces for stray quotes.
    """
    wrapped = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - F.lit(2))
    return F.when(wrapped, F.regexp_replace(inner, '""', '"')).otherwise(
        F.regexp_replace(field, '"("?)', "$1")
    )


def parse_fields(line: Column) -> Column:
    """Unquoted fields of a CSV line; an empty field becomes NULL. No trimming.

    An empty line has no fields at all, as CSV readers see it. A line without quotes and
    empty fields, the common case, is only split.
    """
    fields = F.transform(split_fields(line), lambda p: F.nullif(unquote(p), F.lit("")))
    plain = ~(line.contains('"') | line.contains(",,") | line.startswith(",") | line.endswith(","))
    return F.when(line == F.lit(""), F.array().cast("array<string>")).when(plain, F.split(line, ",", -1)).otherwise(fields)


def field_at(fields: Column, position: int) -> Column:
    """Field at a 0-based position, NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(position + 1))
