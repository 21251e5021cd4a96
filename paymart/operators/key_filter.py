"""A Bloom filter of merge keys that drops rows without a partner before a shuffle.

The filter is a table of 64-bit words. A key's hash names one word and sets four of its
bits; a row whose bits aren't all set there shares its key with no row of the other side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most keys in a filter. It has a word for every four keys as far as the words go, 50 MB in all when broadcast.
FILTERED_KEYS, MOST_WORDS = 8_000_000, 1_000_000
KEYS_PER_WORD, SET_BITS = 4, 4


def _place(key, n_words: int) -> tuple[Column, Column]:
    """The word of a key and the bits it sets. NULLs are left out of the hash on both sides."""
    h = F.xxhash64(*key)
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int"))
    return F.pmod(F.shiftrightunsigned(h, 6 * SET_BITS), F.lit(n_words)), reduce(Column.bitwiseOR, map(bit, range(SET_BITS)))


def with_likely_keys(rows: DataFrame, keyed: DataFrame, key, n: int) -> DataFrame:
    """Rows whose ``key`` is in ``keyed``, a table of ``n`` rows, and about one in a hundred others, or five in a fuller filter."""
    word, bits = _place(key, max(1, min(MOST_WORDS, n // KEYS_PER_WORD)))
    held = keyed.select(word.alias("_word"), bits.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_held"))
    found = rows.withColumns({"_word": word, "_bits": bits}).join(F.broadcast(held), "_word")
    return found.where(F.col("_held").bitwiseAND(F.col("_bits")) == F.col("_bits")).select(*rows.columns)
