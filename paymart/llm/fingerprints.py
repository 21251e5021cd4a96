"""SimHash fingerprints of texts and a search for all within a Hamming radius.

Built from DataFrame functions only. A term is a word with the word after it; its hash
votes on every bit with the word's length as weight, so short function words count
little. The votes of a text sum to at most its length, hence below 2^31, and two bits
share one long: the sum for bit k holds that of bit k + 32 in its upper half.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
LANES = (1 << 32) | 1


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row for each combination of ``keys``, with ``fp``, its text's fingerprint.

    Words are lower-cased runs of anything but white space. Texts without words, null
    and empty ones included, have fingerprint 0. Rows with equal keys vote together, so
    exact copies of a row change nothing. An empty table gives no rows.
    """
    words = F.split(F.lower(F.trim(F.coalesce(F.col(text), F.lit("")))), r"\s+")
    terms = texts.select(*keys, words.alias("_words")).select(
        *keys,
        F.inline(
            F.arrays_zip(
                F.col("_words").alias("_word"),
                F.slice("_words", 2, F.size("_words")).alias("_next"),
            )
        ).alias("_word", "_next"),
    )
    votes = terms.select(
        *keys, F.char_length("_word").cast("long").alias("_weight"), F.xxhash64("_word", "_next").alias("_hash")
    )
    sums = [
        F.sum(F.shiftrightunsigned("_hash", k).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"_{k}")
        for k in range(BITS // 2)
    ]
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *sums)

    def bit(votes_for: Column, k: int) -> Column:
        value = (1 << k) - (1 << BITS if k == BITS - 1 else 0)
        return F.when(votes_for * 2 > F.col("_all"), F.lit(value)).otherwise(F.lit(0)).cast("long")

    low = [bit(F.col(f"_{k}").bitwiseAND(F.lit((1 << 32) - 1)), k) for k in range(BITS // 2)]
    high = [bit(F.shiftrightunsigned(f"_{k}", 32), k + 32) for k in range(BITS // 2)]
    return counted.select(*keys, reduce(Column.bitwiseOR, low + high).alias("fp"))


def as_hex(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1; unrelated texts come out near one half."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / float(BITS)


def _table_keys(fp: Column, radius: int, kept: int) -> Column:
    """The key of ``fp`` in every table: ``kept`` of the radius + kept blocks, and the table's number."""
    n_blocks = radius + kept
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = []
    for number, blocks in enumerate(combinations(masks, kept)):
        mask = sum(blocks)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("number"), fp.bitwiseAND(F.lit(signed).cast("long")).alias("bits")))
    return F.array(*keys)


def within_radius(queries: DataFrame, stored: DataFrame, radius: int = 3, kept: int = 3) -> DataFrame:
    """All pairs of a query's and a stored fingerprint at most ``radius`` bits apart.

    Both tables have a column ``fp``; columns ``query_fp``, ``fp`` and ``distance`` come
    back, each pair once, equal fingerprints included. The bits are cut into
    ``radius + kept`` blocks. A pair within the radius agrees on at least ``kept`` of
    them, and there is a table for every choice of ``kept`` blocks, so none is missed.
    Null fingerprints match nothing.
    """
    table = [F.explode(_table_keys(F.col("fp"), radius, kept)).alias("key")]
    asked = queries.select("fp").distinct().select(F.col("fp").alias("query_fp"), *table)
    held = stored.select("fp").distinct().select("fp", *table)
    distance = F.bit_count(F.col("query_fp").bitwiseXOR(F.col("fp")))
    return (
        held.join(asked, (held["key"] == asked["key"]) & (distance <= radius))
        .select("query_fp", "fp", distance.alias("distance"))
        .distinct()
    )
