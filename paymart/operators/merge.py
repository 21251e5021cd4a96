"""Deduplication and insert-only merges.

The warehouse merge ``WHEN NOT MATCHED THEN INSERT`` is expressed as a left anti-join
on the merge key followed by an append. Batches apply in numeric order; instead of a
loop over files, one window keeps for every key the rows of the earliest batch that
holds it, which equals merging the files one at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.keys import KEY_AMOUNT, has_null_key, key_match, sql_key_match, with_key_amount
from paymart.specs import TableSpec

# A folder in front of the name tells apart files of several providers.
BATCH_PATTERN = r"(?:^|/)transactions_batch_([1-9][0-9]*)\.csv$"


def batch_number(file_name, pattern: str = BATCH_PATTERN):
    """Number ``n`` of a batch file name, NULL for other names."""
    return F.regexp_extract(file_name, pattern, 1).try_cast("bigint")


def dedup_per_file(good: DataFrame, columns, file_column: str = "source_file") -> DataFrame:
    """Exact repeated rows within one file collapse; ``n_copies`` counts them.

    Typed values compare, NULLs equal. Rows of different files never merge, and rows
    that differ only in amount stay apart.
    """
    return good.groupBy(file_column, *columns).agg(F.count(F.lit(1)).alias("n_copies"))


def distinct_rows(df: DataFrame, columns) -> DataFrame:
    """Distinct rows over ``columns`` with how many copies each stands for."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies"))


def earliest_batch(
    df: DataFrame,
    key,
    order: str = "batch_no",
    null_keys: str = "row",
) -> DataFrame:
    """Keep every row of each key from the smallest ``order`` value holding it.

    Several amounts of one key in that batch all stay; the key's rows in later batches
    go. With ``null_keys="row"`` the amount joins the key of rows whose key holds a
    NULL; with ``"sql"`` such rows match nothing and are all kept.
    """
    key = list(key)
    if null_keys == "row":
        keyed = with_key_amount(df, key)
        w = Window.partitionBy(*key, KEY_AMOUNT)
        keyed = keyed.withColumn("_first", F.min(order).over(w))
        return keyed.where(F.col(order) == F.col("_first")).drop(KEY_AMOUNT, "_first")
    if null_keys == "sql":
        complete = df.where(~has_null_key(key))
        w = Window.partitionBy(*key)
        complete = complete.withColumn("_first", F.min(order).over(w))
        kept = complete.where(F.col(order) == F.col("_first")).drop("_first")
        return kept.unionByName(df.where(has_null_key(key)))
    raise ValueError(f"null_keys must be 'row' or 'sql', not {null_keys!r}")


def new_rows(source: DataFrame, target: DataFrame, key, null_keys: str = "row") -> DataFrame:
    """Source rows whose merge key has no match in the target (the NOT MATCHED half)."""
    key = list(key)
    if null_keys == "row":
        src = with_key_amount(source, key)
        tgt = with_key_amount(target.select(*key, "amount"), key).select(*key, KEY_AMOUNT)
        return src.join(tgt, key_match(src, tgt, key + [KEY_AMOUNT]), "left_anti").drop(KEY_AMOUNT)
    if null_keys == "sql":
        tgt = target.select(*key)
        return source.join(tgt, sql_key_match(source, tgt, key), "left_anti")
    raise ValueError(f"null_keys must be 'row' or 'sql', not {null_keys!r}")


def rows_with_keys_of(rows: DataFrame, other: DataFrame, key) -> DataFrame:
    """Rows whose merge key ``other`` holds too; the counterpart of :func:`new_rows`."""
    key = list(key)
    left = with_key_amount(rows, key)
    right = with_key_amount(other.select(*key, "amount"), key).select(*key, KEY_AMOUNT)
    return left.join(right, key_match(left, right, key + [KEY_AMOUNT]), "left_semi").drop(KEY_AMOUNT)


def new_keys(source: DataFrame, target: DataFrame, key) -> DataFrame:
    """Source rows whose key columns (never NULL) are absent from the target."""
    key = list(key)
    return source.join(target.select(*key), key, "left_anti")


def merge_order_rows(good: DataFrame, spec: TableSpec, null_keys: str = "row") -> DataFrame:
    """Good batch rows, collapsed per file and reduced to each key's earliest batch."""
    deduped = good.select(batch_number(F.col("source_file")).alias("batch_no"), "source_file", *spec.columns).distinct()
    return earliest_batch(deduped, spec.key, "batch_no", null_keys)


def first_new_rows(good: DataFrame, target: DataFrame, spec: TableSpec, null_keys: str = "row") -> DataFrame:
    """:func:`new_rows` of :func:`merge_order_rows`, with one shuffle and one sort.

    The target's keys count as batch 0, which comes before every file. Copies of a row within
    a file follow each other in the sorted rows of a key, so each is compared with the row before it.
    """
    key = list(spec.key)
    rows = good.select(batch_number(F.col("source_file")).alias("batch_no"), "source_file", *spec.columns)
    held = target.select(F.lit(0).cast("bigint").alias("batch_no"), F.lit(None).cast("string").alias("source_file"), *spec.columns)
    unmatched = None
    if null_keys == "sql":
        unmatched = rows.where(has_null_key(key)).distinct()
        rows, held = rows.where(~has_null_key(key)), held.where(~has_null_key(key))
    elif null_keys != "row":
        raise ValueError(f"null_keys must be 'row' or 'sql', not {null_keys!r}")
    keyed = with_key_amount(rows.unionByName(held), key)
    order = ["batch_no", "source_file", "amount"]
    of_key = Window.partitionBy(*key, KEY_AMOUNT).orderBy(*order)
    copy = reduce(lambda a, b: a & b, [F.lag(c).over(of_key).eqNullSafe(F.col(c)) for c in order])
    first = F.min("batch_no").over(of_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = keyed.withColumns({"_first": first, "_copy": copy}).where("batch_no > 0 AND batch_no = _first AND NOT _copy")
    kept = kept.drop(KEY_AMOUNT, "_first", "_copy")
    return kept if unmatched is None else kept.unionByName(unmatched)


def loadable_files(files: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Batch files with their number and whether they lie before the first gap.

    ``files`` holds one row per file. The listing is metadata, one row per file, so
    ranking it in a single window is cheap even for many thousands of files.
    """
    numbered = files.select(F.col(file_column).alias("file_name"), batch_number(F.col(file_column)).alias("batch_no"))
    numbered = numbered.where(F.col("batch_no").isNotNull())
    rank = F.row_number().over(Window.orderBy("batch_no"))
    return numbered.withColumn("loadable", F.col("batch_no") == rank.cast("bigint"))
