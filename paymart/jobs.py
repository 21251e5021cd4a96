"""End-to-end jobs: stage rates and batch files, publish the daily mart.

Each job takes the root folder of the tables it maintains. Intermediate results that
are read more than once are written to a run folder under that root, which cuts
lineage (a lost executor recomputes from the written files, not from the raw lines)
and fixes the rows an append will add before the target changes.

Tables under ``root``:

``transactions``           staged payments, partitioned by ``transaction_date``
``transactions_rej``       quarantined batch lines of every load; a file's latest load counts
``currencies_history``     staged rates
``currencies_history_rej`` quarantined rate lines, kept in the same way
``currencies_history_conflicts`` staged rate keys with several different rates
``global_metrics_csv``     one CSV file for each day published by :func:`publish`
``global_metrics``         the published mart, partitioned by ``date_update``
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions import as_date, business_date, previous_day_of
from paymart.operators.key_filter import FILTERED_KEYS, with_likely_keys
from paymart.operators.merge import batch_number, first_new_rows, new_keys, new_rows
from paymart.operators.metrics import global_metrics
from paymart.operators.validate import good_rows, parse_lines, parse_places, rejects
from paymart.sources.files import first_lines, number_lines
from paymart.sources.moves import append_once, finish_loads, is_written, mark
from paymart.sources.sinks import export_daily
from paymart.sources.tables import WHOLE_FOLDER, read_table, staged_rows, table_path, with_partition_column, write_table
from paymart.specs import BASE_CURRENCY, METRICS, RATES, REJECT_SCHEMA, TRANSACTIONS, TableSpec

# Rows that staging will insert: their file, then the stored columns.
PLANNED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())] + TRANSACTIONS.stored_schema.fields)


@dataclass
class StageResult:
    inserted: DataFrame
    rejects: DataFrame
    rows_inserted: int
    run_folder: str
    parsed: DataFrame
    violations: DataFrame | None = None


def _run_folder(root: str, label: str) -> str:
    return f"{root.rstrip('/')}/_runs/{label}-{uuid.uuid4().hex[:12]}"


def _run_name(run: str) -> str:
    return run.rsplit("/", 1)[-1]


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _written_once(df: DataFrame, path: str) -> DataFrame:
    """:func:`_materialize`, but what an earlier try wrote completely is kept."""
    return df.sparkSession.read.parquet(path) if is_written(df.sparkSession, path) else _materialize(df, path)


def _with_rejected_text(parsed: DataFrame) -> DataFrame:
    """Without the raw text of good lines, which nothing reads and which would double what is written."""
    return parsed.withColumn("raw_record", F.when(F.col("reason").isNotNull(), F.col("raw_record")))


def parse_once(lines: DataFrame, spec: TableSpec, run: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines in one pass over them and write the outcome under ``run``.

    ``lines`` come from a table of numbered lines or from
    :func:`paymart.sources.files.scan_lines`, whose lines get their numbers from the written
    outcome. Returns the data lines as :func:`parse_lines` gives them, but the raw text of
    rejected ones only, and for every file its number of data lines, with its path and time of change where lines have a place.
    """
    if "line_no" in lines.columns:
        every = _written_once(_with_rejected_text(parse_lines(lines, spec, header_lines=0)), f"{run}/parsed")
        files = every.groupBy("source_file").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
    else:
        placed = _written_once(_with_rejected_text(parse_places(lines, spec)), f"{run}/parsed")
        parts = _written_once(first_lines(placed, "source_file"), f"{run}/parts")
        every = number_lines(placed, parts)
        files = parts.groupBy(F.col("part_of").alias("source_file"), "place.path", "place.modified").agg((F.sum("n") - 1).alias("data_lines"))
    columns = ["source_file", "line_no", "raw_record", "n_fields", *spec.columns, "bad_columns", "reason", "column_name"]
    return every.where("line_no > 1").select(*columns), files


def reject_path(root: str, spec: TableSpec) -> str:
    return f"{table_path(root, spec)}_rej"


def write_rejects(rej: DataFrame, files: DataFrame, root: str, spec: TableSpec) -> None:
    """Replace the quarantined lines of every file in ``files``, also of those without any now.

    The lines are added under a load number that grows with time, with a row without a
    reason for each file. :func:`read_rejects` takes each file's lines from its latest load.
    """
    marks = files.select(*[F.col(c.name) if c.name == "source_file" else F.lit(None).cast(c.dataType).alias(c.name) for c in REJECT_SCHEMA])
    rows = rej.select(*REJECT_SCHEMA.fieldNames()).unionByName(marks).withColumn("load_no", F.lit(time.time_ns()))
    rows.hint("rebalance").write.mode("append").parquet(reject_path(root, spec))


def read_rejects(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The quarantined lines of every file as of its latest load."""
    schema = T.StructType([*REJECT_SCHEMA.fields, T.StructField("load_no", T.LongType())])
    try:
        rows = spark.read.schema(schema).parquet(reject_path(root, spec))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], REJECT_SCHEMA)
    latest = rows.where("reason IS NULL").groupBy("source_file").agg(F.max("load_no").alias("load_no"))
    return rows.where("reason IS NOT NULL").join(latest, ["source_file", "load_no"], "left_semi").select(*REJECT_SCHEMA.fieldNames())


def touched_part(target: DataFrame, source: DataFrame, day_column: str | None = None, key=TRANSACTIONS.key) -> DataFrame:
    """The rows of ``target`` that can share a key with ``source``, and few others.

    Both hold ``transaction_dt``, which every merge key contains. Its range in ``source``
    bounds the scan of the target, and with ``day_column`` the partitions read. Where the
    source leaves out most days of its range, a join with its days prunes the others. There
    is a row for each calendar day at most, 60 MB for all of them, so the days can always be
    broadcast. A filter of the source's keys then drops most other rows before anything is
    shuffled; a source too large for one goes without.
    """
    time = F.col("transaction_dt")
    day = business_date(time)
    # Text, because Python has no dates before year 1.
    low, high, nulls, n, used, span = source.agg(
        F.min(time).cast("string"), F.max(time).cast("string"), F.count_if(time.isNull()), F.count(F.lit(1)),
        F.count_distinct(day), F.date_diff(F.max(day), F.min(day)),
    ).first()
    in_range = time.between(F.lit(low).cast("timestamp_ntz"), F.lit(high).cast("timestamp_ntz")) if low else F.lit(False)
    without = time.isNull()
    if day_column and low:
        first, last = (business_date(F.lit(text).cast("timestamp_ntz")) for text in (low, high))
        in_range &= F.col(day_column).between(first, last)
        without &= F.col(day_column).isNull()
    if day_column and low and 2 * used < span:
        days = source.select(day.alias(day_column)).where(F.col(day_column).isNotNull()).distinct()
        known = target.where(in_range).join(F.broadcast(days), day_column, "left_semi").select(*target.columns)
        known = known.unionByName(target.where(without)) if nulls else known
    else:
        known = target.where(in_range | without if nulls else in_range)
    return with_likely_keys(known, source, key, n) if 0 < n <= FILTERED_KEYS else known


def batch_lines(lines: DataFrame) -> DataFrame:
    """Lines of numbered batch files; missing numbers don't hold back later files."""
    return lines.where(batch_number(F.col("file_name")).isNotNull())


def plan_insertions(
    spark: SparkSession,
    parsed: DataFrame,
    files: DataFrame,
    root: str,
    run: str,
    null_keys: str = "row",
    prior: DataFrame | None = None,
    by_day: str | None = None,
) -> DataFrame:
    """Quarantine the rejects of parsed batch lines and fix the rows staging will insert.

    Returns those rows with their ``source_file``. They are written under ``run``, or in
    folders by day to ``by_day``, once and for all; the staged table itself is not changed here.
    """
    if is_written(spark, by_day or f"{run}/inserted"):
        return _planned(spark, by_day or f"{run}/inserted")
    write_rejects(rejects(parsed), files, root, TRANSACTIONS)
    return plan_good_rows(spark, good_rows(parsed, TRANSACTIONS), root, run, null_keys, prior, by_day)


def streamed_rows(root: str, load: str) -> str:
    """Where a stream's micro-batch keeps the rows it inserts, in folders by day."""
    return f"{root.rstrip('/')}/_stream/inserted/load={load}"


def _planned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PLANNED_SCHEMA).parquet(path).select(*PLANNED_SCHEMA.fieldNames())


def plan_good_rows(
    spark: SparkSession,
    good: DataFrame,
    root: str,
    run: str,
    null_keys: str = "row",
    prior: DataFrame | None = None,
    by_day: str | None = None,
) -> DataFrame:
    """Fix which of the good batch rows the staged table lacks; writes them under ``run`` or to ``by_day``."""
    finish_loads(spark, root, TRANSACTIONS)
    # The good rows, read from the written parse, bound what is read of the staged table.
    target = touched_part(staged_rows(spark, root, TRANSACTIONS, prior), good, TRANSACTIONS.partition_by)
    fresh = with_partition_column(first_new_rows(good, target, TRANSACTIONS, null_keys), TRANSACTIONS)
    fresh, day = fresh.select(*PLANNED_SCHEMA.fieldNames()), TRANSACTIONS.partition_by
    if by_day:
        fresh.hint("rebalance", day).write.mode("overwrite").options(**WHOLE_FOLDER).partitionBy(day).parquet(by_day)
    else:
        _materialize(fresh, f"{run}/inserted")
    tell_mart(spark, root, run)
    return _planned(spark, by_day or f"{run}/inserted")


def tell_mart(spark: SparkSession, root: str, run: str) -> None:
    """Note that the mart hasn't caught up with the rows a staging run inserts."""
    mark(spark, f"{root.rstrip('/')}/_late/new/{_run_name(run)}")


def stage_transactions(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    null_keys: str = "row",
    prior: DataFrame | None = None,
) -> StageResult:
    """Stage batch files insert-only into ``transactions``; quarantine bad lines.

    Files apply in ascending number: a key's rows come only from the first file
    holding it, and only when the staged table lacks the key. A rerun over the same
    files inserts nothing (with ``null_keys="row"``). A run that stopped during its
    append is completed by the next one. ``prior`` holds rows staged before outside ``root``; they count as staged but stay put.
    """
    run = _run_folder(root, "stage_transactions")
    parsed, files = parse_once(batch_lines(lines), TRANSACTIONS, run)
    planned = plan_insertions(spark, parsed, files, root, run, null_keys, prior)
    inserted = planned.select(*TRANSACTIONS.stored_schema.fieldNames())
    n = inserted.count()
    if n:
        append_once(inserted, root, TRANSACTIONS, _run_name(run))
    return StageResult(inserted, rejects(parsed), n, run, parsed)


def stage_rates(spark: SparkSession, lines: DataFrame, root: str) -> StageResult:
    """Stage the rate file insert-only on (pair, day); quarantine bad lines.

    A key new to the staged table brings every distinct rate the file holds for it; a
    changed rate for a staged key is ignored. Keys holding several different rates after
    the load are stored in ``currencies_history_conflicts`` and returned as ``violations``.
    """
    run = _run_folder(root, "stage_rates")
    finish_loads(spark, root, RATES)
    parsed, files = parse_once(lines, RATES, run)
    rej = rejects(parsed)
    write_rejects(rej, files, root, RATES)
    good = good_rows(parsed, RATES).select(*RATES.columns).distinct()
    target = read_table(spark, root, RATES)
    fresh = new_keys(good, target, RATES.key)
    inserted = _materialize(fresh.select(*RATES.columns), f"{run}/inserted")
    tell_mart(spark, root, run)
    n = inserted.count()
    if n:
        append_once(inserted, root, RATES, _run_name(run))
    several = read_table(spark, root, RATES).groupBy(*RATES.key).agg(F.count_distinct("currency_with_div").alias("n_rates"))
    violations = _materialize(several.where("n_rates > 1"), f"{table_path(root, RATES)}_conflicts")
    return StageResult(inserted, rej, n, run, parsed, violations)


def _insert_metrics(spark: SparkSession, computed: DataFrame, root: str, run: str, days=None) -> DataFrame:
    """Insert the mart rows whose day and currency aren't published yet; returns them."""
    finish_loads(spark, root, METRICS)
    published = read_table(spark, root, METRICS, days=days).select(*METRICS.key)
    inserted = _materialize(computed.join(published, list(METRICS.key), "left_anti").select(*METRICS.columns), f"{run}/inserted")
    if inserted.count():
        append_once(inserted, root, METRICS, _run_name(run))
    return inserted


def _computed_days(
    spark: SparkSession, root: str, first: _dt.date | None, last: _dt.date | None, base: str, prior: DataFrame | None
) -> DataFrame:
    tx = staged_rows(spark, root, TRANSACTIONS, prior)
    return global_metrics(tx, read_table(spark, root, RATES), first, last, base, day_column=TRANSACTIONS.partition_by)


def publish(
    spark: SparkSession,
    root: str,
    run_date: str | _dt.date,
    base: str = BASE_CURRENCY,
    restate: bool = False,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Publish the business day before ``run_date``.

    Insert-only by default: a published (day, currency) row never changes, a missing
    currency is added. With ``restate=True`` the day's partition is replaced by the
    recomputation, removing currencies that no longer have rows; other days are not
    touched. Either way all computed rows of the day are also written as a CSV file, those
    with another published value included. Returns the rows inserted, or with ``restate`` the day's rows after it.
    """
    day = previous_day_of(run_date)
    run = _run_folder(root, "restate" if restate else "publish")
    rows = _materialize(_computed_days(spark, root, day, day, base, prior).select(*METRICS.columns), f"{run}/computed")
    export_daily(rows, f"{root.rstrip('/')}/{METRICS.name}_csv")
    if not restate:
        return _insert_metrics(spark, rows, root, run, (day, day))
    finish_loads(spark, root, METRICS)
    day_folder = f"{table_path(root, METRICS)}/{METRICS.partition_by}={day.isoformat()}"
    rows.drop(METRICS.partition_by).coalesce(1).write.mode("overwrite").parquet(day_folder)
    return read_table(spark, root, METRICS, days=(day, day)).select(*METRICS.columns)


def backfill(
    spark: SparkSession,
    root: str,
    first_run: str | _dt.date,
    last_run: str | _dt.date,
    base: str = BASE_CURRENCY,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Publish run dates ``first_run``..``last_run`` (inclusive) in one job.

    Each run date publishes its previous day; one pass over the day range with a
    single anti-join equals running :func:`publish` once per run date.
    """
    first = previous_day_of(first_run)
    last = previous_day_of(last_run)
    computed = _computed_days(spark, root, first, last, base, prior)
    return _insert_metrics(spark, computed, root, _run_folder(root, "publish"), (first, last))


def merge_metrics(
    spark: SparkSession, root: str, base: str = BASE_CURRENCY, prior: DataFrame | None = None
) -> DataFrame:
    """Insert computed mart rows of every staged day; published rows stay unchanged."""
    return _insert_metrics(spark, _computed_days(spark, root, None, None, base, prior), root, _run_folder(root, "merge_metrics"))


def daily_run(
    spark: SparkSession,
    rate_file_lines: DataFrame,
    batch_file_lines: DataFrame,
    root: str,
    run_date: str | _dt.date,
    base: str = BASE_CURRENCY,
    prior: DataFrame | None = None,
) -> DataFrame:
    """One run date: stage rates and batch files, then publish the previous day."""
    stage_rates(spark, rate_file_lines, root)
    stage_transactions(spark, batch_file_lines, root, prior=prior)
    return publish(spark, root, run_date, base, prior=prior)


def merge_insert(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    spec: TableSpec,
    null_keys: str = "row",
) -> DataFrame:
    """Insert-only merge of ``source`` into the table of ``spec`` under ``root``.

    Rows whose key the table already holds are skipped; published or staged rows are
    never updated. The rows to insert are written under the run folder before the
    append, so the count and the append see the same rows. Returns them.
    """
    finish_loads(spark, root, spec)
    target = read_table(spark, root, spec)
    source = with_partition_column(source, spec) if spec.partition_by == "transaction_date" else source
    if spec.partition_by == "transaction_date":
        target = touched_part(target, source, spec.partition_by, spec.key)
    if spec.required and set(spec.key) <= set(spec.required):
        fresh = new_keys(source, target, spec.key)
    else:
        fresh = new_rows(source, target, spec.key, null_keys)
    run = _run_folder(root, f"merge_{spec.name}")
    inserted = _materialize(fresh.select(*spec.stored_schema.fieldNames()), f"{run}/inserted")
    if inserted.count():
        append_once(inserted, root, spec, _run_name(run))
    return inserted


def seed(spark: SparkSession, root: str, spec: TableSpec, rows: DataFrame) -> str:
    """Load existing rows into a table under ``root`` with its stored layout."""
    return write_table(rows.select(*spec.columns), root, spec, mode="overwrite")


__all__ = [
    "StageResult",
    "plan_insertions",
    "as_date",
    "backfill",
    "daily_run",
    "merge_insert",
    "merge_metrics",
    "publish",
    "read_rejects",
    "seed",
    "stage_rates",
    "stage_transactions",
]
