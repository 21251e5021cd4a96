"""Jobs that mend stored tables: corrected amounts, rates and files, repaired lines, late days, small files.

Staging and publishing only ever insert. The jobs here change what they left behind. Each
writes its result first and then swaps files (:func:`paymart.sources.moves.replace_files`),
so an interrupted run is completed by the next one, and repeating a finished run changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart import jobs
from paymart.functions import business_date
from paymart.functions.keys import has_null_key
from paymart.operators.merge import batch_number, merge_order_rows, new_rows, rows_with_keys_of
from paymart.operators.metrics import global_metrics
from paymart.operators.validate import good_rows, parse_fields_of, raw_fields, rejects
from paymart.sources.moves import append_once, finish_loads, folders_in, is_written, mark, move_all, replace_files, table_files
from paymart.sources.tables import read_table, staged_rows, table_path, with_partition_column
from paymart.specs import BASE_CURRENCY, METRICS, RATES, TRANSACTIONS, TableSpec

# A day below this size is one file; a larger day has no smaller file than half of it.
SMALL_DAY = 128 << 20
FILE_SIZE = 256 << 20
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _files_of(spark: SparkSession, table: str, partition_by: str, values: DataFrame) -> list[str]:
    """Files of the partitions named by the single column of ``values``."""
    folders = {f"{partition_by}={NO_VALUE if row[0] is None else row[0]}" for row in values.select(values[0].cast("string")).collect()}
    return [f"{below}/{name}" for below, name, _ in table_files(spark, table) if below in folders]


def correct_amounts(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Stage batch files, then give staged payments the amounts of the latest file that names them.

    Keys and lines with a missing key column take no part, nor do lines without an amount.
    A key whose staged amounts aren't exactly the distinct amounts in its highest-numbered
    file gets one row for each of those; all other rows stay. Only the days of such keys are
    rewritten. Returns one row per changed key with its amounts before and after.
    """
    result = jobs.stage_transactions(spark, lines, root)
    run, key = result.run_folder, list(TRANSACTIONS.key)
    good = good_rows(result.parsed, TRANSACTIONS)
    good = good.where(~has_null_key(key) & F.col("amount").isNotNull())
    latest = good.groupBy(*key, "source_file").agg(F.sort_array(F.collect_set("amount")).alias("new_amounts"))
    latest = latest.groupBy(*key).agg(F.max(F.struct(batch_number(F.col("source_file")).alias("n"), "source_file", "new_amounts")).alias("last"))

    day = TRANSACTIONS.partition_by
    staged = jobs.touched_part(read_table(spark, root, TRANSACTIONS), good, day).where(~has_null_key(key))
    held = staged.join(latest.select(*key), key, "left_semi").groupBy(*key).agg(
        F.sort_array(F.collect_set("amount")).alias("old_amounts"), F.count_if(F.col("amount").isNull()).alias("n_missing")
    )
    wrong = held.join(latest, key).where((F.col("old_amounts") != F.col("last.new_amounts")) | (F.col("n_missing") > 0))
    changes = jobs._materialize(wrong.select(*key, "old_amounts", "last.new_amounts", "last.source_file"), f"{run}/corrections")

    days = changes.select(business_date(F.col("transaction_dt")).alias(day)).distinct()
    old = _files_of(spark, table_path(root, TRANSACTIONS), day, days)
    if old:
        columns = TRANSACTIONS.stored_schema.fieldNames()
        on_days = read_table(spark, root, TRANSACTIONS).join(F.broadcast(days), day, "left_semi")  # a row for each day at most
        kept = on_days.join(changes.select(*key), key, "left_anti").select(*columns)
        corrected = changes.select(*key, F.explode("new_amounts").alias("amount"), business_date(F.col("transaction_dt")).alias(day))
        rows = kept.unionByName(corrected.select(*columns)).hint("rebalance", day)
        replace_files(rows, table_path(root, TRANSACTIONS), day, old, run.rsplit("/", 1)[-1])
    return changes


def replace_batch_files(spark: SparkSession, old: DataFrame, lines: DataFrame, root: str, prior: DataFrame | None = None) -> DataFrame:
    """Bring staged payments up to date with batch files that were sent again.

    ``old`` holds the lines of those files as they were staged, ``lines`` those of all staged
    batch files as they are now. Afterwards staged payments and the quarantine are as if only
    the new versions had ever arrived: a key that a new version lacks gets its rows from the
    next file holding it. Rows of ``prior`` always stay. Only days whose rows change are
    rewritten. Returns the rows that staged payments lost or gained, with ``change``
    (``removed`` or ``added``); none if the new versions are staged already.
    """
    finish_loads(spark, root, TRANSACTIONS)
    run, key = jobs._run_folder(root, "replace_batch_files"), TRANSACTIONS.key
    columns, day = TRANSACTIONS.stored_schema.fieldNames(), TRANSACTIONS.partition_by
    before, names = jobs.parse_once(jobs.batch_lines(old), TRANSACTIONS, f"{run}/old")
    now, files = jobs.parse_once(jobs.batch_lines(lines), TRANSACTIONS, f"{run}/now")
    names = names.select("source_file")
    sent_again = now.join(names, "source_file", "left_semi")
    jobs.write_rejects(rejects(sent_again), names, root, TRANSACTIONS)

    good = good_rows(now, TRANSACTIONS)
    versions = good_rows(before, TRANSACTIONS).unionByName(good_rows(sent_again, TRANSACTIONS))
    versions = jobs._materialize(versions.select(*TRANSACTIONS.columns).distinct(), f"{run}/versions")
    held = rows_with_keys_of(jobs.touched_part(read_table(spark, root, TRANSACTIONS), versions, day), versions, key)
    right = merge_order_rows(rows_with_keys_of(good, versions, key), TRANSACTIONS)
    if prior is not None:
        right = new_rows(right, jobs.touched_part(prior, versions), key)
    right = jobs._materialize(with_partition_column(right, TRANSACTIONS).select(*columns), f"{run}/right")
    removed = held.select(*columns).exceptAll(right).select(F.lit("removed").alias("change"), "*")
    added = right.exceptAll(held.select(*columns)).select(F.lit("added").alias("change"), "*")
    changes = jobs._materialize(removed.unionByName(added), f"{run}/inserted")  # where refresh_late_days looks for touched days
    if changes.isEmpty():
        return changes

    jobs.tell_mart(spark, root, run)
    table, days = table_path(root, TRANSACTIONS), changes.select(F.col(day).alias("_day")).distinct()
    on_days = F.col(day).eqNullSafe(F.col("_day"))
    rows = right.join(F.broadcast(days), on_days, "left_semi")  # a row for each day at most
    replaced = _files_of(spark, table, day, days)
    if replaced:
        stored = spark.read.schema(TRANSACTIONS.stored_schema).option("basePath", table).parquet(*[f"{table}/{path}" for path in replaced])
        rows = rows.unionByName(new_rows(stored, versions, key))
    replace_files(rows.hint("rebalance", day), table, day, replaced, run.rsplit("/", 1)[-1])
    return changes


def correct_rates(spark: SparkSession, lines: DataFrame, root: str, base: str = BASE_CURRENCY, prior: DataFrame | None = None) -> DataFrame:
    """Stage a rate file, then let its last rate of each pair and day replace the staged ones.

    Rates of 0 or less correct nothing. A key that isn't staged as exactly one row with its
    last rate gets that row; all other rates stay, and only files that hold such a key are
    rewritten. Published days of corrected keys are restated, also if an earlier run stopped
    before it did so. Returns the turnover of those days before and after, one row per day
    and currency: date_update, currency_from, old_amount_total, new_amount_total.
    """
    result = jobs.stage_rates(spark, lines, root)
    finish_loads(spark, root, METRICS)
    run, key, table = jobs._run_folder(root, "correct_rates"), list(RATES.key), table_path(root, RATES)
    name, todo = run.rsplit("/", 1)[-1], f"{root.rstrip('/')}/_corrected_rates"
    last = F.max_by("currency_with_div", F.struct("source_file", "line_no")).alias("valid")
    valid = good_rows(result.parsed, RATES).where("currency_with_div > 0").groupBy(*key).agg(last)
    staged = read_table(spark, root, RATES)
    held = staged.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("currency_with_div").alias("rate"))
    wrong = held.join(valid, key).where("n > 1 OR NOT rate <=> valid")
    changes = jobs._materialize(wrong.select(*key, F.col("valid").alias("currency_with_div")), f"{run}/changes")
    if not changes.isEmpty():
        mark(spark, f"{todo}/open/{name}")
        files = staged.select(*key, F.col("_metadata.file_name").alias("file")).join(changes.select(*key), key, "left_semi")
        old = [f"/{row.file}" for row in files.select("file").distinct().collect()]
        kept = spark.read.schema(RATES.schema).parquet(*[f"{table}{path}" for path in old]).join(changes.select(*key), key, "left_anti")
        replace_files(kept.select(*RATES.columns).unionByName(changes.select(*RATES.columns)), table, None, old, name)

    corrections = folders_in(spark, f"{todo}/open")
    corrected = [f"{root.rstrip('/')}/_runs/{correction}/changes" for correction in corrections]
    days = spark.read.schema(RATES.schema).parquet(*corrected) if corrected else changes
    published = read_table(spark, root, METRICS)
    days = jobs._materialize(published.select("date_update").distinct().join(days, "date_update", "left_semi"), f"{run}/days")

    def turnover(column: str) -> DataFrame:
        rows = read_table(spark, root, METRICS).join(F.broadcast(days), "date_update", "left_semi")  # a row for each day at most
        return jobs._materialize(rows.select(*METRICS.key, F.col("amount_total").alias(column)), f"{run}/{column}")

    before = turnover("old_amount_total")
    _restate(spark, root, days, run, base, prior)
    report = before.join(turnover("new_amount_total"), list(METRICS.key), "full")
    move_all(spark, [(f"{todo}/open/{correction}", f"{todo}/done/{correction}") for correction in corrections])
    return report


def other_notation(field: Column, data_type: T.DataType) -> Column:
    """A whole number without its '.0', a time with a space in place of the 'T'; else unchanged."""
    if isinstance(data_type, T.LongType):
        return F.regexp_replace(field, r"^(-?[0-9]+)\.0\z", "$1")
    if isinstance(data_type, T.TimestampNTZType):
        return F.regexp_replace(field, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\z", "$1 $2")
    return field


def recover_rejects(spark: SparkSession, root: str, prior: DataFrame | None = None) -> DataFrame:
    """Stage quarantined batch lines whose values are only written in another notation.

    Lines rejected as ``bad_cast`` that load after :func:`other_notation` are merged like any
    batch and leave the quarantine, also if their key is staged already. All other rejects
    stay. Returns the inserted rows.
    """
    finish_loads(spark, root, TRANSACTIONS)
    run = jobs._run_folder(root, "recover_rejects")
    bad = jobs.read_rejects(spark, root, TRANSACTIONS).where("reason = 'bad_cast'")
    split = raw_fields(bad.select(F.col("source_file").alias("file_name"), "line_no", F.col("raw_record").alias("line")))
    repaired = [other_notation(F.get("_fields", F.lit(i)), TRANSACTIONS.type_of(c)) for i, c in enumerate(TRANSACTIONS.file_order)]
    parsed = parse_fields_of(split.withColumn("_fields", F.array(*repaired)), TRANSACTIONS)
    good = jobs._materialize(good_rows(parsed, TRANSACTIONS), f"{run}/repaired")

    columns = TRANSACTIONS.stored_schema.fieldNames()
    inserted = jobs.plan_good_rows(spark, good, root, run, prior=prior).select(*columns)
    name = run.rsplit("/", 1)[-1]
    if not inserted.isEmpty():
        append_once(inserted, root, TRANSACTIONS, name)
    if not good.isEmpty():
        files = good.select("source_file").distinct()
        rest = jobs.read_rejects(spark, root, TRANSACTIONS).join(files, "source_file", "left_semi")
        rest = rest.join(good.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
        jobs.write_rejects(rest, files, root, TRANSACTIONS)
    return inserted


def load_metrics(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load lines of daily mart files into the published mart, insert-only.

    Lines that cannot load go to the mart's quarantine. A good line is inserted if the mart
    lacks its day and currency; of several such lines the first by file and line number.
    Returns one row per data line: file_name, outcome (``inserted``, ``already_published`` or
    the reject reason) and the mart's columns, null for a rejected line.
    """
    finish_loads(spark, root, METRICS)
    run = jobs._run_folder(root, "load_metrics")
    parsed, files = jobs.parse_once(lines, METRICS, run)
    jobs.write_rejects(rejects(parsed), files, root, METRICS)
    key = list(METRICS.key)
    published = read_table(spark, root, METRICS).select(*key, F.lit(True).alias("published")).distinct()
    place = F.row_number().over(Window.partitionBy(*key).orderBy("source_file", "line_no"))
    good = good_rows(parsed, METRICS).withColumn("place", place).join(published, key, "left")
    new = F.col("published").isNull() & (F.col("place") == 1)
    good = good.select(F.col("source_file").alias("file_name"), F.when(new, "inserted").otherwise("already_published").alias("outcome"), *METRICS.columns)
    bad = rejects(parsed).select(
        F.col("source_file").alias("file_name"), F.col("reason").alias("outcome"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in METRICS.schema]
    )
    outcomes = jobs._materialize(good.unionByName(bad), f"{run}/outcomes")
    inserted = outcomes.where("outcome = 'inserted'").select(*METRICS.columns)
    if not inserted.isEmpty():
        append_once(inserted, root, METRICS, run.rsplit("/", 1)[-1])
    return outcomes


def _restate(spark: SparkSession, root: str, days: DataFrame, run: str, base: str, prior: DataFrame | None) -> None:
    """Replace the mart rows of published ``days`` by what the staged tables give now."""
    old = _files_of(spark, table_path(root, METRICS), "date_update", days)
    if not old:
        return
    first, last = days.agg(F.min("date_update"), F.max("date_update")).first()
    few = F.broadcast(days)  # a row for each published day at most
    payments = staged_rows(spark, root, TRANSACTIONS, prior).join(few.withColumnRenamed("date_update", "transaction_date"), "transaction_date", "left_semi")
    rates = read_table(spark, root, RATES).join(few, "date_update", "left_semi")
    rows = global_metrics(payments, rates, first, last, base, day_column=TRANSACTIONS.partition_by)
    replace_files(rows.repartition("date_update"), table_path(root, METRICS), "date_update", old, run.rsplit("/", 1)[-1])


def refresh_late_days(
    spark: SparkSession,
    rate_file_lines: DataFrame,
    batch_file_lines: DataFrame,
    root: str,
    base: str = BASE_CURRENCY,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Stage rates and batch files, then restate the published days that new rows touch.

    A published day is touched by a new payment or rate of that day, staged by this run or
    by any earlier one that no refresh has seen. Its mart rows become what the staged tables
    give now; all other days keep their rows, and no day is added. Returns the mart after
    it, with ``restated`` true on touched days.
    """
    jobs.stage_rates(spark, rate_file_lines, root)
    jobs.stage_transactions(spark, batch_file_lines, root, prior=prior)
    finish_loads(spark, root, METRICS)
    late = f"{root.rstrip('/')}/_late"
    runs = folders_in(spark, f"{late}/new")

    def days_of(column: str, rates: bool) -> DataFrame:
        own = [run for run in runs if run.startswith("stage_rates") == rates]
        by_day = [load for load in own if is_written(spark, jobs.streamed_rows(root, load))]
        written = [f"{root.rstrip('/')}/_runs/{run}/inserted" for run in own if run not in by_day]
        days = spark.read.schema(f"{column} date").parquet(*written) if written else spark.createDataFrame([], f"{column} date")
        if by_day:
            streamed = [jobs.streamed_rows(root, load) for load in by_day]
            days = days.union(spark.read.schema(f"{column} date").option("basePath", streamed[0].rsplit("/", 1)[0]).parquet(*streamed).select(column))
        return days.select(F.col(column).alias("date_update")).distinct()

    new = days_of("transaction_date", rates=False).union(days_of("date_update", rates=True))
    published = read_table(spark, root, METRICS)
    run = jobs._run_folder(root, "refresh")
    days = jobs._materialize(published.select("date_update").distinct().join(new, "date_update", "left_semi"), f"{run}/days")
    _restate(spark, root, days, run, base, prior)
    move_all(spark, [(f"{late}/new/{run}", f"{late}/seen/{run}") for run in runs])
    flags = days.withColumn("restated", F.lit(True))
    mart = read_table(spark, root, METRICS).join(F.broadcast(flags), "date_update", "left")
    return mart.select(*METRICS.columns, F.coalesce("restated", F.lit(False)).alias("restated"))


def compact(spark: SparkSession, root: str, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Merge the small files of a table that is stored by day.

    A day below ``SMALL_DAY`` bytes becomes one file; a larger one that holds small files is
    written as files of about ``FILE_SIZE``. Rows don't change. Returns the day column (null
    for rows without a day), files_before and files_after.
    """
    finish_loads(spark, root, spec)
    table, day = table_path(root, spec), spec.partition_by
    files = table_files(spark, table)
    before = _sizes(files)
    several = {folder: sizes for folder, sizes in before.items() if len(sizes) > 1}
    small = [folder for folder, sizes in several.items() if sum(sizes) < SMALL_DAY]
    parts = {folder: max(1, sum(sizes) // FILE_SIZE) for folder, sizes in several.items() if folder not in small and min(sizes) < SMALL_DAY // 2}
    rows = None
    if parts:
        folders = [f"{table}/{folder}" for folder in parts]
        rows = spark.read.schema(spec.stored_schema).option("basePath", table).parquet(*folders)
        n_parts = _by_day(spark, parts, day, "n_parts bigint").withColumnRenamed(day, "_day")
        dealt = rows.select("*", F.col("_metadata.row_index").alias("_row")).join(F.broadcast(n_parts), F.col(day).eqNullSafe(F.col("_day")))
        dealt = dealt.withColumn("_part", F.pmod("_row", "n_parts")).repartition(day, "_part")
        rows = dealt.select(*spec.stored_schema.fieldNames())
    if parts or small:
        stored = T.StructType([field for field in spec.stored_schema if field.name != day])
        whole = {folder: spark.read.schema(stored).parquet(f"{table}/{folder}").coalesce(1) for folder in small}
        old = [f"{folder}/{name}" for folder, name, _ in files if folder in parts or folder in whole]
        replace_files(rows, table, day, old, jobs._run_folder(root, "compact").rsplit("/", 1)[-1], whole)
    after = _sizes(table_files(spark, table))
    counts = {folder: (len(sizes), len(after[folder])) for folder, sizes in before.items()}
    return _by_day(spark, counts, day, "files_before bigint, files_after bigint")


def compact_payments(spark: SparkSession, root: str) -> DataFrame:
    """Compact the staged payments; per day its rows, the sum of amounts and its files before and after."""
    files, day = compact(spark, root), TRANSACTIONS.partition_by
    rows = read_table(spark, root, TRANSACTIONS).groupBy(day).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("amount_sum")
    )
    files = files.withColumnRenamed(day, "_day")
    return rows.join(files, F.col(day).eqNullSafe(F.col("_day"))).drop("_day")


def _sizes(files: list[tuple[str, str, int]]) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for folder, _, size in files:
        found.setdefault(folder, []).append(size)
    return found


def _by_day(spark: SparkSession, values: dict[str, object], day: str, columns: str) -> DataFrame:
    """One row for each partition folder: its day and its values."""
    rows = []
    for folder, value in values.items():
        text = folder.removeprefix(f"{day}=")
        rows.append((None if text == NO_VALUE else text, *(value if isinstance(value, tuple) else (value,))))
    return spark.createDataFrame(rows, f"{day} string, {columns}").withColumn(day, F.col(day).cast("date"))
