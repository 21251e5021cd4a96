"""Incremental staging of batch files as a Structured Streaming job.

Batch files land whole (written elsewhere and renamed into the landing folder) in
ascending number. A file stream picks up each new file once; its progress lives in
the checkpoint. A micro-batch takes all files that have arrived, however many, and runs
the staging rules of :func:`paymart.jobs.stage_transactions` against the staged table as
earlier files left it. Those rules apply files in ascending number, so the end result
equals the batch job. No watermark is set: late rows are staged like any other.

Each micro-batch is made idempotent, so a replay after a failure neither loses nor
repeats rows:

1. its lines are parsed in one pass, and its planned insertions are written once under a
   name made of the stream and the micro-batch, and reused on a replay;
2. planned rows are written once and moved into the staged table;
3. rejects and monitor tables are replaced per file or per day, never appended;
4. last, each file is noted as staged by its path and time of change.

A file noted as staged is left out by every later stream on the same tables, so a lost
checkpoint, a second one or another landing folder neither skips nor repeats a file.

Monitor tables kept next to the staged data (all under ``<root>/_stream``):

``progress``        per file: data lines, good lines, rejected lines, rows inserted
``reject_counts``   per file and reason: rejected lines
``file_max``        per file: its number and greatest transaction time
``late_rows``       good lines more than a day behind earlier files' latest time
``account_totals``  per currency, day and sender: converted totals of inserted rows
``live_mart``       the daily mart over the staged tables, refreshed per touched day

A stream keeps the monitors it is asked for. Rates staged after their payments reach
``account_totals`` and ``live_mart`` with the next file, or at once through
:func:`follow_rates`.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart import jobs
from paymart.jobs import PLANNED_SCHEMA
from paymart.operators.currency import base_rate_lookup, to_base_currency
from paymart.operators.merge import batch_number
from paymart.operators.metrics import account_daily, global_metrics
from paymart.operators.validate import good_rows
from paymart.sources.files import line_place
from paymart.sources.moves import append_once, is_marked, mark_all
from paymart.sources.tables import read_table, staged_rows
from paymart.specs import BASE_CURRENCY, METRICS, RATES, TRANSACTIONS

BATCH_GLOB = "transactions_batch_*.csv"
MONITORS = ("progress", "reject_counts", "late_rows", "account_totals", "live_mart")


def stream_folder(root: str) -> str:
    return f"{root.rstrip('/')}/_stream"


def _overwrite(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _on_days(df: DataFrame, days: list[str], column: str = "transaction_date") -> DataFrame:
    """Rows of the given days; a range on the transaction time also reaches scans without the day column."""
    df = df.where(F.col(column).isin([F.lit(day).cast("date") for day in days]))
    if "transaction_dt" in df.columns:
        first, last = f"{min(days)} 00:00:00", f"{max(days)} 23:59:59.999999"
        df = df.where(F.col("transaction_dt").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    return df


def read_batch_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of batch files arriving in ``landing``, with file name and place."""
    reader = spark.readStream.format("text").option("pathGlobFilter", BATCH_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(landing).select(
        F.col("_metadata.file_name").alias("file_name"),
        line_place().alias("place"),
        F.col("value").alias("line"),
    )


class MicroBatchStager:
    """The ``foreachBatch`` handler: stage one micro-batch of whole files."""

    def __init__(
        self,
        root: str,
        null_keys: str = "row",
        monitors: Collection[str] = MONITORS,
        base: str = BASE_CURRENCY,
        prior: DataFrame | None = None,
        provider: str | None = None,
    ):
        if unknown := set(monitors) - set(MONITORS):
            raise ValueError(f"unknown monitors: {sorted(unknown)}")
        self.root = root.rstrip("/")
        self.prior = prior
        self.null_keys = null_keys
        self.monitors = monitors
        self.base = base
        self.folder = stream_folder(root)
        self.provider = provider

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load = f"stream-{stream}-{epoch}"
        run = f"{self.root}/_runs/{load}"
        lines = batch.withColumn("row_id", F.monotonically_increasing_id())
        if self.provider:
            lines = lines.withColumn("file_name", F.concat(F.lit(f"{self.provider}/"), "file_name"))
        parsed, files = jobs.parse_once(lines, TRANSACTIONS, run)
        # The file source itself lists the files of a micro-batch on the driver.
        arrived = {row["source_file"]: self._note(row["path"], row["modified"]) for row in files.collect()}
        new = {name: note for name, note in arrived.items() if not is_marked(spark, note)}
        if not new:
            return
        if len(new) < len(arrived):
            parsed, files = (df.where(F.col("source_file").isin(list(new))) for df in (parsed, files))
        by_day = jobs.streamed_rows(self.root, load)
        planned = jobs.plan_insertions(spark, parsed, files, self.root, run, self.null_keys, self.prior, by_day)
        append_once(planned.drop("source_file"), self.root, TRANSACTIONS, load, laid_out=True)
        self._monitor(spark, files, parsed, planned)
        mark_all(spark, list(new.values()))

    def _note(self, path: str, modified) -> str:
        return f"{self.folder}/staged/{hashlib.sha256(f'{path} {modified}'.encode()).hexdigest()}"

    def _monitor(self, spark: SparkSession, files: DataFrame, parsed: DataFrame, planned: DataFrame) -> None:
        if "progress" in self.monitors:
            self._progress(files, parsed, planned)
        if "reject_counts" in self.monitors:
            counts = parsed.where(F.col("reason").isNotNull()).groupBy("source_file", "reason").agg(
                F.count(F.lit(1)).alias("n_lines")
            )
            _overwrite(counts.select("reason", "n_lines", "source_file"), f"{self.folder}/reject_counts", "source_file")
        if "late_rows" in self.monitors:
            self._late_rows(spark, files.where("data_lines > 0").select("source_file"), good_rows(parsed, TRANSACTIONS))
        if {"account_totals", "live_mart"} & set(self.monitors):
            self.refresh_days(spark, planned.select("transaction_date"))

    def _progress(self, files: DataFrame, parsed: DataFrame, planned: DataFrame) -> None:
        good_per_file = good_rows(parsed, TRANSACTIONS).groupBy("source_file").agg(F.count(F.lit(1)).alias("good_lines"))
        inserted_per_file = planned.groupBy("source_file").agg(F.count(F.lit(1)).alias("inserted_rows"))
        progress = (
            files.join(good_per_file, "source_file", "left")
            .join(inserted_per_file, "source_file", "left")
            .select(
                "data_lines",
                F.coalesce("good_lines", F.lit(0)).alias("good_lines"),
                (F.col("data_lines") - F.coalesce("good_lines", F.lit(0))).alias("rejected_lines"),
                F.coalesce("inserted_rows", F.lit(0)).alias("inserted_rows"),
                "source_file",
            )
        )
        _overwrite(progress, f"{self.folder}/progress", "source_file")

    def refresh_days(self, spark: SparkSession, paid: DataFrame) -> None:
        """Recompute the day tables for the days of ``paid`` and those with rates not used so far."""
        f = self.folder
        rates = base_rate_lookup(read_table(spark, self.root, RATES), self.base)
        used = _read_or_empty(spark, f"{f}/rates_used", "currency_code string, transaction_date date, rate double")
        step = uuid.uuid4().hex
        new_rates = jobs._materialize(rates.subtract(used.select(*rates.columns)), f"{f}/new_rates/{step}")
        touched = paid.select("transaction_date").union(new_rates.select("transaction_date")).distinct()
        # As text: one entry for each calendar day at most.
        days = [r[0] for r in touched.select(F.col("transaction_date").cast("string")).collect() if r[0] is not None]
        if days and "account_totals" in self.monitors:
            self._account_totals(spark, days)
        if days and "live_mart" in self.monitors:
            self._live_mart(spark, days)
        new_rates.write.mode("append").parquet(f"{f}/rates_used")

    def _late_rows(self, spark: SparkSession, files: DataFrame, good: DataFrame) -> None:
        f = self.folder
        batch_max = (
            good.groupBy("source_file")
            .agg(F.max("transaction_dt").alias("max_dt"))
            .join(files, "source_file", "right")
            .withColumn("batch_no", batch_number(F.col("source_file")))
        )
        _overwrite(batch_max.select("batch_no", "max_dt", "source_file"), f"{f}/file_max", "source_file")
        # One row per file: small, so a single ordered window over all files is cheap.
        every = _read_or_empty(spark, f"{f}/file_max", "batch_no bigint, max_dt timestamp_ntz, source_file string")
        before = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
        seen = every.withColumn("max_seen", F.max("max_dt").over(before))
        mine = seen.join(files, "source_file", "left_semi").select("source_file", "max_seen")
        late = (
            good.where(F.col("transaction_dt").isNotNull())
            .join(mine, "source_file")
            .where(F.col("transaction_dt") < F.col("max_seen") - F.expr("INTERVAL 24 HOURS"))
            .select("line_no", "transaction_dt", "max_seen", "source_file")
        )
        _overwrite(late, f"{f}/late_rows", "source_file")

    def _account_totals(self, spark: SparkSession, days: list) -> None:
        inserted = _read_or_empty(spark, f"{self.folder}/inserted", PLANNED_SCHEMA)
        inserted = _on_days(inserted, days)
        rates = _on_days(read_table(spark, self.root, RATES), days, "date_update")
        totals = account_daily(to_base_currency(inserted, rates, self.base, day_column="transaction_date"))
        _overwrite(totals, f"{self.folder}/account_totals", "transaction_date")

    def _live_mart(self, spark: SparkSession, days: list) -> None:
        tx = _on_days(staged_rows(spark, self.root, TRANSACTIONS, self.prior), days)
        rates = _on_days(read_table(spark, self.root, RATES), days, "date_update")
        mart = global_metrics(tx, rates, base=self.base, day_column="transaction_date")
        _overwrite(mart.select(*METRICS.columns), f"{self.folder}/live_mart", METRICS.partition_by)


def bootstrap_live_mart(
    spark: SparkSession, root: str, base: str = BASE_CURRENCY, prior: DataFrame | None = None
) -> None:
    """Fill the live mart from the staged tables before the stream starts."""
    tx = staged_rows(spark, root, TRANSACTIONS, prior)
    rates = read_table(spark, root, RATES)
    mart = global_metrics(tx, rates, base=base, day_column="transaction_date")
    _overwrite(mart.select(*METRICS.columns), f"{stream_folder(root)}/live_mart", METRICS.partition_by)
    base_rate_lookup(rates, base).write.mode("overwrite").parquet(f"{stream_folder(root)}/rates_used")


def follow_rates(
    spark: SparkSession,
    root: str,
    monitors: Collection[str] = ("account_totals", "live_mart"),
    base: str = BASE_CURRENCY,
    prior: DataFrame | None = None,
) -> None:
    """Bring the day tables up to date with rates staged since they were last written.

    Call it after staging rates while no file is being staged. Takes the same ``monitors``,
    ``base`` and ``prior`` as the stream.
    """
    stager = MicroBatchStager(root, monitors=monitors, base=base, prior=prior)
    stager.refresh_days(spark, spark.createDataFrame([], "transaction_date date"))


def stage_incremental(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    null_keys: str = "row",
    max_files_per_trigger: int | None = None,
    monitors: Collection[str] = MONITORS,
    available_now: bool = True,
    base: str = BASE_CURRENCY,
    prior: DataFrame | None = None,
    provider: str | None = None,
) -> StreamingQuery:
    """Start staging the batch files of ``landing`` as they arrive.

    With ``available_now`` the query processes what has landed and stops; a later
    start with the same ``checkpoint`` resumes with the files that arrived since.
    ``prior`` holds rows staged before outside ``root`` (read, never rewritten).
    ``max_files_per_trigger`` bounds the files of one micro-batch; all that have arrived
    otherwise. ``monitors`` names the monitor tables to keep. ``provider`` goes in front of
    the file names, as in ``a/transactions_batch_1.csv``, where several folders hold the same
    names.
    """
    stream = read_batch_stream(spark, landing, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(MicroBatchStager(root, null_keys, monitors, base, prior, provider))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ readers


def inserted_rows(spark: SparkSession, root: str, with_source: bool = False) -> DataFrame:
    """Every row that streams inserted, in stored column order, after its file if asked for."""
    df = _read_or_empty(spark, f"{stream_folder(root)}/inserted", PLANNED_SCHEMA)
    return df.select(*(["source_file"] if with_source else []), *TRANSACTIONS.stored_schema.fieldNames())


def file_progress(spark: SparkSession, root: str) -> DataFrame:
    df = _read_or_empty(
        spark,
        f"{stream_folder(root)}/progress",
        "data_lines bigint, good_lines bigint, rejected_lines bigint, inserted_rows bigint, source_file string",
    )
    return df.select("source_file", "data_lines", "good_lines", "rejected_lines", "inserted_rows")


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    df = _read_or_empty(spark, f"{stream_folder(root)}/reject_counts", "reason string, n_lines bigint, source_file string")
    return df.groupBy("reason").agg(F.sum("n_lines").cast("bigint").alias("n_lines"))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    df = _read_or_empty(
        spark,
        f"{stream_folder(root)}/late_rows",
        "line_no bigint, transaction_dt timestamp_ntz, max_seen timestamp_ntz, source_file string",
    )
    return df.select("source_file", "line_no", "transaction_dt", "max_seen")


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    df = _read_or_empty(
        spark,
        f"{stream_folder(root)}/account_totals",
        "currency_code string, account_number_from bigint, amount_total double, cnt_transactions bigint, transaction_date date",
    )
    return df.select("currency_code", "transaction_date", "account_number_from", "amount_total", "cnt_transactions")


def live_mart(spark: SparkSession, root: str) -> DataFrame:
    df = _read_or_empty(
        spark,
        f"{stream_folder(root)}/live_mart",
        "currency_from string, amount_total double, cnt_transactions bigint, "
        "avg_transactions_per_account double, cnt_accounts_make_transactions bigint, date_update date",
    )
    return df.select(*METRICS.columns)
