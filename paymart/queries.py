"""Ready-to-run reports and jobs over one folder of input tables.

Every function takes a Spark session and the folder holding the input tables
(``payments``, ``payment_files``, ``rate_history``, ``rate_lines`` and
``daily_metrics``, each as ``<name>.parquet``) and returns a DataFrame. Jobs that
write tables work in a fresh folder under the session's checkpoint folder, seeded
from the inputs, so the input folder itself is only read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart import jobs, upkeep
from paymart.operators import audits, currency, filters, merge, metrics, preview, timelines, tracing, validate
from paymart.plans import load_sql, run_sql
from paymart.session import new_workspace
from paymart.sources import inputs, jdbc, sinks, tables
from paymart.specs import BASE_CURRENCY, METRICS, RATES, TRANSACTION_COLUMNS, TRANSACTIONS

D = _dt.date


# ---------------------------------------------------------------- the mart


def global_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The daily per-currency mart over all staged days, base currency 430."""
    return metrics.global_metrics(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def global_metrics_for_day(spark: SparkSession, folder: str, day: str = "2022-10-15", base: str = BASE_CURRENCY) -> DataFrame:
    """The mart for one day as a parameterized SQL statement with bound values."""
    return run_sql(
        spark,
        load_sql("mart_for_day_parameterized"),
        views={"payments": inputs.payments(spark, folder), "rate_history": inputs.rate_history(spark, folder)},
        day=_dt.date.fromisoformat(day),
        base=base,
    )


def account_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency, day and sender: converted turnover and operation count."""
    converted = currency.to_base_currency(inputs.payments(spark, folder), inputs.rate_history(spark, folder))
    return metrics.account_daily(converted)


def convert_to_base(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible distinct payments with each of their same-day rates into the base."""
    converted = currency.to_base_currency(inputs.payments(spark, folder), inputs.rate_history(spark, folder))
    return converted.select(*TRANSACTION_COLUMNS, "rate")


def rate_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment joined to every rate quoted from its currency that day."""
    return currency.join_rates(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged payments without repeated copies, with the number of copies."""
    return merge.distinct_rows(inputs.payments(spark, folder), TRANSACTION_COLUMNS)


def base_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rates from or into the base currency."""
    return filters.base_quotes(inputs.rate_history(spark, folder))


def eligible_payments(spark: SparkSession, folder: str, day: str = "2022-10-20") -> DataFrame:
    """One business day's completed payments from valid senders."""
    return filters.eligible(inputs.payments(spark, folder), day, day).select(*TRANSACTION_COLUMNS)


def range_metrics(spark: SparkSession, folder: str, first: str = "2022-10-01", last: str = "2022-10-31") -> DataFrame:
    """Per currency over a date range, senders counted once across the range."""
    return metrics.range_metrics(inputs.payments(spark, folder), inputs.rate_history(spark, folder), first, last)


def turnover_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's turnover by country and transaction type, with subtotals and the day's total."""
    return metrics.turnover_breakdown(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


# ---------------------------------------------------------------- audits


def missing_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Completed payments the mart drops for want of a same-day rate."""
    return audits.missing_rate_report(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def double_counted_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Completed payments counted once per conflicting rate."""
    return audits.double_counted_payments(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def amount_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete merge keys staged with several amounts."""
    return audits.amount_conflicts(inputs.payments(spark, folder))


def null_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete-key rows staged more than once."""
    return audits.null_key_duplicates(inputs.payments(spark, folder))


def multi_status_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Operations staged under several statuses."""
    return audits.multi_status_operations(inputs.payments(spark, folder))


def rate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per rate day: base quotes, currencies quoting into the base, conflicting keys."""
    return audits.rate_coverage(inputs.rate_history(spark, folder))


def rate_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rate keys holding more than one row."""
    return validate.key_violations(inputs.rate_history(spark, folder), RATES.key)


def incoming_rate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the incoming rate file with several rates, and whether already staged."""
    good = validate.good_rows(validate.parse_lines(inputs.rate_lines(spark, folder), RATES), RATES)
    good = good.select(*RATES.columns).distinct()
    return audits.incoming_rate_conflicts(good, inputs.rate_history(spark, folder))


def metrics_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Published mart against a recomputation from staged data."""
    published = inputs.daily_metrics(spark, folder)
    first, last = published.agg(F.min("date_update"), F.max("date_update")).first()
    recomputed = metrics.global_metrics(inputs.payments(spark, folder), inputs.rate_history(spark, folder), first, last)
    return audits.metrics_drift(published, recomputed)


def status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose status is 'done' but for case or blanks, which the mart leaves out."""
    return audits.status_variants(inputs.payments(spark, folder))


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Payment days without a same-day rate into the base, with the last quoted day."""
    return audits.rate_gaps(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def top_sender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and currency, the turnover share of the five largest senders."""
    return audits.top_sender_share(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def chargeback_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and currency of the mart, the turnover that was charged back later."""
    return audits.chargeback_impact(inputs.payments(spark, folder), inputs.rate_history(spark, folder))


def account_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Money sent, received and the balance of every account, by currency and day."""
    return timelines.account_ledger(inputs.payments(spark, folder))


def trace_charged_back_money(spark: SparkSession, folder: str) -> DataFrame:
    """Charged-back payments and those that passed their money on within a day each."""
    return tracing.trace_chargebacks(inputs.payments(spark, folder), new_workspace(spark, "chargeback_trace"))


def operation_history(spark: SparkSession, folder: str) -> DataFrame:
    """The statuses of every operation, each with the period it held."""
    return timelines.operation_history(inputs.payments(spark, folder))


# ---------------------------------------------------------------- lines and files


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five data lines of every batch file and the rate file."""
    lines = inputs.payment_files(spark, folder).unionByName(inputs.rate_lines(spark, folder))
    return preview.preview_lines(lines, 5)


def rate_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The rate file as text fields by position, no type guessing."""
    return validate.file_field_scan(inputs.rate_lines(spark, folder), 4)


def batch_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered batch files in numeric order with line counts and the first gap."""
    lines = inputs.payment_files(spark, folder)
    per_file = lines.groupBy("file_name").agg(F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("data_lines"))
    numbered = merge.loadable_files(per_file.select("file_name"))
    return numbered.join(per_file, "file_name").select(
        "batch_no", "file_name", "data_lines", (F.col("data_lines") == 0).alias("header_only"), "loadable"
    )


def _parsed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return validate.parse_lines(inputs.payment_files(spark, folder), TRANSACTIONS)


def transaction_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Batch data lines that load, typed, with their origin."""
    return validate.good_rows(_parsed_batches(spark, folder), TRANSACTIONS)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Batch data lines that do not load, with the first failure."""
    return validate.rejects(_parsed_batches(spark, folder))


def rate_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rate file lines that do not load, with the first failure."""
    return validate.rejects(validate.parse_lines(inputs.rate_lines(spark, folder), RATES))


def typed_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Batch lines with nine fields, converted, naming fields that fail to convert."""
    return validate.coerce(inputs.payment_files(spark, folder), TRANSACTIONS)


def column_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Text values of batch lines over their byte limits."""
    return validate.check_columns(inputs.payment_files(spark, folder), TRANSACTIONS)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per file and reason over batch files and the rate file."""
    both = transaction_rejects(spark, folder).unionByName(rate_rejects(spark, folder))
    return audits.reject_summary(both)


def dedup_within_file(spark: SparkSession, folder: str) -> DataFrame:
    """Good batch rows with exact repeats inside one file collapsed."""
    good = transaction_lines_load(spark, folder)
    return merge.dedup_per_file(good, TRANSACTION_COLUMNS)


def new_rows_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Batch rows whose merge key is not staged yet."""
    path = f"{new_workspace(spark, 'new_rows')}/batch"
    dedup_within_file(spark, folder).drop("n_copies").write.parquet(path)  # read for its times, its keys and its rows
    source = spark.read.parquet(path)
    staged = jobs.touched_part(inputs.payments(spark, folder), source)
    fresh = merge.new_rows(source, staged, TRANSACTIONS.key)
    return fresh.select("source_file", *TRANSACTION_COLUMNS)


def merge_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each merge key's rows from the earliest batch file holding it."""
    ordered = merge.merge_order_rows(transaction_lines_load(spark, folder), TRANSACTIONS)
    return ordered.select("batch_no", *TRANSACTION_COLUMNS)


def batch_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What staging does with every line of the batch files."""
    lines = jobs.batch_lines(inputs.payment_files(spark, folder))
    parsed, _ = jobs.parse_once(lines, TRANSACTIONS, new_workspace(spark, "line_outcomes"))
    staged = jobs.touched_part(inputs.payments(spark, folder), validate.good_rows(parsed, TRANSACTIONS))
    return audits.line_outcomes(parsed, staged, TRANSACTIONS.key)


# ---------------------------------------------------------------- jobs


def _staging_root(
    spark: SparkSession,
    folder: str,
    label: str,
    with_mart: bool = False,
    with_rates: bool = False,
    with_payments: bool = False,
) -> str:
    """A fresh table root. The small rate and mart tables are copied in when asked;
    the payments table is copied only where its day layout is the point, otherwise
    jobs read it in place as ``prior``."""
    root = new_workspace(spark, label)
    if with_payments:
        jobs.seed(spark, root, TRANSACTIONS, inputs.payments(spark, folder))
    if with_rates:
        jobs.seed(spark, root, RATES, inputs.rate_history(spark, folder))
    if with_mart:
        jobs.seed(spark, root, METRICS, inputs.daily_metrics(spark, folder))
    return root


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows staging all batch files inserts into the staged payments."""
    root = _staging_root(spark, folder, "stage_transactions")
    prior = inputs.payments(spark, folder)
    return jobs.stage_transactions(spark, inputs.payment_files(spark, folder), root, prior=prior).inserted


def stage_transactions_reference_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Staging with plain SQL key equality: incomplete keys are always inserted."""
    root = _staging_root(spark, folder, "stage_transactions_sql_nulls")
    prior = inputs.payments(spark, folder)
    return jobs.stage_transactions(spark, inputs.payment_files(spark, folder), root, null_keys="sql", prior=prior).inserted


def stage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows staging the rate file inserts into the staged rates."""
    root = new_workspace(spark, "stage_rates")
    jobs.seed(spark, root, RATES, inputs.rate_history(spark, folder))
    return jobs.stage_rates(spark, inputs.rate_lines(spark, folder), root).inserted


def restage_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Staging run twice over the same files: the replay adds nothing."""
    root = _staging_root(spark, folder, "restage_replay")
    lines = inputs.payment_files(spark, folder)
    prior = inputs.payments(spark, folder)
    rows = []
    for run in (1, 2):
        result = jobs.stage_transactions(spark, lines, root, prior=prior)
        staged = tables.staged_rows(spark, root, TRANSACTIONS, prior).count()
        rejected = jobs.read_rejects(spark, root, TRANSACTIONS).count()
        rows.append((run, result.rows_inserted, staged, rejected))
    return spark.createDataFrame(rows, "run int, rows_inserted bigint, staged_rows bigint, reject_rows bigint")


def publish_daily(spark: SparkSession, folder: str, run_date: str = "2022-10-25") -> DataFrame:
    """Rows a run date inserts into the mart for its previous business day."""
    root = _staging_root(spark, folder, "publish_daily", with_mart=True, with_rates=True)
    return jobs.publish(spark, root, run_date, prior=inputs.payments(spark, folder))


def publish_daily_restate(spark: SparkSession, folder: str, run_date: str = "2022-10-16") -> DataFrame:
    """The mart's rows for one business day after replacing it with a recomputation."""
    root = _staging_root(spark, folder, "publish_daily_restate", with_mart=True, with_rates=True)
    return jobs.publish(spark, root, run_date, restate=True, prior=inputs.payments(spark, folder))


def backfill(spark: SparkSession, folder: str, first_run: str = "2022-10-01", last_run: str = "2022-11-01") -> DataFrame:
    """Rows a range of run dates inserts into the mart."""
    root = _staging_root(spark, folder, "backfill", with_mart=True, with_rates=True)
    return jobs.backfill(spark, root, first_run, last_run, prior=inputs.payments(spark, folder))


def merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Computed mart rows of all days that the published mart lacks."""
    root = _staging_root(spark, folder, "merge_metrics", with_mart=True, with_rates=True)
    return jobs.merge_metrics(spark, root, prior=inputs.payments(spark, folder))


def daily_run(spark: SparkSession, folder: str, run_date: str = "2022-11-02") -> DataFrame:
    """Stage the rate file and batch files, then publish the previous day."""
    root = _staging_root(spark, folder, "daily_run", with_mart=True, with_rates=True)
    return jobs.daily_run(
        spark,
        inputs.rate_lines(spark, folder),
        inputs.payment_files(spark, folder),
        root,
        run_date,
        prior=inputs.payments(spark, folder),
    )


def apply_amount_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge keys whose staged amounts were replaced by those of a later batch file."""
    root = _staging_root(spark, folder, "amount_corrections", with_payments=True)
    return upkeep.correct_amounts(spark, inputs.payment_files(spark, folder), root)


def apply_rate_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Turnover of the published days whose rates the rate file corrected, before and after."""
    root = _staging_root(spark, folder, "rate_corrections", with_mart=True, with_rates=True)
    prior = inputs.payments(spark, folder)
    jobs.merge_metrics(spark, root, prior=prior)
    return upkeep.correct_rates(spark, inputs.rate_lines(spark, folder), root, prior=prior)


def recover_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted from quarantined lines whose values are only written differently."""
    root = _staging_root(spark, folder, "recover_rejects")
    prior = inputs.payments(spark, folder)
    jobs.stage_transactions(spark, inputs.payment_files(spark, folder), root, prior=prior)
    return upkeep.recover_rejects(spark, root, prior)


def refresh_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """The mart after restating the published days that newly staged rows touch."""
    root = _staging_root(spark, folder, "refresh_late_days", with_mart=True, with_rates=True)
    lines, rate_lines = inputs.payment_files(spark, folder), inputs.rate_lines(spark, folder)
    return upkeep.refresh_late_days(spark, rate_lines, lines, root, prior=inputs.payments(spark, folder))


def late_rows_after_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Newly staged completed payments for days and currencies already published."""
    root = _staging_root(spark, folder, "late_rows")
    prior = inputs.payments(spark, folder)
    inserted = jobs.stage_transactions(spark, inputs.payment_files(spark, folder), root, prior=prior).inserted
    return audits.late_rows_after_publish(inserted, inputs.daily_metrics(spark, folder))


def daily_metrics_export(spark: SparkSession, folder: str) -> DataFrame:
    """The mart written as one CSV per business day, read back."""
    path = new_workspace(spark, "daily_metrics_export")
    sinks.export_daily(global_metrics(spark, folder), path)
    return sinks.read_daily(spark, path)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct good rate lines written as headered CSV and read back."""
    good = validate.good_rows(validate.parse_lines(inputs.rate_lines(spark, folder), RATES), RATES)
    rows = good.select(*RATES.file_order).distinct()
    path = new_workspace(spark, "csv_sink")
    sinks.write_csv(rows, path)
    return sinks.read_csv(spark, path, RATES.file_schema)


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Payments stored by transaction day, with the row count of each partition."""
    root = _staging_root(spark, folder, "partitioned_write", with_payments=True)
    stored = tables.read_table(spark, root, TRANSACTIONS)
    return stored.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("n_rows"))


def payments_day_scan(spark: SparkSession, folder: str, first: str = "2022-10-10", last: str = "2022-10-16") -> DataFrame:
    """Staged payments of a day range, read from the day partitions only."""
    root = _staging_root(spark, folder, "payments_day_scan", with_payments=True)
    return tables.read_table(spark, root, TRANSACTIONS, days=(D.fromisoformat(first), D.fromisoformat(last)))


def clustered_write(spark: SparkSession, folder: str, buckets: int = 16) -> DataFrame:
    """Payments stored in 16 buckets by sender, sorted within buckets, read back."""
    path = new_workspace(spark, "clustered_write")
    table = f"payments_by_sender_{path.rsplit('-', 1)[-1]}"
    tables.save_bucketed_table(inputs.payments(spark, folder), table, TRANSACTIONS.cluster_by, TRANSACTIONS.sort_by, buckets, f"{path}/payments")
    return spark.table(table).select(*TRANSACTION_COLUMNS)


def clone_empty_table(spark: SparkSession, folder: str) -> DataFrame:
    """An empty scratch table created like the staged transactions table."""
    root = _staging_root(spark, folder, "clone_empty_table", with_payments=True)
    suffix = root.rsplit("-", 1)[-1]
    source = f"staged_transactions_{suffix}"
    scratch = "staged_transactions_tmp"
    tables.create_table(spark, source, TRANSACTIONS, tables.table_path(root, TRANSACTIONS))
    spark.sql(f"MSCK REPAIR TABLE {source}")
    tables.empty_like(spark, source, scratch, f"{root}/scratch")
    fields = spark.table(scratch).schema.fields
    n = spark.table(scratch).count()
    rows = [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, n_rows bigint")


def warehouse_exchange(spark: SparkSession, folder: str) -> DataFrame:
    """The mart loaded into a database table and fetched back by query.

    The JDBC URL comes from ``spark.paymart.jdbc.url``. Without it, on a local master,
    an embedded Derby database in a fresh work folder is used; it lives inside this
    process only.
    """
    url = jdbc.configured_url(spark)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {jdbc.URL_SETTING} to the warehouse JDBC URL")
        db = new_workspace(spark, "warehouse").replace("file:", "")
        url = f"jdbc:derby:{db}/db;create=true"
    mart = global_metrics(spark, folder)
    jdbc.write_jdbc(mart, url, "global_metrics", column_types="currency_from VARCHAR(200)")
    # The writer quotes column names, so the database keeps them in lower case.
    columns = ", ".join(f'"{c}"' for c in METRICS.columns)
    fetched = jdbc.read_jdbc(spark, url, f"SELECT {columns} FROM global_metrics")
    return fetched.select([F.col(f.name).cast(f.dataType) for f in METRICS.schema.fields])


# ---------------------------------------------------------------- approximate
