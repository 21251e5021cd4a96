"""Batch files that arrived together are staged in one load; every row is invented for the tests."""

import pytest
from pyspark.sql import functions as F

from paymart import jobs, upkeep
from paymart.session import new_workspace
from paymart.sources.moves import append_once, finish_loads, folders_in, is_written, table_files
from paymart.specs import TRANSACTIONS
from paymart.streaming import staging
from test_live_mart import rate
from test_loads import batch_lines, land
from test_reloads import line

FILES = {
    "transactions_batch_10.csv": [line(amount="7"), line(operation_id="late", transaction_dt="2022-10-01 09:00:00")],
    "transactions_batch_2.csv": [line(amount="5"), line(operation_id="b", transaction_dt="2022-10-03 10:00:00"), "x"],
    "transactions_batch_9.csv": ["y", line(operation_id="b", transaction_dt="2022-10-03 10:00:00")],
    "transactions_batch_11.csv": [],
}


@pytest.fixture(scope="module")
def root(spark):
    """Tables after a stream took in all files, with every monitor."""
    root = new_workspace(spark, "arrivals")
    jobs.seed(spark, root, jobs.RATES, rate(spark, 2.0))
    land(spark, f"{root}/in", FILES)
    staging.stage_incremental(spark, f"{root}/in", root, f"{root}/progress").awaitTermination()
    assert len(folders_in(spark, f"{root}/_loads/{TRANSACTIONS.name}/done")) == 1
    return root


def test_account_totals_over_all_files(spark, root):
    rows = staging.account_totals(spark, root).collect()
    assert [(r.account_number_from, str(r.transaction_date), r.amount_total, r.cnt_transactions) for r in rows] == [(1, "2022-10-01", 20.0, 2)]


def test_progress_of_every_file(spark, root):
    rows = {r.source_file.split("_")[-1]: tuple(r)[1:] for r in staging.file_progress(spark, root).collect()}
    assert rows == {"2.csv": (3, 2, 1, 2), "9.csv": (2, 1, 1, 0), "10.csv": (2, 2, 0, 1), "11.csv": (0, 0, 0, 0)}


def test_lines_late_against_files_of_the_same_load(spark, root):
    rows = staging.late_rows(spark, root).collect()
    assert sorted((r.source_file, r.line_no, str(r.max_seen)) for r in rows) == [("transactions_batch_10.csv", n, "2022-10-03 10:00:00") for n in (2, 3)]


def test_keys_come_from_the_lowest_number(spark, root):
    rows = staging.inserted_rows(spark, root, with_source=True).collect()
    found = sorted((r.operation_id, r.amount, r.source_file) for r in rows)
    assert [(o, f.split("_")[-1]) for o, _, f in found] == [("a", "2.csv"), ("b", "2.csv"), ("late", "10.csv")]
    assert found[0][1] == 5


def test_live_mart_over_all_files(spark, root):
    rows = staging.live_mart(spark, root).collect()
    assert [(str(r.date_update), r.amount_total, r.cnt_transactions, r.cnt_accounts_make_transactions) for r in rows] == [("2022-10-01", 20.0, 2, 1)]


def test_rejects_of_all_files_are_counted(spark, root):
    assert [tuple(r) for r in staging.reject_counts(spark, root).collect()] == [("field_count", 2)]


def test_each_provider_takes_one_load(spark):
    root = new_workspace(spark, "providers")
    for provider, amount in (("a", "1"), ("b", "2")):
        land(spark, f"{root}/{provider}", {f"transactions_batch_{n}.csv": [line(amount=amount), line(operation_id=f"{provider}{n}")] for n in (1, 2)})
        staging.stage_incremental(spark, f"{root}/{provider}", root, f"{root}/progress-{provider}", monitors=(), provider=provider).awaitTermination()
    assert len(folders_in(spark, f"{root}/_loads/{TRANSACTIONS.name}/done")) == 2
    rows = staging.inserted_rows(spark, root, with_source=True).collect()
    assert sorted((r.operation_id, r.source_file[0], r.amount) for r in rows) == [("a", "a", 1), ("a1", "a", 5), ("a2", "a", 5), ("b1", "b", 5), ("b2", "b", 5)]


def test_a_restart_takes_in_all_files_since_the_stop(spark):
    root = new_workspace(spark, "restart")
    names = sorted(FILES, key=lambda name: int(name.split("_")[-1][:-4]))
    for part in (names[:2], names[2:]):
        land(spark, f"{root}/in", {name: FILES[name] for name in part})
        staging.stage_incremental(spark, f"{root}/in", root, f"{root}/progress", monitors=()).awaitTermination()
    assert len(folders_in(spark, f"{root}/_loads/{TRANSACTIONS.name}/done")) == 2
    assert sorted((r.operation_id, r.amount) for r in staging.inserted_rows(spark, root).collect()) == [("a", 5), ("b", 5), ("late", 5)]
    assert sorted(r.raw_record for r in jobs.read_rejects(spark, root, TRANSACTIONS).collect()) == ["x", "y"]


def test_a_day_gets_one_file_from_all_batch_files(spark, root):
    days = [day for day, _, _ in table_files(spark, f"{root}/{TRANSACTIONS.name}")]
    assert sorted(days) == ["transaction_date=2022-10-01", "transaction_date=2022-10-03"]


def test_rows_are_planned_in_the_folders_they_stay_in(spark, root):
    [run] = [run for run in folders_in(spark, f"{root}/_runs") if run.startswith("stream-")]
    assert folders_in(spark, f"{root}/_runs/{run}") == ["parsed", "parts"]
    assert len(table_files(spark, jobs.streamed_rows(root, run))) == 2
    assert is_written(spark, jobs.streamed_rows(root, run))


def test_latest_times_are_kept_before_lines_are_compared(spark, monkeypatch):
    root, written = new_workspace(spark, "latest"), []
    overwrite = staging._overwrite
    monkeypatch.setattr(staging, "_overwrite", lambda df, path, by: (written.append(path.rsplit("/", 1)[-1]), overwrite(df, path, by)))
    land(spark, f"{root}/in", FILES)
    staging.stage_incremental(spark, f"{root}/in", root, f"{root}/progress", monitors=["late_rows"]).awaitTermination()
    assert written == ["file_max", "late_rows"]
    assert staging.late_rows(spark, root).count() == 2


def test_a_refresh_sees_the_days_of_streamed_rows(spark):
    root = new_workspace(spark, "streamed-days")
    jobs.seed(spark, root, jobs.RATES, rate(spark, 2.0))
    jobs.stage_transactions(spark, batch_lines(spark, {"transactions_batch_1.csv": [line()]}), root)
    jobs.publish(spark, root, "2022-10-02")
    land(spark, f"{root}/in", {"transactions_batch_2.csv": [line(operation_id="b")]})
    staging.stage_incremental(spark, f"{root}/in", root, f"{root}/progress", monitors=()).awaitTermination()
    nothing = batch_lines(spark, {"currencies_history.csv": []})
    mart = upkeep.refresh_late_days(spark, nothing, batch_lines(spark, {"transactions_batch_3.csv": []}), root)
    assert [(r.amount_total, r.restated) for r in mart.collect()] == [(20.0, True)]


def test_payments_without_a_time_take_no_second_scan(spark, root):
    payments = spark.read.schema(TRANSACTIONS.stored_schema).parquet(f"{root}/{TRANSACTIONS.name}")
    batch = spark.createDataFrame(payments.select(*TRANSACTIONS.columns).take(1), TRANSACTIONS.schema)
    batch = batch.unionByName(batch.withColumn("transaction_dt", F.lit(None).cast("timestamp_ntz")))
    touched = jobs.touched_part(payments, batch, TRANSACTIONS.partition_by)
    assert touched._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_line_counts_come_from_the_parts_of_files(spark, root):
    [run] = [run for run in folders_in(spark, f"{root}/_runs") if run.startswith("stream-")]
    parts = spark.read.parquet(f"{root}/_runs/{run}/parts")
    assert {r.part_of: r.n for r in parts.collect()} == {name: len(lines) + 1 for name, lines in FILES.items()}


def test_a_load_stopped_between_its_moves_is_completed_once(spark, monkeypatch):
    from paymart.sources import moves

    root = new_workspace(spark, "stopped")
    payments = spark.createDataFrame([("a", "2022-10-01 10:00:00"), ("b", "2022-10-03 10:00:00")], "operation_id string, dt string")
    rest = [F.lit(1).cast(f.dataType).alias(f.name) for f in TRANSACTIONS.schema if f.name not in ("operation_id", "transaction_dt")]
    payments = payments.select("operation_id", F.col("dt").cast("timestamp_ntz").alias("transaction_dt"), *rest)

    def stop_after_one(spark, files):
        moves.move(spark, *files[0])
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(moves, "move_all", stop_after_one)
        append_once(payments, root, TRANSACTIONS, "load")
    finish_loads(spark, root, TRANSACTIONS)
    append_once(payments, root, TRANSACTIONS, "load")
    assert sorted(r.operation_id for r in jobs.read_table(spark, root, TRANSACTIONS).collect()) == ["a", "b"]
