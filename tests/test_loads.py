"""What a load costs, and streams that share tables; every row is invented for the tests."""

import threading

import pytest
from pyspark.sql import functions as F

from conftest import folder
from paymart import jobs
from paymart.operators import currency, key_filter, metrics
from paymart.operators.validate import parse_places
from paymart.session import new_workspace
from paymart.sources import inputs, moves, tables
from paymart.sources.files import scan_lines
from paymart.sources.sinks import read_daily
from paymart.specs import METRICS, RATES, TRANSACTIONS
from paymart.streaming import staging
from test_reloads import HEADER, line
from test_reloads import lines as batch_lines


def land(spark, landing, files):
    """Write each file whole, then rename it into the landing folder."""
    for name, texts in files.items():
        made = f"{landing}-made-{name}"
        spark.createDataFrame([(t,) for t in [HEADER, *texts]], "line string").coalesce(1).write.text(made)
        [(_, part)] = moves.data_files(spark, made)
        moves.move(spark, f"{made}/{part}", f"{landing}/{name}")


def stage(spark, landing, root, checkpoint, **options):
    query = staging.stage_incremental(spark, landing, root, checkpoint, monitors=("progress",), **options)
    query.awaitTermination()


def operations(spark, root):
    return sorted(r.operation_id or "" for r in tables.read_table(spark, root, TRANSACTIONS).collect())


def test_streams_on_one_root_stage_each_file_once(spark):
    root = new_workspace(spark, "two-streams")
    # A row without an operation id is inserted again whenever its file is staged again.
    land(spark, f"{root}/in", {"transactions_batch_1.csv": [line(), line(operation_id="")]})
    stage(spark, f"{root}/in", root, f"{root}/progress-1", null_keys="sql")
    land(spark, f"{root}/in", {"transactions_batch_2.csv": [line(operation_id="b"), "x"]})
    stage(spark, f"{root}/in", root, f"{root}/progress-2", null_keys="sql", max_files_per_trigger=None)
    assert operations(spark, root) == ["", "a", "b"]
    # Another folder holds other files of the same names.
    land(spark, f"{root}/other", {"transactions_batch_1.csv": [line(operation_id="c"), "y"], "transactions_batch_2.csv": [line(operation_id="c", amount="6")]})
    stage(spark, f"{root}/other", root, f"{root}/progress-3", null_keys="sql", provider="other")
    assert operations(spark, root) == ["", "a", "b", "c"]
    rejected = {(r.source_file, r.raw_record) for r in jobs.read_rejects(spark, root, TRANSACTIONS).collect()}
    assert rejected == {("transactions_batch_2.csv", "x"), ("other/transactions_batch_1.csv", "y")}
    progress = {r.source_file: r.inserted_rows for r in staging.file_progress(spark, root).collect()}
    assert progress == {"transactions_batch_1.csv": 2, "transactions_batch_2.csv": 1, "other/transactions_batch_1.csv": 1, "other/transactions_batch_2.csv": 0}


def test_work_for_a_load_does_not_grow_with_earlier_loads(spark, monkeypatch):
    root = new_workspace(spark, "many-loads")
    row = spark.createDataFrame([("410", "430", 2.0)], "currency_code string, currency_code_with string, currency_with_div double")
    row = row.withColumn("date_update", F.lit("2022-10-01").cast("date")).coalesce(1)
    calls = []
    real = moves._file_system
    monkeypatch.setattr(moves, "_file_system", lambda *a: calls.append(a) or real(*a))
    counts = []
    for i in range(20):
        calls.clear()
        moves.finish_loads(spark, root, RATES)
        moves.append_once(row, root, RATES, f"load-{i}")
        moves.append_once(row, root, RATES, f"load-{i}")
        counts.append(len(calls))
    assert counts[1] == counts[19]
    assert tables.read_table(spark, root, RATES).count() == 20


def test_files_move_side_by_side(spark, monkeypatch):
    together = threading.Barrier(8, timeout=60)
    monkeypatch.setattr(moves, "move", lambda *_: together.wait())
    moves.move_all(spark, [("a", "b")] * 16)


def test_text_files_are_read_once(spark):
    root = new_workspace(spark, "one-pass")
    land(spark, f"{root}/in", {"transactions_batch_1.csv": [line(), "x"], "transactions_batch_2.csv": []})
    lines = scan_lines(spark, f"{root}/in")
    plan = parse_places(lines, TRANSACTIONS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1
    parsed, files = jobs.parse_once(lines, TRANSACTIONS, f"{root}/run")
    moves.move(spark, f"{root}/in/transactions_batch_1.csv", f"{root}/gone")
    assert {(r.line_no, r.reason) for r in parsed.collect()} == {(2, None), (3, "field_count")}
    assert {r.source_file: r.data_lines for r in files.collect()} == {"transactions_batch_1.csv": 2, "transactions_batch_2.csv": 0}


@pytest.mark.parametrize("n_batch", [50, 2000])
def test_one_old_row_does_not_bring_back_all_payments(spark, n_batch):
    rest = [F.lit(1).cast(f.dataType).alias(f.name) for f in TRANSACTIONS.schema if f.name not in ("operation_id", "transaction_dt")]
    seconds = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("id").cast("decimal(18,6)"))
    time = (F.lit("2022-01-01 00:00:00").cast("timestamp_ntz") + seconds).alias("transaction_dt")
    made = lambda n, first: spark.range(first, first + n).select(F.concat(F.lit("o"), "id").alias("operation_id"), time, *rest).select(*TRANSACTIONS.columns)
    target = made(100_000, 0)
    batch = made(n_batch - 1, 99_999).unionByName(made(1, 0))  # the first and the last payment again, the rest new
    left = jobs.touched_part(target, batch)
    assert {"o0", "o99999"} <= {r.operation_id for r in left.select("operation_id").collect()}
    assert left.count() < 3000


def test_a_filter_with_more_keys_than_its_words_were_made_for_drops_most_rows(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MOST_WORDS", 100)
    left = {r.id for r in key_filter.with_likely_keys(spark.range(20_000), spark.range(800), ["id"], 800).collect()}
    assert set(range(800)) <= left and len(left) < 3000


def test_the_days_file_holds_computed_values_and_the_mart_published_ones(spark):
    root = new_workspace(spark, "computed-file")
    day = F.lit("2022-10-01").cast("date")
    rates = spark.createDataFrame([("410", "430", 2.0)], "currency_code string, currency_code_with string, currency_with_div double")
    jobs.seed(spark, root, RATES, rates.withColumn("date_update", day))
    old = spark.range(1).select(day.alias("date_update"), F.lit("410").alias("currency_from"), *[F.lit(1).cast(METRICS.type_of(c)).alias(c) for c in METRICS.columns[2:]])
    jobs.seed(spark, root, METRICS, old)
    jobs.stage_transactions(spark, batch_lines(spark, {"transactions_batch_1.csv": [line()]}), root)
    assert jobs.publish(spark, root, "2022-10-02").count() == 0
    assert [r.amount_total for r in read_daily(spark, f"{root}/global_metrics_csv").collect()] == [10.0]
    assert [r.amount_total for r in tables.read_table(spark, root, METRICS).collect()] == [1.0]


def test_totals_per_sender_need_no_shuffle_over_the_bucketed_table(spark):
    where = folder("odd")
    path = new_workspace(spark, "by-sender")
    name = f"by_sender_{path.rsplit('-', 1)[-1]}"
    tables.save_bucketed_table(inputs.payments(spark, where), name, TRANSACTIONS.cluster_by, TRANSACTIONS.sort_by, 16, f"{path}/rows")
    totals = lambda payments: metrics.account_daily(currency.to_base_currency(payments, inputs.rate_history(spark, where)))
    bucketed, plain = totals(spark.table(name)), totals(inputs.payments(spark, where))
    shuffles = lambda df: [x for x in df._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in x and "account_number_from" in x]
    assert shuffles(plain) and not shuffles(bucketed)
    key = lambda r: (r.currency_code, r.transaction_date, r.account_number_from, r.cnt_transactions)
    assert sorted(map(key, bucketed.collect())) == sorted(map(key, plain.collect()))
    spark.sql(f"DROP TABLE {name}")
