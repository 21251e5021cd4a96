"""Jobs that mend stored tables, on small hand-made files; every row is invented for the tests."""

import threading

import pytest
from pyspark.sql import functions as F

from paymart import jobs, upkeep
from paymart.session import new_workspace
from paymart.sources import moves
from paymart.sources.tables import read_table
from paymart.specs import METRICS, RATES, TRANSACTIONS
from test_reloads import line, lines, staged

RATE_HEADER = "currency_code,currency_code_with,date_update,currency_with_div"


def stop_after(monkeypatch, n):
    """The n+1st rename fails, as if the driver stopped there."""
    done, lock = [], threading.Lock()

    def stops(session, source, target, real=moves.move):
        with lock:
            if len(done) == n:
                raise OSError("made up for the test: the driver stops here")
            done.append(target)
        real(session, source, target)

    monkeypatch.setattr(moves, "move", stops)


def test_latest_file_corrects_amounts(spark):
    root = new_workspace(spark, "corrections")
    other = dict(transaction_dt="2022-10-02 10:00:00")
    files = {
        "transactions_batch_2.csv": [line(amount="5"), line(operation_id="b", amount="1"), line(operation_id="", amount="3"), line(operation_id="c", amount="", **other)],
        "transactions_batch_10.csv": [line(amount="7"), line(amount="8"), line(amount="7"), line(operation_id="", amount="4"), line(operation_id="b", amount="")],
        "transactions_batch_11.csv": [line(operation_id="c", amount="9", **other)],
    }
    changes = {r.operation_id: (r.old_amounts, r.new_amounts, r.source_file) for r in upkeep.correct_amounts(spark, lines(spark, files), root).collect()}
    assert changes == {"a": ([5], [7, 8], "transactions_batch_10.csv"), "c": ([], [9], "transactions_batch_11.csv")}
    after = [("a", 7), ("a", 8), ("b", 1), ("c", 9), (None, 3), (None, 4)]
    assert sorted(((r.operation_id, r.amount) for r in read_table(spark, root, TRANSACTIONS).collect()), key=str) == sorted(after, key=str)
    assert upkeep.correct_amounts(spark, lines(spark, files), root).count() == 0
    assert read_table(spark, root, TRANSACTIONS).count() == 6


@pytest.mark.parametrize("n_moves", [0, 1, 2, 3])
def test_interrupted_compaction_keeps_every_row(spark, monkeypatch, n_moves):
    root = new_workspace(spark, "compact")
    rows = [line(operation_id=f"o{i}", transaction_dt=day) for i in range(3) for day in ("2022-10-01 10:00:00", "")]
    for i, text in enumerate(rows):
        jobs.stage_transactions(spark, lines(spark, {f"transactions_batch_{i + 1}.csv": [text]}), root)
    before = staged(spark, root)
    stop_after(monkeypatch, n_moves)
    with pytest.raises(OSError):
        upkeep.compact(spark, root)
    monkeypatch.undo()
    report = upkeep.compact_payments(spark, root).collect()
    assert staged(spark, root) == before and len(report) == 2
    assert all((r.n_rows, int(r.amount_sum), r.files_after) == (3, 15, 1) for r in report)
    assert all(r.files_before == r.files_after for r in upkeep.compact(spark, root).collect())


def test_small_days_are_merged_without_a_shuffle(spark, monkeypatch):
    root, taken = new_workspace(spark, "merged-days"), []
    for i in (1, 2):
        jobs.stage_transactions(spark, lines(spark, {f"transactions_batch_{i}.csv": [line(operation_id=f"o{i}")]}), root)
    monkeypatch.setattr(upkeep, "replace_files", lambda *args: taken.append(args))
    upkeep.compact(spark, root)
    [(dealt, *_, whole)] = taken
    assert dealt is None and list(whole) == ["transaction_date=2022-10-01"]
    assert "Exchange" not in whole["transaction_date=2022-10-01"]._jdf.queryExecution().executedPlan().toString()


def test_lines_in_another_notation_are_recovered(spark):
    root = new_workspace(spark, "recover")
    texts = [line(operation_id="a", amount="12.0", transaction_dt="2022-10-01T10:00:00"), line(operation_id="b", amount="12.5"),
             line(operation_id="c"), line(operation_id="c", amount="6.0"), line(operation_id='"q,1"', account_number_to="7.0"), "x,y"]
    jobs.stage_transactions(spark, lines(spark, {"transactions_batch_1.csv": texts, "transactions_batch_2.csv": [line(amount="1e3")]}), root)
    got = upkeep.recover_rejects(spark, root).collect()
    assert sorted((r.operation_id, r.account_number_to, r.amount, str(r.transaction_date)) for r in got) == [("a", 2, 12, "2022-10-01"), ("q,1", 7, 5, "2022-10-01")]
    assert staged(spark, root) == [("a", 12), ("c", 5), ("q,1", 5)]
    left = {(r.source_file[-5], r.line_no) for r in jobs.read_rejects(spark, root, TRANSACTIONS).collect()}
    assert left == {("1", 3), ("1", 7), ("2", 2)}
    assert upkeep.recover_rejects(spark, root).count() == 0 and len(staged(spark, root)) == 3


def mart(spark, rows):
    table = spark.createDataFrame(rows, "date_update string, currency_from string, amount_total double")
    table = table.withColumn("date_update", F.col("date_update").cast("date"))
    rest = [F.lit(1).cast(METRICS.type_of(c)).alias(c) for c in METRICS.columns[3:]]
    return table.select("*", *rest)


def test_only_touched_published_days_are_restated(spark, monkeypatch):
    root = new_workspace(spark, "refresh")
    jobs.seed(spark, root, METRICS, mart(spark, [("2022-10-01", "410", 1.0), ("2022-10-01", "999", 1.0), ("2022-10-02", "410", 1.0), ("2022-10-04", "410", 1.0)]))
    days = ["2022-10-01", "2022-10-02", "2022-10-03"]
    rates = spark.createDataFrame([("rates.csv", i + 1, text) for i, text in enumerate([RATE_HEADER, *[f"410,430,{d},2.0" for d in days]])], "file_name string, line_no bigint, line string")
    batch = lines(spark, {"transactions_batch_1.csv": [line(), line(transaction_dt="2022-10-03 10:00:00")]})

    def stops(*_, **__):
        raise OSError("made up for the test: the driver stops here")

    monkeypatch.setattr(upkeep, "global_metrics", stops)
    with pytest.raises(OSError):
        upkeep.refresh_late_days(spark, rates, batch, root)
    monkeypatch.undo()
    got = sorted((str(r.date_update), r.currency_from, r.amount_total, r.restated) for r in upkeep.refresh_late_days(spark, rates, batch, root).collect())
    assert got == [("2022-10-01", "410", 10.0, True), ("2022-10-04", "410", 1.0, False)]
    again = upkeep.refresh_late_days(spark, rates, batch, root)
    assert again.count() == 2 and again.where("restated").count() == 0


def test_mart_files_load_once_and_bad_lines_are_quarantined(spark):
    root = new_workspace(spark, "mart-files")
    jobs.seed(spark, root, METRICS, mart(spark, [("2022-10-01", "410", 1.0)]))
    texts = [",".join(METRICS.file_order), "2022-10-01,410,5.5,1,1.0,1", "2022-10-01,420,NaN,1,1.0,1", "2022-10-01,420,7.5,1,1.0,1",
             '2022-10-02,"4,1",,2,1.0,', "2022-10-01,,1.0,1,1.0,1", "2022-10-01,430,1.0,1.5,1.0,1", "a,b"]
    files = spark.createDataFrame([("m.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    got = [r.outcome for r in upkeep.load_metrics(spark, files, root).collect()]
    assert sorted(got) == sorted(["already_published", "inserted", "already_published", "inserted", "null_violation", "bad_cast", "field_count"])
    assert read_table(spark, root, METRICS).count() == 3 and jobs.read_rejects(spark, root, METRICS).count() == 3
    again = upkeep.load_metrics(spark, files, root)
    assert again.where("outcome = 'inserted'").count() == 0
    assert read_table(spark, root, METRICS).count() == 3 and jobs.read_rejects(spark, root, METRICS).count() == 3


def test_tables_without_files_give_empty_results(spark):
    root = new_workspace(spark, "nothing")
    jobs.seed(spark, root, RATES, spark.createDataFrame([], RATES.schema))
    assert upkeep.recover_rejects(spark, root).count() == 0
    assert upkeep.compact(spark, root).count() == 0
