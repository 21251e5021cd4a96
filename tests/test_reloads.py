"""Loads that are repeated, interrupted or corrected leave exactly the right rows."""

import threading

import pytest
from pyspark.sql import functions as F

from paymart import jobs
from paymart.session import new_workspace
from paymart.sources import moves
from paymart.sources.tables import read_table
from paymart.specs import TRANSACTIONS

HEADER = ",".join(TRANSACTIONS.file_order)
NAMES = {"operation_id": "a", "account_number_from": "1", "account_number_to": "2", "currency_code": "410", "country": "x",
         "status": "done", "transaction_type": "t", "amount": "5", "transaction_dt": "2022-10-01 10:00:00"}


def line(**values):
    return ",".join({**NAMES, **values}[c] for c in TRANSACTIONS.file_order)


def lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate([HEADER, *texts])]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def staged(spark, root):
    return sorted((r.operation_id, r.amount) for r in read_table(spark, root, TRANSACTIONS).collect())


def test_first_and_last_representable_days_are_staged(spark):
    root = new_workspace(spark, "edge-days")
    batch = lines(spark, {"transactions_batch_1.csv": [
        line(operation_id="a", transaction_dt="9999-12-31 23:59:59"), line(operation_id="b", transaction_dt="0000-01-01 00:00:00")]})
    assert jobs.stage_transactions(spark, batch, root).rows_inserted == 2
    assert jobs.stage_transactions(spark, batch, root).rows_inserted == 0


def test_corrected_file_drops_its_old_rejects_only(spark):
    root = new_workspace(spark, "rejects")
    bad = {"transactions_batch_1.csv": [line(amount="x")], "transactions_batch_2.csv": [line(amount="y")]}
    jobs.stage_transactions(spark, lines(spark, bad), root)
    assert jobs.read_rejects(spark, root, TRANSACTIONS).count() == 2
    jobs.stage_transactions(spark, lines(spark, {"transactions_batch_1.csv": [line()]}), root)
    left = jobs.read_rejects(spark, root, TRANSACTIONS).select("source_file").collect()
    assert [r[0] for r in left] == ["transactions_batch_2.csv"]


@pytest.mark.parametrize("null_keys", ["row", "sql"])
def test_interrupted_append_is_completed(spark, monkeypatch, null_keys):
    root = new_workspace(spark, "interrupted")
    days = [f"2022-10-0{d} 10:00:00" for d in range(1, 5)]
    texts = [line(operation_id=f"o{i}", amount=a, transaction_dt=day) for i, day in enumerate(days) for a in ("5", "6")]
    batch = lines(spark, {"transactions_batch_1.csv": texts})
    done, lock = [], threading.Lock()

    def stops(session, source, target, real=moves.move):
        with lock:
            if len(done) == 2:
                raise OSError("made up for the test: the driver stops here")
            done.append(target)
        real(session, source, target)

    monkeypatch.setattr(moves, "move", stops)
    with pytest.raises(OSError):
        jobs.stage_transactions(spark, batch, root, null_keys)
    monkeypatch.undo()
    assert 0 < len(staged(spark, root)) < 8
    jobs.stage_transactions(spark, batch, root, null_keys)
    assert staged(spark, root) == sorted((f"o{i}", a) for i in range(4) for a in (5, 6))


def test_publish_writes_the_day_as_one_file(spark):
    root = new_workspace(spark, "publish-file")
    rates = spark.createDataFrame([("410", "430", 2.0, "2022-10-01")], "a string, b string, c double, d string")
    rates = rates.select(F.col("a").alias("currency_code"), F.col("b").alias("currency_code_with"), F.col("c").alias("currency_with_div"), F.col("d").cast("date").alias("date_update"))
    from paymart.sources.sinks import read_daily
    from paymart.specs import RATES

    jobs.seed(spark, root, RATES, rates)
    jobs.stage_transactions(spark, lines(spark, {"transactions_batch_1.csv": [line()]}), root)
    jobs.publish(spark, root, "2022-10-02")
    rows = read_daily(spark, f"{root}/global_metrics_csv").collect()
    assert [(r.file_name, r.amount_total) for r in rows] == [("global_metrics_2022-10-01.csv", 10.0)]


def test_carriage_return_is_no_value_and_quotes_survive(spark, tmp_path):
    from paymart.functions.casts import strict_long
    from paymart.sources.sinks import read_csv, write_csv

    rows = spark.createDataFrame([("12\r",), ("12",)], "x string")
    assert [r[0] for r in rows.select(strict_long(F.col("x"))).collect()] == [None, 12]
    quoted = spark.createDataFrame([('say "hi", twice',)], "x string")
    path = write_csv(quoted, f"{new_workspace(spark, 'quotes')}/out")
    assert read_csv(spark, path, quoted.schema).first()[0] == 'say "hi", twice'
    text = "".join(r[0] for r in spark.read.text(path).collect())
    assert '""hi""' in text
