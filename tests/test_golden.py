"""Staging and publishing a hand-made set of files give the counts worked out by hand."""

import datetime as dt

import pytest

from golden import BATCH_1, BATCH_2, BATCH_3, RATES_CSV, lines_frame
from paymart import jobs
from paymart.operators.metrics import global_metrics
from paymart.session import new_workspace
from paymart.sources.tables import read_table
from paymart.specs import METRICS, RATES, TRANSACTIONS

B1 = {"transactions_batch_1.csv": BATCH_1}
B2 = {"transactions_batch_2.csv": BATCH_2}
B3 = {"transactions_batch_3.csv": BATCH_3}


def staged_count(spark, root):
    return read_table(spark, root, TRANSACTIONS).count()


@pytest.fixture()
def root(spark):
    return new_workspace(spark, "golden")


def test_rates_stage_and_reject(spark, root):
    result = jobs.stage_rates(spark, lines_frame(spark, {"currencies_history.csv": RATES_CSV}), root)
    assert result.rows_inserted == 7
    reasons = sorted((r.reason, r.column_name) for r in result.rejects.collect())
    assert reasons == [("bad_cast", "date_update"), ("null_violation", "currency_with_div")]
    again = jobs.stage_rates(spark, lines_frame(spark, {"currencies_history.csv": RATES_CSV}), root)
    assert again.rows_inserted == 0
    assert read_table(spark, root, RATES).count() == 7


@pytest.mark.parametrize("null_keys,expected", [("row", [9, 14, 15]), ("sql", [9, 15, 16])])
def test_batches_one_at_a_time(spark, root, null_keys, expected):
    counts = []
    for batch in (B1, B2, B3):
        # Each call sees one file only, so earlier numbers are absent by design.
        jobs.stage_transactions(spark, lines_frame(spark, batch), root, null_keys=null_keys)
        counts.append(staged_count(spark, root))
    assert counts == expected


@pytest.mark.parametrize("null_keys,expected", [("row", 15), ("sql", 18)])
def test_replay_of_all_batches(spark, root, null_keys, expected):
    everything = lines_frame(spark, {**B1, **B2, **B3})
    jobs.stage_transactions(spark, everything, root, null_keys=null_keys)
    jobs.stage_transactions(spark, everything, root, null_keys=null_keys)
    assert staged_count(spark, root) == expected


def test_all_files_at_once_equal_one_at_a_time(spark, root):
    result = jobs.stage_transactions(spark, lines_frame(spark, {**B1, **B2, **B3}), root)
    assert result.rows_inserted == 15
    rejected = sorted((r.source_file, r.line_no, r.reason, r.column_name) for r in result.rejects.collect())
    assert rejected == [
        ("transactions_batch_1.csv", 12, "bad_cast", "account_number_from"),
        ("transactions_batch_1.csv", 13, "field_count", None),
    ]
    amounts = sorted(r.amount for r in result.inserted.where("operation_id = 'd1'").collect())
    assert amounts == [8, 16]
    a3 = [r.amount for r in result.inserted.where("operation_id = 'a3'").collect()]
    assert a3 == [200]


def _mart(spark, root):
    return {
        (r.date_update.isoformat(), r.currency_from): (
            r.amount_total,
            r.cnt_transactions,
            r.avg_transactions_per_account,
            r.cnt_accounts_make_transactions,
        )
        for r in read_table(spark, root, METRICS).collect()
    }


def test_mart_publish_and_restate(spark, root):
    jobs.stage_rates(spark, lines_frame(spark, {"currencies_history.csv": RATES_CSV}), root)
    jobs.stage_transactions(spark, lines_frame(spark, {**B1, **B2}), root)
    jobs.backfill(spark, root, "2022-10-02", "2022-10-03")
    expected = {
        ("2022-10-01", "410"): (130.0, 3, 1.5, 2),
        ("2022-10-01", "420"): (130.0, 2, 1.0, 2),
        ("2022-10-01", "430"): (70.0, 1, 1.0, 1),
        ("2022-10-02", "410"): (100.0, 2, 1.0, 2),
    }
    assert _mart(spark, root) == expected

    jobs.stage_transactions(spark, lines_frame(spark, B3), root)
    assert jobs.publish(spark, root, "2022-10-02").count() == 0
    assert _mart(spark, root) == expected

    jobs.publish(spark, root, dt.date(2022, 10, 2), restate=True)
    restated = _mart(spark, root)
    assert restated[("2022-10-01", "410")] == (630.0, 4, 4 / 3, 3)
    assert restated[("2022-10-02", "410")] == expected[("2022-10-02", "410")]


def test_global_metrics_on_staged_golden(spark, root):
    jobs.stage_rates(spark, lines_frame(spark, {"currencies_history.csv": RATES_CSV}), root)
    jobs.stage_transactions(spark, lines_frame(spark, {**B1, **B2}), root)
    tx = read_table(spark, root, TRANSACTIONS)
    rates = read_table(spark, root, RATES)
    rows = global_metrics(tx, rates, day_column="transaction_date").collect()
    assert sorted((r.date_update.isoformat(), r.currency_from) for r in rows) == [
        ("2022-10-01", "410"),
        ("2022-10-01", "420"),
        ("2022-10-01", "430"),
        ("2022-10-02", "410"),
    ]


def test_restate_of_a_day_that_became_empty(spark, root):
    jobs.stage_rates(spark, lines_frame(spark, {"currencies_history.csv": RATES_CSV}), root)
    jobs.stage_transactions(spark, lines_frame(spark, {**B1, **B2}), root)
    jobs.publish(spark, root, "2022-10-03")
    # A rate-less day: nothing converts, so restating clears the day.
    empty_root_rates = new_workspace(spark, "golden-empty")
    jobs.seed(spark, empty_root_rates, TRANSACTIONS, read_table(spark, root, TRANSACTIONS).drop("transaction_date"))
    jobs.seed(spark, empty_root_rates, METRICS, read_table(spark, root, METRICS))
    out = jobs.publish(spark, empty_root_rates, "2022-10-03", restate=True)
    assert out.count() == 0
    assert read_table(spark, empty_root_rates, METRICS).count() == 0


def test_files_after_a_gap_load(spark, root):
    result = jobs.stage_transactions(spark, lines_frame(spark, {**B1, "transactions_batch_3.csv": BATCH_3}), root)
    assert result.rows_inserted == 10
    assert result.inserted.where("operation_id = 'f1'").count() == 1


def test_generic_merge_insert_and_conform(spark, root):
    from paymart.operators.project import conform

    jobs.stage_rates(spark, lines_frame(spark, {"currencies_history.csv": RATES_CSV}), root)
    jobs.stage_transactions(spark, lines_frame(spark, {**B1, **B2}), root)
    tx = read_table(spark, root, TRANSACTIONS)
    rows = global_metrics(tx, read_table(spark, root, RATES), day_column="transaction_date")
    first = jobs.merge_insert(spark, conform(rows, METRICS), root, METRICS)
    assert first.count() == 4
    assert jobs.merge_insert(spark, conform(rows, METRICS), root, METRICS).count() == 0
    again = jobs.merge_insert(spark, tx.drop("transaction_date"), root, TRANSACTIONS)
    assert again.count() == 0


def test_csv_files_load_with_rejects(spark, tmp_path):
    from paymart.sources.files import load_csv, read_batches

    for name, text in {**B1, **B2, "transactions_batch_4.csv": BATCH_3}.items():
        (tmp_path / name).write_text(text)
    good, rejected = load_csv(spark, str(tmp_path), TRANSACTIONS, glob="transactions_batch_*.csv")
    assert good.count() == 10 + 7 + 1 and rejected.count() == 2
    files = {r.file_name for r in read_batches(spark, str(tmp_path)).select("file_name").distinct().collect()}
    assert files == {"transactions_batch_1.csv", "transactions_batch_2.csv", "transactions_batch_4.csv"}
