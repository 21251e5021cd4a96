"""What staging did with each line, on hand-made files; every row is invented for the tests."""

from conftest import folder
from paymart import jobs, queries
from paymart.operators.audits import line_outcomes
from paymart.session import new_workspace
from paymart.specs import TRANSACTIONS
from test_reloads import line, lines


def test_outcome_of_each_line(spark):
    root = new_workspace(spark, "outcomes")
    jobs.stage_transactions(spark, lines(spark, {"transactions_batch_1.csv": [line(operation_id="old"), line(operation_id="", amount="1")]}), root)
    staged = jobs.staged_rows(spark, root, TRANSACTIONS)
    files = {
        "transactions_batch_2.csv": [line(), line(), line(amount="6"), line(operation_id="old"), line(operation_id="old", amount="7"), "x"],
        "transactions_batch_10.csv": [line(), line(amount="8"), line(operation_id="", amount="1"), line(operation_id="", amount="2"), line(amount="")],
    }
    parsed, _ = jobs.parse_once(lines(spark, files), TRANSACTIONS, f"{root}/outcomes")
    got = {(r.source_file, r.line_no): (r.outcome, r.amount_ignored) for r in line_outcomes(parsed, staged, TRANSACTIONS.key).collect()}
    first = [("inserted", False), ("repeated", False), ("inserted", False), ("already_staged", False), ("already_staged", True), ("rejected", False)]
    later = [("in_earlier_file", False), ("in_earlier_file", True), ("already_staged", False), ("inserted", False), ("in_earlier_file", True)]
    assert got == {(name, i + 2): want for name, wanted in zip(files, (first, later)) for i, want in enumerate(wanted)}


def test_inserted_lines_are_the_staged_rows(spark):
    where = folder("odd")
    outcomes = queries.batch_line_outcomes(spark, where)
    assert outcomes.where("outcome = 'inserted'").count() == queries.stage_transactions(spark, where).count()
    assert outcomes.where("outcome = 'rejected'").count() == queries.transaction_rejects(spark, where).count()
