"""Corrected files and rates, and money followed through accounts; every row is invented for the tests."""

import datetime as dt
import random

import pytest

from paymart import jobs, upkeep
from paymart.operators.tracing import trace_chargebacks
from paymart.session import new_workspace
from paymart.sources.tables import read_table
from paymart.specs import METRICS, RATES, TRANSACTIONS
from test_reloads import line, lines
from test_upkeep import RATE_HEADER, mart, stop_after

FIRST, SECOND = "transactions_batch_1.csv", "transactions_batch_2.csv"


@pytest.mark.parametrize("n_moves", [None, 1])
def test_file_sent_again_leaves_only_its_new_version(spark, monkeypatch, n_moves):
    root = new_workspace(spark, "sent-again")
    old = {FIRST: [line(operation_id="gone"), line(operation_id="b", amount="1"), line(operation_id="", amount="1"), line(amount="x"), line(operation_id="kept", transaction_dt="")]}
    rest = {SECOND: [line(operation_id="b", amount="2"), line(operation_id="c"), line(amount="y"), line(operation_id="p", amount="9")]}
    new = {FIRST: [line(operation_id="", amount="3"), line(operation_id="kept", amount="5", transaction_dt=""), line(operation_id="late", transaction_dt="2022-11-01 00:00:00"), line(operation_id="p", amount="8")]}
    prior = spark.createDataFrame([("p", 1, 2, "410", "x", "done", "t", 7, dt.datetime(2022, 10, 1, 10))], TRANSACTIONS.schema)
    jobs.stage_transactions(spark, lines(spark, {**old, **rest}), root, prior=prior)
    if n_moves is not None:
        stop_after(monkeypatch, n_moves)
        with pytest.raises(OSError):
            upkeep.replace_batch_files(spark, lines(spark, old), lines(spark, {**new, **rest}), root, prior)
        monkeypatch.undo()
    changes = upkeep.replace_batch_files(spark, lines(spark, old), lines(spark, {**new, **rest}), root, prior)
    if n_moves is None:
        got = {(r.change, r.operation_id, r.amount) for r in changes.collect()}
        assert got == {("removed", "gone", 5), ("removed", "b", 1), ("removed", None, 1), ("added", "b", 2), ("added", None, 3), ("added", "late", 5)}
    fresh = new_workspace(spark, "only-new")
    jobs.stage_transactions(spark, lines(spark, {**new, **rest}), fresh, prior=prior)
    for where in (root, fresh):
        rows = sorted(((r.operation_id, r.amount, r.transaction_dt) for r in read_table(spark, where, TRANSACTIONS).collect()), key=str)
        assert [r[:2] for r in rows] == sorted([(None, 3), ("b", 2), ("c", 5), ("kept", 5), ("late", 5)], key=str)
        assert [r.source_file for r in jobs.read_rejects(spark, where, TRANSACTIONS).collect()] == [SECOND]
    assert upkeep.replace_batch_files(spark, lines(spark, old), lines(spark, {**new, **rest}), root, prior).isEmpty()


def rate_lines(spark, texts):
    return spark.createDataFrame([("rates.csv", i + 1, t) for i, t in enumerate([RATE_HEADER, *texts])], "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("stopped", [False, True])
def test_corrected_rates_restate_their_published_days(spark, monkeypatch, stopped):
    root = new_workspace(spark, "rates")
    day = [dt.date(2022, 10, d) for d in (1, 2, 3)]
    jobs.seed(spark, root, RATES, spark.createDataFrame([("410", "430", 2.0, day[0]), ("410", "430", 2.0, day[1]), ("410", "430", 9.0, day[2])], RATES.schema))
    jobs.seed(spark, root, METRICS, mart(spark, [("2022-10-01", "410", 10.0), ("2022-10-01", "999", 1.0), ("2022-10-02", "410", 1.0)]))
    jobs.stage_transactions(spark, lines(spark, {FIRST: [line(), line(transaction_dt="2022-10-02 10:00:00")]}), root)
    file = rate_lines(spark, ["410,430,2022-10-01,7.0", "410,430,2022-10-01,3.0", "410,430,2022-10-01,-1", "410,430,2022-10-02,2.0", "410,430,2022-10-03,4.0", "410,430,2022-10-02,x"])
    if stopped:
        def stops(*_, **__):
            raise OSError("made up for the test: the driver stops here")

        monkeypatch.setattr(upkeep, "global_metrics", stops)
        with pytest.raises(OSError):
            upkeep.correct_rates(spark, file, root)
        monkeypatch.undo()
    report = upkeep.correct_rates(spark, file, root).collect()
    assert sorted((str(r.date_update), r.currency_from, r.old_amount_total, r.new_amount_total) for r in report) == [
        ("2022-10-01", "410", 10.0, 15.0), ("2022-10-01", "999", 1.0, None)]
    assert sorted((r.date_update.day, r.currency_with_div) for r in read_table(spark, root, RATES).collect()) == [(1, 3.0), (2, 2.0), (3, 4.0)]
    assert sorted((r.date_update.day, r.amount_total) for r in read_table(spark, root, METRICS).collect()) == [(1, 15.0), (2, 1.0)]
    assert upkeep.correct_rates(spark, file, root).isEmpty()


def brute_force_trace(rows):
    paid = [r for r in set(rows) if r[5] == "done" and (r[1] or 0) > 0 and (r[2] or 0) > 0 and (r[7] or 0) > 0 and r[8]]
    back = [r for r in rows if r[5] == "chargeback" and r[0] is not None and r[8]]
    hops = {p: 0 for p in paid if any(b[0] == p[0] and b[8] > p[8] for b in back)}
    todo = list(hops)
    while todo:
        found = {q for p in todo for q in paid if q not in hops and q[1] == p[2] and dt.timedelta(0) < q[8] - p[8] <= dt.timedelta(days=1)}
        step = hops[todo[0]] + 1
        hops.update(dict.fromkeys(found, step))
        todo = list(found)
    return {(*p, h) for p, h in hops.items()}


def test_money_is_followed_like_brute_force(spark):
    draw = random.Random(5)
    start = dt.datetime(2022, 10, 1)
    rows = [
        (draw.choice([None, "a", "b", "c", *map(str, range(60))]), draw.choice([None, 0, 1, 1, 1, *range(2, 30)]), draw.choice([None, -1, 1, *range(2, 30)]),
         "410", None, draw.choice(["done"] * 9 + ["chargeback", "Done"]), "t", draw.choice([None, 0, 5, 6, 7, 8]), draw.choice([None, *[start + dt.timedelta(hours=6 * i) for i in range(60)]]))
        for _ in range(500)
    ]
    rows += rows[:40]
    traced = trace_chargebacks(spark.createDataFrame(rows, TRANSACTIONS.schema), new_workspace(spark, "trace"))
    wanted = brute_force_trace(rows)
    assert max(r[-1] for r in wanted) >= 3
    got = [tuple(r) for r in traced.collect()]
    assert len(got) == len(wanted) and set(got) == wanted


def test_no_chargebacks_trace_nothing(spark):
    none = spark.createDataFrame([], TRANSACTIONS.schema)
    assert trace_chargebacks(none, new_workspace(spark, "trace")).isEmpty()
