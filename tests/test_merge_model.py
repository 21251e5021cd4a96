"""Applying batches in one pass equals merging them one at a time."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paymart.operators.merge import earliest_batch, first_new_rows, new_rows
from paymart.specs import TRANSACTIONS

KEY = list(TRANSACTIONS.key)
ROW = st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, None]), st.sampled_from([10, 20, None]))


def to_row(op, sender, amount):
    return {
        "operation_id": op,
        "account_number_from": sender,
        "account_number_to": 9,
        "currency_code": "410",
        "country": "c",
        "status": "done",
        "transaction_type": "t",
        "amount": amount,
        "transaction_dt": None,
    }


def model(batches):
    """Insert-only merge, one batch at a time, NULL-safe keys plus amount for NULL keys."""
    table = []

    def key_of(r):
        k = tuple(r[c] for c in KEY)
        return k + ((r["amount"],) if any(v is None for v in k) else ())

    for batch in batches:
        held = {key_of(r) for r in table}
        table.extend(r for r in batch if key_of(r) not in held)
    return table


SCHEMA = (
    "batch_no bigint, operation_id string, account_number_from bigint, account_number_to bigint, "
    "currency_code string, country string, status string, transaction_type string, amount bigint, "
    "transaction_dt timestamp_ntz"
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ROW, max_size=5, unique=True), min_size=1, max_size=4))
def test_one_pass_equals_batch_by_batch(spark, batches):
    batch_rows = [[to_row(*r) for r in b] for b in batches]
    records = [(i + 1, *r.values()) for i, b in enumerate(batch_rows) for r in b]
    df = spark.createDataFrame(records, SCHEMA)
    got = sorted(
        (tuple(r[c] for c in ["operation_id", "account_number_from", "amount"]) for r in earliest_batch(df, KEY).collect()),
        key=str,
    )
    expected = sorted((tuple(r[c] for c in ["operation_id", "account_number_from", "amount"]) for r in model(batch_rows)), key=str)
    assert got == expected


def test_anti_join_null_rules(spark):
    target = spark.createDataFrame([(None, 1, 9, "410", "c", "done", "t", 10, None)], SCHEMA[len("batch_no bigint, "):])
    source = spark.createDataFrame(
        [(None, 1, 9, "410", "c", "done", "t", 10, None), (None, 1, 9, "410", "c", "done", "t", 20, None)],
        SCHEMA[len("batch_no bigint, "):],
    )
    assert sorted(r.amount for r in new_rows(source, target, KEY).collect()) == [20]
    assert sorted(r.amount for r in new_rows(source, target, KEY, null_keys="sql").collect()) == [10, 20]



@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ROW, max_size=5), min_size=1, max_size=4))
def test_new_rows_of_all_batches_equal_batch_by_batch(spark, batches):
    """The first batch is staged already; later ones may hold copies of a row."""
    columns = SCHEMA[len("batch_no bigint, "):]
    target, *files = [spark.createDataFrame([tuple(to_row(*r).values()) for r in b], columns) for b in batches]
    good = spark.createDataFrame([], columns).withColumn("source_file", F.lit(""))
    for i, rows in enumerate(files):
        good = good.unionByName(rows.withColumn("source_file", F.lit(f"transactions_batch_{i + 1}.csv")))
    found = first_new_rows(good, target, TRANSACTIONS).collect()
    staged = len(batches[0])
    expected = model([[to_row(*r) for r in batches[0]], *[[to_row(*r) for r in dict.fromkeys(b)] for b in batches[1:]]])[staged:]
    picked = lambda rows: sorted((tuple(r[c] for c in ["operation_id", "account_number_from", "amount"]) for r in rows), key=str)
    assert picked(found) == picked(expected)


def test_new_rows_of_all_batches_take_one_shuffle(spark):
    rows = spark.range(1).selectExpr("'transactions_batch_1.csv' source_file", *[f"CAST(id AS {f.dataType.simpleString()}) {f.name}" if f.name != "transaction_dt" else "TIMESTAMP_NTZ'2022-10-01' transaction_dt" for f in TRANSACTIONS.schema])
    plan = first_new_rows(rows, rows, TRANSACTIONS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
