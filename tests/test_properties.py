"""Whole-job properties on the dirtiest tables."""

from pyspark.sql import functions as F

from conftest import folder
from paymart import jobs, queries
from paymart.session import new_workspace
from paymart.sources import inputs
from paymart.sources.tables import read_table
from paymart.specs import METRICS, RATES, TRANSACTIONS


def test_every_data_line_is_loaded_or_quarantined_once(spark):
    where = folder("odd")
    data = inputs.payment_files(spark, where).where("line_no > 1").select("file_name", "line_no")
    good = queries.transaction_lines_load(spark, where).select(F.col("source_file").alias("file_name"), "line_no")
    bad = queries.transaction_rejects(spark, where).select(F.col("source_file").alias("file_name"), "line_no")
    both = good.unionByName(bad)
    assert both.count() == data.count()
    assert both.distinct().count() == data.count()
    assert good.join(bad, ["file_name", "line_no"]).count() == 0


def _root_with_inputs(spark, where, label):
    root = new_workspace(spark, label)
    jobs.seed(spark, root, TRANSACTIONS, inputs.payments(spark, where))
    jobs.seed(spark, root, RATES, inputs.rate_history(spark, where))
    jobs.seed(spark, root, METRICS, inputs.daily_metrics(spark, where))
    return root


def test_backfill_equals_publishing_each_run_date(spark):
    where = folder("odd")
    one_job = _root_with_inputs(spark, where, "backfill-once")
    jobs.backfill(spark, one_job, "2022-10-10", "2022-10-16")
    daily = _root_with_inputs(spark, where, "backfill-daily")
    for day in range(10, 17):
        jobs.publish(spark, daily, f"2022-10-{day:02d}")

    def mart(root):
        return sorted((tuple(r) for r in read_table(spark, root, METRICS).collect()), key=str)

    assert mart(one_job) == mart(daily)
    assert jobs.backfill(spark, one_job, "2022-10-10", "2022-10-16").count() == 0


def test_restating_one_day_leaves_other_days_untouched(spark):
    where = folder("odd")
    root = _root_with_inputs(spark, where, "restate")
    before = {tuple(r) for r in read_table(spark, root, METRICS).where("date_update <> DATE'2022-10-15'").collect()}
    jobs.publish(spark, root, "2022-10-16", restate=True)
    after = {tuple(r) for r in read_table(spark, root, METRICS).where("date_update <> DATE'2022-10-15'").collect()}
    assert before == after


def test_reruns_insert_nothing(spark):
    where = folder("odd")
    prior = inputs.payments(spark, where)
    root = new_workspace(spark, "rerun")
    jobs.seed(spark, root, RATES, inputs.rate_history(spark, where))
    jobs.seed(spark, root, METRICS, inputs.daily_metrics(spark, where))
    assert jobs.merge_metrics(spark, root, prior=prior).count() > 0
    assert jobs.merge_metrics(spark, root, prior=prior).count() == 0

    run_root = new_workspace(spark, "rerun-daily")
    jobs.seed(spark, run_root, RATES, inputs.rate_history(spark, where))
    jobs.seed(spark, run_root, METRICS, inputs.daily_metrics(spark, where))
    args = (inputs.rate_lines(spark, where), inputs.payment_files(spark, where), run_root, "2022-11-02")
    jobs.daily_run(spark, *args, prior=prior)
    staged = read_table(spark, run_root, TRANSACTIONS).count()
    rates = read_table(spark, run_root, RATES).count()
    assert jobs.daily_run(spark, *args, prior=prior).count() == 0
    assert read_table(spark, run_root, TRANSACTIONS).count() == staged
    assert read_table(spark, run_root, RATES).count() == rates
