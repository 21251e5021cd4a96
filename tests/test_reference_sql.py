"""Every query with a reference SQL statement agrees with DuckDB running it.

The statements are independent restatements of each query; the comparison is a
multiset comparison with doubles equal to 1e-9 relative.
"""

import pytest

from compare import diff
from conftest import folder
from paymart import queries
from paymart.plans import available, load_sql

NAMES = [n for n in available() if hasattr(queries, n)]
# Jobs write tables; they run on the dirtiest folder only to keep the suite short.
JOBS = {
    "stage_transactions",
    "stage_transactions_reference_nulls",
    "stage_rates",
    "restage_replay",
    "publish_daily",
    "publish_daily_restate",
    "backfill",
    "merge_metrics",
    "daily_run",
    "late_rows_after_publish",
    "apply_amount_corrections",
    "apply_rate_corrections",
    "daily_metrics_export",
    "csv_sink",
    "partitioned_write",
    "payments_day_scan",
    "clustered_write",
    "warehouse_exchange",
}
CASES = [(n, "odd") for n in NAMES] + [(n, "sf0.001") for n in NAMES if n not in JOBS]


def test_every_reference_statement_has_a_query():
    assert len(NAMES) == len([n for n in available() if n != "mart_for_day_parameterized"])


@pytest.mark.parametrize("name,data", CASES)
def test_matches_reference_sql(spark, name, data):
    where = folder(data)
    result = getattr(queries, name)(spark, where)
    assert diff(result, where, load_sql(name)) is None
