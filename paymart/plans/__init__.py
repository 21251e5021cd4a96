"""SQL statements of the queries, kept as files beside the code that runs them.

Each ``<name>.sql`` states in plain SQL (DuckDB dialect), over the input tables
registered under their names, what the query of the same name returns. They are
independent checks of the DataFrame implementations: the tests run both and compare.
``mart_for_day_parameterized.sql`` is different: it is Spark SQL that the
``global_metrics_for_day`` query runs through :func:`run_sql` with bound parameters.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame] | None = None, **params) -> DataFrame:
    """Run SQL text over temporary views with bound, not pasted, parameters.

    ``params`` are passed as named arguments (``:name`` markers in the text), so
    changing a day or a currency never changes the statement itself.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or None)
