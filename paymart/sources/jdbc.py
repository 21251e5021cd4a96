"""Exchange with an external relational database over JDBC.

The connection URL and credentials come from configuration (arguments or Spark
settings), never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.paymart.jdbc.url"
USER_SETTING = "spark.paymart.jdbc.user"
PASSWORD_SETTING = "spark.paymart.jdbc.password"


def configured_url(spark: SparkSession) -> str | None:
    return spark.conf.get(URL_SETTING, None)


def _auth(spark: SparkSession) -> dict:
    out = {}
    user = spark.conf.get(USER_SETTING, None)
    password = spark.conf.get(PASSWORD_SETTING, None)
    if user:
        out["user"] = user
    if password:
        out["password"] = password
    return out


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    column_types: str | None = None,
    mode: str = "overwrite",
    num_partitions: int = 8,
) -> None:
    """Replace a database table's contents with ``df``.

    ``column_types`` overrides generated column types (for example ``VARCHAR(200)``
    instead of a large text type). Writers are capped at ``num_partitions`` parallel
    connections so a large frame cannot flood the database.
    """
    spark = df.sparkSession
    writer = df.coalesce(num_partitions).write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    for key, value in _auth(spark).items():
        writer = writer.option(key, value)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, query: str, custom_schema: str | None = None) -> DataFrame:
    """Rows of a database query."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in _auth(spark).items():
        reader = reader.option(key, value)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    return reader.load()
