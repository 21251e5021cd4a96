"""paymart: payment staging and daily currency metrics on Spark.

Stages transaction batch files and daily exchange rates insert-only into Parquet
tables, quarantines unloadable lines, converts payments into a base currency and
publishes per-day, per-currency turnover, counts and active senders.
"""

__version__ = "0.1.0"
