"""From raw documents to token ids, in stages.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of ``docs`` with all
columns; the last returns the encoded documents. ``folder`` holds the tables ``labels``
and ``benchmark`` that two of the stages need, and ``documents`` for :func:`run`. The
tokenizer file is read from the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import byte_bpe, decontamination, language, near_dups, quality
from paymart.llm.queries import tokenizer_file
from paymart.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_known_languages(docs)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dups.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids, and whether decoding the ids gives back the text."""
    return byte_bpe.encoded_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("quality", good_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
