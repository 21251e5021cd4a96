"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. ``folder`` holds the
Parquet tables ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url,
html), ``labels`` (doc_id, quality) and ``benchmark`` (item_id, text). Tokenizer files
come from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import (
    byte_bpe,
    decontamination,
    language,
    language_model,
    licences,
    near_dups,
    quality,
    sharding,
    token_alignment,
    token_store,
    wrappers,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 16 shards by a weighted hash tree, and where they go once a shard joins."""
    return sharding.shard_documents(_table(spark, folder, "documents"), 16)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dups.near_duplicate_groups(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's byte-level BPE ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.token_digests(_table(spark, folder, "documents"), ranks)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, and whether it is accepted."""
    return language.identify(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup and address, by a model fitted on the documents."""
    model = language.train(_table(spark, folder, "documents"))
    return language.identify_pages(_table(spark, folder, "pages"), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and its section."""
    return quality.score(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_files(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents' token ids in id order and return place, count and checksum read back."""
    store = token_store.write_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id)
    return token_store.read_documents(store)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and how many edits it shows."""
    return decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.licence_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_text(_table(spark, folder, "pages"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers stand to each other in every document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.alignment_report(_table(spark, folder, "documents"), *files)
