"""The whole corpus pipeline on a small table with planted copies and benchmark passages."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COPY, LEAK = 10_000_000, 20_000_000


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with a copy of each, and each tenth again with a benchmark item in it."""
    given, folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{given}/documents.parquet")
    benchmark = spark.read.parquet(f"{given}/benchmark.parquet")
    item = benchmark.where("length(text) > 60").agg(F.min("text")).first()[0]
    copies = docs.withColumn("doc_id", F.col("doc_id") + COPY)
    leaks = docs.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + LEAK)
    leaks = leaks.withColumn("text", F.concat("text", F.lit(f"\n{item}\n"), F.reverse(F.split("text", " "))[0]))
    docs.union(copies).union(leaks).write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    spark.read.parquet(f"{given}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_copies_and_benchmark_passages_go_and_clean_documents_stay(spark, corpus):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{corpus}/benchmark.parquet").collect()]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{corpus}/labels.parquet").collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert got and max(got) < COPY
    assert len({texts[i] for i in got}) == len(got)
    assert not [i for i in got if any(item in texts[i] for item in items if len(item) > 60)]
    good = {texts[i] for i, quality in labels.items() if quality == 1 and not any(item in texts[i] for item in items)}
    assert len(good & {texts[i] for i in got}) > 0.7 * len(good)
