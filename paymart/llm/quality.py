"""Document quality: a text classifier, corrected by what its site and section are like.

The classifier is a logistic regression on how often each byte occurs in a text and on how
much the text repeats itself. It is fitted on about ``SAMPLE_ROWS`` labelled documents. Its probabilities are summed over
every section and site of the whole table; sections are shrunk towards their site and
sites towards the average of all documents, the more so the fewer documents they have
(beta-binomial empirical Bayes). The two kinds of evidence add up as log-odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored

# Labelled documents to fit on, about this many, taken by a hash of their ids.
SAMPLE_ROWS = 6_000
PENALTY = 3.0
# Documents below this probability of being good are rejected.
THRESHOLD = 0.3
N_FEATURES = 262


def repetition(text: str) -> list[float]:
    """Share of words equal to the one before, of words and word pairs seen earlier, and of lines seen earlier."""
    words = text.split()
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    n = max(len(words), 1)
    again = sum(map(eq, words, islice(words, 1, None)))
    pairs = len(set(zip(words, islice(words, 1, None))))
    return [again / n, 1 - len(set(words)) / n, 1 - (pairs + 1) / n, 1 - len(set(lines)) / max(len(lines), 1)]


def features(text: str | None) -> np.ndarray:
    """Root of each byte's share, logs of the length and of the mean word length, then :func:`repetition`."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    gaps = counts[32] + counts[10] + 1
    return np.concatenate((np.sqrt(counts / max(len(raw), 1)), [np.log1p(len(raw)) / 10, np.log1p(len(raw) / gaps)], repetition(text or "")))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, rounds: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, the constant last (Newton's method)."""
    x = np.hstack((x, np.ones((len(x), 1))))
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty / 10)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (p - y) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit on labelled documents; without labels of both kinds every document gets even odds."""
    labelled = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, sample_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) < int(share * (1 << 62)))
    chosen = chosen.limit(2 * sample_rows)  # only reached if ids repeat

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).astype(np.float32) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32())), batch.column(1)], ["x", "quality"])

    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("text", F.col("quality").cast("int")).mapInArrow(run, "x array<float>, quality int").toPandas()
    if rows["quality"].nunique() < 2:
        return np.zeros(N_FEATURES + 1)
    return fit(np.stack(rows["x"]).astype(np.float64), rows["quality"].to_numpy(np.float64))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrink(rows: DataFrame, good: Column, n: Column, parent: Column) -> DataFrame:
    """Add ``prior``: the mean of ``good`` out of ``n``, shrunk to ``parent``.

    The strength of the parent, in documents, comes from how much the means differ
    beyond chance: ``m (1 - m) / variance - 1``, between 1 and 10,000.
    """
    spread = rows.agg(
        (F.sum(good) / F.sum(n)).alias("mean"),
        (F.sum(n * F.pow(good / n - parent, 2)) / F.sum(n)).alias("variance"),
        (F.count(F.lit(1)) / F.sum(n)).alias("chance"),
    ).first()
    strength = 1.0
    if spread["mean"] is not None:
        even = spread["mean"] * (1 - spread["mean"])
        between = max(spread["variance"] - even * spread["chance"], 1e-9)
        strength = min(max(even / between - 1, 1.0), 10_000.0)
    return rows.withColumn("prior", (good + strength * parent) / (n + strength))


def score(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quality of every document: doc_id, site, section, text_score, site_prior, score, accepted.

    Scores are probabilities of a good document: from the text alone, from site and
    section alone, and from both. Null and empty texts hold nothing to keep and have
    score 0. Null sites and sections form groups like any other. Each row gives a row.
    """
    weights = train(docs, labels, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([features(t.as_py()) for t in batch.column(3)]) if len(batch) else np.zeros((0, N_FEATURES))
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -12, 12)))
            empty = pa.array([not (t.as_py() or "").strip() for t in batch.column(3)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(p), empty], ["doc_id", "site", "section", "text_score", "is_empty"])

    key = docs.schema["doc_id"].dataType.simpleString()
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((site, "site"), (section, "section"))]
    scored = stored(
        docs.select("doc_id", *columns, F.col("text").cast("string")).mapInArrow(
            run, f"doc_id {key}, site string, section string, text_score double, is_empty boolean"
        ),
        "text_scores",
    )
    good, n = F.col("good"), F.col("n")
    sections = stored(
        scored.groupBy("site", "section").agg(F.sum("text_score").alias("good"), F.count(F.lit(1)).alias("n")), "sections"
    )
    all_rows = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(min(max(all_rows if all_rows is not None else 0.5, 1e-6), 1 - 1e-6))
    sites = _shrink(sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), good, n, overall)
    placed = sections.join(sites.select("site", F.col("prior").alias("parent")), "site")
    priors = _shrink(placed, good, n, F.col("parent")).select("site", "section", F.col("prior").alias("site_prior"))
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("site_prior")) - _log_odds(overall)
    combined = F.when(F.col("is_empty"), 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return scored.join(priors, ["site", "section"]).select(
        "doc_id", "site", "section", "text_score", "site_prior", combined.alias("score"), (combined >= THRESHOLD).alias("accepted")
    )


def keep_good(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """The documents whose quality is accepted; all columns stay.

    Rows that share an id go together if any of them is rejected. Rows without an id stay.
    """
    rejected = score(docs, labels, site, section).where("not accepted").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
