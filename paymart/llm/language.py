"""Language of documents from several kinds of evidence, combined by Bayes' rule.

The text speaks through hashed character trigrams, with frequencies fitted on a bounded
sample of documents that declare their language. The declared language, the country
suffix of the address and the host add their own weight. What a host usually writes is
summed over the whole table from the texts' own posteriors; hosts are shrunk towards
their domain, and domains towards the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.storage import stored

# Documents of each declared language to fit on, taken by a hash of their text.
SAMPLE_ROWS = 300
SLOTS = 1 << 16
# Neighbouring trigrams overlap, so a long text counts as no more than this many independent ones.
MOST_TRIGRAMS = 40
# How often a declared language and a country suffix are right.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
# Weight of the parent's distribution, in documents.
PARENT_DOCUMENTS = 20.0
# A document needs this posterior for its language.
THRESHOLD = 0.5

# Country suffixes of addresses and the language mostly written there.
SUFFIX_LANGUAGES = {
    "ar": "es", "at": "de", "au": "en", "br": "pt", "cl": "es", "cn": "zh", "co": "es", "cz": "cs", "de": "de",
    "dk": "da", "es": "es", "fi": "fi", "fr": "fr", "gr": "el", "hu": "hu", "ie": "en", "il": "he", "it": "it",
    "jp": "ja", "kr": "ko", "mx": "es", "nl": "nl", "no": "no", "nz": "en", "pe": "es", "pl": "pl", "pt": "pt",
    "ro": "ro", "ru": "ru", "se": "sv", "tr": "tr", "ua": "uk", "uk": "en", "us": "en",
}


@dataclass(frozen=True)
class TextModel:
    """Log-probability of each trigram slot in each language; the last row is for no language at all."""

    languages: tuple[str, ...]
    logs: np.ndarray


def trigrams(text: str | None) -> np.ndarray:
    """Slots of a text's character trigrams. Only letters count; anything else is one gap."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = (codes >= 97) & (codes <= 122) | (codes > 191)
    codes = np.where(letters, codes, np.uint32(32))
    keep = np.ones(len(codes), bool)
    keep[1:] = letters[1:] | letters[:-1]  # a run of gaps is one gap
    codes = codes[keep]
    if not letters.any():
        return np.zeros(0, np.int64)
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)


def fit(samples: Iterable[tuple[str, str]]) -> TextModel:
    """Trigram frequencies from pairs of language and text, smoothed by half a count."""
    found: dict[str, np.ndarray] = {}
    for lang, text in samples:
        if lang not in found:
            found[lang] = np.zeros(SLOTS, np.float32)
        found[lang] += np.bincount(trigrams(text), minlength=SLOTS)
    languages = tuple(sorted(found))
    total = np.zeros(SLOTS)
    for counts in found.values():
        total += counts
    # A text in none of the languages may hold any trigram; one common to all is a little likelier.
    anything = 0.98 / SLOTS + 0.02 * (total + 1e-9) / (total.sum() + 1e-9 * SLOTS)
    logs = np.empty((len(languages) + 1, SLOTS), np.float32)
    for row, lang in enumerate(languages):
        smoothed = found.pop(lang) + 0.5 * anything * SLOTS * 0.1
        logs[row] = np.log(smoothed / smoothed.sum())
    logs[-1] = np.log(anything)
    return TextModel(languages, logs)


def language_of_tag(tag: Column) -> Column:
    """The language of a tag such as en-US or pt_BR in lower case, without region or script; null if blank."""
    plain = F.regexp_replace(F.lower(F.trim(tag.cast("string"))), r"^([a-z]{2,8})[-_.].*$", "$1")
    return F.when(plain != "", plain)


def train(docs: DataFrame, declared: str = "lang", sample_rows: int = SAMPLE_ROWS) -> TextModel:
    """Fit on at most ``sample_rows`` documents of every declared language that has a text with letters."""
    text = F.col("text").cast("string")
    named = docs.select(language_of_tag(F.col(declared)).alias("language"), text.alias("text"), F.xxhash64(text).alias("hash"))
    usable = named.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A share of each language's hashes: copies of a text have one hash and count once.
    wanted = usable.groupBy("language").agg((1.5 * (1 << 62) * sample_rows / F.approx_count_distinct("hash")).alias("share"))
    drawn = usable.join(F.broadcast(wanted), "language").where(F.pmod("hash", F.lit(1 << 62)) < F.col("share"))
    texts = drawn.groupBy("language", "hash").agg(F.first("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("language").orderBy("hash"))
    rows = texts.withColumn("place", place).where(F.col("place") <= sample_rows).select("language", "text")
    return fit((r["language"], r["text"]) for r in rows.toLocalIterator())


def text_evidence(model: TextModel, text: str | None) -> np.ndarray:
    """Log-likelihood of each language and of none, up to a common constant."""
    slots = trigrams(text)
    if not len(slots):
        return np.zeros(len(model.logs))
    sums = np.array([row[slots].sum(dtype=np.float64) for row in model.logs])
    return (sums - sums.max()) * min(1.0, MOST_TRIGRAMS / len(slots))


def markup_language(html: Column) -> Column:
    """The language that a page declares in its html element, in lower case and without a region."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-zA-Z]{2,3})", 1)
    return F.when(found != "", F.lower(found))


def suffix_language(host: Column) -> Column:
    """The language mostly written under a host's country suffix; null for other suffixes."""
    pairs = [F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair]
    return F.element_at(F.create_map(*pairs), F.lower(F.regexp_extract(host, r"\.([a-zA-Z]{2})$", 1)))


def domain_of(host: Column) -> Column:
    """The last two names of a host, a single name as it is."""
    return F.regexp_extract(host, r"([^.]+(?:\.[^.]+)?)$", 1)


def _sum_arrays(column: str, n: int) -> Column:
    return F.array(*[F.sum(F.col(column)[i]) for i in range(n)])


def _shrunk(sums: Column, n: Column, parent: Column) -> Column:
    return F.zip_with(sums, parent, lambda s, p: (s + PARENT_DOCUMENTS * p) / (n + PARENT_DOCUMENTS))


def identify(docs: DataFrame, declared: str = "lang", host: str = "source", model: TextModel | None = None) -> DataFrame:
    """Language of every document: doc_id, language, posterior, text_language, accepted.

    ``declared`` and ``host`` name columns with the declared language and the host; both
    may hold nulls, which are no evidence. A document is rejected, with language null, if
    its text has no letters, fits no language better than arbitrary letters, or leaves
    every language below ``THRESHOLD``. An empty table gives no rows. Each row gives a row.
    """
    model = model or train(docs, declared)
    names, n = model.languages, len(model.languages)
    key = docs.schema["doc_id"].dataType.simpleString()
    if not n:
        empty = f"doc_id {key}, language string, posterior double, text_language string, accepted boolean"
        unknown = F.lit(None).cast("string")
        return docs.select("doc_id", unknown.alias("language"), F.lit(0.0).alias("posterior"), unknown.alias("text_language"), F.lit(False).alias("accepted")).to(
            docs.sparkSession.createDataFrame([], empty).schema
        )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, known = [], []
            for text in batch.column(3):
                evidence = text_evidence(shared.value, text.as_py())
                rows.append(evidence[:-1] - evidence[:-1].max())
                known.append(bool(evidence[:-1].max() > evidence[-1]))
            columns = [*batch.columns[:3], pa.array(rows, pa.list_(pa.float64())), pa.array(known, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "declared", "host", "logs", "known"])

    texts = docs.select(
        "doc_id", language_of_tag(F.col(declared)).alias("declared"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col("text").cast("string").alias("text"),
    )
    languages = F.array(*map(F.lit, names))

    def said(by: Column, right: float) -> Column:
        """Log-probability of each language given that ``by`` names one of them."""
        wrong = (1 - right) / max(n - 1, 1)
        return F.transform(
            languages, lambda x: F.when(~F.coalesce(F.array_contains(languages, by), F.lit(False)), 0.0).when(x == by, float(np.log(right))).otherwise(float(np.log(wrong)))
        )

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    def normal(logs: Column) -> Column:
        """Probabilities from log-likelihoods."""
        top = F.array_max(logs)
        raised = F.transform(logs, lambda x: F.exp(x - top))
        return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda s, y: s + y))

    own = add(add(F.col("logs"), said(F.col("declared"), DECLARED_RIGHT)), said(suffix_language(F.col("host")), SUFFIX_RIGHT))
    read = texts.mapInArrow(run, f"doc_id {key}, declared string, host string, logs array<double>, known boolean")
    rows = stored(read.withColumn("own", own).withColumn("share", normal(F.col("own"))), "language_evidence")

    hosts = rows.where("known").groupBy("host").agg(_sum_arrays("share", n).alias("sums"), F.count(F.lit(1)).alias("n"))
    hosts = stored(hosts.withColumn("domain", domain_of(F.col("host"))), "hosts")
    domains = hosts.groupBy("domain").agg(_sum_arrays("sums", n).alias("domain_sums"), F.sum("n").alias("domain_n"))
    total = hosts.agg(_sum_arrays("sums", n).alias("sums"), F.sum("n").alias("n")).first()
    overall = [(s or 0.0) + 1.0 for s in total["sums"]]
    everywhere = F.array(*[F.lit(s / sum(overall)) for s in overall])
    of_domain = _shrunk(F.col("domain_sums"), F.col("domain_n"), everywhere)
    priors = hosts.join(domains, "domain").select("host", _shrunk(F.col("sums"), F.col("n"), of_domain).alias("prior"))

    prior = F.transform(F.coalesce("prior", everywhere), lambda p: F.log(p + 1e-6))
    final = rows.join(priors, "host", "left").withColumn("final", normal(add(F.col("own"), prior)))
    best = F.array_max("final")
    accepted = F.col("known") & (best >= THRESHOLD)
    return final.select(
        "doc_id",
        F.when(accepted, F.element_at(languages, F.array_position("final", best).cast("int"))).alias("language"),
        F.when(F.col("known"), best).otherwise(0.0).alias("posterior"),
        F.when(F.col("known"), F.element_at(languages, F.array_position("logs", F.array_max("logs")).cast("int"))).alias("text_language"),
        accepted.alias("accepted"),
    )


def identify_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Language of web pages (page_id, url, html), named as by :func:`identify`, with page_id for doc_id.

    The declared language is that of the html element, and the host that of the address.
    """
    from paymart.llm.wrappers import host_of

    bare = F.regexp_replace("html", r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    docs = pages.select(
        F.col("page_id").alias("doc_id"), bare.alias("text"), markup_language(F.col("html")).alias("lang"), host_of(F.col("url")).alias("source")
    )
    return identify(docs, model=model).withColumnRenamed("doc_id", "page_id")


def keep_known_languages(docs: DataFrame, declared: str = "lang", host: str = "source") -> DataFrame:
    """The documents with an accepted language; all columns stay.

    Rows that share an id go together if any of them is rejected. Rows without an id stay.
    """
    rejected = identify(docs, declared, host).where("not accepted").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
