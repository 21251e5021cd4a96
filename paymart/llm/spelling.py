"""Spelling variants: words one character apart, led back to the form that is used most.

A word cut at any place is a node of the trie of all words and one of the trie of all
reversed words. Each node has a number, a 64-bit hash of the letters that lead to it, so
every cut gives a pair (prefix node, suffix node). Leaving out the character at the cut
gives another pair. Two words that differ in one character meet in a pair that leaves it
out on both sides; with a character too many, the longer word leaves it out and the shorter
one doesn't. So only equal pairs are looked up, and words are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.rolling_hash import running_sums, span_hashes
from paymart.llm.storage import stored

# How a word comes to a pair. Of equal characters in a row only the last counts as surplus,
# so that a longer and a shorter word meet once.
WHOLE, WITHOUT, WITHOUT_LAST = 0, 1, 2


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every pair of every word: the word's place in the list, prefix node, suffix node, kind."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array(list(map(len, words)))
    ends = np.cumsum(sizes)
    sums = running_sums(letters)
    # Every word has a cut before each letter and one behind the last.
    cut_word = np.repeat(np.arange(len(words)), sizes + 1)
    cut = np.arange(len(cut_word)) - cut_word
    starts, stops = (ends - sizes)[cut_word], ends[cut_word]
    before, behind = span_hashes(sums, starts, cut), span_hashes(sums, cut, stops)
    left_out = np.flatnonzero(cut < stops)
    at = cut[left_out]
    last = at + 1 == stops[left_out]
    last |= letters[at] != letters[np.minimum(at + 1, len(letters) - 1)]
    kinds = np.concatenate((np.full(len(cut), WHOLE), np.where(last, WITHOUT_LAST, WITHOUT)))
    return (
        np.concatenate((cut_word, cut_word[left_out])),
        np.concatenate((before, before[left_out])),
        np.concatenate((behind, behind[left_out + 1])),
        kinds.astype(np.int8),
    )


def near_words(words: DataFrame) -> DataFrame:
    """How many words are one character from each word, and the lowest number among them.

    ``words`` has distinct words and their distinct numbers. Columns: number, n_near, lowest;
    words without a near one are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("number").to_numpy()
            place, prefix, suffix, kind = node_pairs(batch.column("word").to_pylist())
            columns = [numbers[place], prefix.view(np.int64), suffix.view(np.int64), kind]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["number", "prefix", "suffix", "kind"])

    pairs = words.select("number", "word").mapInArrow(run, "number long, prefix long, suffix long, kind byte")
    # A pair has at most one word for each character that fits the gap, and one without any.
    met = pairs.groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(F.struct("number", "kind"))).alias("all"))
    met = met.where((F.size("all") > 1)).select(
        "all",
        F.filter("all", lambda m: m["kind"] == WHOLE).alias("whole"),
        F.filter("all", lambda m: m["kind"] != WHOLE).alias("without"),
        F.filter("all", lambda m: m["kind"] == WITHOUT_LAST).alias("longer"),
    )
    lowest = lambda found: F.get(found, F.lit(0))["number"]
    own = F.col("own.number")
    other = F.when(lowest("without") == own, F.get("without", F.lit(1))["number"]).otherwise(lowest("without"))
    shorter = F.when(F.col("own.kind") == WITHOUT_LAST, lowest("whole"))
    is_whole = F.col("own.kind") == WHOLE
    near = met.select("*", F.explode("all").alias("own")).select(
        own.alias("number"),
        F.when(is_whole, F.size("longer")).otherwise(F.size("without") - 1 + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(is_whole, lowest("longer")).otherwise(F.least(other, shorter)).alias("lowest"),
    )
    return near.where("n_near > 0").groupBy("number").agg(F.sum("n_near").alias("n_near"), F.min("lowest").alias("lowest"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each number to the last one; each round doubles the steps taken."""
    roots = forms.withColumnRenamed("form", "root")
    while True:
        further = roots.select(F.col("number").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("number", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """The usual form of every word in a table of ``word`` and ``n``, its number of uses.

    Two words are near if one inserted, deleted or replaced character turns one into the
    other. A word's ``form`` is its near word with most uses (ties: first in code-point
    order) if those are at least ``dominance``, 2 or more, times its own; else null. ``root``
    is where following the forms ends, the word itself if it has none. Further columns: n,
    n_near, form_n. Rows of one word add up; rows without a word or a number are left out.
    """
    counted = words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    # Numbered from the most used word, so that the best of several words has the lowest number.
    ranked = counted.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("number"), "word", "n")
    ranked = stored(ranked, "ranked_words")
    best = ranked.select(F.col("number").alias("lowest"), F.col("n").alias("best_n"))
    near = ranked.select("number", "n").join(near_words(ranked), "number").join(best, "lowest")
    near = stored(near.select("number", "n_near", F.when(F.col("best_n") >= dominance * F.col("n"), F.col("lowest")).alias("form")), "near_words")
    roots = _last_forms(near.where("form IS NOT NULL").select("number", "form"))
    named = lambda number, word, *more: ranked.select(F.col("number").alias(number), F.col("word").alias(word), *more)
    return (
        ranked.join(near, "number", "left")
        .join(roots.withColumnRenamed("root", "root_number"), "number", "left")
        .withColumnRenamed("form", "form_number")
        .join(named("form_number", "form", F.col("n").alias("form_n")), "form_number", "left")
        .join(named("root_number", "root_word"), "root_number", "left")
        .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
