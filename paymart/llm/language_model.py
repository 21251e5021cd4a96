"""How probable texts are under word pairs counted over a whole corpus.

Pair counts live in a log-frequency Bloom filter. A count is rounded to a level, about its
logarithm, and the filter holds the pair once for each level up to it. Asking for level 1,
2, 3... until one is missing gives the count back: never too low, seldom too high. Single
words keep exact counts. With c(v) for the word before and P for the probability of a word
alone, a word has the probability (c(v, w) + PRIOR * P(w)) / (c(v) + PRIOR).

Words are runs of anything but ASCII white space, A-Z in lower case, and stand in all
tables as 64-bit hashes. Every text closes with an end mark, which counts as a word and
precedes the first word of a text.

Filter and word counts grow with the corpus. They are cut into parts of bounded size, and
one part at a time is broadcast. Usual corpora need a single part; with more, the texts are
read once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.byte_bpe import text_slices
from paymart.llm.rolling_hash import MULTIPLIER, mix, running_sums, span_hashes
from paymart.llm.storage import stored

# Pairs that have the word before in common share this many imagined sightings.
PRIOR = 100.0
# Added to every word's count, also to that of unknown words.
SMOOTHING = 0.1
LEVEL_BASE = 1.5
# Filter bits spent on each level of each pair, and how many of them it sets.
BITS_PER_LEVEL, SET_BITS = 8, 3
# A pair's levels share one block of eight words; a slice of the filter is built by one task.
BLOCK_WORDS, SLICE_BLOCKS = 8, 1 << 14
# Most slices (1 MB each) and words (16 bytes each) in one broadcast.
PART_SLICES, PART_WORDS = 96, 4_000_000
# The filter is sized by the pairs whose hash ends in this many zero bits.
SIZING_BITS = 8
# Words gathered before their counts are sent on.
GATHERED_WORDS = 1_000_000
CHUNK = 500_000
END = np.uint64(0)

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _chunks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Pieces of about ``CHUNK`` bytes with their starts, cut behind white space; ``data`` ends with some."""
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + CHUNK)
        end = space.end() if space else len(data)
        yield start, data[start:end]
        start = end


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by ``END``, and where each text ends."""
    raw = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    hashes, places = [], []
    for offset, chunk in _chunks(b"\n".join([*raw, b""])):
        values = np.frombuffer(chunk, np.uint8)
        sums = running_sums(values)
        space = np.ones(len(values) + 1, bool)
        space[1:] = (values == 32) | ((values >= 9) & (values <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        hashes.append(span_hashes(sums, starts, ends))
        places.append(starts + offset)
    text_ends = np.cumsum([len(text) + 1 for text in raw])
    before = np.searchsorted(np.concatenate(places), text_ends)
    return np.insert(np.concatenate(hashes), before, END), before + np.arange(1, len(texts) + 1)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word hashes of many texts at a time; each run of them begins with a text."""
    held, n = [], 0
    for batch in batches:
        for texts in text_slices(batch.column(0), CHUNK):
            held.append(word_hashes(texts)[0])
            n += len(held[-1])
            if n >= GATHERED_WORDS:
                yield np.concatenate(held)
                held, n = [], 0
    if held:
        yield np.concatenate(held)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each word with the one before it; the first follows an end mark."""
    before = np.concatenate(([END], words[:-1]))
    return mix(mix(before + np.uint64(MULTIPLIER)) + words)


def levels(counts: np.ndarray) -> np.ndarray:
    """The level of each count: 1 for 1, one more for each factor ``LEVEL_BASE``."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def level_counts(n: int = 128) -> np.ndarray:
    """The count that each level from 0 stands for: the middle of those it may come from."""
    lowest = LEVEL_BASE ** np.arange(n)
    middle = (np.ceil(lowest - 1e-9) + np.maximum(np.ceil(lowest), np.ceil(lowest * LEVEL_BASE - 1e-9) - 1)) / 2
    return np.concatenate(([0.0], middle))


def filter_bits(pairs: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """For one level of each pair, its word in the block and the bits set there."""
    h = mix(pairs + np.uint64(level * MULTIPLIER % (1 << 64)))
    bits = np.zeros(len(h), np.uint64)
    for k in range(SET_BITS):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return (h >> np.uint64(61)).astype(np.int64), bits


def _blocks(pairs: np.ndarray, n_blocks: int) -> np.ndarray:
    return (((pairs >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)).astype(np.int64)


def _emit(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


@dataclass(frozen=True)
class LanguageModel:
    """Counts of a corpus: stored tables ``words`` (hash, n) and ``slices`` (slice, data) of the filter."""

    n_tokens: int
    n_words: int
    n_texts: int
    n_blocks: int
    words: DataFrame
    slices: DataFrame

    @property
    def n_slices(self) -> int:
        return -(-self.n_blocks // SLICE_BLOCKS)

    @property
    def n_parts(self) -> int:
        return max(1, -(-self.n_slices // PART_SLICES), -(-self.n_words // PART_WORDS))

    def part(self, number: int) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
        """Sorted hashes and counts of a share of the words, the share's first block and its blocks."""
        per_part = -(-self.n_slices // self.n_parts)
        first, last = min(number * per_part, self.n_slices), min((number + 1) * per_part, self.n_slices)
        blocks = np.zeros((last - first) * SLICE_BLOCKS * BLOCK_WORDS, np.uint64)
        for row in self.slices.where((F.col("slice") >= first) & (F.col("slice") < last)).toLocalIterator():
            at = (row["slice"] - first) * SLICE_BLOCKS * BLOCK_WORDS
            blocks[at : at + SLICE_BLOCKS * BLOCK_WORDS] = np.frombuffer(row["data"], np.uint64)
        return *self._words(number), first * SLICE_BLOCKS, blocks

    def _words(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        share = F.shiftrightunsigned(F.shiftrightunsigned("hash", 32) * self.n_parts, 32) == number
        words = self.words.where(share).select("hash", "n").toArrow()
        hashes = words["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        n = words["n"].to_numpy()[order]
        return hashes[order], n.astype(np.uint32) if self.n_tokens < 1 << 32 else n


def train(texts: DataFrame) -> LanguageModel:
    """Count the words and pairs of the column ``text``; null texts are empty ones.

    Repeated rows count each time. Without any text every word is unknown.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _gathered(batches):
            pairs = pair_hashes(words)
            for is_pair, found in ((False, words), (True, pairs[pairs & np.uint64((1 << SIZING_BITS) - 1) == 0])):
                values, n = np.unique(found, return_counts=True)
                yield _emit(["is_pair", "hash", "n"], np.full(len(n), is_pair), values, n)

    raw = texts.select(F.col("text").cast("string"))
    counted = raw.mapInArrow(count_words, "is_pair boolean, hash long, n long")
    counts = stored(counted.groupBy("is_pair", "hash").agg(F.sum("n").alias("n")), "word_counts")
    words = counts.where("NOT is_pair").select("hash", "n")
    n_tokens, n_words, n_texts = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.coalesce(F.sum(F.when(F.col("hash") == int(END), F.col("n"))), F.lit(0))
    ).first()
    level = F.floor(F.log(LEVEL_BASE, "n") + 1e-9) + 1
    n_levels = (counts.where("is_pair").agg(F.sum(level)).first()[0] or 0) << SIZING_BITS
    n_blocks = n_levels * BITS_PER_LEVEL // (64 * BLOCK_WORDS) + 1

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _gathered(batches):
            values, n = np.unique(pair_hashes(words), return_counts=True)
            yield _emit(["slice", "hash", "n"], _blocks(values, n_blocks) // SLICE_BLOCKS, values, n)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            numbers, hashes, n = (column.to_numpy() for column in batch.columns)
            hashes = hashes.view(np.uint64)
            start, top = _blocks(hashes, n_blocks) % SLICE_BLOCKS * BLOCK_WORDS, levels(n)
            for number in np.unique(numbers).tolist():
                held = slices.setdefault(number, np.zeros(SLICE_BLOCKS * BLOCK_WORDS, np.uint64))
                at, level = np.flatnonzero(numbers == number), 1
                while len(at):
                    word, bits = filter_bits(hashes[at], level)
                    np.bitwise_or.at(held, start[at] + word, bits)
                    level += 1
                    at = at[top[at] >= level]
        for number, held in slices.items():
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([held.tobytes()], pa.binary())], ["slice", "data"])

    n_slices = -(-n_blocks // SLICE_BLOCKS)  # tasks grow in number with the corpus, not in size
    pairs = raw.mapInArrow(count_pairs, "slice long, hash long, n long").repartition(n_slices, "slice")
    filled = pairs.groupBy("slice", "hash").agg(F.sum("n").alias("n")).mapInArrow(build, "slice long, data binary")
    return LanguageModel(n_tokens, n_words, n_texts, n_blocks, words, stored(filled, "pair_filter"))


def pair_levels(pairs: np.ndarray, n_blocks: int, first: int, blocks: np.ndarray) -> np.ndarray:
    """Level of each pair in the filter, 0 where it is missing or its block isn't among ``blocks``."""
    found = np.zeros(len(pairs), np.uint8)
    start = (_blocks(pairs, n_blocks) - first) * BLOCK_WORDS
    at, level = np.flatnonzero((start >= 0) & (start < len(blocks))), 1
    while len(at):
        word, bits = filter_bits(pairs[at], level)
        at = at[blocks[start[at] + word] & bits == bits]
        found[at] = level
        level += 1
    return found


def word_counts(words: np.ndarray, known: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Count of each word, 0 where it isn't among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(words), np.int64)
    places = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[places] == words, n[places], 0).astype(np.int64)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of every text, one row per document.

    Columns: doc_id; n_tokens, with the end mark; n_known, the words the model has counted;
    base_score, from the words alone; score, from words and pairs. A null text is an empty
    one and has only its end mark.
    """
    spark, n_parts = docs.sparkSession, model.n_parts
    total = model.n_tokens + SMOOTHING * (model.n_words + 1)
    n_texts, n_blocks, middle = model.n_texts, model.n_blocks, level_counts()

    def sums(n: np.ndarray, level: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        before = np.concatenate(([n_texts], n[:-1]))  # the last word of a text is its end mark
        alone = (n + SMOOTHING) / total
        pairs = np.minimum(middle[level], np.minimum(before, n))
        together = (pairs + PRIOR * alone) / (before + PRIOR)
        starts = np.concatenate(([0], ends[:-1]))
        return [ends - starts, *(np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64), np.log10(alone), np.log10(together)))]

    def searcher(shared, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, n_of, first, blocks = shared.value
            for batch in batches:
                at = 0
                for texts in text_slices(batch.column("text"), CHUNK):
                    rows = batch.slice(at, len(texts))
                    at += len(texts)
                    words, ends = word_hashes(texts)
                    n = word_counts(words, known, n_of)
                    level = pair_levels(pair_hashes(words), n_blocks, first, blocks)
                    if "n" in batch.schema.names:  # what the parts before knew
                        n += np.frombuffer(b"".join(rows.column("n").to_pylist()), np.int64)
                        level += np.frombuffer(b"".join(rows.column("level").to_pylist()), np.uint8)
                    if last:
                        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, sums(n, level, ends))], results)
                    else:
                        cuts = ends[:-1]
                        found = [pa.array([x.tobytes() for x in np.split(y, cuts)], pa.binary()) for y in (n, level)]
                        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text"), *found], ["doc_id", "text", "n", "level"])

        return run

    results = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    rows = docs.select("doc_id", F.col("text").cast("string"))
    key = docs.schema["doc_id"].dataType.simpleString()
    for number in range(n_parts):
        search = searcher(spark.sparkContext.broadcast(model.part(number)), number == n_parts - 1)
        if number < n_parts - 1:
            rows = stored(rows.mapInArrow(search, f"doc_id {key}, text string, n binary, level binary"), "known_words")
    return rows.mapInArrow(search, f"doc_id {key}, n_tokens long, n_known long, base_score double, score double")
