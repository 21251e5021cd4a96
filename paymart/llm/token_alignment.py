"""Which tokens of two tokenizers stand for the same stretches of a text.

One tokenizer is a byte-level BPE of the ``tokenizers`` library, the other a
``sentencepiece`` model with byte fallback. The first names the characters that each token
covers, the second gives byte spans. These are the coarse cuts. A token that covers only
part of a character has a span that doesn't fit its decoded bytes; there the decoded bytes
say where it ends. Where tokens of both end at one byte, the text is cut into groups, and
two tokens are linked if they share a byte.

Neither tokenizer joins a word to a space behind it, so texts are cut before single spaces
and each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paymart.llm.byte_bpe import cut_before_spaces, share_file, text_slices
from paymart.llm.storage import stored

# Most id pairs in one broadcast, 17 bytes each.
PART_PAIRS = 8_000_000
# A worker keeps twice as many aligned words, about 400 bytes each, and aligns new ones in such lots.
KEPT_WORDS, LEARNT_AT_ONCE = 300_000, 20_000
SPACE_MARK = "▁"

class Aligned(NamedTuple):
    """A word's tokens: their numbers, its groups as ``a1,a2|b1;a3|b2``, and its links as pair codes."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def token_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte offset where each token ends: its span's end, or after its decoded bytes where the span doesn't fit them."""
    return np.where(spans[:, 1] - spans[:, 0] == lengths, spans[:, 1], np.cumsum(lengths))


def _flat(lists: list, kind) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), kind)


def _among(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each value stands among the others, both in ascending order."""
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


class TokenAligner:
    """Aligns the tokens of texts, each with a space before it; remembers the words it has seen."""

    def __init__(self, byte_bpe: str, pieces: str):
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in kept]
        byte_of = {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(moved)}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[i] = bytes([byte_of[c] for c in token if c in byte_of])
        self.n_b_ids = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(self.n_b_ids)]
        if any(SPACE_MARK in name.lstrip(SPACE_MARK) for name in names):
            raise ValueError("the sentencepiece model has pieces with a space behind other characters")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]
        self.lone_space = {"ids": [self.b.piece_to_id(SPACE_MARK)], "offsets": [(0, 0)]}
        self.lengths = [np.array(list(map(len, known))) for known in (self.a_bytes, self.b_bytes)]
        n_ids = max(len(self.a_bytes), self.n_b_ids)
        self.texts = {mark: np.array([f"{i}{mark}" for i in range(n_ids)], object) for mark in ",|;"}
        self.words: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Align new words all at once, as if they were one text."""
        a = self.a.encode_batch(words, add_special_tokens=False)
        # The model puts no space before an empty text.
        b = [found if found["ids"] else self.lone_space for found in self.b.encode([w[1:] for w in words], return_type="offset_mapping", return_bytes=True, num_threads=1)]
        a_ids, b_ids = [x.ids for x in a], [x["ids"] for x in b]
        raw = [w.encode("utf-8", "replace") for w in words]
        given_back = [
            b"".join(map(self.a_bytes.__getitem__, x)) == r == b"".join(map(self.b_bytes.__getitem__, y)) for x, y, r in zip(a_ids, b_ids, raw, strict=True)
        ]
        if not all(given_back):
            self.words |= dict.fromkeys(words)
            if any(given_back):
                self._learn([w for w, good in zip(words, given_back, strict=True) if good])
            return

        n_a, n_b = np.array(list(map(len, a_ids))), np.array(list(map(len, b_ids)))
        word_ends = np.cumsum(list(map(len, raw)))
        starts = word_ends - np.array(list(map(len, raw)))
        characters = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        byte_at = np.concatenate(([0], np.cumsum(1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF))))
        first_character = np.concatenate(([0], np.cumsum(list(map(len, words)))[:-1]))
        a_spans = _flat(chain.from_iterable(x.offsets for x in a), np.int64).reshape(-1, 2) + np.repeat(first_character, n_a)[:, None]
        b_spans = _flat(chain.from_iterable(x["offsets"] for x in b), np.int64).reshape(-1, 2) + np.repeat(starts + 1, n_b)[:, None]
        b_spans[np.cumsum(n_b) - n_b, 0] = starts  # the first token also covers the space
        a_flat, b_flat = _flat(a_ids, np.int64), _flat(b_ids, np.int64)
        a_ends, b_ends = token_ends(byte_at[a_spans], self.lengths[0][a_flat]), token_ends(b_spans, self.lengths[1][b_flat])

        # Between two ends of any kind lie one token of each side: a link.
        a_shared, b_shared = _among(a_ends, b_ends), _among(b_ends, a_ends)
        ends, both = np.sort(np.concatenate((a_ends, b_ends[~b_shared])), kind="stable"), a_ends[a_shared]
        links = a_flat[np.searchsorted(a_ends, ends)] * self.n_b_ids + b_flat[np.searchsorted(b_ends, ends)]
        order = np.argsort(np.concatenate((2 * np.searchsorted(both, a_ends), 2 * np.searchsorted(both, b_ends) + 1)), kind="stable")
        written = np.concatenate(
            (
                np.where(a_shared, self.texts["|"][a_flat], self.texts[","][a_flat]),
                np.where(b_shared, self.texts[";"][b_flat], self.texts[","][b_flat]),
            )
        )[order].tolist()
        n_groups = np.diff(np.searchsorted(both, word_ends, "right"), prepend=0)
        link_ends = np.searchsorted(ends, word_ends, "right") * 8
        codes, last_item, last_link = links.tobytes(), 0, 0
        for word, x, y, n, link in zip(words, n_a.tolist(), n_b.tolist(), n_groups.tolist(), link_ends.tolist(), strict=True):
            groups = "".join(written[last_item : last_item + x + y])[:-1]
            self.words[word] = Aligned(x, y, n, groups, codes[last_link:link])
            last_item, last_link = last_item + x + y, link

    def align_all(self, texts: list[str]) -> Iterator[list[Aligned]]:
        """The aligned words of each text; none for an empty one or one that the tokens don't give back."""
        if len(self.words) > KEPT_WORDS:
            self.older, self.words = self.words, {}  # words still in use come back from there
        cut = [cut_before_spaces(" " + text) if text else [] for text in texts]
        missing = {word for words in cut for word in words} - self.words.keys()
        self.words |= {word: self.older[word] for word in missing & self.older.keys()}
        new = list(missing - self.words.keys())
        for start in range(0, len(new), LEARNT_AT_ONCE):
            self._learn(new[start : start + LEARNT_AT_ONCE])
        for words in cut:
            found = list(map(self.words.__getitem__, words))
            yield [] if None in found else found

    def spans(self, words: list[Aligned]) -> list[dict]:
        """Each group's first and last byte offset and the ids of both sides."""
        found, start = [], 0
        for group in ";".join([w.groups for w in words]).split(";") if words else []:
            a, b = ([int(i) for i in ids.split(",")] for ids in group.split("|"))
            end = start + sum(len(self.a_bytes[i]) for i in a)
            found.append({"start": start, "end": end, "a": a, "b": b})
            start = end
        return found


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, pieces: str) -> TokenAligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenAligner(SparkFiles.get(byte_bpe), SparkFiles.get(pieces))


def aligned_groups(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """The groups of every text: doc_id and groups, an array of (start, end, a, b).

    ``start`` and ``end`` are byte offsets in a space followed by the text; ``a`` and ``b``
    hold the token ids. Null and empty texts, and texts that the tokens of either side don't
    give back exactly, have no groups.
    """
    files = share_file(docs.sparkSession, byte_bpe), share_file(docs.sparkSession, pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                rows = list(map(aligner.spans, aligner.align_all(texts)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), pa.array(rows, kind)], ["doc_id", "groups"])
                at += len(texts)

    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "a": pa.list_(pa.int32()), "b": pa.list_(pa.int32())}))
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, groups array<struct<start:int,end:int,a:array<int>,b:array<int>>>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def _linked_documents(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Counts, digest and distinct id pairs with their numbers of links, one row per document."""
    files = share_file(docs.sparkSession, byte_bpe), share_file(docs.sparkSession, pieces)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                counts, digests, pairs, times = [], [], [], []
                for words in aligner.align_all(texts):
                    n_a, n_b, n_groups, groups, codes = zip(*words, strict=True) if words else [()] * 5
                    links = np.frombuffer(b"".join(codes), np.int64)
                    distinct, n = np.unique(links, return_counts=True)
                    counts.append((sum(n_a), sum(n_b), sum(n_groups), len(links)))
                    digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if words else "")
                    pairs.append(distinct)
                    times.append(n.astype(np.int32))
                offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p in pairs]))).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (pairs, times)]
                numbers = [pa.array(column, pa.int64()) for column in zip(*counts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), *numbers, pa.array(digests), *lists], names)
                at += len(texts)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def alignment_report(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """How the tokens of every text align, and how usual its links are, one row per document.

    Columns: doc_id; n_a and n_b, its tokens; n_groups; n_links, its links; n_best, those
    whose pair stands in more documents than any other pair of the same token of the first
    tokenizer, or in as many; count_sum, over its links the number of documents with the
    pair; groups_sha256, of ``a1,a2|b1;a3|b2,b3`` with the ids of each group. Texts without
    tokens, as in :func:`aligned_groups`, have zeros and an empty digest. Each row counts as
    a document, repeated ones too.
    """
    spark = docs.sparkSession
    n_b_ids = SentencePieceProcessor(model_file=pieces).get_piece_size()
    linked = stored(_linked_documents(docs, byte_bpe, pieces), "linked_tokens")
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "pair_counts")
    first = F.floor(F.col("pair") / n_b_ids)
    best = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # a row for each token id at most
    rated = counts.join(F.broadcast(best), first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    n_parts = max(1, -(-counts.count() // PART_PAIRS))

    def adder(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, n, is_best = shared.value
            for batch in batches:
                lists = batch.column("pairs")
                pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                here = times * (known[at] == pairs) if len(known) else times
                ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
                sums = [np.diff(np.concatenate(([0], np.cumsum(here * of[at])))[ends]) for of in (is_best, n)] if len(known) else [np.zeros(len(lists), np.int64)] * 2
                for name, found in zip(("n_best", "count_sum"), sums, strict=True):
                    column = batch.schema.get_field_index(name)
                    batch = batch.set_column(column, name, pa.array(batch.column(column).to_numpy() + found))
                yield batch

        return run

    rows = linked.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for number in range(n_parts):
        part = rated.where(F.pmod(F.xxhash64("pair"), F.lit(n_parts)) == number).toArrow()
        known = part["pair"].to_numpy()
        order = np.argsort(known)
        shared = spark.sparkContext.broadcast((known[order], part["n"].to_numpy()[order], part["is_best"].to_numpy()[order]))
        rows = rows.mapInArrow(adder(shared), rows.schema)
        if number < n_parts - 1:
            rows = stored(rows, "rated_links")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
