"""Byte-level BPE encoding and decoding by a table of ranked tokens.

The split pattern cuts a text into pieces that are encoded separately. Pieces not seen
before are encoded together: those of similar length fill a padded matrix with one row a
piece and one column a byte. In each round every row merges its leftmost pair of lowest
rank, pairs being looked up in a hash table, and closes the gap; rows without a pair left
drop out.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Contractions, words, numbers and other runs, each with an optional leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Known words kept in a worker; the table starts afresh when it is full.
CACHED_WORDS = 1_000_000
# Longer pieces merge one by one with a heap; each round of a matrix costs as much as its width.
LONG_PIECE = 1024
# Cells of one matrix.
MATRIX_CELLS = 1 << 22
NO_RANK = np.iinfo(np.int64).max

_SPACE_BEFORE_SPACE = re.compile(r"\s ")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def cut_before_spaces(text: str) -> list[str]:
    """Parts of ``text`` that the split pattern treats separately: it is cut before single spaces.

    A space that follows white space belongs to a longer run, which the pattern treats as
    a whole, so there the text isn't cut.
    """
    if not text:
        return []
    first, *rest = text.split(" ")
    parts = [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]
    if _SPACE_BEFORE_SPACE.search(text):
        joined: list[str] = []
        for part in parts:
            if joined and joined[-1][-1].isspace():
                joined[-1] += part
            else:
                joined.append(part)
        parts = joined
    return parts


class PairTable:
    """Maps a pair of token ids to the id of their merged token: open addressing in numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int64)
        todo, slots = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[todo[free]]  # of several at one slot the last stays
            placed = self.keys[slots] == keys[todo]
            self.values[slots[placed]] = np.array(merged, np.int64)[todo[placed]]
            todo, slots = todo[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the merged token for each pair, NO_RANK where none exists or an id is negative."""
        keys = left.astype(np.int64) << 32 | (right.astype(np.int64) & 0xFFFFFFFF)
        keys = np.where((left < 0) | (right < 0), np.int64(-2), keys)
        slots = self._slot(keys)
        found = np.full(keys.shape, NO_RANK, np.int64)
        todo = np.flatnonzero(keys >= 0)
        slots, wanted = slots.ravel()[todo], keys.ravel()[todo]
        flat = found.ravel()
        while len(todo):
            at = self.keys[slots]
            hit = at == wanted
            flat[todo[hit]] = self.values[slots[hit]]
            on = ~hit & (at != -1)
            todo, wanted, slots = todo[on], wanted[on], (slots[on] + 1) & (len(self.keys) - 1)
        return flat.reshape(keys.shape)


class BytePairCoder:
    """Encodes texts to token ids and decodes ids to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.text_of = {rank: str(rank) for rank in self.bytes_of}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self._split = regex.compile(pattern).findall
        self.words: dict[str, tuple[int, ...]] = {}

    def merge_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each piece; pieces of similar length share a matrix."""
        out: list[tuple[int, ...]] = [()] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = (whole,)
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            elif piece:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for power, members in buckets.items():
            rows = max(1, MATRIX_CELLS >> power)
            for at in range(0, len(members), rows):
                part = members[at : at + rows]
                for i, ids in zip(part, self._merge_matrix([pieces[i] for i in part]), strict=True):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, np.int64)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.merged(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        done: list[tuple[int, ...]] = [()] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)  # the first of equal minima is the leftmost
            best = ranks[np.arange(len(rows)), at]
            ended = best == NO_RANK
            if ended.any():
                for r, row, n in zip(rows[ended].tolist(), ids[ended].tolist(), lengths[ended].tolist(), strict=True):
                    done[r] = tuple(row[:n])
                on = ~ended
                rows, ids, ranks, lengths, at, best = rows[on], ids[on], ranks[on], lengths[on], at[on], best[on]
                if not len(rows):
                    break
            width = int(lengths.max())
            k = np.arange(len(rows))
            ids[k, at] = best
            # Close the gap: everything right of the merged pair moves one place to the left.
            source = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
            ids = np.take_along_axis(ids[:, :width], source, axis=1)
            gone = np.arange(max(width - 2, 1)) + (np.arange(max(width - 2, 1)) > at[:, None])
            ranks = np.take_along_axis(ranks, np.minimum(gone, ranks.shape[1] - 1), axis=1)
            lengths = lengths - 1
            for side in (at - 1, at):  # only the two pairs that hold the new token change
                ok = (side >= 0) & (side < ids.shape[1] - 1)
                ranks[k[ok], side[ok]] = self.pairs.merged(ids[k[ok], side[ok]], ids[k[ok], side[ok] + 1])
            if ids.shape[1] == 1:
                ranks[:] = NO_RANK
        return done

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        ids = [int(i) for i in self.byte_ids[np.frombuffer(piece, np.uint8)]]
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]

        def pair(at: int) -> tuple[int, int] | None:
            if at < 0 or after[at] < 0:
                return None
            rank = self.ranks.get(self.bytes_of[ids[at]] + self.bytes_of[ids[after[at]]])
            return None if rank is None else (rank, at)

        heap = [p for p in map(pair, range(len(ids))) if p]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            if ids[at] < 0 or pair(at) != (rank, at):
                continue  # one of its two tokens has merged since
            gone = after[at]
            ids[at], ids[gone], after[at] = rank, -1, after[gone]
            if after[gone] >= 0:
                before[after[gone]] = at
            for p in (pair(before[at]), pair(at)):
                if p:
                    heappush(heap, p)
        return tuple(i for i in ids if i >= 0)

    def _learn(self, words: set[str]) -> None:
        # A word of letters with at most its leading space is one piece.
        split = [(w,) if w[1:].isalpha() and (w[0] == " " or w[0].isalpha()) else self._split(w) for w in words]
        pieces = list({piece for found in split for piece in found})
        ids = dict(zip(pieces, self.merge_pieces([p.encode("utf-8", "replace") for p in pieces]), strict=True))
        for word, found in zip(words, split, strict=True):
            self.words[word] = ids[found[0]] if len(found) == 1 else tuple(i for piece in found for i in ids[piece])

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each text."""
        chunked = [cut_before_spaces(text) for text in texts]
        words = set().union(*chunked)
        new = words.difference(self.words)
        if len(self.words) + len(new) > CACHED_WORDS:
            self.words.clear()
            new = words
        self._learn(new)
        for chunks in chunked:
            yield list(chain.from_iterable(map(self.words.__getitem__, chunks)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _coder(ranks_file: str) -> BytePairCoder:
    from pyspark import SparkFiles

    return BytePairCoder(read_ranks(SparkFiles.get(ranks_file)))


def share_file(spark: SparkSession, path: str) -> str:
    """Send a small file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def text_slices(texts: pa.Array, characters: int = 4_000_000) -> Iterator[list[str]]:
    """The texts in lists of bounded total length; a longer text is alone in its list."""
    part: list[str] = []
    held = 0
    for value in texts:
        text = value.as_py() or ""
        if part and held + len(text) > characters:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids, round_trip, one row per document.

    ``round_trip`` tells whether decoding the ids gives back the text's bytes. A null text
    is an empty one and has no ids.
    """
    name = share_file(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                coded = list(coder.encode_all(texts))
                same = [coder.decode(ids) == text.encode("utf-8", "replace") for ids, text in zip(coded, texts, strict=True)]
                counts = np.fromiter(map(len, coded), np.int64, len(coded))
                flat = np.fromiter(chain.from_iterable(coded), np.int32, int(counts.sum()))
                offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
                keys = batch.column("doc_id").slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([keys, pa.array(counts), ids, pa.array(same)], ["doc_id", "n_tokens", "ids", "round_trip"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids array<int>, round_trip boolean"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode its ids again and return digests of both.

    Columns: doc_id; n_tokens; ids_sha256, of the decimal ids joined by commas;
    decoded_sha256, of the decoded bytes; one row per document. A null text is an empty
    one. The ids themselves come from :func:`encoded_documents`.
    """
    name = share_file(docs.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in batches:
            counts, coded, decoded = [], [], []
            for texts in text_slices(batch.column("text")):
                for ids in coder.encode_all(texts):
                    counts.append(len(ids))
                    coded.append(hashlib.sha256(",".join(map(coder.text_of.__getitem__, ids)).encode()).hexdigest())
                    decoded.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(coded), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)
