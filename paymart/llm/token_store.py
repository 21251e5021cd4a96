"""Token ids of a corpus as compressed blocks, in document order.

The store is a Parquet table. A row is a segment: whole consecutive documents with about
``SEGMENT_IDS`` ids together, their ids and lengths, and the token ids in blocks of
``BLOCK``. Each block subtracts its minimum and packs the rest at a width that fits most
of its values; the high bits of values that don't fit stand in a list of exceptions.
``block_starts`` says where each block begins in ``data``, so a reader can take any block
alone.

Layout of a block, little-endian: minimum uint32, width uint8, one unused byte, number of
exceptions uint16; the packed low bits; the exceptions' places as uint16; their high bits
as uint32.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from paymart.llm.byte_bpe import SPLIT_PATTERN, cut_before_spaces, share_file, text_slices
from paymart.llm.storage import stored

BLOCK = 1024
SEGMENT_IDS = 1 << 18
FITTING_SHARE = 0.95
CACHED_WORDS = 1_000_000
HEADER = 8


def pack_blocks(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Blocks of ``BLOCK`` ids, the last padded with its minimum, and where each begins."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        return b"", []
    table = np.full(n_blocks * BLOCK, ids[-1], np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(n_blocks, BLOCK)
    table[-1, len(ids) - (n_blocks - 1) * BLOCK :] = table[-1].min()
    low = table.min(axis=1)
    table -= low[:, None]
    fit = np.partition(table, int(FITTING_SHARE * (BLOCK - 1)), axis=1)[:, int(FITTING_SHARE * (BLOCK - 1))]
    widths = np.maximum(1, np.ceil(np.log2(fit.astype(np.float64) + 1))).astype(np.int64)
    packed: list[bytes] = [b""] * n_blocks
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        values = table[at]
        bits = np.empty((*values.shape, width), np.uint8)
        for k in range(width):
            bits[:, :, k] = (values >> np.uint32(k)) & np.uint32(1)
        body = np.packbits(bits.reshape(len(at), -1), axis=1, bitorder="little")
        high = values >> np.uint32(width) if width < 32 else np.zeros_like(values)
        for row, block in enumerate(at.tolist()):
            places = np.flatnonzero(high[row])
            head = np.array([low[block]], "<u4").tobytes() + bytes([width, 0]) + len(places).to_bytes(2, "little")
            packed[block] = b"".join(
                (head, body[row].tobytes(), places.astype("<u2").tobytes(), high[row][places].astype("<u4").tobytes())
            )
    starts = np.cumsum([0, *map(len, packed[:-1])]).tolist()
    return b"".join(packed), starts


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """The ``BLOCK`` ids of the block that begins at ``start``."""
    low = int.from_bytes(data[start : start + 4], "little")
    width, n_high = data[start + 4], int.from_bytes(data[start + 6 : start + 8], "little")
    start += HEADER
    size = BLOCK * width // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), bitorder="little").reshape(BLOCK, width)
    padded = np.zeros((BLOCK, 32), np.uint8)
    padded[:, :width] = bits
    ids = np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()
    start += size
    if n_high:
        places = np.frombuffer(data, "<u2", n_high, start)
        ids[places] |= np.frombuffer(data, "<u4", n_high, start + 2 * n_high) << np.uint32(width)
    return ids + np.uint32(low)


class WordEncoder(dict):
    """Maps words to their ids by a byte-level BPE tokenizer file and remembers them.

    Ids are little-endian unsigned 32-bit integers; special tokens are not added.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # The tokenizer writes bytes as letters: printable Latin-1 stands for itself.
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in kept]
        self.letters = {b: chr(256 + i) for i, b in enumerate(moved)}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        # Letters after an optional space are one piece, and so is a single mark behind them.
        starts_well = word[0] == " " or word[0].isalpha()
        if starts_well and word[1:].isalpha():
            ids = self._piece(word)
        elif starts_well and word[-1] in ".,!?:;|" and word[1:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            found = self.split(word)
            ids = self._piece(word) if len(found) == 1 else b"".join([self[piece] for piece in found])
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            written = piece.replace(" ", self.letters[32])
        else:
            written = piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, cut_before_spaces(text)))


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int, n_shards: int | None = None) -> DataFrame:
    """Encode every text and store the ids in ascending order of doc_id.

    Each document ends with ``end_id``; a null text has nothing else. Documents without
    an id come first, and rows with equal ids follow each other in any order. The
    returned table is read from the files; ``shard`` and ``start`` (ids before the
    segment in its shard) give the order of the segments.
    """
    spark = docs.sparkSession
    name = share_file(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def segment(start: int, keys: list, parts: list[bytes]) -> pa.RecordBatch:
        data, starts = pack_blocks(np.frombuffer(b"".join(parts), "<u4"))
        values = [
            [TaskContext.get().partitionId()], [start], [keys], [[len(p) // 4 for p in parts]], [starts], [data],
        ]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        start, held, keys, parts = 0, 0, [], []
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in text_slices(batch.column(1)):
                for text in texts:
                    keys.append(next(ids))
                    parts.append(encoder.encode(text) + end)
                    held += len(parts[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield segment(start, keys, parts)
                        start, held, keys, parts = start + held, 0, [], []
        if parts:
            yield segment(start, keys, parts)

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"shard int, start long, doc_ids array<{key}>, lengths array<int>, block_starts array<int>, data binary"
    )
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select("doc_id", F.col("text").cast("string"))
        .repartitionByRange(shards, F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )
    return stored(ordered.mapInArrow(run, schema), "tokens")


def read_documents(store: DataFrame) -> DataFrame:
    """Each document's place in the store and a checksum of its ids, decoded from the blocks.

    Columns: doc_id; start, the ids of all documents before it; n_tokens; ids_crc32, the
    unsigned CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    key = store.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.concatenate([unpack_block(row["data"], at) for at in row["block_starts"]]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                raw = memoryview(ids.tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [
                    pa.array([row["shard"]] * len(sums), pa.int32()), pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    documents = store.mapInArrow(run, f"shard int, doc_id {key}, within long, n_tokens long, ids_crc32 long")
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = store.groupBy("shard").agg(F.sum(lengths).alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    offsets = totals.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, "shard").select(
        "doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
