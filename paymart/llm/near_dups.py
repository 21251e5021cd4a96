"""Near-duplicate documents by SimHash, found with anchor points.

Fingerprints are 64 bits wide and link at up to three differing bits. The bits form two
blocks of 31 (two bits stay out of the search and count only in the comparison), so
linked fingerprints differ in at most one bit of one of the blocks. The anchors of a
block are the 2^26 words of the perfect Hamming code of length 31, whose covering radius
is 1: every fingerprint has a home anchor within one bit, and a partner at most one bit
away lies within two bits of that anchor. So each fingerprint goes to all anchors within
two bits (at most 16 a block), and comparing the members of each anchor misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import connected_components
from paymart.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK_BITS = 31
BLOCK_SHIFTS = (0, 32)

# More fingerprints than this at one anchor are compared in several groups.
HOT_ANCHOR = 16_000
# Hot anchors are broadcast up to this many (24 bytes each) and joined by shuffle beyond.
BROADCAST_ANCHORS = 500_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    ends = ends[size - 1 :]
    digest = xxhash.xxh64_digest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):  # bounds the bit matrix of a very long text
        part = slice(at, at + (1 << 16))
        hashes = b"".join(
            [digest(joined[s:e], SEED) for s, e in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of its text as a signed long, one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fp long")


def _syndrome_flips() -> list[list[int]]:
    """Per syndrome of a 31-bit word: what to flip to reach each code word within two bits."""
    flips = [[0]]
    for s in range(1, 32):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if i < i ^ s]
        flips.append([1 << (s - 1), *pairs])
    return flips


def _anchors(fp: Column, shift: int) -> Column:
    """All anchors of one block within two bits of ``fp``."""
    block = F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        odd = F.bit_count(block.bitwiseAND(F.lit(mask))) % 2
        syndrome = syndrome + odd * (1 << k)
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in row]) for row in _syndrome_flips()])
    base = F.lit(shift << BLOCK_BITS).cast("long")
    flips = F.element_at(table, syndrome.cast("int") + 1)
    return F.transform(flips, lambda x: x.bitwiseXOR(block) + base)


def _tree_edges(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # A balanced tree joins the members with at most three edges each.
    i = np.arange(1, len(members))
    return members[i], members[(i - 1) // 2]


def _group_links(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that join exactly the fingerprints of one group linked directly or through others."""
    rest = fps
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        todo = [int(reached[0][0])]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ np.uint64(todo.pop())) <= max_bits
            if near.any():
                new, rest = rest[near], rest[~near]
                reached.append(new)
                todo.extend(new.tolist())
        if len(reached) > 1:
            yield _tree_edges(np.concatenate(reached))


def _sorted_group_links(keys: np.ndarray, fps: np.ndarray, max_bits: int):
    """Edges within each run of equal keys."""
    same = keys[1:] == keys[:-1]
    near = same & (np.bitwise_count(fps[1:] ^ fps[:-1]) <= max_bits)
    starts = np.flatnonzero(np.concatenate(([True], ~same)))
    sizes = np.diff(np.append(starts, len(keys)))
    pair = starts[sizes == 2]
    pair = pair[near[pair]]
    yield fps[pair], fps[pair + 1]
    for s, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        yield from _group_links(fps[s : s + n], max_bits)


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct fingerprints ``fp`` as their links do.

    Two fingerprints are connected by the edges exactly if a chain of links (pairs at
    most ``max_bits`` apart, 3 at most) leads from one to the other. Each anchor returns
    fewer edges than it has members, however many of them are linked.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover distances of 0 to 3 bits")
    anchors = F.concat(*[_anchors(F.col("fp"), shift) for shift in BLOCK_SHIFTS])
    members = nodes.select("fp", F.explode(anchors).alias("anchor"))
    hot = stored(
        members.groupBy("anchor").count().where(F.col("count") > HOT_ANCHOR)
        .select("anchor", F.ceil(F.col("count") / HOT_ANCHOR).cast("int").alias("parts")),
        "hot_anchors",
    )
    n_hot = hot.count()
    if n_hot:
        # A hot anchor's members are cut into parts; every two parts meet in one task.
        members = members.join(F.broadcast(hot) if n_hot <= BROADCAST_ANCHORS else hot, "anchor", "left")
        parts = F.coalesce("parts", F.lit(1))
        own = F.pmod(F.xxhash64("fp"), parts).cast("int")
        members = members.select("fp", "anchor", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        members = members.select(
            "fp", F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("anchor")
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def emit(keys, fps):
            for a, b in _sorted_group_links(keys, fps, max_bits) if len(keys) > 1 else ():
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            fps = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
            if cut or (held and held[-1][0][-1] != keys[-1]):
                held.append((keys[:cut], fps[:cut]))
                yield from emit(*map(np.concatenate, zip(*held, strict=True)))
                held = []
            held.append((keys[cut:], fps[cut:]))
        if held:
            yield from emit(*map(np.concatenate, zip(*held, strict=True)))

    together = members.select("anchor", "fp").repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint, component_id.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest doc_id
    that a chain of links reaches, the document itself included; it is null only where no
    document of the group has an id. Null and empty texts have fingerprint zero and link
    like any other. Rows with equal ids each give a row. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(nodes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = grouped.join(firsts, "root").select("fp", "component_id")
    return prints.join(of_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, the one with the smallest id; all columns stay.

    Rows that share an id are one document and stay or go together. Rows without an id
    stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
