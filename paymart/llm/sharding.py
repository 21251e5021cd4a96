"""Placing rows on shards with a weighted hash tree.

The tree has three levels: regions hold racks, racks hold shards. A row descends the
tree from the top; at each level every child draws ``-ln(u) / weight`` with ``u`` a
hash of the row's key and the child's name, and the smallest draw wins. A child wins in
proportion to its weight, and its draw depends on nothing but its own name and weight,
so a change of weights moves rows only into or out of the subtrees whose weights
changed. A shard that joins as a region of its own therefore takes rows only into
itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; only shards have a number and a weight of their own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(n_shards: int, racks: int = 2, per_rack: int = 4) -> Node:
    """Shards 0 to ``n_shards`` - 1 in regions of ``racks`` x ``per_rack`` equal shards.

    Shards that do not fill a whole region are regions of their own (see
    :func:`with_new_shard`).
    """
    if n_shards < 1:
        raise ValueError("a tree needs at least one shard")
    size = racks * per_rack
    regions = []
    for r in range(n_shards // size):
        rack_nodes = tuple(
            Node(
                f"region{r}/rack{k}",
                tuple(
                    Node(f"shard{s}", shard=s)
                    for s in range(r * size + k * per_rack, r * size + (k + 1) * per_rack)
                ),
            )
            for k in range(racks)
        )
        regions.append(Node(f"region{r}", rack_nodes))
    root = Node("root", tuple(regions))
    for s in range(n_shards // size * size, n_shards):
        root = with_new_shard(root, s)
    return root


def with_new_shard(root: Node, shard: int, weight: float = 1.0) -> Node:
    """The tree with one more shard, which stands in a region and rack of its own.

    Joining an existing region would raise that region's weight, and some of the rows
    it draws would land on its older shards.
    """
    leaf = Node(f"shard{shard}", shard=shard, own_weight=weight)
    rack = Node(f"alone{shard}/rack", (leaf,))
    return Node(root.name, (*root.children, Node(f"alone{shard}", (rack,))))


def _draw(key: Column, node: Node) -> Column:
    # 52 hash bits as a double strictly between 0 and 1.
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 12).cast("double")
    return -F.log((bits + 0.5) / float(1 << 52)) / F.lit(float(node.weight))


def place(key: Column, node: Node) -> Column:
    """The shard number that ``key`` descends to below ``node``."""
    if node.shard is not None:
        return F.lit(node.shard)
    live = [c for c in node.children if c.weight > 0]
    if not live:
        raise ValueError(f"{node.name} has no child with a weight above 0")
    if len(live) == 1:
        return place(key, live[0])
    draws = F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("i")) for i, c in enumerate(live)])
    won = F.array_min(draws)["i"]
    return reduce(
        lambda rest, ic: F.when(won == ic[0], place(key, ic[1])).otherwise(rest),
        list(enumerate(live))[-2::-1],
        place(key, live[-1]),
    )


def number_within(df: DataFrame, group: str, order: str, into: str, rows_per_task: int = 1_000_000) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without gaps, in column ``into``.

    A group's rows are dealt over hash buckets of about ``rows_per_task`` rows;
    each bucket numbers its own rows and starts where the buckets before it end, so no
    task holds a whole group. The order is by bucket, then by ``order``; rows with
    equal ``order`` values are numbered in any order.
    """
    buckets = max(1, -(-df.count() // rows_per_task))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int"))
    sizes = df.groupBy(group, "_bucket").count()
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order))
    numbered = df.withColumn("_within", within)
    same = numbered[group].eqNullSafe(starts["_group"]) & (numbered["_bucket"] == starts["_of"])
    return (
        numbered.join(starts, same)
        .withColumn(into, (F.col("_start") + F.col("_within") - 1).cast("long"))
        .drop("_bucket", "_within", "_group", "_of", "_start")
    )


def assign_shards(df: DataFrame, key: str, tree: Node, into: str = "shard") -> DataFrame:
    """Add the shard of each row by its key; a null key is a key like any other."""
    return df.withColumn(into, place(F.coalesce(F.col(key).cast("string"), F.lit("")), tree).cast("int"))


def shard_documents(docs: DataFrame, n_shards: int = 16, joined: int = 0) -> DataFrame:
    """Place documents on shards; one row per document, without its text.

    ``n_shards`` is the number of shards the tree was laid out for, ``joined`` that of shards
    added since. Raise ``joined`` to grow: a tree laid out anew for more shards moves rows
    between old ones.

    Columns: doc_id; size (UTF-8 bytes of the text plus 1); text_crc32; law, always
    ``key``, as the id and the shard count alone decide; shard; slot, the document's
    place within its shard, from 0 without gaps; grown_shard, the shard once one more
    has joined. A null text counts as no bytes. Equal ids, null ones included, share a
    shard and take separate slots. An empty table gives no rows.
    """
    tree = reduce(with_new_shard, range(n_shards, n_shards + joined), shard_tree(n_shards))
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(narrow, "doc_id", tree)
    placed = assign_shards(placed, "doc_id", with_new_shard(tree, n_shards + joined), "grown_shard")
    return number_within(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
