"""Place documents into shards by a hierarchical weighted hash tree.

A tree has regions, regions have racks, racks have shards, and every shard has a weight; a
node weighs what lies below it.  A document descends level by level: each child draws
``-ln(u) / weight`` with ``u`` hashed from the document's id and the child's name, and the
lowest draw wins.  When a weight changes, only draws of the nodes above it change, so
documents move only into or out of those subtrees.  A tree grows by one region for each
further shard, which takes documents from all others and moves none between them.

Only the id and the tree decide; equal ids go to one shard, and a null id is a value like
any other.  A null text counts as empty.  Everything is built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlytics.sources.sinks import saved

Tree = dict[str, "Tree | float"]


def shard_tree(regions: int = 2, racks: int = 2, shards: int = 2) -> Tree:
    """A tree of equal shards, numbered from 0: racks in each region, shards in each rack."""
    return {
        f"region{r}": {f"rack{r}.{k}": {str((r * racks + k) * shards + s): 1.0 for s in range(shards)} for k in range(racks)}
        for r in range(regions)
    }


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = sum(len(rack) for region in tree.values() for rack in region.values())
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {str(shard): weight}}}


def _weight(node: "Tree | float") -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def descend(key: Column, node: "Tree | float", name: str = "") -> Column:
    """The number of the shard that a key reaches below ``node``."""
    if not isinstance(node, dict):
        return F.lit(int(name))
    if len(node) == 1:
        ((child, below),) = node.items()
        return descend(key, below, child)
    draws = []
    for child, below in node.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(-F.log(uniform) / F.lit(float(_weight(below))))
    lowest = F.least(*draws)
    branches = [(draw == lowest, descend(key, below, child)) for draw, (child, below) in zip(draws, node.items())]
    return reduce(lambda rest, b: F.when(b[0], b[1]).otherwise(rest), reversed(branches[:-1]), branches[-1][1])


def place(docs: DataFrame, tree: Tree, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document and number each shard's documents without gaps.

    Returns a row per document: the id column, size (bytes of the text plus 1), text_crc32,
    shard, slot, and grown_shard (where one more shard would put it).
    """
    content = F.encode(F.coalesce(F.col(text).cast("string"), F.lit("")), "utf-8")
    key = F.col(id_column).cast("string")
    placed = saved(
        docs.select(
            F.col(id_column), (F.length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"),
            descend(key, tree).alias("shard"), descend(key, grown(tree)).alias("grown_shard"), F.monotonically_increasing_id().alias("row"),
        )
    )
    # A row's number holds the task that read it: count by task first, then number within the task's share.
    part = F.shiftright("row", 33).alias("part")
    counts = placed.groupBy("shard", part).agg(F.count("*").alias("n"))
    before = saved(counts.selectExpr("shard", "part", "sum(n) OVER (PARTITION BY shard ORDER BY part) - n AS before"))
    return (
        placed.withColumn("part", part).join(before, ["shard", "part"])
        .selectExpr(
            f"`{id_column}`", "size", "text_crc32", "shard",
            "before + row_number() OVER (PARTITION BY shard, part ORDER BY row) - 1 AS slot", "grown_shard",
        )
    )
