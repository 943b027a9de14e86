"""Shards for documents by a weighted hash tree: region, then rack, then shard.

At each level a document goes to the child that wins its weighted hash draw.
The draws depend on the document's id and the child's name alone, so changing
weights moves documents only into or out of the subtrees whose weights
change, and a new region takes documents only into itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

SLOT_BUCKETS = 4096
_UNIT = 1 << 52


def balanced(regions: int, racks: int, shards: int) -> Tree:
    """A tree of equal weights, its shards numbered from 0."""
    return {
        f"region{r}": {
            f"rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree plus one shard, in a region of its own, so that no other shard gains a document."""
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return {**tree, f"region-of-{number}": {"rack0": {number: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _winner(key: Column, children: dict, path: str) -> Column:
    """Number of the child with the best weighted draw; each wins in proportion to its weight."""
    draws = []
    for number, (name, child) in enumerate(children.items()):
        even = (F.pmod(F.xxhash64(key, F.lit(f"{path}/{name}")), F.lit(_UNIT)) + 0.5) / F.lit(float(_UNIT))
        draws.append(F.struct((F.log(even) / F.lit(_weight(child))).alias("draw"), F.lit(number).alias("child")))
    return (draws[0] if len(draws) == 1 else F.greatest(*draws))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key; keys of equal value, nulls included, share one."""

    def descend(node: dict, path: str) -> Column:
        children = list(node.items())
        below = [
            descend(child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name) for name, child in children
        ]
        if len(below) == 1:
            return below[0]
        won = _winner(key, node, path)
        return reduce(lambda rest, k: F.when(won == k, below[k]).otherwise(rest), range(len(below) - 1), below[-1])

    return descend({name: racks for name, racks in tree.items() if _weight(racks) > 0}, "")


def assign(docs: DataFrame, tree: Tree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps. Rows with the
    same id, nulls included, go to one shard and take slots of their own. A
    shard is numbered in ``SLOT_BUCKETS`` parts, so no task sorts a whole one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        key,
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_BUCKETS)).alias("bucket"),
    )
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin")
    )
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(id_col, "text_crc32"))
    return (
        rows.withColumn("within", within)
        .join(begins, ["shard", "bucket"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("begin") + F.col("within") - 1).alias("slot"))
    )
