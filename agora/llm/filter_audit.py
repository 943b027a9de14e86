"""Shows how text filters overlap: what each removes in every order in which they could run.

Spark counts the documents of each part (such as a language) by the set of
filters that they fail. These few counts form a decision diagram with one
level per filter. Its path of documents that pass everything so far gives the
steps of one order; swapping neighbouring levels leads to the next order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.shipping import ship_task_code

# What makes a document fail, over its ``text`` (null: empty) and ``words``. REPEATS is decided across documents.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 10L * length(text)",
    "D": "text rlike '[#$%&*|]'",
    "E": "repeats",
}
REPEATS = "repeats"
SPACE = r"[\x20\x09-\x0D]+"
STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)
EMPTY = 0


def adjacent_swaps(items: int) -> Iterator[int]:
    """Positions to swap with the next one, so that every order of ``items`` comes up exactly once."""
    if items < 2:
        return
    leftwards, rightwards = range(items - 2, -1, -1), range(items - 1)
    yield from leftwards
    for turn, position in enumerate(adjacent_swaps(items - 1)):
        # The last item has reached one end; the others make one swap beside it.
        yield position + (turn % 2 == 0)
        yield from leftwards if turn % 2 else rightwards


class Diagram:
    """Documents by the filters they fail, with one level per filter and equal parts stored once.

    A node stands for the documents that took one of the ways to it; its
    children hold those that pass and those that fail the level's filter.
    ``weights`` maps sets of failed filters, as bits, to tuples of counts.
    """

    def __init__(self, weights: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        width = len(next(iter(weights.values()), ()))
        self.children = [(EMPTY, EMPTY)]
        self.total = [(0,) * width]
        self.levels: list[dict] = [{} for _ in range(filters + 1)]
        self.root = self._build(0, weights)

    def _build(self, level: int, weights: dict[int, tuple[int, ...]]) -> int:
        if not weights:
            return EMPTY
        if level == len(self.order):
            (total,) = weights.values()
            return self._stored(level, total, (EMPTY, EMPTY), total)
        bit = 1 << self.order[level]
        passing = self._build(level + 1, {mask: n for mask, n in weights.items() if not mask & bit})
        failing = self._build(level + 1, {mask: n for mask, n in weights.items() if mask & bit})
        return self._node(level, passing, failing)

    def _node(self, level: int, passing: int, failing: int) -> int:
        if passing == failing == EMPTY:
            return EMPTY
        total = tuple(map(sum, zip(self.total[passing], self.total[failing])))
        return self._stored(level, (passing, failing), (passing, failing), total)

    def _stored(self, level: int, key: tuple, children: tuple[int, int], total: tuple[int, ...]) -> int:
        known = self.levels[level]
        if key not in known:
            known[key] = len(self.children)
            self.children.append(children)
            self.total.append(total)
        return known[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next; levels above and below stay as they are."""
        upper = self.levels[level]
        self.levels[level], self.levels[level + 1] = {}, {}
        for (passing, failing), node in upper.items():
            (neither, second), (first, both) = self.children[passing], self.children[failing]
            pair = self._node(level + 1, neither, first), self._node(level + 1, second, both)
            self.children[node] = pair
            self.levels[level][pair] = node
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in turn, with the counts that it keeps and removes of what those before it kept."""
        node = self.root
        for number in self.order:
            node, failing = self.children[node]
            yield number, self.total[node], self.total[failing]


def orders(weights: dict[int, tuple[int, ...]], names: str) -> Iterator[tuple]:
    """The rows of STEPS after ``part``, for all orders; ``weights`` count documents, good and toxic ones."""
    diagram = Diagram(weights, len(names))
    found = [("".join(names[k] for k in diagram.order), list(diagram.steps()))]
    for position in adjacent_swaps(len(names)):
        diagram.swap(position)
        found.append(("".join(names[k] for k in diagram.order), list(diagram.steps())))
    failing = [sum(n[0] for mask, n in weights.items() if mask >> k & 1) for k in range(len(names))]
    alone = [weights.get(1 << k, (0,))[0] for k in range(len(names))]
    share = [0] * len(names)
    for _, steps in found:
        for k, _, removed in steps:
            share[k] += removed[0]
    for order, steps in found:
        for step, (k, kept, (removed, good, toxic)) in enumerate(steps, 1):
            yield order, step, kept[0], removed, failing[k] - removed, alone[k], good, toxic, share[k]


def failures(
    docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
) -> DataFrame:
    """Documents counted by ``part`` and ``mask``, the failed filters as bits, with ``good`` and ``toxic`` ones.

    A text repeats when a row with a smaller id holds the same; rows without
    an id come after all others. Null texts count as empty, null parts as ``''``.
    Documents without a label are neither good nor toxic; of several labels
    for one id, one that says so is enough.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "of")
    bits = [
        F.when(F.expr(condition), 1 << k).otherwise(0)
        for k, condition in enumerate(filters.values()) if condition != REPEATS
    ]
    judged = rows.withColumn("words", F.array_remove(F.split("text", SPACE), "")).select(
        "id", "part", "digest", reduce(lambda a, b: a + b, bits, F.lit(0)).alias("mask")
    )
    # By text and id, so that the copies of one text spread over the join.
    marked = judged.join(firsts, (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col("first")), "left")
    repeats = sum(1 << k for k, condition in enumerate(filters.values()) if condition == REPEATS)
    mask = F.col("mask") + F.when(F.col("of").isNull(), repeats).otherwise(0)
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return (
        marked.select("id", "part", mask.alias("mask"))
        .join(known, F.col("id") == F.col("labelled"), "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, **columns: str) -> DataFrame:
    """What each filter keeps and removes at its place in each order, per part; one row per part, order and step.

    ``redundant`` documents fail the filter but went earlier, ``unique_fails``
    fail no other one. ``shapley`` sums what the filter removes over all
    orders. An empty table has no parts and gives no rows. The number of
    orders is the factorial of the number of filters. ``columns`` are those of ``failures``.
    """
    ship_task_code("agora.llm.filter_audit")
    names = "".join(filters)

    def run(counts: pa.Table) -> pa.Table:
        rows = counts.to_pylist()
        weights = {row["mask"]: (row["documents"], row["good"], row["toxic"]) for row in rows}
        part = rows[0]["part"]
        fields = [field.split()[0] for field in STEPS.split(", ")]
        found = zip(*[(part, *row) for row in orders(weights, names)])
        kinds = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * 7
        return pa.table([pa.array(values, kind) for values, kind in zip(found, kinds)], names=fields)

    return failures(docs, labels, filters, **columns).groupBy("part").applyInArrow(run, STEPS)
