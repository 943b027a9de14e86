"""Quality rules for documents: fixed limits first, then gradient-boosted trees over text statistics.

The trees are trained here with numpy on a bounded sample of labelled rows.
Chosen statistics act in one direction only: more repetition or more symbols
never raises a document's score, whatever the sample suggests. All trees have
the same depth and lie flat in three arrays, so a batch of documents walks
down every tree with a few numpy lookups per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.functions.shipping import ship_task_code
from agora.llm import quality_classifier, statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# -1: the score may only fall as the statistic grows.
DIRECTIONS = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1}
SAMPLE_ROWS = 20_000
TREES, DEPTH, CUTS, RATE, LEAST_LEAF, SHRINK = 60, 3, 48, 0.2, 10, 1.0


@dataclass(frozen=True)
class Forest:
    """Inner node k of tree t has children 2k + 1 and 2k + 2; leaves follow the inner nodes."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def train(x: np.ndarray, y: np.ndarray, directions: np.ndarray) -> Forest:
    """Boost trees on logistic loss; ``directions`` holds 1, -1 or 0 for each column of ``x``."""
    cuts = np.quantile(x, np.linspace(0, 1, CUTS + 2)[1:-1], axis=0).T
    bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    margin = np.full(len(y), start)
    features, limits, values = (np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf),
                                np.zeros((TREES, leaves)))
    for t in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for k in range(inner):
            low, high = bounds[k]
            rows = np.flatnonzero(node == k)
            found = _best_split(bins[:, rows], slope[rows], bend[rows], directions, low, high)
            bounds[2 * k + 1] = bounds[2 * k + 2] = (low, high)
            right = np.zeros(len(rows), bool)
            if found:
                feature, cut, left_value, right_value = found
                features[t, k], limits[t, k] = feature, cuts[feature, cut]
                right = bins[feature, rows] > cut
                middle = (left_value + right_value) / 2
                if directions[feature] > 0:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (low, middle), (middle, high)
                elif directions[feature] < 0:
                    bounds[2 * k + 1], bounds[2 * k + 2] = (middle, high), (low, middle)
            node[rows] = 2 * k + 1 + right
        for leaf in range(leaves):
            rows = node == inner + leaf
            value = slope[rows].sum() / (bend[rows].sum() + SHRINK)
            values[t, leaf] = RATE * np.clip(value, *bounds[inner + leaf])
        margin += values[t, node - inner]
    return Forest(start, features, limits, values)


def _best_split(bins, slope, bend, directions, low, high):
    """(feature, cut, left value, right value) of the largest gain that keeps the directions, or None."""
    best, found = 1e-6, None
    if len(slope) < 2 * LEAST_LEAF:
        return None
    for feature, column in enumerate(bins):
        g, h, n = (np.cumsum(np.bincount(column, w, CUTS + 1))[:-1] for w in (slope, bend, None))
        rest_g, rest_h = slope.sum() - g, bend.sum() - h
        left, right = np.clip(g / (h + SHRINK), low, high), np.clip(rest_g / (rest_h + SHRINK), low, high)
        gain = sum(2 * v * a - (b + SHRINK) * v * v for v, a, b in ((left, g, h), (right, rest_g, rest_h)))
        whole = np.clip(slope.sum() / (bend.sum() + SHRINK), low, high)
        gain -= 2 * whole * slope.sum() - (bend.sum() + SHRINK) * whole**2
        allowed = (n >= LEAST_LEAF) & (len(slope) - n >= LEAST_LEAF) & (directions[feature] * (right - left) >= 0)
        gain = np.where(allowed, gain, 0)
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, left[cut], right[cut])
    return found


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Forest | None:
    """Train on at most ``sample_rows`` rows with a ``label``, picked by a hash of their id."""
    columns = [*statistics.COUNTS, "label"]
    rows = labelled.filter(F.col("label").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    table = rows.select(*columns).toArrow()
    if not table.num_rows:
        return None
    counts = np.stack([table.column(name).to_numpy() for name in statistics.COUNTS], axis=1)
    directions = np.array([DIRECTIONS.get(name, 0) for name in statistics.FEATURES])
    return train(statistics.features(counts), table.column("label").to_numpy().astype(float), directions)


def score(measured: DataFrame, forest: Forest | None) -> DataFrame:
    """The columns of ``statistics.measure`` plus ``score`` (0 to 1); 0.5 without trees."""
    ship_task_code("agora.llm.segments", "agora.llm.statistics", "agora.llm.quality_rules")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(name).to_numpy() for name in statistics.COUNTS], axis=1)
            x = statistics.features(counts)
            value = np.full(len(x), 0.5) if forest is None else forest.score(x)
            yield batch.append_column("score", pa.array(value, pa.float64()))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in measured.schema.fields)
    return measured.mapInArrow(rate, f"{columns}, score double")


def judge(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics, ``base_failed``, ``score`` and ``kept`` of every document.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated five-word windows; so documents without text fail. Others are
    kept when the trees score them at ``threshold`` or more. The trees learn
    from labelled rows outside ``quality_classifier.held_out``; without any
    label, the fixed limits alone decide. Repeated rows are judged alike.
    """
    measured = materialize(statistics.measure(docs), "text-statistics")
    taught = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
    forest = fit(measured.filter(~quality_classifier.held_out("id")).join(taught, "id"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        score(measured, forest)
        .withColumnRenamed("id", "doc_id")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
