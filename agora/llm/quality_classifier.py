"""A quality score for documents: a kernel ridge model on text statistics, calibrated to a probability.

Random Fourier features turn the statistics of ``statistics.features`` into
a vector whose dot products approximate a Gaussian kernel. Each partition
sums its own normal equations, Spark adds the partial sums up, and the driver
solves one small system whose size depends on the number of features alone.
Isotonic regression over binned scores then maps scores to the share of good
documents, so a score reads as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.functions.shipping import ship_task_code
from agora.llm import statistics

N_COMPONENTS = 192
GAMMA = 0.08
RIDGE = 1e-3
BINS = 2000


@dataclass(frozen=True)
class Model:
    """Everything needed to score a row of statistics."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def fourier(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.scale, -8, 8)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.fourier(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(features), self.steps, self.levels)


def _counts(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(name).to_numpy(zero_copy_only=False) for name in statistics.COUNTS], axis=1)


def isotonic(total: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to good / total (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for n, g in zip(total, good):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g, n, size = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g, blocks[-1][1] + n, blocks[-1][2] + size]
    return np.concatenate([np.full(int(size), g / n) for g, n, size in blocks])


def fit(labelled: DataFrame, seed: int = 7) -> Model | None:
    """Fit on the columns of ``statistics.measure`` plus ``label`` (0 or 1, nulls left out).

    Reads the rows three times, so pass a stored table. Without a labelled
    row there is no model.
    """
    ship_task_code("agora.llm.segments", "agora.llm.statistics", "agora.llm.quality_classifier")
    spark = labelled.sparkSession
    rows = labelled.filter(F.col("label").isNotNull())
    width = len(statistics.FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, width))
        for batch in batches:
            x = statistics.features(_counts(batch))
            total += [np.full(width, len(x)), x.sum(0), (x**2).sum(0)]
        yield pa.RecordBatch.from_pydict({"feature": range(width), "n": total[0], "s": total[1], "q": total[2]})

    summed = rows.mapInArrow(moments, "feature bigint, n double, s double, q double").groupBy("feature")
    found = np.array([list(r) for r in summed.agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("feature").collect()])
    if not len(found) or not found[0, 1]:
        return None
    mean = found[:, 2] / found[:, 1]
    spread = np.sqrt(np.maximum(found[:, 3] / found[:, 1] - mean**2, 0))
    rng = np.random.default_rng(seed)
    model = Model(
        mean, np.where(spread > 1e-9, spread, 1.0), rng.normal(0, np.sqrt(2 * GAMMA), (width, N_COMPONENTS)),
        rng.uniform(0, 2 * np.pi, N_COMPONENTS), np.zeros(N_COMPONENTS + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of [X'X | X'y | 1'y] of this partition."""
        total = np.zeros((N_COMPONENTS + 1, N_COMPONENTS + 2))
        for batch in batches:
            x = model.fourier(statistics.features(_counts(batch)))
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            total[:, :-1] += x.T @ x
            total[:, -1] += x.T @ y
        yield pa.RecordBatch.from_pydict({"row": range(len(total)), "part": list(total)})

    columns = [F.sum(F.col("part")[i]).alias(f"c{i}") for i in range(N_COMPONENTS + 2)]
    partial = rows.mapInArrow(equations, "row bigint, part array<double>")
    system = np.array([list(r)[1:] for r in partial.groupBy("row").agg(*columns).orderBy("row").collect()])
    left, right = system[:, :-1], system[:, -1]
    weights = np.linalg.solve(left + RIDGE * found[0, 1] * np.eye(len(left)) / len(left), right)
    model = Model(model.mean, model.scale, model.frequencies, model.phases, weights, model.steps, model.levels)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS))
        for batch in batches:
            at = np.clip((model.raw(statistics.features(_counts(batch))) + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            total += [np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)]
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"bin": some.astype(np.int32), "n": total[0, some], "good": total[1, some]})

    shares = rows.mapInArrow(binned, "bin int, n double, good double").groupBy("bin")
    curve = np.array([list(r) for r in shares.agg(F.sum("n"), F.sum("good")).orderBy("bin").collect()])
    steps = (curve[:, 0] + 0.5) * 2 / BINS - 0.5
    return Model(model.mean, model.scale, model.frequencies, model.phases, weights, steps,
                 isotonic(curve[:, 1], curve[:, 2]))


def score(measured: DataFrame, model: Model | None) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of each row of ``statistics.measure``; 0.5 without a model."""
    kind = measured.schema["id"].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics.features(_counts(batch))
            value = np.full(len(x), 0.5) if model is None else model.score(x)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(value, pa.float64())], ["id", "score"])

    return measured.mapInArrow(rate, f"id {kind}, score double")


def held_out(id_col: str) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """``key_col`` and score of every document, learnt from ``labels.quality``.

    Only labelled documents outside ``held_out`` teach the model. Documents
    without text are scored like any other; repeated rows get one score each.
    A document with several labels counts once for each, null labels not at
    all, and without any label every score is 0.5. Labels always go by doc_id;
    another ``key_col`` tells rows with one doc_id apart.
    """
    measured = materialize(statistics.measure(docs, key_col), "text-statistics")
    taught = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("double").alias("label"))
    teachers = measured
    if key_col == "doc_id":
        teachers = measured.filter(~held_out("id"))
    else:
        keys = docs.select(F.col("doc_id").alias("id"), F.col(key_col).alias("_key"))
        taught = taught.filter(~held_out("id")).join(keys, "id").select(F.col("_key").alias("id"), "label")
    rows = teachers.join(taught.filter(F.col("label").isNotNull()), "id")
    model = fit(materialize(rows, "labelled-statistics"))
    return score(measured, model).withColumnRenamed("id", key_col)
