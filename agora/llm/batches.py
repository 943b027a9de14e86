"""Bounded memory for texts on their way between Spark and Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside send at most about ``BATCH_BYTES`` of rows to Python at a time.

    By default a batch is 10,000 rows, however long their texts are. A text
    above the bound is a batch of its own.
    """
    before = spark.conf.get(_SETTING, None)
    spark.conf.set(_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SETTING)
        else:
            spark.conf.set(_SETTING, before)
