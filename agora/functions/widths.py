"""How many partitions a large shuffle needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Stored bytes of a table for each task that sorts or hashes its rows. In memory they take
# about twenty times as much.
BYTES_PER_TASK = 8 * 1024 * 1024
# Spark gives sizes beyond this to tables that it knows nothing about.
_UNKNOWN = 2**60


def tasks_for(table: DataFrame) -> int:
    """Tasks that keep the memory of each one bounded, by Spark's estimate of the table's size; 1 if it has none."""
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return 1 if size >= _UNKNOWN else -(-size // BYTES_PER_TASK) or 1
