"""Join helpers. Which tables to broadcast is left to Spark, which knows their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction (e.g. a top-n)."""
    return F.broadcast(df)
