"""Objects that are costly to build, such as automata, built once in each Python worker."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession


def share(spark: SparkSession, *arguments: Any) -> Broadcast:
    """Send the plain values that an object is built from to all executors."""
    return spark.sparkContext.broadcast({"arguments": arguments})


def built(shared: Broadcast, build: Callable[..., Any]) -> Any:
    """``build(*arguments)`` of ``share``; later tasks of the same worker get the same object."""
    store = shared.value
    if "built" not in store:
        store["built"] = build(*store["arguments"])
    return store["built"]
