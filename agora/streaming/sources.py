"""Streaming sources over table folders, with an end-of-input marker for finite runs.

A file stream reads the ``<name>.parquet`` files of a folder as they
appear, with the table's declared schema. A finite run (a backfill, a test)
ends by appending one marker row whose event time pushes the watermark past
every real row, so commands waiting for the watermark are released; the
marker is filtered out right after the watermark sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora import schemas

END_OF_INPUT = "end_of_input"


def table_glob(base_dir: str, name: str) -> str:
    """Matches a table whether it is one file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name}*.parquet"


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of table ``name`` in ``base_dir`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_glob(base_dir, name))


def _marker_schema(name: str) -> T.StructType:
    return T.StructType(schemas.TABLES[name].fields + [T.StructField(END_OF_INPUT, T.BooleanType())])


def prepare_marker_folder(spark: SparkSession, marker_dir: str, name: str) -> None:
    """Create the (empty) marker folder so its stream can start."""
    spark.createDataFrame([], _marker_schema(name)).write.mode("append").parquet(marker_dir)


def append_end_marker(spark: SparkSession, marker_dir: str, name: str, ts_column: str, at: dt.datetime) -> None:
    """Append the end-of-input marker row, stamped ``at``."""
    schema = _marker_schema(name)
    values = {field.name: None for field in schema.fields}
    values[ts_column] = at
    values[END_OF_INPUT] = True
    row = tuple(values[field.name] for field in schema.fields)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(marker_dir)


def not_marker(ts_column: str):
    """Filter condition dropping the marker, placed right after the watermark.

    It mentions the event-time column on purpose: the optimizer pushes a
    filter below the watermark unless it refers to that column, and the
    marker must reach the watermark before it is dropped. The marker's
    event time is never null, so this keeps exactly the real rows.
    """
    return ~F.col(END_OF_INPUT) | F.col(ts_column).isNull()


def with_end_marker(spark: SparkSession, stream: DataFrame, marker_dir: str, name: str) -> DataFrame:
    """``stream`` plus the marker stream, with the ``end_of_input`` flag column."""
    markers = spark.readStream.schema(_marker_schema(name)).parquet(marker_dir)
    return stream.withColumn(END_OF_INPUT, F.lit(False)).unionByName(markers)


# State partitions per core, at most, for a stream started by this library:
# one wave, so each micro-batch runs one task per core and operator.
STATE_WAVES = 1


class state_width:
    """Start streaming queries with at most one state partition per core of the cluster.

    A stateful stream fixes its number of state partitions when it first
    starts (restarts keep the number in the checkpoint); each micro-batch
    runs one task per partition and operator. The session's shuffle setting
    is lowered to ``STATE_WAVES`` per core while queries start inside this
    block, then restored.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.previous = None

    def __enter__(self):
        conf = self.spark.conf
        self.previous = conf.get("spark.sql.shuffle.partitions")
        cap = STATE_WAVES * self.spark.sparkContext.defaultParallelism
        conf.set("spark.sql.shuffle.partitions", str(min(int(self.previous), cap)))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.previous)
        return False
