"""Commands that a stream with a short watermark delay would drop, kept for inspection and another try.

What is late depends on when each command arrived, not on how the log was cut
into files: commands that arrive within one hour (UTC) form a batch, and the
watermark of a batch is the latest command time of all earlier ones, less the
delay.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.schemas import AUCTION_COMMAND
from agora.sources.sinks import write_table
from agora.streaming import sources

MICROS_PER_HOUR = 3_600_000_000


def late_commands(arrived: DataFrame, delay: dt.timedelta) -> DataFrame:
    """Of commands with ``arrived_at``: those before the ``watermark`` of their hour, with ``late_seconds``."""
    hour = F.floor(F.unix_micros("arrived_at") / F.lit(MICROS_PER_HOUR))
    timed = arrived.dropDuplicates(["command_id"]).withColumn("hour", hour)
    # One row per hour of the log.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    latest = timed.groupBy("hour").agg(F.max("ts").alias("latest")).select("hour", F.max("latest").over(earlier).alias("latest"))
    watermark = latest.select("hour", F.timestamp_micros(F.unix_micros("latest") - delay // dt.timedelta(microseconds=1)).alias("watermark"))
    late = timed.join(watermark, "hour").filter(F.col("ts") < F.col("watermark"))
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(1_000_000)).cast("bigint")
    return late.select(*AUCTION_COMMAND.fieldNames(), "arrived_at", "watermark", behind.alias("late_seconds"))


def run_late_commands(
    spark: SparkSession, source_dir: str, arrivals: DataFrame, out_dir: str, delay: dt.timedelta = dt.timedelta(days=1),
    max_files_per_trigger: int | None = None,
) -> str:
    """Read the new files of the command log and write all late commands so far; returns their folder.

    Each micro-batch stores its commands with their arrival under a name of
    its own and the checkpoint tells which files were read, so a restart
    neither loses nor repeats any. A command without a row in ``arrivals``
    arrived at its own time.
    """
    known = arrivals.select("command_id", "arrived_at")
    arrived = os.path.join(out_dir, "arrived")

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.join(known, "command_id", "left").withColumn("arrived_at", F.coalesce("arrived_at", "ts"))
        write_table(timed.select(*AUCTION_COMMAND.fieldNames(), "arrived_at"), os.path.join(arrived, f"batch_id={batch_id:09d}"))

    stream = sources.table_stream(spark, source_dir, "auction_command", max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(write).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    stored = spark.read.parquet(os.path.join(arrived, "batch_id=*"))
    return write_table(late_commands(stored, delay), os.path.join(out_dir, "late_command"))
