"""The auction run over a stream of commands.

Commands are read as a file stream; a watermark of ``delay`` behind the newest
``ts`` bounds lateness. A command waits until the watermark passes its ts, and
is then judged with all others that are due, in (ts, command_id) order per
product, by the same code as in the batch replay. Copies share their ts, so
they fall due together and apply once; what arrives behind the watermark is
dropped and counted.

What one micro-batch leaves for the next are tables, not operator state:
waiting commands, open auctions with their bids, and the watermark. Memory
therefore doesn't grow with the log. A product with nothing open and nothing
waiting has no row in them.

Every micro-batch writes its outcomes and what follows from them, each into a
folder named by the batch (a batch that runs again after a stop replaces its
own output, so nothing is lost or written twice):

- ``judged``: the outcome of each command, automatic closes, and the state of open auctions,
- ``bid``: accepted bids,
- ``notice``: customers whose bid was beaten, and what they must offer now,
- ``auction``: auctions that were listed or ended, as they are then,
- ``open``: all open auctions with their highest bid, published as a version,
- ``waiting`` and ``progress``: commands not judged before, and the watermark.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.money import from_units
from agora.operators import ledger
from agora.operators import replay as RP
from agora.operators.auction import ACTIVE
from agora.schemas import AUCTION, AUCTION_COMMAND, MONEY
from agora.sources.sinks import current_version, publish, write_table
from agora.streaming import sources

OPEN_AUCTION = T.StructType([*AUCTION.fields, T.StructField("high", MONEY)])
PROGRESS = "watermark_us bigint, late_rows bigint"


def _is_state():
    """Marks the rows of ``judged`` that carry open auctions to the next batch."""
    return F.col("command_id").isNull() & F.col("kind").eqNullSafe(ledger.STATE_KIND)


def write_batch(
    spark: SparkSession,
    out_dir: str,
    batch: DataFrame,
    batch_id: int,
    products: DataFrame,
    customers: DataFrame,
    delay: dt.timedelta,
    mode: RP.Mode,
) -> int:
    """Judge the commands that fall due with one micro-batch and bring the tables under ``out_dir`` up to date.

    ``batch`` carries the ``end_of_input`` flag column of ``sources.with_end_marker``.
    Returns the number of its commands dropped as late.
    """
    version = f"batch_id={batch_id:09d}"
    earlier = current_version(spark, os.path.join(out_dir, "open"), before=version)

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = write_table(df, os.path.join(out_dir, name, version))
        return spark.read.schema(df.schema).parquet(path)

    def left(name: str, schema) -> DataFrame:
        """What the micro-batch before this one wrote."""
        if earlier is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(os.path.join(out_dir, name, earlier))

    def due(watermark_us: int | None):
        return F.lit(False) if watermark_us is None else F.col("ts") <= F.timestamp_micros(F.lit(watermark_us))

    last = left("progress", PROGRESS).first()
    passed = last.watermark_us if last else None
    seen = Observation()
    is_command = ~F.col(sources.END_OF_INPUT)
    arrived = batch.observe(
        seen, F.max(F.unix_micros("ts")).alias("newest"), F.count(F.when(is_command & due(passed), 1)).alias("late")
    )
    columns = AUCTION_COMMAND.fieldNames()
    waiting = stored(
        arrived.filter(is_command & ~due(passed)).select(*columns)
        .unionByName(left("waiting", AUCTION_COMMAND).filter(~due(passed))),
        "waiting",
    )
    newest, late = seen.get["newest"], seen.get["late"]
    reached = [] if newest is None else [newest - delay // dt.timedelta(microseconds=1)]
    watermark = max(reached + ([] if passed is None else [passed]), default=None)

    judged = stored(
        RP.judge_commands(
            waiting.filter(due(watermark)), products, customers, mode=mode,
            seeds=RP.open_seeds(left("judged", ledger.FOLD_OUTPUT_DDL).filter(_is_state())) if earlier else None,
            horizon=F.timestamp_micros(F.lit(watermark)),
        ),
        "judged",
    )
    stored(RP.accepted_bids(judged), "bid")
    stored(RP.outbid_notices(judged), "notice")
    # Only an open auction can change, so the table of all auctions is never read.
    now = RP.merge_auctions(left("open", OPEN_AUCTION), judged)
    news = RP.new_auctions(judged).select("auction_id").union(RP.status_changes(judged).select("auction_id")).distinct()
    stored(now.join(news, "auction_id", "left_semi"), "auction")
    highest = judged.filter(_is_state() & F.col("auction_id").isNotNull()).select("auction_id", from_units(F.col("stored")).alias("high"))
    stored(now.filter(F.col("auction_status") == ACTIVE).join(highest, "auction_id", "left").select(*OPEN_AUCTION.fieldNames()), "open")
    stored(spark.createDataFrame([(watermark, late)], PROGRESS), "progress")
    publish(spark, os.path.join(out_dir, "open"), version)
    return late


def run_auction_stream(
    spark: SparkSession,
    source_dir: str,
    products: DataFrame,
    customers: DataFrame,
    out_dir: str,
    delay: dt.timedelta = dt.timedelta(days=4),
    close_at_cap: bool = True,
    auto_close: bool = False,
    finish: bool = True,
    max_files_per_trigger: int | None = None,
) -> dict:
    """Run the command stream over what ``source_dir`` holds now, into ``out_dir``.

    Writes the tables of ``write_batch`` (checkpoint in ``out_dir/_checkpoint``).
    With ``finish``, an end-of-input marker is then appended and the stream run
    once more, so every waiting command is applied; without it the stream stops with commands still waiting for
    the watermark, and a later call resumes from the checkpoint.
    Returns the outcome folder and the number of rows dropped as late.
    """
    checkpoint = os.path.join(out_dir, "_checkpoint")
    marker_dir = os.path.join(out_dir, "_end_of_input")
    sources.prepare_marker_folder(spark, marker_dir, "auction_command")
    mode = RP.Mode(close_at_cap, auto_close, emit_state=True)

    def run_once() -> int:
        stream = sources.with_end_marker(
            spark, sources.table_stream(spark, source_dir, "auction_command", max_files_per_trigger),
            marker_dir, "auction_command",
        )
        late = []

        def write(batch: DataFrame, batch_id: int) -> None:
            late.append(write_batch(spark, out_dir, batch, batch_id, products, customers, delay, mode))

        query = (
            stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return sum(late)

    late = run_once()
    if finish:
        commands = spark.read.schema(sources.schemas.AUCTION_COMMAND).parquet(
            sources.table_glob(source_dir, "auction_command")
        )
        last = commands.agg(F.max("ts")).first()[0]
        if last is not None:
            sources.append_end_marker(spark, marker_dir, "auction_command", "ts", last + delay)
            late += run_once()
    return {"judged": os.path.join(out_dir, "judged"), "late_rows": late}


def read_stream_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """``judged``, ``bid``, ``notice`` or ``auction`` (the latest row of each) as written by all micro-batches."""
    rows = spark.read.option("basePath", os.path.join(out_dir, name)).parquet(os.path.join(out_dir, name, "batch_id=*"))
    if name == "judged":
        rows = rows.filter(~_is_state())
    if name != "auction":
        return rows.drop("batch_id")
    latest = rows.groupBy("auction_id").agg(F.max_by(F.struct(*AUCTION.fieldNames()), "batch_id").alias("row"))
    return latest.select("row.*")


def open_auctions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All auctions open now, with their highest bid; empty before the first batch."""
    version = current_version(spark, os.path.join(out_dir, "open"))
    if version is None:
        return spark.createDataFrame([], OPEN_AUCTION)
    return spark.read.schema(OPEN_AUCTION).parquet(os.path.join(out_dir, "open", version))
