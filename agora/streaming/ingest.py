"""Streaming ingest of the command log and the order feed, and running city sales.

Each ingest reads its table folder as a file stream and keeps no state. Its
tables are partitioned by UTC month and micro-batch. Copies share their time, so
a batch drops those that earlier batches wrote by looking at the times of its
own rows alone, however late they are. A batch that is re-run after a failure
ignores and replaces its own output, and the checkpoint makes a restart
continue after the last committed batch: no row is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.time import utc_day
from agora.operators import ingest as I
from agora.operators import retail
from agora.schemas import MONEY_SUM
from agora.sources.sinks import current_version, filesystem, new_version, publish
from agora.streaming import sources


def _run(spark: SparkSession, query_builder, checkpoint: str) -> list[dict]:
    with sources.state_width(spark):
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query.recentProgress


def _written_ids(
    spark: SparkSession, root: str, id_col: str, time_col: str, times: list[tuple], batch_id: int
) -> DataFrame | None:
    """Ids that batches before ``batch_id`` wrote under ``root`` for ``times``; None if there can't be any.

    ``times`` has a month with its first and last time in microseconds, which lets Parquet skip files.
    """
    paths, within = [], F.lit(False)
    for month, first, last in times:
        path = os.path.join(root, f"month={month}")
        fs, folder = filesystem(spark, path)
        if fs.exists(folder):
            paths.append(path)
            time = F.col(time_col)
            between = time.between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
            within |= time.isNull() if first is None else between
    if not paths:
        return None
    schema = f"{id_col} bigint, {time_col} timestamp, batch_id bigint"
    rows = spark.read.schema(schema).option("basePath", root).parquet(*paths)
    return rows.filter(within & (F.col("batch_id") < batch_id)).select(id_col)


def _writer(split, id_col: str, time_col: str, clean_dir: str, quarantine_dir: str):
    """Writes the news of a micro-batch, split into clean and quarantined rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.coalesce(F.substring(utc_day(F.col(time_col)), 1, 7), F.lit("none"))
        batch.persist()
        try:
            # One row for each calendar month that the batch touches.
            micros = F.unix_micros(time_col)
            times = [tuple(row) for row in batch.groupBy(month).agg(F.min(micros), F.max(micros)).collect()]
            news = batch
            for root in (clean_dir, quarantine_dir):
                written = _written_ids(spark, root, id_col, time_col, times, batch_id)
                if written is not None:
                    news = news.join(written, id_col, "left_anti")
            for rows, root in zip(split(news.select(*batch.columns)), (clean_dir, quarantine_dir)):
                placed = rows.withColumn("month", month).withColumn("batch_id", F.lit(batch_id))
                (
                    placed.hint("rebalance", "month").write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id").parquet(root)
                )
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows that all batches wrote, without the partition columns."""
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def run_command_ingest(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Stream the command log into ``out_dir/command`` and ``out_dir/command_quarantine``."""
    clean_dir, quarantine_dir = os.path.join(out_dir, "command"), os.path.join(out_dir, "command_quarantine")
    stream = sources.table_stream(spark, source_dir, "auction_command", max_files_per_trigger)
    write = _writer(I.ingest_commands, "command_id", "ts", clean_dir, quarantine_dir)
    _run(spark, stream.writeStream.foreachBatch(write), os.path.join(out_dir, "_checkpoint"))
    return {"clean": clean_dir, "quarantine": quarantine_dir}


def run_order_ingest(
    spark: SparkSession, source_dir: str, customers: DataFrame, addresses: DataFrame, out_dir: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Stream order headers into ``out_dir/order_header`` and ``out_dir/order_quarantine``.

    After a failure, restart with the same customers and addresses: the batch
    that was cut off must split its orders as before to replace them all.
    """
    clean_dir, quarantine_dir = os.path.join(out_dir, "order_header"), os.path.join(out_dir, "order_quarantine")
    stream = sources.table_stream(spark, source_dir, "order_header", max_files_per_trigger)

    def split(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
        return I.ingest_orders(orders, customers, addresses)

    write = _writer(split, "sales_order_id", "order_date", clean_dir, quarantine_dir)
    _run(spark, stream.writeStream.foreachBatch(write), os.path.join(out_dir, "_checkpoint"))
    return {"clean": clean_dir, "quarantine": quarantine_dir}


def city_sales_stream(orders: DataFrame, t, country: str = retail.UNITED_STATES) -> DataFrame:
    """Running ship-to online and reseller sales per city from an order stream."""
    online = retail.online_customers(t).select("customer_id", F.lit(True).alias("_online"))
    reseller = t.sales_customer.select("customer_id", F.col("store_id").alias("entity_id")).join(
        t.store.select(F.col("business_entity_id").alias("entity_id")), "entity_id"
    ).select("customer_id", F.lit(True).alias("_reseller"))
    places = retail.places(t, country).withColumnRenamed("address_id", "ship_to_address_id")
    placed = (
        orders.dropDuplicates(["sales_order_id"])
        .select("customer_id", "ship_to_address_id", "online_order_flag", "sub_total")
        .join(online, "customer_id", "left")
        .join(reseller, "customer_id", "left")
        .join(places, "ship_to_address_id")
    )
    is_online = F.col("_online").isNotNull() & F.col("online_order_flag")
    is_reseller = F.col("_reseller").isNotNull()
    return (
        placed.filter(is_online | is_reseller)
        .groupBy("city", "state")
        .agg(
            F.sum(F.when(is_online, F.col("sub_total"))).alias("_online_sum"),
            F.count(F.when(is_online, F.lit(1))).alias("_online_orders"),
            F.sum(F.when(is_reseller, F.col("sub_total"))).alias("_reseller_sum"),
            F.count(F.when(is_reseller, F.lit(1))).alias("_reseller_orders"),
        )
    )


def _finish_city_sales(totals: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(MONEY_SUM)
    return totals.select(
        "city",
        "state",
        F.when(F.col("_online_orders") == 0, zero).otherwise(F.col("_online_sum").cast(MONEY_SUM)).alias("online_sales"),
        F.coalesce(F.col("_reseller_sum").cast(MONEY_SUM), zero).alias("reseller_sales"),
    )


def run_city_sales(spark: SparkSession, source_dir: str, t, out_dir: str) -> str:
    """Keep the running totals under ``out_dir/city_sales``; returns the folder of the newest ones.

    Each batch writes a new version and then publishes it, so readers that go
    through ``current_version`` never find half a table.
    """
    target = os.path.join(out_dir, "city_sales")

    def write(batch: DataFrame, batch_id: int) -> None:
        version = new_version()
        _finish_city_sales(batch).write.parquet(os.path.join(target, version))
        publish(spark, target, version)

    stream = sources.table_stream(spark, source_dir, "order_header")
    _run(
        spark,
        city_sales_stream(stream, t).writeStream.outputMode("complete").foreachBatch(write),
        os.path.join(out_dir, "_checkpoint"),
    )
    return os.path.join(target, current_version(spark, target))
