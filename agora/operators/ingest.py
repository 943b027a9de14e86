"""Curate raw feeds: drop redelivered copies and quarantine unusable rows.

Rows sharing an id are exact copies, so de-duplication is a distinct over
the whole row. Each ingest returns two DataFrames from one pass over the
de-duplicated input: the clean rows (columns unchanged) and the quarantined
rows with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.widths import tasks_for
from agora.operators.auction import KINDS


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def _split(df: DataFrame, reason: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    judged = df.withColumn("reason", reason)
    clean = judged.filter(F.col("reason").isNull()).select(*columns)
    quarantined = judged.filter(F.col("reason").isNotNull()).select(*columns, "reason")
    return clean, quarantined


def _unique(rows: DataFrame, id_col: str) -> DataFrame:
    """One row of each group of copies; a large table is dealt by id to as many tasks as bound their memory."""
    tasks = tasks_for(rows)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, id_col)
    return rows.distinct()


def ingest_commands(commands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) commands: one row per command_id.

    Quarantined: ``unknown_kind`` (null, or not exactly a known kind) and
    ``missing_product``. Unknown products, customers and odd amounts are
    kept for the auction rules to judge.
    """
    columns = commands.columns
    unique = _unique(commands, "command_id")
    reason = _first_reason(
        [
            ("unknown_kind", F.col("kind").isNull() | ~F.col("kind").isin(*KINDS)),
            ("missing_product", F.col("product_id").isNull()),
        ]
    )
    return _split(unique, reason, columns)


def ingest_orders(orders: DataFrame, customers: DataFrame, addresses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantined) orders: one row per sales_order_id.

    Quarantined with the first matching reason: ``unknown_customer``,
    ``unknown_address``, ``missing_sub_total``. Negative and zero totals
    are kept.
    """
    columns = orders.columns
    known_customers = customers.select("customer_id", F.lit(True).alias("_customer_known"))
    known_addresses = addresses.select(
        F.col("address_id").alias("ship_to_address_id"), F.lit(True).alias("_address_known")
    )
    unique = (
        _unique(orders, "sales_order_id")
        .join(known_customers, "customer_id", "left")
        .join(known_addresses, "ship_to_address_id", "left")
    )
    reason = _first_reason(
        [
            ("unknown_customer", F.col("_customer_known").isNull()),
            ("unknown_address", F.col("_address_known").isNull()),
            ("missing_sub_total", F.col("sub_total").isNull()),
        ]
    )
    return _split(unique, reason, columns)
