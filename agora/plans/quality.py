"""Audit and ingest jobs over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.operators import audit as D
from agora.operators import ingest as I
from agora.sources import Tables
from agora.sources.sinks import write_table


def audit_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys and missing required values of product, auction and bid."""
    t = Tables(spark, base_dir)
    return D.audit_keys(t.product, t.auction, t.bid)


def audit_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auctions and bids whose product, auction or customer does not exist."""
    t = Tables(spark, base_dir)
    return D.audit_references(t.auction, t.bid, t.product, t.sales_customer)


def audit_single_active(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with more than one Active auction."""
    return D.audit_single_active(Tables(spark, base_dir).auction)


def audit_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings with a non-positive price, an unreachable cap or an unknown status."""
    t = Tables(spark, base_dir)
    return D.audit_listings(t.auction, t.product)


def audit_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bids the bid rules should have refused."""
    t = Tables(spark, base_dir)
    return D.audit_bids(t.bid, t.auction, t.product)


def audit_auction_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """All auction audits as one violation table."""
    t = Tables(spark, base_dir)
    return D.audit_auction_tables(t.product, t.auction, t.bid, t.sales_customer)


def write_audit_auction_tables(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the violation table; a rerun replaces it."""
    return write_table(audit_auction_tables(spark, base_dir), os.path.join(out_dir, "violation"))


def audit_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed or redelivered rows of the command log."""
    return D.audit_commands(Tables(spark, base_dir).auction_command)


def audit_retail_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys and missing required values of the retail tables."""
    return D.audit_retail_keys(Tables(spark, base_dir))


def audit_retail_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail rows whose references point to nothing."""
    return D.audit_retail_references(Tables(spark, base_dir))


def ingest_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean command table: copies dropped, malformed commands left out."""
    clean, _ = I.ingest_commands(Tables(spark, base_dir).auction_command)
    return clean


def write_ingest_commands(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the clean command table and the quarantined commands with their reason."""
    clean, quarantined = I.ingest_commands(Tables(spark, base_dir).auction_command)
    return {
        "clean": write_table(clean, os.path.join(out_dir, "command")),
        "quarantine": write_table(quarantined, os.path.join(out_dir, "command_quarantine")),
    }


def ingest_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated order table: copies dropped, unplaceable orders left out."""
    t = Tables(spark, base_dir)
    clean, _ = I.ingest_orders(t.order_header, t.sales_customer, t.address)
    return clean


def write_ingest_orders(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the curated and quarantined orders; a rerun replaces both."""
    t = Tables(spark, base_dir)
    clean, quarantined = I.ingest_orders(t.order_header, t.sales_customer, t.address)
    return {
        "clean": write_table(clean, os.path.join(out_dir, "order_header")),
        "quarantine": write_table(quarantined, os.path.join(out_dir, "order_quarantine")),
    }
