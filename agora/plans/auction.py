"""Auction jobs over a table folder: listings, quotes, sweeps and lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from agora.functions.time import utc
from agora.operators import auction as A
from agora.sources import Tables
from agora.sources.sinks import write_table

# The sweep time of the reporting jobs.
SWEEP_AS_OF = "2025-04-01 00:00:00"


def eligible_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products that may be auctioned."""
    return A.eligible_products(Tables(spark, base_dir).product)


def write_eligible_products(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the auction product snapshot."""
    return write_table(eligible_products(spark, base_dir), os.path.join(out_dir, "auction_product"))


def listing_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default expiry and initial price of every LIST command."""
    t = Tables(spark, base_dir)
    return A.listing_defaults(t.auction_command, t.product).select(
        "command_id", "product_id", "initial_bid_price", "expire_date", "listed_date"
    )


def list_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIST commands judged against the auction snapshot."""
    t = Tables(spark, base_dir)
    return A.list_products(t.auction_command, t.auction, t.product).drop("listed_date")


def append_listed_auctions(spark: SparkSession, base_dir: str, auction_dir: str) -> str:
    """Append the accepted listings to an auction table."""
    t = Tables(spark, base_dir)
    listed = A.listed_auctions(A.list_products(t.auction_command, t.auction, t.product))
    return write_table(listed, auction_dir, mode="append")


def bid_quote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price, minimum next bid and cap of every Active auction."""
    t = Tables(spark, base_dir)
    return A.bid_quote(t.auction, t.bid, t.product)


def auction_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest bid and bidder of every auction with bids."""
    # The best-bid aggregate is unchanged by exact copies, so no de-duplication
    # shuffle is needed.
    return A.auction_winners(Tables(spark, base_dir).bid)


def close_expired(spark: SparkSession, base_dir: str, as_of: str = SWEEP_AS_OF) -> DataFrame:
    """The auction table after the expiry sweep."""
    t = Tables(spark, base_dir)
    return A.close_expired(t.auction, t.bid, utc(as_of))


def write_close_expired(spark: SparkSession, base_dir: str, out_dir: str, as_of: str = SWEEP_AS_OF) -> str:
    """Write the swept auction snapshot; both status changes land in one write."""
    return write_table(close_expired(spark, base_dir, as_of), out_dir)


def auction_final_prices(spark: SparkSession, base_dir: str, as_of: str = SWEEP_AS_OF) -> DataFrame:
    """Winner, final price and bid count of every Sold auction after the sweep."""
    t = Tables(spark, base_dir)
    swept = A.close_expired(t.auction, t.bid, utc(as_of))
    return A.auction_final_prices(swept, t.bid, t.product)


def remove_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The auction table after the CANCEL requests of the command log."""
    t = Tables(spark, base_dir)
    return A.remove_products(t.auction, t.auction_command)


def auction_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every auction of the catalogue's products."""
    t = Tables(spark, base_dir)
    return A.auction_status(t.auction, t.product)


def active_auction_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bids on each product's current Active auction."""
    t = Tables(spark, base_dir)
    return A.active_auction_bids(t.bid, t.auction)


def latest_bid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest bid on each product's current Active auction."""
    t = Tables(spark, base_dir)
    return A.latest_bid(t.bid, t.auction)


def write_remove_products(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    """Write the auction snapshot after the CANCEL requests."""
    return write_table(remove_products(spark, base_dir), out_dir)


def write_set_expiry(spark: SparkSession, base_dir: str, changes: DataFrame, out_dir: str) -> str:
    """Write the auction snapshot after (product_id, new_expire_date) expiry changes."""
    return write_table(A.set_expiry(Tables(spark, base_dir).auction, changes), out_dir)


def write_purge_products(spark: SparkSession, base_dir: str, product_ids: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the auction and bid tables left after purging the given products."""
    t = Tables(spark, base_dir)
    auctions, bids = A.purge_products(t.auction, t.bid, product_ids)
    return {
        "auction": write_table(auctions, os.path.join(out_dir, "auction")),
        "bid": write_table(bids, os.path.join(out_dir, "bid")),
    }
