"""Jobs that write tables: reruns replace, batches publish together."""

import datetime as dt
import os

from agora.operators.auction import set_expiry
from agora.schemas import AUCTION
from agora.plans import auction, bidding, retail
from compare import rows_of


def test_reports_rerun_replaces(spark, sf0001, scratch):
    first = retail.write_site_selection_reports(spark, sf0001, scratch)
    again = retail.write_site_selection_reports(spark, sf0001, scratch)
    assert first == again
    for name, path in again.items():
        assert spark.read.parquet(path).count() == retail.retail.site_selection_reports(
            retail.Tables(spark, sf0001))[name].count()
    path = retail.write_market_gap_ranking(spark, sf0001, scratch)
    retail.write_market_gap_ranking(spark, sf0001, scratch)
    assert rows_of(spark.read.parquet(path)) == rows_of(retail.market_gap_ranking(spark, sf0001))


def test_bid_batch_published_together(spark, sf0001, scratch):
    bidding.run_place_bids(spark, sf0001, scratch)
    auctions = bidding.published_table(spark, scratch, "auction")
    assert rows_of(auctions) == rows_of(bidding.place_bids_snapshot(spark, sf0001))
    bids = bidding.published_table(spark, scratch, "bid")
    accepted = bidding.place_bids(spark, sf0001).filter("accepted").count()
    assert bids.count() == bidding.Tables(spark, sf0001).bid.count() + accepted
    # a second batch replaces the published version
    bidding.run_place_bids(spark, sf0001, scratch)
    assert len([n for n in os.listdir(scratch) if n.startswith("v")]) == 2
    assert rows_of(bidding.published_table(spark, scratch, "auction")) == rows_of(auctions)


def test_snapshot_writers(spark, sf0001, scratch):
    path = auction.write_remove_products(spark, sf0001, os.path.join(scratch, "removed"))
    assert rows_of(spark.read.parquet(path)) == rows_of(auction.remove_products(spark, sf0001))
    products = auction.Tables(spark, sf0001).product.select("product_id")
    paths = auction.write_purge_products(spark, sf0001, products, os.path.join(scratch, "purged"))
    assert spark.read.parquet(paths["auction"]).join(products, "product_id", "left_semi").count() == 0


def test_latest_of_several_expiry_changes_holds(spark):
    start = dt.datetime(2025, 1, 1)
    auctions = spark.createDataFrame(
        [(1, 7, None, start, "Active", start, start, None), (2, 8, None, start, "Sold", start, start, 5)], AUCTION)
    changes = spark.createDataFrame(
        [(7, start + dt.timedelta(days=k)) for k in (2, 9, 4)] + [(8, start + dt.timedelta(days=1))],
        "product_id bigint, new_expire_date timestamp")
    found = {row.auction_id: row.expire_date for row in set_expiry(auctions, changes).collect()}
    assert found == {1: start + dt.timedelta(days=9), 2: start}
