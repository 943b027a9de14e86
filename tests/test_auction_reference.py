"""Auction jobs equal their reference SQL, on generated and on odd tables."""

import os

import pytest

from agora.plans import auction
from agora.plans.reference_sql import reference_sql
from compare import assert_same, duck, duck_rows, rows_of

AUCTION = [
    "eligible_products",
    "listing_defaults",
    "list_products",
    "bid_quote",
    "auction_winners",
    "close_expired",
    "auction_final_prices",
    "remove_products",
    "auction_status",
    "active_auction_bids",
    "latest_bid",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", AUCTION)
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(auction, name)(spark, base)
    expected = duck_rows(duck(base), reference_sql(name))
    assert len(expected) > 0
    assert_same(rows_of(df), expected)


def test_active_auction_bids_for_some_products(spark):
    from agora.operators import auction as A
    from agora.sources import Tables

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, base)
    every = A.active_auction_bids(t.bid, t.auction)
    wanted = every.select("product_id").distinct().orderBy("product_id").limit(3)
    some = A.active_auction_bids(t.bid, t.auction, wanted)
    assert rows_of(some) == rows_of(every.join(wanted, "product_id", "left_semi"))
