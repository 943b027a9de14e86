"""Stored bids judged again, against a plain walk through each auction."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest

from agora.operators import recheck
from agora.plans import bidding
from agora.plans.reference_sql import reference_sql
from agora.schemas import AUCTION
from compare import assert_same, duck, duck_rows, rows_of

BIDS = "bid_id long, auction_id long, customer_id long, bid_amount decimal(19,4), bid_date timestamp"
PRODUCTS = "product_id long, make_flag boolean, list_price decimal(19,4), sell_end_date timestamp, discontinued_date timestamp"
START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck_rows(duck(base), reference_sql("recheck_sold_auctions"))
    assert len(expected) > 0
    assert_same(rows_of(bidding.recheck_sold_auctions(spark, base)), expected)


def walk(auction, bids, cap, customers):
    """(bid_id, reason, price) of every bid of one auction, one after the other."""
    high, found = None, []
    for bid, _, customer, amount, date in sorted(set(bids), key=lambda b: (b[4], b[0])):
        base = high if high is not None else auction["initial_bid_price"]
        reason = (
            "no_active_auction" if None not in (high, cap) and high >= cap
            else "expired" if auction["expire_date"] and auction["expire_date"] <= date
            else "missing_amount" if amount is None
            else "too_low" if base is not None and amount < base + Decimal("0.05")
            else "invalid_customer" if customer not in customers else None)
        if reason is None:
            high = amount if cap is None else min(amount, cap)
        found.append((bid, reason, None if reason else high))
    return found


def test_small_raises_and_odd_bids(spark):
    """Made-up auctions whose bids often rise by less than the increment, over several hours."""
    draw = random.Random(11)
    caps = {1: Decimal(3), 2: None}
    auctions, bids, expected = [], [], []
    for number in range(60):
        auction = dict.fromkeys(AUCTION.fieldNames()) | {
            "auction_id": number, "product_id": draw.choice([1, 2]), "auction_status": "Sold", "winning_customer_id": 1,
            "initial_bid_price": draw.choice([None, Decimal(1), Decimal(1), Decimal(5)]),
            "expire_date": draw.choice([None, START + dt.timedelta(hours=5)])}
        level, own = 1.0, []
        for k in range(draw.randrange(40)):
            level += draw.choice([-0.03, 0.01, 0.02, 0.04, 0.05, 0.2])
            amount = None if draw.random() < 0.05 else Decimal(f"{level:.2f}")
            own.append((number * 100 + k, number, draw.choice([1, 2, 3, -1, None]), amount,
                        START + dt.timedelta(minutes=10 * draw.randrange(40))))
        auctions.append(tuple(auction.values()))
        bids += own + own[:2]
        expected += walk(auction, own, caps[auction["product_id"]], {1, 2, 3})
    products = spark.createDataFrame([(1, True, Decimal(3), None, None), (2, True, Decimal(3), START, None)], PRODUCTS)
    customers = spark.createDataFrame([(1,), (2,), (3,), (3,)], "customer_id long")
    auctions, bids = spark.createDataFrame(auctions, AUCTION), spark.createDataFrame(bids, BIDS)
    judged = recheck.judged_bids(auctions, bids, products, customers)
    assert sorted(tuple(r) for r in judged.select("bid_id", "reason", "price").collect()) == sorted(expected)
    assert {reason for _, reason, _ in expected} == {
        None, "no_active_auction", "expired", "missing_amount", "too_low", "invalid_customer"}
    nobody = recheck.recheck_sold_auctions(auctions, recheck.judged_bids(auctions, bids.limit(0), products, customers))
    assert {(r.due_customer_id, r.due_price, r.refused_bids) for r in nobody.collect()} == {(None, None, 0)}


def test_refused_bids_are_written(spark, sf0001, scratch):
    paths = bidding.write_recheck(spark, sf0001, scratch)
    refused = spark.read.parquet(paths["refused_bid"])
    assert refused.count() > 0 and refused.filter("reason IS NULL").count() == 0
    assert spark.read.parquet(paths["auction"]).count() == bidding.recheck_sold_auctions(spark, sf0001).count()
