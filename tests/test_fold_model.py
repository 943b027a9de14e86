"""The Spark bid fold and replay equal a plain sequential model of the rules."""

import os

import pytest

import model
from agora.plans import bidding
from compare import norm

BID_COLS = ["command_id", "product_id", "customer_id", "auction_id", "accepted", "reason", "error_code",
            "stored_amount", "status_after"]
OUT_COLS = ["command_id", "kind", "product_id", "auction_id", "accepted", "reason", "error_code",
            "stored_amount", "status_after"]
AUCTION_COLS = ["auction_id", "product_id", "initial_bid_price", "expire_date", "auction_status", "listed_date",
                "updated_date", "winning_customer_id"]


def as_set(records, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in records)


def spark_set(df, cols):
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def check(actual, expected):
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(f"{len(actual)} vs {len(expected)}\nmissing {missing}\nextra {extra}")


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("close_at_cap", [True, False])
def test_place_bids(spark, folder, close_at_cap):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = bidding.place_bids if close_at_cap else bidding.place_bids_open_cap
    expected = as_set(model.place_bids(base, close_at_cap).values(), BID_COLS)
    check(spark_set(job(spark, base), BID_COLS), expected)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("close_at_cap", [True, False])
def test_replay_outcomes(spark, folder, close_at_cap):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = bidding.replay_commands if close_at_cap else bidding.replay_open_cap
    out, _, _ = model.replay(base, close_at_cap)
    check(spark_set(job(spark, base), OUT_COLS), as_set(out.values(), OUT_COLS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_auto_close(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    _, auctions, _ = model.replay(base, auto_close=True)
    check(spark_set(bidding.replay_auto_close(spark, base), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay_final_tables(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    _, auctions, _ = model.replay(base)
    check(spark_set(bidding.replay_final_auctions(spark, base), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))


@pytest.mark.parametrize("folder", FOLDERS)
def test_place_bids_snapshot_and_summary(spark, folder):
    from collections import Counter
    from decimal import Decimal

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    outcome = model.place_bids(base, True)
    cmds = {c["command_id"]: c for c in model.rows(base, "auction_command")}
    products = model.eligible(base)
    auctions = {a["auction_id"]: dict(a) for a in model.unique(model.rows(base, "auction"), "auction_id")}
    for r in outcome.values():
        if r["status_after"] == "Sold":
            auctions[r["auction_id"]].update(auction_status="Sold", winning_customer_id=r["customer_id"],
                                             updated_date=cmds[r["command_id"]]["ts"])
    check(spark_set(bidding.place_bids_snapshot(spark, base), AUCTION_COLS),
          as_set(auctions.values(), AUCTION_COLS))

    def label(r):
        if not r["accepted"]:
            return r["reason"]
        cap = products[r["product_id"]]["list_price"] * Decimal("1.0")
        return "accepted_at_cap" if r["stored_amount"] == cap else "accepted_below_cap"

    expected = sorted(Counter(label(r) for r in outcome.values()).items())
    actual = sorted((r["outcome"], r["commands"]) for r in bidding.bid_outcome_summary(spark, base).collect())
    assert actual == expected


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_replay_bids_and_customer_activity(spark, folder):
    from collections import defaultdict
    from decimal import Decimal

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out, auctions, bids = model.replay(base)
    bid_cols = ["bid_id", "auction_id", "customer_id", "bid_amount", "bid_date"]
    check(spark_set(bidding.replay_final_bids(spark, base), bid_cols), as_set(bids.values(), bid_cols))

    customer_of = {c["command_id"]: c["customer_id"] for c in model.rows(base, "auction_command")}
    reasons = ["too_low", "expired", "no_active_auction", "invalid_product", "invalid_customer", "invalid_command"]
    acc = defaultdict(lambda: dict(bid_commands=0, accepted_bids=0, accepted_amount=None,
                                   auctions_won=0, **{r: 0 for r in reasons}))
    for r in out.values():
        customer = customer_of[r["command_id"]]
        if r["kind"] != "BID" or customer is None:
            continue
        a = acc[customer]
        a["bid_commands"] += 1
        if r["accepted"]:
            a["accepted_bids"] += 1
            a["accepted_amount"] = (a["accepted_amount"] or Decimal(0)) + r["stored_amount"]
        else:
            a[r["reason"]] += 1
    for auction in auctions.values():
        if auction["auction_status"] == "Sold" and auction["winning_customer_id"] in acc:
            acc[auction["winning_customer_id"]]["auctions_won"] += 1
    cols = ["customer_id", "bid_commands", "accepted_bids", *reasons, "accepted_amount", "auctions_won"]
    expected = as_set([dict(customer_id=c, **v) for c, v in acc.items()], cols)
    check(spark_set(bidding.customer_bid_activity(spark, base), cols), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_auction_activity(spark, folder):
    from collections import defaultdict
    from decimal import Decimal

    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out, _, _ = model.replay(base)
    ts_of = {c["command_id"]: c["ts"] for c in model.rows(base, "auction_command")}
    days = defaultdict(lambda: dict(commands=0, listings=0, bids_accepted=0, bids_refused=0, accepted_amount=None,
                                    sold=0, expired=0, cancelled=0))
    for r in out.values():
        d = days[ts_of[r["command_id"]].strftime("%Y-%m-%d")]
        d["commands"] += 1
        if r["kind"] == "LIST" and r["accepted"]:
            d["listings"] += 1
        if r["kind"] == "BID":
            d["bids_accepted" if r["accepted"] else "bids_refused"] += 1
            if r["accepted"]:
                d["accepted_amount"] = (d["accepted_amount"] or Decimal(0)) + r["stored_amount"]
        if r["accepted"] and r["status_after"] in ("Sold", "Expired", "Cancelled"):
            d[r["status_after"].lower()] += 1
    cols = ["day", "commands", "listings", "bids_accepted", "bids_refused", "accepted_amount", "sold", "expired",
            "cancelled"]
    expected = as_set([dict(day=k, **v) for k, v in days.items()], cols)
    check(spark_set(bidding.daily_auction_activity(spark, base), cols), expected)
