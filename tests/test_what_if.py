"""Split logs, other bid rules, earlier days and late commands, against the sequential model."""

import datetime as dt
import os
import random

import pytest

import model
from agora.operators import replay as RP
from agora.operators import restate
from agora.plans import bidding
from agora.sources import Tables
from compare import norm
from test_fold_model import AUCTION_COLS, OUT_COLS, as_set, check, spark_set


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def tables_at(base):
    arrivals = {r["command_id"]: r["arrived_at"] for r in model.rows(base, "command_arrival")}
    return lambda c: arrivals.get(c["command_id"], c["ts"])


@pytest.mark.parametrize("auto_close", [False, True])
def test_a_busy_log_is_split_without_changing_results(spark, base, auto_close, monkeypatch):
    t = Tables(spark, base)
    monkeypatch.setattr(RP.quiet_points, "__defaults__", (False, 20))
    quiet = RP.quiet_points(t.auction_command, auto_close, 20).collect()
    assert sum(len(row.quiet) for row in quiet) > 5
    judged = RP.replay_commands(t.auction_command, t.product, t.sales_customer, auto_close=auto_close)
    out, auctions, _ = model.replay(base, auto_close=auto_close)
    check(spark_set(RP.outcomes(judged), OUT_COLS), as_set(out.values(), OUT_COLS))
    check(spark_set(RP.merge_auctions(None, judged), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))


def test_no_stretch_holds_much_of_a_busy_product(spark, sf001):
    t = Tables(spark, sf001)
    busiest = t.auction_command.groupBy("product_id").count().orderBy("count", ascending=False).first()
    fold_input, _ = RP.prepare_commands(t.auction_command, t.product, t.sales_customer)
    ordered = RP.in_order(fold_input, RP.quiet_points(t.auction_command, least=50), width=200)
    parts = ordered.filter(f"product_id = {busiest.product_id}").selectExpr("spark_partition_id() AS p").groupBy("p").count()
    assert max(r["count"] for r in parts.collect()) < busiest["count"] / 5


def test_bid_rules(spark, base):
    found = {r.rule_id: r for r in bidding.compare_bid_rules(spark, base).collect()}
    rules = model.rows(base, "bid_rule")
    assert found.keys() == {rule["rule_id"] for rule in rules}
    for rule in rules:
        row = found[rule["rule_id"]]
        if rule["increment"] is None or rule["maximum_bid_limit"] is None:
            assert tuple(row)[3:] == (50010, None, None, None, None)
            continue
        out, auctions, bids = model.replay(base, increment=rule["increment"], limit=rule["maximum_bid_limit"])
        judged = [r["accepted"] for r in out.values() if r["kind"] == "BID"]
        sold = [a["auction_id"] for a in auctions.values() if a["auction_status"] == "Sold"]
        best = {}
        for bid in bids.values():
            best[bid["auction_id"]] = max(best.get(bid["auction_id"], bid["bid_amount"]), bid["bid_amount"])
        expected = (None, sum(judged), len(judged) - sum(judged), len(sold), norm(sum(best[a] for a in sold)))
        assert tuple(map(norm, row[3:])) == expected


@pytest.mark.parametrize("day", ["2025-03-31", "2024-01-01", "2030-01-01"])
def test_snapshot_as_of_a_day(spark, base, day):
    end = dt.datetime.fromisoformat(day) + dt.timedelta(days=1)
    end = end.replace(tzinfo=next((c["ts"].tzinfo for c in model.rows(base, "auction_command")), None))
    _, auctions, _ = model.replay(base, chosen=lambda c: c["ts"] < end)
    check(spark_set(bidding.auction_snapshot_as_of(spark, base, day), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))


def test_restated_days(spark, base):
    """Lateness is increased at random, so that commands of several days are missing at once."""
    known, rng, late = tables_at(base), random.Random(3), {}
    for c in sorted(model.rows(base, "auction_command"), key=lambda c: c["command_id"]):
        late.setdefault(c["command_id"], known(c) + dt.timedelta(hours=rng.choice([0] * 30 + [5, 30, 100])))
    arrivals = spark.createDataFrame(list(late.items()), "command_id long, arrived_at timestamp")
    t = Tables(spark, base)
    found = restate.restated_days(t.auction_command, arrivals, t.product, t.sales_customer)
    expected, seen = [], model.rows(base, "auction_command")
    for day in sorted({c["ts"].date() for c in seen})[::20]:
        end = dt.datetime.combine(day, dt.time(), next(c["ts"].tzinfo for c in seen)) + dt.timedelta(days=1)
        _, final, _ = model.replay(base, chosen=lambda c: c["ts"] < end)
        _, first, _ = model.replay(base, chosen=lambda c: c["ts"] < end and late[c["command_id"]] < end)
        for auction in first.keys() | final.keys():
            one, other = ([a.get(auction, {}).get(k) for k in ("auction_status", "winning_customer_id")] for a in (first, final))
            if one != other:
                expected.append((day, auction, one[0], other[0], one[1], other[1]))
    days = {row[0] for row in expected}
    assert len(expected) > 3
    rows = [tuple(r) for r in found.collect()]
    sampled = set(sorted({c["ts"].date() for c in seen})[::20])
    key = lambda row: row[:2]
    assert sorted((r for r in rows if r[0] in sampled), key=key) == sorted(expected, key=key) and days <= sampled


def test_nothing_is_restated_when_all_is_known_in_time(spark, base):
    t = Tables(spark, base)
    assert restate.restated_days(t.auction_command, t.command_arrival.limit(0), t.product, t.sales_customer).count() == 0
