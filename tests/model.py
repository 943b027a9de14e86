"""A plain sequential model of the auction rules, for checking the Spark fold.

It reads the tables with pandas, walks commands one at a time in
(ts, command_id) order and keeps every table in Python dicts, the way a
single database session would.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

INC = Decimal("0.05")
Q = Decimal("0.0001")


def rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def unique(items, key):
    seen = {}
    for r in items:
        seen.setdefault(r[key], r)
    return list(seen.values())


def eligible(base):
    out = {}
    for p in rows(base, "product"):
        if p["sell_end_date"] is None and p["discontinued_date"] is None and p["list_price"] > 0:
            out[p["product_id"]] = p
    return out


def default_expiry(c):
    e = c["expire_date"] or (c["ts"] + dt.timedelta(days=7))
    e = e + dt.timedelta(milliseconds=500)
    return e.replace(microsecond=0)


def default_price(c, product):
    if c["amount"] is not None:
        return c["amount"]
    share = Decimal("0.75") if product["make_flag"] is False else Decimal("0.5")
    return (share * product["list_price"]).quantize(Q, rounding=ROUND_HALF_UP)


def place_bids(base, close_at_cap=True):
    products = eligible(base)
    customers = {c["customer_id"] for c in rows(base, "sales_customer")}
    auctions = unique(rows(base, "auction"), "auction_id")
    current = {}
    for a in auctions:
        if a["auction_status"] == "Active":
            if a["product_id"] not in current or a["auction_id"] > current[a["product_id"]]["auction_id"]:
                current[a["product_id"]] = a
    high = {}
    for b in unique(rows(base, "bid"), "bid_id"):
        if b["bid_amount"] is not None:
            high[b["auction_id"]] = max(high.get(b["auction_id"], b["bid_amount"]), b["bid_amount"])
    cmds = unique([c for c in rows(base, "auction_command") if c["kind"] == "BID"], "command_id")
    cmds.sort(key=lambda c: (c["ts"], c["command_id"]))
    sold = set()
    out = {}
    for c in cmds:
        pid = c["product_id"]
        r = dict(command_id=c["command_id"], product_id=pid, customer_id=c["customer_id"], auction_id=None,
                 accepted=False, reason=None, error_code=None, stored_amount=None, status_after=None)
        out[c["command_id"]] = r
        if pid is None or pid not in products:
            r.update(reason="invalid_product", error_code=50011)
            continue
        cap = (products[pid]["list_price"] * Decimal("1.0")).quantize(Q)
        a = current.get(pid)
        if a is None:
            r.update(reason="no_active_auction", error_code=50003)
            continue
        r["auction_id"] = a["auction_id"]
        if a["auction_id"] in sold:
            r.update(reason="no_active_auction", error_code=50003)
            continue
        if a["expire_date"] is not None and a["expire_date"] <= c["ts"]:
            r.update(reason="expired", error_code=50004)
            continue
        cur = high.get(a["auction_id"], a["initial_bid_price"])
        min_next = cur + INC
        amount = min_next if c["amount"] is None else c["amount"]
        if amount < min_next:
            r.update(reason="too_low", error_code=50005)
            continue
        amount = min(amount, cap)
        if c["customer_id"] is None or c["customer_id"] not in customers:
            r.update(reason="invalid_customer")
            continue
        high[a["auction_id"]] = max(high.get(a["auction_id"], amount), amount)
        r.update(accepted=True, stored_amount=amount, status_after="Active")
        if close_at_cap and amount == cap:
            sold.add(a["auction_id"])
            r["status_after"] = "Sold"
    return out


def replay(base, close_at_cap=True, auto_close=False, increment=INC, limit=Decimal("1.0"), chosen=lambda c: True):
    """Returns (outcomes by command_id, auctions by auction_id, bids by bid_id) of the ``chosen`` commands."""
    products = eligible(base)
    customers = {c["customer_id"] for c in rows(base, "sales_customer")}
    cmds = [c for c in unique(rows(base, "auction_command"), "command_id") if chosen(c)]
    horizon = max((c["ts"] for c in cmds), default=None)
    cmds.sort(key=lambda c: (c["ts"], c["command_id"]))
    auctions, bids, active, out = {}, {}, {}, {}

    def winner(aid):
        best = None
        for b in bids.values():
            if b["auction_id"] == aid:
                if best is None or b["bid_amount"] > best["bid_amount"] or (
                        b["bid_amount"] == best["bid_amount"] and b["bid_id"] < best["bid_id"]):
                    best = b
        return best

    def close(a, at):
        w = winner(a["auction_id"])
        a["auction_status"] = "Sold" if w else "Expired"
        a["updated_date"] = at
        if w:
            a["winning_customer_id"] = w["customer_id"]
        del active[a["product_id"]]

    def sweep(until):
        for a in list(active.values()):
            if a["expire_date"] is not None and a["expire_date"] <= until:
                close(a, a["expire_date"])

    for c in cmds:
        if auto_close:
            sweep(c["ts"])
        pid, kind = c["product_id"], c["kind"]
        r = dict(command_id=c["command_id"], kind=kind, product_id=pid, auction_id=None, accepted=False,
                 reason=None, error_code=None, stored_amount=None, status_after=None)
        out[c["command_id"]] = r
        if kind not in ("LIST", "BID", "CANCEL", "CLOSE") or pid is None:
            r["reason"] = "invalid_command"
            continue
        a = active.get(pid)
        if kind == "LIST":
            if pid not in products:
                r["reason"] = "invalid_product"
            elif a is not None:
                r["reason"] = "already_active"
            else:
                a = dict(auction_id=c["command_id"], product_id=pid, initial_bid_price=default_price(c, products[pid]),
                         expire_date=default_expiry(c), auction_status="Active", listed_date=c["ts"],
                         updated_date=None, winning_customer_id=None)
                auctions[a["auction_id"]] = a
                active[pid] = a
                r.update(accepted=True, auction_id=a["auction_id"], status_after="Active")
        elif kind == "BID":
            if pid not in products:
                r.update(reason="invalid_product", error_code=50011)
                continue
            if a is None:
                r.update(reason="no_active_auction", error_code=50003)
                continue
            r["auction_id"] = a["auction_id"]
            if a["expire_date"] is not None and a["expire_date"] <= c["ts"]:
                r.update(reason="expired", error_code=50004)
                continue
            amounts = [b["bid_amount"] for b in bids.values() if b["auction_id"] == a["auction_id"]]
            cur = max(amounts) if amounts else a["initial_bid_price"]
            min_next = cur + increment
            amount = min_next if c["amount"] is None else c["amount"]
            if amount < min_next:
                r.update(reason="too_low", error_code=50005)
                continue
            cap = (products[pid]["list_price"] * limit).quantize(Q, rounding=ROUND_HALF_UP)
            amount = min(amount, cap)
            if c["customer_id"] is None or c["customer_id"] not in customers:
                r["reason"] = "invalid_customer"
                continue
            bids[c["command_id"]] = dict(bid_id=c["command_id"], auction_id=a["auction_id"],
                                         customer_id=c["customer_id"], bid_amount=amount, bid_date=c["ts"])
            r.update(accepted=True, stored_amount=amount, status_after="Active")
            if close_at_cap and amount == cap:
                a.update(auction_status="Sold", winning_customer_id=c["customer_id"], updated_date=c["ts"])
                del active[pid]
                r["status_after"] = "Sold"
        elif kind == "CANCEL":
            if a is None:
                r["reason"] = "no_active_auction"
            else:
                a.update(auction_status="Cancelled", updated_date=c["ts"])
                del active[pid]
                r.update(accepted=True, auction_id=a["auction_id"], status_after="Cancelled")
        else:
            if a is None:
                r["reason"] = "no_active_auction"
            elif a["expire_date"] is None or a["expire_date"] > c["ts"]:
                r.update(reason="not_expired", auction_id=a["auction_id"])
            else:
                close(a, c["ts"])
                r.update(accepted=True, auction_id=a["auction_id"], status_after=a["auction_status"])
    if auto_close:
        sweep(horizon)
    return out, auctions, bids
