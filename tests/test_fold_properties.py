"""Generated command logs: the Spark replay equals the sequential model.

The logs are made up for the test: a few products (one not eligible), a
few customers, and commands with the odd rows real logs carry (other-case
kinds, missing products and customers, null and negative offers, exact
redelivered copies, arrival out of time order).
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from agora import schemas
from agora.plans import auction, bidding
from agora.functions.time import utc
from test_fold_model import AUCTION_COLS, OUT_COLS, as_set, check, spark_set

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PRODUCTS = [
    dict(product_id=1, name="a", product_number="A", make_flag=False, list_price=Decimal("40.0000"),
         sell_end_date=None, discontinued_date=None),
    dict(product_id=2, name="b", product_number="B", make_flag=None, list_price=Decimal("10.0001"),
         sell_end_date=None, discontinued_date=None),
    dict(product_id=3, name="c", product_number="C", make_flag=True, list_price=Decimal("5.0000"),
         sell_end_date=START, discontinued_date=None),
]
CUSTOMERS = [dict(customer_id=c, person_id=None, store_id=None, territory_id=None, account_number=f"AW{c}")
             for c in (1, 2, 3)]

kinds = st.sampled_from(["LIST", "BID", "BID", "BID", "BID", "CANCEL", "CLOSE", "bid", " LIST", None])
amounts = st.one_of(st.none(), st.decimals(min_value=-1, max_value=60, places=2))


@st.composite
def command_logs(draw):
    n = draw(st.integers(min_value=1, max_value=40))
    rows = []
    for i in range(n):
        kind = draw(kinds)
        rows.append(dict(
            command_id=1000 + i,
            ts=START + dt.timedelta(hours=draw(st.integers(min_value=0, max_value=24 * 12))),
            kind=kind,
            product_id=draw(st.sampled_from([1, 1, 2, 3, 9, None])),
            customer_id=draw(st.sampled_from([1, 2, 3, -1, None])) if kind == "BID" else None,
            amount=None if kind == "LIST" and draw(st.booleans()) else draw(amounts),
            expire_date=(START + dt.timedelta(hours=draw(st.integers(min_value=0, max_value=24 * 14))))
            if kind == "LIST" and draw(st.booleans()) else None,
        ))
    copies = draw(st.lists(st.sampled_from(rows), max_size=4))
    rows = rows + copies
    order = draw(st.permutations(range(len(rows))))
    return [rows[i] for i in order]


def write_tables(rows) -> str:
    folder = tempfile.mkdtemp(prefix="agora-generated-")
    for name, data in (("product", PRODUCTS), ("sales_customer", CUSTOMERS), ("auction_command", rows)):
        schema = pa.schema([(f.name, _arrow(f.dataType)) for f in schemas.TABLES[name].fields])
        pq.write_table(pa.Table.from_pylist(data, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def _arrow(dtype):
    name = dtype.typeName()
    return {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
            "timestamp": pa.timestamp("us", tz="UTC")}.get(name) or pa.decimal128(19, 4)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=command_logs(), close_at_cap=st.booleans())
def test_replay_matches_model(spark, rows, close_at_cap):
    folder = write_tables(rows)
    job = bidding.replay_commands if close_at_cap else bidding.replay_open_cap
    out, _, _ = model.replay(folder, close_at_cap)
    check(spark_set(job(spark, folder), OUT_COLS), as_set(out.values(), OUT_COLS))


@SETTINGS
@given(rows=command_logs())
def test_auto_close_matches_model_and_sweep_is_idempotent(spark, rows):
    folder = write_tables(rows)
    _, auctions, _ = model.replay(folder, auto_close=True)
    check(spark_set(bidding.replay_auto_close(spark, folder), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))
    final = bidding.replay_final_auctions(spark, folder)
    bids = bidding.replay_final_bids(spark, folder)
    once = auction.A.close_expired(final, bids, utc("2025-02-01 00:00:00"))
    twice = auction.A.close_expired(once, bids, utc("2025-02-01 00:00:00"))
    assert spark_set(once, AUCTION_COLS) == spark_set(twice, AUCTION_COLS)


@st.composite
def snapshots(draw):
    """Made-up auction and bid snapshots with the faults real snapshots carry."""
    auctions = []
    for i in range(draw(st.integers(min_value=0, max_value=6))):
        auctions.append(dict(
            auction_id=10 + i,
            product_id=draw(st.sampled_from([1, 1, 2, 3, 9])),
            initial_bid_price=draw(st.decimals(min_value=0, max_value=50, places=2)),
            expire_date=None if draw(st.booleans()) else START + dt.timedelta(hours=draw(st.integers(0, 24 * 12))),
            auction_status=draw(st.sampled_from(["Active", "Active", "active", "Sold", "Open"])),
            listed_date=START - dt.timedelta(days=1),
            updated_date=None,
            winning_customer_id=None,
        ))
    bids = []
    for i in range(draw(st.integers(min_value=0, max_value=8))):
        bids.append(dict(
            bid_id=500 + i,
            auction_id=draw(st.sampled_from([a["auction_id"] for a in auctions] or [99])),
            customer_id=draw(st.sampled_from([1, 2, -1])),
            bid_amount=draw(st.one_of(st.none(), st.decimals(min_value=0, max_value=45, places=2))),
            bid_date=START - dt.timedelta(hours=1),
        ))
    return auctions, bids


@SETTINGS
@given(rows=command_logs(), snapshot=snapshots(), close_at_cap=st.booleans())
def test_place_bids_matches_model(spark, rows, snapshot, close_at_cap):
    from test_fold_model import BID_COLS

    folder = write_tables(rows)
    auctions, bids = snapshot
    for name, data in (("auction", auctions), ("bid", bids)):
        schema = pa.schema([(f.name, _arrow(f.dataType)) for f in schemas.TABLES[name].fields])
        pq.write_table(pa.Table.from_pylist(data, schema=schema), os.path.join(folder, f"{name}.parquet"))
    job = bidding.place_bids if close_at_cap else bidding.place_bids_open_cap
    expected = as_set(model.place_bids(folder, close_at_cap).values(), BID_COLS)
    check(spark_set(job(spark, folder), BID_COLS), expected)
