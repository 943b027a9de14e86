"""Streams equal their batch jobs: several micro-batches, late file order and a restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import model
from agora.operators import ingest as I
from agora.operators import replay as RP
from agora.plans import quality, streams
from agora.plans.reference_sql import reference_sql
from agora.schemas import AUCTION_COMMAND, PRODUCT, SALES_CUSTOMER
from agora.sources import Tables
from agora.streaming import auctions as SA
from agora.streaming import ingest as SI
from agora.streaming import late as SL
from compare import assert_same, duck, duck_rows, rows_of
from test_fold_model import AUCTION_COLS, OUT_COLS, as_set, check, spark_set


def split_table(base: str, name: str, parts: int) -> str:
    """A folder holding ``name`` of ``base`` cut into ``parts`` files, rows in file order."""
    folder = tempfile.mkdtemp(prefix="agora-stream-src-")
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_auction_stream_in_batches_with_restart(spark, base):
    source = split_table(base, "auction_command", 4)
    t = Tables(spark, base)
    out = tempfile.mkdtemp(prefix="agora-stream-out-")
    # stop before the end of input: commands still wait for the watermark
    first = SA.run_auction_stream(spark, source, t.product, t.sales_customer, out, finish=False,
                                  max_files_per_trigger=1)
    partial = SA.read_stream_table(spark, out, "judged").filter("command_id is not null").count()
    # restart from the checkpoint and finish
    second = SA.run_auction_stream(spark, source, t.product, t.sales_customer, out, max_files_per_trigger=1)
    assert first["late_rows"] == 0 and second["late_rows"] == 0
    result = RP.outcomes(SA.read_stream_table(spark, out, "judged"))
    out_rows, auctions, bids = model.replay(base)
    assert partial < len(out_rows)
    check(spark_set(result, OUT_COLS), as_set(out_rows.values(), OUT_COLS))
    check(spark_set(SA.read_stream_table(spark, out, "auction"), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))
    check(spark_set(SA.read_stream_table(spark, out, "bid"), BID_COLS), as_set(bids.values(), BID_COLS))
    check(spark_set(SA.read_stream_table(spark, out, "notice"), NOTICE_COLS), as_set(notices(out_rows, bids, base), NOTICE_COLS))
    still = [a for a in auctions.values() if a["auction_status"] == "Active"]
    check(spark_set(SA.open_auctions(spark, out), AUCTION_COLS), as_set(still, AUCTION_COLS))


BID_COLS = ["bid_id", "auction_id", "customer_id", "bid_amount", "bid_date"]
NOTICE_COLS = ["command_id", "ts", "auction_id", "product_id", "outbid_customer_id", "outbid_amount", "new_amount", "min_next_bid"]


def notices(outcomes, bids, base):
    """What each accepted bid tells the customer with the best bid before it."""
    best, found = {}, []
    for bid in sorted(bids.values(), key=lambda b: (b["bid_date"], b["bid_id"])):
        out, last = outcomes[bid["bid_id"]], best.get(bid["auction_id"])
        if last and last["customer_id"] != bid["customer_id"]:
            found.append(dict(
                command_id=bid["bid_id"], ts=bid["bid_date"], auction_id=bid["auction_id"], product_id=out["product_id"],
                outbid_customer_id=last["customer_id"], outbid_amount=last["bid_amount"], new_amount=bid["bid_amount"],
                min_next_bid=None if out["status_after"] == "Sold" else bid["bid_amount"] + model.INC))
        if not last or bid["bid_amount"] > last["bid_amount"]:
            best[bid["auction_id"]] = bid
    return found


def test_late_rows_count_once(spark, base):
    """A second file holds commands from months before the watermark."""
    table = pq.read_table(os.path.join(base, "auction_command.parquet")).sort_by([("ts", "ascending")])
    source, out = tempfile.mkdtemp(prefix="agora-late-"), tempfile.mkdtemp(prefix="agora-stream-out-")
    t = Tables(spark, base)
    pq.write_table(table.slice(30), os.path.join(source, "auction_command-0.parquet"))
    assert SA.run_auction_stream(spark, source, t.product, t.sales_customer, out)["late_rows"] == 0
    pq.write_table(table.slice(0, 30), os.path.join(source, "auction_command-1.parquet"))
    assert SA.run_auction_stream(spark, source, t.product, t.sales_customer, out, finish=False)["late_rows"] == 30


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_commands_in_batches_with_restart(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck_rows(duck(base), reference_sql("stream_late_commands"))
    source, out = split_table(base, "auction_command", 3), tempfile.mkdtemp(prefix="agora-late-")
    held = os.path.join(source, "auction_command-001.parquet")
    table = pq.read_table(held)
    os.rename(held, held + ".later")
    arrivals = Tables(spark, base).command_arrival
    SL.run_late_commands(spark, source, arrivals, out)
    pq.write_table(table, os.path.join(source, "auction_command-009.parquet"))
    found = spark.read.parquet(SL.run_late_commands(spark, source, arrivals, out, max_files_per_trigger=1))
    assert_same(rows_of(found), expected)
    assert_same(rows_of(spark.read.parquet(SL.run_late_commands(spark, source, arrivals, out))), expected)
    assert len(expected) > 0


def test_auction_close_stream(spark, base):
    _, auctions, _ = model.replay(base, auto_close=True)
    check(spark_set(streams.stream_auction_close(spark, base), AUCTION_COLS), as_set(auctions.values(), AUCTION_COLS))


def test_bid_quotes_stream(spark, base):
    _, auctions, bids = model.replay(base)
    expected = []
    for a in auctions.values():
        if a["auction_status"] == "Active":
            amounts = [b["bid_amount"] for b in bids.values() if b["auction_id"] == a["auction_id"]]
            price = max(amounts, default=a["initial_bid_price"])
            expected.append(dict(product_id=a["product_id"], auction_id=a["auction_id"], current_price=price,
                                 min_next_bid=price + model.INC, cap=model.eligible(base)[a["product_id"]]["list_price"]))
    columns = ["product_id", "auction_id", "current_price", "min_next_bid", "cap"]
    check(spark_set(streams.stream_bid_quotes(spark, base), columns), as_set(expected, columns))


def test_command_ingest_stream_in_batches(spark, base):
    source = split_table(base, "auction_command", 3)
    out = tempfile.mkdtemp(prefix="agora-ingest-")
    paths = SI.run_command_ingest(spark, source, out, max_files_per_trigger=1)
    # a second run over the same folder adds nothing
    SI.run_command_ingest(spark, source, out)
    clean = SI.read_batches(spark, paths["clean"], Tables(spark, base).auction_command.schema)
    assert rows_of(clean) == rows_of(quality.ingest_commands(spark, base))


def test_command_ingest_keeps_rows_that_arrive_late(spark, base):
    """The newest commands arrive first, months before older ones in a second file."""
    table = pq.read_table(os.path.join(base, "auction_command.parquet")).sort_by([("ts", "descending")])
    source, out = tempfile.mkdtemp(prefix="agora-late-"), tempfile.mkdtemp(prefix="agora-ingest-")
    half = table.num_rows // 2
    for number, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, os.path.join(source, f"auction_command-{number}.parquet"))
        paths = SI.run_command_ingest(spark, source, out)
    clean = SI.read_batches(spark, paths["clean"], Tables(spark, base).auction_command.schema)
    assert rows_of(clean) == rows_of(quality.ingest_commands(spark, base))


def test_ingest_drops_copies_of_earlier_batches(spark):
    """Copies come again in later batches, and a batch cut off by a failure runs twice."""
    day, later = dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 2, 1, 0, 1)

    def commands(*rows):
        return spark.createDataFrame([(number, ts, kind, 1, None, None, None) for number, ts, kind in rows], AUCTION_COMMAND)

    clean, odd = (os.path.join(tempfile.mkdtemp(prefix="agora-ingest-"), name) for name in ("clean", "odd"))
    write = SI._writer(I.ingest_commands, "command_id", "ts", clean, odd)
    first = commands((1, day, "LIST"), (2, day, "list "), (1, day, "LIST"), (3, later, "BID"))
    write(first, 0)
    write(first, 0)
    write(commands((3, later, "BID"), (2, day, "list "), (4, day, "BID")), 1)
    write(commands((1, day, "LIST"), (2, day, "list ")), 2)
    write(commands(), 3)
    assert sorted(r.command_id for r in SI.read_batches(spark, clean, AUCTION_COMMAND).collect()) == [1, 3, 4]
    assert [r.command_id for r in SI.read_batches(spark, odd, AUCTION_COMMAND).collect()] == [2]


def test_order_ingest_stream_in_batches(spark, base):
    source = split_table(base, "order_header", 3)
    t = Tables(spark, base)
    out = tempfile.mkdtemp(prefix="agora-orders-")
    paths = SI.run_order_ingest(spark, source, t.sales_customer, t.address, out, max_files_per_trigger=1)
    clean = SI.read_batches(spark, paths["clean"], t.order_header.schema)
    assert rows_of(clean) == rows_of(quality.ingest_orders(spark, base))


def test_city_sales_stream(spark, base):
    expected = duck_rows(duck(base), reference_sql("stream_city_sales"))
    assert_same(rows_of(streams.stream_city_sales(spark, base)), expected)


def test_auction_stream_on_odd_tables(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out_rows, _, _ = model.replay(odd)
    check(spark_set(streams.stream_auctions(spark, odd), OUT_COLS), as_set(out_rows.values(), OUT_COLS))


def auction_source(spark, *batches) -> tuple[str, DataFrame, DataFrame]:
    """A folder with a file of commands for each batch, one product of price 100, and customers 1 and 2."""
    folder = tempfile.mkdtemp(prefix="agora-stream-src-")
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, AUCTION_COMMAND).toArrow()
        pq.write_table(frame, os.path.join(folder, f"auction_command-{number}.parquet"))
    product = {"product_id": 1, "name": "a", "product_number": "a", "list_price": Decimal(100), "make_flag": True}
    customers = [{"customer_id": number, "account_number": str(number)} for number in (1, 2)]

    def table(rows, schema):
        return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)

    return folder, table([product], PRODUCT), table(customers, SALES_CUSTOMER)


def test_auctions_close_by_the_last_command_and_not_later(spark):
    """The auction expires half a millisecond after the last command, so it stays open as in the replay."""
    noon = dt.datetime(2025, 1, 2, 12)
    source, products, customers = auction_source(spark, [
        (1, noon - dt.timedelta(hours=1), "LIST", 1, None, Decimal(10), noon),
        (2, noon - dt.timedelta(microseconds=500), "BID", 1, 1, None, None),
    ])
    out = tempfile.mkdtemp(prefix="agora-stream-out-")
    SA.run_auction_stream(spark, source, products, customers, out, auto_close=True)
    assert [row.auction_status for row in SA.read_stream_table(spark, out, "auction").collect()] == ["Active"]
    assert not os.path.exists(os.path.join(out, "_checkpoint", "state"))


@pytest.fixture(scope="module")
def unfinished(spark):
    """A stream stopped after two files, ten days apart; the second repeats its own bid."""
    start = dt.datetime(2025, 1, 1)
    late = start + dt.timedelta(days=10)
    bid = (4, late, "BID", 1, 1, Decimal(30), None)
    source, products, customers = auction_source(spark, [
        (1, start, "LIST", 1, None, Decimal(10), late + dt.timedelta(days=9)),
        (2, start + dt.timedelta(hours=1), "BID", 1, 1, Decimal(20), None),
        (3, start + dt.timedelta(hours=2), "BID", 1, 2, Decimal(25), None),
    ], [bid, bid])
    out = tempfile.mkdtemp(prefix="agora-stream-out-")
    SA.run_auction_stream(spark, source, products, customers, out, finish=False, max_files_per_trigger=1)
    return out


def test_only_commands_ahead_of_the_watermark_wait(spark, unfinished):
    waiting = spark.read.parquet(os.path.join(unfinished, "waiting", "batch_id=000000001"))
    progress = spark.read.parquet(os.path.join(unfinished, "progress", "batch_id=000000001")).first()
    ahead = waiting.filter(f"unix_micros(ts) > {progress.watermark_us}")
    assert {row.command_id for row in ahead.collect()} == {4}
    assert sorted(row.command_id for row in SA.read_stream_table(spark, unfinished, "judged").collect()) == [1, 2, 3]


def test_open_auctions_carry_their_highest_bid(spark, unfinished):
    assert [(row.auction_id, row.high) for row in SA.open_auctions(spark, unfinished).collect()] == [(1, Decimal(25))]
    assert not os.path.exists(os.path.join(unfinished, "_checkpoint", "state"))


def test_notices_name_the_customer_outbid(spark, unfinished):
    found = SA.read_stream_table(spark, unfinished, "notice").collect()
    assert [(row.command_id, row.outbid_customer_id, row.outbid_amount) for row in found] == [(3, 1, Decimal(20))]
    assert not os.path.exists(os.path.join(unfinished, "_checkpoint", "state"))
