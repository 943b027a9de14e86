"""Stored bids of sold auctions, judged again by the bid rules.

A bid must beat the highest *accepted* bid, which depends on all decisions
before it. Most decisions need no replay, though. Of the bids that nothing
else speaks against, one that is the increment above all earlier ones is
accepted, and one that is not above them is refused, whatever happened to
those. Only bids that raise the highest amount by less than the increment
are walked in order, from the last certain decision on. So a busy auction
is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.money import lit_money
from agora.functions.shipping import ship_task_code
from agora.operators.auction import SOLD, BidRules, bid_caps, unique_auctions, unique_bids
from agora.operators.audit import earlier_high_bids
from agora.schemas import MONEY


def _accepted_small_raises(raises: DataFrame, rules: BidRules) -> DataFrame:
    """``bid_id`` of the accepted ones among bids (auction_id, price, bid_id, bid_amount).

    ``price`` is the one in force after the last certain decision; it names the stretch to walk.
    """
    increment = rules.increment

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch = high = None
        for batch in batches:
            accepted = []
            for auction, price, bid, amount in zip(*(column.to_pylist() for column in batch.columns)):
                if (auction, price) != stretch:
                    stretch, high = (auction, price), price
                if amount >= high + increment:
                    high = amount
                    accepted.append(bid)
            yield pa.RecordBatch.from_arrays([pa.array(accepted, pa.int64())], ["bid_id"])

    ship_task_code("agora.operators.recheck")
    # Amounts rise within a stretch, so their order is that of the bids.
    rows = raises.select("auction_id", "price", "bid_id", "bid_amount").repartition("auction_id", "price")
    return rows.sortWithinPartitions("auction_id", "price", "bid_amount").mapInArrow(walk, "bid_id bigint")


def judged_bids(
    auctions: DataFrame, bids: DataFrame, products: DataFrame, customers: DataFrame, rules: BidRules = BidRules()
) -> DataFrame:
    """Every stored bid of a sold auction with ``reason``, null if accepted, and ``price``, what an accepted one pays.

    Bids count once and are judged by (bid_date, bid_id). An amount above the
    cap pays the cap and ends the auction; products that may not be auctioned
    have no cap. An auction without an initial price takes any first amount.
    """
    sold = unique_auctions(auctions).filter(F.col("auction_status") == SOLD)
    terms = sold.join(bid_caps(products, rules).select("product_id", "cap"), "product_id", "left").select(
        "auction_id", "initial_bid_price", "expire_date", "cap")
    known = customers.select("customer_id", F.lit(True).alias("_known")).distinct()
    in_time = F.col("expire_date").isNull() | (F.col("expire_date") > F.col("bid_date"))
    increment = lit_money(rules.increment)

    rows = unique_bids(bids).join(terms, "auction_id").join(known, "customer_id", "left")
    rows = rows.withColumn("_fit", F.when(in_time & F.col("_known"), F.col("bid_amount")))
    rows = earlier_high_bids(rows, "_fit", "_before").withColumn("_before", F.greatest("_before", "initial_bid_price"))
    certain = F.col("_before").isNull() | (F.col("_fit") >= F.col("_before") + increment)
    rows = rows.withColumn("_certain", F.when(certain, F.col("_fit")))

    small = F.col("_certain").isNull() & (F.col("_fit") > F.col("_before"))
    rising = rows.filter(F.col("_certain").isNotNull() | small)
    unclear = rising.join(rising.filter(small).select("auction_id").distinct(), "auction_id", "left_semi")
    raises = earlier_high_bids(unclear, "_certain", "_last").filter(small).withColumn(
        "price", F.coalesce("_last", "initial_bid_price"))
    walked = _accepted_small_raises(raises, rules).withColumn("_walked", F.lit(True))
    rows = rows.join(walked, "bid_id", "left").withColumn(
        "_accepted", F.when(F.col("_certain").isNotNull() | F.col("_walked"), F.col("_fit")))

    at = F.struct("bid_date", "bid_id")
    ends = rows.filter("_accepted >= cap").groupBy("auction_id").agg(F.min(at).alias("_end"))
    rows = earlier_high_bids(rows, "_accepted", "_high").join(ends, "auction_id", "left")
    reason = (
        F.when(at > F.col("_end"), "no_active_auction")
        .when(~in_time, "expired")
        .when(F.col("bid_amount").isNull(), "missing_amount")
        .when(F.col("bid_amount") < F.coalesce("_high", "initial_bid_price") + increment, "too_low")
        .when(F.col("_known").isNull(), "invalid_customer")
    )
    return rows.select(
        "bid_id", "auction_id", "customer_id", "bid_amount", "bid_date", reason.alias("reason"),
        F.when(reason.isNull(), F.least("bid_amount", "cap")).cast(MONEY).alias("price"))


def refused_bids(judged: DataFrame) -> DataFrame:
    """The refused bids of ``judged_bids`` with their reason."""
    return judged.filter("reason IS NOT NULL").drop("price")


def recheck_sold_auctions(auctions: DataFrame, judged: DataFrame) -> DataFrame:
    """Sold auctions that are due to another customer, or at another price, than stored.

    The last accepted bid of ``judged`` wins. An auction without accepted bids is due to nobody.
    """
    last = F.max(F.when(F.col("reason").isNull(), F.struct("bid_date", "bid_id", "customer_id", "price")))
    outcomes = judged.groupBy("auction_id").agg(
        last.alias("last"), F.max("bid_amount").alias("stored_price"), F.count("reason").alias("refused_bids"))
    sold = unique_auctions(auctions).filter(F.col("auction_status") == SOLD)
    rows = sold.join(outcomes, "auction_id", "left").select(
        "auction_id", "product_id", "winning_customer_id", F.col("last.customer_id").alias("due_customer_id"),
        "stored_price", F.col("last.price").alias("due_price"), F.coalesce("refused_bids", F.lit(0)).alias("refused_bids"))
    same = F.col("due_customer_id").eqNullSafe(F.col("winning_customer_id")) & F.col("due_price").eqNullSafe(F.col("stored_price"))
    return rows.filter(~same)
