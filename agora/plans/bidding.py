"""Bid batches and command-log replays over a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.lineage import materialize
from agora.functions.money import from_units
from agora.functions.time import utc, utc_day
from agora.operators import replay as RP
from agora.operators import recheck, restate, rules
from agora.operators.auction import SOLD, unique_auctions
from agora.schemas import AUCTION
from agora.sources import Tables
from agora.sources.sinks import current_version, new_version, publish, write_table


def _place(spark: SparkSession, base_dir: str, close_at_cap: bool) -> DataFrame:
    t = Tables(spark, base_dir)
    return RP.place_bids(t.auction_command, t.auction, t.bid, t.product, t.sales_customer,
                         close_at_cap=close_at_cap)


def place_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log's BID commands judged against the auction snapshot; a bid at the cap sells."""
    return RP.outcomes(_place(spark, base_dir, True), RP.BID_OUTCOME_COLUMNS)


def place_bids_open_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """As place_bids, but auctions stay Active at the cap and keep taking capped bids."""
    return RP.outcomes(_place(spark, base_dir, False), RP.BID_OUTCOME_COLUMNS)


def place_bids_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The auction table after the bid batch: auctions sold at the cap updated by id."""
    t = Tables(spark, base_dir)
    # A batch of bids lists no auction, so its outcomes are needed, and worked out, only once.
    return RP.with_changes(unique_auctions(t.auction), _place(spark, base_dir, True))


def bid_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bids of the batch were accepted below or at the cap, or refused per reason."""
    # A bid sells its auction exactly when it is stored at the cap, so the caps needn't be looked up again.
    label = (
        F.when(F.col("accepted") & (F.col("status_after") == SOLD), F.lit("accepted_at_cap"))
        .when(F.col("accepted"), F.lit("accepted_below_cap"))
        .otherwise(F.col("reason"))
    )
    return place_bids(spark, base_dir).groupBy(label.alias("outcome")).agg(F.count(F.lit(1)).alias("commands"))


def run_place_bids(spark: SparkSession, base_dir: str, out_dir: str, close_at_cap: bool = True) -> dict[str, str]:
    """Judge the batch once and publish its outcome log, the grown bid table and the merged auctions.

    The three tables are written under a new version folder and published
    together (``sinks.publish``), so readers see the batch's bids and
    auctions at the same moment or not at all.
    """
    t = Tables(spark, base_dir)
    judged = materialize(_place(spark, base_dir, close_at_cap))
    version = new_version()
    folder = os.path.join(out_dir, version)
    paths = {
        "outcomes": write_table(RP.outcomes(judged, RP.BID_OUTCOME_COLUMNS), os.path.join(folder, "outcome")),
        "bid": write_table(t.bid.unionByName(RP.accepted_bids(judged)), os.path.join(folder, "bid")),
        "auction": write_table(RP.merge_auctions(t.auction, judged), os.path.join(folder, "auction")),
    }
    publish(spark, out_dir, version)
    return paths


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Table ``name`` ('outcome', 'bid' or 'auction') of the last published bid batch."""
    version = current_version(spark, out_dir)
    if version is None:
        raise FileNotFoundError(f"no published batch in {out_dir}")
    return spark.read.parquet(os.path.join(out_dir, version, name))


def _replay(spark: SparkSession, base_dir: str, close_at_cap: bool = True, auto_close: bool = False) -> DataFrame:
    t = Tables(spark, base_dir)
    return RP.replay_commands(t.auction_command, t.product, t.sales_customer,
                              close_at_cap=close_at_cap, auto_close=auto_close)


def replay_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outcome of every command of the log, replayed from empty tables."""
    return RP.outcomes(_replay(spark, base_dir))


def replay_open_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replay under the rules where an auction at the cap stays Active."""
    return RP.outcomes(_replay(spark, base_dir, close_at_cap=False))


def replay_auto_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final auction table of a replay where auctions close by themselves at expiry."""
    judged = materialize(_replay(spark, base_dir, auto_close=True))
    return RP.merge_auctions(None, judged).select(*AUCTION.fieldNames())


def replay_final_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final auction table of the plain replay."""
    judged = materialize(_replay(spark, base_dir))
    return RP.merge_auctions(None, judged)


def replay_final_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final bid table of the plain replay: one row per accepted BID, bid_id = command_id."""
    return RP.accepted_bids(_replay(spark, base_dir))


def auction_snapshot_as_of(spark: SparkSession, base_dir: str, day: str = "2025-03-31") -> DataFrame:
    """The auction table as it stood at the end of a UTC day, from the commands up to then."""
    t = Tables(spark, base_dir)
    earlier = t.auction_command.filter(F.col("ts") < utc(f"{day} 00:00:00") + F.expr("INTERVAL 24 HOURS"))
    return RP.merge_auctions(None, materialize(RP.replay_commands(earlier, t.product, t.sales_customer)))


def compare_bid_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and refused bids, sold auctions and their amount under every candidate set of bid rules."""
    t = Tables(spark, base_dir)
    return rules.compare_bid_rules(t.auction_command, t.product, t.sales_customer, t.bid_rule)


def restate_auction_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auctions whose result at the end of a day changed once later known commands were applied."""
    t = Tables(spark, base_dir)
    return restate.restated_days(t.auction_command, t.command_arrival, t.product, t.sales_customer)


def _rejudged(t: Tables) -> DataFrame:
    return recheck.judged_bids(t.auction, t.bid, t.product, t.sales_customer)


def recheck_sold_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold auctions that, by the bid rules, are due to another customer or at another price than stored."""
    t = Tables(spark, base_dir)
    return recheck.recheck_sold_auctions(t.auction, _rejudged(t))


def write_recheck(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Judge the bids of sold auctions once; write the auctions to correct and the refused bids with their reason."""
    t = Tables(spark, base_dir)
    judged = materialize(_rejudged(t), "judged-bids")
    return {
        "auction": write_table(recheck.recheck_sold_auctions(t.auction, judged), os.path.join(out_dir, "auction")),
        "refused_bid": write_table(recheck.refused_bids(judged), os.path.join(out_dir, "refused_bid")),
    }


def customer_bid_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bidding customer over the replay: BID commands, accepted bids, refusals by reason,
    accepted amount and auctions won.

    Customers are the non-null customer ids of BID commands (known or not);
    ``auctions_won`` counts the Sold auctions of the final table they won.
    """
    judged = materialize(_replay(spark, base_dir))
    bids = judged.filter((F.col("kind") == "BID") & F.col("command_id").isNotNull() & F.col("customer_id").isNotNull())
    reasons = ["too_low", "expired", "no_active_auction", "invalid_product", "invalid_customer", "invalid_command"]
    activity = bids.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bid_commands"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted_bids"),
        *[F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in reasons],
        from_units(F.sum(F.when(F.col("accepted"), F.col("stored")))).alias("accepted_amount"),
    )
    won = (
        RP.merge_auctions(None, judged)
        .filter((F.col("auction_status") == "Sold") & F.col("winning_customer_id").isNotNull())
        .groupBy(F.col("winning_customer_id").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("auctions_won"))
    )
    return activity.join(won, "customer_id", "left").select(
        "customer_id",
        "bid_commands",
        "accepted_bids",
        *reasons,
        "accepted_amount",
        F.coalesce(F.col("auctions_won"), F.lit(0)).cast("bigint").alias("auctions_won"),
    )


def daily_auction_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of the replay: listings, bids accepted and refused, accepted amount,
    and auctions sold, expired and cancelled that day.

    One row per day with at least one command; a single aggregation over
    the outcome log (partial per map task, so busy days cost no more).
    """
    judged = _replay(spark, base_dir).filter(F.col("command_id").isNotNull())
    accepted = F.col("accepted")
    kind = F.col("kind")

    def count_if(condition):
        return F.count(F.when(condition, F.lit(1)))

    return (
        judged.groupBy(utc_day(F.timestamp_micros("ts_us")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("commands"),
            count_if((kind == "LIST") & accepted).alias("listings"),
            count_if((kind == "BID") & accepted).alias("bids_accepted"),
            count_if((kind == "BID") & ~accepted).alias("bids_refused"),
            from_units(F.sum(F.when((kind == "BID") & accepted, F.col("stored")))).alias("accepted_amount"),
            count_if(accepted & (F.col("status_after") == "Sold")).alias("sold"),
            count_if(accepted & (F.col("status_after") == "Expired")).alias("expired"),
            count_if(accepted & (F.col("status_after") == "Cancelled")).alias("cancelled"),
        )
    )


def run_replay(spark: SparkSession, base_dir: str, out_dir: str, close_at_cap: bool = True,
               auto_close: bool = False) -> dict[str, str]:
    """Replay the log once and write the outcome log and final auction and bid tables.

    The job is deterministic, so a rerun after a stop rewrites the same
    tables; no command is applied twice.
    """
    judged = materialize(_replay(spark, base_dir, close_at_cap, auto_close))
    return {
        "outcomes": write_table(RP.outcomes(judged), os.path.join(out_dir, "outcome")),
        "auction": write_table(RP.merge_auctions(None, judged), os.path.join(out_dir, "auction")),
        "bid": write_table(RP.accepted_bids(judged), os.path.join(out_dir, "bid")),
    }
