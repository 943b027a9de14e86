"""Stream jobs over a table folder, run to the end of what the folder holds.

Each job runs its stream in a new folder under the session's checkpoint
folder (shared storage on a cluster), so its checkpoint and sinks survive
executor loss, then returns the final table read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.lineage import run_folder
from agora.functions.money import lit_money
from agora.operators import replay as RP
from agora.operators.auction import BidRules, bid_caps
from agora.schemas import AUCTION, AUCTION_COMMAND, MONEY, ORDER_HEADER
from agora.sources import Tables
from agora.streaming import auctions as SA
from agora.streaming import ingest as SI
from agora.streaming import late as SL


def _auction_stream(spark: SparkSession, base_dir: str, name: str, auto_close: bool = False) -> str:
    t = Tables(spark, base_dir)
    out_dir = run_folder(spark, name)
    SA.run_auction_stream(spark, base_dir, t.product, t.sales_customer, out_dir, auto_close=auto_close)
    return out_dir


def stream_auctions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of the command log applied as a stream, in event-time order per product."""
    return RP.outcomes(SA.read_stream_table(spark, _auction_stream(spark, base_dir, "stream-auctions"), "judged"))


def stream_auction_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final auction table of the stream with auctions closing at expiry."""
    out_dir = _auction_stream(spark, base_dir, "stream-auction-close", auto_close=True)
    return SA.read_stream_table(spark, out_dir, "auction").select(*AUCTION.fieldNames())


def quotes(open_auctions: DataFrame, products: DataFrame, rules: BidRules = BidRules()) -> DataFrame:
    """Current price, minimum next bid and cap of open auctions with their highest bid (``high``)."""
    caps = bid_caps(products, rules).select("product_id", "cap")
    current = F.coalesce(F.col("high"), F.col("initial_bid_price"))
    return open_auctions.join(caps, "product_id", "left").select(
        "product_id",
        "auction_id",
        current.cast(MONEY).alias("current_price"),
        (current + lit_money(rules.increment)).cast(MONEY).alias("min_next_bid"),
        "cap",
    )


def stream_bid_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes of every auction still open after the command stream, from the table that the stream keeps."""
    out_dir = _auction_stream(spark, base_dir, "stream-bid-quotes")
    return quotes(SA.open_auctions(spark, out_dir), Tables(spark, base_dir).product)


def stream_outbid_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """A notice for each bid that another customer's bid beat, and what the beaten customer must offer now."""
    return SA.read_stream_table(spark, _auction_stream(spark, base_dir, "stream-outbid-notices"), "notice")


def stream_late_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commands that a stream with a watermark delay of one day drops as late, with their lateness."""
    arrivals = Tables(spark, base_dir).command_arrival
    return spark.read.parquet(SL.run_late_commands(spark, base_dir, arrivals, run_folder(spark, "stream-late-commands")))


def stream_ingest_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean command table written by the streaming ingest."""
    paths = SI.run_command_ingest(spark, base_dir, run_folder(spark, "stream-ingest-commands"))
    return SI.read_batches(spark, paths["clean"], AUCTION_COMMAND)


def stream_order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated order table written by the streaming ingest."""
    t = Tables(spark, base_dir)
    paths = SI.run_order_ingest(spark, base_dir, t.sales_customer, t.address, run_folder(spark, "stream-order-ingest"))
    return SI.read_batches(spark, paths["clean"], ORDER_HEADER)


def stream_city_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running ship-to online and reseller sales per city after the order stream."""
    target = SI.run_city_sales(spark, base_dir, Tables(spark, base_dir), run_folder(spark, "stream-city-sales"))
    return spark.read.parquet(target)
