"""Product auctions as DataFrame transformations.

An auction row is mutable in a database; here each change is a function
from one snapshot to the next. The auction table's rows may repeat exactly
(same ``auction_id``), so every operator first keeps one row per id.

Status values compare exactly: only ``'Active'`` is active (``'active'``
and ``'Open'`` are not). A product's *current* auction is its largest
Active ``auction_id``.

Per-group "best row" lookups (highest bid, latest bid, earliest request)
are written as ``groupBy().agg(max(struct(...)))``: the aggregate is
computed partially on the map side, so a hot auction or product costs one
row per map task in the shuffle instead of all its rows in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.money import (
    BOUGHT_IN_SHARE,
    DEFAULT_INCREMENT,
    DEFAULT_MAXIMUM_BID_LIMIT,
    MADE_IN_HOUSE_SHARE,
    lit_money,
    to_money,
)
from agora.functions.time import add_days, round_to_second
from agora.schemas import AUCTION, MONEY

ACTIVE, SOLD, EXPIRED, CANCELLED = "Active", "Sold", "Expired", "Cancelled"
KNOWN_STATUSES = (ACTIVE, SOLD, EXPIRED, CANCELLED)
KINDS = ("LIST", "BID", "CANCEL", "CLOSE")
LISTING_DAYS = 7


@dataclass(frozen=True)
class BidRules:
    """The auction's one rules row: minimum raise and cap multiple of the list price."""

    increment: Decimal = DEFAULT_INCREMENT
    maximum_bid_limit: Decimal = DEFAULT_MAXIMUM_BID_LIMIT

    def __post_init__(self):
        if self.increment is None or self.maximum_bid_limit is None:
            raise ValueError("bid rules need an increment and a maximum bid limit")
        object.__setattr__(self, "increment", Decimal(str(self.increment)))
        object.__setattr__(self, "maximum_bid_limit", Decimal(str(self.maximum_bid_limit)))

    @classmethod
    def from_table(cls, threshold: DataFrame) -> "BidRules":
        """Read the rules table; exactly one row is required."""
        rows = threshold.select("increment", "maximum_bid_limit").limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"the rules table must hold exactly one row, found {len(rows)}")
        return cls(rows[0]["increment"], rows[0]["maximum_bid_limit"])


# Rows of the auction, bid and command tables that share their id are exact
# copies, so one row per id is a plain distinct: a hash aggregate on the
# whole row, with map-side partial de-duplication, and no sort.


def unique_auctions(auctions: DataFrame) -> DataFrame:
    return auctions.distinct()


def unique_bids(bids: DataFrame) -> DataFrame:
    return bids.distinct()


def unique_commands(commands: DataFrame) -> DataFrame:
    return commands.distinct()


def is_active(column: str = "auction_status") -> Column:
    return F.col(column) == F.lit(ACTIVE)


# ---------------------------------------------------------------- products and listings


def eligible_products(products: DataFrame) -> DataFrame:
    """Products that may be auctioned: still sold, not discontinued, positive price."""
    return products.filter(
        F.col("sell_end_date").isNull()
        & F.col("discontinued_date").isNull()
        & (F.col("list_price") > 0)
    )


def bid_caps(products: DataFrame, rules: BidRules = BidRules()) -> DataFrame:
    """(product_id, cap, make_flag, list_price) of eligible products; cap = limit × list price."""
    return eligible_products(products).select(
        "product_id",
        to_money(F.col("list_price") * F.lit(rules.maximum_bid_limit)).alias("cap"),
        "make_flag",
        "list_price",
    )


def listing_defaults(commands: DataFrame, products: DataFrame) -> DataFrame:
    """Fill the default expiry and initial price of each LIST command.

    Expiry: the request's, else a week after ``ts``, rounded to the nearest
    second. Price: the request's amount (zero and negative kept), else 75%
    of list price for bought-in products and 50% otherwise (make_flag true
    or unknown), rounded half up to four places; null for products that are
    not eligible.
    """
    lists = unique_commands(commands.filter(F.col("kind") == "LIST"))
    eligible = eligible_products(products).select("product_id", "make_flag", "list_price")
    share = F.when(F.col("make_flag") == F.lit(False), F.lit(BOUGHT_IN_SHARE)).otherwise(
        F.lit(MADE_IN_HOUSE_SHARE)
    )
    return lists.join(eligible, "product_id", "left").select(
        "command_id",
        "product_id",
        F.coalesce(F.col("amount"), to_money(share * F.col("list_price"))).cast(MONEY).alias(
            "initial_bid_price"
        ),
        round_to_second(F.coalesce(F.col("expire_date"), add_days(F.col("ts"), LISTING_DAYS))).alias(
            "expire_date"
        ),
        F.col("ts").alias("listed_date"),
        # ts orders the batch and eligible marks eligible products; both are
        # working columns that the listing job drops from its output.
        F.col("ts"),
        F.col("list_price").isNotNull().alias("eligible"),
    )


def current_auctions(auctions: DataFrame) -> DataFrame:
    """Each product's current auction: its largest Active auction_id, with that row."""
    active = unique_auctions(auctions).filter(is_active())
    best = active.groupBy("product_id").agg(F.max("auction_id").alias("auction_id"))
    return active.join(best, ["product_id", "auction_id"], "left_semi")


def list_products(commands: DataFrame, auctions: DataFrame, products: DataFrame) -> DataFrame:
    """Judge a batch of LIST requests against the auction snapshot.

    Rejected ``invalid_product`` when the product is not eligible, and
    ``already_active`` when it has an Active auction in the snapshot or an
    earlier request of this batch (by ts, then command_id) was accepted.
    The accepted request becomes an Active auction whose id is its
    command_id. A past expiry, zero price or relisting a sold product are
    accepted.
    """
    requests = listing_defaults(commands, products)
    busy = unique_auctions(auctions).filter(is_active()).select("product_id").distinct()
    candidates = requests.filter(F.col("eligible")).join(busy, "product_id", "left_anti")
    first = candidates.groupBy("product_id").agg(
        F.min(F.struct("ts", "command_id")).getField("command_id").alias("command_id")
    )
    winners = first.select("command_id", F.lit(True).alias("accepted"))
    judged = requests.join(winners, "command_id", "left")
    accepted = F.col("accepted").isNotNull()
    return judged.select(
        "command_id",
        "product_id",
        accepted.alias("accepted"),
        F.when(~F.col("eligible"), "invalid_product")
        .when(~accepted, "already_active")
        .alias("reason"),
        F.when(accepted, F.col("command_id")).alias("auction_id"),
        F.when(accepted, F.col("initial_bid_price")).alias("initial_bid_price"),
        F.when(accepted, F.col("expire_date")).alias("expire_date"),
        F.when(accepted, F.col("listed_date")).alias("listed_date"),
    )


def listed_auctions(listings: DataFrame) -> DataFrame:
    """Auction rows for the accepted listings of ``list_products``."""
    return listings.filter("accepted").select(
        "auction_id",
        "product_id",
        "initial_bid_price",
        "expire_date",
        F.lit(ACTIVE).alias("auction_status"),
        "listed_date",
        F.lit(None).cast("timestamp").alias("updated_date"),
        F.lit(None).cast("bigint").alias("winning_customer_id"),
    )


# ---------------------------------------------------------------- prices and winners


def high_bids(bids: DataFrame) -> DataFrame:
    """(auction_id, high_bid): the largest non-null stored amount per auction."""
    return bids.groupBy("auction_id").agg(F.max("bid_amount").alias("high_bid"))


def bid_quote(auctions: DataFrame, bids: DataFrame, products: DataFrame, rules: BidRules = BidRules()) -> DataFrame:
    """Per Active auction: current price, minimum next bid and cap (null if ineligible)."""
    active = unique_auctions(auctions).filter(is_active())
    current = F.coalesce(F.col("high_bid"), F.col("initial_bid_price"))
    return (
        active.join(high_bids(bids), "auction_id", "left")
        .join(bid_caps(products, rules).select("product_id", "cap"), "product_id", "left")
        .select(
            "auction_id",
            "product_id",
            current.cast(MONEY).alias("current_price"),
            (current + lit_money(rules.increment)).cast(MONEY).alias("min_next_bid"),
            "cap",
        )
    )


def auction_winners(bids: DataFrame) -> DataFrame:
    """The winning bid of every auction with bids.

    Largest amount wins, a null amount being smaller than any number; ties
    go to the smallest bid_id. Copies of a bid count once.
    """
    best = F.max(
        F.struct(
            F.col("bid_amount").isNotNull().alias("has_amount"),
            F.coalesce(F.col("bid_amount"), F.lit(0).cast(MONEY)).alias("amount"),
            (-F.col("bid_id")).alias("neg_bid_id"),
            F.col("bid_id"),
            F.col("customer_id"),
            F.col("bid_amount"),
        )
    ).alias("best")
    return bids.groupBy("auction_id").agg(best).select(
        "auction_id",
        F.col("best.bid_id").alias("bid_id"),
        F.col("best.customer_id").alias("customer_id"),
        F.col("best.bid_amount").alias("bid_amount"),
    )


def close_expired(auctions: DataFrame, bids: DataFrame, as_of: Column) -> DataFrame:
    """The expiry sweep at ``as_of``.

    Active auctions whose expiry is set and not after ``as_of`` become Sold
    to the highest bidder when they have any bid row, else Expired; both
    get ``updated_date = as_of``. Everything else is unchanged, so running
    the sweep on its own output changes nothing.
    """
    winners = auction_winners(bids).select(
        "auction_id", F.col("customer_id").alias("_winner"), F.lit(True).alias("_has_bid")
    )
    snapshot = unique_auctions(auctions).join(winners, "auction_id", "left")
    due = is_active() & F.col("expire_date").isNotNull() & (F.col("expire_date") <= as_of)
    sold = due & F.col("_has_bid").isNotNull()
    return snapshot.select(
        "auction_id",
        "product_id",
        "initial_bid_price",
        "expire_date",
        F.when(sold, F.lit(SOLD)).when(due, F.lit(EXPIRED)).otherwise(F.col("auction_status")).alias(
            "auction_status"
        ),
        "listed_date",
        F.when(due, as_of).otherwise(F.col("updated_date")).alias("updated_date"),
        F.when(sold, F.col("_winner")).otherwise(F.col("winning_customer_id")).alias(
            "winning_customer_id"
        ),
    )


def auction_final_prices(auctions: DataFrame, bids: DataFrame, products: DataFrame) -> DataFrame:
    """Winner, final price, bid count and list price of every Sold auction."""
    stats = unique_bids(bids).groupBy("auction_id").agg(
        F.max("bid_amount").alias("final_price"), F.count("bid_id").alias("bid_count")
    )
    prices = products.select("product_id", "list_price")
    return (
        unique_auctions(auctions)
        .filter(F.col("auction_status") == SOLD)
        .join(stats, "auction_id", "left")
        .join(prices, "product_id", "left")
        .select(
            "auction_id",
            "product_id",
            "winning_customer_id",
            "final_price",
            F.coalesce("bid_count", F.lit(0)).cast("bigint").alias("bid_count"),
            "list_price",
        )
    )


# ---------------------------------------------------------------- changes to auctions


def _first_request(requests: DataFrame, value: str) -> DataFrame:
    """(product_id, value) of each product's earliest request by (ts, command_id)."""
    return requests.groupBy("product_id").agg(
        F.min(F.struct("ts", "command_id", value)).getField(value).alias(value)
    )


def remove_products(auctions: DataFrame, commands: DataFrame) -> DataFrame:
    """Withdraw products on CANCEL requests: their Active auctions become Cancelled.

    ``updated_date`` is the ts of the product's earliest request; bids are
    untouched.
    """
    requests = unique_commands(
        commands.filter((F.col("kind") == "CANCEL") & F.col("product_id").isNotNull())
    ).withColumn("cancel_ts", F.col("ts"))
    first = _first_request(requests, "cancel_ts")
    hit = is_active() & F.col("cancel_ts").isNotNull()
    return (
        unique_auctions(auctions)
        .join(first, "product_id", "left")
        .select(
            "auction_id",
            "product_id",
            "initial_bid_price",
            "expire_date",
            F.when(hit, F.lit(CANCELLED)).otherwise(F.col("auction_status")).alias("auction_status"),
            "listed_date",
            F.when(hit, F.col("cancel_ts")).otherwise(F.col("updated_date")).alias("updated_date"),
            "winning_customer_id",
        )
    )


def set_expiry(auctions: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite the expiry of Active auctions from (product_id, new_expire_date) changes.

    ``updated_date`` stays as it was. Of several changes for a product, the
    latest expiry holds.
    """
    changes = changes.groupBy("product_id").agg(F.max("new_expire_date").alias("new_expire_date"))
    hit = is_active() & F.col("new_expire_date").isNotNull()
    return (
        unique_auctions(auctions)
        .join(changes, "product_id", "left")
        .withColumn("expire_date", F.when(hit, F.col("new_expire_date")).otherwise(F.col("expire_date")))
        .select(*AUCTION.fieldNames())
    )


def purge_products(auctions: DataFrame, bids: DataFrame, product_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the products' auctions (any status) and the bids on them.

    Returns the remaining (auctions, bids); bids on unknown auctions stay.
    """
    targets = product_ids.select("product_id").distinct()
    all_auctions = unique_auctions(auctions)
    kept = all_auctions.join(targets, "product_id", "left_anti")
    deleted = all_auctions.join(targets, "product_id", "left_semi").select("auction_id")
    kept_bids = unique_bids(bids).join(deleted, "auction_id", "left_anti")
    return kept, kept_bids


def remaining_rows(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """(table_name, row_id) listing of an auction and a bid table."""
    return (
        auctions.select(F.lit("auction").alias("table_name"), F.col("auction_id").alias("row_id"))
        .unionByName(bids.select(F.lit("bid").alias("table_name"), F.col("bid_id").alias("row_id")))
        .distinct()
    )


# ---------------------------------------------------------------- lookups


def auction_status(auctions: DataFrame, product_ids: DataFrame) -> DataFrame:
    """All auctions of the given products with status, winner and expiry."""
    return (
        unique_auctions(auctions)
        .join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
        .select("product_id", "auction_id", "auction_status", "winning_customer_id", "expire_date")
    )


def active_auction_bids(bids: DataFrame, auctions: DataFrame, product_ids: DataFrame | None = None) -> DataFrame:
    """Bids on each product's current auction; expiry is not checked.

    ``product_ids`` (a DataFrame with ``product_id``) limits the result to
    those products' current auctions.
    """
    current = current_auctions(auctions).select("product_id", "auction_id")
    if product_ids is not None:
        current = current.join(product_ids.select("product_id").distinct(), "product_id", "left_semi")
    return unique_bids(bids).join(current, "auction_id").select(
        "product_id", "auction_id", "bid_id", "customer_id", "bid_amount", "bid_date"
    )


def latest_bid(bids: DataFrame, auctions: DataFrame) -> DataFrame:
    """The most recent bid on each product's current auction; ties go to the largest bid_id."""
    latest = active_auction_bids(bids, auctions).groupBy("product_id", "auction_id").agg(
        F.max(F.struct("bid_date", "bid_id", "customer_id", "bid_amount")).alias("b")
    )
    return latest.select(
        "product_id",
        "auction_id",
        F.col("b.bid_id").alias("bid_id"),
        F.col("b.customer_id").alias("customer_id"),
        F.col("b.bid_amount").alias("bid_amount"),
        F.col("b.bid_date").alias("bid_date"),
    )


def bid_history(
    bids: DataFrame, auctions: DataFrame, requests: DataFrame, newest_first: bool = False
) -> DataFrame:
    """Each requested customer's bids in [start_time, end_time].

    A request is (customer_id, start_time, end_time, active); ``active``
    keeps only bids on auctions whose status is Active, otherwise all bids
    are returned (a bid on an unknown auction has null product and status).
    ``newest_first`` adds a global sort for display; leave it off for jobs.
    """
    req = requests.select("customer_id", "start_time", "end_time", "active")
    in_window = unique_bids(bids).join(req, "customer_id").filter(
        F.col("bid_date").between(F.col("start_time"), F.col("end_time"))
    )
    auction_info = unique_auctions(auctions).select("auction_id", "product_id", "auction_status")
    history = (
        in_window.join(auction_info, "auction_id", "left")
        .filter(~F.col("active") | is_active())
        .select(
            "customer_id",
            "bid_id",
            "auction_id",
            "product_id",
            "auction_status",
            "bid_amount",
            "bid_date",
            "active",
        )
    )
    return history.orderBy(F.desc("bid_date"), F.desc("bid_id")) if newest_first else history
