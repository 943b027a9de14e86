"""Apply auction commands in order: bid batches and whole command-log replays.

The plan:

1. Settle everything that needs no state with joins: malformed kinds, unknown products (broadcast only when
   the product table is small), default listing prices and expiries, and
   whether a bidder is a customer.
2. Send only commands of eligible products into the fold, hash-partitioned
   by ``product_id`` and sorted by ``(ts, command_id)`` within partitions,
   so each product's commands are contiguous and in order, and copies of a
   command are adjacent (the fold applies the first). The sort key is a
   total order on unique ids, so a re-run task after an executor loss sees
   the same sequence and produces the same outcomes.
   The commands of a busy product are split at midnights when none of its
   auctions can be open (``quiet_points``), so they spread over many tasks.
3. The fold (``ledger``) walks each partition with one product's state in
   memory and emits one outcome per command, plus close events.
4. The bid and auction tables are projections of the outcomes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.shipping import ship_task_code
from agora.functions.money import BOUGHT_IN_SHARE, MADE_IN_HOUSE_SHARE, from_units, to_money, to_units, units
from agora.functions.time import MICROS_PER_DAY, add_days, round_to_second
from agora.functions.widths import tasks_for
from agora.operators import ledger
from agora.operators.auction import (
    ACTIVE,
    CANCELLED,
    EXPIRED,
    KINDS,
    LISTING_DAYS,
    SOLD,
    BidRules,
    bid_caps,
    current_auctions,
    unique_auctions,
    unique_bids,
    unique_commands,
)
from agora.schemas import AUCTION, MONEY

_MIN_LONG = -(2**63)
# Fold tasks per core, at most, unless a large log needs more to bound their memory: enough to
# balance, few enough to keep the per-task start-up of the Python workers small.
FOLD_WAVES = 4
# Commands from which on a product's log is split, and how many products are, at most. Any
# product beyond the thousand busiest has less than a thousandth of the log.
SEGMENT_COMMANDS = 10_000
SPLIT_PRODUCTS = 1000
_OP = {"LIST": ledger.LIST, "BID": ledger.BID, "CANCEL": ledger.CANCEL, "CLOSE": ledger.CLOSE}

OUTCOME_COLUMNS = [
    "command_id",
    "kind",
    "product_id",
    "auction_id",
    "accepted",
    "reason",
    "error_code",
    "stored_amount",
    "status_after",
]
BID_OUTCOME_COLUMNS = [
    "command_id",
    "product_id",
    "customer_id",
    "auction_id",
    "accepted",
    "reason",
    "error_code",
    "stored_amount",
    "status_after",
]


@dataclass(frozen=True)
class Mode:
    """How commands are judged.

    close_at_cap: a bid at the cap sells the auction.
    auto_close: auctions close by themselves when time passes their expiry.
    keep_sold: a batch's sold auction stays the product's auction for later
    bids of the batch.
    emit_state: emit each product's open auction after its last command,
    to seed the next batch (see ``open_seeds``).
    """

    close_at_cap: bool = True
    auto_close: bool = False
    keep_sold: bool = False
    emit_state: bool = False


def _op_code(kind: Column) -> Column:
    code = F.lit(None).cast("int")
    for name, value in _OP.items():
        code = F.when(kind == name, F.lit(value)).otherwise(code)
    return code


def _stateless(df: DataFrame, reason: Column, error_code: Column) -> DataFrame:
    return df.select(
        "command_id",
        "kind",
        "product_id",
        "customer_id",
        F.lit(None).cast("bigint").alias("auction_id"),
        F.lit(False).alias("accepted"),
        reason.alias("reason"),
        error_code.cast("int").alias("error_code"),
        F.lit(None).cast("bigint").alias("stored"),
        F.lit(None).cast("string").alias("status_after"),
        F.unix_micros("ts").alias("ts_us"),
        F.lit(None).cast("bigint").alias("event_us"),
        F.lit(None).cast("bigint").alias("winner"),
        F.lit(None).cast("bigint").alias("init"),
        F.lit(None).cast("bigint").alias("expire_us"),
        F.lit(None).cast("bigint").alias("best_id"),
        F.lit(None).cast("bigint").alias("bids"),
        F.lit(None).cast("bigint").alias("outbid_customer"),
        F.lit(None).cast("bigint").alias("outbid_amount"),
    )


def _terms(*values: Column) -> Column:
    """The ``terms`` of a listing or seed from the first of its values; the others are null."""
    missing = [F.lit(None)] * (len(ledger.TERMS) - len(values))
    named = [value.cast("bigint").alias(name) for name, value in zip(ledger.TERMS, [*values, *missing])]
    return F.struct(*named)


def snapshot_seeds(auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Fold seeds from a snapshot: each product's current auction and its bid state."""
    current = current_auctions(auctions).select("product_id", "auction_id", "initial_bid_price", "expire_date")
    # One aggregate gives the high bid, the bid count and the best bid (largest
    # amount, then smallest bid_id; a null amount ranks below every number).
    best = F.max(
        F.struct(
            F.col("bid_amount").isNotNull().alias("has_amount"),
            F.coalesce(F.col("bid_amount"), F.lit(0).cast(MONEY)).alias("amount"),
            (-F.col("bid_id")).alias("neg_bid_id"),
            F.col("bid_id"),
            F.col("customer_id"),
            F.col("bid_amount"),
        )
    )
    stats = unique_bids(bids).groupBy("auction_id").agg(
        F.max("bid_amount").alias("high"), F.count(F.lit(1)).alias("bids"), best.alias("best")
    ).select(
        "auction_id",
        "high",
        "bids",
        F.col("best.bid_id").alias("best_id"),
        F.col("best.customer_id").alias("best_customer"),
        F.col("best.bid_amount").alias("best_amount"),
    )
    return (
        current.join(stats, "auction_id", "left")
        .select(
            "product_id",
            F.lit(_MIN_LONG).alias("ts_us"),
            F.lit(_MIN_LONG).alias("command_id"),
            F.lit(ledger.SEED).alias("op"),
            F.lit(None).cast("bigint").alias("customer_id"),
            F.lit(None).cast("bigint").alias("amount"),
            F.lit(None).cast("bigint").alias("cap"),
            _terms(
                to_units(F.col("initial_bid_price")),
                F.unix_micros("expire_date"),
                F.col("auction_id"),
                to_units(F.col("high")),
                # The best bid seeds the winner only when it has an amount; a
                # null-amount best means no stored amount beats any later bid.
                F.when(F.col("best_amount").isNotNull(), F.col("best_id")),
                F.when(F.col("best_amount").isNotNull(), F.col("best_customer")),
                F.coalesce(F.col("bids"), F.lit(0)),
            ).alias("terms"),
        )
    )


def prepare_commands(
    commands: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    rules: BidRules = BidRules(),
    caps: DataFrame | None = None,
    deduplicate: bool = True,
    keep_ts: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split commands into (fold input, stateless outcomes).

    Everything that needs no auction state is settled here with joins:
    copies dropped, malformed kinds and unknown products refused, default
    listing prices and expiries filled, bidders checked against the
    customer table. ``caps`` may pass a prepared ``bid_caps`` table.
    Streams de-duplicate upstream within their watermark
    (``deduplicate=False``) and keep the event-time column (``keep_ts``).
    """
    # Copies share their product, so commands bound for the fold are
    # de-duplicated after the fold's own partitioning by product (see
    # fold_commands); only the refused rows need a shuffle of their own.
    dedup = unique_commands if deduplicate else (lambda df: df)
    cmds = commands
    well_formed = F.col("kind").isin(*KINDS) & F.col("product_id").isNotNull()
    malformed = _stateless(dedup(cmds.filter(~well_formed | F.col("kind").isNull())), F.lit("invalid_command"),
                           F.lit(None))

    # The product and customer lookups are left to Spark's join planning:
    # it broadcasts a side only below its size threshold (checked again on
    # runtime statistics by adaptive execution) and shuffles otherwise.
    if caps is None:
        caps = bid_caps(products, rules)
    caps = caps.withColumn("_eligible", F.lit(True))
    valid = cmds.filter(well_formed).join(caps, "product_id", "left")
    eligible = F.col("_eligible").isNotNull()

    ineligible = dedup(valid.filter(~eligible))
    is_bid = F.col("kind") == "BID"
    is_list = F.col("kind") == "LIST"
    refused = _stateless(
        ineligible,
        F.when(is_bid | is_list, F.lit("invalid_product")).otherwise(F.lit("no_active_auction")),
        F.when(is_bid, F.lit(ledger.INVALID_PRODUCT_CODE)),
    )

    # customer_id is the customer table's key, so the lookup adds no rows.
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    share = F.when(F.col("make_flag") == F.lit(False), F.lit(BOUGHT_IN_SHARE)).otherwise(
        F.lit(MADE_IN_HOUSE_SHARE)
    )
    default_price = to_money(share * F.col("list_price"))
    expiry = round_to_second(F.coalesce(F.col("expire_date"), add_days(F.col("ts"), LISTING_DAYS)))
    fold_input = (
        valid.filter(eligible)
        .join(known, "customer_id", "left")
        .select(
            "product_id",
            F.unix_micros("ts").alias("ts_us"),
            "command_id",
            F.when(is_bid & F.col("_known").isNull(), F.lit(ledger.STRANGER_BID))
            .otherwise(_op_code(F.col("kind"))).alias("op"),
            "customer_id",
            F.when(is_bid, to_units(F.col("amount"))).alias("amount"),
            to_units(F.col("cap")).alias("cap"),
            F.when(
                is_list,
                _terms(to_units(F.coalesce(F.col("amount"), default_price).cast(MONEY)), F.unix_micros(expiry)),
            ).alias("terms"),
            *([F.col("ts")] if keep_ts else []),
        )
    )
    return fold_input, malformed.unionByName(refused)


def quiet_points(commands: DataFrame, auto_close: bool = False, least: int = SEGMENT_COMMANDS) -> DataFrame:
    """(product_id, quiet): for busy products, midnights (UTC, in microseconds) when none of their auctions can be open.

    That holds before the first listing, and when the latest listing was
    followed by a CANCEL, or by a CLOSE no earlier than any expiry so far; with
    ``auto_close``, also once all expiries have passed. Commands after such a
    point don't depend on those before it. At most one point is kept for each
    ``least`` commands.
    """
    kind, at = F.col("kind"), F.unix_micros("ts")
    usable = commands.filter(kind.isin(*KINDS) & F.col("product_id").isNotNull())
    busy = (
        usable.groupBy("product_id").count().filter(F.col("count") > least)
        .orderBy(F.desc("count"), "product_id").limit(SPLIT_PRODUCTS).select("product_id")
    )
    expiry = round_to_second(F.coalesce(F.col("expire_date"), add_days(F.col("ts"), LISTING_DAYS)))
    daily = (
        usable.join(F.broadcast(busy), "product_id")
        .groupBy("product_id", ((F.floor(at / F.lit(MICROS_PER_DAY)) + 1) * MICROS_PER_DAY).alias("midnight"))
        .agg(
            F.count("*").alias("commands"),
            *[F.max(F.when(kind == name, at)).alias(name) for name in ("LIST", "CANCEL", "CLOSE")],
            F.max(F.when(kind == "LIST", F.unix_micros(expiry))).alias("expiry"),
        )
    )
    so_far = Window.partitionBy("product_id").orderBy("midnight")
    running = daily.select(
        "product_id", "midnight", F.sum("commands").over(so_far).alias("commands"),
        *[F.max(name).over(so_far).alias(name) for name in ("LIST", "CANCEL", "CLOSE", "expiry")],
    )
    closed = (F.col("CLOSE") > F.col("LIST")) & (F.col("CLOSE") >= F.col("expiry"))
    quiet = F.col("LIST").isNull() | (F.col("CANCEL") > F.col("LIST")) | closed
    if auto_close:
        quiet = quiet | (F.col("expiry") <= F.col("midnight"))
    spaced = running.filter(quiet).groupBy("product_id", F.floor(F.col("commands") / least)).agg(F.min("midnight").alias("midnight"))
    return spaced.groupBy("product_id").agg(F.collect_list("midnight").alias("quiet"))


def fold_width(spark: SparkSession, commands: DataFrame | None = None) -> int:
    """Fold tasks for ``commands``: the shuffle setting, at most a few waves of the cores, and more for a large log."""
    usual = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), FOLD_WAVES * spark.sparkContext.defaultParallelism
    )
    return usual if commands is None else max(usual, tasks_for(commands))


def in_order(fold_input: DataFrame, quiet: DataFrame | None = None, width: int | None = None) -> DataFrame:
    """Commands partitioned by product, and by stretch between its ``quiet`` points, in the order of the log.

    One shuffle and one sort: copies of a command (same product, same ts) end
    up next to each other. The width is fixed (by default the shuffle setting, at
    most a few waves of the cluster's cores): adaptive coalescing would merge a small
    input into a few partitions and serialise the Python fold, whose cost is
    CPU per row rather than bytes.
    """
    spark = fold_input.sparkSession
    width = width or fold_width(spark)
    keys = ["product_id"]
    if quiet is not None:
        fold_input = fold_input.join(F.broadcast(quiet), "product_id", "left")
        passed = F.filter(F.coalesce("quiet", F.array().cast("array<bigint>")), lambda point: point <= F.col("ts_us"))
        # Only the number of the stretch is shuffled with each command, not the product's whole list of points.
        fold_input = fold_input.withColumn("stretch", F.size(passed)).drop("quiet")
        keys.append("stretch")
    return fold_input.repartition(width, *keys).sortWithinPartitions("product_id", "ts_us", "command_id").drop("stretch")


def fold_commands(
    fold_input: DataFrame,
    rules: BidRules = BidRules(),
    mode: Mode = Mode(),
    seeds: DataFrame | None = None,
    horizon_us: int | None = None,
    width: int | None = None,
    quiet: DataFrame | None = None,
) -> DataFrame:
    """Run the ordered fold over prepared commands (and seeds), one task per product group.

    A seed of a product without commands only sets state, so it costs one
    row in the fold and emits nothing unless state rows or automatic
    closing ask for it. ``width`` and ``quiet`` are those of ``in_order``;
    ``quiet`` points know nothing of seeds, so pass one or the other.
    """
    if seeds is not None:
        fold_input = fold_input.unionByName(seeds)
    ship_task_code("agora.operators.ledger")
    increment = units(rules.increment)
    close_at_cap, auto_close, keep_sold, emit_state = mode.close_at_cap, mode.auto_close, mode.keep_sold, mode.emit_state

    def fold(batches):
        return ledger.fold_batches(batches, increment, close_at_cap, auto_close, horizon_us, keep_sold, emit_state)

    return in_order(fold_input, quiet, width).mapInArrow(fold, ledger.FOLD_OUTPUT_DDL)


def judge_commands(
    commands: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    rules: BidRules = BidRules(),
    mode: Mode = Mode(),
    seeds: DataFrame | None = None,
    horizon: Column | None = None,
) -> DataFrame:
    """One outcome row per command (and one row per automatic close).

    ``commands`` are raw command rows; copies of a command_id apply once.
    ``seeds`` carries a snapshot's current auctions into the fold (see
    ``snapshot_seeds``). ``horizon`` is the time up to which automatic
    closes run after each product's last command (auto_close only; the
    default is the log's largest ts).

    Returns the fold's columns: money as ten-thousandths in ``stored`` and
    ``init``, times as epoch microseconds in ``ts_us``, ``event_us`` and
    ``expire_us``. Rows with a null command_id are automatic closes (or
    carried state).
    """
    fold_input, stateless = prepare_commands(commands, products, customers, rules)
    horizon_us = None
    if mode.auto_close:
        horizon_col = F.max("ts") if horizon is None else horizon
        horizon_us = commands.agg(F.unix_micros(horizon_col).alias("h")).first()["h"]
    quiet = quiet_points(commands, mode.auto_close) if seeds is None else None
    width = fold_width(commands.sparkSession, commands)
    return fold_commands(fold_input, rules, mode, seeds, horizon_us, width, quiet).unionByName(stateless)


def open_seeds(state: DataFrame) -> DataFrame:
    """Fold seeds from STATE rows: the open auctions a previous batch left."""
    return state.filter(F.col("auction_id").isNotNull()).select(
        "product_id",
        F.lit(_MIN_LONG).alias("ts_us"),
        F.lit(_MIN_LONG).alias("command_id"),
        F.lit(ledger.SEED).alias("op"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("amount"),
        F.lit(None).cast("bigint").alias("cap"),
        _terms(*[F.col(name) for name in ("init", "expire_us", "auction_id", "stored", "best_id", "winner", "bids")]).alias("terms"),
    )


def outcomes(judged: DataFrame, columns: list[str] = OUTCOME_COLUMNS) -> DataFrame:
    """The outcome log: one row per command, money back in decimal."""
    return judged.filter(F.col("command_id").isNotNull()).select(
        *[from_units(F.col("stored")).alias("stored_amount") if c == "stored_amount" else c for c in columns]
    )


def accepted_bids(judged: DataFrame) -> DataFrame:
    """The bid rows the accepted BID commands append: bid_id is the command_id."""
    return judged.filter((F.col("kind") == "BID") & F.col("accepted")).select(
        F.col("command_id").alias("bid_id"),
        "auction_id",
        "customer_id",
        from_units(F.col("stored")).alias("bid_amount"),
        F.timestamp_micros("ts_us").alias("bid_date"),
    )


def outbid_notices(judged: DataFrame, rules: BidRules = BidRules()) -> DataFrame:
    """For each accepted bid that beat another customer's: whom, their amount, and what they must offer now.

    ``min_next_bid`` is null where the new bid sold the auction.
    """
    beaten = F.col("accepted") & (F.col("outbid_customer") != F.col("customer_id"))
    return judged.filter((F.col("kind") == "BID") & beaten).select(
        "command_id",
        F.timestamp_micros("ts_us").alias("ts"),
        "auction_id",
        "product_id",
        F.col("outbid_customer").alias("outbid_customer_id"),
        from_units(F.col("outbid_amount")).alias("outbid_amount"),
        from_units(F.col("stored")).alias("new_amount"),
        F.when(F.col("status_after") == ACTIVE, from_units(F.col("stored") + units(rules.increment))).alias("min_next_bid"),
    )


def new_auctions(judged: DataFrame) -> DataFrame:
    """Auction rows for accepted LIST commands, as listed."""
    return judged.filter((F.col("kind") == "LIST") & F.col("accepted")).select(
        "auction_id",
        "product_id",
        from_units(F.col("init")).alias("initial_bid_price"),
        F.timestamp_micros("expire_us").alias("expire_date"),
        F.lit(ACTIVE).alias("auction_status"),
        F.timestamp_micros("ts_us").alias("listed_date"),
        F.lit(None).cast("timestamp").alias("updated_date"),
        F.lit(None).cast("bigint").alias("winning_customer_id"),
    )


def status_changes(judged: DataFrame) -> DataFrame:
    """(auction_id, new_status, changed_at, winner): each auction's one terminal change."""
    return judged.filter(F.col("accepted") & F.col("status_after").isin(SOLD, EXPIRED, CANCELLED)).select(
        "auction_id",
        F.col("status_after").alias("new_status"),
        F.timestamp_micros("event_us").alias("changed_at"),
        F.col("winner").alias("new_winner"),
    )


def merge_auctions(base: DataFrame | None, judged: DataFrame) -> DataFrame:
    """The auction table after the judged commands: new listings added, changes applied by id."""
    table = new_auctions(judged)
    if base is not None:
        table = unique_auctions(base).select(*AUCTION.fieldNames()).unionByName(table)
    return with_changes(table, judged)


def with_changes(table: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``table`` (one per auction) after the judged commands, without new listings."""
    changed = F.col("new_status").isNotNull()
    return table.join(status_changes(judged), "auction_id", "left").select(
        "auction_id",
        "product_id",
        "initial_bid_price",
        "expire_date",
        F.when(changed, F.col("new_status")).otherwise(F.col("auction_status")).alias("auction_status"),
        "listed_date",
        F.when(changed, F.col("changed_at")).otherwise(F.col("updated_date")).alias("updated_date"),
        F.when(F.col("new_status") == SOLD, F.col("new_winner"))
        .otherwise(F.col("winning_customer_id"))
        .alias("winning_customer_id"),
    )


# ---------------------------------------------------------------- entry points


def place_bids(
    commands: DataFrame,
    auctions: DataFrame,
    bids: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    rules: BidRules = BidRules(),
    close_at_cap: bool = True,
) -> DataFrame:
    """Judge a batch of BID commands against an auction snapshot (fold output).

    A bid without a product is refused as an invalid product (50011).
    """
    bid_commands = commands.filter(F.col("kind") == "BID")
    no_product = _stateless(
        unique_commands(bid_commands.filter(F.col("product_id").isNull())),
        F.lit("invalid_product"),
        F.lit(ledger.INVALID_PRODUCT_CODE),
    )
    judged = judge_commands(
        bid_commands.filter(F.col("product_id").isNotNull()),
        products,
        customers,
        rules,
        Mode(close_at_cap=close_at_cap, keep_sold=True),
        seeds=snapshot_seeds(auctions, bids),
    )
    return judged.unionByName(no_product)


def replay_commands(
    commands: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    rules: BidRules = BidRules(),
    close_at_cap: bool = True,
    auto_close: bool = False,
) -> DataFrame:
    """Replay a whole command log from empty auction and bid tables (fold output)."""
    return judge_commands(commands, products, customers, rules, Mode(close_at_cap, auto_close))
