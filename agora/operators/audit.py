"""Data-quality audits: the constraints a database would enforce, as jobs.

Parquet enforces no keys, references or check constraints, so each rule
becomes a query returning the offending rows as ``(rule, table_name,
row_id)`` (or a rule-specific shape). Clean tables give no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from agora.functions.money import lit_money
from agora.operators.auction import (
    KINDS,
    KNOWN_STATUSES,
    BidRules,
    bid_caps,
    eligible_products,
    is_active,
    unique_auctions,
    unique_bids,
)


def _violations(df: DataFrame, rule: str | Column, table: str, row_id: str) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        rule_col.alias("rule"), F.lit(table).alias("table_name"), F.col(row_id).cast("bigint").alias("row_id")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values on more than one row, whether the copies are identical or not."""
    repeated = df.groupBy(key).count().filter(F.col("count") > 1)
    return _violations(repeated, "duplicate_key", table, key)


def null_required(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return _violations(df.filter(missing), "null_required", table, key)


def missing_references(df: DataFrame, column: str, target: DataFrame, target_key: str) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``target_key`` of ``target``."""
    keys = target.select(F.col(target_key).alias(column)).distinct()
    return df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


# ---------------------------------------------------------------- auction tables


def audit_keys(products: DataFrame, auctions: DataFrame, bids: DataFrame) -> DataFrame:
    """Repeated primary keys and missing required values of product, auction and bid."""
    return _union(
        [
            duplicate_keys(products, "product", "product_id"),
            duplicate_keys(auctions, "auction", "auction_id"),
            duplicate_keys(bids, "bid", "bid_id"),
            null_required(products, "product", "product_id", ["list_price"]),
            null_required(
                auctions, "auction", "auction_id", ["product_id", "initial_bid_price", "auction_status", "listed_date"]
            ),
            null_required(bids, "bid", "bid_id", ["auction_id", "customer_id", "bid_amount", "bid_date"]),
        ]
    ).distinct()


def audit_references(
    auctions: DataFrame, bids: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Auctions and bids pointing at nothing; a missing winner is allowed.

    Auctions may only reference the eligible product snapshot.
    """
    snapshot = eligible_products(products)
    return _union(
        [
            _violations(auctions.join(snapshot.select("product_id"), "product_id", "left_anti"),
                        "auction_product", "auction", "auction_id"),
            _violations(missing_references(auctions, "winning_customer_id", customers, "customer_id"),
                        "auction_winner", "auction", "auction_id"),
            _violations(bids.join(auctions.select("auction_id").distinct(), "auction_id", "left_anti"),
                        "bid_auction", "bid", "bid_id"),
            _violations(bids.join(customers.select("customer_id"), "customer_id", "left_anti"),
                        "bid_customer", "bid", "bid_id"),
        ]
    ).distinct()


def audit_single_active(auctions: DataFrame) -> DataFrame:
    """Products with more than one Active auction: (product_id, active_auctions)."""
    return (
        unique_auctions(auctions)
        .filter(is_active())
        .groupBy("product_id")
        .agg(F.count("auction_id").alias("active_auctions"))
        .filter(F.col("active_auctions") >= 2)
    )


def audit_listings(auctions: DataFrame, products: DataFrame, rules: BidRules = BidRules()) -> DataFrame:
    """Listings no valid bid can work with: (rule, auction_id).

    ``nonpositive_price``: initial price of zero or less.
    ``cap_below_first_bid``: the cap is below the first valid bid.
    ``unknown_status``: a status outside Active, Sold, Expired, Cancelled.
    """
    caps = bid_caps(products, rules).select("product_id", "cap")
    listed = unique_auctions(auctions).join(caps, "product_id", "left")
    first_valid = F.col("initial_bid_price") + lit_money(rules.increment)
    checks = {
        "nonpositive_price": F.col("initial_bid_price") <= 0,
        "cap_below_first_bid": F.col("cap").isNotNull() & (F.col("cap") < first_valid),
        "unknown_status": F.col("auction_status").isNull() | ~F.col("auction_status").isin(*KNOWN_STATUSES),
    }
    return _union(
        [listed.filter(cond).select(F.lit(rule).alias("rule"), "auction_id") for rule, cond in checks.items()]
    )


# Bids of one auction are split into buckets of this width for the running
# maximum, so a very busy auction spreads over many tasks.
BID_BUCKET = "hour"


def earlier_high_bids(bids: DataFrame, amount: str = "bid_amount", name: str = "earlier_high") -> DataFrame:
    """Each bid with ``earlier_high``: the largest non-null ``amount`` of earlier bids.

    Earlier means before in (bid_date, bid_id) order within the auction. A
    running maximum is associative, so it is computed in two levels: the
    maximum of all earlier time buckets of the auction (a window over one
    row per bucket) combined with the running maximum inside the bid's own
    bucket. No window partition holds more than one bucket of one auction.
    """
    bucketed = bids.withColumn("_bucket", F.date_trunc(BID_BUCKET, F.col("bid_date")))
    per_bucket = bucketed.groupBy("auction_id", "_bucket").agg(F.max(amount).alias("_bucket_high"))
    before_bucket = Window.partitionBy("auction_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(
        "auction_id", "_bucket", F.max("_bucket_high").over(before_bucket).alias("_prior_buckets_high")
    )
    in_bucket = (
        Window.partitionBy("auction_id", "_bucket")
        .orderBy("bid_date", "bid_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.withColumn("_in_bucket_high", F.max(amount).over(in_bucket))
        .join(prefix, ["auction_id", "_bucket"])
        .withColumn(name, F.greatest("_prior_buckets_high", "_in_bucket_high"))
        .drop("_bucket", "_in_bucket_high", "_prior_buckets_high")
    )


def audit_bids(bids: DataFrame, auctions: DataFrame, products: DataFrame, rules: BidRules = BidRules()) -> DataFrame:
    """Stored bids the bid rules should have refused: (rule, bid_id).

    Bids on unknown auctions are skipped. ``below_minimum``: below the
    earlier high (else the initial price) plus the increment;
    ``above_cap``: over the cap; ``after_cap``: an earlier bid already
    reached the cap; ``after_expiry``: placed at or after the expiry.
    """
    caps = bid_caps(products, rules).select("product_id", "cap")
    info = unique_auctions(auctions).select("auction_id", "product_id", "initial_bid_price", "expire_date")
    judged = earlier_high_bids(unique_bids(bids).join(info, "auction_id")).join(caps, "product_id", "left")
    has_amount = F.col("bid_amount").isNotNull()
    minimum = F.coalesce(F.col("earlier_high"), F.col("initial_bid_price")) + lit_money(rules.increment)
    checks = {
        "below_minimum": has_amount & (F.col("bid_amount") < minimum),
        "above_cap": has_amount & (F.col("bid_amount") > F.col("cap")),
        "after_cap": has_amount & (F.col("earlier_high") >= F.col("cap")),
        "after_expiry": F.col("expire_date").isNotNull() & (F.col("bid_date") >= F.col("expire_date")),
    }
    return _union(
        [judged.filter(cond).select(F.lit(rule).alias("rule"), "bid_id") for rule, cond in checks.items()]
    )


def audit_auction_tables(
    products: DataFrame, auctions: DataFrame, bids: DataFrame, customers: DataFrame, rules: BidRules = BidRules()
) -> DataFrame:
    """Every auction audit in one violation table."""
    return _union(
        [
            audit_keys(products, auctions, bids),
            audit_references(auctions, bids, products, customers),
            _violations(audit_listings(auctions, products, rules), F.col("rule"), "auction", "auction_id"),
            _violations(audit_bids(bids, auctions, products, rules), F.col("rule"), "bid", "bid_id"),
            _violations(audit_single_active(auctions), "several_active", "product", "product_id"),
        ]
    ).distinct()


def audit_commands(commands: DataFrame) -> DataFrame:
    """Malformed or redelivered command rows: (rule, command_id)."""
    repeated = commands.groupBy("command_id").count().filter(F.col("count") > 1)
    checks = {
        "unknown_kind": F.col("kind").isNull() | ~F.col("kind").isin(*KINDS),
        "missing_product": F.col("product_id").isNull(),
        "missing_customer": (F.col("kind") == "BID") & F.col("customer_id").isNull(),
        "negative_amount": F.col("amount") < 0,
    }
    parts = [commands.filter(cond).select(F.lit(rule).alias("rule"), "command_id") for rule, cond in checks.items()]
    parts.append(repeated.select(F.lit("repeated_command").alias("rule"), "command_id"))
    return _union(parts).distinct()


# ---------------------------------------------------------------- retail tables


def audit_retail_keys(t) -> DataFrame:
    """Repeated keys and missing required values of the retail source tables."""
    keyed = [
        ("order_header", "sales_order_id"),
        ("sales_customer", "customer_id"),
        ("person", "business_entity_id"),
        ("store", "business_entity_id"),
        ("address", "address_id"),
    ]
    parts = [duplicate_keys(getattr(t, table), table, key) for table, key in keyed]
    parts.append(null_required(t.order_header, "order_header", "sales_order_id", ["sub_total", "total_due"]))
    parts.append(null_required(t.person, "person", "business_entity_id", ["person_type"]))
    return _union(parts).distinct()


def audit_retail_references(t) -> DataFrame:
    """Retail rows whose references point to nothing, so the sales joins would drop them."""
    entities = t.person.select("business_entity_id").unionByName(t.store.select("business_entity_id"))
    links = t.entity_address
    return _union(
        [
            _violations(missing_references(t.order_header, "customer_id", t.sales_customer, "customer_id"),
                        "order_customer", "order_header", "sales_order_id"),
            _violations(missing_references(t.order_header, "ship_to_address_id", t.address, "address_id"),
                        "order_address", "order_header", "sales_order_id"),
            _violations(missing_references(t.sales_customer, "person_id", t.person, "business_entity_id"),
                        "customer_person", "sales_customer", "customer_id"),
            _violations(missing_references(t.sales_customer, "store_id", t.store, "business_entity_id"),
                        "customer_store", "sales_customer", "customer_id"),
            _violations(missing_references(links, "business_entity_id", entities, "business_entity_id"),
                        "link_entity", "entity_address", "business_entity_id"),
            _violations(missing_references(links, "address_id", t.address, "address_id"),
                        "link_address", "entity_address", "business_entity_id"),
            _violations(missing_references(t.address, "state_province_id", t.state_province, "state_province_id"),
                        "address_state", "address", "address_id"),
        ]
    ).distinct()

