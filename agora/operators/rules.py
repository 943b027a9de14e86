"""What other bid rules would have done with the same commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.money import units
from agora.functions.shipping import ship_task_code
from agora.operators import ledger
from agora.operators import replay as RP
from agora.operators.auction import BidRules

MISSING_RULE_CODE = 50010
TALLIES = ("accepted", "refused", "sold", "amount")


def compare_bid_rules(commands: DataFrame, products: DataFrame, customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Replay the log from empty tables under every row of ``rules`` (a small table) and sum up each outcome.

    The log is shuffled and sorted once. Each task walks it once and keeps a
    state for every rule. A rule without an increment or a limit judges
    nothing and has an error code.
    """
    ship_task_code("agora.operators.ledger")
    complete = rules.filter("increment IS NOT NULL AND maximum_bid_limit IS NOT NULL").distinct().collect()
    known = [(rule["rule_id"], units(rule["increment"]), units(rule["maximum_bid_limit"])) for rule in complete]
    # With a limit of 1, the cap is the list price.
    fold_input, settled = RP.prepare_commands(commands, products, customers, BidRules(maximum_bid_limit=1))

    def tally(batches):
        return ledger.tally_batches(batches, known)

    tallied = RP.in_order(fold_input, RP.quiet_points(commands), RP.fold_width(commands.sparkSession, commands)).mapInArrow(
        tally, "rule_id bigint, " + ", ".join(f"{name} bigint" for name in TALLIES)
    )
    sums = tallied.groupBy("rule_id").agg(*[F.sum(F.col(name).cast("decimal(28,0)")).alias(name) for name in TALLIES])
    # Bids refused without any auction are refused under every rule.
    always = settled.filter("kind = 'BID'").agg(F.count("*")).scalar()
    judged = F.col("increment").isNotNull() & F.col("maximum_bid_limit").isNotNull()

    def result(value, kind: str, name: str):
        return F.when(judged, value).cast(kind).alias(name)

    accepted, refused, sold, amount = (F.coalesce(name, F.lit(0)) for name in TALLIES)
    return rules.distinct().join(sums, "rule_id", "left").select(
        "rule_id", "increment", "maximum_bid_limit",
        F.when(~judged, MISSING_RULE_CODE).cast("int").alias("error_code"),
        result(accepted, "bigint", "accepted_bids"),
        result(refused + always, "bigint", "refused_bids"),
        result(sold, "bigint", "sold_auctions"),
        result(amount / ledger.UNIT, "decimal(38,4)", "sold_amount"),
    )
