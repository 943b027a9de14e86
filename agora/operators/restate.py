"""Days whose auction results change once commands that became known later are applied.

Every command has two times: when it happened (``ts``) and when it became
known. A day's first results rest on what was known by its end, its final
ones on everything that happened by then. Both come from one ordered pass:
where a command is still unknown at the end of a day, the product's state
splits in two from there to the end of that day, one with and one without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.money import units
from agora.functions.shipping import ship_task_code
from agora.functions.time import MICROS_PER_DAY
from agora.operators import ledger
from agora.operators import replay as RP
from agora.operators.auction import BidRules

CHANGES = (
    "day int, auction_id bigint, first_status string, final_status string, "
    "first_winning_customer_id bigint, final_winning_customer_id bigint"
)


class Run(ledger.Fold):
    """A product's state, with what became of its auctions since the run began."""

    def __init__(self, increment: int):
        super().__init__(increment)
        self.results: dict[int, tuple[str, int | None]] = {}

    def _emit(self, command_id, kind, product_id, customer_id, auction_id, accepted, *_, status_after=None, winner=None, **__):
        if accepted:
            self.results[auction_id] = (status_after, winner)

    def branch(self) -> Run:
        """A run that goes on from here by itself."""
        run = Run(self.increment)
        run.product, run.last_command = self.product, self.last_command
        if self.live():
            run.auction = ledger.Auction.from_tuple(self.auction.to_tuple())
            run.results[run.auction.auction_id] = (ledger.ACTIVE, None)
        return run


def changed_days(batches: Iterator[pa.RecordBatch], increment: int) -> Iterator[pa.RecordBatch]:
    """Walk sorted commands with the time ``known_us``; yields the rows of CHANGES.

    A product has two more runs for each day on which something is missing, so
    memory grows with the days that a command is late, not with the log.
    """
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    fields = [field.split()[0] for field in CHANGES.split(", ")]
    main, open_days, rows = Run(increment), {}, []

    def finish(before: int | None) -> None:
        for day in [day for day in open_days if before is None or day < before]:
            first, final = (run.results for run in open_days.pop(day))
            for auction in first.keys() | final.keys():
                one, other = first.get(auction, (None, None)), final.get(auction, (None, None))
                if one != other:
                    rows.append((day, auction, one[0], other[0], one[1], other[1]))

    for batch in batches:
        for command, known in zip(ledger.commands(batch), ledger.python_values(batch.column("known_us"))):
            day = command[1] // MICROS_PER_DAY
            finish(None if command[0] != main.product else day)
            if command[0] != main.product:
                main.end_product()
                main.product, main.last_command = command[0], None
            for late in range(day, known // MICROS_PER_DAY):
                if late not in open_days:
                    open_days[late] = main.branch(), main.branch()
            for late, (first, final) in open_days.items():
                final.apply(*command)
                if known < (late + 1) * MICROS_PER_DAY:
                    first.apply(*command)
            main.results.clear()
            main.apply(*command)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], fields)
            rows.clear()
    finish(None)
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], fields)


def restated_days(
    commands: DataFrame, arrivals: DataFrame, products: DataFrame, customers: DataFrame, rules: BidRules = BidRules()
) -> DataFrame:
    """Per day and auction: status and winner as known at the day's end, and with all commands, where they differ.

    A command without a row in ``arrivals`` is known from its own time on.
    Days (UTC) are those on which some command happened. An auction that only
    one of the two tables has is null in the other.
    """
    ship_task_code("agora.operators.ledger", "agora.operators.restate")
    increment = units(rules.increment)
    fold_input, _ = RP.prepare_commands(commands, products, customers, rules)
    known = arrivals.select("command_id", F.unix_micros("arrived_at").alias("known_us"))
    timed = fold_input.join(known, "command_id", "left").withColumn("known_us", F.coalesce("known_us", "ts_us"))

    def run(batches):
        return changed_days(batches, increment)

    width = RP.fold_width(commands.sparkSession, commands)
    changes = RP.in_order(timed, width=width).mapInArrow(run, CHANGES)
    happened = commands.select(F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_DAY)).cast("int").alias("day")).distinct()
    return changes.join(happened, "day", "left_semi").withColumn("day", F.date_from_unix_date("day"))
