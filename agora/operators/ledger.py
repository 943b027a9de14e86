"""The per-product auction state machine that judges commands in order.

Bid acceptance is a fold, not a window: the minimum next bid depends on the
last *accepted* bid, so each product's commands must be applied one after
another. Spark does everything around it (de-duplication, eligibility and
customer lookups, default prices, partitioning by product and sorting by
``(ts, command_id)``); this module only walks one sorted partition and keeps
the state of the product it is on. Memory is one product's state, never a
whole group: a hot product costs time in one task, not memory.

Money is carried as integer ten-thousandths and time as epoch microseconds,
so every comparison is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ACTIVE, SOLD, EXPIRED, CANCELLED = "Active", "Sold", "Expired", "Cancelled"

# Operation codes of the fold input. SEED carries a snapshot's current
# auction into the fold; it sorts first within its product.
SEED, LIST, BID, CANCEL, CLOSE = 0, 1, 2, 3, 4
STRANGER_BID = 5  # a BID of someone who is no customer
KIND_OF = (None, "LIST", "BID", "CANCEL", "CLOSE", "BID")

UNIT = 10_000  # of money and of rates

# Error codes of rejected bids.
INVALID_PRODUCT_CODE = 50011
NO_ACTIVE_AUCTION_CODE = 50003
EXPIRED_CODE = 50004
TOO_LOW_CODE = 50005

# What only listings and seeds carry. Together they are one column of the fold's input, null for all
# other commands: a busy product's commands are sorted in one task, so every column costs memory there.
TERMS = ("init", "expire_us", "seed_auction_id", "seed_high", "seed_best_id", "seed_best_customer", "seed_bids")

FOLD_OUTPUT_DDL = (
    "command_id bigint, kind string, product_id bigint, customer_id bigint, auction_id bigint, "
    "accepted boolean, reason string, error_code int, stored bigint, status_after string, "
    "ts_us bigint, event_us bigint, winner bigint, init bigint, expire_us bigint, best_id bigint, bids bigint, "
    "outbid_customer bigint, outbid_amount bigint"
)

OUTPUT_FIELDS = [
    ("command_id", pa.int64()),
    ("kind", pa.string()),
    ("product_id", pa.int64()),
    ("customer_id", pa.int64()),
    ("auction_id", pa.int64()),
    ("accepted", pa.bool_()),
    ("reason", pa.string()),
    ("error_code", pa.int32()),
    ("stored", pa.int64()),
    ("status_after", pa.string()),
    ("ts_us", pa.int64()),
    ("event_us", pa.int64()),
    ("winner", pa.int64()),
    ("init", pa.int64()),
    ("expire_us", pa.int64()),
    ("best_id", pa.int64()),
    ("bids", pa.int64()),
    ("outbid_customer", pa.int64()),
    ("outbid_amount", pa.int64()),
]
FOLD_OUTPUT = pa.schema(OUTPUT_FIELDS)

# kind of the rows that carry a product's open auction to the next batch
STATE_KIND = "STATE"


def python_values(column: pa.Array) -> list:
    """The column's values as ``to_pylist`` gives them, converted as a whole: value by value takes longer than the fold."""
    if column.null_count == len(column):
        return [None] * len(column)
    boolean = pa.types.is_boolean(column.type)
    if column.null_count == 0 or not (boolean or pa.types.is_integer(column.type)):
        return column.to_numpy(zero_copy_only=False).tolist()
    # Numbers with nulls would become floats.
    values = column.fill_null(False if boolean else 0).to_numpy(zero_copy_only=False).astype(object)
    values[column.is_null().to_numpy(zero_copy_only=False)] = None
    return values.tolist()


def commands(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch of fold input, as ``Fold.apply`` takes them."""
    product, ts, command, op, customer, amount, cap = (
        python_values(batch.column(name))
        for name in ("product_id", "ts_us", "command_id", "op", "customer_id", "amount", "cap")
    )
    kind = [KIND_OF[code] for code in op]
    customer_ok = [code == BID for code in op]
    if STRANGER_BID in op:
        op = [BID if code == STRANGER_BID else code for code in op]
    terms = [python_values(column) for column in batch.column("terms").flatten()]
    return zip(product, ts, command, op, kind, customer, customer_ok, amount, cap, *terms)


class Auction:
    """The current auction of one product."""

    __slots__ = ("auction_id", "init", "expire_us", "status", "high", "best_amount", "best_id", "best_customer", "bids")

    def __init__(self, auction_id, init, expire_us, high=None, best_id=None, best_customer=None, bids=0):
        self.auction_id = auction_id
        self.init = init
        self.expire_us = expire_us
        self.status = ACTIVE
        self.high = high
        self.best_amount = high
        self.best_id = best_id
        self.best_customer = best_customer
        self.bids = bids

    def to_tuple(self) -> tuple:
        return tuple(getattr(self, name) for name in self.__slots__)

    @classmethod
    def from_tuple(cls, values: tuple) -> "Auction":
        auction = cls.__new__(cls)
        for name, value in zip(cls.__slots__, values):
            setattr(auction, name, value)
        return auction

    def due(self, at_us: int) -> bool:
        return self.expire_us is not None and self.expire_us <= at_us

    def record_bid(self, bid_id: int, customer_id: int, amount: int) -> None:
        self.bids += 1
        self.high = amount if self.high is None else max(self.high, amount)
        if self.best_amount is None or amount > self.best_amount or (
            amount == self.best_amount and bid_id < self.best_id
        ):
            self.best_amount, self.best_id, self.best_customer = amount, bid_id, customer_id


class Fold:
    """Judge sorted commands of many products, one product at a time.

    ``close_at_cap``: a bid stored at the cap sells the auction (otherwise
    the auction stays Active and keeps taking capped bids).
    ``auto_close``: before each command, and after a product's last command
    up to ``horizon_us``, an Active auction past its expiry closes by itself
    (Sold to the best bid, or Expired), dated at its expiry.
    ``keep_sold``: a sold auction stays the product's auction for later bids
    of the batch (they are refused with its auction_id), as when one batch
    of bids is judged against a snapshot.
    ``emit_state``: after a product's last command, emit a ``STATE`` row
    with its open auction (auction_id null when none), to seed the next batch.
    """

    def __init__(self, increment: int, close_at_cap: bool = True, auto_close: bool = False,
                 horizon_us: int | None = None, keep_sold: bool = False, emit_state: bool = False):
        self.increment = increment
        self.close_at_cap = close_at_cap
        self.auto_close = auto_close
        self.horizon_us = horizon_us
        self.keep_sold = keep_sold
        self.emit_state = emit_state
        self.product = None
        self.last_command = None
        self.auction: Auction | None = None
        self.out: list[tuple] = []  # rows of OUTPUT_FIELDS

    # -- output

    def _emit(self, command_id, kind, product_id, customer_id, auction_id, accepted, reason=None,
              error_code=None, stored=None, status_after=None, ts_us=None, event_us=None, winner=None,
              init=None, expire_us=None, best_id=None, bids=None, outbid=(None, None)):
        self.out.append((command_id, kind, product_id, customer_id, auction_id, accepted, reason, error_code, stored,
                         status_after, ts_us, event_us, winner, init, expire_us, best_id, bids, *outbid))

    def flush(self) -> pa.RecordBatch | None:
        if not self.out:
            return None
        batch = pa.RecordBatch.from_arrays(
            [pa.array(values, type=dtype) for values, (_, dtype) in zip(zip(*self.out), OUTPUT_FIELDS)],
            schema=FOLD_OUTPUT,
        )
        self.out = []
        return batch

    # -- state changes

    def live(self) -> Auction | None:
        a = self.auction
        return a if a is not None and a.status == ACTIVE else None

    def _close(self, a: Auction, at_us: int) -> str:
        a.status = SOLD if a.bids else EXPIRED
        return a.status

    def close_due(self, until_us: int | None) -> None:
        a = self.live()
        if a is not None and until_us is not None and a.due(until_us):
            status = self._close(a, a.expire_us)
            winner = a.best_customer if status == SOLD else None
            self._emit(None, None, self.product, None, a.auction_id, True, status_after=status,
                       event_us=a.expire_us, winner=winner)

    def end_product(self) -> None:
        if self.auto_close and self.product is not None:
            self.close_due(self.horizon_us)
        if self.emit_state and self.product is not None:
            a = self.live()
            if a is None:
                # The product was seen and has nothing open: its old seed ends.
                self._emit(None, STATE_KIND, self.product, None, None, None)
            else:
                self._emit(None, STATE_KIND, self.product, None, a.auction_id, None, stored=a.high,
                           winner=a.best_customer, init=a.init, expire_us=a.expire_us, best_id=a.best_id,
                           bids=a.bids)
        self.product = None
        self.auction = None

    # -- one command

    def apply(self, product_id, ts_us, command_id, op, kind, customer_id, customer_ok, amount, cap, init,
              expire_us, seed_auction_id, seed_high, seed_best_id, seed_best_customer, seed_bids) -> None:
        if product_id != self.product:
            self.end_product()
            self.product = product_id
            self.last_command = None
        elif command_id == self.last_command:
            # a redelivered copy: sorted input puts it right after the original
            return
        self.last_command = command_id
        if op == SEED:
            self.auction = Auction(seed_auction_id, init, expire_us, seed_high, seed_best_id,
                                   seed_best_customer, seed_bids or 0)
            return
        if self.auto_close:
            self.close_due(ts_us)
        a = self.live()
        emit = self._emit
        if op == BID:
            if a is None:
                held = self.auction if self.keep_sold else None
                emit(command_id, kind, product_id, customer_id, held.auction_id if held else None, False,
                     "no_active_auction", NO_ACTIVE_AUCTION_CODE, ts_us=ts_us)
            elif a.due(ts_us):
                emit(command_id, kind, product_id, customer_id, a.auction_id, False, "expired", EXPIRED_CODE,
                     ts_us=ts_us)
            else:
                current = a.init if a.high is None else a.high
                min_next = current + self.increment
                offer = min_next if amount is None else amount
                if offer < min_next:
                    emit(command_id, kind, product_id, customer_id, a.auction_id, False, "too_low",
                         TOO_LOW_CODE, ts_us=ts_us)
                    return
                if offer > cap:
                    offer = cap
                if not customer_ok:
                    emit(command_id, kind, product_id, customer_id, a.auction_id, False, "invalid_customer",
                         ts_us=ts_us)
                    return
                outbid = a.best_customer, a.best_amount
                a.record_bid(command_id, customer_id, offer)
                if self.close_at_cap and offer == cap:
                    a.status = SOLD
                    emit(command_id, kind, product_id, customer_id, a.auction_id, True, stored=offer,
                         status_after=SOLD, ts_us=ts_us, event_us=ts_us, winner=customer_id, outbid=outbid)
                else:
                    emit(command_id, kind, product_id, customer_id, a.auction_id, True, stored=offer,
                         status_after=ACTIVE, ts_us=ts_us, outbid=outbid)
        elif op == LIST:
            if a is not None:
                emit(command_id, kind, product_id, customer_id, None, False, "already_active", ts_us=ts_us)
            else:
                self.auction = Auction(command_id, init, expire_us)
                emit(command_id, kind, product_id, customer_id, command_id, True, status_after=ACTIVE,
                     ts_us=ts_us, init=init, expire_us=expire_us)
        elif op == CANCEL:
            if a is None:
                emit(command_id, kind, product_id, customer_id, None, False, "no_active_auction", ts_us=ts_us)
            else:
                a.status = CANCELLED
                emit(command_id, kind, product_id, customer_id, a.auction_id, True, status_after=CANCELLED,
                     ts_us=ts_us, event_us=ts_us)
        elif op == CLOSE:
            if a is None:
                emit(command_id, kind, product_id, customer_id, None, False, "no_active_auction", ts_us=ts_us)
            elif not a.due(ts_us):
                emit(command_id, kind, product_id, customer_id, a.auction_id, False, "not_expired", ts_us=ts_us)
            else:
                status = self._close(a, ts_us)
                emit(command_id, kind, product_id, customer_id, a.auction_id, True, status_after=status,
                     ts_us=ts_us, event_us=ts_us, winner=a.best_customer if status == SOLD else None)
        else:
            raise ValueError(f"unknown operation {op}")


class Tally(Fold):
    """Counts what one set of bid rules does, without a row per command."""

    def __init__(self, increment: int):
        super().__init__(increment)
        self.accepted = self.refused = self.sold = self.amount = 0

    def _emit(self, command_id, kind, product_id, customer_id, auction_id, accepted, *_, status_after=None, **__):
        if kind == "BID":
            self.accepted += accepted
            self.refused += not accepted
        if accepted and status_after == SOLD:
            self.sold += 1
            self.amount += self.auction.best_amount


def bid_cap(limit: int, list_price: int) -> int:
    """``limit`` (ten-thousandths) times the list price, rounded half up, away from zero."""
    product = limit * list_price
    cap = (2 * abs(product) + UNIT) // (2 * UNIT)
    return cap if product >= 0 else -cap


def tally_batches(batches: Iterator[pa.RecordBatch], rules: list[tuple[int, int, int]]) -> Iterator[pa.RecordBatch]:
    """Walk one sorted partition once, with a state for each rule (id, increment, limit); yields a row per rule.

    The input's ``cap`` holds the list price.
    """
    tallies = [(Tally(increment), limit) for _, increment, limit in rules]
    at = -len(TERMS) - 1
    for batch in batches:
        for row in commands(batch):
            for tally, limit in tallies:
                tally.apply(*row[:at], bid_cap(limit, row[at]), *row[at + 1 :])
    columns = zip(*[(t.accepted, t.refused, t.sold, t.amount) for t, _ in tallies])
    yield pa.RecordBatch.from_arrays(
        [pa.array([rule[0] for rule in rules], pa.int64()), *(pa.array(values, pa.int64()) for values in columns)],
        ["rule_id", "accepted", "refused", "sold", "amount"],
    )


def fold_batches(batches: Iterator[pa.RecordBatch], increment: int, close_at_cap: bool, auto_close: bool,
                 horizon_us: int | None, keep_sold: bool, emit_state: bool = False) -> Iterator[pa.RecordBatch]:
    """Apply the sorted rows of one partition; yields the outcome batches."""
    fold = Fold(increment, close_at_cap, auto_close, horizon_us, keep_sold, emit_state)
    for batch in batches:
        for row in commands(batch):
            fold.apply(*row)
        out = fold.flush()
        if out is not None:
            yield out
    fold.end_product()
    out = fold.flush()
    if out is not None:
        yield out
