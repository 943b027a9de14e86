"""Exact money arithmetic.

Money is ``decimal(19,4)``. Python floats never enter an expression: every
literal is a ``Decimal`` so Spark keeps decimal arithmetic, and assignments
round half up to four places like a money column does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from agora.schemas import MONEY, MONEY_SUM

# Bid rules: the minimum raise over the current price, and the cap as a
# multiple of the list price.
DEFAULT_INCREMENT = Decimal("0.05")
DEFAULT_MAXIMUM_BID_LIMIT = Decimal("1.0")

# Default initial price as a share of the list price: bought-in products
# (make_flag false) start at 75%, products made in house (or unknown) at 50%.
BOUGHT_IN_SHARE = Decimal("0.75")
MADE_IN_HOUSE_SHARE = Decimal("0.5")

UNITS_PER_MONEY = 10_000


def lit_money(value: Decimal | str | int) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def to_money(col: Column) -> Column:
    """Round to four places (half up) and type as money."""
    return F.round(col, 4).cast(MONEY)


def money_sum(col: Column) -> Column:
    """Sum of money, nulls ignored, null when every value is null."""
    return F.sum(col).cast(MONEY_SUM)


def to_units(col: Column) -> Column:
    """Money as an exact count of ten-thousandths (raises on overflow)."""
    return (col * F.lit(UNITS_PER_MONEY)).cast("bigint")


def from_units(col: Column) -> Column:
    """Inverse of ``to_units``."""
    return (col.cast("decimal(19,0)") / F.lit(UNITS_PER_MONEY)).cast(MONEY)


def units(value: Decimal) -> int:
    """A money value as ten-thousandths, checked to be exact."""
    scaled = Decimal(value) * UNITS_PER_MONEY
    if scaled != scaled.to_integral_value():
        raise ValueError(f"{value} has more than four decimal places")
    return int(scaled)
