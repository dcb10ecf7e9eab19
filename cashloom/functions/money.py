"""Exact decimal arithmetic for money. Amounts are never converted to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when, zeroifnull

from cashloom.functions.columns import ColumnLike, column

MONEY = "decimal(18,2)"
MAX_MONEY = Decimal("9999999999999999.99")


def to_money(amount: ColumnLike) -> Column:
    """Cast an amount to the money type, preserving nulls."""
    return column(amount).cast(MONEY)


def money_or_zero(amount: ColumnLike) -> Column:
    """Cast an amount to the money type, replacing null with 0."""
    return to_money(zeroifnull(amount))


def total(amount: ColumnLike, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if there are none."""
    return money_or_zero(
        F.sum(amount if condition is None else when(condition, column(amount)))
    )


def to_major(minor: ColumnLike) -> Column:
    """Convert minor currency units, as used by the bank, to major units."""
    return to_money(column(minor) * lit(Decimal("0.01")))


def to_minor(major: ColumnLike) -> Column:
    """Convert major currency units to minor units."""
    return (column(major) * 100).cast("bigint")
