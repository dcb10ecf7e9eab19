"""Customer balances derived from the ledger: debt, open invoices and payable invoices.

*Debt* is the net of all ledger rows. *Open invoices* are unpaid invoices of any type. Payments
settle only *payable* invoices, so a customer can have both an advance and open invoices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from cashloom import codes
from cashloom.functions.money import money_or_zero, total
from cashloom.operators.joins import skew_aware_join
from cashloom.settings import Settings


def is_open_invoice() -> Column:
    """Return a predicate matching invoices with an outstanding balance."""
    return (col("ohstatus") == codes.INVOICE) & (col("ohopnamt_gl") > 0)


def is_payable() -> Column:
    """Return a predicate matching open invoices that payments may settle."""
    return is_open_invoice() & col("ohinvtype").isin(
        *Settings.current().payable_invoice_types
    )


def is_unused_advance() -> Column:
    """Return a predicate matching advances with an unapplied balance."""
    return (col("ohstatus") == codes.ADVANCE) & (col("ohopnamt_gl") < 0)


def filter_open_rows(ledger: DataFrame) -> DataFrame:
    """Return rows with a non-zero open amount. Most ledger rows are closed and can be skipped."""
    return ledger.filter("ohopnamt_gl != 0")


def compute_debts(ledger: DataFrame) -> DataFrame:
    """Return the net ``debt`` of each customer with open ledger rows."""
    return (
        filter_open_rows(ledger)
        .groupBy("customer_id")
        .agg(total("ohopnamt_gl").alias("debt"))
    )


def with_debt(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ``debt`` of each row's customer, or 0 if they have no open ledger rows."""
    return skew_aware_join(df, compute_debts(ledger), "customer_id").withColumn(
        "debt", money_or_zero("debt")
    )


def with_open_invoices(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``has_open_invoices`` and the ``payable`` total of each row's customer."""
    payable_totals = (
        ledger.filter(is_open_invoice())
        .groupBy("customer_id")
        .agg(total("ohopnamt_gl", is_payable()).alias("payable"))
    )
    return skew_aware_join(df, payable_totals, "customer_id").withColumns(
        {"has_open_invoices": isnotnull("payable"), "payable": money_or_zero("payable")}
    )
