"""Build the accounting records for posted payments, shared by the card and shop channels."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from cashloom import codes
from cashloom.functions.columns import timestamp_ntz_literal
from cashloom.functions.money import MAX_MONEY, to_money
from cashloom.operators.allocation import LINE_KEY, Allocation
from cashloom.operators.identifiers import serial_number
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.ledger import is_payable
from cashloom.operators.running import WindowPass, running, running_sum
from cashloom.settings import Settings

# A cash detail stores each amount in the document, ledger and payment currencies.
# Its exchange difference columns stay null because there is only one currency.
_UNITS = ("doc", "gl", "pay")
_EXCHANGE_DIFFERENCES = [
    "cadglar_exchange",
    "cadjcid_exchange",
    "glacode_diff",
    "jobcost_id_diff",
    "cadamt_exchange_gl",
    "taxamt_diff_gl",
]

# The receipt column that holds the source file id, by channel.
_SOURCE_COLUMNS = {"card": "request_file_id", "shop": "payment_file_id"}


def with_receipt_ids(payments: DataFrame, last_id: int) -> DataFrame:
    """Add each payment's ``serial`` number within its batch and a new receipt id, ``caxact``."""
    numbered = payments.withColumn("serial", serial_number(LINE_KEY))
    return numbered.withColumn("caxact", last_id + col("serial"))


def with_advance_ids(payments: DataFrame, last_id: int) -> DataFrame:
    """Add ``advance_id``, a ledger id reserved per ``serial`` for any unallocated amount."""
    return payments.withColumn("advance_id", last_id + col("serial"))


def receipt_kind_columns(kind: codes.ReceiptKind) -> dict[str, Column]:
    """Return the fields of a receipt kind as literal columns."""
    return {name: lit(value) for name, value in asdict(kind).items()}


def with_receipt_columns(
    payments: DataFrame,
    channel: str,
    run_at: datetime,
    channel_columns: Mapping[str, Column],
) -> DataFrame:
    """Add the columns common to all receipts, plus ``channel_columns``."""
    common_columns = {
        **dict.fromkeys(_SOURCE_COLUMNS.values(), lit(None)),
        _SOURCE_COLUMNS[channel]: col("file_id"),
        "caentdate": timestamp_ntz_literal(run_at),
        "cachkamt": col("amount"),
    }
    return payments.withColumns({**common_columns, **channel_columns})


def receipt_channel() -> Column:
    """Return a stored receipt's channel: ``card``, ``shop`` or ``unknown``."""
    branches = (
        when(isnotnull(source), channel) for channel, source in _SOURCE_COLUMNS.items()
    )
    return coalesce(*branches, lit("unknown"))


def advances(receipts: DataFrame) -> DataFrame:
    """Build a negative ledger row on the cash account of each receipt with an ``advance``."""
    credit = to_money(-col("advance"))
    return receipts.filter("advance > 0").select(
        *LINE_KEY,
        col("advance_id").alias("ohxact"),
        "customer_id",
        lit(codes.ADVANCE).alias("ohstatus"),
        lit(None).cast("int").alias("ohinvtype"),
        credit.alias("ohopnamt_gl"),
        credit.alias("ohopnamt_doc"),
        col("caglcash").alias("ohglar"),
        col("cachknum").alias("reference"),
        col("caentdate").alias("entdate"),
    )


def split_payments(allocation: Allocation) -> DataFrame:
    """Split each payment by destination, with ``kind`` set to ``full``, ``partial`` or ``advance``.

    ``applied`` is the split's amount, ``ohxact`` its invoice, and ``ohglar`` the credited account.
    """
    invoice_splits = allocation.visits.withColumn(
        "kind", expr("IF(remaining = 0, 'full', 'partial')")
    )
    advance_splits = allocation.payments.filter("advance > 0").withColumns(
        {
            "kind": lit("advance"),
            "ohglar": lit(Settings.current().advance_account),
            "applied": col("advance"),
        }
    )
    return invoice_splits.unionByName(
        advance_splits.drop("advance", "was_owing"), allowMissingColumns=True
    )


def cash_details(splits: DataFrame, currency: str, run_at: datetime) -> DataFrame:
    """Add the ``cash_details`` columns to `split_payments` rows, with no conversion or discount."""
    amount_columns = [
        f"{prefix}_{unit}" for prefix in ("cadamt", "cadcuramt") for unit in _UNITS
    ]
    assignments = [
        (["cadxact", "cadassocxact"], col("caxact")),
        (["cadoxact"], coalesce("ohxact", "advance_id")),
        (["cadglar"], col("ohglar")),
        (amount_columns, col("applied")),
        ([f"caddisamt_{unit}" for unit in _UNITS], to_money(lit(0))),
        (["payment_currency", "document_currency", "gl_currency"], lit(currency)),
        (["cadexpconvdate_exchange"], timestamp_ntz_literal(run_at)),
        (["cadconvdate_exchange_gl", "cadconvdate_exchange_doc"], lit(run_at.date())),
        (_EXCHANGE_DIFFERENCES, lit(None)),
        (["rec_version"], lit(1)),
    ]
    return splits.withColumns(
        {name: value for names, value in assignments for name in names}
    )


def paid_invoices(ledger: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the invoices in ``allocations``, with both open amounts set to the amount still due."""
    remaining_amounts = allocations.groupBy("ohxact").agg(
        F.min("remaining").alias("remaining")
    )
    return (
        ledger.filter(is_payable())
        .join(remaining_amounts, "ohxact")
        .withColumns(dict.fromkeys(["ohopnamt_gl", "ohopnamt_doc"], col("remaining")))
        .drop("remaining")
    )


def deduct_payments_from_balances(
    customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return paying customers with their balance reduced by the total paid, including advances.

    The new balance is exact even if it exceeds the table's range; see `balance_overflows`.
    """
    payment_totals = payments.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return customers.join(payment_totals, "customer_id").withColumn(
        "cscurbalance", col("cscurbalance") - col("paid")
    )


def balance_overflows() -> Column:
    """Check whether a balance from `deduct_payments_from_balances` is below ``-MAX_MONEY``."""
    return col("cscurbalance") < -MAX_MONEY


def unpostable(payments: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the keys of payments to exclude to avoid overflow in `deduct_payments_from_balances`.

    A payment is excluded if it alone exceeds the customer's headroom, or once the running total
    of the payments that individually fit exceeds it.
    """
    headroom = (col("cscurbalance") + col("paid") + MAX_MONEY).alias("room")
    limits = balances.filter(balance_overflows()).select("customer_id", headroom)
    candidates = skew_aware_join(payments, limits, "customer_id", "inner")
    total_pass = WindowPass(
        LINE_KEY, {"taken": running_sum(expr("IF(amount <= room, amount, 0)"))}
    )
    return (
        running(candidates, ["customer_id"], total_pass)
        .filter("amount > room OR taken > room")
        .select(*LINE_KEY)
    )
