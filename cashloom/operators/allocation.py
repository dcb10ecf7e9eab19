"""FIFO allocation of payments to invoices.

Running totals turn each customer's payable invoices (in id order) and payments (in posting order)
into intervals of cumulative amount. A payment is applied to the invoices it overlaps. Every
overlap begins at the start of a payment or an invoice, so one pass over the sorted start offsets
finds them all. The work is linear in payments plus invoices, with no pairwise comparison.

    invoices  |----- 60 -----|--- 40 ---|-- 30 --|
    payments  |------- 70 -----|------- 80 ----------|
    applied   |      60      |10|   30  |   30   | 20 left over as an advance
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from cashloom.functions.money import to_money
from cashloom.operators.joins import Batch
from cashloom.operators.ledger import is_open_invoice, is_payable
from cashloom.operators.running import WindowPass, latest, running, running_sum
from cashloom.session import materialize
from cashloom.settings import Settings

LINE_KEY = ("file_id", "line_num")


@dataclass(frozen=True)
class Allocation:
    """The result of allocating payments to invoices. All views include the payment columns."""

    steps: DataFrame

    def materialized(self) -> "Allocation":
        """Return a materialized copy, so that the views don't recompute the allocation."""
        return replace(self, steps=materialize(self.steps))

    @property
    def visits(self) -> DataFrame:
        """One row per matched payment and invoice, with ``ohxact``, ``ohglar`` and ``applied``.

        ``remaining`` and ``unspent`` are the resulting invoice and payment balances. A payment
        exhausted exactly at the end of an invoice also gets a zero allocation to the next one,
        unless ``keep_zero_allocations`` is disabled.
        """
        return self.steps.filter("ohxact IS NOT NULL").drop(
            "is_first", "advance", "was_owing"
        )

    @property
    def payments(self) -> DataFrame:
        """One row per payment, with ``applied``, the unapplied ``advance`` and ``was_owing``.

        ``was_owing`` is true if the customer had an open invoice of any type just before it.
        """
        return (
            self.steps.filter("is_first")
            .withColumn("applied", to_money(col("amount") - col("advance")))
            .drop("is_first", "ohxact", "ohglar", "remaining", "unspent")
        )


def allocate(
    payments: DataFrame,
    ledger: DataFrame,
    order: Sequence[str] = LINE_KEY,
    at_most: float = math.inf,
) -> Allocation:
    """Apply each customer's payments, sorted by ``order``, to their outstanding payable invoices.

    ``payments`` must have a ``customer_id`` and a non-negative ``amount``. The ``order`` columns
    must be unique within a customer. ``at_most`` is an upper bound on the combined row count of
    both inputs, which lets small batches skip skew detection.
    """
    invoices = ledger.filter(is_open_invoice() & isnotnull("customer_id")).select(
        "customer_id",
        lit(False).alias("is_payment"),
        "ohxact",
        "ohglar",
        when(is_payable(), col("ohopnamt_gl")).alias("due"),
    )
    payment_columns = [name for name in payments.columns if name != "customer_id"]
    events = payments.select(
        "customer_id",
        lit(True).alias("is_payment"),
        struct(*payment_columns).alias("cash"),
    ).unionByName(invoices, allowMissingColumns=True)

    # Invoices sort first, so on a payment row `owed` is the customer's full payable total.
    event_order = ["is_payment", "ohxact", *(f"cash.{name}" for name in order)]
    totals_pass = WindowPass(
        event_order,
        {
            "owed": running_sum(zeroifnull("due")),
            "paid": running_sum("cash.amount"),
            "unpayable": running_sum(expr("IF(NOT is_payment AND due IS NULL, 1, 0)")),
        },
    )
    intervals_pass = WindowPass(
        [expr("IF(is_payment, paid - cash.amount, owed - due)"), *event_order],
        {
            "invoice": latest(
                expr(
                    "IF(due > 0, struct(ohxact, ohglar, owed - due AS lo, owed AS hi), NULL)"
                )
            ),
            "payment": latest(
                expr(
                    "IF(is_payment, struct(cash, paid - cash.amount AS lo, paid AS hi), NULL)"
                )
            ),
        },
    )

    overlap_end = least("invoice.hi", "payment.hi")
    applied = overlap_end - greatest("invoice.lo", "payment.lo")
    has_overlap = expr("invoice.lo <= payment.hi AND invoice.hi > payment.lo")
    if not Settings.current().keep_zero_allocations:
        has_overlap &= applied > 0
    allocation_columns = {
        "ohxact": col("invoice.ohxact"),
        "ohglar": col("invoice.ohglar"),
        "applied": to_money(applied),
        "remaining": to_money(col("invoice.hi") - overlap_end),
        "unspent": to_money(col("payment.hi") - overlap_end),
    }
    steps = running(
        events, ["customer_id"], totals_pass, intervals_pass, at_most=at_most
    )
    return Allocation(
        steps.filter(col("is_payment") | has_overlap).select(
            "customer_id",
            "payment.cash.*",
            *(
                when(has_overlap, value).alias(name)
                for name, value in allocation_columns.items()
            ),
            col("is_payment").alias("is_first"),
            to_money(expr("greatest(paid - greatest(payment.lo, owed), 0)")).alias(
                "advance"
            ),
            expr("unpayable > 0 OR payment.lo < owed").alias("was_owing"),
        )
    )


def allocate_batch(
    payments: DataFrame, ledger: DataFrame, order: Sequence[str] = LINE_KEY
) -> Allocation:
    """Run `allocate`, reading each input once and shuffling only the paying customers' invoices."""
    batch = Batch.of(payments, "customer_id")
    invoices = Batch.of(batch.part_of(ledger.filter(is_open_invoice())), "customer_id")
    return allocate(
        batch.rows, invoices.rows, order, at_most=batch.count + invoices.count
    )
