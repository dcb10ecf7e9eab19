"""Post a batch of lines to the accounting tables. Shared by the card and shop jobs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from cashloom.operators import posting, responses, shop_payments
from cashloom.operators.allocation import Allocation, allocate
from cashloom.operators.code_lists import get_ledger_currency
from cashloom.operators.joins import Batch
from cashloom.operators.ledger import is_open_invoice
from cashloom.session import run_concurrently, materialize_with_metrics
from cashloom.sources.store import Run, Store


@dataclass(frozen=True)
class PaymentChannel:
    """Channel-specific functions for selecting payment lines and building their receipts."""

    payments: Callable[[DataFrame], DataFrame]
    receipts: Callable[[DataFrame, datetime], DataFrame]


CARD = PaymentChannel(responses.card_payments, responses.receipts)
SHOP = PaymentChannel(shop_payments.postable, shop_payments.receipts)


class Posting:
    """The store changes from posting a channel's lines. Each part is computed lazily, once."""

    def __init__(
        self, store: Store, channel: PaymentChannel, lines: DataFrame, run: Run
    ):
        self._store = store
        self._tables = store.snapshot
        self._channel = channel
        self._incoming = lines
        self._run = run

    @property
    def lines(self) -> DataFrame:
        """All lines, each with a preassigned receipt id that is used only if it is a payment."""
        return self._batch.rows

    @property
    def payments(self) -> DataFrame:
        return self._channel.payments(self.lines)

    @cached_property
    def allocation(self) -> Allocation:
        max_rows = self._batch.count + self._invoices.count
        steps = allocate(self.payments, self._invoices.rows, at_most=max_rows).steps
        steps_with_ids = posting.with_advance_ids(steps, self._tables.last_id("ledger"))
        return Allocation(steps_with_ids).materialized()

    @cached_property
    def receipts(self) -> DataFrame:
        return self._channel.receipts(self.allocation.payments, self._run.at)

    @cached_property
    def cash_details(self) -> DataFrame:
        return posting.cash_details(
            posting.split_payments(self.allocation), self._currency, self._run.at
        )

    @cached_property
    def advances(self) -> DataFrame:
        return posting.advances(self.receipts)

    @cached_property
    def paid_invoices(self) -> DataFrame:
        return posting.paid_invoices(self._invoices.rows, self.allocation.visits)

    @property
    def balances(self) -> DataFrame:
        return self._measured_balances[0]

    @cached_property
    def unpostable(self) -> DataFrame | None:
        """The keys of the lines that would make a balance overflow; None if all can be posted."""
        # Overflows are rare, so compute the commit's inputs concurrently with the check.
        spark, snapshot = self._store.spark, self._tables
        lookups = [lambda: snapshot.last_id("ledger"), lambda: self._currency]
        run_concurrently(spark, [lambda: self._batch, *lookups])
        run_concurrently(spark, [lambda: self.balances, lambda: self.allocation])
        balances, overflow_count = self._measured_balances
        return posting.unpostable(self.payments, balances) if overflow_count else None

    def commit(
        self, append: Mapping[str, DataFrame], merge: Mapping[str, DataFrame]
    ) -> None:
        """Atomically commit the postings and the channel's updates marking the lines processed."""
        self._store.commit(
            self._run,
            append={
                "cash_details": self.cash_details,
                "receipts": self.receipts,
                "ledger": self.advances,
                **append,
            },
            merge={"ledger": self.paid_invoices, "customers": self.balances, **merge},
        )

    @cached_property
    def _batch(self) -> Batch:
        lines_with_ids = posting.with_receipt_ids(
            self._incoming, self._tables.last_id("receipts")
        )
        return Batch.of(lines_with_ids, "customer_id")

    @cached_property
    def _invoices(self) -> Batch:
        """The payers' open invoices, the only ledger rows needed downstream."""
        open_invoices = self._tables["ledger"].filter(is_open_invoice())
        return Batch.of(self._batch.part_of(open_invoices), "customer_id")

    @cached_property
    def _measured_balances(self) -> tuple[DataFrame, int]:
        payers = self._batch.part_of(self._tables["customers"])
        balances, metrics = materialize_with_metrics(
            posting.deduct_payments_from_balances(payers, self.payments),
            overflows=count_if(posting.balance_overflows()),
        )
        return balances, metrics["overflows"]

    @cached_property
    def _currency(self) -> str:
        return get_ledger_currency(self._tables["billing_codes"])
