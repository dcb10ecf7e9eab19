"""Multi-job pipelines, including the nightly close, plus reconciliation and reversal queries."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators.joins import skew_aware_join
from cashloom.operators.ledger import with_debt
from cashloom.plans import journal, nightly, reverse, shop_cash
from cashloom.queries.rehearsal import (
    read_archive_by_path,
    get_business_run,
    restore_landing_tree,
    create_scratch_store,
)
from cashloom.reports import controls
from cashloom.session import new_scratch_path
from cashloom.sources.landing import SHOP_AREA


def shop_cash_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, check, resolve and post shop cash, then return one row per staged file.

    Each job reads the previous job's committed output, so new reports are checked together with
    the pending files and are posted after them. ``posted``, ``rejected`` and the amount columns
    cover this run only.
    """
    store = create_scratch_store(spark, data_dir)
    landing = restore_landing_tree(store.snapshot, SHOP_AREA)
    return nightly.shop_cash_end_to_end(store, landing, get_business_run(spark))


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle bank responses, post shop cash and request debits for the remaining debt.

    Both channels are posted before the requests are created, so customers are not debited for
    amounts they have just paid. Returns one row per customer with this run's payments, their
    allocation, the updated balance and debt, and the new charges.
    """
    store = create_scratch_store(spark, data_dir)
    landing = restore_landing_tree(store.snapshot)
    outbox = new_scratch_path(spark, "outbox")
    return nightly.daily_close(store, landing, outbox, get_business_run(spark))


def posting_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the balanced journal for posting the pending card and shop payments, by account.

    The journal is handed off to accounting. A payment debits its cash account, and credits the
    accounts of the invoices it pays and the advances account. The journal is written only if each
    channel balances.
    """
    store = create_scratch_store(spark, data_dir)
    return journal.journalize_pending_payments(
        store, read_archive_by_path(store.snapshot), get_business_run(spark)
    )


def reconcile_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the pending shop cash and reconcile the changes, returning one row per payer.

    Receipts, cash details, the ledger and the stored balances are written separately. ``agrees``
    is true when all four changed by the same amount.
    """
    store = create_scratch_store(spark, data_dir)
    before = store.snapshot
    shop_cash.assign_payments(store, get_business_run(spark))
    return controls.reconcile_postings(before, store.snapshot)


def reverse_wrong_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse receipts that were posted in error, returning one row per receipt.

    This covers duplicate postings of a line, cash from duplicate files, and charges that the bank
    declined. The allocated amounts are ``restored`` to the ledger, except for the ``unplaced`` part
    whose ledger rows no longer exist. Each row also includes the customer's balance and debt after
    all reversals.
    """
    store = create_scratch_store(spark, data_dir)
    reversed_receipts = reverse.reverse_wrong_receipts(store, get_business_run(spark))
    balances = store["customers"].select("customer_id", "cscurbalance")
    with_balance = skew_aware_join(reversed_receipts, balances, "customer_id")
    return with_debt(with_balance, store["ledger"]).withColumnRenamed(
        "debt", "open_amount"
    )
