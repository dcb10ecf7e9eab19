"""Write the general ledger journal."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cashloom.operators import posting, responses
from cashloom.operators.allocation import LINE_KEY, allocate_batch
from cashloom.operators.joins import Batch
from cashloom.operators.journal import build_journal, require_balanced
from cashloom.plans.settle import Settlement
from cashloom.plans.shop_cash import get_postable_lines
from cashloom.session import materialize
from cashloom.sources.store import Run, Store


def journalize(store: Store, run: Run) -> DataFrame:
    """Write and return the journal entries for the receipts committed by a run's jobs."""
    run_receipts = store["receipts"].filter(col("run_id").startswith(f"{run.id}/"))
    keyed_receipts = run_receipts.withColumns(
        {"cadxact": col("caxact"), "channel": posting.receipt_channel()}
    )
    receipts = Batch.of(keyed_receipts, "cadxact")
    details = receipts.part_of(store["cash_details"]).join(receipts.rows, "cadxact")
    entries = build_journal(
        receipts.rows.selectExpr("channel", "caglcash AS account", "cachkamt AS debit"),
        details.selectExpr("channel", "cadglar AS account", "cadamt_gl AS credit"),
    )
    return _write(store, run.step("journal"), entries)


def journalize_pending_payments(store: Store, files: DataFrame, run: Run) -> DataFrame:
    """Write and return the journal for settling ``files`` and then posting the staged shop cash.

    Nothing is posted. Both channels share one allocation, which applies card payments first.
    """
    columns = [*LINE_KEY, "customer_id", "amount", "caglcash"]
    card_payments = responses.card_payments(Settlement(store, files, run).lines)
    payments = card_payments.selectExpr("'card' AS channel", *columns).unionByName(
        get_postable_lines(store.snapshot).selectExpr("'shop' AS channel", *columns)
    )
    allocation = allocate_batch(
        payments, store["ledger"], ["channel", *LINE_KEY]
    ).materialized()
    entries = build_journal(
        allocation.payments.selectExpr(
            "channel", "caglcash AS account", "amount AS debit"
        ),
        posting.split_payments(allocation).selectExpr(
            "channel", "ohglar AS account", "applied AS credit"
        ),
    )
    return _write(store, run.step("journal-ahead"), entries)


def _write(store: Store, run: Run, entries: DataFrame) -> DataFrame:
    if not store.is_done(run):
        entries = materialize(entries)
        require_balanced(entries)
        store.commit(run, append={"journal": entries})
    return store.rows_of(run, "journal")
