"""Reverse receipts that were posted in error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cashloom.operators import posting, reversals
from cashloom.operators.joins import Batch, skew_aware_join
from cashloom.session import materialize
from cashloom.sources.store import Run, Store


def reverse_wrong_receipts(store: Store, run: Run) -> DataFrame:
    """Reverse the receipts posted twice, from duplicate files or for declined charges.

    Reopens the invoices they paid and restores customer balances in one commit, then returns the
    new ``reversals`` rows. Those rows prevent later runs from reversing a receipt again. The
    original receipts and cash details are unchanged, and other receipts are not reallocated.
    """
    run = run.step("reverse")
    if not store.is_done(run):
        invalid_receipts = reversals.find_invalid_receipts(
            store["receipts"], store["payment_files"], store["request_lines"]
        )
        to_reverse = Batch.of(
            invalid_receipts.join(store["reversals"], "caxact", "left_anti"), "caxact"
        )
        all_details = store["cash_details"].selectExpr(
            "cadxact AS caxact", "cadoxact AS ohxact", "cadamt_gl"
        )
        details = Batch.of(to_reverse.part_of(all_details), "ohxact")
        ledger_rows = materialize(details.part_of(store["ledger"]))
        matched_details = skew_aware_join(
            details.rows, ledger_rows, "ohxact", "left_semi"
        )
        negated_receipts = to_reverse.rows.withColumn("amount", -col("amount"))
        store.commit(
            run,
            append={
                "reversals": reversals.with_restored_amounts(
                    to_reverse.rows, matched_details
                )
            },
            merge={
                "ledger": reversals.reopen_ledger_rows(ledger_rows, details.rows),
                "customers": posting.deduct_payments_from_balances(
                    store["customers"], negated_receipts
                ),
            },
        )
    return store.rows_of(run, "reversals")
