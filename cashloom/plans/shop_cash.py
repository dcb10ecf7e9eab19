"""Process staged shop cash: detect duplicate files, resolve payers and post payments."""

from pyspark.sql import DataFrame

from cashloom import codes
from cashloom.operators import duplicates, payers, shop_payments
from cashloom.plans.books import SHOP, Posting
from cashloom.session import materialize
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Run, Store


def check_duplicate_files(
    store: Store, run: Run, *, against_history: bool = False
) -> DataFrame:
    """Mark newly loaded files as checked or duplicate, and return the results.

    By default new files are compared only with each other; ``against_history`` also compares
    them with files that previously passed the check.
    """
    run = run.step("check")
    if not store.is_done(run):
        files = store["payment_files"]
        lines = store["payment_lines"]
        results = materialize(duplicates.check_new_files(files, lines, against_history))
        # Log rows get this run's id, while the files keep the id of the run that loaded them.
        log_rows = results.drop("run_id")
        store.commit(
            run, append={"duplicate_log": log_rows}, merge={"payment_files": results}
        )
    return store.rows_of(run, "duplicate_log")


def resolve_customers(store: Store, run: Run) -> DataFrame:
    """Resolve the payer of staged lines that have none, and return how each line was matched."""
    run = run.step("resolve")
    if not store.is_done(run):
        unresolved = payers.filter_unresolved_lines(store["payment_lines"])
        lines = materialize(
            payers.resolve(unresolved, store["customers"], store["phone_services"])
        )
        resolved = lines.filter("customer_id IS NOT NULL")
        store.commit(
            run, append={"payer_log": lines}, merge={"payment_lines": resolved}
        )
    return store.rows_of(run, "payer_log")


def assign_payments(
    store: Store, run: Run, *, use_file_account: bool = False
) -> DataFrame:
    """Post the pending lines of checked files, close completed files, and return the outcomes.

    With ``use_file_account``, cash is posted to each report's own account instead of the shared one.
    """
    run = run.step("assign")
    if not store.is_done(run):
        lines = _get_unprocessed_lines(store.snapshot)
        unresolved = payers.filter_unresolved_lines(lines)
        file_statuses = shop_payments.compute_file_status(
            store["payment_files"], unresolved
        )
        completed_files = duplicates.filter_by_status(
            file_statuses, codes.FILE_PROCESSED
        )
        post_lines(store, lines, run, completed_files, use_file_account)
    return store.rows_of(run, "shop_outcomes")


def _get_unprocessed_lines(snapshot: Snapshot) -> DataFrame:
    """Return the unprocessed staged lines for reuse by several steps.

    If the table has uncompacted change files, every read would broadcast and reapply them, so the
    lines are materialized. Otherwise it is cheaper to push each step's filter down to Parquet.
    """
    lines = snapshot["payment_lines"].filter("processed IS NULL")
    return materialize(lines) if snapshot.files_of("payment_lines").changes else lines


def post_lines(
    store: Store,
    lines: DataFrame,
    run: Run,
    completed_files: DataFrame | None = None,
    use_file_account: bool = False,
) -> None:
    """Post the pending rows of the staged ``lines`` and update their status in one commit.

    Lines are validated before posting, so an invalid line gets an error message and does not block
    the others.
    """
    posting = Posting(
        store, SHOP, validate_staged_lines(store.snapshot, lines, use_file_account), run
    )
    if posting.unpostable is not None:
        validated = shop_payments.reject_unpostable_lines(
            posting.lines, posting.unpostable
        )
        posting = Posting(store, SHOP, validated, run)
    outcomes = shop_payments.build_line_outcomes(
        posting.lines, posting.allocation.payments
    )
    upserts = {"payment_lines": shop_payments.marked_lines(posting.lines)}
    if completed_files is not None:
        upserts["payment_files"] = completed_files
    posting.commit(append={"shop_outcomes": outcomes}, merge=upserts)


def validate_staged_lines(
    snapshot: Snapshot, lines: DataFrame, use_file_account: bool = False
) -> DataFrame:
    """Return the pending rows of the staged ``lines``, each marked as postable or rejected."""
    pending = shop_payments.get_pending_lines(snapshot["payment_files"], lines)
    return shop_payments.validate_pending_lines(
        pending, snapshot["customers"], use_file_account
    )


def get_postable_lines(snapshot: Snapshot) -> DataFrame:
    """Return the payments that `assign_payments` would post."""
    return shop_payments.postable(
        validate_staged_lines(snapshot, snapshot["payment_lines"])
    )
