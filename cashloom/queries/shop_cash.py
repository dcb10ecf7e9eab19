"""Queries for duplicate checks, payer resolution and posting of staged shop cash."""

from pyspark.sql import DataFrame, SparkSession

from cashloom import codes
from cashloom.operators import duplicates, payers, shop_payments
from cashloom.operators.allocation import LINE_KEY, Allocation, allocate_batch
from cashloom.operators.code_lists import with_status_text
from cashloom.operators.customers import with_responsible
from cashloom.operators.ledger import with_open_invoices
from cashloom.plans import shop_cash
from cashloom.plans.books import SHOP, Posting
from cashloom.queries.rehearsal import (
    get_business_run,
    read_tables,
    create_scratch_store,
)
from cashloom.reports import staging, suspense
from cashloom.session import materialize
from cashloom.sources.snapshot import Snapshot


def check_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark new files as checked or duplicate, then return one row per staged file.

    Shops resend reports, often under a different name. Among newly loaded files with the same total
    and line count, only the one with the lowest id proceeds to posting. ``amount`` and ``quantity``
    are null for files that were not compared.
    """
    store = create_scratch_store(spark, data_dir)
    compared_files = shop_cash.check_duplicate_files(
        store, get_business_run(spark)
    ).drop("file_status")
    files = store["payment_files"].join(compared_files, "file_id", "left")
    return files.select("file_id", "file_status", *duplicates.FINGERPRINT_COLUMNS)


def resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve payers by account code, falling back to phone number.

    Returns one row per previously unresolved line. A payment can't be posted until it has a
    customer. Codes and numbers must match exactly, only active services are considered, and ties
    are broken by the lowest customer id.
    """
    return shop_cash.resolve_customers(
        create_scratch_store(spark, data_dir), get_business_run(spark)
    )


def assign_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the pending lines of checked files, returning one row per line with its outcome.

    A line is ``refused`` if its payer isn't payment-responsible and an ``error`` if its amount is
    negative. Every other line gets a receipt: a ``payment`` while the customer has an open invoice,
    otherwise an ``advance``. ``applied`` and ``advance`` show how the amount was allocated.
    """
    return shop_cash.assign_payments(
        create_scratch_store(spark, data_dir), get_business_run(spark)
    )


def record_payment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post pending lines, then return each staged line's processed flag and error message."""
    store = create_scratch_store(spark, data_dir)
    shop_cash.assign_payments(store, get_business_run(spark))
    return store["payment_lines"].select(*LINE_KEY, "processed", "err_message")


def post_shop_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a receipt for each posted shop line, classified as a payment or an advance.

    The classification depends on whether the customer owed money when the line was processed. A
    payment is still classified as a payment if part of it is left unapplied.
    """
    store = create_scratch_store(spark, data_dir)
    run = get_business_run(spark)
    lines = shop_cash.validate_staged_lines(store.snapshot, store["payment_lines"])
    store.commit(run, append={"receipts": Posting(store, SHOP, lines, run).receipts})
    receipts = store.rows_of(run, "receipts").withColumnRenamed(
        "payment_file_id", "file_id"
    )
    return receipts.drop("request_file_id", "causername")


def allocate_fifo_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the FIFO allocation of each customer's pending shop payments to their invoices.

    Returns one row per payment and invoice it is allocated to, with the remaining open amount.
    Invoices are paid in ascending id order. A payment that is exhausted exactly at the end of an
    invoice still produces a zero-amount row for the next one.
    """
    allocations = _build_allocation(read_tables(spark, data_dir)).visits
    return allocations.select(
        *LINE_KEY, "ohxact", "customer_id", "applied", "remaining"
    )


def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each postable line as a payment or an advance and return its receipt codes."""
    allocated_payments = _build_allocation(read_tables(spark, data_dir)).payments
    return shop_payments.receipts(
        allocated_payments, get_business_run(spark).at
    ).selectExpr(
        *LINE_KEY, "catype", "careasoncode", "carem", "was_owing AS closes_invoices"
    )


def advance_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the checked files that a posting run completes, returning one row per checked file.

    A file stays checked while any line is ``waiting`` for a payer, so that a later run can process
    that line.
    """
    store = create_scratch_store(spark, data_dir)
    files = materialize(
        shop_payments.compute_file_status(
            store["payment_files"], store["payment_lines"]
        )
    )
    store.commit(get_business_run(spark), merge={"payment_files": files})
    return files.select("file_id", "attempted", "done_before", "waiting", "file_status")


def file_status_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged file with its status description."""
    tables = read_tables(spark, data_dir)
    files = with_status_text(tables["payment_files"], tables["billing_codes"])
    return files.select("file_id", "file_name", "file_status", "description")


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount and line count of each newly loaded, non-empty file."""
    tables = read_tables(spark, data_dir)
    new_files = duplicates.filter_by_status(
        tables["payment_files"], codes.FILE_LOADED
    ).select("file_id")
    return duplicates.with_fingerprints(new_files, tables["payment_lines"])


def rank_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each newly loaded, non-empty file to the lowest file id with the same fingerprint."""
    tables = read_tables(spark, data_dir)
    return duplicates.check_new_files(
        tables["payment_files"], tables["payment_lines"]
    ).selectExpr(
        "file_id",
        *duplicates.FINGERPRINT_COLUMNS,
        "kept_file_id",
        "file_id > kept_file_id AS is_duplicate"
    )


def filter_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved lines with their lookup keys: account code and full phone number."""
    lines = payers.filter_unresolved_lines(
        read_tables(spark, data_dir)["payment_lines"]
    )
    return lines.select(
        *LINE_KEY, "custcode", payers.full_phone_number().alias("dn_num")
    )


def resolve_by_custcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the customer matching each unresolved line's account code, if any."""
    tables = read_tables(spark, data_dir)
    lines = payers.filter_unresolved_lines(tables["payment_lines"])
    matched = payers.match_by_code(lines, tables["customers"])
    return matched.selectExpr(*LINE_KEY, "by_code AS customer_id")


def resolve_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current holder of each unresolved line's phone number, if any."""
    tables = read_tables(spark, data_dir)
    lines = payers.filter_unresolved_lines(tables["payment_lines"])
    matched = payers.match_by_phone(lines, tables["phone_services"])
    return matched.selectExpr(*LINE_KEY, "by_phone AS customer_id")


def split_payment_responsible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pending line's payer is payment-responsible."""
    tables = read_tables(spark, data_dir)
    return with_responsible(_get_pending_lines(tables), tables["customers"])


def has_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pending line's payer has an open invoice of any type before the run."""
    tables = read_tables(spark, data_dir)
    return with_open_invoices(_get_pending_lines(tables), tables["ledger"]).drop(
        "payable"
    )


def pending_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each payer's pending shop cash and outstanding debt.

    This previews the posting run: it shows which payments will be refused and which will be posted
    as advances.
    """
    tables = read_tables(spark, data_dir)
    return staging.summarize_pending_by_customer(
        tables["payment_files"],
        tables["payment_lines"],
        tables["customers"],
        tables["ledger"],
    )


def file_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged cash by file status and account.

    The ``waiting`` metrics cover lines that no posting run has attempted, and ``oldest`` helps
    detect a stalled queue.
    """
    tables = read_tables(spark, data_dir)
    return staging.summarize_backlog(
        tables["payment_files"], tables["payment_lines"], tables["billing_codes"]
    )


def line_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of line numbers missing from staged files, which indicate lost payments.

    Tills number their payments consecutively from 1. Range bounds are inclusive.
    """
    return staging.find_line_number_gaps(read_tables(spark, data_dir)["payment_lines"])


def duplicate_file_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payments of each suspected duplicate file with those of the retained file.

    Different files can have the same total and count, and such a false positive blocks valid
    payments. ``shared_lines`` counts the payments common to both files, matched on code, phone and
    amount.
    """
    tables = read_tables(spark, data_dir)
    return staging.compute_duplicate_overlap(
        tables["payment_files"], tables["payment_lines"]
    )


def duplicates_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new files that duplicate a file checked or posted in an earlier run.

    By default the duplicate check compares new files only with each other, so a report resent a day
    later would be posted twice. ``matches`` counts the earlier files with the same total and count.
    """
    tables = read_tables(spark, data_dir)
    return staging.find_historical_duplicates(
        tables["payment_files"], tables["payment_lines"]
    )


def similar_payment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate files, which the fingerprint check can miss.

    A corrected and resent report has a different total. Files with at least five distinct payments
    are compared as sets, and every pair with a Jaccard similarity of at least 60% is returned.
    """
    return staging.find_similar_files(read_tables(spark, data_dir)["payment_lines"])


def payer_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved lines whose code and phone lookups match multiple customers or disagree.

    Payer resolution would silently prefer the code match and the lowest id, so these lines are the
    most likely to be posted to the wrong account.
    """
    tables = read_tables(spark, data_dir)
    return suspense.find_lookup_conflicts(
        tables["payment_lines"], tables["customers"], tables["phone_services"]
    )


def unresolved_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the suspense list: payments with no matching payer, with the reason and their age.

    Covers newly loaded and checked files. A code is ``missing`` or ``unknown``; a phone may also
    be ``deactivated`` or active with ``no_owner``.
    """
    tables = read_tables(spark, data_dir)
    return suspense.build_suspense_list(
        tables["payment_files"],
        tables["payment_lines"],
        tables["customers"],
        tables["phone_services"],
        get_business_run(spark).at.date(),
    )


def suggest_payers_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest customers for unmatched payments, using account codes within edit distance 1.

    Leading and trailing spaces and ASCII case are ignored. ``distance`` is 1 for a single
    insertion, deletion or substitution. Lines with one candidate are easy to resolve manually.
    """
    tables = read_tables(spark, data_dir)
    return suspense.suggest_customers_by_code(
        tables["payment_lines"], tables["customers"], tables["phone_services"]
    )


def resolve_by_phone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the holder of each payment's phone number, both as of the payment date and now.

    Numbers get reassigned, so the current holder may not be the payer; ``reassigned`` flags those
    lines. When services overlap, the most recently started one is used. A service's deactivation
    date is exclusive.
    """
    tables = read_tables(spark, data_dir)
    return suspense.find_phone_holders_as_of(
        tables["payment_files"], tables["payment_lines"], tables["phone_services"]
    )


def _get_pending_lines(tables: Snapshot) -> DataFrame:
    lines = shop_payments.get_pending_lines(
        tables["payment_files"], tables["payment_lines"]
    )
    return lines.select(*LINE_KEY, "customer_id")


def _build_allocation(tables: Snapshot) -> Allocation:
    return allocate_batch(shop_cash.get_postable_lines(tables), tables["ledger"])
