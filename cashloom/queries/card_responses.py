"""Queries for parsing, validating and settling bank responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from cashloom import codes
from cashloom.functions.money import to_major, total
from cashloom.functions.text import base_name
from cashloom.operators import response_text, responses
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.running import with_row_number
from cashloom.plans import settle
from cashloom.plans.settle import Settlement
from cashloom.queries.rehearsal import (
    read_archive_by_path,
    get_business_run,
    read_tables,
    restore_landing_tree,
    create_scratch_store,
)
from cashloom.reports import cards
from cashloom.session import materialize
from cashloom.sources.landing import BANK_AREA, filter_by_area
from cashloom.sources.store import Run, Store


def settle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the responses in the landing zone and return one row per settled request line.

    The bank lists only the charges it failed to collect. Once a response is accepted, every other
    line of its request is treated as paid: it gets a receipt and is applied to the customer's
    invoices in ID order, with any remainder booked as an advance. ``amount_paid`` is in minor
    units.
    """
    store = create_scratch_store(spark, data_dir)
    landing = restore_landing_tree(store.snapshot, BANK_AREA)
    return settle.settle_responses(store, landing, get_business_run(spark)).drop(
        "caxact"
    )


def validate_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format, names and footer of each response in the landing zone.

    A truncated or mismatched file would make declined charges look paid. ``verdict`` is the first
    error in file order (``malformed``, ``wrong_name`` or ``bad_token``), or otherwise ``ok``.
    """
    landing = restore_landing_tree(read_tables(spark, data_dir), BANK_AREA)
    records = response_text.records(landing.read(landing.listing(BANK_AREA)))
    return response_text.parse_envelopes(records).drop("arrived_at", "read_error")


def read_response_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries of well-formed responses, keeping the last entry per request line number.

    ``amount`` is the unpaid amount in major units, and ``line_no`` is the entry's position in the
    file.
    """
    records = materialize(
        response_text.records(read_archive_by_path(read_tables(spark, data_dir)))
    )
    valid_envelopes = response_text.parse_envelopes(records).filter("verdict = 'ok'")
    return skew_aware_join(
        response_text.get_latest_entries(records), valid_envelopes, "path", "left_semi"
    ).select(
        "path",
        "line_num",
        "line_no",
        "cardnum",
        to_major("unpaid").alias("amount"),
        "err_id",
        "times_listed",
    )


def last_response_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last entry for each line number that is duplicated within a response."""
    return read_response_file(spark, data_dir).filter("times_listed > 1")


def attach_card_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each response's card method, directory and accounts by file name."""
    card_config = read_tables(spark, data_dir)["card_config"]
    files = responses.with_card_method(
        _read_response_names(spark, data_dir), card_config
    )
    return files.select("path", "pm_id", "fipath", "glacode", "cagldis")


def guard_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each response to its request, adding a rejection code if the request is closed."""
    requests = read_tables(spark, data_dir)["request_files"]
    rejection_code = when(
        col("closed"), codes.RESPONSE_RESULT_CODES["already_processed"]
    )
    files = responses.with_request(_read_response_names(spark, data_dir), requests)
    return files.select("path", "file_id", rejection_code.alias("code"))


def gate_response_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each response as a whole, and record the result.

    Only the first valid response to an open request is accepted. It must be in its card method's
    directory and be well-formed, and its declined amounts must match the requested amounts. A
    rejected file does not block a corrected one.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(run, append={"response_log": settlement.results})
    return store.rows_of(run, "response_log").drop("arrived_at")


def response_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find response entries that do not match their request.

    Settlement matches on line number only, ignoring unknown lines and card number mismatches. These
    still indicate an error at the bank, so they are reported here.
    """
    tables = read_tables(spark, data_dir)
    return cards.find_response_discrepancies(
        read_archive_by_path(tables), tables["request_files"], tables["request_lines"]
    )


def reconcile_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decline status of each line in the requests with an accepted response."""
    _, _, settlement = _build_settlement(spark, data_dir)
    return settlement.lines.select(
        *LINE_KEY, "customer_id", "amount", "declined", "err_id"
    )


def update_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bank's results into the request lines and return all lines after the merge."""
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(run, merge={"request_lines": settlement.lines})
    return store["request_lines"].select(*LINE_KEY, "amount_paid", "err_id", "status")


def post_card_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a receipt for each charge that the bank paid.

    The response file name is used as the cheque number, and the accounts come from the card method
    that the name identifies.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(
        run,
        append={"receipts": responses.receipts(settlement.posting.payments, run.at)},
    )
    receipts = store.rows_of(run, "receipts").withColumnRenamed(
        "request_file_id", "file_id"
    )
    return receipts.drop("payment_file_id")


def build_cash_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record how each card receipt was allocated to invoices and an advance.

    These rows are the audit trail from payments to invoices. A receipt pays invoices in ``full``,
    followed by at most one ``partial`` or ``advance`` row, and its rows sum to its amount.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    details = settlement.posting.cash_details
    store.commit(run, append={"cash_details": details})
    return with_row_number(details, ["cadxact"], ["cadoxact"], "detail_no").selectExpr(
        *LINE_KEY,
        "detail_no",
        "kind",
        "ohxact AS invoice_id",
        "cadglar",
        "cadamt_gl",
        "gl_currency",
        "cadxact",
        "cadoxact",
    )


def update_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge card payments into the ledger's open amounts and return one row per input ledger row.

    ``visited`` flags invoices that received an allocation, even one of 0. Both of their open
    amounts are set to the remaining amount in the ledger currency.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(run, merge={"ledger": settlement.posting.paid_invoices})
    allocated_invoices = settlement.posting.allocation.visits.selectExpr(
        "ohxact", "true AS visited"
    )
    return (
        store["ledger"]
        .select("ohxact", "customer_id", "ohopnamt_gl", "ohopnamt_doc")
        .join(allocated_invoices.distinct(), "ohxact", "left")
        .fillna(False, "visited")
    )


def book_advances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book unallocated card payment amounts as advances and return the new ledger rows.

    An advance is a credit with a negative open amount, which reduces the next request by the same
    amount. Advances from different payments are not combined.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(run, append={"ledger": settlement.posting.advances})
    return settlement.posting.advances.drop("ohinvtype", "ohopnamt_doc")


def update_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract card payments from the stored balances and return one row per customer.

    The full payment is subtracted, including any advance, so a balance may become negative. Null
    balances stay null.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(run, merge={"customers": settlement.posting.balances})
    payment_totals = settlement.posting.payments.groupBy("customer_id").agg(
        count("*").alias("payments"), total("amount").alias("paid")
    )
    return (
        store["customers"]
        .join(payment_totals, "customer_id", "left")
        .fillna(0, ["payments", "paid"])
        .select("customer_id", "payments", "paid", "cscurbalance")
    )


def close_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the settled requests with the bank's control totals and return one row per request.

    Further responses to a closed request are rejected, which prevents a redelivered file from
    being posted twice.
    """
    store, run, settlement = _build_settlement(spark, data_dir)
    store.commit(run, merge={"request_files": settlement.closed_requests})
    return (
        store["request_files"]
        .select("file_id", "ficount", "fiamount", "processed")
        .join(
            settlement.accepted.selectExpr("file_id", "true AS closed_now"),
            "file_id",
            "left",
        )
        .fillna(False, "closed_now")
    )


def _read_response_names(spark: SparkSession, data_dir: str) -> DataFrame:
    files = filter_by_area(read_tables(spark, data_dir)["landing_files"], BANK_AREA)
    return files.select("path", base_name("path").alias("finame"))


def _build_settlement(
    spark: SparkSession, data_dir: str
) -> tuple[Store, Run, Settlement]:
    store = create_scratch_store(spark, data_dir)
    run = get_business_run(spark)
    return store, run, Settlement(store, read_archive_by_path(store.snapshot), run)
