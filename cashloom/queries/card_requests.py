"""Queries for cardholders, their debts, and the debit requests sent to the bank."""

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators import customers, debits
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.code_lists import with_error_text
from cashloom.plans import request
from cashloom.queries.rehearsal import (
    get_business_run,
    read_tables,
    create_scratch_store,
)
from cashloom.reports import cards
from cashloom.session import materialize, new_scratch_path

_CARD_COLUMNS = ["pm_id", "customer_id", "cardnum"]


def create_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record today's debit requests, write their files and return one row per charge.

    Each card method gets one request, with a line for every eligible card whose holder owes at
    least 100.00. The full debt is requested, in minor units, even if earlier requests are still
    open.
    """
    store = create_scratch_store(spark, data_dir)
    requests = request.create_requests(
        store, new_scratch_path(spark, "outbox"), get_business_run(spark)
    )
    return request.get_created_request_lines(store, requests).select(
        *LINE_KEY, "pm_id", "fbname", "customer_id", "cardnum", "amount"
    )


def register_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store today's requests with their IDs, names and totals; return one row per card method.

    The outcome is ``created``, ``empty`` if there are no charges, or ``refused`` if the request has
    no output directory or no unused file name is available under the bank's naming convention.
    """
    store = create_scratch_store(spark, data_dir)
    run = get_business_run(spark)
    methods = debits.select_methods(store["card_config"])
    charges = debits.build_charges(request.get_card_debts(store.snapshot))
    requests = materialize(
        debits.register_requests(
            methods, charges, store["request_files"], run.at.date()
        )
    )
    store.commit(run, append={"request_files": debits.build_request_files(requests)})
    return requests.drop("code", "entdate")


def write_request_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every open request in the bank's format and return one row per line of text.

    Used to resend requests that the bank has lost. Each file has a header with the count, one line
    per charge and a footer with the total. Writes are atomic: a file appears under its final name
    only once it is complete.
    """
    outbox = new_scratch_path(spark, "outbox")
    return request.write_open_requests(read_tables(spark, data_dir), outbox)


def request_report(
    spark: SparkSession, data_dir: str, file_id: int | None = None
) -> DataFrame:
    """Return the lines of one or all requests, with the customer name and the bank's result.

    Clerks use this report to answer customer questions about debits. Rows are sorted in line order,
    with amounts in major units. Customers without a contract contact are excluded, and tied
    contacts each produce a row.
    """
    tables = read_tables(spark, data_dir)
    return cards.build_request_report(
        tables["request_lines"],
        tables["customers"],
        tables["contacts"],
        tables["billing_codes"],
        file_id,
    )


def audit_customers(
    spark: SparkSession,
    data_dir: str,
    report_type: str | None = None,
    prgcode: str | None = None,
) -> DataFrame:
    """Find mismatches between card prefix and price group, optionally filtered by type or group.

    A method only debits customers who match both its prefix and its group, so mismatched customers
    are never charged. Type ``G`` lists a group's members with a different prefix, and type ``C``
    lists holders of its prefix who are in a different group.
    """
    tables = read_tables(spark, data_dir)
    return cards.audit_customers(
        tables["customers"],
        tables["payment_methods"],
        tables["contacts"],
        tables["card_config"],
        tables["billing_codes"],
        report_type,
        prgcode,
    )


def audit_wrong_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in a card's price group whose latest card has a different prefix."""
    return audit_customers(spark, data_dir, cards.WRONG_PREFIX).drop("report_type")


def audit_wrong_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who have a group's card prefix but are in a different price group."""
    return audit_customers(spark, data_dir, cards.WRONG_GROUP).drop("report_type")


def latest_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payment method for each customer.

    Selects the highest ``seq_id`` across all payment types, because a customer who has switched
    back to cash must not be debited on an old card. All ties are kept.
    """
    return customers.get_latest_methods(read_tables(spark, data_dir)["payment_methods"])


def latest_contract_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest contract contact for each customer.

    Selects the highest ``ccseq`` among the contacts flagged as party to the contract. All ties are
    kept. Reports take the customer name from this contact.
    """
    contacts = read_tables(spark, data_dir)["contacts"]
    return customers.get_latest_contract_contacts(contacts).drop("cccontract")


def eligible_card_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and cards that each card method can debit.

    The card must be the customer's latest payment method and have the card method's prefix, and the
    customer must be in the card method's price group.
    """
    return request.get_debitable_cards(read_tables(spark, data_dir)).select(
        *_CARD_COLUMNS
    )


def add_unbilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debt per eligible card, including unbilled usage if its method collects it."""
    return request.get_card_debts(read_tables(spark, data_dir)).select(
        *_CARD_COLUMNS, "debt"
    )


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible cards whose debt meets the threshold, with the charge in minor units."""
    return debits.build_charges(
        request.get_card_debts(read_tables(spark, data_dir))
    ).select(*_CARD_COLUMNS, "amount")


def number_request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each of today's charges a line number within its card method's request."""
    return debits.with_line_numbers(materialize(filter_threshold(spark, data_dir)))


def daily_file_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's next request sequence number for each card method."""
    tables = read_tables(spark, data_dir)
    today = get_business_run(spark).at.date()
    methods = debits.with_next_sequence(
        tables["card_config"], tables["request_files"], today
    )
    return methods.select("pm_id", "seq_id")


def name_request_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the file names of each stored request and its response using the bank's convention."""
    tables = read_tables(spark, data_dir)
    requests = tables["request_files"].join(tables["card_config"], "pm_id", "left")
    return debits.with_file_names(requests).select("file_id", "fbname", "finame")


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's control totals from its lines."""
    return debits.compute_control_totals(
        read_tables(spark, data_dir)["request_lines"], "file_id"
    )


def request_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose stored control totals do not match their lines."""
    tables = read_tables(spark, data_dir)
    return cards.audit_request_totals(tables["request_files"], tables["request_lines"])


def describe_bank_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request line's bank error code and its description, if known."""
    tables = read_tables(spark, data_dir)
    lines = with_error_text(tables["request_lines"], tables["billing_codes"])
    return lines.select(*LINE_KEY, "err_id", "err_desc")


def allocate_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the invoice allocations for today's card run, assuming no declines.

    Each charged customer pays once, under their lowest method ID. The payment is applied to payable
    invoices in ID order, and the first invoice it cannot fully cover receives the remainder.
    """
    tables = read_tables(spark, data_dir)
    return cards.preview_card_run(
        debits.build_charges(request.get_card_debts(tables)), tables["ledger"]
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the debit threshold affects each method's charge count and amount.

    Every charge incurs a bank fee, while debts below the threshold are collected later.
    ``requested`` and ``deferred`` show this trade-off for thresholds from 0 to 1000.
    """
    tables = read_tables(spark, data_dir)
    return cards.compute_threshold_sensitivity(
        request.get_card_debts(tables), tables["card_config"]
    )


def double_charge_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple open charges whose total exceeds their debt.

    A new request charges the full debt even while an earlier one is awaiting a response. ``excess``
    is the amount the customer would overpay if the bank approved every charge.
    """
    tables = read_tables(spark, data_dir)
    return cards.find_double_charge_risks(
        tables["request_files"], tables["request_lines"], tables["ledger"]
    )
