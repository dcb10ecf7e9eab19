"""Queries for receivables, payment history, declines, account hierarchies and data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashloom.operators import code_lists
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.ledger import is_payable
from cashloom.operators.shop_payments import get_pending_lines
from cashloom.plans.request import get_debitable_cards
from cashloom.queries.rehearsal import get_business_run, read_tables
from cashloom.reports import (
    accounts,
    declines,
    integrity,
    payments,
    periods,
    receivables,
)


def open_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's debt from the ledger and reconcile it with the stored balance.

    ``open_amount`` nets all ledger rows, ``payable`` is the amount payments can settle, and
    ``credit`` sums the negative rows. A nonzero ``drift`` means the stored balance is wrong.
    """
    tables = read_tables(spark, data_dir)
    return receivables.compute_open_balances(tables["customers"], tables["ledger"])


def filter_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open invoices that payments can be applied to."""
    invoices = read_tables(spark, data_dir)["ledger"].filter(is_payable())
    return invoices.select(
        "ohxact", "customer_id", "ohopnamt_gl", "ohopnamt_doc", "ohglar"
    )


def ledger_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open amounts by account in the ledger currency. Fails unless exactly one is set."""
    tables = read_tables(spark, data_dir)
    currency = code_lists.get_ledger_currency(tables["billing_codes"])
    return receivables.sum_open_amounts_by_account(tables["ledger"], currency)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's open invoices into aging buckets.

    Older debts are less likely to be paid. All invoice types are included, age is measured in days
    since the entry date, and credits are not netted against invoices.
    """
    return receivables.compute_aging(
        read_tables(spark, data_dir)["ledger"], get_business_run(spark).at.date()
    )


def receivables_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end receivables per account for the current and previous year.

    The period close needs the opening, billed, collected and closing amounts. These are rebuilt
    from the invoices and the cash applied to them, and the final closing balance is reconciled
    with the ledger.
    """
    tables = read_tables(spark, data_dir)
    today = get_business_run(spark).at.date()
    history_tables = tables["ledger"], tables["receipts"], tables["cash_details"]
    return periods.roll_forward(
        *history_tables, first=date(today.year - 1, 1, 1), last=today
    )


def days_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from invoice to payment by month, channel and price group.

    Days are weighted by the amount paid, and unpaid amounts are excluded. Shows whether card debits
    collect cash faster than shops do, and which customers are taking longer to pay.
    """
    tables = read_tables(spark, data_dir)
    history_tables = tables["ledger"], tables["receipts"], tables["cash_details"]
    return periods.compute_days_to_pay(*history_tables, tables["customers"])


def apply_credits_to_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how booked advances would offset open invoices, oldest first.

    Posting never applies existing advances, so a customer can have both a credit and open invoices.
    Returns one row per matched credit and invoice, with the remaining amount of each.
    """
    return receivables.compute_credit_offsets(read_tables(spark, data_dir)["ledger"])


def top_debtors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 debtors per price group and whether each can be debited by card.

    Debtors without an eligible card need another collection method. ``share`` is the debtor's
    share of the group's total debt.
    """
    tables = read_tables(spark, data_dir)
    return receivables.find_top_debtors(
        tables["customers"], tables["ledger"], get_debitable_cards(tables)
    )


def customer_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a statement of shop and card payments for each customer, with running totals.

    It contains the *recorded payments* that most reports use: positive shop lines with a payer in
    checked or posted files, and settled charges that were paid. Within a day, cards sort first.
    """
    return payments.build_customer_statement(
        payments.recorded_payments(read_tables(spark, data_dir))
    )


def collections_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up collected amounts by month, channel and price group, with subtotals.

    ``depth`` ranges from 0 (grand total) to 3, and rolled-up dimensions are labelled ``all``.
    ``payers`` is an exact count at every depth.
    """
    tables = read_tables(spark, data_dir)
    return payments.roll_up_collections(
        payments.recorded_payments(tables), tables["customers"]
    )


def cross_channel_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop payments with a matching card debit within a week.

    The same customer and amount in both channels suggests a duplicate payment that needs a refund.
    Each row identifies the nearest card payment, and ``matches`` counts all matching ones.
    """
    tables = read_tables(spark, data_dir)
    return payments.find_double_payments(
        payments.get_shop_payments(tables["payment_files"], tables["payment_lines"]),
        payments.get_card_payments(tables["request_lines"]),
    )


def unusual_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in shop payment amounts, such as those caused by a missing decimal point.

    An outlier is at least ten times the payer's median, for payers with five or more payments.
    """
    tables = read_tables(spark, data_dir)
    shop_payments = payments.get_shop_payments(
        tables["payment_files"], tables["payment_lines"]
    )
    return payments.find_unusual_amounts(shop_payments)


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct phone numbers in shop payments, per account and month and overall.

    Counting phone numbers covers walk-in payers without resolving them to customers. Duplicate
    files are excluded, and the estimate is typically within one percent.
    """
    tables = read_tables(spark, data_dir)
    return payments.estimate_distinct_phones(
        tables["payment_files"], tables["payment_lines"]
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per channel and month.

    The median, 90th and 99th percentiles are actual payment amounts, each within 0.05% of the
    exact rank.
    """
    return payments.estimate_amount_quantiles(
        payments.recorded_payments(read_tables(spark, data_dir))
    )


def frequent_payer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent account codes: corporate payers and cashiers' placeholder values.

    Returns exact counts for codes that appear on at least 1 in 500 of the lines that have a code.
    """
    return payments.find_frequent_codes(read_tables(spark, data_dir)["payment_lines"])


def decline_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bank's decline reasons by month and card method.

    ``rate`` is each error code's declines as a share of all charges with a bank response for that
    month and method.
    """
    tables = read_tables(spark, data_dir)
    return declines.summarize_decline_reasons(
        tables["request_files"], tables["request_lines"], tables["billing_codes"]
    )


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive declined charges per customer.

    An ``ongoing`` streak indicates a card that is not worth retrying. Charges without a response
    neither extend nor end a streak.
    """
    return declines.find_decline_streaks(read_tables(spark, data_dir)["request_lines"])


def decline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how soon and how much the customer paid after each declined charge.

    A decline counts as ``recovered`` if the customer paid at least the declined amount, through
    either channel, in the following 30 days.
    """
    tables = read_tables(spark, data_dir)
    return declines.compute_decline_recovery(
        tables["request_lines"], payments.recorded_payments(tables)
    )


def find_responsible_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the account responsible for each customer's bills, for redirecting rejected payments.

    This is the customer if flagged, or else its nearest flagged ancestor at any depth. If there is
    none, ``outcome`` is ``top`` (root reached), ``dangling`` (missing parent) or ``ring`` (cycle).
    """
    return accounts.find_responsible_payers(read_tables(spark, data_dir)["customers"])


def redirect_refused_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target account for each pending payment that posting would reject.

    Employees often pay under their own sub-account. ``responsible_id`` is the nearest ancestor
    account responsible for the bills, or null with the reason in ``outcome``.
    """
    tables = read_tables(spark, data_dir)
    pending_lines = get_pending_lines(tables["payment_files"], tables["payment_lines"])
    lines = pending_lines.select(*LINE_KEY, "customer_id", "amount")
    return accounts.suggest_payment_redirects(lines, tables["customers"])


def hierarchy_debt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the debt of each account and all its descendants.

    This gives a company's total exposure. Each account is counted once, even when invalid parent
    links form a cycle.
    """
    tables = read_tables(spark, data_dir)
    return accounts.roll_up_hierarchy_debts(tables["customers"], tables["ledger"])


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who share cards or phones, as their payments can be misattributed.

    Groups are connected components over full card numbers (past or present) and active phone
    numbers. Each group is identified by its lowest customer ID.
    """
    tables = read_tables(spark, data_dir)
    return accounts.group_linked_accounts(
        tables["customers"], tables["payment_methods"], tables["phone_services"]
    )


def billing_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each unique key and foreign key of the billing tables.

    Parquet enforces neither constraint, so review this before posting payments. An ``orphan``
    references a missing row, and a ``repeated`` (duplicate) key makes a lookup ambiguous.
    """
    return integrity.audit(read_tables(spark, data_dir))
