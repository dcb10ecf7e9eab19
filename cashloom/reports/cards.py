"""Reports and audits on card holders, debit requests and the bank's responses."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from cashloom.functions.money import to_money, to_major, total
from cashloom.functions.text import null_if_empty
from cashloom.operators import response_text, responses
from cashloom.operators.allocation import LINE_KEY, allocate_batch
from cashloom.operators.code_lists import select_code_list, with_error_text
from cashloom.operators.customers import (
    card_prefix,
    get_current_contacts,
    get_latest_contract_contacts,
    get_latest_methods,
)
from cashloom.operators.debits import compute_control_totals
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.ledger import with_debt
from cashloom.operators.request_text import filter_open_requests
from cashloom.session import materialize

# Audit types: a group member with another card prefix, and the group's prefix in another group.
WRONG_PREFIX = "G"
WRONG_GROUP = "C"

# Maximum customer name length in each report.
AUDIT_NAME_WIDTH = 60
REQUEST_NAME_WIDTH = 40

THRESHOLDS = tuple(map(Decimal, (0, 25, 50, 100, 250, 500, 1000)))


def audit_customers(
    customers: DataFrame,
    payment_methods: DataFrame,
    contacts: DataFrame,
    card_config: DataFrame,
    billing_codes: DataFrame,
    report_type: str | None = None,
    prgcode: str | None = None,
) -> DataFrame:
    """Find customers who aren't debited because their latest card doesn't match their price group.

    Report type ``G`` lists a group's members with a different prefix, and any other type lists the
    holders of the group's prefix who are in another group. By default both run, for all groups.
    """
    audited_groups = card_config.selectExpr("prgcode AS audited_prgcode", "card_prefix")
    if prgcode is not None:
        audited_groups = audited_groups.filter(col("audited_prgcode") == prgcode)
    customers_with_group = customers.join(
        select_code_list(billing_codes, "price_group", "prgcode", "prgname"), "prgcode"
    )
    cards = skew_aware_join(
        get_latest_methods(payment_methods),
        customers_with_group,
        "customer_id",
        "inner",
    )

    same_group = col("prgcode") == col("audited_prgcode")
    same_prefix = card_prefix("bankaccno") == col("card_prefix")
    wrong_prefix = cards.join(audited_groups, same_group & ~same_prefix)
    wrong_group = cards.join(audited_groups, same_prefix & ~same_group)
    if report_type is None:
        mismatches = wrong_prefix.unionByName(wrong_group)
    else:
        mismatches = wrong_prefix if report_type == WRONG_PREFIX else wrong_group
    return skew_aware_join(
        mismatches, get_current_contacts(contacts), "customer_id", "inner"
    ).select(
        when(same_group, WRONG_PREFIX).otherwise(WRONG_GROUP).alias("report_type"),
        "audited_prgcode",
        "customer_id",
        "custcode",
        _customer_name("", AUDIT_NAME_WIDTH),
        "prgname",
        col("bankaccno").alias("cardnum"),
    )


def build_request_report(
    request_lines: DataFrame,
    customers: DataFrame,
    contacts: DataFrame,
    billing_codes: DataFrame,
    file_id: int | None = None,
) -> DataFrame:
    """Return the sorted lines of one or all requests, with customer names and bank outcomes."""
    if file_id is not None:
        request_lines = request_lines.filter(col("file_id") == file_id)
    customer_names = skew_aware_join(
        get_latest_contract_contacts(contacts), customers, "customer_id", "inner"
    ).select("customer_id", "custcode", _customer_name(" ", REQUEST_NAME_WIDTH))
    lines = with_error_text(
        skew_aware_join(request_lines, customer_names, "customer_id", "inner"),
        billing_codes,
    )
    return lines.select(
        *LINE_KEY,
        "custcode",
        "customer_name",
        "cardnum",
        to_major("amount").alias("amount"),
        to_major("amount_paid").alias("amount_paid"),
        "err_id",
        "err_desc",
        "status",
    ).orderBy(*LINE_KEY)


def audit_request_totals(
    request_files: DataFrame, request_lines: DataFrame
) -> DataFrame:
    """Return requests whose header doesn't match their lines, with the first failed check."""
    control_totals = compute_control_totals(request_lines, "file_id").toDF(
        "file_id", "line_count", "line_amount"
    )
    problem_expr = """CASE WHEN fbcount IS NULL THEN 'no_header'
                      WHEN line_count = 0 THEN 'no_lines'
                      WHEN line_count != fbcount THEN 'count'
                      WHEN line_amount != fbamount THEN 'amount' END AS problem"""
    return (
        request_files.join(control_totals, "file_id", "full")
        .fillna(0, ["line_count", "line_amount"])
        .selectExpr(
            "file_id", problem_expr, "fbcount", "line_count", "fbamount", "line_amount"
        )
        .filter("problem IS NOT NULL")
    )


def preview_card_run(due_charges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Preview the invoice allocations, assuming the bank collects one charge per customer."""
    payments = due_charges.groupBy("customer_id").agg(
        min_by("debt", "pm_id").alias("amount")
    )
    allocations = allocate_batch(payments, ledger, order=[]).visits
    return allocations.select("ohxact", "customer_id", "applied", "remaining")


def compute_threshold_sensitivity(
    card_debts: DataFrame,
    card_config: DataFrame,
    thresholds: Sequence[Decimal] = THRESHOLDS,
) -> DataFrame:
    """Compute the charge count and the requested and deferred amounts per method and threshold."""
    debt = col("debt")
    scenarios = [
        struct(
            to_money(lit(threshold)).alias("threshold"),
            count_if(debt >= threshold).alias("charges"),
            total(debt, debt >= threshold).alias("requested"),
            total(debt, (debt > 0) & (debt < threshold)).alias("deferred"),
        )
        for threshold in thresholds
    ]
    all_methods = card_config.select("pm_id")
    return (
        card_debts.unionByName(all_methods, allowMissingColumns=True)
        .groupBy("pm_id")
        .agg(array(*scenarios).alias("scenarios"))
        .select("pm_id", inline("scenarios"))
    )


def find_double_charge_risks(
    request_files: DataFrame, request_lines: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find customers with multiple pending charges whose total exceeds their debt."""
    pending_charges = (
        request_lines.join(filter_open_requests(request_files), "file_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            count("*").alias("charges"),
            count_distinct("file_id").alias("requests"),
            to_major(F.sum("amount")).alias("requested"),
        )
        .filter("charges >= 2")
    )
    excess = to_money(expr("requested - greatest(debt, 0)"))
    return (
        with_debt(pending_charges, ledger)
        .withColumn("excess", excess)
        .filter("excess > 0")
    )


def find_response_discrepancies(
    files: DataFrame, request_files: DataFrame, request_lines: DataFrame
) -> DataFrame:
    """Find response entries that don't match their request, including those settlement ignores."""
    records = materialize(response_text.records(files))
    valid_envelopes = response_text.parse_envelopes(records).filter("verdict = 'ok'")
    matched_responses = (
        responses.with_request(valid_envelopes, request_files)
        .select("path", "file_id")
        .dropna()
    )
    requested_charges = request_lines.selectExpr(
        *LINE_KEY, "cardnum AS requested_card", "amount"
    )
    problem_expr = """CASE WHEN amount IS NULL THEN 'unknown_line'
                      WHEN unpaid > 0 AND unpaid != amount THEN 'amount_differs'
                      WHEN NOT cardnum <=> requested_card THEN 'card_differs' END"""
    return (
        skew_aware_join(
            response_text.get_latest_entries(records),
            matched_responses,
            "path",
            "inner",
        )
        .join(requested_charges, list(LINE_KEY), "left")
        .select(
            "path",
            "line_num",
            "file_id",
            expr(problem_expr).alias("problem"),
            to_major("unpaid").alias("unpaid"),
            to_major("amount").alias("requested"),
        )
        .filter("problem IS NOT NULL")
    )


def _customer_name(separator: str, width: int) -> Column:
    parts = (coalesce(col_name, lit("")) for col_name in ("cclname", "ccfname"))
    name = substring(concat_ws(separator, *parts), 1, width)
    return null_if_empty(name).alias("customer_name")
