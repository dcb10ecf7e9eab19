"""Reports on shop payments with unknown or ambiguous payers, and suggestions for manual review."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, isnull, to_date

from cashloom import codes
from cashloom.functions.columns import age_in_days
from cashloom.functions.text import clean_code
from cashloom.operators import payers
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.duplicates import filter_by_status
from cashloom.operators.joins import skew_aware_join, salted_join, force_shuffle_join
from cashloom.operators.similarity import match_within_one_edit
from cashloom.session import materialize


def find_lookup_conflicts(
    payment_lines: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Find unresolved lines whose code and phone lookups match multiple customers or disagree."""
    lines = payers.match_by_code(
        payers.filter_unresolved_lines(payment_lines), customers
    )
    return (
        payers.match_by_phone(lines, phone_services)
        .filter("code_matches > 1 OR phone_matches > 1 OR by_code != by_phone")
        .fillna(0, ["code_matches", "phone_matches"])
        .select(
            *LINE_KEY, "amount", "code_matches", "by_code", "phone_matches", "by_phone"
        )
    )


def build_suspense_list(
    payment_files: DataFrame,
    payment_lines: DataFrame,
    customers: DataFrame,
    phone_services: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """List lines in loaded or checked files with no matching payer, with the reason and age."""
    lines = payers.find_unmatched_lines(
        payers.filter_unresolved_lines(payment_lines), customers, phone_services
    )
    pending_files = filter_by_status(
        payment_files, codes.FILE_LOADED, codes.FILE_CHECKED
    )
    phone_status = phone_services.groupBy("dn_num").agg(
        bool_or(isnull("cs_deactiv_date")).alias("active")
    )
    phone_problem = """CASE WHEN phone_number IS NULL THEN 'missing'
                            WHEN active IS NULL THEN 'unknown'
                            WHEN active THEN 'no_owner' ELSE 'deactivated' END"""
    return skew_aware_join(
        skew_aware_join(lines, pending_files, "file_id", "inner"),
        phone_status,
        "dn_num",
    ).select(
        *LINE_KEY,
        "amount",
        expr("IF(custcode IS NULL, 'missing', 'unknown') AS code_problem"),
        expr(phone_problem).alias("phone_problem"),
        age_in_days("entdate", as_of_date).alias("age_days"),
    )


def fuzzy_match_customers(input_codes: DataFrame, customers: DataFrame) -> DataFrame:
    """Match normalized codes in the ``typed`` column to customer codes within edit distance 1."""
    known_codes = customers.select(clean_code("custcode").alias("known"), "customer_id")
    matches = match_within_one_edit(
        input_codes.select("typed"), known_codes.select("known")
    )
    return salted_join(force_shuffle_join(matches), known_codes, "known").select(
        "typed", "customer_id", "distance"
    )


def suggest_customers_by_code(
    payment_lines: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """For each unmatched line, suggest all customers whose code is within edit distance 1."""
    unmatched = payers.find_unmatched_lines(
        payers.filter_unresolved_lines(payment_lines), customers, phone_services
    )
    lines = materialize(
        unmatched.select(*LINE_KEY, clean_code("custcode").alias("typed")).dropna()
    )
    matches = materialize(fuzzy_match_customers(lines, customers))
    counts = matches.groupBy("typed").agg(count("*").alias("candidates"))
    return salted_join(lines, skew_aware_join(matches, counts, "typed"), "typed").drop(
        "typed"
    )


def find_phone_holders_as_of(
    payment_files: DataFrame, payment_lines: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Look up each line's phone number holder as of the payment date, and the current holder.

    The interval join uses each number's distinct payment dates and service periods, so its size
    is bounded by the date range rather than the number of payments.
    """
    dates = payment_files.select("file_id", to_date("entdate").alias("pay_date"))
    lines = skew_aware_join(
        payment_lines.filter("phone_number IS NOT NULL"), dates, "file_id", "inner"
    )
    lines = lines.select(
        *LINE_KEY, "pay_date", payers.full_phone_number().alias("dn_num")
    )
    service_periods = (
        phone_services.dropna(subset=["customer_id", "dn_num"])
        .groupBy("dn_num", "cs_activ_date", "cs_deactiv_date")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    # Pick the latest activation, breaking ties by lowest customer ID (`~` reverses the ID order).
    holders = (
        salted_join(
            lines.select("dn_num", "pay_date").distinct(), service_periods, "dn_num"
        )
        .filter("coalesce(cs_activ_date <= pay_date, true)")
        .filter("coalesce(cs_deactiv_date > pay_date, true)")
        .groupBy("dn_num", "pay_date")
        .agg(
            expr(
                "max_by(customer_id, struct(cs_activ_date, ~customer_id)) AS holder_then"
            )
        )
    )
    enriched = skew_aware_join(lines, holders, ["dn_num", "pay_date"])
    return skew_aware_join(
        enriched, payers.build_phone_directory(phone_services), "dn_num"
    ).selectExpr(
        *LINE_KEY,
        "pay_date",
        "holder_then",
        "by_phone AS holder_now",
        "coalesce(holder_then != by_phone, false) AS reassigned",
    )
