"""Matching shop payments to customers by account code or phone number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, count_distinct, expr, lit

from cashloom.operators.joins import skew_aware_join, force_shuffle_join
from cashloom.settings import Settings

UNRESOLVED_PREDICATE = "customer_id IS NULL AND processed IS NULL"


def full_phone_number() -> Column:
    """Prefix ``phone_number`` with the area code to match the directory format."""
    return concat(lit(Settings.current().area_code), "phone_number")


def filter_unresolved_lines(payment_lines: DataFrame) -> DataFrame:
    """Return unprocessed staged lines that have no customer, regardless of file status."""
    return payment_lines.filter(UNRESOLVED_PREDICATE)


def filter_active_services(phone_services: DataFrame) -> DataFrame:
    """Return the services that belong to a customer and have not been deactivated."""
    return phone_services.filter("cs_deactiv_date IS NULL AND customer_id IS NOT NULL")


def build_code_directory(customers: DataFrame) -> DataFrame:
    """Return the minimum customer id and the customer count for each account code."""
    return customers.groupBy("custcode").agg(
        F.min("customer_id").alias("by_code"), count("*").alias("code_matches")
    )


def build_phone_directory(phone_services: DataFrame) -> DataFrame:
    """Return the minimum customer id and distinct customer count for each active phone number."""
    return (
        filter_active_services(phone_services)
        .groupBy("dn_num")
        .agg(
            F.min("customer_id").alias("by_phone"),
            count_distinct("customer_id").alias("phone_matches"),
        )
    )


def match_by_code(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``by_code`` and ``code_matches``, both null for an unknown code."""
    return skew_aware_join(lines, build_code_directory(customers), "custcode")


def match_by_phone(lines: DataFrame, phone_services: DataFrame) -> DataFrame:
    """Add ``dn_num``, plus ``by_phone`` and ``phone_matches`` (both null if there is no match)."""
    normalized = lines.withColumn("dn_num", full_phone_number())
    return skew_aware_join(normalized, build_phone_directory(phone_services), "dn_num")


def resolve(
    lines: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Set ``customer_id`` by code, falling back to phone. ``matched_by`` records the match type."""
    matched_by = """CASE WHEN by_code IS NOT NULL THEN 'code'
                         WHEN by_phone IS NOT NULL THEN 'phone' ELSE 'none' END"""
    return (
        match_by_phone(match_by_code(lines, customers), phone_services)
        .withColumns(
            {
                "customer_id": coalesce("by_code", "by_phone"),
                "matched_by": expr(matched_by),
            }
        )
        .drop("by_code", "code_matches", "by_phone", "phone_matches", "dn_num")
    )


def find_unmatched_lines(
    lines: DataFrame, customers: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Return the lines that `resolve` cannot match to a customer, with their ``dn_num``."""
    unmatched_by_code = skew_aware_join(
        lines,
        force_shuffle_join(build_code_directory(customers)),
        "custcode",
        "left_anti",
    )
    normalized = unmatched_by_code.withColumn("dn_num", full_phone_number())
    return skew_aware_join(
        normalized,
        force_shuffle_join(build_phone_directory(phone_services)),
        "dn_num",
        "left_anti",
    )
