"""Validate bank responses and reconcile them with their requests.

A response lists *failures*: an entry holds the unpaid amount, and any unlisted request line was
paid. A corrupt response must therefore be rejected entirely, never partially processed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    substring,
    when,
)

from cashloom import codes
from cashloom.functions.columns import is_flagged, map_values
from cashloom.functions.money import to_major
from cashloom.operators import posting
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.joins import skew_aware_join

_IS_PAID = "NOT declined AND amount >= 0"


def with_request(responses: DataFrame, request_files: DataFrame) -> DataFrame:
    """Add the request's ``file_id`` and ``closed`` flag if exactly one matches on ``finame``."""
    matching_requests = skew_aware_join(
        request_files, responses.select("finame"), "finame", "left_semi"
    )
    by_name = matching_requests.groupBy("finame").agg(
        count("*").alias("requests"),
        F.min("file_id").alias("file_id"),
        bool_or(is_flagged("processed")).alias("closed"),
    )
    return skew_aware_join(
        responses, by_name.filter("requests = 1").drop("requests"), "finame"
    )


def with_card_method(responses: DataFrame, card_config: DataFrame) -> DataFrame:
    """Join payment method settings on card type (second letter of ``finame``), if unambiguous."""
    config_columns = ["pm_id", "fipath", "glacode", "cagldis"]
    by_type = card_config.groupBy("card_type").agg(
        count("*").alias("methods"),
        *(F.min(name).alias(name) for name in config_columns),
    )
    with_card_type = responses.withColumn("card_type", substring("finame", 2, 1))
    return skew_aware_join(
        with_card_type, by_type.filter("methods = 1").drop("methods"), "card_type"
    )


def match_responses_to_requests(
    envelopes: DataFrame, request_files: DataFrame, card_config: DataFrame
) -> DataFrame:
    """Add each response's request, payment method and first validation error (``fault``)."""
    validation_error = """CASE WHEN file_id IS NULL THEN 'unknown_request'
                    WHEN closed THEN 'already_processed'
                    WHEN pm_id IS NULL THEN 'no_config'
                    WHEN fipath IS NULL THEN 'bad_path'
                    WHEN NOT startswith(path, concat(fipath, '/')) THEN 'misplaced'
                    WHEN verdict != 'ok' THEN verdict END"""
    responses = with_card_method(with_request(envelopes, request_files), card_config)
    return responses.withColumn("fault", expr(validation_error))


def validate_responses(
    responses: DataFrame, entries: DataFrame, request_lines: DataFrame
) -> DataFrame:
    """Add ``result`` and ``code`` to each response from `match_responses_to_requests`.

    A response is rejected if a declined amount differs from the requested amount. The first valid
    response to a request is ``accepted``, and all later ones are rejected.
    """
    candidates = responses.filter("fault IS NULL").select("path", "file_id")
    mismatched = (
        skew_aware_join(entries.filter("unpaid > 0"), candidates, "path", "inner")
        .join(request_lines, list(LINE_KEY))
        .filter("unpaid != amount")
        .selectExpr("path", "'amount_mismatch' AS mismatch")
        .distinct()
    )
    validated = responses.join(mismatched, "path", "left").withColumn(
        "fault", coalesce("fault", "mismatch")
    )
    arrival_key = struct("arrived_at", "path")
    first_valid = (
        validated.filter("fault IS NULL")
        .groupBy("file_id")
        .agg(F.min(arrival_key).alias("first"))
    )
    result = when(arrival_key > col("first"), "already_processed").otherwise(
        coalesce("fault", lit("accepted"))
    )
    return (
        skew_aware_join(validated, first_valid, "file_id")
        .withColumns(
            {"result": result, "code": map_values(result, codes.RESPONSE_RESULT_CODES)}
        )
        .drop("fault", "mismatch", "first")
    )


def with_posting_failures(results: DataFrame, unpostable_keys: DataFrame) -> DataFrame:
    """Mark accepted responses as ``posting_failed`` if their request has an unpostable line."""
    failed_requests = unpostable_keys.selectExpr("file_id", "true AS failed").distinct()
    result = expr("IF(failed AND result = 'accepted', 'posting_failed', result)")
    return (
        skew_aware_join(results, failed_requests, "file_id")
        .withColumns(
            {"result": result, "code": map_values(result, codes.RESPONSE_RESULT_CODES)}
        )
        .drop("failed")
    )


def retry_reason() -> Column:
    """Return the reason to retry a validated response unchanged, or null if it is not retryable."""
    return expr("""CASE result WHEN 'unreadable' THEN read_error
                       WHEN 'posting_failed' THEN 'a balance would overflow' END""")


def reconcile(
    accepted: DataFrame, entries: DataFrame, request_lines: DataFrame
) -> DataFrame:
    """Settle request lines against accepted responses, adding ``declined`` and the cash accounts."""
    response_entries = entries.selectExpr(
        "path", "line_num", "unpaid", "err_id AS error"
    )
    responses = accepted.select("file_id", "path", "finame", "glacode", "cagldis")
    return (
        skew_aware_join(request_lines, responses, "file_id", "inner")
        .join(response_entries, ["path", "line_num"], "left")
        .withColumns(
            {
                "declined": expr("coalesce(unpaid > 0, false)"),
                "amount_paid": expr("IF(unpaid > 0, 0, amount)"),
                "err_id": expr("IF(unpaid IS NULL, err_id, error)"),
                "status": lit(codes.FLAG),
            }
        )
        .drop("path", "unpaid", "error")
    )


def card_payments(settled: DataFrame) -> DataFrame:
    """Return the reconciled lines that were paid, with ``amount`` in major units."""
    return (
        settled.filter(_IS_PAID)
        .withColumn("amount", to_major("amount"))
        .withColumnsRenamed({"finame": "cachknum", "glacode": "caglcash"})
        .drop("cardnum", "entdate", "status", "requested_by", "declined")
    )


def receipts(payments: DataFrame, run_at: datetime) -> DataFrame:
    """Build receipts for card payments."""
    return posting.with_receipt_columns(
        payments, "card", run_at, posting.receipt_kind_columns(codes.CARD_RECEIPT)
    )


def build_line_outcomes(settled: DataFrame, allocated: DataFrame) -> DataFrame:
    """Return the reconciled lines with their receipt id, if any, and applied and advance amounts."""
    unpaid_lines = settled.filter(f"NOT ({_IS_PAID})").drop("amount", "caxact")
    return allocated.unionByName(unpaid_lines, allowMissingColumns=True).fillna(
        0, ["applied", "advance"]
    )


def closed_requests(request_files: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return requests with an accepted response, closed and with the bank's raw control totals."""
    totals = accepted.select(
        "file_id", "ficount", "fiamount", lit(codes.FLAG).alias("processed")
    )
    return request_files.drop("ficount", "fiamount", "processed").join(
        totals, "file_id"
    )
