"""Find incorrectly posted receipts and compute their reversals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from cashloom import codes
from cashloom.functions.columns import is_flagged
from cashloom.functions.money import to_money, money_or_zero, total
from cashloom.operators.duplicates import filter_by_status
from cashloom.operators.joins import skew_aware_join


def find_invalid_receipts(
    receipts: DataFrame, payment_files: DataFrame, request_lines: DataFrame
) -> DataFrame:
    """Return (caxact, customer_id, reason, amount) for each invalid receipt.

    The first matching reason is used: it comes from a ``duplicate_file``, the bank ``declined``
    its charge, or it is ``repeated`` because a receipt with a lower id references the same line.
    """
    duplicate_files = filter_by_status(payment_files, codes.FILE_DUPLICATE).selectExpr(
        "file_id AS payment_file_id", "true AS is_duplicate"
    )
    declined_lines = (
        request_lines.filter(
            is_flagged("status") & expr("amount > 0 AND amount_paid = 0")
        )
        .selectExpr("file_id AS request_file_id", "line_num", "true AS is_declined")
        .distinct()
    )
    flagged = skew_aware_join(receipts, duplicate_files, "payment_file_id")
    for source in ("payment", "request"):
        join_keys = [f"{source}_file_id", "line_num"]
        first_receipt_id = when(count("*") > 1, F.min("caxact")).alias(
            f"first_{source}"
        )
        flagged = skew_aware_join(
            flagged,
            receipts.groupBy(*join_keys).agg(first_receipt_id).dropna(),
            join_keys,
        )
    reason = """CASE WHEN is_duplicate THEN 'duplicate_file'
                     WHEN is_declined THEN 'declined'
                     WHEN caxact > least(first_payment, first_request) THEN 'repeated'
                END AS reason"""
    return (
        skew_aware_join(flagged, declined_lines, ["request_file_id", "line_num"])
        .selectExpr("caxact", "customer_id", reason, "cachkamt AS amount")
        .filter("reason IS NOT NULL")
    )


def with_restored_amounts(
    invalid_receipts: DataFrame, matched_details: DataFrame
) -> DataFrame:
    """Add the amount ``restored`` to existing ledger rows and the ``unplaced`` remainder."""
    restored_amounts = matched_details.groupBy("caxact").agg(
        F.sum("cadamt_gl").alias("restored")
    )
    return (
        invalid_receipts.join(restored_amounts, "caxact", "left")
        .withColumn("restored", money_or_zero("restored"))
        .withColumn("unplaced", to_money(col("amount") - col("restored")))
    )


def reopen_ledger_rows(ledger: DataFrame, details: DataFrame) -> DataFrame:
    """Restore the open amounts of invoices and advances matching cash ``details`` on ``ohxact``."""
    reversal_totals = details.groupBy("ohxact").agg(
        total("cadamt_gl").alias("returned")
    )
    amount_columns = ("ohopnamt_gl", "ohopnamt_doc")
    return ledger.join(reversal_totals, "ohxact").withColumns(
        {
            name: to_money(money_or_zero(name) + col("returned"))
            for name in amount_columns
        }
    )
