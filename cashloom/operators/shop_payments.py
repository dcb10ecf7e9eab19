"""Validate staged shop payment lines, build their receipts and compute file statuses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    when,
)

from cashloom import codes
from cashloom.operators import posting
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.customers import with_responsible
from cashloom.operators.duplicates import filter_by_status
from cashloom.operators.joins import Batch, skew_aware_join
from cashloom.operators.payers import UNRESOLVED_PREDICATE
from cashloom.settings import Settings

PENDING = "customer_id IS NOT NULL AND processed IS NULL"

NOT_RESPONSIBLE_MESSAGE = "%d is not payment responsible"
NEGATIVE_AMOUNT_MESSAGE = "negative amount cannot be posted"
OVERFLOW_MESSAGE = "the balance would overflow"


def get_pending_lines(payment_files: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Return unprocessed lines with a payer from checked files, adding the file's ``gl_code``."""
    checked_files = filter_by_status(payment_files, codes.FILE_CHECKED).select(
        "file_id", "gl_code"
    )
    return skew_aware_join(
        payment_lines.filter(PENDING), checked_files, "file_id", "inner"
    )


def validate_pending_lines(
    pending_lines: DataFrame, customers: DataFrame, use_file_account: bool = False
) -> DataFrame:
    """Add ``rejection``: ``refused`` (payer not responsible), ``error`` (negative amount) or null.

    Also adds the cash account, ``caglcash``. All shops share one account unless
    ``use_file_account`` is set, in which case the report's account is used.
    """
    rejection = (
        "CASE WHEN NOT responsible THEN 'refused' WHEN amount < 0 THEN 'error' END"
    )
    default_account = lit(Settings.current().shop_cash_account)
    account = col("gl_code") if use_file_account else default_account
    return (
        with_responsible(pending_lines, customers)
        .withColumns({"rejection": expr(rejection), "caglcash": account})
        .drop("responsible", "gl_code")
    )


def reject_unpostable_lines(lines: DataFrame, unpostable_keys: DataFrame) -> DataFrame:
    """Mark the validated ``lines`` that match ``unpostable_keys`` as rejected."""
    failures = unpostable_keys.withColumn("failure", lit("error"))
    return (
        lines.join(failures, list(LINE_KEY), "left")
        .withColumn("rejection", coalesce("rejection", "failure"))
        .drop("failure")
    )


def postable(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, dropping staging-only columns."""
    staging_columns = [
        "phone_number",
        "custcode",
        "processed",
        "err_message",
        "line_no",
    ]
    return lines.filter("rejection IS NULL").drop(*staging_columns)


def receipts(allocated: DataFrame, run_at: datetime) -> DataFrame:
    """Build receipts for allocated payments: a payment if the customer had debt, else an advance."""
    payment_kind = posting.receipt_kind_columns(codes.SHOP_PAYMENT_RECEIPT)
    advance_kind = posting.receipt_kind_columns(codes.SHOP_ADVANCE_RECEIPT)
    was_owing = col("was_owing")
    kind = {
        name: when(was_owing, payment_kind[name]).otherwise(advance_kind[name])
        for name in payment_kind
    }
    discount_account = lit(Settings.current().shop_discount_account)
    channel_columns = {**kind, "cachknum": kind["carem"], "cagldis": discount_account}
    return posting.with_receipt_columns(allocated, "shop", run_at, channel_columns)


def build_line_outcomes(lines: DataFrame, allocated: DataFrame) -> DataFrame:
    """Union the ``allocated`` payments with the rejected lines and add each line's ``outcome``."""
    return (
        allocated.unionByName(
            lines.filter("rejection IS NOT NULL"), allowMissingColumns=True
        )
        .fillna(0, ["applied", "advance"])
        .withColumn(
            "outcome", expr("coalesce(rejection, IF(was_owing, 'payment', 'advance'))")
        )
        .transform(marked_lines)
    )


def marked_lines(lines: DataFrame) -> DataFrame:
    """Mark validated lines as processed, with the receipt id or rejection reason as the message."""
    rejection = col("rejection")
    message = (
        when(
            rejection == "refused",
            format_string(NOT_RESPONSIBLE_MESSAGE, "customer_id"),
        )
        .when(col("amount") < 0, NEGATIVE_AMOUNT_MESSAGE)
        .when(rejection == "error", OVERFLOW_MESSAGE)
        .otherwise(col("caxact").cast("string"))
    )
    return lines.withColumns({"processed": lit(codes.FLAG), "err_message": message})


def compute_file_status(
    payment_files: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Return the checked files with their status after a posting run.

    A file is marked processed once no line is ``waiting`` for a payer; others are retried later.
    """
    checked_files = Batch.of(
        filter_by_status(payment_files, codes.FILE_CHECKED), "file_id"
    )
    counts = (
        checked_files.part_of(payment_lines)
        .groupBy("file_id")
        .agg(
            count_if(expr(PENDING)).alias("attempted"),
            count("processed").alias("done_before"),
            count_if(expr(UNRESOLVED_PREDICATE)).alias("waiting"),
        )
    )
    status = when(col("waiting") == 0, codes.FILE_PROCESSED).otherwise(
        codes.FILE_CHECKED
    )
    return (
        checked_files.rows.join(counts, "file_id", "left")
        .fillna(0, ["attempted", "done_before", "waiting"])
        .withColumn("file_status", status)
    )
