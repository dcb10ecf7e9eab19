"""Detection of duplicate shop reports by fingerprint (total amount and line count)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cashloom import codes
from cashloom.functions.money import total
from cashloom.operators.joins import Batch, skew_aware_join

FINGERPRINT_COLUMNS = ["amount", "quantity"]


def filter_by_status(payment_files: DataFrame, *statuses: str) -> DataFrame:
    """Return the staged files that have any of the given statuses."""
    return payment_files.filter(col("file_status").isin(*statuses))


def with_fingerprints(payment_files: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Add each file's total ``amount`` and line count (``quantity``); drop files without lines."""
    file_batch = Batch.of(payment_files, "file_id")
    totals = (
        file_batch.part_of(payment_lines)
        .groupBy("file_id")
        .agg(total("amount").alias("amount"), count("*").alias("quantity"))
    )
    return file_batch.rows.join(totals, "file_id")


def check_new_files(
    payment_files: DataFrame, payment_lines: DataFrame, include_history: bool = False
) -> DataFrame:
    """Return newly loaded files that have lines, with their fingerprint and next ``file_status``.

    For each fingerprint, the file with the lowest id (``kept_file_id``) is accepted and the rest
    are marked as duplicates. ``include_history`` also compares against previously accepted files.
    """
    history_statuses = (
        (codes.FILE_CHECKED, codes.FILE_PROCESSED) if include_history else ()
    )
    candidates = filter_by_status(payment_files, codes.FILE_LOADED, *history_statuses)
    files = with_fingerprints(candidates, payment_lines)
    originals = files.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("file_id").alias("kept_file_id")
    )
    is_original = col("file_id") == col("kept_file_id")
    return skew_aware_join(
        filter_by_status(files, codes.FILE_LOADED), originals, FINGERPRINT_COLUMNS
    ).withColumn(
        "file_status",
        when(is_original, codes.FILE_CHECKED).otherwise(codes.FILE_DUPLICATE),
    )
