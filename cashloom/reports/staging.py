"""Reports on staged shop payments: backlog, missing lines and duplicate files."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    struct,
    to_json,
    when,
    zeroifnull,
)

from cashloom import codes
from cashloom.functions.money import total
from cashloom.operators.code_lists import with_status_text
from cashloom.operators.customers import with_responsible
from cashloom.operators.duplicates import (
    FINGERPRINT_COLUMNS,
    check_new_files,
    filter_by_status,
    with_fingerprints,
)
from cashloom.operators.joins import Batch, skew_aware_join
from cashloom.operators.ledger import with_open_invoices
from cashloom.operators.running import (
    WindowPass,
    running_min,
    previous,
    running,
    running_sum,
)
from cashloom.operators.shop_payments import get_pending_lines
from cashloom.operators.similarity import find_similar_sets
from cashloom.session import materialize


def summarize_backlog(
    payment_files: DataFrame, payment_lines: DataFrame, billing_codes: DataFrame
) -> DataFrame:
    """Summarize file counts and total and pending lines and amounts by file status and account."""
    is_pending = isnull("processed")
    file_totals = payment_lines.groupBy("file_id").agg(
        count("*").alias("line_count"),
        total("amount").alias("amount"),
        count_if(is_pending).alias("waiting_lines"),
        total("amount", is_pending).alias("waiting_amount"),
    )
    return (
        with_status_text(payment_files, billing_codes)
        .join(file_totals, "file_id", "left")
        .groupBy("file_status", "gl_code", "description")
        .agg(
            count("*").alias("file_count"),
            F.min("entdate").alias("oldest"),
            zeroifnull(F.sum("line_count")).alias("line_count"),
            total("amount").alias("amount"),
            zeroifnull(F.sum("waiting_lines")).alias("waiting_lines"),
            total("waiting_amount").alias("waiting_amount"),
        )
    )


def find_line_number_gaps(payment_lines: DataFrame) -> DataFrame:
    """Find ranges of missing line numbers between 1 and each file's highest line number."""
    lines = payment_lines.filter("line_num >= 1").select("file_id", "line_num")
    return (
        running(
            lines,
            ["file_id"],
            WindowPass(["line_num"], {"before": previous("line_num")}),
        )
        .selectExpr(
            "file_id",
            "coalesce(before, 0) + 1 AS first_missing",
            "line_num - 1 AS last_missing",
        )
        .withColumn("missing", expr("last_missing - first_missing + 1"))
        .filter("missing > 0")
    )


def summarize_pending_by_customer(
    payment_files: DataFrame,
    payment_lines: DataFrame,
    customers: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Summarize each payer's unposted payments alongside their payable balance."""
    pending_totals = (
        get_pending_lines(payment_files, payment_lines)
        .groupBy("customer_id")
        .agg(count("*").alias("line_count"), total("amount").alias("amount"))
    )
    return with_open_invoices(
        with_responsible(pending_totals, customers), ledger
    ).select(
        "customer_id",
        "line_count",
        "amount",
        "responsible",
        "has_open_invoices",
        "payable",
    )


def compute_duplicate_overlap(
    payment_files: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Count the payments that each new file flagged as a duplicate shares with the retained file.

    Different reports can have the same total and line count. The overlap distinguishes these
    fingerprint collisions from true duplicates.
    """
    duplicates = filter_by_status(
        check_new_files(payment_files, payment_lines), codes.FILE_DUPLICATE
    )
    flagged = Batch.of(
        duplicates.select("file_id", "kept_file_id", *FINGERPRINT_COLUMNS), "file_id"
    )
    retained = Batch.of(flagged.rows.selectExpr("kept_file_id AS file_id"), "file_id")

    def count_payments(files: Batch) -> DataFrame:
        lines = files.part_of(payment_lines).select(
            "file_id", _payment().alias("payment")
        )
        return lines.groupBy("file_id", "payment").agg(count("*").alias("times"))

    flagged_counts = skew_aware_join(count_payments(flagged), flagged.rows, "file_id")
    retained_counts = count_payments(retained).toDF(
        "kept_file_id", "payment", "kept_times"
    )
    overlap = (
        skew_aware_join(
            flagged_counts, retained_counts, ["kept_file_id", "payment"], "inner"
        )
        .groupBy("file_id")
        .agg(F.sum(least("times", "kept_times")).alias("shared_lines"))
    )
    return (
        flagged.rows.join(overlap, "file_id", "left")
        .fillna(0, "shared_lines")
        .withColumn("same_content", expr("shared_lines = quantity"))
    )


def find_historical_duplicates(
    payment_files: DataFrame, payment_lines: DataFrame
) -> DataFrame:
    """Find new files whose fingerprint matches an earlier checked or posted file."""
    candidates = filter_by_status(
        payment_files, codes.FILE_LOADED, codes.FILE_CHECKED, codes.FILE_PROCESSED
    )
    files = with_fingerprints(
        candidates.select("file_id", "file_name", "file_status"), payment_lines
    )
    is_accepted = col("file_status") != codes.FILE_LOADED
    running_aggs = {
        "matches": running_sum(is_accepted.cast("int")),
        "earliest": running_min(when(is_accepted, struct("file_id", "file_name"))),
    }
    return (
        running(
            materialize(files),
            FINGERPRINT_COLUMNS,
            WindowPass(["file_id"], running_aggs),
        )
        .filter(~is_accepted & (col("matches") > 0))
        .selectExpr(
            "file_id",
            *FINGERPRINT_COLUMNS,
            "matches",
            "earliest.file_id AS earlier_file_id",
            "earliest.file_name = file_name AS same_name",
        )
    )


def find_similar_files(
    payment_lines: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    min_payments: int = 5,
) -> DataFrame:
    """Find near-duplicate file pairs by payment overlap, such as a file and its correction."""
    payments = payment_lines.select(
        col("file_id").alias("id"), _payment().alias("item")
    )
    return find_similar_sets(payments, threshold, min_payments).withColumnsRenamed(
        {"id": "file_id", "other_id": "other_file_id"}
    )


def _payment() -> Column:
    """Build a null-safe JSON comparison key from the amount, customer code and phone number."""
    return to_json(array(col("amount").cast("string"), "custcode", "phone_number"))
