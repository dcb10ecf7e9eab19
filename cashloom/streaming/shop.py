"""Streaming jobs for shop cash. ``files`` is always a stream of (path, arrived_at, content) rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, to_date, when
from pyspark.sql.streaming import StreamingQuery

from cashloom import codes
from cashloom.functions.money import total
from cashloom.operators import payers
from cashloom.operators.allocation import LINE_KEY
from cashloom.operators.duplicates import FINGERPRINT_COLUMNS
from cashloom.operators.joins import Batch, skew_aware_join
from cashloom.operators.layouts import LAYOUTS, Layout
from cashloom.operators.shop_payments import PENDING
from cashloom.operators.shop_reports import ACCEPTED, REFUSED, checked_lines
from cashloom.plans.load import load_pending_reports, find_pending_reports
from cashloom.plans.shop_cash import post_lines
from cashloom.session import materialize
from cashloom.sources.landing import SHOP_AREA, LandingTree, archive_to_landed_files
from cashloom.sources.store import Run, Store
from cashloom.streaming.batches import Pace, start, watch_files

LOAD_STREAM = "load-stream"


def ingest_new_files(
    store: Store,
    landing: LandingTree,
    pace: Pace = Pace(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> StreamingQuery:
    """Load each new report from the landing tree into the staging tables."""

    def find_pending() -> DataFrame:
        return find_pending_reports(store.snapshot, landing.listing(SHOP_AREA), layouts)

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        load_pending_reports(store, landing, batch_df, run, layouts)

    return watch_files(store, LOAD_STREAM, find_pending, load_batch, pace)


def assign_payments(
    store: Store, lines: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Post each staged line in a stream exactly once, even if it is redelivered.

    Open invoices persist between batches in the stored ledger.
    """

    def post_batch(batch_df: DataFrame, run: Run) -> None:
        pending = Batch.of(
            batch_df.filter(PENDING).dropDuplicates(list(LINE_KEY)), "file_id"
        )
        processed_df = pending.part_of(
            store["payment_lines"].filter("processed IS NOT NULL")
        )
        post_lines(
            store, pending.rows.join(processed_df, list(LINE_KEY), "left_anti"), run
        )

    return start(store, "assign-stream", lines, post_batch, pace)


def resolve_customers(
    store: Store, files: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Append valid payments to ``resolved_payments``, or ``suspense_payments`` if no customer matches."""

    def resolve_batch(batch_df: DataFrame, run: Run) -> None:
        accepted_df = _validate_batch(batch_df).filter(ACCEPTED)
        payments_df = accepted_df.select(
            "path", "line_no", "amount", "custcode", "phone_number"
        )
        lines_df = materialize(
            payers.resolve(payments_df, store["customers"], store["phone_services"])
        )
        tables = {
            "resolved_payments": lines_df.filter("customer_id IS NOT NULL"),
            "suspense_payments": lines_df.filter("customer_id IS NULL"),
        }
        store.commit(run, append=tables)

    return start(store, "resolve-stream", files, resolve_batch, pace)


def flag_duplicates(
    store: Store, files: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Record in ``section_verdicts`` whether each report section duplicates an earlier one.

    Sections that passed the check serve as the deduplication state, so the lookback is unbounded.
    """

    def flag_batch(batch_df: DataFrame, run: Run) -> None:
        sections = Batch.of(
            _validate_batch(batch_df)
            .filter(ACCEPTED)
            .groupBy("arrived_at", "path", col("header_line_no").alias("line_no"))
            .agg(total("amount").alias("amount"), count("*").alias("quantity")),
            key="amount",
        )
        checked_df = store["section_verdicts"].filter(
            col("file_status") == codes.FILE_CHECKED
        )
        # Sections from earlier batches have a null arrived_at here, so they sort first.
        first_seen_df = (
            sections.rows.unionByName(
                sections.part_of(checked_df), allowMissingColumns=True
            )
            .groupBy(*FINGERPRINT_COLUMNS)
            .agg(F.min(struct("arrived_at", "path", "line_no")).alias("first"))
            .selectExpr(
                *FINGERPRINT_COLUMNS,
                "first.path AS first_path",
                "first.line_no AS first_line_no"
            )
        )
        is_first = expr("path = first_path AND line_no = first_line_no")
        status = when(is_first, codes.FILE_CHECKED).otherwise(codes.FILE_DUPLICATE)
        verdicts_df = skew_aware_join(
            sections.rows, first_seen_df, FINGERPRINT_COLUMNS
        ).withColumn("file_status", status)
        store.commit(run, append={"section_verdicts": verdicts_df})

    return start(store, "duplicate-stream", files, flag_batch, pace)


def total_daily_cash(
    store: Store, files: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update ``daily_cash_totals``. Late reports still count toward their arrival date."""
    group_keys = ["arrival_date", "gl_code"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("reports", "payments", "amount", "bad")
    ]

    def upsert_totals(batch_df: DataFrame, run: Run) -> None:
        increments_df = (
            _validate_batch(batch_df)
            .withColumn("arrival_date", to_date("arrived_at"))
            .groupBy(*group_keys)
            .agg(
                expr("count_if(coalesce(line_no, 1) = 1) AS reports"),
                count_if(expr(ACCEPTED)).alias("payments"),
                total("amount", expr(ACCEPTED)).alias("amount"),
                count_if(expr(REFUSED)).alias("bad"),
            )
        )
        totals_df = (
            increments_df.unionByName(store["daily_cash_totals"])
            .groupBy(*group_keys)
            .agg(*sum_exprs)
        )
        store.commit(run, merge={"daily_cash_totals": materialize(totals_df)})

    return start(store, "totals-stream", files, upsert_totals, pace)


def _validate_batch(batch_df: DataFrame) -> DataFrame:
    return checked_lines(archive_to_landed_files(batch_df).repartition("path"))
