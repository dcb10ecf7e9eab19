"""Queries that run the streaming jobs to completion by replaying archived files and rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from cashloom import codes
from cashloom.functions.columns import timestamp_ntz_literal
from cashloom.functions.money import to_major, total
from cashloom.plans.load import get_loaded_payments
from cashloom.queries.rehearsal import (
    get_business_run,
    create_landing_tree,
    create_replay_store,
    create_scratch_store,
)
from cashloom.session import new_scratch_path
from cashloom.sources.filesystem import Folder
from cashloom.sources.landing import BANK_AREA, SHOP_AREA, LandingTree, filter_by_area
from cashloom.sources.store import Run, Store
from cashloom.streaming import bank, shop
from cashloom.streaming.batches import Pace, read_table_stream


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest shop reports incrementally across a restart, returning one row per accepted payment.

    A report is identified by its path and loaded exactly once, however late it arrives. Its headers
    keep the file ids assigned in their micro-batch.
    """
    store = create_scratch_store(spark, data_dir)
    _replay_files_in_two_runs(store, SHOP_AREA, shop.ingest_new_files)
    return get_loaded_payments(store, Run(get_business_run(spark).at, shop.LOAD_STREAM))


def stream_settle_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle responses incrementally across a restart, returning one row per customer who paid.

    Each micro-batch is validated and posted against the state committed by earlier batches, so the
    totals match those of a single nightly run.
    """
    store = create_scratch_store(spark, data_dir)
    _replay_files_in_two_runs(store, BANK_AREA, bank.settle_responses)
    return (
        store.rows_of(
            Run(get_business_run(spark).at, bank.SETTLE_STREAM), "card_outcomes"
        )
        .filter("caxact IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count("*").alias("payments"),
            to_major(F.sum("amount_paid")).alias("paid"),
            total("applied").alias("applied"),
            total("advance").alias("advance"),
        )
    )


def stream_assign_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the staged lines as a stream, returning one row per invoice that received a payment.

    Customers see their payment immediately instead of the next morning. Invoices are paid in id
    order, so the final ledger doesn't depend on arrival order.
    """
    store = create_replay_store(spark, data_dir)
    shop.assign_payments(
        store, _replay_table(store, "payment_lines"), _build_stream_options(spark)
    ).awaitTermination()
    applied_amounts = (
        store["cash_details"]
        .filter("cadamt_gl > 0")
        .groupBy(col("cadoxact").alias("ohxact"))
        .agg(total("cadamt_gl").alias("applied"))
    )
    invoices = store["ledger"].filter(col("ohstatus") == codes.INVOICE)
    paid_invoices = invoices.join(applied_amounts, "ohxact")
    return paid_invoices.select("ohxact", "customer_id", "applied", "ohopnamt_gl")


def stream_resolve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve payers as reports arrive, returning each accepted payment, resolved or in suspense.

    This lets clerks review the suspense table while the customer is still easy to trace.
    """
    store = create_replay_store(spark, data_dir)
    shop.resolve_customers(
        store, _replay_table(store, "landing_files"), _build_stream_options(spark)
    ).awaitTermination()
    suspense_payments = store["suspense_payments"].selectExpr(
        "path", "line_no", "amount", "'none' AS matched_by"
    )
    return store["resolved_payments"].unionByName(
        suspense_payments, allowMissingColumns=True
    )


def stream_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicates as reports arrive, returning one row per report section with payments.

    A section is a header and its accepted payments. It is a duplicate if any earlier section,
    regardless of shop or age, had the same total and count.
    """
    store = create_replay_store(spark, data_dir)
    shop.flag_duplicates(
        store, _replay_table(store, "landing_files"), _build_stream_options(spark)
    ).awaitTermination()
    return store["section_verdicts"]


def stream_daily_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shop cash as reports arrive, returning one row per arrival date and account.

    A report that is processed late still counts towards its arrival date.
    """
    store = create_replay_store(spark, data_dir)
    shop.total_daily_cash(
        store, _replay_table(store, "landing_files"), _build_stream_options(spark)
    ).awaitTermination()
    return store["daily_cash_totals"]


def stream_unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and response streams, returning each open request with its status.

    The bank has five days to respond. An answered request is ``on_time`` or ``late``; an unanswered
    one is ``waiting`` or ``overdue``. Any file with the expected name counts as a response, unless
    it predates the request.
    """
    store = create_replay_store(spark, data_dir)
    requests = _replay_table(store, "request_files")
    files = _replay_table(store, "landing_files")
    bank.watch_requests(
        store, requests, files, _build_stream_options(spark)
    ).awaitTermination()
    return store["request_verdicts"].drop("finame", "entdate")


def stream_debit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger, returning one row per card that is due for a debit when the stream ends.

    A card becomes a candidate when its holder's debt reaches the threshold, and is removed when
    credits bring the debt below the threshold.
    """
    store = create_replay_store(spark, data_dir)
    bank.list_debit_candidates(
        store, _replay_table(store, "ledger"), _build_stream_options(spark)
    ).awaitTermination()
    return store["debit_candidates"]


def _build_stream_options(spark: SparkSession) -> Pace:
    run_at = get_business_run(spark).at
    return Pace(clock=lambda: run_at)


def _replay_table(store: Store, name: str) -> DataFrame:
    """Read a table as a stream: in place if it is an unmodified export, otherwise from a copy."""
    files = store.snapshot.files_of(name)
    if files.export and not (files.parts or files.changes):
        if Folder(store.spark, files.export).exists():
            return read_table_stream(store.spark, name, files.export)
        # The file stream source accepts a single Parquet file only as a glob pattern.
        folder, _, file_name = files.export.rpartition("/")
        return read_table_stream(store.spark, name, f"{folder}/{{{file_name}}}")
    folder = new_scratch_path(store.spark, name)
    store[name].write.parquet(folder)
    return read_table_stream(store.spark, name, folder)


def _replay_files_in_two_runs(
    store: Store, area: str, job: Callable[[Store, LandingTree, Pace], StreamingQuery]
) -> None:
    """Restore an area's files in two halves by arrival time, running the job after each half."""
    tree = create_landing_tree(store.snapshot)
    files = filter_by_area(store["landing_files"], area)
    median_arrival = files.select(percentile_approx("arrived_at", 0.5, 100)).first()[0]
    if median_arrival is None:
        return
    in_first_half = col("arrived_at") <= timestamp_ntz_literal(median_arrival)
    for batch in (files.filter(in_first_half), files.filter(~in_first_half)):
        tree.deliver(batch)
        job(store, tree, _build_stream_options(store.spark)).awaitTermination()
