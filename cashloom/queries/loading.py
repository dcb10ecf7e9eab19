"""Queries for reading shop reports and loading them into the staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.text import from_cp866
from cashloom.operators import shop_reports
from cashloom.operators.layouts import (
    CENTER_1,
    CENTER_2,
    CENTER_3,
    EAST_1,
    LAYOUTS,
    Layout,
)
from cashloom.operators.lines import explode_file_lines
from cashloom.plans import load
from cashloom.queries.rehearsal import (
    read_archive,
    read_archive_by_path,
    get_business_run,
    read_tables,
    restore_landing_tree,
    create_scratch_store,
)
from cashloom.session import materialize
from cashloom.sources.landing import SHOP_AREA
from cashloom.sources.snapshot import Snapshot

_PAYMENT_COLUMNS = ["gl_code", "line_num", "custcode", "phone_number", "amount"]


def ingest_cash_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing zone into the staging tables and return one row per accepted payment.

    This is the entry point for shop cash. Every report header becomes a staged file, and the valid
    payments below it become its lines. Rejected payments are quarantined with a reason and every
    report is logged, so no payment is silently dropped.
    """
    store = create_scratch_store(spark, data_dir)
    landing = restore_landing_tree(store.snapshot, SHOP_AREA)
    return load.ingest_cash_files(store, landing, get_business_run(spark)).drop(
        "header_line_no"
    )


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing zone's reports with their directory and name, excluding ignored files."""
    listing = restore_landing_tree(read_tables(spark, data_dir), SHOP_AREA).listing(
        SHOP_AREA
    )
    reports = shop_reports.route_files(listing).filter("action != 'ignore'")
    return reports.select("path", "source", "data_file")


def route_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file in the shop area an action: load, ignore, or skip if it has no layout.

    Reports are not self-describing, so an exact directory match determines the layout and the cash
    account. The ``no_layout`` rows are reports whose cash is not being loaded.
    """
    files = shop_reports.route_files(_load_archive(spark, data_dir))
    return files.select(
        "path", "source", "data_file", "action", "gl_code", "size_bytes"
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines and file name of every report, with or without a layout."""
    reports = shop_reports.route_files(_load_archive(spark, data_dir)).filter(
        "action != 'ignore'"
    )
    return explode_file_lines(reports).select(
        "path", "data_file", "line_no", from_cp866("raw").alias("line")
    )


def scan_cp866_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landing zone's loadable reports into Unicode lines with header and detail flags.

    Shop tills write CP866, a single-byte encoding, so decoding preserves positions. Lines are
    numbered from 1 and not trimmed. The flags are independent: a line may have both or neither.
    """
    landing = restore_landing_tree(read_tables(spark, data_dir), SHOP_AREA)
    loadable_files = shop_reports.route_files(landing.listing(SHOP_AREA)).filter(
        "action = 'load'"
    )
    return shop_reports.classify_lines(landing.read(loadable_files)).select(
        "path", "line_no", from_cp866("raw").alias("line"), "is_header", "is_detail"
    )


def split_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report line's record type. Lines that are both header and detail appear twice."""
    return (
        shop_reports.classify_lines(_load_archive(spark, data_dir))
        .selectExpr(
            "path",
            "line_no",
            "is_header AS header",
            "is_detail AS detail",
            f"{shop_reports.DISCARDED} AS discard",
        )
        .unpivot(["path", "line_no"], None, "record_type", "applies")
        .filter("applies")
        .drop("applies")
    )


def load_center_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every detail line from the center shops into typed fields, including invalid lines.

    Shows the loader's parsed values before validation. Fields that are empty or do not match their
    format are null.
    """
    return _get_detail_lines(spark, data_dir, [CENTER_1, CENTER_2, CENTER_3])


def load_east_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every detail line from the east shop into typed fields, including invalid lines.

    Cashiers at this shop enter remarks in the phone field, so only its first token is used.
    """
    return _get_detail_lines(spark, data_dir, [EAST_1])


def load_center_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first center shop's accepted payments with their header line numbers."""
    return _get_accepted_payments(spark, data_dir, CENTER_1)


def load_center_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second center shop's accepted payments with their header line numbers."""
    return _get_accepted_payments(spark, data_dir, CENTER_2)


def load_center_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third center shop's accepted payments with their header line numbers."""
    return _get_accepted_payments(spark, data_dir, CENTER_3)


def load_east(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the east shop's accepted payments with their header line numbers."""
    return _get_accepted_payments(spark, data_dir, EAST_1)


def carry_header_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header line number for each detail line, or null if no header precedes it."""
    lines = _get_validated_lines(read_tables(spark, data_dir))
    return lines.filter("is_detail").select("path", "line_no", "header_line_no")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging constraint that each detail line violates, or null if it is valid."""
    lines = _get_validated_lines(read_tables(spark, data_dir))
    return lines.filter("is_detail").select("path", "line_no", "reason")


def assign_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the file ID that each report header would be assigned."""
    tables = read_tables(spark, data_dir)
    lines = _get_validated_lines(tables)
    files = shop_reports.build_payment_files(
        lines, tables["payment_files"], get_business_run(spark).at
    )
    return files.selectExpr("path", "header_line_no AS line_no", "file_id")


def register_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every report header as a newly loaded file and return one row per header.

    A report may cover several tills or days, each with its own header. IDs continue from those in
    the staging table, ordered by arrival time, path and line. Files are later posted in the same
    order.
    """
    store = create_scratch_store(spark, data_dir)
    run = get_business_run(spark)
    lines = _get_validated_lines(store.snapshot)
    headers = materialize(
        shop_reports.build_payment_files(lines, store["payment_files"], run.at)
    )
    store.commit(run, append={"payment_files": headers})
    location_columns = ["path", "header_line_no AS line_no"]
    return headers.selectExpr(*location_columns, "* EXCEPT (path, header_line_no)")


def append_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived reports and return all staged payments, both existing and new."""
    store = create_scratch_store(spark, data_dir)
    run = get_business_run(spark)
    load.load_files(store, read_archive(store.snapshot), run)
    staged_payments = store["payment_lines"].join(
        store["payment_files"], "file_id", "left"
    )
    return staged_payments.select(
        "file_id", "file_status", *_PAYMENT_COLUMNS, "customer_id", "processed"
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rejected payments and discarded text separately, and return one row per such line.

    A ``bad`` line is a payment that needs manual correction, with its first validation error in
    ``reason``. A ``discard`` line is a title, separator or total.
    """
    store = create_scratch_store(spark, data_dir)
    rejects = materialize(
        shop_reports.get_rejected_lines(_get_validated_lines(store.snapshot))
    )
    store.commit(get_business_run(spark), append=load.split_rejects_by_table(rejects))
    return rejects


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load log and return one row per report, accounting for all its lines.

    The outcome helps operators triage: ``failed`` if the report has no header, ``warning`` if any
    payments were rejected, and ``clean`` otherwise.
    """
    store = create_scratch_store(spark, data_dir)
    run = get_business_run(spark)
    log = shop_reports.load_log(_get_validated_lines(store.snapshot))
    store.commit(run, append={"load_log": log})
    return store.rows_of(run, "load_log")


def _load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(read_tables(spark, data_dir))


def _get_validated_lines(
    tables: Snapshot, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    return shop_reports.checked_lines(read_archive_by_path(tables), layouts)


def _get_detail_lines(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout]
) -> DataFrame:
    lines = shop_reports.classify_lines(_load_archive(spark, data_dir), layouts).filter(
        "is_detail"
    )
    return shop_reports.parse_detail_fields(lines, layouts).select(
        "path", "line_no", *_PAYMENT_COLUMNS
    )


def _get_accepted_payments(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    lines = _get_validated_lines(read_tables(spark, data_dir), [layout])
    return lines.filter(shop_reports.ACCEPTED).select(
        "path", "line_no", "header_line_no", *_PAYMENT_COLUMNS
    )
