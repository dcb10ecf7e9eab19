"""Load shop reports into the staging tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from cashloom.operators import shop_reports
from cashloom.operators.identifiers import check_orphan_lines
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.layouts import LAYOUTS, Layout
from cashloom.plans.failures import REPORT, build_failure_updates, exclude_failed_files
from cashloom.session import as_scratch_table, materialize, materialize_with_metrics
from cashloom.sources.landing import SHOP_AREA, LandingTree
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Run, Store


def ingest_cash_files(
    store: Store,
    landing: LandingTree,
    run: Run,
    *,
    layouts: Sequence[Layout] = LAYOUTS,
    keep_discards: bool = True,
    skip_stray_ids: bool = False,
) -> DataFrame:
    """Incrementally load new reports from the landing zone and return the staged payments.

    An unreadable report does not block the others. It is logged as failed, recorded in
    ``failed_items`` and retried later. With ``skip_stray_ids``, new files never reuse the file id
    of an orphan line (one without a header).
    """
    run = run.step("load")
    if not store.is_done(run):
        pending = find_pending_reports(
            store.snapshot, landing.listing(SHOP_AREA), layouts
        )
        load_pending_reports(
            store, landing, pending, run, layouts, keep_discards, skip_stray_ids
        )
    return get_loaded_payments(store, run)


def find_pending_reports(
    snapshot: Snapshot, listing: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the listed files still to be loaded or recorded as skipped, with their ``action``.

    Reports are identified by path. A report in a folder without a layout is recorded as skipped
    once, and is loaded by the first run that has a layout for it.
    """
    load_log = exclude_failed_files(snapshot["load_log"], snapshot, REPORT)
    loaded = load_log.selectExpr("path", "'load' AS action")
    skipped = snapshot["skipped_reports"].selectExpr("path", "'no_layout' AS action")
    routed = shop_reports.route_files(listing, layouts).filter("action != 'ignore'")
    return routed.join(loaded.union(skipped), ["path", "action"], "left_anti")


def load_pending_reports(
    store: Store,
    landing: LandingTree,
    pending: DataFrame,
    run: Run,
    layouts: Sequence[Layout] = LAYOUTS,
    keep_discards: bool = True,
    skip_stray_ids: bool = False,
) -> None:
    """Process the output of `find_pending_reports`. Only reports with a layout are read."""
    loadable = pending.filter("action = 'load'").select(
        "path", "arrived_at", "size_bytes"
    )
    skipped = {"skipped_reports": pending.filter("action = 'no_layout'")}
    load_files(
        store,
        landing.read(loadable),
        run,
        layouts,
        keep_discards,
        skip_stray_ids,
        skipped,
    )


def load_files(
    store: Store,
    files: DataFrame,
    run: Run,
    layouts: Sequence[Layout] = LAYOUTS,
    keep_discards: bool = True,
    skip_stray_ids: bool = False,
    extra_upserts: Mapping[str, DataFrame] | None = None,
) -> None:
    """Parse report files and route their lines to the staging and reject tables.

    Headers and valid payments are staged. Rejected payments go to ``bad_lines`` with their reason,
    other text goes to ``discarded_lines``, and each report gets a row in ``load_log``.
    """
    # Parse reports once into a scratch table, so each output reads only the columns it needs. Raw
    # text is kept only for lines that are not loaded.
    raw_if_rejected = when(~expr(shop_reports.ACCEPTED), col("raw"))
    lines = shop_reports.checked_lines(files, layouts).withColumn(
        "raw", raw_if_rejected
    )
    validated, metrics = materialize_with_metrics(
        lines, as_scratch_table, errors=count("read_error")
    )
    read_results = shop_reports.summarize_read_results(validated)
    if metrics["errors"]:
        read_results = materialize(read_results)
        validated = shop_reports.reject_unreadable_reports(validated, read_results)
    attempts = read_results.selectExpr("path AS item", "error")

    candidate_headers = shop_reports.build_payment_files(
        validated, store["payment_files"], run.at
    )
    headers, overlaps_orphans = check_orphan_lines(
        candidate_headers, store["payment_lines"], skip_stray_ids
    )
    new_rows = {
        "payment_files": headers,
        "payment_lines": shop_reports.build_payment_lines(validated, headers),
        "load_log": shop_reports.load_log(validated),
        **split_rejects_by_table(
            shop_reports.get_rejected_lines(validated), keep_discards
        ),
    }
    upserts = build_failure_updates(
        store.snapshot, REPORT, attempts, metrics["errors"] > 0
    )
    if overlaps_orphans:
        upserts["payment_lines"] = new_rows.pop("payment_lines")
    store.commit(run, append=new_rows, merge={**upserts, **(extra_upserts or {})})


def split_rejects_by_table(
    rejects: DataFrame, keep_discards: bool = True
) -> dict[str, DataFrame]:
    """Return the rejected lines keyed by target table."""
    tables = {"bad_lines": rejects.filter("kind = 'bad'")}
    if keep_discards:
        tables["discarded_lines"] = rejects.filter("kind = 'discard'")
    return tables


def get_loaded_payments(store: Store, run: Run) -> DataFrame:
    """Return the payments staged by a run, each with its source report and line number."""
    files = store.rows_of(run, "payment_files")
    is_recent = col("file_id") >= files.agg(F.min("file_id")).scalar()
    lines = store["payment_lines"].filter(is_recent & isnotnull("line_no"))
    return skew_aware_join(lines, files, "file_id", "inner").select(
        "path",
        "line_no",
        "header_line_no",
        "file_id",
        "gl_code",
        "line_num",
        "custcode",
        "phone_number",
        "amount",
    )
