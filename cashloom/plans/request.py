"""Create the bank's card debit requests for customers with outstanding debt."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from cashloom import codes
from cashloom.functions.columns import map_values
from cashloom.operators import debits, request_text
from cashloom.operators.customers import find_eligible_cards
from cashloom.operators.identifiers import check_orphan_lines
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.ledger import compute_debts
from cashloom.plans.failures import REQUEST, build_failure_updates
from cashloom.session import run_concurrently, materialize
from cashloom.sources.named_files import Outbox, write_text_files
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Run, Store


def create_requests(
    store: Store,
    outbox: str | Outbox,
    run: Run,
    *,
    methods: Sequence[int] | None = None,
    threshold: Decimal = codes.DEBIT_THRESHOLD,
    skip_stray_ids: bool = False,
    ledger_debts: DataFrame | None = None,
) -> DataFrame:
    """Record a request for each card method with charges and write its file under ``outbox``.

    Returns one row per method with its ``outcome`` and ``code``. Files are staged under hidden
    names and renamed only after the requests are committed, so the bank never receives an
    unrecorded request. A method whose file cannot be written is marked ``unwritable`` and recorded
    in ``failed_items``; it stores no request and does not block the others. A retry finishes
    publishing the files, and leaves them untouched once they are published.

    With ``skip_stray_ids``, new requests never reuse the file id of an orphan line (one without a
    header). A caller that has already run `compute_debts` on the store's current ledger can pass
    the result as ``ledger_debts``.
    """
    outbox = outbox if isinstance(outbox, Outbox) else Outbox(store.spark, outbox)
    step_suffix = "all" if methods is None else ",".join(map(str, sorted(set(methods))))
    run = run.step(f"request-{step_suffix}")
    if not store.is_done(run):
        debts = compute_debts(store["ledger"]) if ledger_debts is None else ledger_debts
        _record_requests(store, outbox, run, debts, methods, threshold, skip_stray_ids)
    if not store.is_done(run.step("send")):
        _publish_request_files(store, outbox, run)
        store.commit(run.step("send"))
    return store.rows_of(run, "request_log")


def _record_requests(
    store: Store,
    outbox: Outbox,
    run: Run,
    debts: DataFrame,
    methods: Sequence[int] | None,
    threshold: Decimal,
    skip_stray_ids: bool,
) -> None:
    settings = debits.select_methods(store["card_config"], methods)
    cards = find_eligible_cards(store["customers"], store["payment_methods"], settings)
    due_charges = materialize(
        debits.build_charges(debits.with_card_debt(cards, debts), threshold)
    )

    def build_requests(
        unwritable_methods: Sequence[int] = (),
    ) -> tuple[DataFrame, bool]:
        candidates = debits.register_requests(
            settings,
            due_charges,
            store["request_files"],
            run.at.date(),
            unwritable_methods,
        )
        return check_orphan_lines(candidates, store["request_lines"], skip_stray_ids)

    (requests, overlaps_orphans), charges = run_concurrently(
        store.spark,
        [build_requests, lambda: materialize(debits.with_line_numbers(due_charges))],
    )
    files = _get_created_requests(requests, store.snapshot)
    text = request_text.render_requests(
        files, debits.build_request_lines(charges, requests)
    )
    errors = {}
    if failed_paths := outbox.stage(text, run.id):
        failed_requests = files.filter(col("path").isin(*failed_paths)).collect()
        errors = {
            request.pm_id: failed_paths[request.path] for request in failed_requests
        }
        requests, overlaps_orphans = build_requests(list(errors))

    error_col = map_values("pm_id", errors) if errors else lit(None).cast("string")
    attempts = requests.select(
        col("pm_id").cast("string").alias("item"), error_col.alias("error")
    )
    lines = debits.build_request_lines(charges, requests)
    new_rows = {
        "request_log": requests,
        "request_files": debits.build_request_files(requests),
        "request_lines": lines.withColumn("requested_by", lit(run.id)),
    }
    upserts = build_failure_updates(store.snapshot, REQUEST, attempts, bool(errors))
    if overlaps_orphans:
        upserts["request_lines"] = new_rows.pop("request_lines")
    store.commit(run, append=new_rows, merge=upserts)


def _publish_request_files(store: Store, outbox: Outbox, run: Run) -> None:
    """Publish the run's staged files. On resume, regenerate any missing ones from the store."""
    files = _get_created_requests(store.rows_of(run, "request_log"), store.snapshot)
    if missing_paths := outbox.release([row.path for row in files.collect()], run.id):
        files = files.filter(col("path").isin(missing_paths))
        write_text_files(
            request_text.render_requests(
                files, get_created_request_lines(store, files)
            ),
            outbox.root,
        )


def _get_created_requests(requests: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the created requests with their paths, at most one per card method."""
    return request_text.with_paths(
        requests.filter("outcome = 'created'"), snapshot["card_config"]
    )


def write_open_requests(snapshot: Snapshot, outbox: str) -> DataFrame:
    """Regenerate the open request files under ``outbox`` and return the rendered text."""
    open_requests = request_text.filter_open_requests(snapshot["request_files"])
    requests = request_text.with_paths(open_requests, snapshot["card_config"])
    text = materialize(
        request_text.render_stored_requests(requests, snapshot["request_lines"])
    )
    write_text_files(request_text.keep_latest_request_per_path(text), outbox)
    return text


def get_debitable_cards(snapshot: Snapshot) -> DataFrame:
    """Return the cards that the configured methods may debit."""
    return find_eligible_cards(
        snapshot["customers"], snapshot["payment_methods"], snapshot["card_config"]
    )


def get_card_debts(snapshot: Snapshot) -> DataFrame:
    """Return each debitable card with its outstanding debt."""
    return debits.with_card_debt(
        get_debitable_cards(snapshot), compute_debts(snapshot["ledger"])
    )


def get_created_request_lines(store: Store, requests: DataFrame) -> DataFrame:
    """Return the lines `create_requests` generated for ``requests``, with method and file name."""
    headers = requests.select("file_id", "pm_id", "fbname")
    is_recent = col("file_id") >= headers.agg(F.min("file_id")).scalar()
    lines = store["request_lines"].filter(is_recent & isnotnull("requested_by"))
    return skew_aware_join(lines, headers, "file_id", "inner")
