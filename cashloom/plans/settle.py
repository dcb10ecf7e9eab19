"""Settle the bank's responses."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cashloom.functions.text import base_name
from cashloom.operators import response_text, responses
from cashloom.operators.joins import Batch
from cashloom.plans.books import CARD, Posting
from cashloom.plans.failures import (
    RESPONSE,
    build_failure_updates,
    exclude_failed_files,
)
from cashloom.session import run_concurrently, materialize, materialize_with_metrics
from cashloom.sources.landing import BANK_AREA, LandingTree
from cashloom.sources.snapshot import Snapshot
from cashloom.sources.store import Run, Store


def settle_responses(
    store: Store, landing: LandingTree, run: Run, *, names: Sequence[str] | None = None
) -> DataFrame:
    """Validate new responses in the landing zone, or those in ``names``, and post accepted ones.

    Each file's result goes to ``response_log``. Returns one row per line of the settled requests.
    A response listed in ``names`` is validated even if it was seen before, e.g. after a fix to its
    method's settings. If it was previously accepted, it is rejected as already processed. A
    response that cannot be read or posted does not block the others. It is recorded in
    ``failed_items`` and retried later.
    """
    run = run.step("settle" if names is None else f"settle-{','.join(sorted(names))}")
    if not store.is_done(run):
        listing = landing.listing(BANK_AREA)
        if names is None:
            listing = find_pending_responses(store.snapshot, listing)
        else:
            listing = listing.filter(base_name("path").isin(*names))
        Settlement(store, landing.read(listing), run).commit()
    return store.rows_of(run, "card_outcomes")


def find_pending_responses(snapshot: Snapshot, listing: DataFrame) -> DataFrame:
    """Return the listed responses that are unprocessed or awaiting a retry.

    A rejected file that is corrected in place has a new arrival time, so it is reprocessed.
    """
    processed = exclude_failed_files(snapshot["response_log"], snapshot, RESPONSE)
    return listing.join(processed, ["path", "arrived_at"], "left_anti")


class Settlement:
    """The store changes from settling a batch of response files. Each stage is computed lazily."""

    def __init__(self, store: Store, files: DataFrame, run: Run):
        self._store = store
        self._tables = store.snapshot
        self._files = files
        self._run = run

    @cached_property
    def results(self) -> DataFrame:
        """Every response with its ``result`` and ``code``."""
        return self._gated[0]

    @property
    def accepted(self) -> DataFrame:
        return self.results.filter("result = 'accepted'")

    @property
    def lines(self) -> DataFrame:
        """The request lines that the accepted responses settle."""
        return responses.reconcile(self.accepted, *self._entries_and_requested)

    @property
    def closed_requests(self) -> DataFrame:
        matched_requests = self._addressed.part_of(self._tables["request_files"])
        return responses.closed_requests(matched_requests, self.accepted)

    @cached_property
    def posting(self) -> Posting:
        return Posting(self._store, CARD, self.lines, self._run)

    def commit(self) -> None:
        """Post the payments and close their requests atomically to prevent double posting.

        A response with an unpostable line is excluded first, so none of its lines are posted.
        """
        unpostable = self.posting.unpostable
        if unpostable is not None:
            self.results = materialize(
                responses.with_posting_failures(self.results, unpostable)
            )
            del self.posting
        attempts = self.results.select(
            col("path").alias("item"), responses.retry_reason().alias("error")
        )
        any_failed = unpostable is not None or self._gated[1]["unreadable"] > 0

        posting = self.posting
        outcomes = responses.build_line_outcomes(
            posting.lines, posting.allocation.payments
        )
        posting.commit(
            append={"response_log": self.results, "card_outcomes": outcomes},
            merge={
                "request_lines": posting.lines,
                "request_files": self.closed_requests,
                **build_failure_updates(self._tables, RESPONSE, attempts, any_failed),
            },
        )

    @cached_property
    def _gated(self) -> tuple[DataFrame, dict[str, int]]:
        entries, request_lines = self._entries_and_requested
        results = responses.validate_responses(
            self._addressed.rows, entries, request_lines
        )
        return materialize_with_metrics(
            results, unreadable=count(responses.retry_reason())
        )

    @cached_property
    def _records(self) -> DataFrame:
        return materialize(response_text.records(self._files))

    @cached_property
    def _addressed(self) -> Batch:
        snapshot = self._tables
        envelopes = response_text.parse_envelopes(self._records)
        files = responses.match_responses_to_requests(
            envelopes, snapshot["request_files"], snapshot["card_config"]
        )
        return Batch.of(files, "file_id")

    @cached_property
    def _entries_and_requested(self) -> list[DataFrame]:
        """The response entries and their request lines, materialized for reuse by two stages."""
        entries = response_text.get_latest_entries(self._records)
        lines = self._tables["request_lines"]
        return run_concurrently(
            self._store.spark,
            [
                lambda: materialize(entries),
                lambda: materialize(self._addressed.part_of(lines)),
            ],
        )
