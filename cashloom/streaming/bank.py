"""Streaming jobs for the card debit cycle: debit candidates, settlement and response tracking."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    isnotnull,
    isnull,
    to_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from cashloom import codes
from cashloom.functions.money import total
from cashloom.functions.text import base_name
from cashloom.operators.debits import with_card_debt
from cashloom.operators.joins import Batch
from cashloom.operators.request_text import filter_open_requests
from cashloom.operators.running import WindowPass, running_min, running, running_sum
from cashloom.plans.request import get_debitable_cards
from cashloom.plans.settle import Settlement, find_pending_responses
from cashloom.session import materialize
from cashloom.sources.landing import BANK_AREA, LandingTree, filter_by_area
from cashloom.sources.snapshot import DELETED_COLUMN
from cashloom.sources.store import Run, Store
from cashloom.streaming.batches import Pace, start, create_tick_stream, watch_files

SETTLE_STREAM = "settle-stream"

# The bank has this many days to respond to a request.
RESPONSE_DEADLINE_DAYS = 5


def settle_responses(
    store: Store, landing: LandingTree, pace: Pace = Pace()
) -> StreamingQuery:
    """Validate and post each new response file against the latest committed tables."""

    def find_pending() -> DataFrame:
        return find_pending_responses(store.snapshot, landing.listing(BANK_AREA))

    def settle_batch(batch_df: DataFrame, run: Run) -> None:
        Settlement(store, landing.read(batch_df), run).commit()

    return watch_files(store, SETTLE_STREAM, find_pending, settle_batch, pace)


def list_debit_candidates(
    store: Store, ledger: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Incrementally update ``debit_candidates`` from a stream of ledger rows.

    Spark's state store holds each customer's running debt. Each micro-batch upserts or deletes
    only the cards of customers whose debt it changed.
    """
    cards_df = materialize(get_debitable_cards(store.snapshot))

    def merge_candidates(changed_debts_df: DataFrame, run: Run) -> None:
        card_debts_df = with_card_debt(cards_df, materialize(changed_debts_df))
        # The first batch evaluates every card, as unbilled usage alone can make one a candidate.
        if run.batch > 0:
            card_debts_df = card_debts_df.filter("ledger_rows IS NOT NULL")
        is_below_threshold = col("debt") < codes.DEBIT_THRESHOLD
        changes_df = card_debts_df.fillna(0, "ledger_rows").withColumn(
            DELETED_COLUMN, is_below_threshold
        )
        store.commit(run, merge={"debit_candidates": changes_df})

    debts_df = ledger.groupBy("customer_id").agg(
        total("ohopnamt_gl").alias("debt"), count("*").alias("ledger_rows")
    )
    return start(store, "candidate-stream", debts_df, merge_candidates, pace)


def watch_requests(
    store: Store, request_files: DataFrame, files: DataFrame, pace: Pace = Pace()
) -> StreamingQuery:
    """Match streamed requests to landed response files and upsert into ``request_verdicts``.

    Either side may arrive first, with unbounded delay, so both are persisted in the store and
    no watermark is used. Every trigger also marks waiting requests past their deadline as
    overdue, even when there is no new input.
    """
    requests_df = filter_open_requests(request_files).select(
        "finame", "file_id", "entdate"
    )
    deliveries_df = filter_by_area(files, BANK_AREA).select(
        base_name("path").alias("finame"), "arrived_at"
    )

    def match_batch(batch_df: DataFrame, run: Run) -> None:
        batch_df = materialize(batch_df.filter("tick IS NULL").drop("tick"))
        new_arrivals_df = (
            batch_df.filter("file_id IS NULL")
            .groupBy("finame", to_date("arrived_at").alias("arrival_date"))
            .agg(
                count("*").alias("deliveries"),
                F.min("arrived_at").alias("first_arrival"),
            )
        )
        verdicts_df = store["request_verdicts"]
        overdue_df = verdicts_df.filter(
            (col("verdict") == "waiting") & (_response_deadline() < run.at.date())
        )
        affected_keys = Batch.of(
            batch_df.select("finame").unionByName(overdue_df.select("finame")), "finame"
        )
        if not affected_keys.count:
            return
        affected_requests_df = batch_df.filter("file_id IS NOT NULL").unionByName(
            affected_keys.part_of(verdicts_df), allowMissingColumns=True
        )
        arrivals_df = new_arrivals_df.unionByName(
            affected_keys.part_of(store["response_arrivals"])
        )
        store.commit(
            run,
            append={"response_arrivals": new_arrivals_df},
            merge={
                "request_verdicts": classify_response_timeliness(
                    affected_requests_df, arrivals_df, run.at.date()
                )
            },
        )

    events_df = requests_df.unionByName(deliveries_df, allowMissingColumns=True)
    events_with_ticks_df = events_df.unionByName(
        create_tick_stream(store.spark), allowMissingColumns=True
    )
    return start(store, "answer-stream", events_with_ticks_df, match_batch, pace)


def _response_deadline() -> Column:
    return date_add("entdate", RESPONSE_DEADLINE_DAYS)


def classify_response_timeliness(
    requests_df: DataFrame, arrivals_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Classify each request as ``on_time``, ``late``, ``waiting`` or ``overdue``.

    Running aggregates, partitioned by response file name and ordered by descending date, give
    each request the delivery count and earliest arrival on or after its entry date.
    """
    events_df = requests_df.select("finame", "file_id", "entdate").unionByName(
        arrivals_df.withColumnRenamed("arrival_date", "entdate"),
        allowMissingColumns=True,
    )
    running_aggs = {
        "since": running_sum("deliveries"),
        "first_since": running_min("first_arrival"),
    }
    descending_pass = WindowPass(
        ["entdate", isnull("file_id"), "file_id"], running_aggs, descending=True
    )
    deadline = _response_deadline()
    verdict = (
        when(to_date("first_since") <= deadline, "on_time")
        .when(isnotnull("first_since"), "late")
        .when(deadline < as_of_date, "overdue")
        .otherwise("waiting")
    )
    return (
        running(events_df, ["finame"], descending_pass)
        .filter("file_id IS NOT NULL")
        .select(
            "file_id",
            "finame",
            "entdate",
            zeroifnull("since").alias("deliveries"),
            col("first_since").alias("first_arrival"),
            verdict.alias("verdict"),
        )
    )
