"""Test streaming jobs with multiple micro-batches, crashes around commits, and late data."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashloom.plans.load import ingest_cash_files
from cashloom.queries import streams
from cashloom.sources.store import Store
from cashloom.streaming import bank, shop
from cashloom.streaming.batches import Pace, read_table_stream
from tests.support.files import center_line, encode, make_cash_report, make_response
from tests.support.outages import outage_at_next_commit
from tests.support.tables import (
    CARD_METHOD,
    CURRENT_RUN,
    card,
    make_charge,
    make_customer,
    make_invoice,
    make_request_file,
    response_name,
    rows,
    make_staged_file,
    make_staged_line,
    write_table,
)

STREAM_OPTIONS = Pace(files_per_batch=1, clock=lambda: CURRENT_RUN.at)
SHOP_DIR = "cash/center/shop_1"

StreamingJob = Callable[[Store], StreamingQuery]


class ParquetStreamSource:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path, table: str):
        self._spark = spark
        self._folder = base_dir / table
        self._table = table
        self._files = 0

    def add(self, *new_rows: dict) -> None:
        self._files += 1
        write_table(self._folder / f"{self._files}.parquet", self._table, new_rows)

    def stream(self) -> DataFrame:
        return read_table_stream(
            self._spark, self._table, str(self._folder), STREAM_OPTIONS
        )


def make_archived_file(path: str, lines: list[str], day: int = 10) -> dict:
    return {
        "path": path,
        "arrived_at": datetime(2024, 12, day),
        "content": encode(lines),
    }


def drain_stream(store: Store, start_query: StreamingJob) -> Store:
    """Reopen the store to simulate an application restart, then process all available input."""
    store = Store(store.spark, store.root)
    start_query(store).awaitTermination()
    return store


def drain_stream_with_crashes(store: Store, start_query: StreamingJob) -> Store:
    for published in (False, True):
        expect_failure = pytest.raises(StreamingQueryException, match="made-up outage")
        with outage_at_next_commit(published), expect_failure:
            drain_stream(store, start_query)
    return drain_stream(store, start_query)


def test_ingests_late_hidden_and_empty_files_exactly_once(make_store, landing):
    def start_query(store: Store) -> StreamingQuery:
        return shop.ingest_new_files(store, landing, STREAM_OPTIONS)

    landing.land(f"{SHOP_DIR}/a b%", make_cash_report(1, 2))
    store = drain_stream(make_store(), start_query)
    landing.land(
        f"{SHOP_DIR}/a year late", make_cash_report(3), at=datetime(2023, 12, 1)
    )
    landing.land(f"{SHOP_DIR}/_looks_hidden", make_cash_report(4))
    landing.land(f"{SHOP_DIR}/empty", b"")
    store = drain_stream_with_crashes(store, start_query)

    assert rows(store["payment_lines"], "file_id", "amount") == [
        (1, 1),
        (1, 2),
        (2, 3),
        (3, 4),
    ]
    assert store["load_log"].count() == 4
    assert drain_stream(store, start_query).version == store.version


def test_ingests_hidden_or_empty_file_when_it_is_the_only_new_input(
    make_store, landing
):
    store = make_store()
    for n, name in enumerate(["_x", ".x", "x._COPYING_", "empty"], 1):
        landing.land(
            f"{SHOP_DIR}/{name}", b"" if name == "empty" else make_cash_report(n)
        )
        store = drain_stream(
            store, lambda store: shop.ingest_new_files(store, landing, STREAM_OPTIONS)
        )
        assert store["load_log"].count() == n

    batch_store = make_store()
    ingest_cash_files(batch_store, landing, CURRENT_RUN)
    for table in ("payment_files", "payment_lines", "load_log"):
        assert rows(store[table].drop("run_id")) == rows(
            batch_store[table].drop("run_id")
        )


def test_settlement_uses_state_from_previous_batches(make_store, landing):
    def start_query(store: Store) -> StreamingQuery:
        return bank.settle_responses(
            store, landing, replace(STREAM_OPTIONS, files_per_batch=None)
        )

    store = make_store(
        customers=[make_customer(1, cscurbalance=100)],
        ledger=[make_invoice(1, 1, 100)],
        request_files=[make_request_file(1), make_request_file(2)],
        request_lines=[make_charge(1, 1, 1, 7000), make_charge(2, 1, 1, 5000)],
    )
    landing.land(f"bank/in/{response_name(2)}", make_response(response_name(2)))
    store = drain_stream(store, start_query)
    for name in map(response_name, (1, 2)):
        landing.land(f"bank/in/_late/{name}", make_response(name))
    store = drain_stream_with_crashes(store, start_query)

    allocations = rows(store["card_outcomes"], "file_id", "applied", "advance")
    assert allocations == [(1, 50, 20), (2, 50, 0)]
    assert rows(store["response_log"], "file_id", "code") == [(1, 0), (2, -14), (2, 0)]
    assert rows(store["customers"], "cscurbalance") == [(-20,)]


def test_posts_redelivered_line_exactly_once(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "payment_lines")

    def start_query(store: Store) -> StreamingQuery:
        return shop.assign_payments(store, source.stream(), STREAM_OPTIONS)

    store = make_store(
        customers=[make_customer(1)],
        ledger=[make_invoice(1, 1, 60), make_invoice(2, 1, 40)],
        payment_files=[make_staged_file(1, "01"), make_staged_file(2, "10")],
        payment_lines=[make_staged_line(1, 9, 888, customer_id=1, processed="X")],
    )
    first_line = make_staged_line(1, 2, 70, customer_id=1)
    second_line = make_staged_line(1, 1, 50, customer_id=1)
    source.add(first_line, make_staged_line(2, 1, 999, customer_id=1))
    store = drain_stream(store, start_query)
    first_batch_files = store.snapshot.files
    source.add(
        first_line, second_line, second_line, make_staged_line(1, 9, 888, customer_id=1)
    )
    store = drain_stream_with_crashes(store, start_query)

    assert rows(store["receipts"], "cachkamt") == [(50,), (70,)]
    assert rows(store["ledger"], "ohopnamt_gl") == [(-20,), (0,), (0,)]
    # The second batch needs no ID scan and does not rewrite the first batch's files.
    assert first_batch_files["receipts"].last_id and first_batch_files["ledger"].last_id
    assert (
        store.snapshot.files["ledger"].changes[:-1]
        == first_batch_files["ledger"].changes
    )


def test_routes_payments_to_resolved_or_suspense_table(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "landing_files")

    def start_query(store: Store) -> StreamingQuery:
        return shop.resolve_customers(store, source.stream(), STREAM_OPTIONS)

    source.add(
        make_archived_file(
            f"{SHOP_DIR}/a", [*make_cash_report(1), center_line(2, 2, code="9.9")]
        )
    )
    source.add(make_archived_file(f"{SHOP_DIR}/b", make_cash_report(3, "bad")))
    store = drain_stream_with_crashes(
        make_store(customers=[make_customer(1)]), start_query
    )

    assert rows(store["resolved_payments"], "amount", "customer_id") == [(1, 1), (3, 1)]
    assert rows(store["suspense_payments"], "amount", "custcode") == [(2, "9.9")]


def test_deduplication_state_persists_across_restarts(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "landing_files")

    def start_query(store: Store) -> StreamingQuery:
        return shop.flag_duplicates(store, source.stream(), STREAM_OPTIONS)

    source.add(
        make_archived_file(
            f"{SHOP_DIR}/z", make_cash_report(10, 20) + make_cash_report(15, 15)
        )
    )
    store = drain_stream(make_store(), start_query)
    source.add(
        make_archived_file(
            f"{SHOP_DIR}/a", make_cash_report(30) + make_cash_report(29, 1), day=11
        )
    )
    store = drain_stream_with_crashes(store, start_query)

    assert rows(store["section_verdicts"].drop("amount", "quantity")) == [
        (f"{SHOP_DIR}/a", 1, "01", f"{SHOP_DIR}/a", 1),
        (f"{SHOP_DIR}/a", 3, "10", f"{SHOP_DIR}/z", 1),
        (f"{SHOP_DIR}/z", 1, "01", f"{SHOP_DIR}/z", 1),
        (f"{SHOP_DIR}/z", 4, "10", f"{SHOP_DIR}/z", 1),
    ]


def test_late_report_updates_total_for_its_original_date(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "landing_files")

    def start_query(store: Store) -> StreamingQuery:
        return shop.total_daily_cash(store, source.stream(), STREAM_OPTIONS)

    source.add(
        make_archived_file(f"{SHOP_DIR}/a", make_cash_report(5), day=1),
        make_archived_file(f"{SHOP_DIR}/b", [], day=30),
    )
    store = drain_stream(make_store(), start_query)
    source.add(make_archived_file(f"{SHOP_DIR}/c", make_cash_report(-2, "bad"), day=1))
    store = drain_stream_with_crashes(store, start_query)
    source.add(make_archived_file(f"{SHOP_DIR}/d", make_cash_report(10), day=1))
    store = drain_stream(store, start_query)

    assert rows(store["daily_cash_totals"]) == [
        (date(2024, 12, 1), "2012010", 3, 3, 13, 1),
        (date(2024, 12, 30), "2012010", 1, 0, 0, 0),
    ]


def test_stream_picks_up_commits_from_other_jobs(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "landing_files")
    store = make_store()
    Store(spark, store.root).commit(CURRENT_RUN)
    source.add(make_archived_file(f"{SHOP_DIR}/a", make_cash_report(5)))
    shop.total_daily_cash(store, source.stream(), STREAM_OPTIONS).awaitTermination()
    assert store.is_done(CURRENT_RUN)
    assert rows(store["daily_cash_totals"], "amount") == [(5,)]


def test_replay_on_live_store_starts_with_empty_state(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "landing_files")
    archived_file = make_archived_file(f"{SHOP_DIR}/a", make_cash_report(5))
    store = make_store(landing_files=[archived_file])
    source.add(archived_file)
    shop.total_daily_cash(store, source.stream(), STREAM_OPTIONS).awaitTermination()
    assert rows(streams.stream_daily_cash_totals(spark, store.root), "amount") == [(5,)]


def test_inserts_updates_and_deletes_debit_candidates(spark, make_store, tmp_path):
    source = ParquetStreamSource(spark, tmp_path, "ledger")

    def start_query(store: Store) -> StreamingQuery:
        return bank.list_debit_candidates(store, source.stream(), STREAM_OPTIONS)

    def get_candidates(store: Store) -> list[tuple]:
        return rows(store["debit_candidates"], "customer_id", "debt", "ledger_rows")

    store = make_store(
        card_config=[CARD_METHOD | {"pm_id": 1}],
        customers=[make_customer(1), make_customer(2), make_customer(3, unbilled=100)],
        payment_methods=[card(1), card(2), card(3)],
    )
    source.add(make_invoice(1, 1, 150), make_invoice(2, 2, 60))
    assert get_candidates(drain_stream(store, start_query)) == [
        (1, 150, 1),
        (3, 100, 0),
    ]
    source.add(make_invoice(3, 1, -60), make_invoice(4, 2, 40))
    assert get_candidates(drain_stream_with_crashes(store, start_query)) == [
        (2, 100, 2),
        (3, 100, 0),
    ]
    source.add(make_invoice(5, 1, 10), make_invoice(6, 2, 1), make_invoice(7, 3, -1))
    assert get_candidates(drain_stream(store, start_query)) == [
        (1, 100, 3),
        (2, 101, 3),
    ]


def test_matches_requests_and_responses_in_either_arrival_order(
    spark, make_store, tmp_path
):
    requests = ParquetStreamSource(spark, tmp_path, "request_files")
    responses = ParquetStreamSource(spark, tmp_path, "landing_files")

    def make_job_for_day(day: int) -> StreamingJob:
        options = replace(STREAM_OPTIONS, clock=lambda: datetime(2024, 12, day))
        return lambda store: bank.watch_requests(
            store, requests.stream(), responses.stream(), options
        )

    def make_response_file(file_id: int, day: int) -> dict:
        return make_archived_file(f"bank/in/{day}/{response_name(file_id)}", [], day)

    def get_request_statuses(store: Store) -> list[tuple]:
        return rows(store["request_verdicts"], "file_id", "deliveries", "verdict")

    requests.add(
        make_request_file(1), make_request_file(2), make_request_file(4, processed="X")
    )
    responses.add(make_response_file(2, day=4), make_response_file(3, day=10))
    store = drain_stream(make_store(), make_job_for_day(10))
    assert get_request_statuses(store) == [(1, 0, "waiting"), (2, 0, "waiting")]

    requests.add(make_request_file(3))
    responses.add(make_response_file(1, day=11), make_response_file(3, day=11))
    store = drain_stream_with_crashes(store, make_job_for_day(11))
    assert get_request_statuses(store) == [
        (1, 1, "late"),
        (2, 0, "overdue"),
        (3, 2, "on_time"),
    ]


def test_request_becomes_overdue_without_new_input(spark, make_store, tmp_path):
    requests = ParquetStreamSource(spark, tmp_path, "request_files")
    responses = ParquetStreamSource(spark, tmp_path, "landing_files")
    requests.add(make_request_file(1))
    responses.add()
    store, states = make_store(), []
    for day in (9, 10, 11):
        options = replace(STREAM_OPTIONS, clock=partial(datetime, 2024, 12, day))
        bank.watch_requests(
            store, requests.stream(), responses.stream(), options
        ).awaitTermination()
        states.append((store.version, store["request_verdicts"].first().verdict))
    assert states == [(1, "waiting"), (1, "waiting"), (2, "overdue")]
