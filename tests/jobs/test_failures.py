"""Failures are isolated per file, payment method or line, and a later run retries them."""

from decimal import Decimal

import pytest

from cashloom.functions.money import MAX_MONEY
from cashloom.plans.load import ingest_cash_files, load_files
from cashloom.plans.nightly import daily_close, retry_failed_items
from cashloom.plans.settle import settle_responses
from cashloom.plans.shop_cash import assign_payments
from cashloom.sources.landing import CHUNK_BYTES_OPTION, SHOP_AREA
from tests.support.files import make_cash_report, make_response
from tests.support.plans import count_parquet_scans, stored_plans
from tests.support.tables import (
    CARD_METHOD,
    NEXT_RUN,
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
)

SHOP_FOLDER = "cash/center/shop_1"


@pytest.fixture
def nearly_overdrawn() -> list[dict]:
    """Return two customers. The first one's balance overflows if it falls by more than 100."""
    return [make_customer(1, cscurbalance=100 - MAX_MONEY), make_customer(2)]


def test_daily_close_isolates_failures_and_retry_recovers_them(
    make_store, landing, tmp_path
):
    other_method = CARD_METHOD | {
        "pm_id": 3,
        "card_type": "M",
        "prgcode": "3",
        "fbpath": "gone",
    }
    store = make_store(
        card_config=[CARD_METHOD, other_method],
        customers=[
            make_customer(1, cscurbalance=500),
            make_customer(2, prgcode="3", cscurbalance=500),
        ],
        payment_methods=[card(1), card(2)],
        ledger=[make_invoice(1, 1, 500), make_invoice(2, 2, 500)],
        request_files=[make_request_file(1), make_request_file(2)],
        request_lines=[make_charge(1, 1, 1, 1000), make_charge(2, 1, 2, 2000)],
    )
    response_paths = [f"bank/in/{response_name(n)}" for n in (1, 2)]
    for n, path in enumerate(response_paths, 1):
        landing.land(path, make_response(response_name(n)))
        landing.land(f"{SHOP_FOLDER}/{n}", make_cash_report(n, code=f"1.{n}"))
    outbox = tmp_path / "outbox"
    outbox.mkdir()
    (outbox / "gone").write_text("a file where the method's folder should be")

    with landing.unopenable(response_paths[1], f"{SHOP_FOLDER}/2"):
        summary_df = daily_close(store, landing, str(outbox), CURRENT_RUN)

    assert rows(summary_df, "customer_id", "cscurbalance", "requested") == [
        (1, 489, 489),
        (2, 500, 0),
    ]
    assert rows(store["load_log"], "outcome") == [("clean",), ("failed",)]
    assert rows(store["response_log"], "file_id", "code") == [(1, 0), (2, -13)]
    request_log_rows = rows(store["request_log"], "pm_id", "outcome", "file_id")
    assert request_log_rows == [(2, "created", 3), (3, "unwritable", None)]
    assert store["request_files"].count() == 3
    assert sorted(p.name for p in outbox.rglob("*") if p.is_file()) == [
        "BV436601.UMC",
        "gone",
    ]

    (outbox / "gone").unlink()
    landing.land(f"{SHOP_FOLDER}/not part of the retry", make_cash_report(7))
    assert rows(retry_failed_items(store, landing, str(outbox), NEXT_RUN)) == [
        ("report", f"{SHOP_FOLDER}/2", "clean", 2),
        ("request", "3", "created", 478),
        ("response", response_paths[1], "accepted", 20),
    ]
    assert rows(store["customers"], "customer_id", "cscurbalance") == [
        (1, 489),
        (2, 478),
    ]
    assert rows(store["failed_items"], "error") == [(None,)] * 3
    assert sorted(p.name for p in outbox.rglob("*.UMC")) == [
        "BM500101.UMC",
        "BV436601.UMC",
    ]


def test_unreadable_chunk_rejects_entire_report(make_store, landing, set_option):
    set_option(CHUNK_BYTES_OPTION, 100)
    landing.land(f"{SHOP_FOLDER}/long", make_cash_report(1, 2, 3, 4))
    chunks_df = landing.read(landing.listing(SHOP_AREA)).selectExpr(
        "* EXCEPT (content, read_error)",
        "IF(first_line_no = 5, X'', content) AS content",
        "IF(first_line_no = 5, 'made-up error', NULL) AS read_error",
    )
    load_files(store := make_store(), chunks_df, CURRENT_RUN)
    assert store["payment_files"].isEmpty() and store["payment_lines"].isEmpty()
    assert rows(store["load_log"], "lines_read", "outcome") == [(0, "failed")]
    assert rows(store["failed_items"], "item", "error") == [
        (f"{SHOP_FOLDER}/long", "made-up error")
    ]


def test_unreadable_report_adds_one_scan_of_lines(spark, make_store, landing):
    for name, content in {
        "empty": b"",
        "gone": make_cash_report(3),
        "good": make_cash_report(1, 2),
    }.items():
        landing.land(f"{SHOP_FOLDER}/{name}", content)
    with landing.unopenable(f"{SHOP_FOLDER}/gone"), stored_plans(spark) as plans:
        ingest_cash_files(store := make_store(), landing, CURRENT_RUN)
    # Headers, payments, the log and the two kinds of rejects always take one scan each.
    assert count_parquet_scans("/table-", plans) == 6
    assert rows(store["load_log"], "path", "loaded", "outcome") == [
        (f"{SHOP_FOLDER}/empty", 0, "failed"),
        (f"{SHOP_FOLDER}/gone", 0, "failed"),
        (f"{SHOP_FOLDER}/good", 2, "clean"),
    ]
    assert rows(store["failed_items"], "item") == [(f"{SHOP_FOLDER}/gone",)]


def test_balance_overflow_does_not_block_other_shop_lines(make_store, nearly_overdrawn):
    amounts = {1: 500, 2: 60, 3: 40, 4: "0.01"}
    lines = [
        make_staged_line(1, n, amount, customer_id=1) for n, amount in amounts.items()
    ]
    store = make_store(
        customers=nearly_overdrawn,
        payment_files=[make_staged_file(1, "01")],
        payment_lines=[*lines, make_staged_line(1, 5, 500, customer_id=2)],
    )
    outcomes = rows(assign_payments(store, CURRENT_RUN), "line_num", "outcome")
    assert [n for n, outcome in outcomes if outcome == "error"] == [1, 4]
    failed_df = store["payment_lines"].filter(
        "err_message LIKE '%overflow%' AND processed = 'X'"
    )
    assert rows(failed_df, "amount") == [(Decimal("0.01"),), (500,)]
    assert rows(store["customers"], "cscurbalance") == [(-MAX_MONEY,), (-500,)]


def test_failed_response_is_not_partially_posted(make_store, landing, nearly_overdrawn):
    store = make_store(
        customers=nearly_overdrawn,
        request_files=[make_request_file(1), make_request_file(2)],
        request_lines=[
            make_charge(1, 1, 2, 100),
            make_charge(1, 2, 1, 10001),
            make_charge(2, 1, 2, 700),
        ],
    )
    for name in map(response_name, (1, 2)):
        landing.land(f"bank/in/{name}", make_response(name))
    assert rows(
        settle_responses(store, landing, CURRENT_RUN), "file_id", "amount_paid"
    ) == [(2, 700)]
    assert rows(store["response_log"], "file_id", "code") == [(1, -1), (2, 0)]
    assert rows(store["request_files"], "file_id", "processed") == [(1, None), (2, "X")]
    assert rows(store["failed_items"], "item") == [(f"bank/in/{response_name(1)}",)]
