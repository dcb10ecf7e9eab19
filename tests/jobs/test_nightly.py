from pathlib import Path

import pytest

from cashloom.functions.money import MAX_MONEY
from cashloom.operators.journal import UnbalancedJournalError
from cashloom.plans.journal import journalize
from cashloom.plans.nightly import daily_close
from cashloom.reports.controls import reconcile_postings
from cashloom.schemas import TABLES
from cashloom.sources.store import Store
from tests.support.files import make_cash_report, make_response
from tests.support.outages import SimulatedCrash, outage_at_next_commit
from tests.support.plans import get_physical_plan, count_parquet_scans, stored_plans
from tests.support.tables import (
    CURRENT_RUN,
    card,
    make_charge,
    make_customer,
    make_df,
    make_invoice,
    make_receipt,
    make_request_file,
    response_name,
    rows,
)

# One commit per step: settle, load, check, resolve, post, record requests and send requests.
COMMITS_PER_NIGHT = 7


@pytest.fixture
def store(make_store, landing) -> Store:
    """Two customers owe 500. One pays by card and in a shop, and the other's card is declined."""
    landing.land(
        f"bank/in/{response_name(1)}", make_response(response_name(1), (2, 50000, "51"))
    )
    landing.land("cash/center/shop_1/first", make_cash_report(150, code="1.1"))
    landing.land("cash/center/shop_1/second", make_cash_report(30, 40, code="1.2"))
    landing.land(
        "cash/center/shop_1/second_again", make_cash_report(30, 40, code="1.2")
    )
    return make_store(
        customers=[
            make_customer(1, cscurbalance=500),
            make_customer(2, cscurbalance=500),
        ],
        payment_methods=[card(1), card(2)],
        ledger=[make_invoice(1, 1, 500), make_invoice(2, 2, 500)],
        request_files=[make_request_file(1)],
        request_lines=[make_charge(1, 1, 1, 40000), make_charge(1, 2, 2, 50000)],
    )


def assert_nightly_run_posted_once(store: Store, summary_df, outbox: Path) -> None:
    assert rows(summary_df) == [
        (1, 400, 150, 500, 50, -50, -50, 0),
        (2, 0, 70, 70, 0, 430, 430, 430),
    ]
    assert len(set(rows(store["receipts"], "caxact"))) == 4
    reconciliation_df = reconcile_postings(
        Store(store.spark, store.root, 0).snapshot, store.snapshot
    )
    assert rows(reconciliation_df, "received", "agrees") == [(70, True), (550, True)]
    (request_path,) = (path for path in outbox.rglob("*") if path.is_file())
    assert (
        request_path.read_text().splitlines()[-1] == "bv436601.umc:43000:control_group;"
    )
    assert store.version == COMMITS_PER_NIGHT


def test_daily_close_posts_payments_and_journal_balances(store, landing, tmp_path):
    outbox = tmp_path / "outbox"
    summary_df = daily_close(store, landing, str(outbox), CURRENT_RUN)
    assert_nightly_run_posted_once(store, summary_df, outbox)
    assert rows(journalize(store, CURRENT_RUN)) == [
        ("card", "2013002", 400, 0),
        ("card", "3610005", 0, 400),
        ("shop", "2012010", 220, 0),
        ("shop", "3610005", 0, 170),
        ("shop", "9999994", 0, 50),
    ]


def test_daily_close_recovers_from_crashes_before_and_after_each_commit(
    store, landing, tmp_path
):
    outbox = tmp_path / "outbox"
    for published in [False, True] * COMMITS_PER_NIGHT:
        with outage_at_next_commit(published), pytest.raises(SimulatedCrash):
            daily_close(
                Store(store.spark, store.root), landing, str(outbox), CURRENT_RUN
            )
    store = Store(store.spark, store.root)
    summary_df = daily_close(store, landing, str(outbox), CURRENT_RUN)
    assert_nightly_run_posted_once(store, summary_df, outbox)


def test_daily_close_without_input_returns_zero_totals(make_store, landing, tmp_path):
    summary_df = daily_close(
        make_store(customers=[make_customer(1)]), landing, str(tmp_path), CURRENT_RUN
    )
    assert rows(summary_df) == [(1, 0, 0, 0, 0, 0, 0, 0)]


def test_requests_and_summary_share_one_ledger_scan(spark, store, landing, tmp_path):
    with stored_plans(spark) as plans:
        plans.append(
            get_physical_plan(
                daily_close(store, landing, str(tmp_path / "outbox"), CURRENT_RUN)
            )
        )
    # The other two scans select the invoices of the card payers and of the shop payers.
    assert count_parquet_scans("/ledger.parquet", plans) == 3


def test_debt_totals_handle_edge_case_ledger_rows(make_store, landing, tmp_path):
    store = make_store(
        customers=[
            make_customer(None),
            make_customer(1),
            make_customer(2),
            make_customer(2),
            make_customer(3),
        ],
        payment_methods=[card(1)],
        ledger=[
            *[make_invoice(1, 1, 300)] * 2,
            make_invoice(2, 1, 5, ohopnamt_gl=None),
            make_invoice(3, 2, -20),
            make_invoice(4, 9, 70),
            *(make_invoice(ohxact, None, MAX_MONEY) for ohxact in (5, 6)),
        ],
    )
    summary_df = daily_close(store, landing, str(tmp_path / "outbox"), CURRENT_RUN)
    expected = [(None, 0, 0), (1, 600, 600), (2, -20, 0), (2, -20, 0), (3, 0, 0)]
    assert rows(summary_df, "customer_id", "open_amount", "requested") == expected


def test_unbalanced_journal_is_not_written(spark, make_store):
    store = make_store()
    without_details_df = make_df(
        spark, TABLES["receipts"].ddl, [make_receipt(1, 1, 5, payment_file_id=1)]
    )
    store.commit(
        CURRENT_RUN.step("by-hand"),
        append={"receipts": without_details_df.drop("run_id")},
    )
    with pytest.raises(UnbalancedJournalError, match="shop debits exceed credits by 5"):
        journalize(store, CURRENT_RUN)
    assert store["journal"].isEmpty()
